"""N-gram tables and probability computations for one shard of a Katz backoff model.

A shard has one :class:`NgramLevel` per context length, starting at 1. A context is a shorter
``parent`` context with one ``older`` word prepended; an n-gram is a ``context`` plus the next
``word``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from metriclode.llm import arrays
from metriclode.llm.word_ids import WordFrequencies

# Katz backoff does not discount counts above 5.
RELIABLE_COUNT = 6

_FALLBACK_DISCOUNT = 0.5
_SORTED_FIELDS = ("parent", "context")
_NGRAM_FIELDS = ("context", "word", "count")
_WEIGHT_FIELDS = ("total", "backoff")


class NgramLevel(NamedTuple):
    """Sorted contexts and n-grams. :func:`with_backoff_weights` sets ``total`` and ``backoff``."""

    parent: np.ndarray
    older: np.ndarray
    context: np.ndarray
    word: np.ndarray
    count: np.ndarray
    total: np.ndarray = np.zeros(0, np.int64)
    backoff: np.ndarray = np.zeros(0, np.float32)


def pack_levels(levels: Sequence[NgramLevel]) -> list[bytes]:
    """Serialize a shard's arrays."""
    return [_pack_field(name, values) for name, values in _list_named_arrays(levels)]


def repack_weights(
    packed: Sequence[bytes], levels: Sequence[NgramLevel]
) -> list[bytes]:
    """Serialize the weight fields of ``levels``, reusing ``packed`` for all other fields."""
    return [
        _pack_field(name, values) if name in _WEIGHT_FIELDS else packed_field
        for packed_field, (name, values) in zip(packed, _list_named_arrays(levels))
    ]


def _list_named_arrays(levels: Sequence[NgramLevel]) -> list[tuple[str, np.ndarray]]:
    return [item for level in levels for item in level._asdict().items()]


def _pack_field(name: str, values: np.ndarray) -> bytes:
    return arrays.pack(
        values.view(np.uint32) if name == "backoff" else values, name in _SORTED_FIELDS
    )


def unpack_levels(packed: Sequence[bytes]) -> list[NgramLevel]:
    """Deserialize the output of :func:`pack_levels`."""
    num_fields = len(NgramLevel._fields)
    packed_levels = (
        packed[start : start + num_fields]
        for start in range(0, len(packed), num_fields)
    )
    levels = (NgramLevel(*map(arrays.unpack, level)) for level in packed_levels)
    return [
        level._replace(backoff=level.backoff.astype(np.uint32).view(np.float32))
        for level in levels
    ]


def sum_counts_by_key(
    columns: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return distinct keys in ascending order and their summed ``counts`` (default 1 per row)."""
    order = arrays.stable_argsort(*columns)
    columns = [column[order] for column in columns]
    starts, lengths = arrays.find_runs(*columns)
    sums = lengths if counts is None else np.add.reduceat(counts[order], starts)
    return [column[starts] for column in columns], sums


def build_levels(ngrams: Sequence[np.ndarray], counts: np.ndarray) -> list[NgramLevel]:
    """Build all levels from the highest-order n-grams.

    ``ngrams`` has one array per position: the context words, most recent first, then the next word.
    """
    (*history, words), counts = sum_counts_by_key(ngrams, counts)
    levels = []
    context = np.zeros(len(words), np.int64)
    for older in history:
        parent = context
        is_new_context = arrays.is_run_start(context, older)
        context = np.cumsum(is_new_context) - 1
        level_counts = ([context, words], counts)
        if len(levels) + 1 < len(history):
            level_counts = sum_counts_by_key(*level_counts)
        levels.append(
            NgramLevel(
                parent[is_new_context],
                older[is_new_context],
                *level_counts[0],
                level_counts[1],
            )
        )
    return levels


def take_first_contexts(
    levels: Sequence[NgramLevel], num_contexts: int
) -> list[NgramLevel]:
    """Slice a shard to its first ``num_contexts`` one-word contexts and their descendants."""
    sliced_levels = []
    for level in levels:
        num_contexts = (
            np.searchsorted(level.parent, num_contexts)
            if sliced_levels
            else num_contexts
        )
        num_ngrams = np.searchsorted(level.context, num_contexts)
        ends = (
            num_ngrams if name in _NGRAM_FIELDS else num_contexts
            for name in NgramLevel._fields
        )
        sliced_levels.append(
            NgramLevel(*(values[:end] for values, end in zip(level, ends)))
        )
    return sliced_levels


def counts_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of n-grams that occur 0, 1, ..., ``RELIABLE_COUNT`` times."""
    capped = np.minimum(counts, RELIABLE_COUNT + 1)
    return np.bincount(capped, weights, RELIABLE_COUNT + 2)[:-1].astype(np.int64)


def compute_good_turing_discounts(histogram: Sequence[int]) -> list[float]:
    """Return the Katz Good-Turing discount to subtract per count, given :func:`counts_of_counts`.

    Small or heavily duplicated corpora can produce a discount ratio outside (0, 1). Those counts
    fall back to an absolute discount of 0.5.
    """
    discounts = [0.0] * (RELIABLE_COUNT + 1)
    katz_correction = (
        RELIABLE_COUNT * histogram[RELIABLE_COUNT] / histogram[1]
        if histogram[1]
        else 1.0
    )
    for count in range(1, RELIABLE_COUNT):
        ratio = 0.0
        if histogram[count] and katz_correction < 1:
            adjusted_count = (count + 1) * histogram[count + 1] / histogram[count]
            ratio = (adjusted_count / count - katz_correction) / (1 - katz_correction)
        discounts[count] = (
            float(count * (1 - ratio)) if 0 < ratio < 1 else _FALLBACK_DISCOUNT
        )
    return discounts


class Smoothing(NamedTuple):
    """Word frequencies and count discounts (``losses``) for each context length, starting at 0."""

    frequencies: WordFrequencies
    losses: Sequence[Sequence[float]]

    def lost(self, context_length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount subtracted from each count."""
        return np.take(self.losses[context_length], counts, mode="clip")

    def word_probability(self, word_ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities (the base case). The unknown word gets all reserved mass."""
        reserved_mass = self.lost(0, self.frequencies.counts) @ self.frequencies.sizes
        total, reserved_mass = _reserve_unseen_mass(
            self.frequencies.tokens, reserved_mass
        )
        counts = self.frequencies.count_of(word_ids)
        return (
            np.where(counts > 0, counts - self.lost(0, counts), reserved_mass) / total
        )

    def context_sums(self, levels: Sequence[NgramLevel]) -> list[np.ndarray]:
        """Return three sums over each context's next words, all additive across shards.

        The sums are of the words' counts, their discounts and their lower-order mass: unigram
        probabilities at the first level, and discounted lower-order counts at later levels.
        """
        sums, stride = [], self.frequencies.ids
        for context_length, level in enumerate(levels, 1):
            if context_length == 1:
                lower_mass = self.word_probability(level.word)
            else:
                lower_level = levels[context_length - 2]
                lower_keys = level.parent[level.context] * stride + level.word
                lower_indices = arrays.find_sorted(
                    lower_level.context * stride + lower_level.word, lower_keys
                )
                counts = lower_level.count[lower_indices]
                lower_mass = counts - self.lost(context_length - 1, counts)
            terms = (level.count, self.lost(context_length, level.count), lower_mass)
            sums.append(
                np.column_stack([np.bincount(level.context, term) for term in terms])
            )
        return sums


def with_backoff_weights(
    levels: Sequence[NgramLevel], sums: Sequence[np.ndarray]
) -> list[NgramLevel]:
    """Add the backoff weight that normalizes each context's probabilities to sum to 1.

    The weight is the mass discounted from seen words divided by the lower-order mass of unseen
    words.
    """
    weighted_levels: list[NgramLevel] = []
    for level, (total, reserved_mass, lower_mass) in zip(
        levels, (level_sums.T for level_sums in sums)
    ):
        total, reserved_mass = _reserve_unseen_mass(total, reserved_mass)
        seen_lower_prob = (
            lower_mass / weighted_levels[-1].total[level.parent]
            if weighted_levels
            else lower_mass
        )
        backoff = (reserved_mass / total / (1 - seen_lower_prob)).astype(np.float32)
        weighted_levels.append(
            level._replace(total=total.astype(np.int64), backoff=backoff)
        )
    return weighted_levels


def _reserve_unseen_mass(
    total: np.ndarray, reserved_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add one pseudocount for unseen words to contexts where no count is discounted."""
    return total + (reserved_mass == 0), reserved_mass + (reserved_mass == 0)


class ShardEvaluator:
    """Computes probabilities for the n-grams that belong to one shard. Fastest on sorted input."""

    def __init__(self, levels: Sequence[NgramLevel], smoothing: Smoothing) -> None:
        self._levels, self._smoothing = levels, smoothing
        self._stride = stride = smoothing.frequencies.ids
        self._contexts = [level.parent * stride + level.older for level in levels]
        self._grams = [level.context * stride + level.word for level in levels]

    def find_contexts(self, history: np.ndarray) -> np.ndarray:
        """Return each history's context index at every length from 0, or -1 if not in the shard."""
        contexts = np.full((len(history) + 1, history.shape[1]), -1)
        contexts[0] = 0
        for context_length, (keys, older) in enumerate(zip(self._contexts, history), 1):
            contexts[context_length] = arrays.find_sorted(
                keys, contexts[context_length - 1] * self._stride + older
            )
        return contexts

    def log_probability(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each word's log10 probability. Contexts not in the shard get backoff weight 1."""
        return np.log10(self._probability(contexts[: len(self._levels) + 1], words))

    def _probability(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the discounted frequency of seen n-grams, backing off to a lower order if not."""
        if not (context_length := len(contexts) - 1):
            return self._smoothing.word_probability(words)
        level = self._levels[context_length - 1]
        context = contexts[context_length]
        ngram_indices = arrays.find_sorted(
            self._grams[context_length - 1], context * self._stride + words
        )
        counts = level.count[ngram_indices]
        probs = (counts - self._smoothing.lost(context_length, counts)) / level.total[
            context
        ]

        unseen = np.flatnonzero(ngram_indices < 0)
        backoff = np.where(context[unseen] < 0, 1.0, level.backoff[context[unseen]])
        probs[unseen] = backoff * self._probability(
            contexts[:context_length, unseen], words[unseen]
        )
        return probs
