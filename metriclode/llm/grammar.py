"""Re-Pair compression of a sequence of ids, with random access into the result."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from metriclode.llm import arrays

_CHECKPOINT_INTERVAL = 256
# Storing a rule costs as much as three symbols: its left symbol, right symbol and length.
_MIN_PAIR_COUNT = 4
# Placeholder for a span extracted during compression. All other symbols are numbered from 1.
_GAP_SYMBOL = 0
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A compressed ``sequence`` of symbols and the production rules that expand it.

    The lowest symbols map to the ids in ``terminals``. Every other symbol is a nonterminal that
    expands to two earlier symbols, ``left`` and ``right``. ``lengths`` holds each symbol's expanded
    length, and ``marks`` the uncompressed offset of every 256th symbol in the sequence.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def expand(self) -> np.ndarray:
        """Decompress all ids. Each symbol is expanded only once, however often it occurs."""
        flat_ids = self._descend(
            np.arange(len(self.lengths)), 0, int(self.lengths.sum())
        )
        expansions = arrays.to_binary_array(flat_ids, self.lengths * flat_ids.itemsize)
        return arrays.bytes_and_offsets(expansions.take(self.sequence))[0].view(
            flat_ids.dtype
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress only the ids in the range ``[start, stop)``."""
        first = int(np.searchsorted(self.marks, start, side="right")) - 1
        last = int(np.searchsorted(self.marks, stop))
        symbols = self.sequence[
            first * _CHECKPOINT_INTERVAL : last * _CHECKPOINT_INTERVAL
        ].astype(np.int64)
        return self._descend(symbols, self.marks[first] - start, stop - start)

    def _descend(self, symbols: np.ndarray, start_offset: int, size: int) -> np.ndarray:
        """Expand consecutive symbols top-down, skipping those entirely outside ``[0, size)``."""
        ids = np.empty(size, "<u4")
        offsets = arrays.lengths_to_offsets(self.lengths[symbols])[:-1] + start_offset
        while len(symbols):
            in_range = (offsets < size) & (offsets + self.lengths[symbols] > 0)
            is_rule = symbols >= len(self.terminals)
            ids[offsets[in_range & ~is_rule]] = self.terminals[
                symbols[in_range & ~is_rule]
            ]
            rules = symbols[in_range & is_rule] - len(self.terminals)
            offsets = offsets[in_range & is_rule]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            offsets = np.concatenate(
                [offsets, offsets + self.lengths[self.left[rules]]]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent pairs with new symbols until no pair justifies a rule.

    Re-Pair replaces the most frequent pair first. An occurrence that is more frequent than both
    pairs overlapping it would be replaced before them, so each pass replaces all such occurrences
    at once. A rare pair never becomes frequent, so spans of rare pairs are extracted early and
    restored at the end.
    """
    terminals, sequence = arrays.factorize(ids)
    sequence = sequence + 1
    lengths = np.ones(len(terminals) + 1, np.int64)
    rules = [np.zeros((0, 2), np.int64)]
    extracted_spans = []
    is_exact = False
    while len(sequence) >= 2 * _MIN_PAIR_COUNT:
        positions, rule_ids, pairs, is_active = _select_pair_replacements(
            sequence, len(lengths), is_exact
        )
        if is_exact and not len(positions):
            break
        is_exact |= not len(positions)
        sequence = sequence.astype(_symbol_dtype(len(lengths) + len(pairs)))
        sequence[positions] = rule_ids + len(lengths)
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        rules.append(pairs)
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if 4 * np.count_nonzero(is_active) < len(is_active):
            is_final = ~(is_active[:-1] | is_active[1:]).compress(keep_mask) | (
                sequence == _GAP_SYMBOL
            )
            sequence, *spans = _extract_final_spans(sequence, is_final)
            extracted_spans.append(spans)
    for spans in reversed(extracted_spans):
        sequence = _restore_final_spans(sequence, *spans)
    sequence, lengths = sequence - 1, lengths[1:]
    left, right = np.concatenate(rules).T - 1
    checkpoints = arrays.lengths_to_offsets(lengths.take(sequence))[
        ::_CHECKPOINT_INTERVAL
    ]
    return Grammar(terminals, left, right, lengths, sequence, checkpoints)


def _extract_final_spans(
    sequence: np.ndarray, is_final: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sequence with a gap symbol per final span, and those spans' symbols and sizes."""
    kept_indices = np.flatnonzero(~is_final | arrays.is_run_start(is_final))
    is_gap = is_final.take(kept_indices)
    sizes = np.diff(kept_indices, append=len(sequence)).compress(is_gap)
    return (
        np.where(is_gap, _GAP_SYMBOL, sequence.take(kept_indices)),
        sequence.compress(is_final),
        sizes,
    )


def _restore_final_spans(
    sequence: np.ndarray, symbols: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Reinsert the spans removed by :func:`_extract_final_spans`."""
    repeats = np.ones(len(sequence), np.intp)
    repeats[np.flatnonzero(sequence == _GAP_SYMBOL)] = sizes
    restored = np.repeat(sequence, repeats)
    restored[np.flatnonzero(restored == _GAP_SYMBOL)] = symbols
    return restored


def _symbol_dtype(num_symbols: int) -> np.dtype:
    return np.dtype("<u2" if num_symbols <= 1 << 16 else "<u4")


def _select_pair_replacements(
    sequence: np.ndarray, num_symbols: int, is_exact: bool
) -> tuple[np.ndarray, ...]:
    """Return the positions to replace in this pass, the new rule for each, and those rules' pairs.

    The fourth result is a mask of the boundaries (before each symbol and at the end) that a
    frequent pair may span. An approximate pass can stall on hash collisions or self-overlapping
    pairs. An exact pass always replaces the most frequent pair that justifies a rule.
    """
    sequence = sequence.astype(_symbol_dtype(num_symbols), copy=False)
    key_type = np.dtype(f"<u{2 * sequence.itemsize}")
    keys = np.ndarray(
        len(sequence) - 1, key_type, sequence, strides=sequence.strides
    ).copy()
    if is_exact:
        index_in_run = np.arange(len(keys)) - np.repeat(*arrays.find_runs(keys))
        keys[index_in_run % 2 == 1] = _GAP_SYMBOL

    sorted_keys = np.sort(keys)
    starts, counts = arrays.find_runs(sorted_keys)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    pair_symbols = sorted_keys[starts[frequent]].view(sequence.dtype)
    frequent = frequent[
        (pair_symbols[::2] != _GAP_SYMBOL) & (pair_symbols[1::2] != _GAP_SYMBOL)
    ]
    # All rare pairs share rank 0, and the most frequent pair has the highest rank. Ties are broken
    # pseudo-randomly, so that a third of the pairs in a repeated passage outrank their neighbors.
    order = arrays.stable_argsort(
        counts[frequent], arrays.mix64(frequent) >> np.uint64(44)
    )
    keys_by_rank = sorted_keys[np.append(0, starts[frequent[order]])]
    rank = _lookup_candidate_ranks(keys, keys_by_rank)
    is_active = np.pad(rank > 0, 1)
    if is_exact:
        rank *= keys_by_rank.take(rank) == keys

    # All pairs in a run of one symbol have the same rank, so break ties in favor of odd positions.
    priority = np.zeros(len(rank) + 2, np.min_scalar_type(2 * len(keys_by_rank)))
    priority[1:-1] = rank
    priority *= 2
    priority[::2] += 1
    center = priority[1:-1]
    positions = np.flatnonzero(
        (center > priority[:-2]) & (center > priority[2:]) & (rank > 0)
    )
    rank = rank.take(positions).astype(np.intp)
    rank *= keys_by_rank.take(rank) == keys.take(positions)

    is_rule = np.bincount(rank, minlength=len(keys_by_rank)) >= _MIN_PAIR_COUNT
    is_rule[0] = False
    selected = np.flatnonzero(is_rule.take(rank))
    pairs = keys_by_rank[is_rule].view(sequence.dtype).reshape(-1, 2).astype(np.int64)
    return (
        positions.take(selected),
        (np.cumsum(is_rule) - 1).take(rank.take(selected)),
        pairs,
        is_active,
    )


def _lookup_candidate_ranks(keys: np.ndarray, keys_by_rank: np.ndarray) -> np.ndarray:
    """Look up pair ranks in a sparse hash table.

    Collisions are not resolved, so the caller must verify the pairs it replaces.
    """
    key_bits = 8 * keys.itemsize
    slot_bits = min(len(keys_by_rank).bit_length() + 4, key_bits)
    multiplier = keys.dtype.type(_GOLDEN_RATIO >> (64 - key_bits) | 1)
    ranks = np.arange(len(keys_by_rank), dtype=np.min_scalar_type(len(keys_by_rank)))
    table = np.zeros(1 << slot_bits, ranks.dtype)
    table[keys_by_rank * multiplier >> (key_bits - slot_bits)] = ranks
    return table.take((keys * multiplier >> (key_bits - slot_bits)).astype(np.intp))
