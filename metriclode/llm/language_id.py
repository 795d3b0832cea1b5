"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample. Inference runs in batches over each full text in both
directions, and a document's probabilities are the mean of its per-byte probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.llm import arrays, gru
from metriclode.llm.batches import map_column
from metriclode.llm.columns import PassthroughColumns, text_or_empty
from metriclode.operators.skew import skew_safe_join, top_n_per_group
from metriclode.sources.workspace import materialize

UNDETERMINED = "und"

# Texts are processed in fixed-size segments; finished texts leave the batch after each segment.
_STRETCH_BYTES, _TEXTS_AT_ONCE = 128, 1_024
# A batch takes one step per byte of its longest text, so make it as large as score memory allows.
_MAX_SCORES_PER_BATCH = 1 << 26
_OUTPUT_COLUMNS = ("lang_pred", "score", "probabilities")


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and limits on the training sample.

    Attributes:
        rows_per_language: Maximum number of texts per language, sampled by text hash.
        max_rows: Maximum total sample size. When it is reached, languages get equal shares.
        excerpt_bytes: Length of the excerpt taken from each sampled text, at a hash-based offset.
        hidden: Hidden units per direction. Increase for many or closely related languages.
        steps: Number of gradient steps, each on ``batch`` windows of ``window_bytes``.
    """

    rows_per_language: int = 1_000
    max_rows: int = 50_000
    excerpt_bytes: int = 1_024
    hidden: int = 12
    steps: int = 400
    batch: int = 64
    window_bytes: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class LanguageIdentifier(NamedTuple):
    """A trained network and the language for each of its label indices."""

    languages: tuple[str, ...]
    network: gru.Network


def fit_language_identifier(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a model on a sample of ``text`` and ``lang``, bounded by :class:`TrainingConfig`.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no
    languages. Training is deterministic regardless of row order and partitioning.
    """
    text_bytes = F.col("text").cast("binary")
    text_hash = F.xxhash64(F.lit(config.seed), "text")
    max_offset = F.greatest(F.length(text_bytes) - config.excerpt_bytes, F.lit(0))
    excerpt = F.substring(
        text_bytes, F.pmod(text_hash, max_offset + 1) + 1, config.excerpt_bytes
    )
    valid_df = (
        PassthroughColumns(labelled_df, "text", "lang")
        .rows.filter(F.col("lang").isNotNull() & _has_letter())
        .select("lang", text_hash.alias("pick"), excerpt.alias("excerpt"))
    )
    # Pre-sample about twice each language's limit so the ranking stays small for any corpus size.
    fraction = 2.0 * config.rows_per_language / F.approx_count_distinct("pick")
    fractions_df = materialize(valid_df.groupBy("lang").agg(fraction.alias("share")))
    sampled_df = skew_safe_join(valid_df, fractions_df, "lang").filter(
        F.col("pick") / 2.0**64 + 0.5 < F.col("share")
    )
    ranked_df = top_n_per_group(
        sampled_df.distinct(), ["lang"], ["pick"], config.rows_per_language
    )
    sample = ranked_df.orderBy("rank", "lang").limit(config.max_rows).toArrow()

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = gru.Network.initial(config.hidden, max(len(languages), 1), rng)
    if len(languages) > 1:
        batches = _sample_training_batches(sample["excerpt"], labels, config, rng)
        gru.train(network, batches, config.steps, config.learning_rate)
    return LanguageIdentifier(tuple(languages), network)


def identify_languages(
    docs_df: DataFrame, model: LanguageIdentifier, keep_text: bool = True
) -> DataFrame:
    """Add language ``probabilities``, the most likely ``lang_pred`` and its ``score`` to each row.

    Each row is scored independently, using only its full ``text``. Ties are broken alphabetically.
    Null texts and texts without letters get ``und``, score 0 and null probabilities, as do all
    texts if the model has no languages. Other columns pass through unless an output column has the
    same name, and empty input returns an empty result. A text of any length is processed in a
    single pass, which needs four bytes of memory per language per input byte.
    """

    def predict_batch(texts: pa.Array) -> Sequence[Sequence]:
        probs = _predict_mean_probabilities(model.network, texts)
        languages = np.array(model.languages or [UNDETERMINED], dtype=object)
        prob_lists = arrays.to_list_array(
            probs.ravel(), np.full(len(probs), len(languages))
        )
        return languages[probs.argmax(axis=1)], probs.max(axis=1), prob_lists

    passthrough = PassthroughColumns(docs_df, "text")
    input_df = passthrough.rows.withColumn(
        "is_known", _has_letter() & F.lit(bool(model.languages))
    )
    output_schema = "lang_pred string, score double, pooled array<double>"
    is_known = F.col("is_known")
    languages_col = F.lit(list(model.languages)).cast("array<string>")
    batch_bytes = _MAX_SCORES_PER_BATCH // max(len(model.languages), 4)
    predictions_df = map_column(
        input_df, "text", predict_batch, output_schema, keep_text, batch_bytes
    ).withColumns(
        {
            "lang_pred": F.when(is_known, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(is_known, F.col("score")).otherwise(0.0),
            "probabilities": F.when(
                is_known, F.map_from_arrays(languages_col, "pooled")
            ),
        }
    )
    return passthrough.restore(predictions_df, _OUTPUT_COLUMNS)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    indices = starts + np.arange(size)[:, None]
    return np.where(
        indices < stops, data.take(indices, mode="clip"), np.intp(gru.PADDING)
    )


def _sample_training_batches(
    excerpts: pa.ChunkedArray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random byte windows and their labels, sampling languages uniformly."""
    data, offsets = arrays.bytes_and_offsets(excerpts)
    weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(len(labels), config.batch, p=weights / weights.sum())
        min_starts = offsets[rows]
        stops = offsets[rows + 1]
        starts = rng.integers(
            min_starts, np.maximum(stops - config.window_bytes, min_starts) + 1
        )
        yield _extract_windows(data, starts, stops, config.window_bytes), labels[rows]


def _predict_mean_probabilities(network: gru.Network, texts: pa.Array) -> np.ndarray:
    """Return probabilities averaged over each text's bytes, with shape ``(texts, labels)``."""
    data, offsets = arrays.bytes_and_offsets(texts)
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    sums = np.zeros((len(texts), len(network.bias)))
    for batch_start in range(0, len(texts), _TEXTS_AT_ONCE):
        rows = longest_first[batch_start : batch_start + _TEXTS_AT_ONCE]
        starts = offsets[rows]
        stops = offsets[rows + 1]
        segments = []
        while num_active := np.count_nonzero(starts < stops):
            starts = starts[:num_active]
            stops = stops[:num_active]
            segments.append(_extract_windows(data, starts, stops, _STRETCH_BYTES))
            starts = starts + _STRETCH_BYTES
        for segment, byte_probs in zip(reversed(segments), network.sweep(segments)):
            byte_probs *= (segment != gru.PADDING).astype(byte_probs.dtype)
            sums[rows[: segment.shape[1]]] += byte_probs.sum(axis=1).T
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)
