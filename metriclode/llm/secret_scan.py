"""Detect secrets by known format, and by guess cost in contexts where a credential is expected.

Three kinds are reported regardless of guess cost: ``assign`` (an assignment to a password, secret,
token or API key), ``access`` (an access key) and ``hex`` (a long hex string). Many other contexts
suggest a credential but contain placeholders or prose as often as secrets. Such a value is reported
as a ``credential`` only if its minimum-cost segmentation reaches a threshold. Segmentation uses a
dictionary table built from the whole corpus, in which rarer words cost more guesses. A word must
occur in several distinct texts, so quoting a leaked password does not add it to the dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from operator import attrgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import explode_once
from metriclode.llm.batches import (
    DOUBLE,
    BatchSchema,
    bounded_batches,
    map_batches,
    map_column,
)
from metriclode.llm.columns import PassthroughColumns
from metriclode.llm.guess_cost import (
    MAX_KEY_LENGTH,
    MIN_WORD_LENGTH,
    LEET_SUBSTITUTIONS,
    min_cost_segmentation,
    word_candidates,
)
from metriclode.operators.sieve import mark_possible_matches
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.workspace import materialize

CREDENTIAL = "credential"
SECRET_KINDS = ("assign", "access", "hex", CREDENTIAL)

# Known formats as (kind, regex whose last group captures the value, minimum value length).
_SECRET_FORMATS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]{32,})", 32),
)
# A quoted value, or an unquoted value excluding trailing punctuation.
_VALUE_REGEX = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.:)]))"""
_SECRET_KEYWORD_REGEX = (
    r"(?i:pass(?:word|wd|phrase|code|\b)|pwd|secret|token|credential"
    r"|(?:api|access|private)[-_]?key)"
)
# Credential contexts: a config setting, a CLI option, a sentence, an HTTP header and a URL.
_CONTEXT_REGEXES = (
    _SECRET_KEYWORD_REGEX + r"""(?:[-_]\w+)?["']? *(?:=>|:=|[:=]) *""" + _VALUE_REGEX,
    r"(?i:--(?:password|token|secret|api-key)) +" + _VALUE_REGEX,
    r"(?i:pass(?:word|phrase|code) (?:is|was)):? +" + _VALUE_REGEX,
    r"(?:Bearer|Authorization: Basic) +([\w.~+/=-]+)",
    r"://[^\s:/@]*:([^\s/@]+)@",
)
# Variables, template placeholders and function calls reference a secret without containing it.
_VARIABLE_REFERENCE_PATTERN = re.compile(r"\$[A-Z_]+$|[$%#]?[{(<]|[\w.]+[(\[]$")

_FORMAT_PATTERNS = [
    (kind, re.compile(regex, re.ASCII), min_length)
    for kind, regex, min_length in _SECRET_FORMATS
]
# Skip an identifier that has no value, except for its last characters, where another context could
# start. Otherwise it would be rescanned from every keyword it contains.
_SKIPPED_NAME_REGEX = _SECRET_KEYWORD_REGEX + r"[-_]\w+(?=\w{20})"
_CONTEXT_PATTERN = re.compile(
    "|".join([*_CONTEXT_REGEXES, _SKIPPED_NAME_REGEX]), re.ASCII
)
_PREFILTER_REGEX = "|".join(
    [*(regex for _, regex, _ in _SECRET_FORMATS), *_CONTEXT_REGEXES]
)
_CANDIDATES_SCHEMA = (
    "candidates array<struct<kind string, start long, end long, value string>>"
)
# Words are looked up per chunk. Chunks overlap enough that every key fits entirely within one.
_CHUNK_STRIDE = 128
_CHUNK_REGEX = (
    f"(?s)(?=(.{{1,{_CHUNK_STRIDE + MAX_KEY_LENGTH - 1}}})).{{1,{_CHUNK_STRIDE}}}"
)
_CHUNK_BATCH_BYTES = 1 << 15
_COST_LAYOUT = BatchSchema(
    value=pa.string(), cost=DOUBLE, patterns=pa.list_(pa.string())
)


def scan_secrets(
    docs: DataFrame,
    min_cost: float = 6.0,
    keep_text: bool = True,
    min_word_texts: int = 3,
) -> DataFrame:
    """Add the ``secrets`` found in each ``text``, sorted by start, then :data:`SECRET_KINDS` order.

    Each finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, the
    ``value_start`` from which to redact, a ``cost`` (log10 of the guess count) and the ``patterns``
    of its minimum-cost segmentation. Findings of the same kind never overlap, and a ``credential``
    is omitted if a known format already covers it.

    Null or empty text has no secrets, and duplicate rows each get their own findings. Texts, values
    and words are never truncated, so each text must fit in task memory. Other columns pass through
    unless named ``secrets``, and empty input returns an empty result.

    Args:
        min_cost: Minimum guess cost for reporting a ``credential``.
        keep_text: Whether to return ``text``. If false, no text is materialized or shuffled.
        min_word_texts: Minimum number of distinct texts that must contain a dictionary word outside
            of candidate values.
    """
    passthrough = PassthroughColumns(docs, "text")
    texts_df = passthrough.rows.withColumn("version", F.xxhash64("text"))
    scanned_df = map_column(
        texts_df, "text", _find_batch_candidates, _CANDIDATES_SCHEMA, keep_text
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", F.monotonically_increasing_id())
    )
    candidates_df = scanned_df.select("row", F.inline("candidates"))
    # A weight of -1 subtracts words inside candidate values from the corpus word counts.
    exclusions_df = scanned_df.select(
        "version", F.explode("candidates.value"), F.lit(-1)
    )
    corpus_df = texts_df.select("version", "text", F.lit(1).alias("weight")).union(
        exclusions_df
    )
    values_df = candidates_df.select("value").distinct()
    costs_df = materialize(_estimate_guess_costs(values_df, corpus_df, min_word_texts))

    secret = F.struct("kind", "start", "end", "value_start", "cost", "patterns")
    kind_order = F.array_position(F.lit(list(SECRET_KINDS)), F.col("kind"))
    findings_df = (
        skew_safe_join(candidates_df, costs_df, "value")
        .withColumn("value_start", F.col("end") - F.length("value"))
        .filter((F.col("kind") != CREDENTIAL) | (F.col("cost") >= min_cost))
        .groupBy("row")
        .agg(_collect_sorted(secret, "start", kind_order).alias("secrets"))
    )
    has_candidates = F.size("candidates") > 0
    flagged_df = scanned_df.filter(has_candidates).join(findings_df, "row", "left")
    result_df = flagged_df.unionByName(
        scanned_df.filter(~has_candidates), allowMissingColumns=True
    )
    result_df = result_df.withColumn("secrets", F.coalesce("secrets", F.array()))
    return passthrough.restore(result_df, ["secrets"])


def _collect_sorted(value: Column, *order_by: Column | str) -> Column:
    """Aggregate a document's values into an array sorted by ``order_by``."""
    return F.sort_array(F.collect_list(F.struct(*order_by, value.alias("value"))))[
        "value"
    ]


def _find_batch_candidates(texts: pa.Array) -> Sequence[list]:
    """Find each text's candidates, prefiltering with Arrow's much faster regex engine."""
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_REGEX).to_pylist()
    return [
        [
            [*_iter_text_candidates(text.as_py())] if is_match else []
            for text, is_match in zip(texts, prefilter_mask)
        ]
    ]


def _iter_text_candidates(text: str) -> Iterator[tuple[str, int, int, str]]:
    covered = bytearray(len(text))
    for kind, pattern, min_length in _FORMAT_PATTERNS:
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                covered[match.start() : match.end()] = b"\1" * len(match[0])
                yield kind, *match.span(), match[1]
    for match in filter(attrgetter("lastindex"), _CONTEXT_PATTERN.finditer(text)):
        value = match[match.lastindex]
        span = match.span(match.lastindex)
        if covered.count(0, *span) and not _VARIABLE_REFERENCE_PATTERN.match(value):
            yield CREDENTIAL, *span, value


def _build_dictionary(
    corpus_df: DataFrame, keys_df: DataFrame, min_texts: int
) -> DataFrame:
    """Return the ``key``, ``word`` and ``rarity`` of corpus words that may match ``keys_df``.

    All other words only contribute to the total count and are not shuffled.
    """
    word_array = F.regexp_extract_all(
        F.lower("text"), F.lit(rf"\p{{L}}{{{MIN_WORD_LENGTH},}}"), 0
    )
    key = F.substring("word", 1, MAX_KEY_LENGTH)
    words_df = explode_once(corpus_df, word_array, "word").withColumn("key", key)
    group_cols = (
        F.when(F.col("is_wanted"), F.col(name)).alias(name)
        for name in ("word", "version")
    )
    counts_df = materialize(
        mark_possible_matches(words_df, keys_df, "is_wanted")
        .groupBy(*group_cols)
        .agg(F.sum("weight").alias("uses"))
        .filter(F.col("uses") > 0)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.count("version").alias("texts"))
    )
    rarity = F.log10(counts_df.agg(F.sum("uses")).scalar() / F.col("uses")).alias(
        "rarity"
    )
    return counts_df.filter(F.col("texts") >= min_texts).select(
        key.alias("key"), "word", rarity
    )


def _estimate_guess_costs(
    values_df: DataFrame, corpus_df: DataFrame, min_texts: int
) -> DataFrame:
    """Compute ``cost`` and ``patterns`` for each distinct ``value`` from its dictionary words."""

    def extract_keys(chunks: pa.Array) -> Sequence[list]:
        return [
            [
                [*{word for *_, word in word_candidates(chunk)}]
                for chunk in chunks.to_pylist()
            ]
        ]

    def segment_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "value", _CHUNK_BATCH_BYTES):
            rows = []
            for record in batch.to_pylist():
                cost, segments = min_cost_segmentation(
                    record["value"], dict(record["words"] or ())
                )
                rows.append(
                    (record["value"], cost, [segment.pattern for segment in segments])
                )
            yield _COST_LAYOUT.of_rows(rows)

    values_df = materialize(
        values_df.withColumn("value_no", F.monotonically_increasing_id())
    )
    chunk = F.explode(F.regexp_extract_all("value", F.lit(_CHUNK_REGEX), 1)).alias(
        "piece"
    )
    chunks_df = values_df.select("value_no", chunk)
    chunk_keys_df = map_column(
        chunks_df, "piece", extract_keys, "keys array<string>", limit=_CHUNK_BATCH_BYTES
    )
    keys_df = materialize(
        chunk_keys_df.select("value_no", F.explode("keys").alias("key"))
    )
    dictionary_df = _build_dictionary(corpus_df, keys_df.select("key"), min_texts)
    matched_df = materialize(skew_safe_join(keys_df, dictionary_df, "key"))
    is_long_word = F.length("word") > MAX_KEY_LENGTH
    contains_word = F.translate(F.lower("value"), *LEET_SUBSTITUTIONS).contains(
        F.col("word")
    )
    verified_df = skew_safe_join(
        matched_df.filter(is_long_word), values_df, "value_no"
    ).filter(contains_word)
    value_words_df = (
        matched_df.filter(~is_long_word)
        .unionByName(verified_df.drop("value"))
        .groupBy("value_no")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("word", "rarity"))).alias("words")
        )
    )
    return map_batches(
        values_df.join(value_words_df, "value_no", "left"), segment_values, _COST_LAYOUT
    )
