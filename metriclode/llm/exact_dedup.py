"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are duplicates if they are identical after removing all ASCII whitespace. The first scan
records only each text's length and prefix hash. The second computes a full hash only for texts that
share both with another text. All other documents are unique and skip the full hash and the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import with_columns_once
from metriclode.llm.columns import PassthroughColumns, text_or_empty, remove_whitespace
from metriclode.llm.keepers import doc_id_sort_key, mark_representatives
from metriclode.operators.sieve import mark_possible_matches
from metriclode.sources.workspace import materialize

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = 64, keep_text: bool = True
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to a DataFrame with ``doc_id`` and ``text``.

    Each duplicate group keeps the text with the most code points, breaking ties by the smallest
    ``doc_id`` (nulls last). Exactly one row per group is kept, even among identical rows. Null,
    empty and whitespace-only texts form one group. Other columns pass through unless an output
    column has the same name. An empty input produces an empty result. Texts of any length are
    compared in full, each within a single task.

    Args:
        prefix_bytes: Number of leading bytes in the prefix hash. Does not affect the result.
        keep_text: Include ``text`` in the output. If false, no text is materialized or shuffled.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    content = remove_whitespace(text_or_empty()).cast("binary")
    fingerprinted = with_columns_once(passthrough.rows, content=content).withColumns(
        {
            "length": F.octet_length("content"),
            "prefix": F.xxhash64(F.substring("content", 1, prefix_bytes)),
        }
    )
    fingerprints = materialize(fingerprinted.select("length", "prefix"))
    same_length = _mark_shared_keys(fingerprints, fingerprints, "length").filter(
        "shared"
    )
    hashed = _mark_shared_keys(fingerprinted, same_length, "length", "prefix").select(
        *passthrough.rows.columns,
        "shared",
        F.when(F.col("shared"), F.unhex(F.sha2("content", 256))).alias("digest"),
        F.when(F.col("shared"), F.length(text_or_empty())).alias("code_points"),
    )
    if not keep_text:
        hashed = materialize(hashed.drop("text"))

    unique = hashed.filter(~F.col("shared")).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    grouped = mark_representatives(
        hashed.filter("shared"), "digest", -F.col("code_points"), doc_id_sort_key()
    )
    return passthrough.restore(unique, _RESULT_COLUMNS).union(
        passthrough.restore(grouped, _RESULT_COLUMNS)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with the input's columns."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    return passthrough.restore(mark_exact_duplicates(passthrough.rows).filter("kept"))


def _mark_shared_keys(
    df: DataFrame, fingerprints: DataFrame, *key_cols: str
) -> DataFrame:
    """Set ``shared`` on rows whose key occurs more than once in ``fingerprints``.

    A few false positives are possible. Each costs one extra hash and is ruled out by the next step.
    """
    duplicate_keys = fingerprints.groupBy(*key_cols).count().filter(F.col("count") > 1)
    return mark_possible_matches(df, duplicate_keys.select(*key_cols), "shared")
