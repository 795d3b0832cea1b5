"""Quality filtering with per-document metrics and per-host boilerplate line removal.

All logic uses native Spark expressions. Boilerplate detection shuffles only hashes and line numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import let, null_safe_join, with_columns_once
from metriclode.llm.columns import (
    ASCII_WHITESPACE,
    PassthroughColumns,
    text_or_empty,
    remove_whitespace,
    split_words,
)
from metriclode.operators.sieve import mark_possible_matches
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.workspace import materialize, release_materialized

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 8
_OUTPUT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "n_removed_lines",
    "depleted",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate line removal.

    Attributes:
        min_words: Minimum word count for a document to pass.
        max_repeat_percent: Maximum percentage of words covered by repeated 8-word windows.
        max_line_documents: Remove lines found in more than this many of a host's documents.
        max_line_share: Remove lines found in more than this fraction of a host's documents.
        min_line_documents: Minimum document frequency for ``max_line_share`` to apply.
        min_kept_chars: Flag a document as ``depleted`` if line removal leaves fewer characters.
        min_kept_share: Flag it as ``depleted`` if a smaller fraction of its characters remains.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 50
    max_line_share: float = 0.1
    min_line_documents: int = 5
    min_kept_chars: int = 50
    min_kept_share: float = 0.2


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Add quality metrics, filter flags and cleaned text to rows of ``doc_id``, ``text`` and host.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in 8-word windows that occur more
    than once). ``base_failed`` is derived from these metrics. ``clean_text`` omits the lines that
    are too frequent on the host, ``n_removed_lines`` counts them, and ``depleted`` is true if too
    little text remains. ``kept`` is true if neither ``base_failed`` nor ``depleted`` is.

    Lines are compared after normalizing case, whitespace and numbers. Documents that are equal
    after normalization count once, so duplicates never cause a document to lose lines. Null text
    is treated as empty and fails, and null hosts are grouped as one host. Other columns pass
    through unless an output column has the same name, and empty input returns an empty result.
    Texts are never truncated, so each must fit in task memory several times over.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", host)
    text = text_or_empty()
    versioned_df = passthrough.rows.withColumn(
        "version", F.xxhash64(F.isnull(host), host, text)
    )
    removals_df = _find_lines_to_remove(versioned_df, host, rules)
    join_keys = ["doc_id", "version"]
    # Join only the documents that may lose a line, so most texts are never shuffled.
    marked_df = mark_possible_matches(
        versioned_df, removals_df.select(*join_keys), "is_affected"
    )
    assessed_df = null_safe_join(
        _with_quality_metrics(marked_df.filter("is_affected")),
        removals_df,
        join_keys,
        "left",
    )
    assessed_df = assessed_df.unionByName(
        _with_quality_metrics(marked_df.filter(~F.col("is_affected"))), True
    )

    n_words = F.col("n_words")
    remaining_chars = F.col("all_chars") - F.col("removed_chars")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    is_depleted = (remaining_chars < rules.min_kept_chars) | (
        remaining_chars < rules.min_kept_share * F.col("all_chars")
    )
    is_unchanged = F.isnull("removed")
    assessed_df = assessed_df.withColumns(
        {
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "depleted": F.when(is_unchanged, False).otherwise(is_depleted),
            "n_removed_lines": F.when(is_unchanged, 0)
            .otherwise(F.size("removed"))
            .cast("long"),
            "clean_text": F.when(is_unchanged, text).otherwise(
                _remove_lines(text, "removed")
            ),
        }
    ).withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    return passthrough.restore(assessed_df, _OUTPUT_COLUMNS)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with the input columns and cleaned text."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", host)
    passed_df = assess_quality(passthrough.rows, rules, host).filter("kept")
    return passthrough.restore(passed_df.withColumn("text", F.col("clean_text")))


def _find_lines_to_remove(df: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """Return the ``removed`` line numbers and their character count for each affected document."""
    lines_df = materialize(_explode_line_hashes(df, host))
    distinct_doc_count = F.count_distinct("content")
    host_counts_df = lines_df.groupBy("host_key").agg(
        distinct_doc_count.alias("host_documents")
    )
    line_counts_df = lines_df.groupBy("host_key", "line").agg(
        distinct_doc_count.alias("documents")
    )

    doc_freq = F.col("documents")
    exceeds_max_docs = doc_freq > rules.max_line_documents
    meets_min_docs = doc_freq >= rules.min_line_documents
    exceeds_max_share = doc_freq > rules.max_line_share * F.col("host_documents")
    frequent_df = skew_safe_join(
        materialize(line_counts_df.filter(exceeds_max_docs | meets_min_docs)),
        host_counts_df,
        "host_key",
    )
    frequent_df = frequent_df.filter(exceeds_max_docs | exceeds_max_share).select(
        "host_key", "line"
    )

    matched_df = skew_safe_join(
        lines_df, materialize(frequent_df), ["host_key", "line"], "left_semi"
    )
    removals_df = materialize(
        matched_df.select("doc_id", "version", "line_no", "chars")
        .distinct()
        .groupBy("doc_id", "version")
        .agg(
            F.collect_list("line_no").alias("removed"),
            F.sum("chars").alias("removed_chars"),
        )
    )
    release_materialized(lines_df)
    return removals_df


def _explode_line_hashes(df: DataFrame, host: str) -> DataFrame:
    """Return one narrow row of hashes per non-blank line. ``chars`` includes the newline."""
    text = text_or_empty()
    stripped_text = remove_whitespace(text, ASCII_WHITESPACE.replace("\n", ""))
    normalized_df = with_columns_once(
        df, normal=F.regexp_replace(F.lower(stripped_text), "[0-9]+", "0")
    )
    hashed_lines = F.zip_with(
        F.split("normal", "\n"),
        F.split(text, "\n"),
        lambda line, raw_line: F.struct(
            F.when(line != "", F.xxhash64(line)).alias("line"),
            (F.length(raw_line) + 1).alias("chars"),
        ),
    )
    return (
        normalized_df.withColumns(
            {"host_key": F.xxhash64(host), "content": F.xxhash64("normal")}
        )
        .select("*", F.posexplode_outer(hashed_lines).alias("line_no", "hashed"))
        .select("doc_id", "version", "host_key", "content", "line_no", "hashed.*")
        .filter(F.col("line").isNotNull())
    )


def _remove_lines(text: Column, line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(line_numbers_col)
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: lines[line_no]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    text = text_or_empty()
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE)) != ""
    )

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "all_chars": F.length(text) + 1,
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": let(
                _hash_word_windows(words), _count_words_in_repeated_windows
            ),
        }
        return F.array(
            F.struct(
                *(metric.cast("long").alias(name) for name, metric in metrics.items())
            )
        )

    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    return df.select("*", F.inline_outer(let(split_words(text), compute_metrics)))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _hash_word_windows(words: Column) -> Column:
    """Return a 64-bit hash of each 8-word window by combining 1-, 2- and then 4-word hashes."""

    def double_window(hashes: Column, width: int) -> Column:
        def hash_adjacent_windows(window_hashes: Column) -> Column:
            count = F.greatest(F.size(window_hashes) - width, F.lit(0))
            left = F.slice(window_hashes, 1, count)
            right = F.slice(window_hashes, width + 1, count)
            return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

        return let(hashes, hash_adjacent_windows)

    return double_window(
        double_window(
            double_window(F.transform(words, lambda word: F.xxhash64(word)), 1), 2
        ),
        4,
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting to find duplicates in O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(_WINDOW_WORDS), F.get(starts, i + 1) - start
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    count = let(
        let(F.sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, count).otherwise(0)
