"""Link metrics that measure the same concept with different SQL across dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import fingerprint, let, with_columns_once
from metriclode.functions.metric_rules import PERIODS
from metriclode.functions.metric_wording import is_generated_alias
from metriclode.functions.sql_columns import column_names
from metriclode.functions.sql_outline import AGGREGATES, BRACKETED, sql_outline
from metriclode.functions.sql_text import string_literals
from metriclode.learning import linkage
from metriclode.learning.models import unanimous_label
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.standardization import with_logic
from metriclode.sources.workspace import materialize

COMPARISON_LEVELS = {"calculation": 1, "wording": 1, "alias": 1, "source": 2}

_KEY_COLUMNS = ["dashboard_id", "metric_id", "metric_sql_core"]
_MATCHED_COLUMNS = ["matched_dashboard_id", "matched_metric_id", "matched_sql_core"]

# Matches conditions, later CASE branches and window clauses, which select rows but do not define
# what is measured.
_ROW_SELECTION_CLAUSE = (
    rf"""(?s)(?:(?<=\bif \(|\bcountif \()"\d++"|\b(?=over\b))(?:[^,()]++|{BRACKETED})*+"""
    r"|(?<=\bcase )when .*? then | (?:(?<!case )when|else) .*?(?= end\b)"
)
_OPERATION = rf"\b(?:{'|'.join(AGGREGATES)}|distinct)\b"
# Stop words that do not change the concept of a metric name, and synonyms for each aggregation.
_STOP_WORDS = [
    *PERIODS,
    *" ".join(PERIODS.values()).split(),
    *"adjusted and combined cumulative of overall running sum total".split(),
]
_SYNONYMS = {
    "average": "avg|mean",
    "count": "distinct|number|unique",
    "max": "highest|maximum|peak",
    "min": "lowest|minimum",
    "ratio": "per",
}


def build_metric_records(metrics: DataFrame) -> DataFrame:
    """Materialize one record per distinct dashboard, alias and expression that has a ``logic``.

    In addition to the columns required by :mod:`metriclode.learning.linkage`, each record passes
    through the ``label`` assigned by earlier runs. The comparison fields are:

    - ``calculation``: the aggregate and its input columns, ignoring filters;
    - ``wording``: the tokens of the name (falling back to the alias), without periods and segments;
    - ``alias``: the alias itself, unless it is auto-generated;
    - ``source``: the dataset and, as a second level, the table.
    """

    def non_blank_mode(name: str) -> Column:
        return F.mode(F.nullif(F.trim(name), F.lit("")), deterministic=True).alias(name)

    metadata_aggs = (
        non_blank_mode(name) for name in ("metric_name", "dataset_name", "table_name")
    )
    label = unanimous_label("base_metric_id")
    deduplicated = (
        metrics.dropna(subset=_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(label, *metadata_aggs)
    )
    metrics_with_logic = materialize(with_logic(deduplicated, "metric_sql_core"))

    logic = F.col("logic")
    logic_features = (
        metrics_with_logic.select(logic)
        .distinct()
        .withColumns(
            {
                "calculation": let(
                    F.regexp_replace(sql_outline(logic), _ROW_SELECTION_CLAUSE, ""),
                    _calculation_key,
                ),
                "segment_words": _tokenize(F.array_join(string_literals(logic), " ")),
            }
        )
    )
    alias = F.when(~is_generated_alias(F.col("metric_id")), F.col("metric_id"))
    enriched = skew_safe_join(metrics_with_logic, materialize(logic_features), "logic")
    normalized_name = F.array_join("words", " ")
    for canonical, synonyms in _SYNONYMS.items():
        normalized_name = F.regexp_replace(
            normalized_name, rf"\b(?:{synonyms})\b", canonical
        )
    subject_words = F.array_except(
        _tokenize(normalized_name), F.concat("segment_words", F.lit(_STOP_WORDS))
    )
    return materialize(
        with_columns_once(
            enriched, words=_tokenize(F.coalesce("metric_name", alias))
        ).select(
            *_KEY_COLUMNS,
            "label",
            F.unhex(fingerprint(*_KEY_COLUMNS)).alias("record"),
            F.col("dashboard_id").alias("owner"),
            logic.alias("form"),
            F.array("calculation").alias("calculation"),
            F.array(let(subject_words, _subject_key)).alias("wording"),
            F.array(F.array_join(_tokenize(alias), " ")).alias("alias"),
            F.array("dataset_name", "table_name").alias("source"),
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), 0)


def _word_set_key(words: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def _subject_key(words: Column) -> Column:
    """Build a comparison key from name tokens, or null if empty. Order matters only for ratios."""
    ratio_key = F.array_join(F.array_remove(words, "ratio"), " / ")
    key = F.when(F.array_contains(words, "ratio"), ratio_key).otherwise(
        _word_set_key(words)
    )
    return F.when(key != "", key)


def _calculation_key(measured: Column) -> Column:
    """Build a comparison key from an expression's aggregates and columns.

    Column order matters only for ratios, and a sum divided by a count is treated as an average.
    """
    normalized = F.regexp_replace(measured, r"\bcountif\b", "count")
    normalized = F.regexp_replace(
        normalized, r"\bapprox_count_distinct\b", "count distinct"
    )
    aggregates = _word_set_key(F.regexp_extract_all(normalized, F.lit(_OPERATION), 0))
    has_division = measured.rlike(r"/ \D|\bsafe_divide\b")

    def build_key(columns: Column) -> Column:
        operation = F.when(has_division & (aggregates == "count sum"), "avg").otherwise(
            aggregates
        )
        ratio_key = F.when(
            has_division & (F.size(columns) > 1), F.array_join(columns, " / ")
        )
        return ratio_key.otherwise(F.concat_ws(": ", operation, _word_set_key(columns)))

    return let(column_names(measured), build_key)


def fit(records: DataFrame) -> linkage.LinkageModel:
    """Fit a linkage model to the agreement patterns of all eligible record pairs."""
    return linkage.fit_linkage(
        linkage.count_patterns(records, COMPARISON_LEVELS), [*COMPARISON_LEVELS]
    )


def link_records(records: DataFrame, model: linkage.LinkageModel) -> DataFrame:
    """Return each record with the key columns of its best match, or nulls if it is unmatched."""
    partner_keys = records.select("record", *_KEY_COLUMNS).toDF(
        "partner", *_MATCHED_COLUMNS
    )
    links = skew_safe_join(
        materialize(linkage.find_best_matches(records, model)), partner_keys, "partner"
    )
    linked = records.join(links.hint("merge"), "record", "left")
    return linked.select(*_KEY_COLUMNS, "label", *_MATCHED_COLUMNS, "match_probability")
