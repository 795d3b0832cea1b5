"""Tests for record linkage against brute-force pairwise comparison and ground-truth labels."""

import random
from dataclasses import asdict
from functools import reduce
from itertools import combinations, takewhile
from statistics import mean

import numpy as np
import pytest

from metriclode.learning import linkage, metric_links
from metriclode.plans import learning
from metriclode.sources.tables import read_table
from metriclode.sources.workspace import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    group_rows,
    select_fields,
    collect_rows,
    sum_shuffle_metric,
)

COMPARISON_LEVELS = {"x": 2, "y": 1, "z": 1}
MODEL = linkage.LinkageModel(
    0.05,
    {"x": [0.1, 0.3, 0.6], "y": [0.2, 0.8], "z": [0.35, 0.65]},
    {"x": [0.9, 0.08, 0.02], "y": [0.95, 0.05], "z": [0.8, 0.2]},
)
KEY_COLUMNS = ("dashboard_id", "metric_id", "metric_sql_core")
MATCHED_COLUMNS = ("matched_dashboard_id", "matched_metric_id", "matched_sql_core")

# Hand-labelled metric variants as (name, expression) pairs, grouped by concept.
CONCEPTS = [
    [
        ("Total Tolls", "SUM(t.tolls)"),
        ("Ytd Tolls", "SUM(IF(is_ytd, tolls, 0))"),
        (
            "North Tolls",
            "ROUND(SUM(CASE WHEN zone = 'north' THEN tolls ELSE fines END), 2)",
        ),
        (None, "SUM(SUM(tolls)) OVER (ORDER BY MIN(day))"),
    ],
    [("Avg Tolls", "AVG(tolls)"), ("Mean Tolls", "SUM(tolls) / COUNT(*)")],
    [("Peak Tolls", "MAX(tolls)"), ("Highest Tolls", "COALESCE(MAX(tolls), 0)")],
    [
        ("Van Count", "COUNT(DISTINCT van_id)"),
        ("Unique Van", "APPROX_COUNT_DISTINCT(van_id)"),
    ],
    [
        ("Tolls Per Trips", "SAFE_DIVIDE(SUM(tolls), SUM(trips))"),
        (
            "Tolls Trips Ratio",
            "CASE WHEN SUM(trips) <> 0 THEN SUM(tolls) / SUM(trips) END",
        ),
    ],
    [
        ("Trips Per Tolls", "SUM(trips) / SUM(tolls)"),
        (None, "SUM(trips) / NULLIF(SUM(tolls), 0)"),
    ],
    [("Total Fines", "SUM(fines)")],
]


def get_comparison_pattern(left: dict, right: dict) -> tuple[int, ...] | None:
    def agreement_level(field: str) -> int:
        key_pairs = zip(left[field], right[field])
        return len(
            [
                *takewhile(
                    lambda pair: pair[0] == pair[1] and pair[0] is not None, key_pairs
                )
            ]
        )

    is_eligible = left["owner"] != right["owner"] and left["form"] != right["form"]
    return tuple(map(agreement_level, COMPARISON_LEVELS)) if is_eligible else None


@pytest.mark.parametrize(("spread", "config"), [(2, NO_BROADCAST_CONF), (12, {})])
def test_pattern_counts_and_best_matches_equal_brute_force(spark, spread, config):
    rng = random.Random(spread)
    rows = [
        {"record": i, "owner": rng.choice("aaabc"), "form": rng.choice("aaabc")}
        | {
            f: rng.choices([None, *range(spread)], k=level)
            for f, level in COMPARISON_LEVELS.items()
        }
        for i in range(150)
    ]
    counts = np.zeros((3, 2, 2))
    probabilities = MODEL.probabilities()
    best_matches = []
    for pattern in filter(
        None, (get_comparison_pattern(*pair) for pair in combinations(rows, 2))
    ):
        counts[pattern] += 1
    for row in rows:
        patterns = (
            (get_comparison_pattern(row, other), other["record"]) for other in rows
        )
        if candidates := [
            (-probabilities[p], match_id) for p, match_id in patterns if p and any(p)
        ]:
            neg_probability, match_id = min(candidates)
            best_matches.append(
                {
                    "record": row["record"],
                    "partner": match_id,
                    "match_probability": -neg_probability,
                }
            )

    fields_ddl = ", ".join(f"{field} array<int>" for field in COMPARISON_LEVELS)
    records_df = spark.createDataFrame(
        rows, f"record int, owner string, form string, {fields_ddl}"
    )
    with configured(spark, config):
        assert (
            linkage.count_patterns(records_df, COMPARISON_LEVELS).tolist()
            == counts.tolist()
        )
        assert_same_rows(
            linkage.find_best_matches(records_df, MODEL, lots=1), best_matches
        )
    match_probabilities_df = linkage.find_best_matches(records_df, MODEL).drop(
        "partner"
    )
    assert_same_rows(
        match_probabilities_df,
        select_fields(best_matches, "record", "match_probability"),
    )


def test_records_are_shuffled_once_per_field_not_per_pattern(spark, monkeypatch):
    def materialize_spy(df):
        materialized_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    materialized_counts = []
    monkeypatch.setattr(linkage, "materialize", materialize_spy)
    field_exprs = (
        f"array_repeat(id div 2, {level}) {field}"
        for field, level in COMPARISON_LEVELS.items()
    )
    paired_records_df = spark.range(400).selectExpr(
        "id record", "id owner", "id form", *field_exprs
    )
    links_df = linkage.find_best_matches(paired_records_df, MODEL)
    assert {row.record: row.partner for row in links_df.collect()} == {
        i: i ^ 1 for i in range(400)
    }
    # Allow two rows per record and field: the record itself and one candidate match.
    assert (
        sum_shuffle_metric(links_df) + sum(materialized_counts)
        <= 2 * len(COMPARISON_LEVELS) * 400
    )


def test_hot_key_records_are_spread_across_blocks(spark):
    records_df = spark.range(400).selectExpr(
        "id record",
        "id owner",
        "id form",
        "array(0, id div 2) x",
        "array(0) y",
        "array(id) z",
    )
    blocked_df, _ = linkage._assign_blocks(records_df, COMPARISON_LEVELS)
    blocks = group_rows(
        collect_rows(blocked_df.select("home", "record").distinct()), "home"
    )
    assert max(map(len, blocks.values())) == 2
    counts = linkage.count_patterns(records_df, COMPARISON_LEVELS)
    assert (counts[2, 1, 0], counts[1, 1, 0], counts.sum()) == (200, 79_600, 79_800)


def test_em_recovers_mixture_parameters_from_pattern_counts():
    m_probs, u_probs = (
        reduce(np.multiply.outer, map(np.array, field_probs.values()))
        for field_probs in (MODEL.among_matches, MODEL.among_others)
    )
    counts = 1e9 * (MODEL.match_share * m_probs + (1 - MODEL.match_share) * u_probs)
    fitted = linkage.LinkageModel(
        **asdict(linkage.fit_linkage(counts, [*COMPARISON_LEVELS]))
    )
    assert fitted.match_share == pytest.approx(MODEL.match_share, abs=1e-3)
    assert fitted.probabilities() == pytest.approx(MODEL.probabilities(), abs=5e-3)


@pytest.fixture(scope="module")
def large(spark, data_root):
    metrics_df = read_table(spark, str(data_root / "sf0.1"), "saved_metrics")
    records_df = metric_links.build_metric_records(metrics_df)
    return records_df, metric_links.fit(records_df)


def test_precision_and_recall_against_unseen_labels(large):
    records = {tuple(map(row.get, KEY_COLUMNS)): row for row in collect_rows(large[0])}
    probabilities = {True: [], False: []}
    for link in collect_rows(metric_links.link_records(*large)):
        record, match = (
            records.get(tuple(map(link.get, columns)))
            for columns in (KEY_COLUMNS, MATCHED_COLUMNS)
        )
        assert not match or (
            record["owner"] != match["owner"] and record["form"] != match["form"]
        )
        if (
            match
            and record["label"]
            and match["label"]
            and link["match_probability"] >= 0.5
        ):
            probabilities[record["label"] == match["label"]].append(
                link["match_probability"]
            )
    linkable_count = sum(
        any(
            record["owner"] != other["owner"] and record["form"] != other["form"]
            for other in group
        )
        for label, group in group_rows(records.values(), "label").items()
        for record in group * (label is not None)
    )
    true_positives = probabilities[True]
    false_positives = probabilities[False]
    assert (
        len(true_positives)
        > 0.75 * max(len(true_positives) + len(false_positives), linkable_count)
        > 7_500
    )
    assert mean(true_positives) > mean(false_positives) + 1e-4


def test_model_generalizes_to_hand_labelled_variants(spark, large):
    rows = [
        (
            f"{concept_idx}-{variant_idx}",
            "c_0a1",
            None,
            name,
            sql_core,
            "mart",
            f"table_{variant_idx}",
        )
        for concept_idx, variants in enumerate(CONCEPTS)
        for variant_idx, (name, sql_core) in enumerate(variants)
    ]
    columns = (
        *KEY_COLUMNS[:2],
        "base_metric_id",
        "metric_name",
        KEY_COLUMNS[2],
        "dataset_name",
        "table_name",
    )
    metrics_df = spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in columns)
    )
    links = collect_rows(
        metric_links.link_records(
            metric_links.build_metric_records(metrics_df), large[1]
        )
    )
    correct_links = [
        link
        for link in links
        if link["dashboard_id"][0] == link["matched_dashboard_id"][0]
    ]
    confident_links = [link for link in links if link["match_probability"] >= 0.5]
    # Every variant except the singleton links to its own concept. Unnamed variants may score
    # below the match threshold.
    assert len(correct_links) == len(rows) - 1
    assert all(link in correct_links for link in confident_links) and len(
        confident_links
    ) >= 0.75 * len(correct_links)


def test_links_are_independent_of_labels_and_row_order(spark, tiny, tmp_path):
    unlabelled = [
        row | {"base_metric_id": None} for row in reversed(tiny.rows("saved_metrics"))
    ]
    links = collect_rows(learning.link_metric_records(spark, tiny.dir))
    modified_data = tiny.copy_with(tmp_path, saved_metrics=unlabelled)
    actual_df = learning.link_metric_records(spark, modified_data.dir)
    assert_same_rows(actual_df, (link | {"label": None} for link in links))
