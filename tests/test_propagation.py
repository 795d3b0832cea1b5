"""Tests for label propagation on hand-built graphs and for its accuracy on holdout dashboards."""

from collections import Counter
from statistics import mean

import pytest

from metriclode.learning.propagation import propagate_business_domains, propagate_labels
from metriclode.plans import learning, mining
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    group_rows,
    select_fields,
    collect_rows,
)


def test_single_label_link_outweighs_hub_and_labels_reach_end_of_long_chain(spark):
    seeds = {f"s{i}": "common" if i < 30 else "usual" for i in range(50)}
    seeds |= {"r1": "rare", "r2": "rare", "lonely seed": "usual", "c0": "far"}
    links = [(node, "hub") for node in [*seeds][:52]] + [
        ("plain", "hub"),
        ("special", "hub"),
    ]
    links += [(node, "own") for node in ("r1", "r2", "special")] * 2
    links += [(f"c{i + offset}", f"link{i}") for i in range(200) for offset in (0, 1)]
    links += [
        ("island", "sand"),
        ("other island", "sand"),
        ("island", None),
        ("s1", None),
    ]
    with configured(spark, NO_BROADCAST_CONF):
        rows = propagate_labels(
            spark.createDataFrame(links, "node string, link string"),
            spark.createDataFrame([*seeds.items()], "node string, label string"),
            near_waves=2,
        ).collect()
    labels, confidence = ({row.node: row[i] for row in rows} for i in (1, 2))
    chain_labels = {f"c{i}": "far" for i in range(201)}
    assert labels == seeds | chain_labels | {"plain": "common", "special": "rare"}
    assert len(rows) == len(labels)
    assert all(
        (value == 1) == (node in seeds) and value > 0
        for node, value in confidence.items()
    )
    assert [confidence[f"c{i}"] for i in (1, 2, 3, 200)] == [0.5, 0.25, 0.125, 0.125]


def test_predicts_domain_for_exactly_the_reports_reachable_from_seeds(spark, data):
    rows = collect_rows(learning.propagate_business_domains(spark, data.dir))
    reads_by_table = group_rows(
        collect_rows(mining.extract_source_tables(spark, data.dir)), "source_table"
    )
    report_sets = [
        {row["report_id"] for row in reads} for reads in reads_by_table.values()
    ]
    reachable = {
        row["report_id"] for row in rows if row["label"] and not row["is_test"]
    }
    while (
        frontier := set().union(
            *(reports for reports in report_sets if reports & reachable)
        )
        - reachable
    ):
        reachable |= frontier
    for row in rows:
        is_reachable = row["report_id"] in reachable
        assert (
            (row["predicted_domain"] is not None)
            == (row["confidence"] > 0)
            == is_reachable
        )
    classified = collect_rows(mining.classify_business_domain(spark, data.dir))
    labels = [
        r | {"label": r["business_domain"] if r["hits"] else None} for r in classified
    ]
    assert_same_rows(
        select_fields(rows, "report_id", "label"),
        select_fields(labels, "report_id", "label"),
    )


def test_holdout_accuracy_beats_majority_class_baseline(spark, data_root):
    rows = collect_rows(
        learning.propagate_business_domains(spark, str(data_root / "sf0.1"))
    )
    by_holdout = group_rows((row for row in rows if row["label"]), "is_test")
    majority_label = Counter(row["label"] for row in by_holdout[False]).most_common(1)[
        0
    ][0]
    by_correctness = group_rows(
        by_holdout[True], lambda row: row["label"] == row["predicted_domain"]
    )
    baseline = mean(row["label"] == majority_label for row in by_holdout[True])
    assert len(by_correctness[True]) / len(by_holdout[True]) > baseline + 0.5
    correct_confidence, incorrect_confidence = (
        mean(row["confidence"] for row in by_correctness[key]) for key in (True, False)
    )
    assert correct_confidence > incorrect_confidence


@pytest.mark.parametrize("hidden_label", ["hr", "sales"])
def test_holdout_labels_are_not_propagated(spark, hidden_label):
    # The MD5 hash of "a" starts with 0, so that report is in the holdout set.
    reports = [("a", hidden_label, 1), ("b", "finance", 1), ("c", "other", 0)]
    classified_df = spark.createDataFrame(
        reports, ["report_id", "business_domain", "hits"]
    )
    reads = [("b", "t"), ("a", "t"), ("a", "u"), ("c", "u")]
    sources_df = spark.createDataFrame(reads, "report_id string, source_table string")
    rows = collect_rows(propagate_business_domains(classified_df, sources_df))
    assert [row["predicted_domain"] for row in rows] == ["finance"] * 3
