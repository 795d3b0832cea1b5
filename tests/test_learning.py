"""Held-out accuracy on the largest tables, and behaviour with little or nothing to learn from."""

import hashlib
import math
from collections import Counter
from statistics import fmean, median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from metriclode.learning import business_domain, governance_issue, job_cost, topics
from metriclode.learning.topics import discover_topics
from metriclode.plans import extraction_sql, governance_sql, learning
from metriclode.sources.workspace import materialize
from metriclode.vocabulary import BUSINESS_DOMAINS, GOVERNANCE_ISSUES
from tests.plain_answers import get_nested
from tests.plain_sql import readable_runs
from tests.support import (
    NO_BROADCAST_CONF,
    Dataset,
    assert_same_rows,
    configured,
    group_rows,
    select_fields,
    collect_rows,
)


@pytest.fixture(scope="module")
def large(data_root):
    return Dataset(data_root / "sf0.1")


def held_out(key):
    return key is not None and hashlib.md5(key.encode()).hexdigest()[0] in "012"


def get_unanimous_value(rows, name, allowed=None):
    values = {row[name] for row in rows}
    return (
        values.pop() if len(values) == 1 and values <= set(allowed or values) else None
    )


def expected_labels(rows, key, name, allowed=None):
    return [
        dict(
            zip(key, values),
            label=get_unanimous_value(group, name, allowed),
            is_test=held_out(values[0]),
        )
        for values, group in group_rows(
            rows, lambda row: tuple(row[n] for n in key)
        ).items()
        if None not in values
    ]


def split(rows):
    sides = group_rows(
        [row for row in rows if row.get("label", "") is not None], "is_test"
    )
    return sides[False], sides[True]


def expected_domain_labels(data):
    named = group_rows(data.rows("saved_dashboards"), "dashboard_id")
    everyone = (
        named.keys() | group_rows(data.rows("saved_metrics"), "dashboard_id").keys()
    ) - {None}
    return {
        key: get_unanimous_value(named[key], "business_domain", BUSINESS_DOMAINS)
        for key in everyone
    }


def test_business_domain_beats_the_commonest_label(spark, large):
    rows = collect_rows(learning.learn_business_domain(spark, large.dir))
    assert {
        row["dashboard_id"]: row["label"] for row in rows
    } == expected_domain_labels(large)
    assert {row["predicted_domain"] for row in rows} <= set(BUSINESS_DOMAINS)
    training, test = split(rows)
    ((commonest, _),) = Counter(row["label"] for row in training).most_common(1)
    accuracy = fmean(row["predicted_domain"] == row["label"] for row in test)
    assert accuracy >= fmean(row["label"] == commonest for row in test) + 0.4


def test_governance_issue_scores_well_and_its_saved_model_works(spark, large, tmp_path):
    rows = collect_rows(
        learning.learn_governance_issue(spark, large.dir, str(tmp_path))
    )
    key = ("dashboard_id", "metric_sql_core")
    labels = expected_labels(
        large.rows("saved_metrics"), key, "governance_issue", GOVERNANCE_ISSUES
    )
    assert_same_rows(select_fields(rows, *labels[0]), labels)
    pairs = [(row["label"], row["predicted_issue"]) for row in split(rows)[1]]
    f1_scores = [
        2 * pairs.count((issue, issue)) / sum(pair.count(issue) for pair in pairs)
        for issue in GOVERNANCE_ISSUES
    ]
    assert fmean(f1_scores) >= 0.7

    model = PipelineModel.load(str(tmp_path / "governance_issue_model"))
    unseen = {
        "SUM(CASE WHEN colour = 'teal' THEN area END)": "hardcoded_logic",
        "MAX(area)": "none",
    }
    metrics = spark.createDataFrame(
        [(core,) for core in unseen], "metric_sql_core string"
    )
    assert dict(governance_issue.predict(model, metrics).collect()) == unseen


def test_base_metric_is_mostly_exact(spark, large):
    rows = collect_rows(learning.learn_base_metric(spark, large.dir))
    key = ("dashboard_id", "metric_id", "metric_sql_core")
    labels = expected_labels(large.rows("saved_metrics"), key, "base_metric_id")
    assert_same_rows(select_fields(rows, *labels[0]), labels)
    training, test = split(rows)
    seen = {row["label"] for row in training}
    assert {row["predicted_base_id"] for row in rows} <= seen | {None}
    assert (
        fmean(r["predicted_base_id"] == r["label"] for r in test if r["label"] in seen)
        >= 0.65
    )


def test_complexity_score_beats_the_median(spark, large):
    rows = collect_rows(learning.learn_complexity_score(spark, large.dir))
    scores = {
        r["dashboard_id"]: r["complexity_score"]
        for r in large.sql(governance_sql.GOVERNANCE_REPORT)
    }
    reports = {report for report, _ in readable_runs(large)}
    assert {row["report_id"]: row["label"] for row in rows} == {
        r: scores.get(r) for r in reports
    }
    assert all(1 <= row["predicted_score"] <= 10 for row in rows)
    training, test = split(rows)
    guess = median(row["label"] for row in training)
    error = fmean(abs(row["predicted_score"] - row["label"]) for row in test)
    assert error <= 0.85 * fmean(abs(guess - row["label"]) for row in test)


def test_job_cost_beats_the_median(spark, large):
    rows = collect_rows(learning.learn_job_cost(spark, large.dir))
    jobs = large.sql(
        f"""SELECT job_id, report_id, total_slot_ms, md5(report_id) < '3' AS is_test
        FROM ({extraction_sql.JOB_HISTORY})
        WHERE report_id IS NOT NULL AND query_text IS NOT NULL AND total_slot_ms > 0"""
    )
    assert_same_rows(select_fields(rows, *jobs[0]), jobs)
    training, test = split(rows)
    guess = median(row["total_slot_ms"] for row in training)
    error = fmean(
        abs(math.log(row["predicted_slot_ms"] / row["total_slot_ms"])) for row in test
    )
    assert error <= 0.6 * fmean(
        abs(math.log(guess / row["total_slot_ms"])) for row in test
    )


def test_topics_follow_the_domains_they_never_saw(spark, large):
    rows = collect_rows(learning.discover_dashboard_topics(spark, large.dir))
    everyone = group_rows(large.rows("saved_metrics"), "dashboard_id").keys() - {None}
    assert sorted(row["dashboard_id"] for row in rows) == sorted(everyone)
    labels = expected_domain_labels(large)
    agreeing = 0
    labelled = 0
    for number, members in group_rows(rows, "topic_no").items():
        (terms,) = {tuple(row["topic_terms"]) for row in members}
        assert number in range(30) and len(terms) == len(set(terms)) <= 5
        votes = Counter(filter(None, (labels[row["dashboard_id"]] for row in members)))
        agreeing = agreeing + max(votes.values(), default=0)
        labelled = labelled + votes.total()
    assert agreeing / labelled >= 0.6


def test_topics_are_refined_until_no_dashboard_moves(spark):
    # Dashboards on an arc, with both seeds at one end: the border takes many steps to the middle.
    weights = F.array(F.cos(F.col("id") / 800), F.sin(F.col("id") / 800))
    arc = spark.range(0, 1_200, 5).select("id", F.posexplode(weights))
    vectors = arc.selectExpr(
        "id AS dashboard_id", "pos AS word", "ceil(col * 1e4) AS weight"
    )
    seeds = spark.createDataFrame([(0, 0), (40, 1)], "dashboard_id long, topic_no int")
    assigned = topics._run_kmeans(vectors, seeds)
    assert_same_rows(
        topics._assign_topics(vectors, topics._compute_centroids(vectors, assigned)),
        assigned,
    )
    assert assigned.filter("topic_no = 0").count() == pytest.approx(120, abs=1)


def test_rounds_store_no_tables_and_end_where_joined_centres_do(spark, monkeypatch):
    def store(rows):
        stored.append(rows)
        return materialize(rows)

    def refined():
        stored.clear()
        seeds = spark.createDataFrame(
            [(0, 0), (2, 1)], "dashboard_id long, topic_no int"
        )
        return collect_rows(topics._run_kmeans(vectors, seeds))

    stored = []
    monkeypatch.setattr(topics, "materialize", store)
    # Topics spread along a chain. Dashboard 1 is a tie, and 99 shares no word with any other.
    chain = [
        (no, f"w{no + step}", 7_072) for no in [*range(5), 99] for step in range(2)
    ]
    vectors = spark.createDataFrame(
        chain, "dashboard_id long, word string, weight long"
    )
    assigned = refined()
    assert len(stored) <= 2
    assert dict(row.values() for row in assigned) == {0: 0, 1: 0, 2: 1, 3: 1, 4: 1}
    monkeypatch.setattr(topics, "_MAX_BROADCAST_WEIGHTS", 0)
    assert_same_rows(refined(), assigned)
    assert len(stored) > 2


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_business_domain,
        learning.learn_governance_issue,
        learning.learn_base_metric,
        learning.learn_complexity_score,
        learning.learn_job_cost,
        learning.discover_dashboard_topics,
    ],
    ids=lambda job: job.__name__,
)
def test_held_out_labels_and_row_order_change_no_prediction(spark, tiny, tmp_path, job):
    def relabelled(table, **labels):
        rows = reversed(tiny.rows(table))
        return [row | labels if held_out(row["dashboard_id"]) else row for row in rows]

    log = tiny.rows("job_log")[::-1]
    for details in filter(None, (get_nested(row, "payload", "job") for row in log)):
        labels = group_rows(get_nested(details, "config", "labels") or [], "key")[
            "report_id"
        ]
        if held_out(get_nested(labels, 0, "value")) and get_nested(
            details, "stats", "total_slot_ms"
        ):
            details["stats"]["total_slot_ms"] *= 1_000

    other = tiny.copy_with(
        tmp_path,
        job_log=log,
        saved_dashboards=relabelled("saved_dashboards", business_domain="hr"),
        saved_metrics=relabelled(
            "saved_metrics",
            governance_issue="anti_pattern",
            base_metric_id="x",
            complexity_score="10",
        ),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        changed = collect_rows(job(spark, other.dir).drop("label", "total_slot_ms"))
    assert_same_rows(changed, job(spark, tiny.dir).drop("label", "total_slot_ms"))


def test_a_rare_word_decides_a_domain_among_thousands_of_common_ones(spark, tmp_path):
    common = spark.range(40_000).selectExpr(
        "string(id % 10) dashboard_id", "hex(id div 10) word"
    )
    words = common.union(spark.createDataFrame([("0", "payslip"), ("new", "payslip")]))
    training = spark.range(10).selectExpr(
        "string(id) dashboard_id", "IF(id < 4, 'hr', 'sales') label"
    )
    business_domain.fit(training, words, str(tmp_path))
    unseen = spark.createDataFrame([("new",), ("wordless",)], "dashboard_id string")
    predicted = business_domain.predict(
        spark.read.parquet(str(tmp_path)), unseen, words
    )
    assert dict(predicted.collect()) == {"new": "hr", "wordless": "sales"}


def test_a_rarely_read_table_has_its_own_cost(spark, tmp_path):
    jobs = spark.range(1_200).selectExpr(
        "printf('SELECT 1 FROM t%03d', id % 400) query_text",
        "'pool' reservation",
        "double(id % 400 % 7) label",
    )
    featured = job_cost.with_features(jobs.withColumn("expected", jobs.label))
    job_cost.fit(featured, str(tmp_path))
    model = job_cost.CostModel.load(spark, str(tmp_path))
    for expected, slot_ms in job_cost.predict(model, featured).collect():
        assert math.log(slot_ms) == pytest.approx(expected, abs=0.05)


def test_a_small_subject_area_keeps_its_own_words(spark):
    metrics = spark.range(1_000).selectExpr(
        "string(id) dashboard_id",
        "IF(id < 2, 'beehive', 'invoice') metric_id",
        "'' metric_sql_core",
        "'' table_name",
        "'' dashboard_name",
    )
    with configured(spark, NO_BROADCAST_CONF):
        rows = collect_rows(discover_topics(metrics, metrics, topics=2))
    sizes = Counter(tuple(row["topic_terms"]) for row in rows)
    assert sizes == {("beehive",): 2, ("invoice",): 998}


def test_fallbacks_when_everything_is_held_out(spark, tiny, tmp_path):
    def only_held_out(table):
        return [row for row in tiny.rows(table) if held_out(row["dashboard_id"])]

    tables = {
        name: only_held_out(name) for name in ("saved_dashboards", "saved_metrics")
    }
    data = tiny.copy_with(tmp_path, **tables)
    for job, fallback in [
        (learning.learn_business_domain, "other"),
        (learning.learn_governance_issue, "none"),
        (learning.learn_base_metric, None),
        (learning.learn_complexity_score, 1.0),
    ]:
        assert {row[-1] for row in job(spark, data.dir).collect()} == {fallback}
