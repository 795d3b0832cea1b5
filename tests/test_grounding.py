"""Tests for grounding synthetic metrics in synthetic SQL, for small and large dashboards."""

import pytest

from metriclode.operators.answer_checks import check_metric_grounding
from metriclode.operators.statements import with_facts
from tests.support import NO_BROADCAST_CONF, configured, sum_shuffle_metric

IDENTIFIED_METRIC_SCHEMA = """prediction_id long, metric_no int, dashboard_id string, metric_id string,
    project_name string, dataset_name string, table_name string"""


@pytest.fixture
def ground(spark):
    def run(metrics, statements, **options):
        statements_df = spark.createDataFrame(
            statements, "report_id string, query_text string"
        )
        facts_df = with_facts(statements_df, "metric_items", "sources")
        return check_metric_grounding(
            spark.createDataFrame(metrics, IDENTIFIED_METRIC_SCHEMA),
            facts_df,
            **options,
        )

    with configured(spark, NO_BROADCAST_CONF):
        yield run


@pytest.mark.parametrize("options", [{}, {"max_names": 2}, {"max_names": 0}], ids=str)
def test_edge_cases_give_same_results_for_small_and_large_dashboards(ground, options):
    statements = [
        ("r", "SELECT SUM(x) AS Total FROM p.d.full"),
        (
            "r",
            "SELECT MAX(x) AS peak FROM d.short JOIN bare USING (x) JOIN q.e.full USING (x)",
        ),
        ("", "SELECT SUM(x) AS total"),
        ("plain", "SELECT 1"),
        ("broken", "SELECT SUM(x AS total FROM bare"),
        ("silent", None),
    ]
    expected_flags = {
        ("r", "TOTAL", "p", "d", "full"): (True, True, True),
        ("r", "peak", "p", "e", "full"): (True, True, False),
        ("r", "other", None, "", "full"): (True, False, True),
        ("r", "", "p", "d", "FULL"): (True, False, False),
        ("r", None, "any", "d", "short"): (True, False, True),
        ("r", None, "any", "e", "short"): (True, False, False),
        ("r", None, "any", "any", "bare"): (True, False, True),
        ("r", None, "*", "*", "full"): (True, False, False),
        ("r", None, None, None, None): (True, False, False),
        ("", "total", "", "", ""): (True, True, False),
        ("plain", "total", None, None, "bare"): (True, False, False),
        ("broken", "total", None, None, "bare"): (False, False, False),
        ("silent", None, None, None, None): (False, False, False),
        (None, "total", None, None, "bare"): (False, False, False),
    }
    metrics = [
        (1, metric_no, *metric) for metric_no, metric in enumerate(expected_flags)
    ]
    expected = [(*row[:4], *expected_flags[row[2:]]) for row in metrics]
    assert sorted(ground(metrics * 2, statements * 2, **options).collect()) == expected


def test_each_metric_is_shuffled_at_most_once(ground):
    statements = [
        (str(report_id), "SELECT SUM(x) AS m FROM p.d.t") for report_id in range(40)
    ]
    metrics = [(n // 10, n % 10, str(n // 10), "m", "p", "d", "t") for n in range(400)]
    assert sum_shuffle_metric(ground(metrics, statements)) <= len(metrics) + len(
        statements
    )


def test_handles_skewed_dashboard_with_many_names_and_predictions(ground):
    statements = [
        ("hot", f"SELECT SUM(x) AS m{n} FROM p.d{n}.t") for n in range(0, 4_000, 2)
    ]
    metrics = [(n, 1, "hot", f"m{n}", "p", f"d{n + 1}", "t") for n in range(3_000)]
    expected = [
        (*row[:4], True, n % 2 == 0, n % 2 == 1) for n, row in enumerate(metrics)
    ]
    assert sorted(ground(metrics, statements).collect()) == expected
