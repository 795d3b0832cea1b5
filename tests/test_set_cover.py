"""Test greedy set cover against a sequential Python reference implementation."""

import random

import pytest

from metriclode.operators.set_cover import greedy_cover
from metriclode.plans import governance, governance_sql
from tests.support import NO_BROADCAST_CONF, assert_same_rows, configured, group_rows

PAIR_SCHEMA = "group string, choice string, element int"


def reference_greedy_cover(pairs):
    for group, group_pairs in group_rows(
        {p for p in pairs if None not in p}, lambda p: p[0]
    ).items():
        subsets = {
            key: {p[2] for p in rows}
            for key, rows in group_rows(group_pairs, lambda p: p[1]).items()
        }
        universe, covered, step = {pair[2] for pair in group_pairs}, set(), 0
        while covered != universe:
            negated_gain, choice = min(
                (-len(subsets[key] - covered), key) for key in subsets
            )
            covered, step = covered | subsets[choice], step + 1
            coverage = len(covered) / len(universe)
            yield group, step, choice, len(subsets[choice]), -negated_gain, len(
                covered
            ), coverage


def assert_matches_greedy_cover(df, pairs):
    assert_same_rows(
        df, (dict(zip(df.columns, row)) for row in reference_greedy_cover(pairs))
    )


def test_library_rollout_matches_reference(spark, data):
    metrics = data.sql(governance_sql.EQUIVALENT_METRICS)
    pairs = [
        (row["business_domain"], row["logic"], row["dashboard_id"]) for row in metrics
    ]
    assert_matches_greedy_cover(governance.plan_library_rollout(spark, data.dir), pairs)


@pytest.mark.parametrize(("task_pairs", "config"), [(0, {}), (60, NO_BROADCAST_CONF)])
def test_multi_pass_cover_matches_sequential_greedy(spark, task_pairs, config):
    rng = random.Random(task_pairs)
    pairs = [("random", f"c{int(rng.paretovariate(0.4))}", i % 150) for i in range(400)]
    pairs += [
        ("chain", "😀�zZ"[i % 4] + str(i // 4), i + k) for i in range(8) for k in (0, 1)
    ]
    pairs += [("ties", f"c{i}", i // 2) for i in range(200)] * 2
    pairs += [(None, "c", 1), ("ties", None, 1_000), ("ties", "c", None)]
    with configured(spark, config):
        assert_matches_greedy_cover(
            greedy_cover(spark.createDataFrame(pairs, PAIR_SCHEMA), task_pairs), pairs
        )
