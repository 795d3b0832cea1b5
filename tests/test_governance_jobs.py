"""Tests for catalogue jobs that are stateful or have more than one valid output."""

from collections import defaultdict

from metriclode.plans import governance, governance_sql, steps_sql
from metriclode.sources.keyed_table import KeyedTable
from tests import plain_answers as plain
from tests.plain_sql import parse_statement
from tests.support import assert_same_rows, group_rows, select_fields, collect_rows


def is_value_in_column(value, rows, column):
    return value in ({row[column] for row in rows} - {None} or {None})


def test_consolidate_metrics(spark, data):
    consolidated = collect_rows(governance.consolidate_metrics(spark, data.dir))
    lineage = data.sql(steps_sql.METRIC_LINEAGE)
    assert_same_rows(select_fields(consolidated, *lineage[0]), lineage)
    assert len({row["consolidated_metric_id"] for row in consolidated} - {None}) == len(
        consolidated
    )

    def group_key(row):
        return row["dashboard_id"], row["base_metric_id"]

    variants = group_rows(data.sql(governance_sql.VARIANTS), group_key)
    for row in consolidated:
        assert is_value_in_column(
            row["metric_name"], variants[group_key(row)], "metric_name"
        )
        assert is_value_in_column(
            row["consolidated_sql_core"], variants[group_key(row)], "metric_sql_core"
        )


def test_build_governed_library(spark, data):
    result_df = governance.build_governed_library(spark, data.dir)
    library = collect_rows(result_df.withColumnRenamed("governed_sql_core", "logic"))
    usage = data.sql(steps_sql.METRIC_TYPES)
    assert_same_rows(select_fields(library, *usage[0]), usage)
    assert len({row["domain_metric_id"] for row in library}) == len(library)
    source_metrics = group_rows(
        data.sql(steps_sql.DOMAIN_METRICS),
        lambda row: (
            row["business_domain"],
            parse_statement(row["consolidated_sql_core"]).logic,
        ),
    )
    for row in library:
        for column in ("metric_name", "business_description"):
            assert is_value_in_column(
                row[column],
                source_metrics[row["business_domain"], row["logic"]],
                column,
            )


def test_semantic_matching_merges_groups_without_splitting_identical_logic(spark, data):
    key = ("business_domain", "logic", "dashboard_id", "consolidated_metric_id")
    matched = collect_rows(governance.match_metrics_by_meaning(spark, data.dir))
    assert_same_rows(
        select_fields(matched, *key),
        select_fields(data.sql(governance_sql.EQUIVALENT_METRICS), *key),
    )
    logic_groups = group_rows(
        matched, lambda row: (row["business_domain"], row["logic"])
    )
    assert all(
        len(group_rows(rows, "meaning_id")) == 1 for rows in logic_groups.values()
    )
    semantic_groups = group_rows(matched, "meaning_id")
    assert len(semantic_groups) < len(logic_groups)
    for rows in semantic_groups.values():
        assert rows[0]["spelling_count"] == len(group_rows(rows, "logic"))
        assert rows[0]["dashboard_count"] == len(group_rows(rows, "dashboard_id"))
        assert rows[0]["preferred_logic"] in group_rows(rows, "logic")


def test_each_suggestion_is_the_most_similar_core_metric(spark, data):
    def jaccard_similarity(left, right):
        a = set(parse_statement(left).tokens)
        b = set(parse_statement(right).tokens)
        return len(a & b) / len(a | b)

    metrics_by_type = group_rows(data.sql(steps_sql.METRIC_TYPES), "metric_type")
    core_metrics = group_rows(metrics_by_type["domain_core_metric"], "business_domain")
    suggestions = collect_rows(governance.suggest_core_metrics(spark, data.dir))
    assert sorted(
        (row["business_domain"], row["governed_sql_core"]) for row in suggestions
    ) == sorted(
        (row["business_domain"], row["logic"])
        for row in metrics_by_type["dashboard_specialized_metric"]
    )
    for row in suggestions:
        candidate_scores = {
            core["logic"]: score
            for core in core_metrics[row["business_domain"]]
            if (score := jaccard_similarity(row["governed_sql_core"], core["logic"]))
            >= 0.7
        }
        assert row["similarity"] == max(candidate_scores.values(), default=None)
        assert row["similarity"] == candidate_scores.get(row["suggested_sql_core"])


def test_upsert_dashboards_applies_changes_and_is_idempotent(spark, data, tmp_path):
    existing = {
        row["dashboard_id"]: row for row in data.sql(steps_sql.UNIQUE_DASHBOARDS)
    }
    expected = {
        key: row | {"change_kind": "unchanged"} for key, row in existing.items()
    }
    responses_with_summary = [
        r
        for r in plain.get_usable_answers(data, "identification")
        if plain.get_dashboard_summary(r) is not None
    ]
    for update in plain.dashboards(
        plain.get_latest_answers(responses_with_summary).values()
    ):
        old = existing.get(update["dashboard_id"])
        new = (old or update) | {
            column: value for column, value in update.items() if value is not None
        }
        change_kind = (
            "inserted" if old is None else "unchanged" if new == old else "updated"
        )
        expected[update["dashboard_id"]] = new | {"change_kind": change_kind}
    assert_same_rows(
        governance.upsert_dashboards(spark, data.dir, str(tmp_path)), expected.values()
    )
    expected_on_rerun = [
        row | {"change_kind": "unchanged"} for row in expected.values()
    ]
    assert_same_rows(
        governance.upsert_dashboards(spark, data.dir, str(tmp_path)), expected_on_rerun
    )


def expected_catalogue_entries(metrics):
    base_ids_by_key = defaultdict(set)
    for row in metrics:
        if row["dashboard_id"] is not None and row["metric_id"] is not None:
            base_ids_by_key[row["dashboard_id"], row["metric_id"]].add(
                row["base_metric_id"]
            )
    return {
        key: min(base_ids - {None}, default=None)
        for key, base_ids in base_ids_by_key.items()
    }


def test_merge_metric_catalog_applies_changes_and_is_idempotent(spark, data, tmp_path):
    responses_with_metrics = [
        r
        for r in plain.get_usable_answers(data, "identification")
        if plain.identified_metrics([r])
    ]
    latest_responses = plain.get_latest_answers(responses_with_metrics)
    old = expected_catalogue_entries(data.rows("saved_metrics"))
    new = expected_catalogue_entries(
        plain.identified_metrics(latest_responses.values())
    )

    def classify_change(key):
        if key[0] not in latest_responses:
            return "carried"
        if key in old and key in new:
            return "unchanged" if old[key] == new[key] else "regrouped"
        return "added" if key in new else "removed"

    key_columns = ["dashboard_id", "metric_id"]
    expected_changes = [
        dict(
            zip(key_columns, key),
            old_base_id=old.get(key),
            new_base_id=new.get(key),
            change_kind=classify_change(key),
        )
        for key in old | new
    ]
    assert_same_rows(
        governance.merge_metric_catalog(spark, data.dir, str(tmp_path)),
        expected_changes,
    )
    rerun_changes = collect_rows(
        governance.merge_metric_catalog(spark, data.dir, str(tmp_path))
    )
    assert {row["change_kind"] for row in rerun_changes} <= {"carried", "unchanged"}

    schema = "dashboard_id string, metric_id string, base_metric_id string"
    expected_catalogue = [
        dict(zip(key_columns, key), base_metric_id=base_id)
        for key, base_id in (old | new).items()
        if classify_change(key) != "removed"
    ]
    assert_same_rows(
        KeyedTable(spark, tmp_path / "stored_metrics", schema, key_columns).read(),
        expected_catalogue,
    )
