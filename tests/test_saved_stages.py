"""Test jobs that read persisted upstream outputs against Python reference implementations."""

import re
from collections import Counter
from functools import cache

import pyarrow.parquet as pq

from metriclode.plans import batches, governance
from metriclode.vocabulary import CORE_METRIC, SPECIALIZED_METRIC
from tests import plain_answers as plain
from tests.plain_sql import Statement, readable_runs, parse_statement
from tests.support import (
    assert_same_rows,
    group_rows,
    select_fields,
    read_jsonl_folder,
    collect_rows,
)


def empty_strings_to_null(rows):
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def make_domain_lookup(dashboards):
    by_id = group_rows(dashboards, "dashboard_id")
    return lambda key: {
        row["business_domain"] for row in by_id[key] if key is not None
    } - {None}


def expected_library_members(consolidated, dashboards):
    get_domains = make_domain_lookup(dashboards)
    return {
        (domain, logic, row["dashboard_id"], row["consolidated_metric_id"])
        for row in consolidated
        if (logic := parse_statement(row["consolidated_sql_core"]).logic)
        for domain in get_domains(row["dashboard_id"])
    }


def test_downstream_jobs_run_on_saved_ingest_outputs(spark, data, tmp_path):
    identification_answers = plain.get_usable_answers(data, "identification")
    dashboards = empty_strings_to_null(plain.dashboards(identification_answers))
    consolidated = empty_strings_to_null(
        plain.consolidated_metrics(plain.get_usable_answers(data, "consolidation"))
    )
    dashboards_by_id = group_rows(dashboards, "dashboard_id")
    counts = Counter()
    for metric in empty_strings_to_null(
        plain.identified_metrics(identification_answers)
    ):
        key, sql_core = (
            metric["dashboard_id"],
            Statement(metric["sql_logic"]).first_aggregate,
        )
        counts["consolidation", key, sql_core] += max(len(dashboards_by_id[key]), 1)
    for metric in consolidated:
        for row in dashboards_by_id[metric["dashboard_id"]]:
            counts[
                "standardization",
                row["business_domain"],
                metric["consolidated_sql_core"],
            ] += 1
    counts.update(
        ("library", *member[:2])
        for member in expected_library_members(consolidated, dashboards)
    )

    expected = [
        {"next_job": job, "group_key": key, "sql_core": sql_core, "item_count": count}
        for (job, key, sql_core), count in counts.items()
        if key is not None
    ]
    assert_same_rows(
        batches.chain_saved_stages(spark, data.dir, str(tmp_path)), expected
    )
    assert read_jsonl_folder(tmp_path / "standardization" / "requests")
    assert not governance.governance_report(spark, str(tmp_path)).isEmpty()


@cache
def current_recommendations(data):
    answers = [
        a
        for a in plain.get_usable_answers(data, "standardization")
        if plain.recommendations([a])
    ]
    rows = plain.recommendations(
        list(plain.get_latest_answers(answers, "request_id").values())
    )
    return group_rows(
        rows,
        lambda r: (r["business_domain"], parse_statement(r["governed_sql_core"]).logic),
    )


def test_reconciles_domain_recommendations(spark, data, tmp_path):
    groups = {
        key: rows for key, rows in current_recommendations(data).items() if key[1]
    }
    ids = {
        key: {row["domain_metric_id"] for row in rows} - {None}
        for key, rows in groups.items()
    }
    id_counts = Counter(
        (domain, metric_id)
        for (domain, _), group_ids in ids.items()
        for metric_id in group_ids
    )
    members = expected_library_members(
        data.rows("saved_consolidated"), data.rows("saved_dashboards")
    )
    dashboard_counts = Counter(key[:2] for key in {member[:3] for member in members})

    def expected_row(key):
        metric_types = {row["metric_type"] for row in groups[key]} & {
            CORE_METRIC,
            SPECIALIZED_METRIC,
        }
        return {
            "business_domain": key[0],
            "governed_sql_core": key[1],
            "metric_type": (
                CORE_METRIC
                if CORE_METRIC in metric_types
                else min(metric_types, default=None)
            ),
            "answer_count": len(group_rows(groups[key], "prediction_id")),
            "type_conflict": len(metric_types) == 2,
            "id_conflict": any(
                id_counts[key[0], metric_id] > 1 for metric_id in ids[key]
            ),
            "dashboard_count": dashboard_counts[key],
        }

    reconciled = collect_rows(
        governance.reconcile_domain_recommendations(spark, data.dir, str(tmp_path))
    )
    assert_same_rows(
        select_fields(reconciled, *expected_row(min(groups))), map(expected_row, groups)
    )
    assert len(group_rows(reconciled, "domain_metric_id")) == len(reconciled)
    for row in reconciled:
        rows_by_name = group_rows(
            groups[row["business_domain"], row["governed_sql_core"]], "metric_name"
        )
        assert row["metric_name"] in (rows_by_name.keys() - {None} or {None})
    groups_without_logic = [
        rows for key, rows in current_recommendations(data).items() if not key[1]
    ]
    quarantined = pq.read_table(tmp_path / "recommendations_without_logic").to_pylist()
    assert_same_rows(quarantined, sum(groups_without_logic, []))


def test_library_adoption_audit_matches_reference(spark, data):
    def tokenize(name):
        return tuple(word.lower() for word in re.findall("[A-Za-z0-9]+", name or ""))

    groups = current_recommendations(data)
    sql_core_by_name = {}
    library_keys = sorted(key for key in groups if key[1])
    for key in sorted(
        library_keys, key=lambda key: -len(group_rows(groups[key], "prediction_id"))
    ):
        for name in filter(None, (tokenize(row["metric_name"]) for row in groups[key])):
            sql_core_by_name.setdefault((key[0], name), key[1])

    def classify(alias, sql_core, domain):
        if domain is None:
            return "no_domain", None
        if (domain, sql_core) in groups:
            return "governed", sql_core
        governed_sql_core = sql_core_by_name.get((domain, tokenize(alias)))
        return "deviates" if governed_sql_core else "ungoverned", governed_sql_core

    get_domains = make_domain_lookup(data.rows("saved_dashboards"))
    mined_metrics = {
        (report, *metric)
        for report, sql in readable_runs(data)
        for metric in sql.metrics
    }
    audit_df = governance.audit_library_adoption(spark, data.dir)
    expected = [
        dict(
            zip(
                audit_df.columns,
                (report, alias, sql_core, domain, *classify(alias, sql_core, domain)),
            )
        )
        for report, alias, sql_core in mined_metrics
        for domain in get_domains(report) or [None]
    ]
    assert_same_rows(audit_df, expected)
