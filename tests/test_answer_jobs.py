"""Test the model answer ingestion and audit jobs against a pure-Python reference."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from metriclode.plans import answer_audits, batches, mining_sql, steps
from metriclode.vocabulary import BUSINESS_DOMAINS, DATE_GRAINS, GOVERNANCE_ISSUES
from tests import plain_answers as plain
from tests.plain_sql import split_table_path, readable_runs, parse_statement
from tests.support import assert_same_rows, group_rows, select_fields, read_csv_folder

INGEST_JOBS = {
    "identification": (
        batches.ingest_identification_results,
        {"metrics": plain.identified_metrics, "dashboards": plain.dashboards},
    ),
    "consolidation": (
        batches.ingest_consolidation_results,
        {
            "consolidated_metrics": plain.consolidated_metrics,
            "dashboard_analysis": plain.dashboard_analyses,
        },
    ),
    "standardization": (
        batches.ingest_standardization_results,
        {"domain_recommendations": plain.recommendations},
    ),
}


def expected_identified_metrics(data):
    return plain.identified_metrics(plain.get_usable_answers(data, "identification"))


def test_triage_responses(spark, data):
    columns = ("prediction_id", "stage", "request_key", "status", "json_text")
    assert_same_rows(
        batches.triage_responses(spark, data.dir),
        select_fields(plain.triaged(data), *columns),
    )


def test_rejected_responses(spark, data):
    rejected_df = steps.rejected_responses(spark, data.dir)
    expected = [row for row in plain.triaged(data) if row["status"] != "ok"]
    assert_same_rows(rejected_df, select_fields(expected, *rejected_df.columns))


@pytest.mark.parametrize("stage", INGEST_JOBS)
def test_ingest_writes_tables_and_preserves_rejected_responses(
    spark, data, tmp_path, stage
):
    job, outputs = INGEST_JOBS[stage]
    expected = {
        name: build_rows(plain.get_usable_answers(data, stage))
        for name, build_rows in outputs.items()
    }
    assert_same_rows(job(spark, data.dir, str(tmp_path)), next(iter(expected.values())))
    for name, rows in expected.items():
        csv_rows = [
            {key: plain.as_text(value) or "" for key, value in r.items()} for r in rows
        ]
        assert_same_rows(read_csv_folder(tmp_path / name), csv_rows)

    columns = ("prediction_id", "status", "response")
    stored = pq.read_table(
        tmp_path / stage / "answers" / "verdict=rejected"
    ).to_pylist()
    rejected = [
        r for r in plain.triaged(data) if r["stage"] == stage and r["status"] != "ok"
    ]
    assert_same_rows(select_fields(stored, *columns), select_fields(rejected, *columns))


def test_identified_dashboards(spark, data):
    expected = plain.dashboards(plain.get_usable_answers(data, "identification"))
    assert_same_rows(batches.identified_dashboards(spark, data.dir), expected)


def test_dashboard_analysis_summary(spark, data):
    expected = plain.dashboard_analyses(plain.get_usable_answers(data, "consolidation"))
    assert_same_rows(batches.dashboard_analysis_summary(spark, data.dir), expected)


def find_summary_problems(answer):
    summary = plain.get_dashboard_summary(answer)
    if summary is None:
        return ["no_summary"]
    scores = [
        plain.as_count(summary.get(f"{n}_score"))
        for n in ("complexity", "consolidation")
    ]
    reported_count = plain.as_count(summary.get("total_metrics_identified"))
    checks = {
        "wrong_id": summary.get("dashboard_id") != answer["request_key"],
        "bad_domain": summary.get("business_domain") not in BUSINESS_DOMAINS,
        "bad_grain": summary.get("date_grain") not in DATE_GRAINS,
        "bad_score": any(score not in range(1, 11) for score in scores),
        "wrong_count": reported_count != len(plain.identified_metrics([answer])),
    }
    return [problem for problem, failed in checks.items() if failed]


def test_validate_identified_summaries(spark, data):
    expected = [
        dict(
            prediction_id=answer["prediction_id"],
            problem=name,
            dashboard_id=answer["request_key"],
        )
        for answer in plain.get_usable_answers(data, "identification")
        for name in find_summary_problems(answer)
    ]
    assert_same_rows(
        answer_audits.validate_identified_summaries(spark, data.dir), expected
    )


def find_metric_problems(metric, seen_ids):
    if not metric["metric_id"] or not metric["base_metric_id"]:
        yield "no_id"
    if metric["metric_id"] in seen_ids - {None}:
        yield "repeated_id"
    if metric["governance_issue"] not in (None, *GOVERNANCE_ISSUES):
        yield "bad_governance"
    sql = parse_statement(metric["sql_logic"])
    if not (sql.well_formed and "select" in sql.tokens and sql.sources):
        yield "incomplete_sql"
    elif sql.sources[0].count(".") < 2:
        yield "short_path"
    elif any(
        metric[n] and metric[n] != part
        for n, part in split_table_path(sql.sources[0]).items()
    ):
        yield "other_table"


def test_validate_identified_metrics(spark, data):
    expected, seen_ids = [], defaultdict(set)
    for metric in expected_identified_metrics(data):
        (ids,) = select_fields([metric], "prediction_id", "metric_no", "dashboard_id")
        expected += [
            ids | {"problem": p}
            for p in find_metric_problems(metric, seen_ids[ids["prediction_id"]])
        ]
        seen_ids[ids["prediction_id"]].add(metric["metric_id"])
    assert_same_rows(
        answer_audits.validate_identified_metrics(spark, data.dir), expected
    )


def test_reconcile_batches(spark, data):
    answers_by_request = group_rows(plain.triaged(data), "request_id")
    totals = defaultdict(Counter)
    for request in data.rows("requests"):
        statuses = [
            answer["status"] for answer in answers_by_request[request["request_id"]]
        ]
        outcome = (
            "usable" if "ok" in statuses else "rejected" if statuses else "unanswered"
        )
        totals[request["batch_id"], request["stage"]].update(
            {
                "request_count": 1,
                f"{outcome}_requests": 1,
                "repeated_requests": len(statuses) > 1,
            }
        )
    request_ids = {request["request_id"] for request in data.rows("requests")}
    for answer in plain.triaged(data):
        finish_reason = plain.get_nested(
            answer, "response", "candidates", 0, "finish_reason"
        )
        totals[answer["batch_id"], answer["stage"]].update(
            prediction_count=1,
            orphan_predictions=answer["request_id"] not in request_ids,
            cut_off_predictions=finish_reason == "MAX_TOKENS",
            prompt_tokens=plain.get_nested(answer, "response", "usage", "prompt_tokens")
            or 0,
            output_tokens=plain.get_nested(answer, "response", "usage", "output_tokens")
            or 0,
        )
    result = answer_audits.reconcile_batches(spark, data.dir)
    expected = [
        {"batch_id": batch, "stage": stage}
        | {name: counts[name] for name in result.columns[2:]}
        for (batch, stage), counts in totals.items()
    ]
    assert len(result.columns) == 12
    assert_same_rows(result, expected)


def walk(value, path=None):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    if path is not None:
        yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk(member, name if path is None else f"{path}.{name}")
    if isinstance(value, list):
        for element in value:
            yield from walk(element, f"{path}[]")


def test_response_key_profile(spark, data):
    prediction_ids_by_key = defaultdict(list)
    for answer in plain.triaged(data):
        for path, json_type in (
            walk(answer["document"]) if answer["status"] == "ok" else ()
        ):
            prediction_ids_by_key[answer["stage"], path, json_type].append(
                answer["prediction_id"]
            )
    expected = [
        dict(zip(("stage", "json_path", "json_type"), key))
        | {"value_count": len(ids), "answer_count": len(set(ids))}
        for key, ids in prediction_ids_by_key.items()
    ]
    assert_same_rows(answer_audits.response_key_profile(spark, data.dir), expected)


def test_ground_model_metrics(spark, data):
    aliases = defaultdict(set)
    tables = defaultdict(set)
    for report, sql in readable_runs(data):
        aliases[report].update(alias.lower() for alias, _ in sql.metrics)
        tables[report].update(sql.sources)
    reports_with_sql = set(tables)

    def matches_table(metric, path):
        parts = split_table_path(path)
        part_matches = (
            not metric[n] or not part or metric[n] == part for n, part in parts.items()
        )
        return metric["table_name"] == parts["table_name"] and all(part_matches)

    expected = [
        select_fields(
            [metric], "prediction_id", "metric_no", "dashboard_id", "metric_id"
        )[0]
        | {
            "has_sql": (report := metric["dashboard_id"]) in reports_with_sql,
            "alias_found": (metric["metric_id"] and metric["metric_id"].lower())
            in aliases[report],
            "table_found": any(matches_table(metric, path) for path in tables[report]),
        }
        for metric in expected_identified_metrics(data)
    ]
    assert_same_rows(answer_audits.ground_model_metrics(spark, data.dir), expected)


def test_overlooked_metrics(spark, data):
    latest_answers = plain.get_latest_answers(
        plain.get_usable_answers(data, "identification")
    )
    identified_keys = {
        (metric["dashboard_id"], (metric["metric_id"] or "").lower())
        for metric in plain.identified_metrics(latest_answers.values())
    }
    expected = [
        row | {"prediction_id": latest_answers[row["report_id"]]["prediction_id"]}
        for row in data.sql(mining_sql.IDENTIFIED_METRICS)
        if row["report_id"] in latest_answers
        and (row["report_id"], row["metric_id"].lower()) not in identified_keys
    ]
    assert_same_rows(answer_audits.overlooked_metrics(spark, data.dir), expected)


def test_check_consolidation_lineage(spark, data):
    saved_metrics = group_rows(data.rows("saved_metrics"), "dashboard_id")
    consolidated = plain.consolidated_metrics(
        plain.get_usable_answers(data, "consolidation")
    )
    expected = []
    for prediction_id, rows in group_rows(consolidated, "prediction_id").items():
        answer = {
            "prediction_id": prediction_id,
            "dashboard_id": rows[0]["dashboard_id"],
        }
        source_ids = {row["metric_id"] for row in saved_metrics[answer["dashboard_id"]]}
        citation_counts = Counter(
            metric_id
            for row in rows
            for metric_id in set(row["source_metric_ids"] or ())
        )
        for metric_id in (source_ids | set(citation_counts)) - {None}:
            source_status = {0: "lost", 1: "kept"}.get(
                citation_counts[metric_id], "split"
            )
            status = source_status if metric_id in source_ids else "invented"
            expected.append(
                answer
                | {
                    "metric_id": metric_id,
                    "citations": citation_counts[metric_id],
                    "status": status,
                }
            )
    assert_same_rows(
        answer_audits.check_consolidation_lineage(spark, data.dir), expected
    )
