"""Tests for inference and end-to-end catalog runs, using fake models and synthetic responses."""

import json
import logging
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from metriclode.operators import inference
from metriclode.operators.inference import ModelClient
from metriclode.plans import batches, catalog, extraction_sql
from metriclode.settings import DEFAULTS
from metriclode.sources.tables import read_table
from metriclode.vocabulary import STAGES
from tests import plain_answers as plain
from tests.support import (
    assert_same_rows,
    group_rows,
    read_csv_folder,
    read_jsonl_folder,
)

ANSWER_TO_ANY_STAGE = json.dumps(
    {
        "dashboard_summary": {"dashboard_name": "Costs", "business_domain": "finance"},
        "metrics": [
            {
                "metric_id": "cost",
                "sql_logic": "SELECT SUM(t.cost) AS cost FROM p.d.t t",
            }
        ],
        "dashboard_analysis_and_consolidation": {
            "dashboard_summary": {"advice": "none"},
            "consolidated_metrics": [{"consolidated_metric_id": "merged_cost"}],
        },
        "domain_metric_recommendations": {
            "recommended_metrics": [
                {"metric_name": "Cost", "governed_sql_core": "SUM(cost)"}
            ]
        },
    }
)


@pytest.fixture
def calls(tmp_path):
    """Return the path of a log file to which fake models append one line per call."""
    (path := tmp_path / "calls.txt").touch()
    return path


def make_logging_client(log_path, respond, **options):
    def model(prompt, temperature, max_output_tokens):
        with log_path.open("a") as log:
            log.write(json.dumps(prompt[:20]) + "\n")
        return respond(prompt, temperature, max_output_tokens)

    return ModelClient(lambda: model, **options)


def count_logged_calls(log_path):
    return Counter(map(json.loads, log_path.read_text().splitlines()))


def make_requests_df(spark, prompts):
    rows = [(request_id, prompt, 0.5, 9) for request_id, prompt in enumerate(prompts)]
    return spark.createDataFrame(
        rows, "id int, prompt string, temperature double, max_output_tokens int"
    )


def test_failures_are_isolated_per_request_and_reads_do_not_rerun_inference(
    spark, calls, tmp_path
):
    def respond(prompt, *options):
        return {"good": str(options), "no text": None, "bad text": "\ud800"}[prompt]

    client = make_logging_client(calls, respond, threads=3, attempts=2, retry_seconds=0)
    prompts = ["good", "raises", "no text", "bad text", "", None]
    results_df = inference.batch_infer(
        make_requests_df(spark, prompts), client, str(tmp_path / "out")
    )
    for _ in range(2):
        outcomes = [
            (r.status, r.response_text, bool(r.error))
            for r in results_df.orderBy("id").collect()
        ]
    failed = ("failed", None, True)
    skipped = ("no_prompt", None, False)
    assert outcomes == [("ok", "(0.5, 9)", False), *[failed] * 3, *[skipped] * 2]
    assert count_logged_calls(calls) == {
        "good": 1,
        "raises": 2,
        "no text": 2,
        "bad text": 2,
    }


def test_interrupted_inference_resumes_from_checkpoint(spark, calls, tmp_path):
    client = make_logging_client(
        calls, lambda prompt, *_: prompt, tasks=1, wave_size=10
    )

    def fail_after_first_batch():
        if calls.read_text():
            raise ConnectionError("the service went away")
        return client.make_model()

    requests_df = make_requests_df(spark, map(str, range(30)))
    path = str(tmp_path / "out")
    failing_client = ModelClient(fail_after_first_batch, tasks=1, wave_size=10)
    with pytest.raises(Exception, match="the service went away"):
        inference.batch_infer_with_checkpoints(
            requests_df, ["id"], failing_client, path
        )
    assert 0 < count_logged_calls(calls).total() < 30
    answers = inference.batch_infer_with_checkpoints(
        requests_df, ["id"], client, path
    ).collect()
    assert (
        Counter(row.response_text for row in answers)
        == count_logged_calls(calls)
        == Counter(map(str, range(30)))
    )


def test_retries_only_requests_without_usable_answer(spark, data, calls):
    previous_answers = group_rows(plain.triaged(data), "request_id")
    latest_ok_answers = plain.get_latest_answers(
        [a for a in plain.triaged(data) if a["status"] == "ok"], "request_id"
    )

    def expected_outcome(request):
        if stored_answer := latest_ok_answers.get(request["request_id"]):
            return (
                "stored",
                stored_answer["prediction_id"],
                "ok",
                stored_answer["response_text"],
            )
        has_prompt = plain.get_nested(
            request, "request", "contents", 0, "parts", 0, "text"
        )
        return (
            ("new", None, "ok", "fresh")
            if has_prompt
            else ("new", None, "no_prompt", None)
        )

    expected = [
        {
            "request_id": request["request_id"],
            "earlier_answers": len(previous_answers[request["request_id"]]),
        }
        | dict(
            zip(
                ("origin", "prediction_id", "status", "response_text"),
                expected_outcome(request),
            )
        )
        for request in data.rows("requests")
    ]
    client = make_logging_client(calls, lambda *_: "fresh")
    assert_same_rows(batches.resume_batch_inference(spark, data.dir, client), expected)
    assert count_logged_calls(calls).total() == len(
        group_rows(expected, "response_text")["fresh"]
    )


def test_analyze_groups_supports_arbitrary_tables(spark, calls, tmp_path):
    def respond(prompt, *_):
        key, items = prompt.split(" ", 1)
        total = sum(item["amount"] for item in json.loads(items))
        return {"a": f'Sure: {{"total": "{total}"}}', "b": "No.", "c": "{oops}"}[key]

    rows = [("a", 2), ("a", 2), ("a", 3), ("b", 1), ("c", 1), ("d", 1), (None, 1)]
    input_df = spark.createDataFrame(rows, "shop string, amount int")
    client = make_logging_client(calls, respond)
    result_df = inference.analyze_groups(
        input_df,
        "shop",
        "{request_key} {items}",
        "total int",
        client,
        str(tmp_path),
        max_items=2,
    )
    rejected = [
        ("b", 1, "no_json", None),
        ("c", 1, "invalid_json", None),
        ("d", 1, "failed", None),
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", 1, "ok", 4),
        ("a", 2, "ok", 3),
        *rejected,
    ]
    assert len(pq.read_table(tmp_path / "rejected")) == 3


def expected_row_counts(data):
    def get_stage_answers(stage, input_rows, key):
        keys = {row[key] for row in input_rows}
        return [
            answer
            for answer in plain.get_usable_answers(data, stage)
            if answer["request_key"] in keys
        ]

    identification_answers = get_stage_answers(
        "identification", data.sql(extraction_sql.SAMPLED_JOBS), "report_id"
    )
    consolidation_answers = get_stage_answers(
        "consolidation",
        plain.identified_metrics(identification_answers),
        "dashboard_id",
    )
    metrics_by_dashboard = group_rows(
        plain.consolidated_metrics(consolidation_answers), "dashboard_id"
    )
    consolidated_dashboards = [
        row
        for row in plain.dashboards(identification_answers)
        if row["dashboard_id"] in metrics_by_dashboard
    ]
    tables = {
        "dashboards": plain.dashboards(identification_answers),
        "metrics": plain.identified_metrics(identification_answers),
        "consolidated_metrics": plain.consolidated_metrics(consolidation_answers),
        "dashboard_analysis": plain.dashboard_analyses(consolidation_answers),
        "domain_recommendations": plain.recommendations(
            get_stage_answers(
                "standardization", consolidated_dashboards, "business_domain"
            )
        ),
    }
    return [
        {"output_table": name, "request_key": key, "row_count": len(rows)}
        for name, table in tables.items()
        for key, rows in group_rows(
            table, lambda r: r.get("dashboard_id", r.get("business_domain"))
        ).items()
    ]


def test_recorded_answers_flow_through_all_stages(spark, data):
    assert_same_rows(
        catalog.run_catalog_stages(spark, data.dir), expected_row_counts(data)
    )


def test_live_model_receives_previous_stage_output(spark, tiny, calls, tmp_path):
    client = make_logging_client(calls, lambda *_, answer=ANSWER_TO_ANY_STAGE: answer)
    (row,) = catalog.build_catalog_with_model(
        spark, tiny.dir, client, str(tmp_path), run_id="a"
    ).collect()
    assert (row.business_domain, row.metric_name) == ("finance", "Cost")
    report_count = len(group_rows(tiny.sql(extraction_sql.SAMPLED_JOBS), "report_id"))
    assert count_logged_calls(calls).total() == 2 * report_count + 1
    for stage, expected_text in (
        ("consolidation", "sum ( cost )"),
        ("standardization", "merged_cost"),
    ):
        assert (
            str(read_jsonl_folder(tmp_path / "a" / stage / "requests")).count(
                expected_text
            )
            == report_count
        )


def test_merges_answers_across_chunks(spark, tiny, calls, tmp_path):
    def respond(prompt, *_):
        items = json.loads(prompt)
        variants = [
            {
                "metric_id": f"{base}{n}",
                "base_metric_id": base,
                "sql_logic": f"SELECT SUM({base})",
            }
            for base, count in (("a", 1), ("b", 2), ("c", 5))
            for n in range(count)
        ]
        merged_metrics = [
            {
                "consolidated_metric_id": f"{base}-{len(items)}",
                "consolidated_sql_core": f"SUM({base})",
                "source_metric_ids": [
                    i["metric_id"] for i in items if i["base_metric_id"] == base
                ],
            }
            for base in {item.get("base_metric_id") for item in items} - {None}
        ]
        cores = [item.get("consolidated_sql_core") for item in items]
        metric_types = ["dashboard_specialized_metric", "domain_core_metric"]
        recommendations = [
            {"governed_sql_core": c, "metric_type": metric_types[cores.count(c) > 1]}
            for c in cores
        ]
        return json.dumps(
            {
                "dashboard_summary": {"business_domain": "hr"},
                "metrics": variants,
                "dashboard_analysis_and_consolidation": {
                    "consolidated_metrics": merged_metrics
                },
                "domain_metric_recommendations": {
                    "recommended_metrics": recommendations
                },
            }
        )

    placeholders = zip(
        STAGES, ("{sql_samples}", "{all_metrics_json}", "{all_metrics_json}")
    )
    templates = [
        {"stage": stage, "template_text": placeholder}
        for stage, placeholder in placeholders
    ]
    data = tiny.copy_with(tmp_path, prompt_templates=templates)
    settings = replace(DEFAULTS, chunk_size=2)
    catalog_df = catalog.build_catalog_with_model(
        spark,
        data.dir,
        make_logging_client(calls, respond),
        str(tmp_path),
        settings,
        "run",
    )
    report_count = len(group_rows(tiny.sql(extraction_sql.SAMPLED_JOBS), "report_id"))
    actual = catalog_df.select(
        "governed_sql_core", "metric_type", "dashboard_count"
    ).collect()
    assert sorted(actual) == [
        (f"sum ( {base} )", "domain_core_metric", report_count) for base in "abc"
    ]
    consolidated_rows = read_csv_folder(tmp_path / "run" / "consolidated_metrics")
    source_id_counts = Counter(
        " ".join(json.loads(row["source_metric_ids"])) for row in consolidated_rows
    )
    assert source_id_counts == dict.fromkeys(
        ["a0", "b0 b1", "c0 c1 c2 c3 c4"], report_count
    )


def test_analyze_owner_reports(spark, data, tmp_path, caplog):
    latest_answers = plain.get_latest_answers(
        plain.get_usable_answers(data, "identification")
    )
    expected = [
        {
            "dashboard_id": report,
            "sampled_rows": len(rows),
            "prediction_id": (answer := latest_answers.get(report))
            and answer["prediction_id"],
            "business_domain": plain.get_nested(
                answer, "document", "dashboard_summary", "business_domain"
            ),
            "metric_count": answer and len(plain.identified_metrics([answer])),
        }
        for report, rows in group_rows(
            data.sql(extraction_sql.OWNERS_SAMPLED_JOBS), "report_id"
        ).items()
    ]
    with caplog.at_level(logging.INFO, "metriclode"):
        assert_same_rows(
            catalog.analyze_owner_reports(spark, data.dir, str(tmp_path)), expected
        )
    metric_count = sum(row["metric_count"] or 0 for row in expected)
    assert len(read_csv_folder(tmp_path / "metrics")) == metric_count
    assert (
        f"{len(expected)} requests" in caplog.text
        and f"{metric_count} metrics" in caplog.text
    )


def test_owners_without_reports_produce_no_output(spark, tiny, tmp_path):
    result_df = catalog.analyze_owner_reports(
        spark, tiny.dir, str(tmp_path), emails=["no@example.com"]
    )
    assert result_df.isEmpty() and not list(tmp_path.iterdir())
