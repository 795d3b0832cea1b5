"""Test data that extends the smallest dataset with skewed keys and edge-case rows.

All SQL, model responses and addresses are synthetic. Malformed values are intentional.
"""

from __future__ import annotations

import copy
import json
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import Dataset, utc

NOON = utc("2024-07-15 12:00")
PREFIX = "https://bi.example.com/reporting/"

_LONG_SQL_TEXT = "x\\'" * 20_000
STATEMENTS = [
    "",
    " -- only a comment",
    "SELECT SUM(a) AS x /* never closed",
    "SELECT SUM(a) AS x FROM t WHERE b = 'never closed",
    "SELECT SUM(a)) AS x FROM (t",
    "SELECT SUM(a) AS x FROM p.d.t -- SELECT MAX(b) AS y FROM gone (",
    "SELECT /* MAX(b) AS y, */ sum( t . a ) as X, 'MIN(c) AS z FROM q' AS s FROM `p-1`.d.t t",
    "SELECT DISTINCT COUNT(DISTINCT a.b.c) AS `Deep 100% Id`, COUNT(*) n FROM d.t CROSS JOIN u",
    "SELECT (SELECT MAX(a) AS inner_max FROM u) AS outer_one, AVG(b) / c AS Total_YTD FROM t",
    "WITH Recent AS (SELECT * FROM p.d.a), b (x) AS (SELECT 1) SELECT SUM(x) AS lm_x FROM recent "
    "JOIN B USING (x) JOIN d.recent USING (x), UNNEST(v) JOIN UNNEST (w)",
    "SELECT COUNTIF(a IS NOT DISTINCT FROM b) AS same, EXTRACT(WEEK(MONDAY) FROM d) FROM t",
    "SELECT STRUCT(SUM(a) AS s, 1 AS o) AS pair, * EXCEPT (b), MAX(c) AS top FROM t GROUP BY 1, 2",
    "SELECT SUM(1) AS one UNION ALL SELECT SUM(2) AS one EXCEPT DISTINCT SELECT MIN(3) AS three",
    "SELECT SUM(IF(r = 'a\\'b, (c' OR r = \"\" OR r = '%20 %25', x % 20, 0)) AS `Ünï` FROM t;",
    "SELECT DATE_TRUNC(DATE(COALESCE(a, b), 'UTC'), MONTH), TIMESTAMP_TRUNC(c, 'day'), "
    "DATETIME_TRUNC(DATE_TRUNC(d, YEAR), week(monday)), SUM(Ü) AS total FROM a.b.c.d JOIN `x y`",
    "(SELECT " + "ABS(" * 40 + "SUM(a)" + ")" * 40 + " / 2.50 AS deep FROM t--note\n)",
    "SELECT SUM(a) OVER w AS r, SUM(a)/NULLIF(b,0) AS r FROM t WHERE a<=1 AND b<>2 AND c||d!=e",
    f"SELECT MAX(a) AS long FROM t WHERE b = '{_LONG_SQL_TEXT}' AND c IN ({'1, ' * 9_000}2)",
    "INSERT INTO p.d.t (a) SELECT a FROM p.d.a JOIN p.d.t USING (a)",
    "/* nightly */ create or replace table if not exists `p.d.a` as select * from p.d.t, unseen",
    *(f"CREATE TABLE chain.t{n} AS SELECT * FROM chain.t{n + 1}" for n in range(9)),
    "INSERT INTO p.d.a SELECT * FROM chain.t0",
    "INSERT INTO p.d.unread SELECT * FROM p.d.a",
]

_METRIC = {
    "metric_id": "x",
    "base_metric_id": "total_x",
    "table_name": "t",
    "sql_logic": "SELECT SUM(a) FROM p.d.t",
    "date_grain": "daily",
    "complexity_score": 4,
}
_SUMMARY = {
    "dashboard_id": "odd",
    "dashboard_name": ["a", {"b": "'c"}],
    "business_domain": "hr",
    "date_grain": None,
    "prompt_version": 1.1,
    "consolidation_score": "007",
    "total_metrics_identified": 1234567890,
}
_CONSOLIDATED = [
    {"consolidated_metric_id": 7, "source_metric_ids": ["x", None, 5, "x", ["y"]]},
    {"source_metric_ids": '["x"]', "data_sources": True},
    {"source_metric_ids": ["x"], "Metric_Name": "ignored"},
]
ANSWERS = [
    "",
    "No JSON } here {",
    "```json\n```",
    "```JSON\n{}\n```",
    '```json {"a": 1} ``` and ```json {"b": 2} ```',
    '```json\n{"cut": {"off": 1}',
    '```json\n{"a": 1} trailing\n```',
    '{"a": 1}, {"b": 2}',
    '```json\n{"a": 1}]\n```',
    "```json\n[{}]\n```",
    '```json\n"{}"\n```',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 1 /* no */}',
    '{"raw": "line\nfeed\ttab", "": {"a.b": [[1, "2"], [], {}, null, true]}, "q\\"" : "\\\\"}',
    '{"dashboard_summary": {"dashboard_id": "GENERATION\\u005fERROR"}}',
    '{"dashboard_summary": {"dashboard_id": "GENERATION_ERROR", "dashboard_id": [1]}}',
    json.dumps(
        {"dashboard_summary": json.dumps(_SUMMARY), "metrics": json.dumps([_METRIC])}
    ),
    json.dumps(
        {"metrics": [_METRIC, {**_METRIC, "dataset_name": "e", "governance_issue": ""}]}
    ),
    json.dumps(
        {
            "dashboard_summary": _SUMMARY,
            "metrics": [
                None,
                json.dumps(_METRIC),
                _METRIC,
                3,
                {},
                {"metric_name": " ' 😀 "},
            ],
            "dashboard_analysis_and_consolidation": {
                "dashboard_summary": {"Z": None, "a": {"b": ["'é😀", 1.5]}},
                "consolidated_metrics": _CONSOLIDATED,
            },
            "domain_metric_recommendations": {
                "recommended_metrics": [[], {"metric_type": {}}]
            },
        }
    ),
]


def view(
    event_id: int,
    asset_id: str | None,
    viewer: str | None,
    viewed_at: datetime = NOON,
    **fields,
):
    return {
        "event_id": event_id,
        "event_time": viewed_at,
        "event_name": "VIEW",
        "asset_id": asset_id,
        "asset_title": "Payroll {board}",
        "asset_owner": "owner@example.com",
        "viewer": viewer,
        **fields,
    }


def job(
    entry_id: int, report_id: str | None, text: str | None = "SELECT 1", **fields
) -> dict:
    start_time = fields.pop("start_time", NOON + timedelta(seconds=entry_id % 70))
    name = {"job_id": fields.pop("job_id", f"job-{entry_id}")}
    user = fields.pop("user", "a@example.com")
    labels = fields.pop("labels", [("tool", "bi"), ("report_id", report_id)])
    received_at = fields.pop("received_at", NOON + timedelta(minutes=5))
    stats = {
        "start_time": start_time,
        "end_time": start_time and start_time + timedelta(seconds=1.9),
        "total_slot_ms": 10,
        "total_billed_bytes": 100,
        **fields,
    }
    config = {
        "labels": [{"key": k, "value": v} for k, v in labels],
        "query": {"query": text},
    }
    details = {"name": name, "config": config, "stats": stats}
    payload = {"auth": {"principal_email": user}, "job": details}
    return {"entry_id": entry_id, "received_at": received_at, "payload": payload}


def make_prediction(
    prediction_id: int, stage: str, key: str, text: str | None, **fields
) -> dict:
    return {
        "prediction_id": prediction_id,
        "request_id": prediction_id,
        "batch_id": "odd-batch",
        "stage": stage,
        "request_key": key,
        "processed_at": NOON,
        "response": {"candidates": [{"content": {"parts": [{"text": text}]}}]},
        **fields,
    }


def _build_view_rows(base_rows: list[dict]) -> list[dict]:
    hot_key_rows = [
        view(10**9 + n, PREFIX + "hot", f"u{n % 90}@example.com") for n in range(200)
    ]
    viewers = ["a@example.com", "A@example.com", "", None, "b@example.com"]
    listing_overrides = [
        {},
        {"asset_title": None},
        {"asset_owner": None, "event_name": "EDIT"},
    ]
    edge_case_rows = [
        view(2 * 10**9 + 100 * i + 10 * j + k, asset_id, viewer, **overrides)
        for i, asset_id in enumerate(["odd", PREFIX + "odd", PREFIX, None, "hoo"])
        for j, overrides in enumerate(listing_overrides)
        for k, viewer in enumerate(viewers)
    ]
    return base_rows + hot_key_rows + edge_case_rows + edge_case_rows[:4]


def _build_job_rows(base_rows: list[dict]) -> list[dict]:
    hot_key_rows = []
    for row in copy.deepcopy(base_rows[::2]):
        config = ((row["payload"] or {}).get("job") or {}).get("config")
        if config:
            config["labels"] = [{"key": "report_id", "value": "hot"}]
            row["payload"]["auth"] = {"principal_email": "u1@example.com"}
            row["payload"]["job"]["name"] = {"job_id": f"hot-{row['entry_id']}"}
            hot_key_rows.append({**row, "entry_id": row["entry_id"] + 10**9})
    cutoff, first_id = utc("2024-02-29"), 2 * 10**9
    statement_rows = [
        job(first_id + n, "odd", text) for n, text in enumerate(STATEMENTS)
    ]
    shared_query_rows = [
        job(first_id + 100 + n, f"twin-{n % 3}", STATEMENTS[5 + n // 3])
        for n in range(17)
    ]
    edge_case_rows = [
        job(first_id + 200, "hoo", received_at=cutoff),
        job(first_id + 201, "hoo", received_at=cutoff - timedelta(microseconds=1)),
        job(first_id + 202, "hoo", job_id=None),
        job(first_id + 203, "", STATEMENTS[5]),
        job(
            first_id + 204,
            None,
            labels=[(None, "x"), ("report_id", None), ("report_id", "odd")],
        ),
        job(
            first_id + 205,
            "odd",
            None,
            end_time=NOON - timedelta(seconds=1.5),
            total_slot_ms=-1,
        ),
        job(first_id + 206, "odd", start_time=NOON, end_time=NOON + timedelta(hours=2)),
        job(
            first_id + 207,
            "odd",
            start_time=NOON + timedelta(seconds=60),
            user="A@example.com",
        ),
        job(
            first_id + 208,
            "odd",
            start_time=NOON + timedelta(seconds=60, microseconds=1),
        ),
        job(first_id + 209, "odd", job_id="twice", received_at=utc("2024-07-31 23:59")),
        job(
            first_id + 210,
            "hoo",
            job_id="twice",
            received_at=utc("2024-08-02"),
            end_time=None,
        ),
        job(first_id + 211, "only-broken", STATEMENTS[2]),
        {"entry_id": first_id + 212, "received_at": NOON, "payload": None},
    ]
    return (
        base_rows
        + hot_key_rows
        + statement_rows
        + shared_query_rows
        + edge_case_rows
        + [edge_case_rows[0]] * 8
    )


def write_edge_case_tables(base_dataset: Dataset, output_dir: Path) -> None:
    stages = [
        ("identification", "odd"),
        ("consolidation", "odd"),
        ("standardization", "hr"),
    ]
    prediction_rows = [
        make_prediction(10**9 + 100 * stage_index + n, stage, key, text)
        for stage_index, (stage, key) in enumerate(stages)
        for n, text in enumerate([None, *ANSWERS])
    ]
    names = ['a,"b"\\', " padded ", "two\nlines\r\nand\rmore", "NULL", "", None, "#😀"]
    dashboard_rows = [
        {
            "dashboard_id": dashboard_id,
            "dashboard_name": name,
            "business_domain": domain,
        }
        for dashboard_id, name, domain in [
            *(("hot", name, "sales") for name in names[:2]),
            *(("odd", name, "hr") for name in names),
            ("odd", "again", "finance"),
            *(
                (similar_id, None, None)
                for similar_id in ("ho", "hox", "oddd", "xodd", "Odd", "x", None)
            ),
        ]
    ]

    def with_hot_dashboard(table_name: str) -> list[dict]:
        rows = base_dataset.rows(table_name)
        hot_key_rows = [{**row, "dashboard_id": "hot"} for row in rows[::2]]
        return (
            rows
            + hot_key_rows
            + hot_key_rows[:1] * 150
            + [{**row, "dashboard_id": "odd"} for row in rows[:9]]
        )

    base_dataset.copy_with(
        output_dir,
        view_log=_build_view_rows(base_dataset.rows("view_log")),
        job_log=_build_job_rows(base_dataset.rows("job_log")),
        predictions=base_dataset.rows("predictions") + prediction_rows,
        saved_dashboards=base_dataset.rows("saved_dashboards") + dashboard_rows,
        saved_metrics=[
            *with_hot_dashboard("saved_metrics"),
            {},
            {"dashboard_id": "odd", "metric_id": "x"},
        ],
        saved_consolidated=[
            *with_hot_dashboard("saved_consolidated"),
            {},
            {"dashboard_id": "odd"},
        ],
        owner_list=[
            *base_dataset.rows("owner_list"),
            {"email": "Owner@example.com"},
            {"email": "\\') --"},
        ],
    )
