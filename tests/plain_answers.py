"""Reference parser for model answers, using Python's JSON module to verify the Spark expressions."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cache

from tests.support import Dataset, group_rows

_IDENTIFIED_FIELDS = (
    "metric_id base_metric_id metric_name business_description project_name dataset_name "
    "table_name sql_logic governance_issue prompt_version primary_data_sources score_reasoning "
    "date_grain"
).split()
_COUNT_FIELDS = ["complexity_score", "consolidation_score", "total_metrics_identified"]
_CONSOLIDATED_FIELDS = (
    "consolidated_metric_id metric_name business_description consolidated_sql_core data_sources"
).split()
_RECOMMENDED_FIELDS = (
    "domain_metric_id metric_name metric_type business_description governed_sql_core"
).split()


def get_nested(value, *path):
    for key in path:
        if isinstance(key, str):
            value = value.get(key) if isinstance(value, dict) else None
        else:
            value = value[key] if isinstance(value, list) and value else None
    return value


def _escape_character(character: re.Match) -> str:
    return json.dumps(character[0])[1:-1].upper().replace("U", "u")


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    # Spark escapes non-BMP characters, such as emoji, when it serializes nested JSON.
    return re.sub(r"[^\0-\uffff]", _escape_character, text)


@dataclass(frozen=True)
class RawJsonNumber:
    """A JSON number that preserves its source text."""

    text: str


EXACT_DECODER = json.JSONDecoder(
    parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int, strict=False
)
parse_exact_json = EXACT_DECODER.decode


def as_exact_text(value) -> str | None:
    """Serialize :func:`parse_exact_json` output like :func:`as_text`, preserving number literals."""

    def serialize(node) -> str:
        if isinstance(node, list):
            return f"[{','.join(map(serialize, node))}]"
        if isinstance(node, dict):
            return (
                "{"
                + ",".join(f"{serialize(key)}:{serialize(node[key])}" for key in node)
                + "}"
            )
        return node.text if isinstance(node, RawJsonNumber) else as_text([node])[1:-1]

    return value if isinstance(value, str | None) else serialize(value)


def as_count(value) -> int | None:
    return int(value) if re.fullmatch("[0-9]{1,9}", as_text(value) or "") else None


def classify_response(text: str, stage: str | None) -> dict:
    fence_match = re.search("```json(.*?)```", text, re.DOTALL)
    brace_match = re.search(r"\{.*\}", text, re.DOTALL)
    json_text = (
        fence_match[1].strip() if fence_match else brace_match and brace_match[0]
    )
    try:
        document = json.loads(json_text or "", strict=False, parse_constant=int)
    except ValueError:
        document = None
    dashboard_id = get_nested(document, "dashboard_summary", "dashboard_id")
    if not isinstance(document, dict):
        status = "no_json" if json_text is None else "invalid_json"
    else:
        is_generation_error = (
            stage == "identification" and dashboard_id == "GENERATION_ERROR"
        )
        status = "generation_error" if is_generation_error else "ok"
    return {
        "response_text": text,
        "json_text": json_text,
        "document": document,
        "status": status,
    }


@cache
def triaged(data: Dataset) -> list[dict]:
    def get_response_text(row: dict) -> str:
        return (
            get_nested(row, "response", "candidates", 0, "content", "parts", 0, "text")
            or ""
        )

    return [
        row | classify_response(get_response_text(row), row["stage"])
        for row in data.rows("predictions")
    ]


def get_usable_answers(data: Dataset, stage: str) -> list[dict]:
    return [
        row for row in triaged(data) if row["status"] == "ok" and row["stage"] == stage
    ]


def get_latest_answers(answers: list[dict], key: str = "request_key") -> dict:
    return {
        value: max(rows, key=lambda row: (row["processed_at"], row["prediction_id"]))
        for value, rows in group_rows(answers, key).items()
    }


def get_dashboard_summary(answer: dict) -> dict | None:
    summary = answer["document"].get("dashboard_summary")
    return summary if isinstance(summary, dict) else None


def _explode_items(answers: list[dict], key_column: str, *path: str):
    for answer in answers:
        items = get_nested(answer["document"], *path)
        for metric_no, item in enumerate(
            items if isinstance(items, list) else [], start=1
        ):
            if isinstance(item, dict):
                ids = {"prediction_id": answer["prediction_id"], "metric_no": metric_no}
                yield answer, item, ids | {key_column: answer["request_key"]}


def identified_metrics(answers: list[dict]) -> list[dict]:
    rows = []
    for answer, item, row in _explode_items(answers, "dashboard_id", "metrics"):
        merged = item | (get_dashboard_summary(answer) or {})
        row |= {name: as_text(merged.get(name)) for name in _IDENTIFIED_FIELDS}
        rows.append(row | {name: as_count(merged.get(name)) for name in _COUNT_FIELDS})
    return rows


def dashboards(answers: list[dict]) -> list[dict]:
    fields = ("dashboard_name", "business_domain")
    distinct_rows = {
        (answer["request_key"], *(as_text(summary.get(name)) for name in fields))
        for answer in answers
        if (summary := get_dashboard_summary(answer)) is not None
    }
    return [dict(zip(("dashboard_id", *fields), values)) for values in distinct_rows]


def consolidated_metrics(answers: list[dict]) -> list[dict]:
    path = ("dashboard_analysis_and_consolidation", "consolidated_metrics")
    rows = []
    for _, item, row in _explode_items(answers, "dashboard_id", *path):
        source_ids = item.get("source_metric_ids")
        row["source_metric_ids"] = (
            list(map(as_text, source_ids)) if isinstance(source_ids, list) else None
        )
        rows.append(
            row | {name: as_text(item.get(name)) for name in _CONSOLIDATED_FIELDS}
        )
    return rows


def dashboard_analyses(answers: list[dict]) -> list[dict]:
    path = ("dashboard_analysis_and_consolidation", "dashboard_summary")
    return [
        {
            "prediction_id": answer["prediction_id"],
            "dashboard_id": answer["request_key"],
            "field_names": sorted(summary),
            "summary_json": as_exact_text(summary),
        }
        for answer in answers
        if isinstance(
            summary := get_nested(parse_exact_json(answer["json_text"]), *path), dict
        )
        and summary
    ]


def recommendations(answers: list[dict]) -> list[dict]:
    path = ("domain_metric_recommendations", "recommended_metrics")
    return [
        row | {name: as_text(item.get(name)) for name in _RECOMMENDED_FIELDS}
        for _, item, row in _explode_items(answers, "business_domain", *path)
    ]
