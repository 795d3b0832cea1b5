"""Test metric recovery against a recursive Python parser, using synthetic malformed responses."""

import json
import random
import re

from metriclode.operators.salvage import recover_metrics
from metriclode.plans import batches
from tests import plain_answers as plain
from tests.support import assert_same_rows, collect_rows

ANSWER_COLUMNS = ("prediction_id", "stage", "request_key", "response_text")
STAGE_LAYOUTS = {
    "identification": ("metric_id", "sql_logic", "metrics"),
    "consolidation": (
        *("consolidated_metric_id", "consolidated_sql_core"),
        *("dashboard_analysis_and_consolidation", "consolidated_metrics"),
    ),
    "standardization": (
        *("domain_metric_id", "governed_sql_core"),
        *("domain_metric_recommendations", "recommended_metrics"),
    ),
}


class UnclosedObject(dict):
    """A partially parsed JSON object whose closing brace was never reached."""


def parse_json_prefix(text: str):
    """Parse the valid JSON prefix of the text and return (value, remainder).

    The remainder is empty if the value is incomplete.
    """
    text = text.lstrip(" \t\r\n")
    try:
        value, end = plain.EXACT_DECODER.raw_decode(text)
        return value, text[end:].lstrip(" \t\r\n")
    except ValueError:
        container, rest = {"{": UnclosedObject(), "[": []}.get(text[:1]), "," + text[1:]
    while container is not None and rest.startswith(","):
        value, rest = parse_json_prefix(rest[1:])
        if isinstance(container, list):
            container.append(value)
        elif isinstance(value, str):
            container[value], rest = (
                parse_json_prefix(rest[1:]) if rest.startswith(":") else (None, "")
            )
        else:
            break
    return container, ""


def reference_salvage(answers):
    for answer in answers:
        if answer["stage"] not in STAGE_LAYOUTS:
            continue
        id_field, sql_field, *path = STAGE_LAYOUTS[answer["stage"]]
        text = re.sub(r"\A[^{]*", "", answer["response_text"].split("```json", 1)[-1])
        metrics = plain.get_nested(parse_json_prefix(text)[0], *path)
        for metric_no, item in enumerate(
            metrics if isinstance(metrics, list) else [], start=1
        ):
            if type(item) is dict:
                yield {
                    name: answer[name]
                    for name in ("prediction_id", "stage", "request_key")
                } | {
                    "metric_no": metric_no,
                    "item_id": plain.as_exact_text(item.get(id_field)),
                    "sql_text": plain.as_exact_text(item.get(sql_field)),
                    "metric_json": plain.as_exact_text(item),
                }


def normalize_metric_json(df):
    for row in collect_rows(df):
        yield row | {
            "metric_json": plain.as_exact_text(
                plain.parse_exact_json(row["metric_json"])
            )
        }


def test_salvage_job_matches_reference(spark, data, tmp_path):
    truncated_answers = [
        answer
        for answer in plain.triaged(data)
        if plain.get_nested(answer, "response", "candidates", 0, "finish_reason")
        == "MAX_TOKENS"
        and answer["status"] in ("no_json", "invalid_json")
    ]
    batches.salvage_cut_off_answers(spark, data.dir, str(tmp_path))
    salvaged_df = spark.read.parquet(str(tmp_path / "salvaged_metrics"))
    assert_same_rows(
        normalize_metric_json(salvaged_df), reference_salvage(truncated_answers)
    )


def test_truncated_and_corrupted_json_matches_reference(spark):
    metrics_json = (
        '[{"metric_id": "a}\\"]", "sql_logic": "x\ny", "n": [{"metrics": [{}]}]}, 7, [{}], null,'
        ' {"domain_metric_id": 1.50, "governed_sql_core": {"a": -1e400}}, {}, {}]'
    )
    flat = f'{{"summary": {{"metrics": [{{"a": 1}}]}}, "m\\u0065trics": {metrics_json}, "z": [{{}}]}}'
    nested = f'{{"domain_metric_recommendations": {{"a": true, "recommended_metrics": {metrics_json}}}}}'
    full_texts = [
        ("identification", f"Well {{so}} ```json\n{flat}\n```"),
        (
            "identification",
            f'{flat[:-1]}, "metrics": [{{"metric_id": "later"}}]}}, {flat}',
        ),
        (
            "standardization",
            f'{nested[:-1]}, "recommended_metrics": [{{}}], {nested[1:40]}',
        ),
    ]
    rng = random.Random(4)
    texts = [
        (stage, text[:end])
        for stage, text in full_texts
        for end in range(len(text) + 1)
    ]
    for stage, text in full_texts * 300:
        offset = rng.randrange(len(text))
        mutation = rng.choice([*"{}[]:,\"'\\0 x\f", "", "NaN"])
        texts.append(
            (stage, text[:offset] + mutation + text[offset + rng.randrange(2) :])
        )
    texts += [
        (None, flat),
        ("consolidation", flat),
        ("identification", '{"metrics": {"a": {}}'),
    ]
    answers = [
        dict(zip(ANSWER_COLUMNS, (i, stage, "k", text)))
        for i, (stage, text) in enumerate(texts)
    ]
    expected = [*reference_salvage(answers)]
    assert len(expected) > 1_000 and any(row["item_id"] == "later" for row in expected)
    assert_same_rows(
        normalize_metric_json(recover_metrics(spark.createDataFrame(answers))), expected
    )


def test_recovers_all_complete_items_from_long_list(spark):
    text = json.dumps({"metrics": [{"metric_id": f"m{i}"} for i in range(3_000)]})[:-10]
    answer = dict(zip(ANSWER_COLUMNS, (1, "identification", "k", text)))
    recovered = recover_metrics(spark.createDataFrame([answer])).collect()
    assert [row.item_id for row in recovered] == [f"m{i}" for i in range(2_999)]
