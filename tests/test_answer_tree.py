"""Test hierarchical model calls using fake models that only count and sum their inputs."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from metriclode.operators.answer_tree import TreePrompts, analyze_groups_hierarchically
from metriclode.operators.inference import ModelClient
from metriclode.plans import batches
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    group_rows,
    select_fields,
    collect_rows,
)

PROMPTS = TreePrompts(
    "Sum {request_key}\n{items}",
    "Merge\n{answers}",
    "items long, total long",
    budget=200,
)


def adding_model(prompt, temperature, max_output_tokens):
    task, payload = prompt.split("\n")[:2]
    parts = json.loads(payload)
    if task.startswith("Sum"):
        notes = {part["note"] for part in parts}
        if "fail" in notes:
            raise TimeoutError("made up")
        if "chat" in notes:
            return "No idea."
        padding = "." * 150 * ("wordy" in notes)
        parts = [
            {"items": 1, "total": part["value"] or 0, "pad": padding} for part in parts
        ]
    sums = {name: sum(part[name] for part in parts) for name in ("items", "total")}
    return f"Sure: {json.dumps(sums | {'pad': parts[0]['pad']})}"


def run_tree_analysis(spark, rows, output_dir, model=adding_model, prompts=PROMPTS):
    df = spark.createDataFrame(rows, "key string, value long, note string")
    result = analyze_groups_hierarchically(
        df, "key", prompts, ModelClient(lambda: model), str(output_dir)
    )
    outcomes = {row.pop("request_key"): row for row in collect_rows(result)}
    return outcomes, collect_rows(spark.read.parquet(str(output_dir / "calls")))


def count_prompt_items(calls) -> Counter:
    payloads = (json.loads(call["prompt"].split("\n")[1]) for call in calls)
    return Counter(json.dumps(item) for payload in payloads for item in payload)


def test_large_group_reduces_to_one_answer_and_sends_each_item_once(spark, tmp_path):
    rows = [("huge", i % 500, "é😀" * (i % 7)) for i in range(1_200)]
    rows += [
        ("wide", 1, "x" * 900),
        ("wide", 2, None),
        ("small", None, None),
        (None, 5, "dropped"),
    ]
    with configured(spark, NO_BROADCAST_CONF):
        outcomes, calls = run_tree_analysis(
            spark, rows, tmp_path, prompts=replace(PROMPTS, budget=400)
        )
    assert outcomes.keys() == {"huge", "wide", "small"}
    for key, group_calls in group_rows(calls, "request_key").items():
        items = [
            {"value": value, "note": note}
            for group, value, note in rows
            if group == key
        ]
        *child_calls, root_call = sorted(group_calls, key=lambda call: call["level"])
        assert count_prompt_items(c for c in group_calls if c["level"] == 1) == Counter(
            map(json.dumps, items)
        )
        assert count_prompt_items(c for c in group_calls if c["level"] > 1) == Counter(
            c["json_text"] for c in child_calls
        )
        assert outcomes[key] == {
            "status": "ok",
            "items": len(items),
            "total": sum(item["value"] or 0 for item in items),
            "call_count": len(group_calls),
            "levels": root_call["level"],
            "longest_prompt": max(len(call["prompt"]) for call in group_calls),
        }
    assert [call["piece_count"] for call in calls if len(call["prompt"]) > 400] == [1]
    assert outcomes["huge"]["levels"] > 2 and outcomes["huge"]["call_count"] < 130


@pytest.mark.parametrize(
    "template", [PROMPTS.items, PROMPTS.items + "\nAgain: {items}"]
)
def test_group_exactly_at_budget_uses_one_call(spark, tmp_path, template):
    rows = [("a", 1, "😀"), ("a", 2, "x" * 60), ("b", 1, "😀!"), ("b", 2, "x" * 60)]
    items = [{"value": value, "note": note} for _, value, note in rows[:2]]
    payload = json.dumps(items, separators=(",", ":"), ensure_ascii=False)
    budget = len(template.format(request_key="a", items=payload))
    prompts = replace(PROMPTS, items=template, budget=budget)
    outcomes, _ = run_tree_analysis(spark, rows, tmp_path, prompts=prompts)
    assert (outcomes["a"]["call_count"], outcomes["a"]["longest_prompt"]) == (1, budget)
    assert (outcomes["b"]["call_count"], outcomes["b"]["levels"]) == (3, 2)


def test_failures_are_isolated_per_group_and_rerun_retries_only_failed_calls(
    spark, tmp_path
):
    rows = [(key, i, None) for key in ("fine", "fail", "chat") for i in range(10)]
    rows += [
        ("fail", 100, "fail"),
        ("chat", 100, "chat"),
        *[("wordy", 1, "wordy")] * 10,
    ]
    outcomes, _ = run_tree_analysis(spark, rows, tmp_path)
    assert {key: (row["status"], row["total"]) for key, row in outcomes.items()} == {
        "fine": ("ok", 45),
        "fail": ("failed", None),
        "chat": ("no_json", None),
        "wordy": ("answers_too_long", None),
    }
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "error", "response_text"
    )
    assert {*rejected_df.collect()} == {
        ("TimeoutError: made up", None),
        (None, "No idea."),
    }

    def recovered_model(prompt, *options):
        assert '"fail"' in prompt or prompt.startswith("Merge")
        return adding_model(prompt.replace('"fail"', "null"), *options)

    rerun_outcomes, _ = run_tree_analysis(spark, rows, tmp_path, recovered_model)
    assert rerun_outcomes["fail"]["total"] == 145 and rerun_outcomes | {
        "fail": 0
    } == outcomes | {"fail": 0}


def test_supports_non_string_keys_and_arbitrary_columns(spark, tmp_path):
    extra_columns = (
        "map('k', id) AS text",
        "'x' AS place",
        "1 AS `a.b`",
        "2 AS request_key",
    )
    df = spark.range(6).selectExpr(
        "id % 2 AS side", "id AS value", "'' AS note", *extra_columns
    )
    client = ModelClient(lambda: adding_model)
    result = analyze_groups_hierarchically(df, "side", PROMPTS, client, str(tmp_path))
    assert dict(result.select("request_key", "total").collect()) == {"0": 6, "1": 9}


def test_invalid_merge_template_fails_before_any_call(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown prompt slot"):
        run_tree_analysis(
            spark, [("a", 1, None)], tmp_path, prompts=replace(PROMPTS, merge="{items}")
        )
    assert not [*tmp_path.iterdir()]


@pytest.mark.parametrize(
    ("job", "key", "items"),
    [
        (batches.analyze_whole_dashboards, "dashboard_id", "saved_metrics"),
        (
            batches.analyze_whole_domains,
            "business_domain",
            "saved_consolidated JOIN saved_dashboards USING (dashboard_id)",
        ),
    ],
    ids=["dashboards", "domains"],
)
def test_group_review_includes_every_metric(spark, data, job, key, items):
    def counting_model(prompt, *options):
        parts, _ = json.JSONDecoder().raw_decode(prompt, prompt.index("\n\n[") + 2)
        return json.dumps(
            {"metric_count": sum(part.get("metric_count", 1) for part in parts)}
        )

    reviews = collect_rows(job(spark, data.dir, ModelClient(lambda: counting_model)))
    expected = data.sql(f"""SELECT {key} AS request_key, count(*) AS metric_count
        FROM {items} WHERE {key} IS NOT NULL GROUP BY ALL""")
    assert_same_rows(select_fields(reviews, "request_key", "metric_count"), expected)
