"""Tree-reduce groups of any size to one model response each, using prompts of bounded length.

The first level prompts the model with a group's items. Each later level prompts it to merge its
previous responses, until only one remains. Each level runs as one Spark job over all unfinished
groups, and the number of levels is logarithmic in the size of the largest group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metriclode.functions.audit import to_whole_units
from metriclode.functions.columns import with_columns_once
from metriclode.functions.json_nodes import parse_lenient_json
from metriclode.functions.prompts import records_to_json, render_prompt
from metriclode.operators.answers import json_error_reason, with_parsed_json
from metriclode.operators.inference import ModelClient, batch_infer_with_checkpoints
from metriclode.operators.requests import with_prompt
from metriclode.operators.skew import with_running_total, skew_safe_join
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.files import save_table
from metriclode.sources.filesystem import join_path
from metriclode.sources.workspace import materialize, scratch_scope

ANSWERS_TOO_LONG = "answers_too_long"

# Groups are packed in segments of this many prompts. Only a segment's last prompt may be underfilled.
_PROMPTS_PER_SEGMENT = 64


@dataclass(frozen=True)
class TreePrompts:
    """Prompt configuration for a tree reduction. Both templates may use ``{request_key}``.

    Attributes:
        items: A template with an ``{items}`` placeholder for a JSON array of some of a group's rows.
        merge: A template with an ``{answers}`` placeholder for a JSON array of previous responses
            for one group.
        answer_schema: The schema of every response.
        budget: The maximum prompt length in code points. Only single-item prompts may exceed it.
    """

    items: str
    merge: str
    answer_schema: StructType | str
    budget: int = 20_000


def analyze_groups_hierarchically(
    df: DataFrame,
    key_col: str,
    prompts: TreePrompts,
    client: ModelClient,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per non-null ``key_col``, as ``request_key``, with its final response fields.

    Each row's other columns form an item. Items are not deduplicated, and are sorted by their JSON
    text so that similar ones share a prompt. Every item and every intermediate response appears,
    untruncated, in exactly one prompt. ``call_count`` is the number of prompts for a group,
    ``levels`` is the number of calls in its longest chain, and ``longest_prompt`` is the length of
    its longest prompt in code points.

    ``status`` is ``ok`` or the reason the group has no response: ``failed``, ``no_json`` or
    ``invalid_json`` for an unsuccessful call, or ``answers_too_long`` if the responses are too long
    to merge. A failure in one group does not affect the others.

    All calls are written to ``calls`` under ``output_dir`` with their group, level, prompt and raw
    response, and unsuccessful ones are also written to ``rejected``. Rerunning with the same
    directory sends only failed or new prompts.

    Raises:
        ValueError: If a template uses an unknown placeholder. Raised before any call is made.
    """
    _template_overhead_length(prompts.merge, "answers", "")
    item = F.struct(*(F.col(f"`{name}`") for name in df.columns if name != key_col))
    pending_df = df.dropna(subset=key_col).select(
        F.col(key_col).cast("string").alias("request_key"),
        records_to_json(item).alias("text"),
        F.lit(0).alias("chain"),
    )
    with scratch_scope():
        level_dfs, order_col, template, placeholder = [], "text", prompts.items, "items"
        while not level_dfs or not pending_df.isEmpty():
            bundles_df = materialize(
                _pack_into_bundles(
                    pending_df, order_col, template, placeholder, prompts.budget
                )
            )
            # A response that is alone in its bundle is deferred to the next level.
            should_send = F.col("piece_count") > (1 if level_dfs else 0)
            template_vars = {
                "request_key": F.col("request_key"),
                placeholder: F.format_string("[%s]", "text"),
            }
            requests_df = with_prompt(
                bundles_df.filter(should_send), template, settings, **template_vars
            )
            level_dfs.append(
                _run_level_requests(requests_df, len(level_dfs) + 1, client, output_dir)
            )
            pending_df = materialize(
                _get_pending_merges(level_dfs[-1], bundles_df.filter(~should_send))
            )
            order_col, template, placeholder = "place", prompts.merge, "answers"
        calls_df = save_table(
            reduce(DataFrame.union, level_dfs), join_path(output_dir, "calls")
        )
    save_table(
        calls_df.filter(F.col("status") != "ok"), join_path(output_dir, "rejected")
    )
    return _summarize_group_results(calls_df, prompts.answer_schema)


def _template_overhead_length(template: str, placeholder: str, value: str) -> Column:
    template_vars = {"request_key": F.col("request_key"), placeholder: F.lit(value)}
    return F.length(render_prompt(template, **template_vars))


def _pack_into_bundles(
    df: DataFrame, order_col: str, template: str, placeholder: str, budget: int
) -> DataFrame:
    """Pack each group's texts, in order, into bundles that fit the budget, ordered by ``place``.

    A distributed running total splits each group into segments of bounded size. Within a segment, a
    fold starts a new bundle whenever the next text would not fit.
    """
    empty_length, one_char_length = (
        _template_overhead_length(template, placeholder, value) for value in ("", "[")
    )
    capacity = F.floor(
        (budget - one_char_length)
        / F.greatest(one_char_length - empty_length, F.lit(1))
    )
    # Add one character for the comma or closing bracket that follows each text.
    sized_df = df.withColumn("size", F.length("text").cast("long") + 1)
    offsets_df = with_running_total(
        sized_df, ["request_key"], [order_col], F.col("size"), "end"
    )
    start = F.col("end") - F.col("size")
    entries = F.sort_array(
        F.collect_list(F.struct(start.alias("start"), "end", "text", "chain"))
    )
    segments_df = offsets_df.groupBy(
        "request_key", to_whole_units(start, _PROMPTS_PER_SEGMENT * budget)
    ).agg(entries.alias("entries"))
    entries, entry_count = F.col("entries"), F.size("entries")

    def split_on_overflow(starts: Column, index: Column) -> Column:
        bundle_size = entries[index]["end"] - entries[F.element_at(starts, -1)]["start"]
        overflows = (index > 0) & (bundle_size > F.col("room"))
        return F.when(overflows, F.array_append(starts, index)).otherwise(starts)

    def slice_bundle(start_index: Column, bundle_index: Column) -> Column:
        end_index = F.coalesce(F.get("firsts", bundle_index + 1), entry_count)
        return F.slice(entries, start_index + 1, end_index - start_index)

    bundle_starts = F.aggregate(
        F.sequence(F.lit(0), entry_count - 1), F.array(F.lit(0)), split_on_overflow
    )
    boundaries_df = with_columns_once(
        with_columns_once(segments_df, room=capacity), firsts=bundle_starts
    )
    return boundaries_df.select(
        "request_key", F.explode(F.transform("firsts", slice_bundle)).alias("own")
    ).select(
        "request_key",
        F.col("own")[0]["start"].alias("place"),
        F.array_join("own.text", ",").alias("text"),
        F.array_max("own.chain").alias("chain"),
        F.size("own").alias("piece_count"),
    )


def _run_level_requests(
    requests_df: DataFrame, level: int, client: ModelClient, output_dir: str
) -> DataFrame:
    """Run and materialize one level's calls, reusing checkpoints only for identical prompts."""
    option_cols = ["temperature", "max_output_tokens"]
    key_cols = ["request_key", "place", "digest"]
    keyed_df = requests_df.withColumn(
        "digest", F.sha2(F.concat_ws(" ", *option_cols, "prompt"), 256)
    )
    path = join_path(output_dir, "responses", str(level))
    responses_df = batch_infer_with_checkpoints(
        keyed_df.select(*key_cols, "prompt", *option_cols), key_cols, client, path
    )
    status = F.coalesce(F.when(F.col("status") == "ok", json_error_reason()), "status")
    return materialize(
        with_parsed_json(keyed_df.join(responses_df.hint("merge"), key_cols)).select(
            "request_key",
            F.lit(level).alias("level"),
            "place",
            (F.col("chain") + 1).alias("chain"),
            "piece_count",
            "prompt",
            status.alias("status"),
            "response_text",
            "error",
            "json_text",
        )
    )


def _get_pending_merges(calls_df: DataFrame, deferred_df: DataFrame) -> DataFrame:
    """Return unmerged responses for groups that have several, made progress and have not failed."""
    text = F.col("json_text").alias("text")
    responses_df = calls_df.select("request_key", "place", text, "chain", "status")
    unmerged_df = responses_df.unionByName(
        deferred_df.drop("piece_count"), allowMissingColumns=True
    )
    active_groups_df = (
        unmerged_df.groupBy("request_key")
        .agg(((F.count("*") > 1) & F.every(F.col("status") == "ok")).alias("goes_on"))
        .filter("goes_on")
    )
    pending_df = skew_safe_join(
        unmerged_df, active_groups_df, "request_key", "left_semi", ["place"]
    )
    return pending_df.drop("status")


def _summarize_group_results(
    calls_df: DataFrame, answer_schema: StructType | str
) -> DataFrame:
    schema = (
        StructType.fromDDL(answer_schema)
        if isinstance(answer_schema, str)
        else answer_schema
    )
    merged_count = F.sum(F.when(F.col("level") > 1, F.col("piece_count")).otherwise(0))
    error_status = F.min(F.nullif("status", F.lit("ok")))
    status = F.coalesce(
        error_status,
        F.when(F.count("*") - merged_count > 1, ANSWERS_TOO_LONG),
        F.lit("ok"),
    )
    groups_df = calls_df.groupBy("request_key").agg(
        status.alias("status"),
        F.max_by("json_text", "level").alias("json_text"),
        F.count("*").alias("call_count"),
        F.max("chain").alias("levels"),
        F.max(F.length("prompt")).cast("long").alias("longest_prompt"),
    )
    parsed_response = F.when(
        F.col("status") == "ok", parse_lenient_json(F.col("json_text"), schema)
    )
    return with_columns_once(groups_df, _answer=parsed_response).select(
        "request_key", "status", "_answer.*", "call_count", "levels", "longest_prompt"
    )
