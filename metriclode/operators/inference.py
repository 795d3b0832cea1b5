"""Distributed batch inference with a user-supplied language model.

Model calls are slow, expensive and non-deterministic, so responses are always persisted before
they are read. A retried task calls the model again, but only one attempt's output is stored.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metriclode.functions.columns import with_columns_once
from metriclode.functions.json_nodes import parse_lenient_json
from metriclode.functions.prompts import records_to_json, request_prompt
from metriclode.operators.answers import json_error_reason, with_parsed_json
from metriclode.operators.requests import pack_groups, with_prompt
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.files import save_table
from metriclode.sources.filesystem import join_path
from metriclode.sources.keyed_table import KeyedTable
from metriclode.sources.workspace import materialize

Model = Callable[[str, float | None, int | None], str]
"""Takes ``(prompt, temperature, max_output_tokens)`` and returns the response text, or raises."""

_Batches = Iterator[pa.RecordBatch]
_MODEL_INPUT_COLUMNS = ["prompt", "temperature", "max_output_tokens"]
_MODEL_OUTPUT_COLUMNS = ["status", "response_text", "error"]
_NUM_HASH_BUCKETS = 2**20


@dataclass(frozen=True)
class ModelClient:
    """Configuration for calling a model from executors.

    Attributes:
        make_model: Factory that opens a connection or loads the weights; called once per task.
        tasks: Number of inference tasks. Defaults to one per cluster core.
        threads: Concurrent calls per task. The model must be thread-safe if this exceeds 1.
        attempts: Maximum attempts per request before it is marked as failed.
        retry_seconds: Initial backoff delay, doubled on each subsequent retry.
        wave_size: Requests per task between checkpoints in checkpointed inference.
        tolerated_failures: Maximum failed requests allowed in a stage of a catalogue run.
    """

    make_model: Callable[[], Model]
    tasks: int | None = None
    threads: int = 1
    attempts: int = 1
    retry_seconds: float = 1.0
    wave_size: int = 2_000
    tolerated_failures: int = 0


def unpack_requests(requests: DataFrame) -> DataFrame:
    """Flatten the ``request`` struct into prompt and generation config columns."""
    prompt = request_prompt(F.col("request")).alias("prompt")
    return requests.select("*", prompt, "request.generation_config.*").drop("request")


def _make_inference_fn(client: ModelClient) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function.

    The closure captures only plain values, so executors do not need this library installed.
    """
    make_model = client.make_model
    threads = client.threads
    delays = [0.0] + [
        client.retry_seconds * 2**retry for retry in range(client.attempts - 1)
    ]

    def call_with_retries(
        model: Model, prompt: str | None, *options: float | None
    ) -> tuple:
        if not prompt:
            return "no_prompt", None, None
        for delay in delays:
            if delay:
                time.sleep(delay)
            try:
                # Encoding rejects non-string responses and strings that Arrow cannot store.
                return "ok", str.encode(model(prompt, *options)), None
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}".encode(errors="replace")
        return "failed", None, error

    def infer_batches(batches: _Batches) -> _Batches:
        model = None
        with ThreadPoolExecutor(threads) as pool:
            map_fn = pool.map if threads > 1 else map
            for batch in filter(len, batches):
                if model is None:
                    model = make_model()
                input_columns = (
                    batch[name].to_pylist() for name in _MODEL_INPUT_COLUMNS
                )
                output_columns = zip(
                    *map_fn(call_with_retries, [model] * len(batch), *input_columns)
                )
                output_batch = batch.drop_columns(_MODEL_INPUT_COLUMNS)
                for name, values in zip(_MODEL_OUTPUT_COLUMNS, output_columns):
                    output_batch = output_batch.append_column(
                        name, pa.array(values, pa.string())
                    )
                yield output_batch

    return infer_batches


def _get_num_tasks(requests: DataFrame, client: ModelClient) -> int:
    return client.tasks or requests.sparkSession.sparkContext.defaultParallelism


def _call_model(requests: DataFrame, client: ModelClient) -> DataFrame:
    schema = StructType(list(requests.drop(*_MODEL_INPUT_COLUMNS).schema))
    for name in _MODEL_OUTPUT_COLUMNS:
        schema.add(name, "string")
    return requests.repartition(_get_num_tasks(requests, client)).mapInArrow(
        _make_inference_fn(client), schema
    )


def batch_infer(requests: DataFrame, client: ModelClient, path: str) -> DataFrame:
    """Run inference on every request, write the responses to ``path`` and return the saved table.

    ``prompt``, ``temperature`` and ``max_output_tokens`` are sent to the model; all other columns
    pass through. ``status`` is ``ok`` with a ``response_text``, ``failed`` with an ``error``, or
    ``no_prompt``. A failed call never affects other requests.
    """
    return save_table(_call_model(requests, client), path)


def batch_infer_with_checkpoints(
    requests: DataFrame, key_columns: Sequence[str], client: ModelClient, path: str
) -> DataFrame:
    """Run a restartable :func:`batch_infer` that checkpoints after each wave of requests.

    Rerunning with the same ``path`` sends only failed or unprocessed requests, so an interruption
    loses at most the wave in progress.
    """
    table = KeyedTable(
        requests.sparkSession, path, _call_model(requests, client).schema, key_columns
    )
    if table.exists():
        completed = table.read().filter(F.col("status") != "failed")
        requests = requests.join(completed, list(key_columns), "left_anti")
    # Sort by hash bucket before materializing so each wave can skip the data pages of other waves.
    bucketed = requests.withColumn(
        "_lot", F.pmod(F.xxhash64(*key_columns), F.lit(_NUM_HASH_BUCKETS))
    )
    pending = materialize(bucketed.sortWithinPartitions("_lot"))
    num_waves = math.ceil(
        pending.count() / (client.wave_size * _get_num_tasks(requests, client))
    )
    for wave in range(num_waves):
        in_wave = F.col("_lot").between(
            wave * _NUM_HASH_BUCKETS // num_waves,
            (wave + 1) * _NUM_HASH_BUCKETS // num_waves - 1,
        )
        table.upsert(_call_model(pending.filter(in_wave).drop("_lot"), client))
    return table.read()


def resume_batch_inference(
    requests: DataFrame, triaged_responses: DataFrame, client: ModelClient, path: str
) -> DataFrame:
    """Reuse each request's latest valid response and run inference on the remaining requests."""
    response = F.struct("processed_at", "prediction_id", "response_text")
    previous_responses = triaged_responses.groupBy("request_id").agg(
        F.count("*").alias("earlier_answers"),
        F.max(F.when(F.col("status") == "ok", response)).alias("kept"),
    )
    progress = materialize(
        requests.select("request_id", *_MODEL_INPUT_COLUMNS)
        .join(previous_responses, "request_id", "left")
        .fillna({"earlier_answers": 0})
    )
    is_done = F.col("kept").isNotNull()
    pending = progress.filter(~is_done).select("request_id", *_MODEL_INPUT_COLUMNS)
    new_responses = batch_infer_with_checkpoints(pending, ["request_id"], client, path)
    return progress.join(new_responses, "request_id", "left").select(
        "request_id",
        F.when(is_done, "stored").otherwise("new").alias("origin"),
        "kept.prediction_id",
        "earlier_answers",
        F.when(is_done, "ok").otherwise(F.col("status")).alias("status"),
        F.coalesce("kept.response_text", "response_text").alias("response_text"),
    )


def analyze_groups(
    df: DataFrame,
    key_column: str,
    template: str,
    response_schema: StructType | str,
    client: ModelClient,
    output_dir: str,
    max_items: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send one prompt per group of rows and parse each response into typed columns.

    The template may use the placeholders ``{request_key}`` and ``{items}``, a JSON array of the
    group's non-key columns. Under ``output_dir``, raw responses are written to ``answers`` and
    invalid ones, with the reason, to ``rejected``. If ``max_items`` is set, groups are split into
    chunks, each producing one result row.
    """
    schema = (
        StructType.fromDDL(response_schema)
        if isinstance(response_schema, str)
        else response_schema
    )
    packed = pack_groups(
        df, key_column, df.drop(key_column).columns, max_items=max_items
    )
    group_columns = packed.drop("items").columns
    placeholders = {
        "request_key": F.col("request_key"),
        "items": records_to_json("items"),
    }
    requests = with_prompt(packed, template, settings, **placeholders)
    responses = batch_infer(requests, client, join_path(output_dir, "answers"))

    is_valid = F.col("status") == "ok"
    status = F.coalesce(F.when(is_valid, json_error_reason()), "status")
    validated = with_parsed_json(responses).withColumn("status", status)
    save_table(
        validated.filter(~is_valid).select(*responses.columns),
        join_path(output_dir, "rejected"),
    )
    parsed = F.when(is_valid, parse_lenient_json(F.col("json_text"), schema))
    return with_columns_once(validated, _answer=parsed).select(
        *group_columns, "status", "_answer.*"
    )
