"""Test temperature mixing: fitting source weights and sampling to fill token budgets."""

import math
import re
import struct
from collections import Counter
from itertools import count

import pytest
import xxhash

from metriclode.llm import jobs
from metriclode.llm.mixing import MixTarget, mix_sources, compute_temperature_weights
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    document,
    make_documents_df,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    group_rows,
    select_fields,
    get_executed_plan,
    collect_rows,
)

SOURCE_SIZES = [900_000, 90_000, 9_000, 1_000]


def fit_temperature_weights(spark, **target_kwargs):
    sources_df = spark.createDataFrame(
        [(size,) for size in SOURCE_SIZES], "tokens long"
    ).coalesce(1)
    return collect_rows(
        compute_temperature_weights(sources_df, MixTarget(**target_kwargs))
    )


def entropy(weights):
    return -sum(weight * math.log2(weight) for weight in weights)


def test_fitted_exponent_meets_target_entropy(spark):
    rows = fit_temperature_weights(spark, entropy_bits=1.5, max_epochs=1_000)
    raw_weights = [size ** rows[0]["exponent"] for size in SOURCE_SIZES]
    assert [row["weight"] for row in rows] == pytest.approx(
        [x / sum(raw_weights) for x in raw_weights]
    )
    assert entropy(row["weight"] for row in rows) == pytest.approx(1.5, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = fit_temperature_weights(spark, entropy_bits=1.9, max_epochs=3)
    assert max(row["budget"] / row["tokens"] for row in rows) == 3
    assert entropy(row["weight"] for row in rows) < 1.9


def test_handles_infeasible_targets(spark):
    assert {
        row["weight"]
        for row in fit_temperature_weights(spark, entropy_bits=5, max_epochs=1_000)
    } == {0.25}
    with pytest.raises(ValueError, match="epochs"):
        fit_temperature_weights(spark, budget_tokens=5_000_000)


def test_fills_budgets_with_full_epochs_then_full_blocks(spark, without_broadcasts):
    sources = ["hot"] * 300 + ["small"] * 30 + [None] * 20
    docs = [
        document(i, generate_text(i, 5 + i % 11), source)
        for i, source in enumerate(sources)
    ]
    target = MixTarget(evenness=0.8, max_epochs=10, block_tokens=100)
    mixed = collect_rows(
        mix_sources(with_conflicting_columns(make_documents_df(spark, docs)), target)
    )
    assert_conflicting_columns_preserved(mixed, "block", "n_tokens")

    total_tokens = sum(len(plain_words(doc["text"])) for doc in docs)
    by_source = group_rows(mixed, "source")
    assert len(by_source["hot"]) < 300 and len(by_source["small"]) > 60 < len(
        by_source[None]
    )
    for source, samples in by_source.items():
        budget = round(samples[0]["weight"] * total_tokens)
        assert 0 <= budget - sum(sample["n_tokens"] for sample in samples) < 15
        counts_by_id = Counter(sample["doc_id"] for sample in samples)
        counts = [
            counts_by_id[doc["doc_id"]] for doc in docs if doc["source"] == source
        ]
        assert max(counts) - min(counts) <= 1
        assert len({(sample["doc_id"], sample["epoch"]) for sample in samples}) == len(
            samples
        )

    block_sizes = Counter(
        (sample["epoch"], sample["block"]) for sample in by_source["small"]
    )
    assert (
        sum(size != block_sizes[0, block] for (_, block), size in block_sizes.items())
        <= 1
    )
    rerun_df = mix_sources(make_documents_df(spark, docs[::-1], partitions=1), target)
    columns = ("doc_id", "epoch", "block", "position")
    assert_same_rows(
        select_fields(collect_rows(rerun_df), *columns), select_fields(mixed, *columns)
    )


def spark_xxhash64(*values) -> int:
    """Reproduce Spark's ``xxhash64`` for long, string and binary values."""
    state = 42
    for value in values:
        if value is not None:
            data = struct.pack("<q", value) if isinstance(value, int) else value
            state = xxhash.xxh64_intdigest(
                data.encode() if isinstance(data, str) else data, state
            )
    return struct.unpack("<q", struct.pack("<Q", state))[0]


def reference_weights(sizes: list[int]) -> list[float]:
    def compute_weights(exponent):
        return [
            size**exponent / sum(other**exponent for other in sizes) for size in sizes
        ]

    target_entropy = 0.25 * entropy(compute_weights(1)) + 0.75 * math.log2(len(sizes))
    low = 0.0
    high = 1.0
    for _ in range(24):
        weights = compute_weights(mid := (low + high) / 2)
        epochs = max(weight * sum(sizes) / size for weight, size in zip(weights, sizes))
        low, high = (
            (mid, high)
            if entropy(weights) > target_entropy or epochs > 4
            else (low, mid)
        )
    return compute_weights(high)


def plain_uses(source, docs: list[dict], budget: int):
    """Yield a source's documents from blocks shuffled each epoch until the next would exceed the budget."""
    seed = bytes(4)
    num_blocks = math.ceil(sum(doc["n_tokens"] for doc in docs) / 32_768)
    docs_by_hash = group_rows(
        docs, lambda doc: spark_xxhash64(seed, doc["doc_id"], doc["text"])
    )
    for epoch in count():
        ranks = {
            key: spark_xxhash64(seed, spark_xxhash64(source), epoch, key % num_blocks)
            for key in docs_by_hash
        }
        for _, key in sorted(zip(ranks.values(), ranks)):
            if (
                budget := budget - sum(doc["n_tokens"] for doc in docs_by_hash[key])
            ) < 0:
                return
            yield from (
                doc | {"epoch": epoch, "block": key % num_blocks}
                for doc in docs_by_hash[key]
            )


def test_job_matches_reference_sampling(spark, corpus):
    docs = [
        doc | {"n_tokens": len(plain_words(doc["text"]))}
        for doc in corpus.rows("documents")
    ]
    by_source = group_rows((doc for doc in docs if doc["n_tokens"]), "source")
    sizes = [
        sum(doc["n_tokens"] for doc in source_docs)
        for source_docs in by_source.values()
    ]
    budgets = (round(weight * sum(sizes)) for weight in reference_weights(sizes))
    expected = [
        sample
        for samples in map(plain_uses, by_source, by_source.values(), budgets)
        for sample in samples
    ]
    columns = ("doc_id", "source", "n_tokens", "epoch", "block")
    actual = collect_rows(jobs.temperature_mixture(spark, corpus.dir))
    assert_same_rows(select_fields(actual, *columns), select_fields(expected, *columns))


def test_job_excludes_empty_texts_and_uses_no_python_udfs(spark, corpus):
    mixture_df = jobs.temperature_mixture(spark, corpus.dir)
    input_sizes = {
        (d["doc_id"], len(plain_words(d["text"]))) for d in corpus.rows("documents")
    }
    sampled_sizes = {
        (sample["doc_id"], sample["n_tokens"]) for sample in collect_rows(mixture_df)
    }
    assert len(sampled_sizes) > 100 and sampled_sizes <= {
        size for size in input_sizes if size[1]
    }
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(mixture_df))
