"""Test near-duplicate clustering against a brute-force all-pairs Python reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metriclode.llm import arrays, jobs, near_dedup
from metriclode.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from metriclode.llm.shingle_vectors import NearDuplicateConfig, build_candidate_vectors
from metriclode.llm.weighted_minhash import consistent_weighted_samples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    document,
    make_documents_df,
    lowered_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, collect_rows


def brute_force_clusters(docs):
    texts = {doc["text"] or "" for doc in docs}
    shingles = {
        text: Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for text, words in zip(texts, map(lowered_words, texts))
    }
    doc_freq = Counter(
        shingle for shingle_counts in shingles.values() for shingle in shingle_counts
    )
    weights = {
        text: {
            shingle: (1 + math.log(term_freq))
            * (2 - math.log(doc_freq[shingle], len(texts) + 1))
            for shingle, term_freq in shingle_counts.items()
        }
        for text, shingle_counts in shingles.items()
    }
    total_weights, labels = {text: sum(weights[text].values()) for text in texts}, {
        t: t for t in texts
    }
    for a, b in combinations(texts, 2):
        shared_shingles = weights[a].keys() & weights[b].keys()
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle]) for shingle in shared_shingles
        )
        if intersection / (total_weights[a] + total_weights[b] - intersection) >= 0.8:
            labels = {
                text: labels[a] if label == labels[b] else label
                for text, label in labels.items()
            }
    for members in group_rows(docs, lambda doc: labels[doc["text"] or ""]).values():
        ids = sorted(
            (doc["doc_id"] for doc in members), key=lambda i: (i is None, i or 0)
        )
        for rank, doc_id in enumerate(ids):
            yield {
                "doc_id": doc_id,
                "class_id": ids[0],
                "class_size": len(ids),
                "kept": not rank,
            }


def drop_words(text, num_words, seed):
    """Return a near-duplicate of ``text`` with ``num_words`` random words removed."""
    words = text.split()
    for _ in range(num_words):
        words.pop(random.Random(f"{seed} {len(words)}").randrange(len(words)))
    return " ".join(words)


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    features = arrays.mix64(np.arange(300))
    base_weights = rng.gamma(1, 3, 300) + 0.01
    independent_weights = rng.gamma(1, 3, 300) + 0.01
    for other_weights in (
        base_weights,
        base_weights * 0.8,
        (base_weights + independent_weights) / 2,
        independent_weights,
    ):
        similarity = (
            np.minimum(base_weights, other_weights).sum()
            / np.maximum(base_weights, other_weights).sum()
        )
        samples = [
            consistent_weighted_samples(features, weights, 4_000)
            for weights in (base_weights, other_weights)
        ]
        assert np.mean(samples[0] == samples[1]) == pytest.approx(similarity, abs=0.025)


def test_job_matches_reference_on_edge_cases(spark, corpus):
    expected = brute_force_clusters(corpus.rows("documents"))
    assert_same_rows(jobs.near_duplicates(spark, corpus.dir), expected)


def test_no_edges_are_lost_when_group_spans_multiple_tiles(spark, without_broadcasts):
    variants = [
        drop_words(generate_text(1, 150), 1 + seed % 6, seed) for seed in range(120)
    ]
    outlier_variants = [drop_words(text, 1, "again") for text in variants[5::6]]
    chain = [" ".join(generate_text(2, 400).split()[8 * i :][:120]) for i in range(30)]
    shared_passage = [
        f"{generate_text(3)} {generate_text(10 + i, 25)}" for i in range(20)
    ]
    docs = [
        document(*pair)
        for pair in enumerate(variants + outlier_variants + chain + shared_passage)
    ]
    expected = list(brute_force_clusters(docs))
    assert {1, 2, 30} < {row["class_size"] for row in expected}

    config = NearDuplicateConfig(block_bytes=20_000, tile_shingles=1_500)
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, docs), config).drop("text_md5"),
        expected,
    )


def test_index_reduces_comparisons_for_texts_just_below_threshold(spark, monkeypatch):
    texts = [
        f"{generate_text(1, 170)} {generate_text(100 + i // 2, 12)} {i}"
        for i in range(800)
    ]
    texts_df = make_documents_df(spark, map(document, range(800), texts)).select(
        F.unhex(F.md5("text")).alias("node"), "text"
    )
    vectors_df = build_candidate_vectors(texts_df, len(texts), 1, NearDuplicateConfig())
    tile = vectors_df.withColumns({"label": F.col("node"), "chunk": F.lit(0)}).toArrow()
    comparison_counts = []
    original_similar = near_dedup._TileVectors.similar

    def spy_similar(self, text, others):
        comparison_counts[-1] += len(others)
        return original_similar(self, text, others)

    monkeypatch.setattr(near_dedup._TileVectors, "similar", spy_similar)
    edges = []
    for failure_threshold in (near_dedup._FAILURES_TO_INDEX, math.inf):
        monkeypatch.setattr(near_dedup, "_FAILURES_TO_INDEX", failure_threshold)
        comparison_counts.append(0)
        edges.append(near_dedup._find_tile_edges(tile, 0.8))
    assert edges[0] == edges[1] and len(edges[0]) == 400
    assert comparison_counts[0] < 4_000 and comparison_counts[1] > 300_000


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 300)
    rows = [document(1, text)] * 50 + [
        document(1, generate_text(2)),
        document(2, drop_words(text, 1, 0)),
        document(None, text.upper()),
        document(None, generate_text(3)),
    ]
    deduplicated_rows = collect_rows(
        drop_near_duplicates(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    actual = Counter((row["doc_id"], row["text"]) for row in deduplicated_rows)
    assert actual == Counter(
        [(1, text), (1, generate_text(2)), (None, generate_text(3))]
    )
    assert_conflicting_columns_preserved(deduplicated_rows)
