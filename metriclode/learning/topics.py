"""Cluster dashboards into topics using spherical k-means on TF-IDF vectors.

The vocabulary size is not capped. Centroids within a size limit are broadcast, so each iteration
scans the vectors once and shuffles only partial sums. Larger centroids are joined to the vectors by
word. All sums use integers, so results do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from metriclode.functions.columns import value_with_max_weight, with_columns_once
from metriclode.functions.metric_rules import PERIODS
from metriclode.functions.sql_outline import DATE_UNITS
from metriclode.learning.dashboard_words import tokenize_dashboards
from metriclode.operators.skew import skew_safe_join, top_n_per_group
from metriclode.sources.workspace import materialize, release_materialized

_TERMS_PER_TOPIC = 5
_VECTOR_SCALE = 10_000
# Limit on (topic, word) pairs. Each takes 22 bytes when collected and 10 bytes when broadcast.
_MAX_BROADCAST_WEIGHTS = 10_000_000

# SQL keywords and metric naming terms, which describe how a metric is computed, not its subject.
_STOP_WORDS = (
    "and approx as avg by case cast coalesce count countif current date diff distinct divide else "
    "end id if ifnull in is max mean min not null nullif numeric of on or order over per ratio "
    "round rows running safe sum the then total unique when"
).split() + [*PERIODS, *DATE_UNITS]


def discover_topics(
    dashboards: DataFrame, metrics: DataFrame, topics: int = 30, seed: int = 42
) -> DataFrame:
    """Assign each dashboard that has metrics a ``topic_no`` and that topic's top terms.

    Iterates until the assignments converge or rounding makes them cycle back to an earlier state.
    Dashboards that share no words with any topic default to topic 0.
    """
    dashboard_ids = materialize(metrics.select("dashboard_id").dropna().distinct())
    words = tokenize_dashboards(
        dashboards, metrics, ["metric_id", "metric_sql_core", "table_name"]
    )
    filtered_words = words.filter(~F.col("word").isin(_STOP_WORDS))
    vectors = _build_vectors(
        skew_safe_join(filtered_words, dashboard_ids, "dashboard_id", "left_semi"),
        dashboard_ids,
    )

    assigned = _run_kmeans(vectors, _sample_seeds(vectors, topics, seed))
    assigned = dashboard_ids.join(assigned, "dashboard_id", "left").fillna(
        {"topic_no": 0}
    )
    terms = _top_terms(skew_safe_join(vectors, assigned, "dashboard_id"))
    # Safe to broadcast: there is only one row of terms per topic.
    return assigned.join(F.broadcast(terms), "topic_no", "left").select(
        "dashboard_id",
        "topic_no",
        F.coalesce("topic_terms", F.array()).alias("topic_terms"),
    )


def _run_kmeans(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    # The number of centroids containing a word is bounded by the topic count and by the word's
    # document frequency.
    max_centroids_per_word = F.least("count", F.lit(seeds.count()))
    max_weights = (
        vectors.groupBy("word").count().agg(F.sum(max_centroids_per_word)).first()[0]
        or 0
    )
    kmeans_fn = (
        _run_kmeans_broadcast
        if max_weights <= _MAX_BROADCAST_WEIGHTS
        else _run_kmeans_with_joins
    )
    return kmeans_fn(vectors, seeds)


def _run_kmeans_broadcast(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run k-means with broadcast centroids, materializing each vector as one row of hashed words."""
    sc = vectors.sparkSession.sparkContext
    entries = F.collect_list(F.struct("word", "weight")).alias("entries")
    hashed = vectors.withColumn("word", F.xxhash64("word"))
    packed = materialize(hashed.groupBy("dashboard_id").agg(entries))
    # Safe to broadcast: there is only one seed per topic.
    centroids, _ = _collect_centroids(packed.join(F.broadcast(seeds), "dashboard_id"))
    seen_checksums = set()
    while True:
        centroids_bc = sc.broadcast(centroids)
        members = with_columns_once(
            packed, topic_no=_nearest_centroid(centroids_bc)
        ).dropna(subset="topic_no")
        centroids, checksum = _collect_centroids(members)
        if checksum in seen_checksums:
            break
        seen_checksums.add(checksum)
        centroids_bc.destroy()
    assigned = materialize(members.drop("entries"))
    centroids_bc.destroy()
    release_materialized(packed, seeds)
    return assigned


def _collect_centroids(
    members: DataFrame,
) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], int]:
    """Collect ``(topic_no, sorted words, weights)`` in topic order, plus an assignment checksum."""
    checksum = F.bit_xor(F.xxhash64("dashboard_id", "topic_no", "word")).alias("digest")
    norm = F.sqrt(_sum_squared_weights().over(Window.partitionBy("topic_no")))
    centroid_table = (
        members.select("dashboard_id", "topic_no", F.inline("entries"))
        .groupBy("topic_no", "word")
        .agg(F.sum("weight").alias("weight"), checksum)
        .withColumn("weight", _scale_weight(norm).cast("short"))
        .toArrow()
        .sort_by("word")
    )
    topic_nos, words, weights, checksums = (
        column.to_numpy() for column in centroid_table.columns
    )
    centroids = [
        (no, words[topic_nos == no], weights[topic_nos == no])
        for no in np.unique(topic_nos)
    ]
    return centroids, int(np.bitwise_xor.reduce(checksums))


def _nearest_centroid(centroids_bc: Broadcast) -> Column:
    """Return the topic nearest to a row's ``entries``, or null if no topic shares a word.

    Ties go to the lowest topic number.
    """

    @F.arrow_udf("int")
    def nearest_topic(words: pa.Array, weights: pa.Array) -> pa.Array:
        vocab, inverse = np.unique(words.flatten().to_numpy(), return_inverse=True)
        sizes = words.value_lengths().to_numpy()
        flat_weights = weights.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        best_topic = np.zeros(len(words), np.int32)
        best_cosine = np.zeros(len(words), np.int64)
        for topic_no, centroid_words, centroid_weights in centroids_bc.value:
            idx = np.searchsorted(centroid_words, vocab) % len(centroid_words)
            vocab_weights = np.where(
                centroid_words[idx] == vocab, centroid_weights[idx], 0
            )
            cosine = np.add.reduceat(flat_weights * vocab_weights[inverse], starts)
            best_topic[cosine > best_cosine] = topic_no
            best_cosine = np.maximum(best_cosine, cosine)
        return pa.array(best_topic, mask=best_cosine == 0)

    return nearest_topic("entries.word", "entries.weight")


def _run_kmeans_with_joins(vectors: DataFrame, assigned: DataFrame) -> DataFrame:
    checksum = F.bit_xor(F.xxhash64("dashboard_id", "topic_no")).alias("digest")
    checksums = []
    while len(checksums) == len({*checksums}):
        centroids = _compute_centroids(vectors, assigned)
        observation = Observation()
        release_materialized(assigned)
        assigned = materialize(
            _assign_topics(vectors, centroids).observe(observation, checksum)
        )
        release_materialized(centroids)
        checksums.append(observation.get["digest"])
    return assigned


def _sum_squared_weights() -> Column:
    return F.sum(F.col("weight").cast("decimal(18, 0)") * F.col("weight"))


def _scale_weight(length: Column) -> Column:
    return F.ceil(F.col("weight") / length * _VECTOR_SCALE)


def _normalize_vectors(weights: DataFrame, key: str) -> DataFrame:
    """Scale each key's vector of integer ``weight`` values to a fixed L2 norm."""
    weights = materialize(weights)
    norms = weights.groupBy(key).agg(F.sqrt(_sum_squared_weights()).alias("length"))
    scaled = _scale_weight(F.col("length")).alias("weight")
    normalized = materialize(
        skew_safe_join(weights, norms, key).select(key, "word", scaled)
    )
    release_materialized(weights)
    return normalized


def _build_vectors(words: DataFrame, dashboard_ids: DataFrame) -> DataFrame:
    idf = F.ceil(F.log1p(dashboard_ids.count() / F.count("*")) * _VECTOR_SCALE).alias(
        "weight"
    )
    weighted = skew_safe_join(words, words.groupBy("word").agg(idf), "word")
    return _normalize_vectors(weighted, "dashboard_id")


def _sample_seeds(vectors: DataFrame, topics: int, seed: int) -> DataFrame:
    """Sample one dashboard per topic as its initial centroid, each with a distinct word set."""
    sampled = (
        vectors.groupBy("dashboard_id")
        .agg(F.bit_xor(F.xxhash64(F.lit(seed), "word")).alias("draw"))
        .groupBy("draw")
        .agg(F.min("dashboard_id").alias("dashboard_id"))
        .orderBy("draw")
        .limit(topics)
    )
    sorted_seeds = sampled.agg(
        F.sort_array(F.collect_list("dashboard_id")).alias("seeds")
    )
    return materialize(
        sorted_seeds.select(F.posexplode("seeds").alias("topic_no", "dashboard_id"))
    )


def _compute_centroids(vectors: DataFrame, assigned: DataFrame) -> DataFrame:
    members = skew_safe_join(vectors, assigned, "dashboard_id")
    sums = members.groupBy("topic_no", "word").agg(F.sum("weight").alias("weight"))
    return _normalize_vectors(sums, "topic_no")


def _assign_topics(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    return (
        skew_safe_join(vectors, centroids.withColumnRenamed("weight", "pull"), "word")
        .groupBy("dashboard_id", "topic_no")
        .agg(F.sum(F.col("weight") * F.col("pull")).alias("cosine"))
        .groupBy("dashboard_id")
        .agg(value_with_max_weight("topic_no", "cosine").alias("topic_no"))
    )


def _top_terms(topic_words: DataFrame) -> DataFrame:
    """Return each topic's top terms, ranked by frequency in the topic and specificity to it."""
    total_count = F.sum("count").over(Window.partitionBy("word"))
    word_counts = topic_words.groupBy("topic_no", "word").count()
    scored = word_counts.withColumn(
        "score", F.col("count") * (F.col("count") / total_count)
    )
    top_words = top_n_per_group(
        scored, ["topic_no"], [F.desc("score"), "word"], _TERMS_PER_TOPIC
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic_no").agg(ranked_terms.alias("topic_terms"))
