"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two texts have an edge if they share an LSH band of consistent weighted samples and their weighted
Jaccard similarity meets the threshold. Duplicate clusters are the connected components.

Candidate pairs are never materialized as rows. Vectors are partitioned into *tiles* of bounded
size, and each tile returns only a spanning forest of its edges. The first pass assigns each
neighbourhood of buckets to one tile. Oversized neighbourhoods are split across several tiles, each
of which also receives its buckets' hubs (smallest nodes); this connects a very large group of
duplicates in linear time. The second pass compares the texts in a bucket that are still in
different clusters, so no bucket is capped and no edge is lost. In large buckets, prefix filtering
limits comparisons to texts that also share one of their rarest shingles; all other pairs are
provably below the threshold.
"""

from __future__ import annotations

import math
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import null_safe_join
from metriclode.llm import arrays
from metriclode.llm.batches import BINARY, SMALL_BATCH_CONF, BatchSchema, map_groups
from metriclode.llm.columns import PassthroughColumns, text_or_empty
from metriclode.llm.keepers import doc_id_sort_key, mark_representatives
from metriclode.llm.shingle_vectors import (
    ROUNDING_TOLERANCE,
    NearDuplicateConfig,
    build_candidate_vectors,
)
from metriclode.operators.graph import compute_component_labels, relabel
from metriclode.operators.sieve import mark_possible_matches
from metriclode.sources.workspace import configured, materialize, release_materialized

_EDGE_LAYOUT = BatchSchema(node=BINARY, other=BINARY)
_ROW_OVERHEAD_BYTES = 32
# Build a tile's prefix index (its rarest shingles) after this many non-matching comparisons.
_FAILURES_TO_INDEX = 2_000


class _ChunkPlan(NamedTuple):
    """The ``size`` above which a group is split, and the number of chunks ``shared`` by others."""

    size: float
    shared: int


def find_near_duplicates(
    docs_df: DataFrame, rules: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``kept`` for each row of ``doc_id`` and ``text``.

    A cluster's ``class_id`` is its smallest ``doc_id``, nulls last. Exactly one row with that ID is
    kept, even if rows are duplicated. ``text_md5`` distinguishes rows with the same ``doc_id``.
    Words are compared after ASCII lowercasing. A text shorter than one shingle only matches texts
    with the same words, so null, empty and blank texts form one cluster. Other columns are ignored,
    and empty input returns an empty result. Each text is shingled in full, which takes about sixty
    times its size in memory.
    """
    texts_df = PassthroughColumns(docs_df, "doc_id", "text").rows.withColumn(
        "node", _text_digest()
    )
    row_bytes = F.octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES
    doc_nodes_df = materialize(
        texts_df.select("doc_id", "node", row_bytes.alias("bytes"))
    )
    num_texts, total_bytes = (
        doc_nodes_df.drop("doc_id").distinct().agg(F.count("*"), F.sum("bytes")).first()
    )

    candidates_df = build_candidate_vectors(
        texts_df.select("node", "text"), num_texts, total_bytes or 0, rules
    )
    with configured(docs_df.sparkSession, SMALL_BATCH_CONF):
        vectors_df = materialize(candidates_df)
    labels = _cluster_vectors(vectors_df, rules)
    release_materialized(vectors_df)
    return mark_representatives(
        _with_component_labels(doc_nodes_df, "label", labels),
        "label",
        doc_id_sort_key(),
        "node",
    ).select(
        "doc_id",
        F.col("keep_id").alias("class_id"),
        F.col("group_size").alias("class_size"),
        "kept",
        F.lower(F.hex("node")).alias("text_md5"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, rules: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with the input's columns."""
    passthrough = PassthroughColumns(docs_df, "doc_id", "text")
    join_keys = ["doc_id", "text_md5"]
    duplicates_df = find_near_duplicates(docs_df, rules).filter(F.col("class_size") > 1)
    drop_keys_df = materialize(
        duplicates_df.groupBy(*join_keys)
        .agg(F.every("kept").alias("all_stay"), F.some("kept").alias("one_stays"))
        .filter(~F.col("all_stay"))
    )
    # Join only the rows that might be dropped, so most texts are never shuffled.
    flagged_df = mark_possible_matches(
        passthrough.rows, drop_keys_df.select("doc_id"), "is_suspect"
    )
    candidates_df = flagged_df.filter("is_suspect").withColumn(
        "text_md5", F.md5(text_or_empty())
    )
    kept_df = null_safe_join(candidates_df, drop_keys_df, join_keys, "left_anti")
    if not (keep_one_keys_df := drop_keys_df.filter("one_stays")).isEmpty():
        deduplicated_df = null_safe_join(
            candidates_df, keep_one_keys_df, join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        kept_df = kept_df.unionByName(deduplicated_df)
    return passthrough.restore(kept_df).union(
        passthrough.restore(flagged_df.filter(~F.col("is_suspect")))
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _with_component_labels(
    nodes_df: DataFrame, name: str, labels: DataFrame
) -> DataFrame:
    """Add each node's component label as column ``name``, defaulting to the node's own ID."""
    return relabel(nodes_df.withColumn(name, F.col("node")), name, labels)


def _cluster_vectors(vectors_df: DataFrame, rules: NearDuplicateConfig) -> DataFrame:
    """Return the component ``label`` of every ``node`` that has an edge.

    All joins here are between materialized tables, so adaptive query execution can split skewed
    keys.
    """
    node_buckets_df = vectors_df.select(
        "node", "size", F.explode("buckets").alias("bucket")
    )
    hubs_df = materialize(
        node_buckets_df.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("node").alias("hub"))
        .filter(F.col("members") > 1)
    )
    nodes_df = materialize(
        node_buckets_df.join(hubs_df, "bucket")
        .groupBy("node", (F.col("size") + rules.bands).alias("size"))
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.collect_set("hub").alias("hubs"),
        )
    )
    # Following the smallest hub for two hops gives most texts that share a bucket the same area.
    min_hubs_df = nodes_df.select("node", F.array_min("hubs").alias("label"))
    areas_df = relabel(
        nodes_df.withColumn("area", F.array_min("hubs")), "area", min_hubs_df
    )
    chunk_plan = _plan_chunks(nodes_df, rules)
    chunked_df = _assign_chunks(areas_df, ["area"], chunk_plan)

    nodes_and_hubs_df = chunked_df.select(
        F.explode(F.array_append("hubs", F.col("node"))).alias("node"), "chunk"
    )
    tiles_df = nodes_and_hubs_df.withColumns(
        {"label": F.col("node"), "tile": F.col("chunk")}
    )
    edges_df = _verify_candidates(tiles_df, vectors_df, rules)
    roots_df = edges_df.groupBy("node").agg(F.min("other").alias("label"))
    chunked_df = materialize(_with_component_labels(chunked_df, "label", roots_df))
    members = chunked_df.withColumn("bucket", F.explode("buckets"))
    if not (unresolved_df := _find_unresolved_buckets(members)).isEmpty():
        edges_df = edges_df.union(
            _verify_candidates(
                _build_remaining_tiles(members, unresolved_df, chunk_plan),
                vectors_df,
                rules,
            )
        )
    return compute_component_labels(edges_df)


def _plan_chunks(nodes_df: DataFrame, rules: NearDuplicateConfig) -> _ChunkPlan:
    """Choose the chunk size, shrinking to as little as 1/8 of a full tile to avoid idle cores."""
    total_size = nodes_df.agg(F.sum("size")).first()[0] or 1
    size_per_task = total_size / (
        4 * nodes_df.sparkSession.sparkContext.defaultParallelism
    )
    chunk_size = min(max(size_per_task, rules.tile_shingles / 8), rules.tile_shingles)
    return _ChunkPlan(chunk_size, math.ceil(2 * total_size / chunk_size))


def _assign_chunks(
    nodes_df: DataFrame, group: list[str], chunk_plan: _ChunkPlan
) -> DataFrame:
    """Assign each node a ``chunk``, splitting large groups and hashing small ones together."""
    nodes_df = materialize(nodes_df)
    group_sizes_df = materialize(
        nodes_df.groupBy(*group).agg(F.sum("size").alias("group_size"))
    )
    num_splits = F.ceil(F.col("group_size") / chunk_plan.size)
    salted_chunk = F.xxhash64(*group, F.pmod(F.xxhash64("node"), num_splits))
    chunk = F.when(num_splits > 1, salted_chunk).otherwise(
        F.pmod(F.xxhash64(*group), chunk_plan.shared)
    )
    return (
        nodes_df.join(group_sizes_df, group)
        .withColumn("chunk", chunk)
        .drop("group_size")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets spanning multiple chunks and clusters, each with its ``largest`` cluster."""
    largest_cluster = F.max(F.struct("size", "label")).alias("largest")
    chunk_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    return materialize(
        members.withColumns({"first": F.col("chunk"), "last": F.col("chunk")})
        .groupBy("bucket", "label")
        .agg(F.sum("size").alias("size"), *chunk_bounds)
        .groupBy("bucket")
        .agg(F.count("*").alias("count"), largest_cluster, *chunk_bounds)
        .filter((F.col("count") > 1) & (F.col("first") < F.col("last")))
        .select("bucket", "largest")
    )


def _build_remaining_tiles(
    members: DataFrame, unresolved_df: DataFrame, chunk_plan: _ChunkPlan
) -> DataFrame:
    """Build two-chunk tiles that pair every minority node with all members of its bucket.

    A minority node (``is_outsider``) is one outside the bucket's largest cluster. Large clusters
    get dedicated chunks, so minority nodes occupy as few chunks as possible.
    """
    is_minority = F.col("label") != F.col("largest.label")
    in_large_cluster = ~is_minority & (F.col("largest.size") > chunk_plan.size / 2)
    unresolved_nodes_df = (
        members.join(unresolved_df, "bucket")
        .groupBy("node", "label", "size", "area")
        .agg(
            F.collect_list(F.struct("bucket", is_minority.alias("is_outsider"))).alias(
                "seats"
            ),
            F.when(F.some(in_large_cluster), F.col("label"))
            .otherwise(F.lit(b""))
            .alias("large_class"),
        )
    )
    chunked_df = materialize(
        _assign_chunks(unresolved_nodes_df, ["area", "large_class"], chunk_plan)
    )
    memberships_df = chunked_df.select("node", "label", "chunk", F.inline("seats"))
    has_minority = F.some("is_outsider").alias("has_outsider")
    bucket_chunks_df = materialize(
        memberships_df.groupBy("bucket", F.col("chunk").alias("host")).agg(has_minority)
    )
    # Pair minority nodes with every chunk of their bucket, others only with chunks that have one.
    join_flag = F.explode(
        F.array_distinct(F.array(F.lit(True), ~F.col("has_outsider")))
    )
    assignments_df = memberships_df.join(
        bucket_chunks_df.withColumn("is_outsider", join_flag), ["bucket", "is_outsider"]
    )
    tile = F.xxhash64(F.least("chunk", "host"), F.greatest("chunk", "host"))
    return assignments_df.select("node", "label", tile.alias("tile"), "chunk")


def _verify_candidates(
    tiles_df: DataFrame, vectors_df: DataFrame, rules: NearDuplicateConfig
) -> DataFrame:
    tile_vectors_df = tiles_df.distinct().join(vectors_df, "node")
    find_edges = partial(
        _find_tile_edges, threshold=rules.threshold - ROUNDING_TOLERANCE
    )
    return materialize(map_groups(tile_vectors_df, "tile", find_edges, _EDGE_LAYOUT))


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.RecordBatch:
    """Merge labels of similar texts that share a bucket, returning edges to the smallest label.

    Texts that are already connected are not compared. In a two-chunk tile, pairs from the same
    chunk are also skipped because they are compared in that chunk's own tile.
    """
    tile = tile.sort_by("label")
    vectors = _TileVectors(tile, threshold)
    labels = tile["label"].combine_chunks().dictionary_encode()
    label_ids = labels.indices.to_numpy()
    roots = np.arange(len(labels.dictionary))
    chunk_ids = tile["chunk"].to_numpy()
    in_first_chunk = chunk_ids == chunk_ids[0]
    is_eligible = (
        np.ones_like(in_first_chunk) if in_first_chunk.all() else ~in_first_chunk
    )
    for text in np.flatnonzero(in_first_chunk):
        is_eligible[text] = False
        root = roots[label_ids[text]]
        candidates = vectors.candidates(text)
        candidates = np.unique(
            candidates[is_eligible[candidates] & (roots[label_ids[candidates]] != root)]
        )
        if len(candidates) and len(matches := vectors.similar(text, candidates)):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[root] = merge_mask[roots[label_ids[matches]]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return _EDGE_LAYOUT.of_columns(
        labels.dictionary.take(non_roots), labels.dictionary.take(roots[non_roots])
    )


class _InvertedIndex:
    """Maps each of ``size`` integer keys to the indices of the texts that contain it."""

    def __init__(self, keys: np.ndarray, text_ids: np.ndarray, size: int = 0) -> None:
        self._texts = text_ids[arrays.stable_argsort(keys)]
        self._sizes = np.bincount(keys, None, size)
        self._starts = arrays.lengths_to_offsets(self._sizes)

    def count(self, keys: np.ndarray) -> int:
        """Return the number of entries :meth:`texts` would return for ``keys``."""
        return self._sizes[keys].sum()

    def texts(self, keys: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists for ``keys``, including duplicates."""
        return self._texts[arrays.concat_ranges(self._starts[keys], self._sizes[keys])]


class _TileVectors:
    """One tile's vectors as a sparse matrix, with an inverted index of their buckets."""

    def __init__(self, tile: pa.Table, threshold: float) -> None:
        unique_shingles, self._columns = arrays.factorize(
            arrays.bytes_and_offsets(tile["shingles"])[0].view("<u8")
        )
        self._weights = arrays.bytes_and_offsets(tile["weights"])[0].view(np.float32)
        self._sizes = tile["size"].to_numpy()
        self._mass = tile["mass"].to_numpy()
        self._starts = arrays.lengths_to_offsets(self._sizes)[:-1]
        self._listed_mass = np.add.reduceat(
            self._weights, self._starts, dtype=np.float64
        )
        self._dense = np.zeros(len(unique_shingles), np.float32)

        _, buckets = arrays.factorize(
            tile["buckets"].combine_chunks().flatten().to_numpy()
        )
        self._buckets = buckets.reshape(len(tile), -1)
        self._members = _InvertedIndex(
            buckets, np.arange(len(buckets)) // self._buckets.shape[1]
        )
        self._threshold, self._failures = threshold, 0

    def candidates(self, text: int) -> np.ndarray:
        """Return candidates from a text's buckets, with duplicates; no similar one is omitted."""
        buckets = self._buckets[text]
        if self._failures > _FAILURES_TO_INDEX:
            row_slice = slice(
                self._starts[text], self._starts[text] + self._sizes[text]
            )
            probes = [
                (index, self._columns[row_slice][probe_mask[row_slice]])
                for index, probe_mask in self._prefixes
            ]
            if sum(index.count(keys) for index, keys in probes) < self._members.count(
                buckets
            ):
                prefix_matches = np.concatenate(
                    [index.texts(keys) for index, keys in probes]
                )
                return prefix_matches[
                    (self._buckets[prefix_matches] == buckets).any(axis=1)
                ]
        return self._members.texts(buckets)

    @cached_property
    def _prefixes(self) -> list[tuple[_InvertedIndex, np.ndarray]]:
        """The short- and long-prefix indexes, each with a mask of the entries that probe it.

        Shingles are ordered rarest first. From the first shingle that two similar texts share, the
        text with more mass has at least a fraction ``t`` (the threshold) of its mass remaining, and
        the other at least ``2t / (1 + t)``. That shingle is therefore in the long prefix of one
        text and the short prefix of the other.
        """
        text_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        doc_freq = np.bincount(self._columns)[self._columns]
        order = arrays.stable_argsort(text_ids, doc_freq, self._columns)
        weights = self._weights[order]
        remaining_mass = np.empty(len(order))
        preceding_mass = np.cumsum(weights, dtype=float) - weights
        remaining_mass[order] = np.cumsum(self._listed_mass)[text_ids] - preceding_mass
        remaining_fraction = remaining_mass / self._mass[text_ids] + ROUNDING_TOLERANCE
        t = self._threshold
        in_short_prefix = remaining_fraction >= 2 * t / (1 + t)
        in_long_prefix = remaining_fraction >= t
        return [
            (
                _InvertedIndex(
                    self._columns[index_mask], text_ids[index_mask], len(self._dense)
                ),
                probe_mask,
            )
            for index_mask, probe_mask in (
                (in_short_prefix, in_long_prefix),
                (in_long_prefix, in_short_prefix),
            )
        ]

    def similar(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose weighted Jaccard similarity to ``text`` meets the threshold."""
        min_overlap = (
            self._threshold
            / (1 + self._threshold)
            * (self._mass[text] + self._mass[candidates])
        )
        self._failures += len(candidates)
        can_match = (
            np.minimum(self._listed_mass[text], self._listed_mass[candidates])
            >= min_overlap
        )
        if not len(candidates := candidates[can_match]):
            return candidates
        row_slice = slice(self._starts[text], self._starts[text] + self._sizes[text])
        entries = arrays.concat_ranges(
            self._starts[candidates], self._sizes[candidates]
        )
        self._dense[self._columns[row_slice]] = self._weights[row_slice]
        min_weights = np.minimum(
            self._dense[self._columns[entries]], self._weights[entries]
        )
        self._dense[self._columns[row_slice]] = 0
        starts = arrays.lengths_to_offsets(self._sizes[candidates])[:-1]
        matches = candidates[
            np.add.reduceat(min_weights, starts, dtype=np.float64)
            >= min_overlap[can_match]
        ]
        self._failures -= len(matches)
        return matches
