"""Near-duplicate detection using weighted MinHash over TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from loadloom.llm.batches import unpack
from loadloom.llm.components import connected_components, with_components
from loadloom.llm.rows import join_groups, filter_by_decisions, min_row_by
from loadloom.llm.shingles import VECTORS_SCHEMA, build_shingle_vectors
from loadloom.llm.tables import materialize_with_row_ids, materialize
from loadloom.llm.tiles import Tile, deal_tiles, map_tiles
from loadloom.llm.weighted_minhash import (
    WeightedSetBatch,
    WeightedSet,
    band_keys,
    sample,
    weighted_jaccard,
)

# Weights are 32-bit floats. This tolerance keeps rounding from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts with similarity s share a band with probability ``1 - (1 - s ** band_samples) ** bands``, by default
    0.99995 at the threshold. ``tile_rows`` limits memory per task, and buckets larger than ``split_rows``
    are split by their texts' rarest shingles. Neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    seed: int = 42
    tile_rows: int = 128
    split_rows: int = 32

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_samples, self.tile_rows)
            < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be at least 1"
            )


def _unpack_weighted_sets(rows: pa.RecordBatch) -> list[WeightedSet]:
    (elements, offsets), (weights, _) = unpack(rows["elements"], np.uint32), unpack(
        rows["weights"], np.float32
    )
    segments = zip(offsets, offsets[1:], rows["total"].to_pylist())
    return [
        WeightedSet(elements[start:end], weights[start:end], total)
        for start, end, total in segments
    ]


def _add_band_keys(rows: pa.RecordBatch, settings: NearDedupConfig) -> pa.RecordBatch:
    """Add LSH band keys, skipping texts with too little shared shingle weight to reach the threshold."""
    shared_weights = rows["shared"].to_numpy()
    content_hashes = rows["row_key"].field("content").to_numpy().view(np.uint64)
    is_candidate = (
        shared_weights
        >= (settings.threshold - _ROUNDING_TOLERANCE) * rows["total"].to_numpy()
    )
    weighted_sets = _unpack_weighted_sets(rows)
    buckets = [None] * len(rows)
    for i in np.flatnonzero(is_candidate):
        elements, weights, total_weight = weighted_sets[i]
        if total_weight > shared_weights[i]:
            # Collapsing a text's unique shingles into one unique element preserves their sampling probability.
            elements = np.append(elements, content_hashes[i] | 1 << 63)
            weights = np.append(weights, total_weight - shared_weights[i])
        signature = sample(
            elements, weights, settings.bands * settings.band_samples, settings.seed
        )
        buckets[i] = band_keys(signature, settings.bands)
    candidate_indices = pa.array(np.arange(len(rows)), mask=~is_candidate)
    columns = dict(
        zip(rows.column_names, rows.columns),
        buckets=pa.array(buckets, pa.list_(pa.int64())),
    )
    return pa.record_batch(
        columns
        | {
            name: rows[name].take(candidate_indices)
            for name in ("elements", "weights", "prefix")
        }
    )


def _link_tiles(
    rows: pa.RecordBatch, tiles: Iterator[Tile], threshold: float
) -> pa.RecordBatch:
    """Link each probe to every other component in its tile with a member that shares a band and meets ``threshold``."""
    weighted_sets = _unpack_weighted_sets(rows)
    node_ids, shared_weights, total_weights = (
        rows[name].to_numpy() for name in ("node", "shared", "total")
    )
    component_ids = rows["component"].to_numpy().copy()
    bands = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)
    links = []
    for probes, members in tiles:
        tile_indices = np.concatenate((probes, members))
        batch = None
        for probe in probes:
            max_overlap = np.minimum(shared_weights[probe], shared_weights[members])
            is_candidate = max_overlap >= threshold * (
                total_weights[probe] + total_weights[members] - max_overlap
            )
            is_candidate &= (component_ids[members] != component_ids[probe]) & (
                bands[members] == bands[probe]
            ).any(axis=1)
            if is_candidate.any():
                batch = batch or WeightedSetBatch(
                    [weighted_sets[member] for member in members]
                )
                matches = members[
                    is_candidate
                    & (batch.similarities(weighted_sets[probe]) >= threshold)
                ]
                matched_components, first_indices = np.unique(
                    component_ids[matches], return_index=True
                )
                links += [
                    (node_ids[probe], neighbor)
                    for neighbor in node_ids[matches[first_indices]]
                ]
                component_ids[
                    tile_indices[
                        np.isin(component_ids[tile_indices], matched_components)
                    ]
                ] = component_ids[probe]
    return pa.record_batch(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def _compute_tile_similarities(
    rows: pa.RecordBatch, tiles: Iterator[Tile]
) -> pa.RecordBatch:
    """Compute each member's similarity to its leader, which is the only probe in its tile."""
    weighted_sets = _unpack_weighted_sets(rows)
    similarities = np.ones(len(rows))
    for (leader,), members in tiles:
        for member in members[members != leader]:
            similarities[member] = weighted_jaccard(
                weighted_sets[member], weighted_sets[leader]
            )
    scored_pairs = pa.record_batch(
        {"leader": rows["bucket"], "node": rows["node"], "similarity": similarities}
    )
    return scored_pairs.filter(rows["is_member"])


def _compare_with_leaders(
    leader_assignments: DataFrame, vectors: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Compute the ``similarity`` between each ``node`` and the ``leader`` of each of its buckets."""
    members = materialize(
        leader_assignments.selectExpr(
            "leader AS bucket", "node", "node = leader AS is_probe"
        ).distinct()
    )
    node_vectors = vectors.select("node", "elements", "weights", "total")
    tiled = deal_tiles(members, settings.tile_rows).join(node_vectors, "node")
    return materialize(
        map_tiles(
            tiled,
            _compute_tile_similarities,
            "leader BIGINT, node BIGINT, similarity DOUBLE",
        )
    )


def _find_unresolved_entries(scored_entries: DataFrame, threshold: float) -> DataFrame:
    """Return entries that may still link to another component, grouped by leader.

    Entries outside the largest component are flagged as probes. Jaccard distance (1 - similarity) is a metric, so
    the triangle inequality allows pruning: an entry that is much closer to the leader than every entry outside the
    leader's component cannot be similar to any of them.
    """
    component_stats = scored_entries.groupBy("bucket", "component").agg(
        count("*").alias("count"),
        F.max("similarity").alias("closest"),
        expr("bool_or(node = leader) AS leads"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("count").alias("group_size"),
        expr("max(if(leads, NULL, closest)) AS closest_stray"),
    )
    unresolved = join_groups(
        scored_entries, bucket_stats.filter("closest_stray IS NOT NULL"), ["bucket"]
    )
    candidates = unresolved.filter(
        col("similarity") - col("closest_stray")
        <= 1 - threshold + 2 * _ROUNDING_TOLERANCE
    )
    entries = materialize(
        candidates.selectExpr("leader AS bucket", "node", "component").distinct()
    )
    return _flag_probes(entries.withColumn("is_short", lit(True)))


def _flag_probes(entries: DataFrame) -> DataFrame:
    """Add each bucket's ``group_size`` and an ``is_probe`` flag.

    Any missing link has an endpoint outside the bucket's largest component and an endpoint with ``is_short`` set,
    so the smaller of these two sets is used as the probes.
    """
    component_sizes = entries.groupBy("bucket", "component")
    component_sizes = component_sizes.agg(
        count("*").alias("count"), count_if("is_short").alias("short")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("group_size"),
        F.max(struct("count", "component"))["component"].alias("host"),
        expr("sum(short) < sum(count) - max(count) AS few_short"),
    )
    is_probe = "if(few_short, is_short, component != host) AS is_probe"
    return join_groups(entries, bucket_stats, ["bucket"]).selectExpr(
        "bucket", "node", "component", "group_size", is_probe
    )


def _split_by_prefixes(entries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Split large buckets by prefix filtering, regrouping nodes that share a prefix shingle. No similar pair is lost.

    Pages built from the same template share bands, but differ in their rarest shingles. As with the LSH bands,
    buckets with the same leader are merged. The new buckets get negative ids.
    """
    nodes = entries.select("node", "component").distinct().join(vectors, "node")
    prefix_shingles = nodes.selectExpr(
        "node",
        "component",
        "mean_idf",
        "short_prefix",
        "posexplode(prefix) AS (place, shingle)",
    )
    leaders = prefix_shingles.groupBy("shingle").agg(
        count("*").alias("group_size"),
        F.min(struct("mean_idf", "node"))["node"].alias("leader"),
        expr(
            "min(component) < max(component) AND bool_or(place < short_prefix) AS is_open"
        ),
    )
    leader_assignments = join_groups(
        prefix_shingles, leaders.filter("is_open"), ["shingle"]
    )
    leader_assignments = leader_assignments.groupBy(
        expr("-1 - leader AS bucket"), "node", "component"
    )
    return _flag_probes(
        materialize(
            leader_assignments.agg(expr("bool_or(place < short_prefix) AS is_short"))
        )
    )


def _link_unresolved_entries(
    scored_entries: DataFrame, vectors: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    entries = _find_unresolved_entries(scored_entries, settings.threshold)
    is_large = col("group_size") > settings.split_rows
    if not entries.filter(is_large).isEmpty():
        entries = entries.filter(~is_large).union(
            _split_by_prefixes(entries.filter(is_large), vectors)
        )
    node_vectors = vectors.select(
        "node", "elements", "weights", "shared", "total", "buckets"
    )
    tiled = deal_tiles(entries.drop("group_size"), settings.tile_rows).join(
        node_vectors, "node"
    )
    link_fn = partial(_link_tiles, threshold=settings.threshold - _ROUNDING_TOLERANCE)
    return materialize(map_tiles(tiled, link_fn, "a BIGINT, b BIGINT"))


def _find_spanning_links(vectors: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return verified links that give the same connected components as comparing all pairs in every bucket.

    Identical texts are deduplicated before bucketing. Each text is first compared with the leader of each of its
    buckets (the text with the lowest mean IDF), which resolves near-duplicate clusters in linear time. Texts still
    not connected to a leader are then compared with every viable candidate in that bucket, so no link is lost
    regardless of bucket size. Both passes merge buckets with the same leader, so each vector is shuffled once per
    leader rather than once per band.
    """
    rows = vectors.selectExpr(
        "node", "mean_idf", "buckets", "row_key.content", "xxhash64(buckets) AS sketch"
    )
    distinct_texts = materialize(
        rows.groupBy("content", "sketch", "buckets").agg(
            count("*").alias("group_size"),
            F.min("node").alias("a"),
            F.min("mean_idf").alias("mean_idf"),
        )
    )
    duplicate_texts = distinct_texts.filter("group_size > 1").drop(
        "buckets", "mean_idf"
    )
    duplicate_links = join_groups(
        rows, duplicate_texts, ["content", "sketch"]
    ).selectExpr("a", "node AS b")

    entries = distinct_texts.selectExpr(
        "a AS node", "mean_idf", "explode(buckets) AS bucket"
    )
    leaders = entries.groupBy("bucket").agg(
        count("*").alias("group_size"),
        F.min(struct("mean_idf", "node"))["node"].alias("leader"),
    )
    leader_assignments = materialize(
        join_groups(entries, leaders.filter("group_size > 1"), ["bucket"]).select(
            "bucket", "node", "leader"
        )
    )
    scored_pairs = _compare_with_leaders(leader_assignments, vectors, settings)
    similar_pairs = scored_pairs.filter(
        col("similarity") >= settings.threshold - _ROUNDING_TOLERANCE
    )
    leader_links = similar_pairs.filter("node != leader").selectExpr(
        "leader AS a", "node AS b"
    )

    scored_entries = materialize(
        leader_assignments.join(
            with_components(scored_pairs, connected_components(leader_links)),
            ["leader", "node"],
        )
    )
    return duplicate_links.union(leader_links).union(
        _link_unresolved_entries(scored_entries, vectors, settings)
    )


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into near-duplicate clusters.

    Two documents are linked if they share a weighted MinHash band and the weighted Jaccard similarity of their
    full-text TF-IDF shingles meets the threshold. Each cluster is a connected component. Matching ignores case and
    the type of whitespace.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size``,
    ``kept`` (true for one row per cluster, which has that id) and ``row_key``. A text shorter than a shingle counts
    as one shingle, so null and blank texts form a single cluster. Null ids sort last. Identical rows are duplicates
    of each other. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    sketch_fn = partial(_add_band_keys, settings=settings)
    schema = f"{VECTORS_SCHEMA}, buckets ARRAY<BIGINT>"
    min_similarity = settings.threshold - 10 * _ROUNDING_TOLERANCE
    sketches = build_shingle_vectors(
        docs, settings.shingle_words, sketch_fn, schema, min_similarity
    )
    vectors = materialize_with_row_ids(sketches).withColumnRenamed("serial", "node")
    components = connected_components(
        _find_spanning_links(vectors.filter("buckets IS NOT NULL"), settings)
    )

    clustered_docs = materialize(
        with_components(
            vectors.selectExpr("node", "row_key", "row_key.id AS doc_id"), components
        )
    )
    clusters = clustered_docs.groupBy("component").agg(
        count("*").alias("group_size"),
        min_row_by("doc_id", "row_key", "node").alias("keeper"),
    )
    return join_groups(clustered_docs, clusters, ["component"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS class_id",
        "group_size AS class_size",
        "node = keeper.node AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row of ``docs`` per cluster from ``find_near_duplicates``, preserving all columns."""
    return filter_by_decisions(docs, find_near_duplicates(docs, settings))
