"""Near-duplicate embedding detection: retrieve candidates by binary code, then verify them by exact cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    isnotnull,
    sha2,
    struct,
    unhex,
    when,
)

from loadloom.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from loadloom.llm.binary_codes import BinaryEncoder, fit_encoder, normalize_rows
from loadloom.llm.components import (
    connected_components,
    find_local_components,
    with_components,
)
from loadloom.llm.hamming_tables import prefilter_hash_tables
from loadloom.llm.rows import broadcast_if_small, sample_by_hash, join_groups
from loadloom.llm.tables import materialize_with_row_ids, materialize
from loadloom.llm.tiles import Tile, deal_tiles, map_tiles

_MAX_KEY_BITS = 40

# Cluster radius around the leader, as a multiple of the threshold angle. Most pairs within it would share a bucket anyway.
_CLUSTER_RADIUS_FACTOR = 1.5


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search parameters for embedding deduplication.

    The encoder is fitted on at most ``sample_rows`` distinct vectors, with enough hash tables to reach the target
    ``recall`` for pairs exactly at the ``threshold``. Recall is higher for more similar pairs.
    Buckets with at least ``crowd_rows`` rows are searched for dense clusters, and ``tile_rows`` bounds task memory.
    """

    threshold: float = 0.95
    recall: float = 0.995
    sample_rows: int = 10_000
    seed: int = 42
    crowd_rows: int = 64
    tile_rows: int = 256

    def __post_init__(self):
        if (
            not (0 < self.threshold <= 1 and 0 < self.recall <= 1)
            or min(self.sample_rows, self.tile_rows) < 1
        ):
            raise ValueError(
                "threshold and recall must lie in (0, 1], and all sizes must be at least 1"
            )


def _to_normalized_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to L2-normalized float64 rows of ``width``. Shorter ones are zero-padded, and longer ones wrap around."""
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    row_indices = offsets_to_parent_indices(offsets)
    flat_indices = (
        row_indices * width
        + (np.arange(len(row_indices)) - offsets[row_indices]) % width
    )
    return normalize_rows(
        np.bincount(
            flat_indices, vectors.flatten().to_numpy(), len(vectors) * width
        ).reshape(-1, width)
    )


def _fit_encoder_on_sample(
    vectors: DataFrame, settings: EmbeddingDedupConfig
) -> BinaryEncoder:
    """Fit the encoder on a sample. Key length grows with the log of the row count to keep chance collisions rare."""
    sample = sample_by_hash(
        vectors.select("digest", "vector"), "digest", settings.sample_rows
    ).toArrow()
    sample = sample.sort_by("digest")["vector"].combine_chunks()
    key_bits = min(max(vectors.count().bit_length() + 2, 8), _MAX_KEY_BITS)
    median_length = int(np.median(sample.value_lengths())) if len(sample) else 0
    normalized = _to_normalized_matrix(sample, max(median_length, key_bits))
    return fit_encoder(
        normalized[normalized.any(axis=1)],
        key_bits,
        settings.threshold,
        settings.recall,
        settings.seed,
    )


def _encode(
    batches: Iterator[pa.RecordBatch], coder: BinaryEncoder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            rows = batch.slice(start, 1024)
            keys = coder.keys(_to_normalized_matrix(rows["vector"], len(coder.centre)))
            yield pa.record_batch({"node": rows["node"], "code": coder.pack(keys)})


def _prefilter_vectors(vectors: DataFrame, coder: BinaryEncoder) -> DataFrame:
    """Return the vectors that may have a neighbour, each with its ``code`` and candidate ``buckets``."""
    encoded = vectors.select("node", "vector").mapInArrow(
        partial(_encode, coder=coder), "node BIGINT, code BINARY"
    )
    codes = materialize(encoded)
    candidates = materialize(
        prefilter_hash_tables(codes, coder)
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"))
    )
    nodes = broadcast_if_small(candidates.select("node"), candidates.count())
    vectors, codes = (
        df.join(nodes, "node", "left_semi")
        for df in (vectors.drop("digest", "first_id"), codes)
    )
    return materialize(candidates.join(vectors, "node").join(codes, "node"))


def _cosine_similarities(
    rows: pa.RecordBatch, probes: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of every probe-member pair, or 0 where their dimensions differ."""
    left = rows["vector"].take(probes)
    right = rows["vector"].take(members)
    lengths = left.value_lengths().to_numpy()
    width = int(lengths.max())
    return (
        _to_normalized_matrix(left, width)
        @ _to_normalized_matrix(right, width).T
        * (lengths[:, None] == right.value_lengths().to_numpy())
    )


def _assign_cluster_members(
    rows: pa.RecordBatch, tiles: Iterator[Tile], angle: float
) -> pa.RecordBatch:
    cosines = np.full(len(rows), -np.inf)
    for leader, members in tiles:
        cosines[members] = _cosine_similarities(rows, leader, members)[0]
    flagged = rows.select(["node", "bucket"]).append_column(
        "in_core", pa.array(cosines >= math.cos(angle / 2) + 1e-12)
    )
    return flagged.filter(
        (cosines > max(math.cos(_CLUSTER_RADIUS_FACTOR * angle), 0))
        & rows["follows"].to_numpy(False)
    )


def _find_dense_clusters(
    entries: DataFrame, vectors: DataFrame, settings: EmbeddingDedupConfig
) -> DataFrame:
    """Return the cluster ``leader`` and ``in_core`` flag for each ``node`` in a large bucket that is close to a leader.

    Core nodes are within half the threshold angle of the leader. By the triangle inequality they all match each other,
    so no pairwise comparison is needed. Each node is compared with two candidates: the smallest leader of its buckets,
    and the root of that leader's chain of leaders. The root merges a cluster that is spread across many buckets.
    """
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("group_size"), F.min("node").alias("leader")
    )
    large_bucket_entries = join_groups(
        entries, buckets.filter(col("group_size") >= settings.crowd_rows), ["bucket"]
    )
    min_leaders = materialize(
        large_bucket_entries.groupBy("node").agg(F.min("leader").alias("leader"))
    )
    candidates = with_components(
        min_leaders, connected_components(min_leaders.toDF("a", "b"))
    )
    candidates = candidates.selectExpr(
        "node", "explode(array(leader, component)) AS bucket"
    )
    with_leaders = candidates.selectExpr(
        "bucket", "stack(2, node, true, bucket, false) AS (node, follows)"
    )
    groups = materialize(
        with_leaders.groupBy("bucket", "node").agg(bool_or("follows").alias("follows"))
    )
    tiled = deal_tiles(
        groups.withColumn("is_probe", col("node") == col("bucket")), settings.tile_rows
    )
    assign = partial(_assign_cluster_members, angle=math.acos(settings.threshold))
    schema = "node BIGINT, bucket BIGINT, in_core BOOLEAN"
    assignments = map_tiles(
        tiled.join(vectors.select("node", "vector"), "node"), assign, schema
    ).groupBy("node")
    best_leader = expr("min(struct(NOT in_core, bucket)).bucket AS leader")
    return materialize(
        assignments.agg(best_leader, bool_or("in_core").alias("in_core"))
    )


def _flag_probes(entries: DataFrame) -> DataFrame:
    """Flag the entries of each bucket's largest cluster as ``at_home``, and all other entries as probes."""
    clustered = entries.filter("crowd < 0")
    cluster_sizes = clustered.groupBy("bucket", "crowd").count()
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("group_size"),
        F.max(struct("count", "crowd"))["crowd"].alias("home"),
    )
    flagged = join_groups(clustered, largest_clusters, ["bucket"]).selectExpr(
        "node", "bucket", "crowd = home AS at_home"
    )
    unclustered = entries.filter("crowd >= 0").selectExpr(
        "node", "bucket", "false AS at_home"
    )
    return flagged.union(unclustered).withColumn("is_probe", ~col("at_home"))


def _iter_candidate_pairs(
    rows: pa.RecordBatch, tiles: Iterator[Tile], coder: BinaryEncoder
):
    """Yield each tile that has candidates, with a mask of its pairs within the Hamming radius.

    A pair is assigned to its cluster's dedicated bucket, which has a negative id, or else to the first table it collides in.
    """
    codes = coder.unpack(rows["code"])
    table = rows["bucket"].to_numpy() >> coder.key_bits
    cluster = rows["crowd"].to_numpy()
    for probes, members in tiles:
        mask = cluster[probes, None] != cluster[members]
        for start in range(0, len(probes), 32) if table[probes[0]] >= 0 else ():
            diff_bits = codes[probes[start : start + 32], None] ^ codes[members]
            within_radius = (
                np.bitwise_count(diff_bits).sum(axis=2, dtype=np.int32) <= coder.radius
            )
            mask[start : start + 32] &= within_radius & diff_bits[
                :, :, : table[probes[0]]
            ].all(axis=2)
        if mask.any():
            yield probes, members, mask


def _filter_candidate_rows(
    rows: pa.RecordBatch, tiles: Iterator[Tile], coder: BinaryEncoder
) -> pa.RecordBatch:
    """Keep the rows that have a candidate in their tile. Vectors only need to be fetched for these rows."""
    has_candidate = np.zeros(len(rows), bool)
    for probes, members, mask in _iter_candidate_pairs(rows, tiles, coder):
        has_candidate[probes[mask.any(axis=1)]] = has_candidate[
            members[mask.any(axis=0)]
        ] = True
    return rows.filter(has_candidate)


def _rerank(
    rows: pa.RecordBatch, tiles: Iterator[Tile], coder: BinaryEncoder, threshold: float
) -> pa.RecordBatch:
    """Return, per tile, each matched node ``a``, its local component root ``b`` and its matching row count ``links``.

    A node's matches are counted where it is a probe. ``at_home`` nodes are never probes, so they are counted as members.
    """
    node, group_sizes, in_largest_cluster = (
        rows[name].to_numpy(False) for name in ("node", "group_size", "at_home")
    )
    results = [np.empty((3, 0), np.int64)]
    for probes, members, mask in _iter_candidate_pairs(rows, tiles, coder):
        left, right = np.nonzero(
            mask & (_cosine_similarities(rows, probes, members) >= threshold)
        )
        left, right = probes[left], members[right]
        endpoints, roots = find_local_components(left, right)
        degrees = np.bincount(
            endpoints.searchsorted(left), group_sizes[right], len(endpoints)
        )
        degrees += np.bincount(
            endpoints.searchsorted(right),
            group_sizes[left] * in_largest_cluster[right],
            len(endpoints),
        )
        results.append(
            np.array([node[endpoints], node[roots], degrees.astype(np.int64)])
        )
    return pa.record_batch(list(np.hstack(results)), ["a", "b", "links"])


def _find_links(vectors: DataFrame, settings: EmbeddingDedupConfig) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components. Per ``a``, ``links`` sums to its matching rows in other nodes."""
    coder = _fit_encoder_on_sample(vectors, settings)
    vectors = _prefilter_vectors(vectors, coder)
    codes = vectors.select("node", "code", "buckets")
    bucket = explode("buckets").alias("bucket")

    clusters = _find_dense_clusters(codes.select("node", bucket), vectors, settings)
    core_nodes = clusters.filter("in_core").join(
        vectors.selectExpr("node", "group_size AS copies"), "node"
    )
    core_sizes = core_nodes.groupBy("leader").agg(
        count("*").alias("group_size"), F.sum("copies").alias("rows")
    )
    core_edges = join_groups(core_nodes, core_sizes, ["leader"]).selectExpr(
        "node AS a", "leader AS b", "rows - copies AS links"
    )

    # Dense clusters get negative ids. Every other node is a singleton cluster with its own node id.
    codes = materialize(
        codes.join(clusters, "node", "left").withColumn(
            "crowd", expr("coalesce(-1 - leader, node)")
        )
    )
    tiled = deal_tiles(
        _flag_probes(codes.select("node", "crowd", bucket)), settings.tile_rows
    )
    tiled = tiled.join(codes.select("node", "crowd", "code"), "node")
    candidates = map_tiles(
        tiled, partial(_filter_candidate_rows, coder=coder), tiled.schema
    )

    # Compare non-core nodes with their whole cluster once, in a dedicated bucket, instead of once per table.
    role_exprs = "in_core AS at_home", "NOT in_core AS is_probe"
    clustered = codes.filter("crowd < 0").selectExpr(
        "node", "code", "crowd AS bucket", "node AS crowd", *role_exprs
    )
    candidates = candidates.unionByName(deal_tiles(clustered, 2 * settings.tile_rows))
    with_vectors = candidates.join(
        vectors.select("node", "vector", "group_size"), "node"
    )
    rerank = partial(_rerank, coder=coder, threshold=settings.threshold)
    return materialize(
        core_edges.union(
            map_tiles(with_vectors, rerank, "a BIGINT, b BIGINT, links BIGINT")
        )
    )


def find_duplicate_embeddings(
    embeddings: DataFrame, settings: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Match the rows of ``embeddings`` (``vec_id``, ``embedding``) whose cosine similarity meets the threshold.

    Identical vectors are searched once. Every distinct vector is hashed into every table, and a single packed shuffle
    filters out entries with no nearby code in their bucket. Candidate pairs are reranked in double precision, so no
    match is below the threshold. Dense clusters of nearly identical vectors are counted without pairwise comparison.
    The rest of a large bucket is split into tiles, which emit only counts and a spanning forest.

    Returns, per input row, ``vec_id``, ``n_links`` (other rows matched directly), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether it has that id). Vectors that are null, empty or zero, or contain a
    null or non-finite value, never match, nor do vectors of different dimensions. Duplicate rows match each other.
    Null ids sort last. Empty input gives an empty result. Other columns are ignored, regardless of their names.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    digest = when(is_valid, unhex(sha2(vector.cast("string"), 256)))
    hashed = embeddings.select("vec_id", digest.alias("digest"), vector.alias("vector"))
    distinct = hashed.filter(isnotnull("digest")).groupBy("digest")
    distinct = distinct.agg(
        count("*").alias("group_size"),
        F.min("vec_id").alias("first_id"),
        first("vector").alias("vector"),
    )
    vectors = materialize_with_row_ids(distinct).withColumnRenamed("serial", "node")

    edges = _find_links(vectors, settings)
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = with_components(
        vectors.drop("vector"), connected_components(edges.filter("a != b"))
    )
    nodes = materialize(nodes.join(degrees, "node", "left"))
    components = nodes.groupBy("component").agg(
        count("*").alias("nodes"), F.min("first_id").alias("component_id")
    )
    digest_stats = join_groups(nodes, components, ["component"], "nodes").selectExpr(
        "digest",
        "group_size",
        "group_size - 1 + coalesce(links, 0) AS n_links",
        "component_id",
    )

    rows = materialize(hashed.drop("vector"))
    invalid_rows = rows.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    valid_rows = join_groups(
        rows.filter("digest IS NOT NULL"), digest_stats, ["digest"]
    ).select(*invalid_rows.columns)
    return valid_rows.union(invalid_rows).withColumn(
        "kept", expr("vec_id <=> component_id")
    )
