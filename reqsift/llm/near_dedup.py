"""Cluster near-duplicate texts using BagMinHash, LSH banding and exact verification.

1. Identical texts are deduplicated into one *node*, whose signature is split into bands.
2. Nodes that match on a band share a bucket. Buckets with the same shortest text (the *leader*)
   are merged into one *group*, so duplicates are compared once or twice rather than once per band.
3. Each group is partitioned into bounded-size *tiles*, each containing the leader. A task computes
   exact multiset overlaps within a tile and emits at most one edge per node instead of all pairs.
   This takes linear work to connect a very large set of duplicates, or all pages from one template
   that are similar to any other.
4. If a multi-tile group still has several clusters, prefix filtering splits it (C. Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008). Texts remain candidates
   only if they share one of their rarest shingles and have enough higher-frequency shingles left
   for their sizes. This prunes pages that only share a template. In the small remaining groups,
   nodes outside the largest cluster are compared with all others in additional tiles, so no
   candidate pair is skipped.
5. The clusters are the connected components of the resulting graph.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsift.llm import bag_minhash, components
from reqsift.llm.arrays import chunks, to_list_array, offsets, spans, rebatch_by_group
from reqsift.llm.frames import (
    salted_join,
    broadcast_or_salted_join,
    map_batches,
    materialise,
    sanitise_text,
    with_text_derived_columns,
)

# Composite row key: a hash of the text and a non-null hash of the document id.
_ROW_KEY = ["text_key", "id_key"]
# Relative tolerance on bounds, so floating-point error cannot prune a pair at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity, LSH and tile size settings for near-duplicate detection.

    Two texts match if the similarity of their multisets of ``shingle_words``-word shingles is at
    least ``threshold``. A pair with similarity s shares no bucket with probability
    (1 - s^band_rows)^bands; by default 6e-5 at 0.8 and 3e-11 at 0.9. Every pair that shares a bucket
    is resolved exactly. Tiles are capped at about ``tile_texts`` texts or ``tile_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_texts: int = 2_048
    tile_shingles: int = 1 << 20


def mark_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    Rows that match directly or transitively form a cluster. Its ``class_id`` is its smallest
    ``doc_id``, and exactly one row with that id is kept, even if rows are duplicated. Null ids sort
    last. Matching ignores case and the amount of whitespace, and treats each character as a word in
    scripts without spaces. Null texts and texts with no words form one cluster, and a text shorter
    than a shingle only matches texts with the same words. Other columns are ignored, and empty
    input produces an empty result.
    """
    rows = docs.select("doc_id", *_row_key())
    clustered = salted_join(
        rows, _build_clusters(docs, settings), "text_key", "rows", "id_key"
    )
    is_first = F.row_number().over(Window.partitionBy(_ROW_KEY).orderBy("doc_id")) == 1
    is_representative = (F.struct(*_ROW_KEY) == F.col("keeper")) & is_first
    return clustered.select(
        "doc_id", "class_id", "class_size", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` marks as kept, preserving all columns."""
    clusters = _build_clusters(docs, settings)
    representatives = clusters.filter(
        F.col("text_key") == F.col("keeper.text_key")
    ).select("keeper.*")
    rows = docs.select(F.struct("*").alias("row"), *_row_key()).dropDuplicates(_ROW_KEY)
    return rows.join(representatives, _ROW_KEY).select("row.*")


def _row_key() -> list[Column]:
    text_key = F.unhex(F.substring(F.sha2(sanitise_text(), 512), 1, 32))
    return [text_key.alias("text_key"), F.xxhash64("doc_id").alias("id_key")]


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _build_clusters(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Map each ``text_key`` to its row count, cluster and representative row key (``keeper``)."""
    nodes = _build_nodes(docs, settings)
    members = _group_members(nodes)
    candidates = nodes.select("node", *_ROW_KEY).join(
        members.select("node").distinct(), "node"
    )
    rows = docs.select(sanitise_text().alias("text"), *_row_key()).dropDuplicates(
        _ROW_KEY
    )
    texts = materialise(rows.join(candidates, _ROW_KEY).select("node", "text"))

    roots = components.roots(
        _verified_links(_assign_initial_tiles(members), texts, settings)
    )
    multi_tile_members = members.filter(F.col("blocks") > 1).select(
        "leader", "node", "load"
    )
    if multi_tile_members.count():
        roots = _link_across_tiles(multi_tile_members, roots, texts, settings)

    clustered_nodes = materialise(_with_root(nodes.drop("buckets"), roots))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_key")
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("rows").alias("class_size"),
        F.min_by(F.struct(*_ROW_KEY), sort_key).alias("keeper"),
        F.count("*").alias("nodes"),
    )
    text_roots = clustered_nodes.select("root", "text_key", "rows")
    return materialise(salted_join(text_roots, clusters, "root", "nodes", "text_key"))


def _build_nodes(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return one row per distinct text, with its LSH ``buckets`` and ``load``.

    ``load`` is the fraction of a tile's capacity that the text uses. Shorter texts get lower node ids.
    """

    def compute_sketches(texts: pa.Array) -> list:
        bags = bag_minhash.shingle_bags(texts, settings.shingle_words)
        signatures = bag_minhash.minhash_signatures(
            bags, settings.bands * settings.band_rows
        )
        keys = bag_minhash.band_keys(signatures, settings.bands)
        load = np.maximum(bags.sizes / settings.tile_shingles, 1 / settings.tile_texts)
        return [
            to_list_array(keys.ravel(), np.full(*keys.shape)),
            np.minimum(load, 0.5),
            bags.sizes,
        ]

    rows = docs.select("doc_id", "text", *_row_key())
    return materialise(
        with_text_derived_columns(
            rows, compute_sketches, "buckets array<long>, load double, shingles long"
        )
        .groupBy("text_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("rows"),
            *(F.first(name).alias(name) for name in ("buckets", "load", "shingles")),
        )
        .orderBy("shingles", "text_key")
        .withColumns(
            {"id_key": F.xxhash64("doc_id"), "node": F.monotonically_increasing_id()}
        )
    )


def _with_leaders(entries: DataFrame, bucket_filter: Column) -> DataFrame:
    """Return distinct entries of buckets passing ``bucket_filter``, with the bucket's ``leader``."""
    size = F.count("*").alias("size")
    leader = F.min("node").alias("leader")
    buckets = entries.groupBy("bucket").agg(
        size, leader, bucket_filter.alias("is_wanted")
    )
    joined = broadcast_or_salted_join(
        entries, materialise(buckets.filter("is_wanted")), "bucket", "size", "node"
    )
    return materialise(joined.drop("bucket", "size", "is_wanted").distinct())


def _group_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes in each ``leader``'s group, with the number of ``blocks`` the group needs."""
    entries = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    members = _with_leaders(entries, F.count("*") > 1)
    size = F.count("*").alias("size")
    num_blocks = F.ceil(F.sum("load")).alias("blocks")
    groups = materialise(members.groupBy("leader").agg(size, num_blocks))
    return materialise(
        broadcast_or_salted_join(members, groups, "leader", "size", "node")
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("node", "leader"), "blocks"))
    blocks = F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(
        hashed_block
    )
    assignments = members.withColumn("block", F.explode(blocks))
    return assignments.select("node", F.xxhash64("leader", "block").alias("tile"))


def _verified_links(
    tiles: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges connecting the near-duplicates in each tile, verified by exact similarity."""

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            nodes = batch["node"].to_numpy()
            _, unique_idx, inverse_idx = np.unique(
                nodes, return_index=True, return_inverse=True
            )
            shingle_sets = []
            for chunk in chunks(batch["text"].take(unique_idx)):
                bags = bag_minhash.shingle_bags(chunk, settings.shingle_words)
                shingle_sets += np.split(bags.occurrences(), offsets(bags.sizes)[1:-1])
            local_roots = nodes.copy()
            for tile in spans(batch["tile"]):
                tile_sets = [shingle_sets[i] for i in inverse_idx[tile]]
                local_roots[tile] = nodes[tile][
                    bag_minhash.cluster_by_similarity(tile_sets, threshold)
                ]
            yield pa.record_batch({"node": nodes, "root": local_roots}).filter(
                nodes != local_roots
            )

    threshold = settings.threshold
    tiled_texts = (
        tiles.join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return map_batches(tiled_texts, verify_tiles, "node long, root long")


def _link_across_tiles(
    members: DataFrame, roots: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Verify candidate pairs that have not yet shared a tile and return the updated roots."""
    unresolved = _unresolved_members(materialise(_with_root(members, roots)))
    if not unresolved.count():
        return roots
    prefixes = _prefix_shingles(
        unresolved.select("node", "root").distinct().join(texts, "node"), settings
    )
    if not prefixes.count():
        return roots
    # Merge groups with the same largest cluster, since their candidate pairs mostly overlap.
    merged = (
        unresolved.select("largest", "node", "root", "load")
        .distinct()
        .join(prefixes, "node")
    )
    bucket = F.xxhash64("largest", "shingle").alias("bucket")
    entries = merged.select("node", "root", "load", bucket)
    unresolved = _unresolved_members(
        _with_leaders(entries, F.min("root") < F.max("root"))
    )
    if not unresolved.count():
        return roots

    outside_blocks = F.col("outside_blocks")
    inside_blocks = F.col("inside_blocks")
    node_hash = F.xxhash64("node")
    in_largest = F.col("root") == F.col("largest")
    block = F.when(
        in_largest, outside_blocks + F.pmod(node_hash, inside_blocks)
    ).otherwise(F.pmod(node_hash, outside_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, outside_blocks).otherwise(outside_blocks + inside_blocks)
        - 1,
    )
    assignments = unresolved.withColumns(
        {"block": block, "other": F.explode(paired_blocks)}
    )
    tile = F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other"))
    edges = _verified_links(
        assignments.select("node", tile.alias("tile")), texts, settings
    )
    return components.roots(roots.union(edges))


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster groups, with block counts in and outside the largest cluster."""
    groups = materialise(
        members.groupBy("leader", "root")
        .agg(F.sum("load").alias("load"), F.count("*").alias("size"))
        .groupBy("leader")
        .agg(
            F.sum("size").alias("size"),
            F.max_by("root", F.struct("load", "root")).alias("largest"),
            F.ceil(2 * F.max("load")).alias("inside_blocks"),
            F.ceil(2 * (F.sum("load") - F.max("load"))).alias("outside_blocks"),
        )
        .filter(F.col("outside_blocks") > 0)
    )
    return materialise(
        broadcast_or_salted_join(members, groups, "leader", "size", "node")
    )


def _cross_cluster_shingles(node_shingles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep shingles found in multiple clusters, adding frequency (``holders``) and ``extra_aggs``."""
    is_cross_cluster = (F.min("root") < F.max("root")).alias("is_contested")
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), *extra_aggs, is_cross_cluster
    )
    return broadcast_or_salted_join(
        node_shingles,
        materialise(shingle_stats.filter("is_contested")),
        "shingle",
        "holders",
        "node",
    )


def _prefix_shingles(candidates: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each ``node`` with every ``shingle`` that could be the rarest shared with a new match.

    The overlap with such a match is limited to that shingle and the node's more frequent ones. This
    gives an upper bound (``reach``) on the match's size, which must hold in both directions.
    """

    def extract_shingles(texts: pa.Array) -> list:
        bags = bag_minhash.shingle_bags(texts, settings.shingle_words)
        return [to_list_array(bags.occurrences().view(np.int64), bags.sizes)]

    bags = materialise(
        with_text_derived_columns(candidates, extract_shingles, "bag array<long>").drop(
            "text"
        )
    )
    node_shingles = bags.select(
        "node", "root", F.size("bag").alias("of"), F.explode("bag").alias("shingle")
    )
    threshold = settings.threshold * (1 - _ROUNDING_TOLERANCE)
    size = F.col("of")
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    max_match_size = (max_overlap * (1 + 1 / threshold) - size).alias("reach")
    ranked = _cross_cluster_shingles(node_shingles).select(
        *node_shingles.columns, max_match_size
    )
    prefixes = materialise(ranked.filter(F.col("reach") >= threshold * size))

    with_bounds = _cross_cluster_shingles(
        prefixes, F.min(size).alias("least_of"), F.max("reach").alias("most_reach")
    )
    size_filter = (F.col("least_of") <= F.col("reach")) & (size <= F.col("most_reach"))
    return materialise(with_bounds.filter(size_filter).select("node", "shingle"))
