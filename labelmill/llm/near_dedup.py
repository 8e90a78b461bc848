"""Cluster near-duplicates using BagMinHash LSH, verified by exact multiset overlap.

1. Compute a BagMinHash signature from each document's shingle counts. Deduplicate identical bags.
2. Bucket documents by LSH band. Merge buckets with the same minimum document ID (the leader) into
   one group, so a set of duplicates is compared once rather than once per band.
3. Split each group into bounded-size blocks. One task compares a block's documents exactly and
   emits only a spanning forest. The connected components of those edges are the duplicate classes.
4. Find missing edges between classes in multi-block groups. Prune documents that share too few
   shingles with other classes, then compare the remaining blocks pairwise, skipping pairs where
   both blocks belong to the group's largest class.

This avoids all-pairs comparisons for both very large duplicate classes and boilerplate shared by
many unrelated documents, without capping bucket sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.partitions import shuffle_partitions
from labelmill.llm.arrays import to_list_array
from labelmill.llm.components import connected_components
from labelmill.llm.documents import distinct_documents, join_by_id
from labelmill.llm.shingle_bags import ShingleBags, find_class_representatives
from labelmill.llm.tasks import Batches, Columns, map_batches, map_partitions
from labelmill.operators.joins import skew_join
from labelmill.sources.scratch import materialize

_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity, LSH and blocking settings for near-duplicate detection.

    With the default bands, the false negative rate for a pair exactly at the threshold is about
    3e-6. The block limits bound per-task memory; they do not affect which pairs are compared.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_documents: int = 512
    block_shingles: int = 1_000_000


def near_duplicate_classes(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each document's near-duplicate ``class_id``, ``class_size`` and ``kept`` flag.

    Two documents match if the weighted Jaccard similarity of their shingle counts is at or above
    the threshold. Text is lowercased and tokenized on whitespace. Each class is a connected
    component of matches, identified by its minimum ``doc_id``, which is the document that is kept.

    Text shorter than one shingle matches only identical words, so null, empty and blank texts form
    one class. Long texts are not truncated. Rows are deduplicated by ``doc_id``, keeping the
    maximum text. Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty
    input produces empty output.
    """
    texts = distinct_documents(docs)
    schema = "doc_id bigint, bag binary, weight bigint, buckets array<bigint>"
    signatures = materialize(
        map_batches(texts, partial(_compute_signatures, settings), schema)
    )
    bags = materialize(
        signatures.groupBy("bag").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("count")
        )
    )
    distinct_signatures = signatures.withColumnRenamed("doc_id", "node").join(
        bags.hint("merge"), "node", "semi"
    )

    members = materialize(_group_members(distinct_signatures))
    nodes = texts.withColumnRenamed("doc_id", "node")
    candidates = materialize(
        join_by_id(nodes, members.select("node").distinct(), "semi", "node")
    )
    groups = materialize(
        members.groupBy("leader").agg(
            _block_count(F.count("*"), F.sum("weight"), settings).alias("blocks"),
            F.count("*").alias("count"),
        )
    )
    classes = connected_components(
        _find_similarity_edges(
            _single_block_tiles(members, groups), candidates, settings
        )
    )

    multi_block_groups = groups.filter(F.col("blocks") > 1)
    if not multi_block_groups.isEmpty():
        multi_block_members = skew_join(
            members, multi_block_groups, "leader", "left_semi", key_counts=groups
        )
        unresolved = _unresolved_members(
            _with_class(multi_block_members, classes), candidates, settings
        )
        extra_edges = _find_similarity_edges(
            _block_pair_tiles(unresolved, settings), candidates, settings
        )
        classes = connected_components(classes.unionByName(extra_edges))

    bag_classes = materialize(_with_class(bags, classes))
    class_sizes = bag_classes.groupBy("class_id").agg(
        F.sum("count").alias("class_size")
    )
    class_lookup = skew_join(bag_classes, class_sizes, "class_id").select(
        "bag", "class_id", "class_size"
    )
    return skew_join(
        signatures.select("doc_id", "bag"), class_lookup, "bag", key_counts=bags
    ).select(
        "doc_id",
        "class_id",
        "class_size",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def _with_class(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    joined = nodes.join(classes, "node", "left")
    return joined.withColumn("class_id", F.coalesce("other", "node")).drop("other")


def _group_members(signatures: DataFrame) -> DataFrame:
    """Return distinct ``(leader, node, weight)`` rows for documents that share an LSH bucket."""
    entries = signatures.select("node", "weight", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    members = skew_join(
        entries,
        shared_buckets.drop("count"),
        "bucket",
        key_counts=shared_buckets,
        broadcast=False,
    )
    return members.select("leader", "node", "weight").distinct()


def _block_count(
    num_docs: Column, num_shingles: Column, settings: NearDedupSettings
) -> Column:
    blocks = F.greatest(
        num_docs / settings.block_documents, num_shingles / settings.block_shingles
    )
    return F.ceil(blocks)


def _assign_block(num_blocks: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("leader", "node", F.lit(salt)), num_blocks)


def _single_block_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign members to comparison tiles, with one ``tile`` per block of each group.

    In multi-block groups, each member is hashed to up to two blocks so that the overlap connects
    duplicates across blocks.
    """
    salted_blocks = F.array_distinct(
        F.array(*(_assign_block(2 * F.col("blocks"), salt) for salt in (0, 1)))
    )
    blocks = F.when(F.col("blocks") > 1, salted_blocks).otherwise(F.array(F.lit(0)))
    joined = skew_join(members, groups.drop("count"), "leader", key_counts=groups)
    return joined.select("leader", "node", F.explode(blocks).alias("block")).select(
        "node", F.xxhash64("leader", "block").alias("tile")
    )


def _unresolved_members(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the group members that could still match a member of another class.

    At threshold ``t``, a match requires an overlap of at least ``t / (1 + t)`` times the sum of
    both weights. The number of shingles a document shares with all other classes combined is an
    upper bound on its overlap with any one of them.
    """
    members = materialize(members)
    has_multiple_classes = F.min("class_id") < F.max("class_id")
    multi_class_groups = materialize(
        members.groupBy("leader")
        .agg(F.min("weight").alias("lightest"), has_multiple_classes.alias("mixed"))
        .filter("mixed")
    )
    members = materialize(skew_join(members, multi_class_groups, "leader"))
    classes = members.select("node", "class_id").distinct()
    texts_with_class = join_by_id(texts, classes, "inner", "node")
    schema = "node bigint, class_id bigint, shingles array<bigint>"
    doc_shingles = map_batches(
        texts_with_class.repartition(shuffle_partitions(texts.sparkSession), "node"),
        partial(_list_occurrences, settings),
        schema,
    )
    occurrences = (
        materialize(doc_shingles)
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    shared_shingles = materialize(
        occurrences.groupBy("shingle")
        .agg(F.count("*").alias("count"), has_multiple_classes.alias("crosses"))
        .filter("crosses")
    )
    overlap_bounds = (
        skew_join(
            occurrences,
            shared_shingles,
            "shingle",
            "left_semi",
            key_counts=shared_shingles,
        )
        .groupBy("node")
        .agg(F.count("*").alias("reach"))
    )
    threshold = settings.threshold
    weight = F.col("weight")
    min_match_weight = F.greatest(F.col("lightest"), threshold * weight)
    min_overlap = F.floor(threshold / (1 + threshold) * (weight + min_match_weight))
    candidates = members.join(overlap_bounds, "node").filter(
        F.col("reach") >= min_overlap
    )
    return materialize(candidates.select("leader", "node", "weight", "class_id"))


def _block_pair_tiles(members: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Assign a ``tile`` to each block pair in a group, except pairs within its largest class."""
    class_stats = members.groupBy("leader", "class_id").agg(
        F.count("*").alias("documents"), F.sum("weight").alias("shingles")
    )
    largest = F.max(F.struct("documents", "shingles", "class_id"))
    other_totals = (
        F.sum("documents") - largest["documents"],
        F.sum("shingles") - largest["shingles"],
    )
    block_layouts = materialize(
        class_stats.groupBy("leader")
        .agg(
            largest["class_id"].alias("main_class"),
            _block_count(largest["documents"], largest["shingles"], settings).alias(
                "main_blocks"
            ),
            _block_count(*other_totals, settings).alias("other_blocks"),
        )
        .filter(F.col("other_blocks") > 0)
    )
    is_main = F.col("class_id") == F.col("main_class")
    other_blocks = F.col("other_blocks")
    main_block = other_blocks + _assign_block(F.col("main_blocks"))
    block = F.when(is_main, main_block).otherwise(_assign_block(other_blocks))
    last_paired_block = (
        other_blocks + F.when(is_main, 0).otherwise(F.col("main_blocks")) - 1
    )
    paired_blocks = F.sequence(F.lit(0).cast("bigint"), last_paired_block)
    tile = F.xxhash64(
        "leader", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        skew_join(members, block_layouts, "leader")
        .select(
            "leader",
            "node",
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .select("node", tile.alias("tile"))
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Compare texts exactly per tile and emit an edge from each node to its component's minimum."""
    partitioned = (
        tiles.join(texts.hint("merge"), "node")
        .repartition(shuffle_partitions(texts.sparkSession), "tile")
        .sortWithinPartitions("tile", "node")
    )
    return map_partitions(
        partitioned, partial(_compute_tile_edges, settings), "node bigint, other bigint"
    )


def _compute_signatures(settings: NearDedupSettings, batch: pa.RecordBatch) -> Columns:
    bags = ShingleBags.of(batch["text"], settings.shingle_words)
    keys = bags.band_keys(settings.bands, settings.band_size).view(np.int64)
    return {
        "doc_id": batch["doc_id"],
        "bag": bags.digests(),
        "weight": np.diff(bags.offsets),
        "buckets": to_list_array(
            keys.ravel(), np.arange(len(keys) + 1) * settings.bands
        ),
    }


def _list_occurrences(settings: NearDedupSettings, batch: pa.RecordBatch) -> Columns:
    bags = ShingleBags.of(batch["text"], settings.shingle_words)
    shingles = to_list_array(bags.occurrences().view(np.int64), bags.offsets)
    return {"node": batch["node"], "class_id": batch["class_id"], "shingles": shingles}


def _compute_tile_edges(
    settings: NearDedupSettings, batches: Batches
) -> Iterator[Columns]:
    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            bags = ShingleBags.of(batch["text"], settings.shingle_words)
            sets = np.split(bags.occurrences(), bags.offsets[1:-1])
            yield from zip(batch["tile"].to_pylist(), batch["node"].to_pylist(), sets)

    edges = {"node": [], "other": []}
    for _, tile_members in groupby(iter_members(), itemgetter(0)):
        _, nodes, sets = zip(*tile_members)
        for node, root_index in zip(
            nodes, find_class_representatives(sets, settings.threshold)
        ):
            if node != nodes[root_index]:
                edges["node"].append(node)
                edges["other"].append(nodes[root_index])
        if len(edges["node"]) >= _EDGES_PER_BATCH:
            yield edges
            edges = {"node": [], "other": []}
    yield edges
