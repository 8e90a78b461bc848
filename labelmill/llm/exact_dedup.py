"""Exact deduplication of new documents against each other and against a historical corpus.

The history's distinct digests are hash-partitioned into shards. Each shard is stored as one row
containing a minimal perfect hash function and, for each slot, the full digest and the canonical
``doc_id`` (``winner``). This takes about 40 bytes per distinct text, and a lookup needs only a few
array operations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.partitions import shuffle_partitions
from labelmill.llm.documents import distinct_documents, select_id_and_text, join_by_id
from labelmill.llm.perfect_hash import NO_SLOT, PerfectHash
from labelmill.llm.tasks import Batches, Columns, map_partitions
from labelmill.operators.joins import skew_join
from labelmill.sources import files
from labelmill.sources.scratch import materialize
from labelmill.sources.task_access import ship_library

_SHARD_SCHEMA = (
    "shard int, level_sizes array<bigint>, bits binary, digests binary, winners binary"
)
_DIGEST_BYTES = 32


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """An index, stored at ``path``, that maps digests to canonical document ids in ``history``.

    ``digest`` must return 32 bytes and be the same function used to build the index.
    """

    history: DataFrame
    path: str
    digest: Callable[[Column], Column] = sha256

    def build(self, shard_digests: int = 200_000) -> DigestIndex:
        """Index the history at a new path. The largest ``doc_id`` for each text is canonical."""
        return self._store(self._winners(self.history), shard_digests)

    def extended(
        self, docs: DataFrame, path: str, shard_digests: int = 200_000
    ) -> DigestIndex:
        """Build an index at a new path that also covers ``docs``, whose ids must be new.

        Existing digests are read from the index, so historical texts are not rescanned. Existing
        canonical ids are preserved, and each new text uses its largest ``doc_id``.
        """
        existing = map_partitions(
            self._shards(), _list_slots, "digest binary, winner bigint"
        )
        incoming = self._winners(docs).withColumnRenamed("winner", "newcomer")
        entries = existing.join(incoming, "digest", "full").select(
            "digest", F.coalesce("winner", "newcomer").alias("winner")
        )
        history = select_id_and_text(self.history).union(select_id_and_text(docs))
        return replace(self, history=history, path=path)._store(entries, shard_digests)

    def look_up(self, digests: DataFrame) -> DataFrame:
        """Add the canonical id as ``winner``, or null if the digest is not in the index.

        The input must have one row per ``digest``.
        """
        spark = digests.sparkSession
        ship_library(spark)
        n_shards = files.read_json(spark, f"{self.path}/layout.json")["shards"]
        schema = digests.withColumn(
            "winner", F.lit(None).cast("bigint")
        ).schema.toNullable()
        cogrouped = _group_by_shard(digests, n_shards).cogroup(
            self._shards().groupBy("shard")
        )
        return cogrouped.applyInArrow(_probe_shard, schema)

    def _winners(self, docs: DataFrame) -> DataFrame:
        digest = self.digest(F.col("text")).alias("digest")
        return (
            distinct_documents(docs)
            .groupBy(digest)
            .agg(F.max("doc_id").alias("winner"))
        )

    def _shards(self) -> DataFrame:
        return self.history.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.path}/shards"
        )

    def _store(self, entries: DataFrame, shard_digests: int) -> DigestIndex:
        spark = entries.sparkSession
        entries = materialize(entries)
        ship_library(spark)
        n_shards = max(
            math.ceil(entries.count() / shard_digests), 4 * shuffle_partitions(spark)
        )
        shards = _group_by_shard(entries, n_shards).applyInArrow(
            _build_shard, _SHARD_SCHEMA
        )
        with files.staged(spark, self.path) as staging:
            # Write one row per file so that readers never load many shards at once.
            shards.write.option("maxRecordsPerFile", 1).parquet(f"{staging}/shards")
            files.write_json(spark, f"{staging}/layout.json", {"shards": n_shards})
        return self


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Map each document to ``keep_id``, the id of the canonical document for its text.

    If the text is already indexed (``in_history``), this is the historical canonical id. Otherwise
    it is the largest ``doc_id`` with that text. Digests only identify candidates: each duplicate is
    compared byte for byte with its canonical text, and mismatches are regrouped by full text. The
    result also includes ``group_size`` (within ``docs``), ``kept`` and ``digest``. ``docs`` may
    include historical documents under their original ids.

    Null texts are treated as empty, with no other normalisation. Long texts are not truncated. Rows
    are deduplicated by ``doc_id``, keeping the lexicographically greatest text. Rows with a null
    ``doc_id`` are dropped and other columns are ignored. If the history is empty, all texts are
    new. Empty input returns an empty result.
    """
    texts = distinct_documents(docs)
    digests = materialize(
        texts.select("doc_id", index.digest(F.col("text")).alias("digest"))
    )
    digest_stats = digests.groupBy("digest").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("count")
    )
    groups = materialize(
        index.look_up(digest_stats).select(
            "digest",
            "count",
            F.coalesce("winner", "largest").alias("keep_id"),
            F.isnotnull("winner").alias("in_history"),
        )
    )
    matches = materialize(skew_join(digests, groups, "digest", key_counts=groups))
    false_matches = materialize(
        _find_false_matches(matches, groups, texts, distinct_documents(index.history))
    )
    if not false_matches.isEmpty():
        matches = _regroup_false_matches(matches, false_matches)
    return matches.select(
        "doc_id",
        "keep_id",
        F.col("count").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "in_history",
        "digest",
    )


def _find_false_matches(
    matches: DataFrame, groups: DataFrame, texts: DataFrame, history: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for candidates whose canonical text differs or is missing."""
    duplicates = matches.filter(F.col("doc_id") != F.col("keep_id"))
    canonical = duplicates.select(
        F.col("keep_id").alias("doc_id"), "in_history", "digest"
    ).distinct()
    ids_to_fetch = duplicates.select(
        "doc_id", "digest", F.lit(False).alias("wins")
    ).unionByName(
        canonical.filter(~F.col("in_history")).select(
            "doc_id", "digest", F.lit(True).alias("wins")
        )
    )
    fetched = materialize(join_by_id(texts, ids_to_fetch, "inner"))
    canonical_texts = (
        join_by_id(history, canonical.filter("in_history"), "inner")
        .select("digest", F.col("text").alias("winning_text"))
        .union(fetched.filter("wins").select("digest", "text"))
    )
    duplicate_texts = fetched.filter(~F.col("wins"))
    pairs = skew_join(
        duplicate_texts,
        canonical_texts,
        "digest",
        "left",
        key_counts=groups,
        broadcast=False,
    )
    is_equal = (
        F.col("text").cast("binary").eqNullSafe(F.col("winning_text").cast("binary"))
    )
    return pairs.filter(~is_equal).select("doc_id", "text")


def _regroup_false_matches(matches: DataFrame, false_matches: DataFrame) -> DataFrame:
    canonical_ids = false_matches.groupBy("text").agg(
        F.max("doc_id").alias("own_winner")
    )
    corrections = skew_join(false_matches, canonical_ids, "text").drop("text")
    corrected = materialize(
        matches.join(corrections, "doc_id", "left").select(
            "doc_id",
            F.struct(
                F.coalesce("own_winner", "keep_id").alias("keep_id"), "digest"
            ).alias("group"),
            (F.col("in_history") & F.isnull("own_winner")).alias("in_history"),
        )
    )
    return skew_join(corrected, corrected.groupBy("group").count(), "group").select(
        "*", "group.*"
    )


def _group_by_shard(digests: DataFrame, n_shards: int):
    shard = F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")
    return digests.withColumn("shard", shard).groupBy("shard")


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_BYTES // 8)


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = _digests_to_keys(b"".join(entries["digest"].to_numpy()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "winners": [
                entries["winner"].to_numpy()[slot_order].astype("<i8").tobytes()
            ],
        }
    )


def _list_slots(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for shard in batch.to_pylist():
            canonical_ids = np.frombuffer(shard["winners"], "<i8")
            buffers = [None, pa.py_buffer(shard["digests"])]
            digests = pa.Array.from_buffers(
                pa.binary(_DIGEST_BYTES), len(canonical_ids), buffers
            )
            yield {"digest": digests.cast(pa.binary()), "winner": canonical_ids}


def _probe_shard(probes: pa.Table, stored: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(len(probes), pa.int64())
    if len(probes) and len(stored):
        (shard,) = stored.to_pylist()
        keys = _digests_to_keys(b"".join(probes["digest"].to_numpy()))
        slots = PerfectHash(shard["level_sizes"], shard["bits"]).slots(keys)
        is_member = (slots != NO_SLOT) & (
            _digests_to_keys(shard["digests"])[slots] == keys
        ).all(axis=1)
        canonical_ids = pa.array(
            np.frombuffer(shard["winners"], "<i8")[slots], mask=~is_member
        )
    return probes.drop_columns("shard").append_column("winner", canonical_ids)
