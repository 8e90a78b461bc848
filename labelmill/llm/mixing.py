"""Mix sources to target weights, where a document may belong to several sources.

1. Aggregate word counts by membership pattern, the set of sources a document belongs to.
2. Solve a min-cost flow to allocate each pattern's words to its sources.
3. Arrange each pattern's documents in a ring (a circular sequence in seeded random order) and
   assign its sources consecutive arcs (word offset ranges) of the allocated lengths. A document is
   sampled each time an arc covers its midpoint, so none repeats until all others in its pattern
   have been sampled, and each allocation is met to within one document.

Document text is never shuffled, and a skewed pattern is distributed across all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from labelmill.functions.literals import literal_dataframe, named
from labelmill.llm.documents import (
    distinct_documents,
    join_by_id,
    deduplicate_by_id,
    row_struct,
)
from labelmill.llm.quota_flow import (
    Pattern,
    Source,
    capped_targets,
    solve_min_cost_flow,
)
from labelmill.operators.ordering import with_exclusive_prefix_sum
from labelmill.sources.scratch import materialize

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_WORD = r"[^\x20\x09-\x0D]++"
_ARC_SCHEMA = (
    "ring int, ring_start bigint, ring_size bigint, source string, source_size bigint, "
    "target double, arc_start bigint, arc_stop bigint"
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix targets ``total_share`` times the corpus word count and samples each document at most
    ``max_epochs`` times. The sampling plan has one row per (pattern, source) pair and is broadcast,
    so exceeding ``max_patterns`` patterns raises an error.
    """

    source_column: str = "source"
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    max_patterns: int = 100_000


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the number of ``copies`` to sample for each (document, source) pair.

    The source column contains a name or an array of names. ``weights`` maps names to weights, or is
    a callable that builds that mapping from all names, sorted by code point with null last. Sources
    without a weight are not sampled. The output also includes the document's ``size`` in words,
    ``taken`` (size times copies), ``source_size`` and ``target``. If sources overlap too much to
    all reach their targets, they receive as many words as are available.

    A null source, or a null or empty array, is treated as the null source. Null or blank text has
    size 0 and is never sampled; long documents are never split. Ties in the seeded order are broken
    by ``doc_id``. Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null
    ``doc_id`` are dropped, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    word_count = F.regexp_count("text", F.lit(_WORD)).cast("bigint")
    doc_sizes = materialize(
        distinct_documents(docs, _source_pattern(docs, settings.source_column)).select(
            "doc_id", "pattern", word_count.alias("size")
        )
    )
    pattern_sizes = _pattern_sizes(doc_sizes, settings.max_patterns)
    ring_rows = [
        {"pattern": pattern, "ring": ring} for ring, pattern in enumerate(pattern_sizes)
    ]
    rings = literal_dataframe(spark, ring_rows, "pattern array<string>, ring int")
    arcs = literal_dataframe(
        spark, list(_plan_arcs(pattern_sizes, weights, settings)), _ARC_SCHEMA
    )

    hashed_docs = doc_sizes.join(F.broadcast(rings), "pattern").select(
        "doc_id",
        "size",
        "ring",
        F.xxhash64(F.lit(settings.seed), "doc_id").alias("lot"),
    )
    offsets = with_exclusive_prefix_sum(
        hashed_docs, ["ring", "lot", "doc_id"], "size", "before"
    )
    passes = _count_ring_passes(F.col("arc_stop")) - _count_ring_passes(
        F.col("arc_start")
    )
    copies = F.when(F.col("size") > 0, passes).otherwise(0)
    return offsets.join(F.broadcast(arcs), "ring").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its total copy count from ``mix_sources``."""
    copy_counts = (
        mix.groupBy("doc_id").agg(F.sum("copies").alias("copies")).filter("copies > 0")
    )
    rows = deduplicate_by_id(docs).select("doc_id", row_struct(docs))
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        join_by_id(rows, copy_counts, "inner").select("row", copy_index).select("row.*")
    )


def _source_pattern(docs: DataFrame, source_column: str) -> Column:
    sources = named(source_column)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        sources = F.array(sources)
    names = F.sort_array(F.array_distinct(sources.cast("array<string>")))
    return (
        F.when(F.size(names) > 0, names)
        .otherwise(F.array(F.lit(None)))
        .alias("pattern")
    )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _pattern_sizes(doc_sizes: DataFrame, max_patterns: int) -> dict[Pattern, int]:
    rows = doc_sizes.groupBy("pattern").agg(F.sum("size")).take(max_patterns + 1)
    if len(rows) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} combinations of sources"
        )
    rows.sort(key=lambda row: list(map(_source_sort_key, row.pattern)))
    return {tuple(pattern): size for pattern, size in rows}


def _plan_arcs(
    pattern_sizes: Mapping[Pattern, int], weights: Weights, settings: MixSettings
) -> Iterator[dict]:
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=_source_sort_key)
    targets = capped_targets(
        weights(sources) if callable(weights) else weights,
        {source: settings.max_epochs * source_sizes[source] for source in sources},
        round(settings.total_share * sum(pattern_sizes.values())),
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = solve_min_cost_flow(pattern_sizes, quotas, settings.max_epochs)

    ring_start = 0
    for ring, (pattern, size) in enumerate(pattern_sizes.items()):
        arc_start = 0
        for source, word_count in flow[pattern].items():
            yield {
                "ring": ring,
                "ring_start": ring_start,
                "ring_size": size,
                "source": source,
                "source_size": source_sizes[source],
                "target": float(targets[source]),
                "arc_start": arc_start,
                "arc_stop": arc_start + word_count,
            }
            arc_start += word_count
        ring_start += size


def _count_ring_passes(offset: Column) -> Column:
    """Count how often the word range ``[0, offset)`` covers a document's midpoint on its ring."""
    midpoint = F.col("before") - F.col("ring_start") + F.shiftright("size", 1)
    return F.call_function(
        "div", offset - midpoint + F.col("ring_size") - 1, F.col("ring_size")
    )
