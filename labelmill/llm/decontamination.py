"""Find benchmark items inside documents, with built-in functions only.

Every window of a document that is as long as some item is a possible copy of it.

1. A window is ruled out if too few of its shingles occur anywhere among the items of its length.
   That loses no match, and spares nearly all of a corpus the cost of fingerprints.
2. The other windows get a 64-bit SimHash of their shingles, as the items do.
3. Fingerprints are cut into blocks. Two that differ in at most ``radius`` bits differ in at most
   ``radius // blocks`` bits of some block, so an index of the items' blocks and their close
   variants finds all such pairs with an equality join (multi-index hashing; Norouzi et al., 2012).
4. The exact weighted Jaccard similarity of the two shingle multisets decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.literals import literal_array
from labelmill.functions.partitions import shuffle_partitions
from labelmill.llm.documents import distinct_documents, join_by_id, null_to_empty
from labelmill.operators.evaluation import with_pushdown_barrier
from labelmill.operators.joins import skew_join
from labelmill.sources.scratch import materialize

_WORD = r"[\p{L}\p{M}\p{N}]++"
_BITS = 64
_BLOCK_BITS = 16
_BLOCKS = _BITS // _BLOCK_BITS


@dataclass(frozen=True)
class DecontaminationSettings:
    """What counts as a copy of an item.

    A window exactly at the default threshold differs from its item in about 10 bits, and in more
    than ``radius`` once in a thousand; a closer one far less often. The benchmark's shingles are
    broadcast if there are at most ``broadcast_shingles`` (some 40 bytes each), and joined
    otherwise.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 19
    broadcast_shingles: int = 5_000_000


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """For each document, whether it is ``contaminated``, its best ``similarity`` and its ``leaks``.

    ``benchmark`` has ``item_id`` and ``text``. ``leaks`` lists each item found, with the
    ``first_word`` (from 0), ``n_words`` and ``similarity`` of its best window; of tied windows, the
    first. Words are runs of letters and digits in lower case, so layout and punctuation don't
    count.

    A document shorter than an item is one window. An item shorter than a shingle matches only a
    document of just its words. Null and wordless texts match nothing; very long ones are searched
    whole. Items that share an ``item_id``, null included, are all searched for and reported as one.
    Rows that share a ``doc_id`` are one document with the greatest of their texts. Rows with a null
    ``doc_id`` are left out and other columns are ignored. With an empty benchmark all documents are
    clean, and an empty table gives an empty one.
    """
    texts = distinct_documents(docs)
    matches = find_matching_windows(texts, benchmark, settings)
    window = F.struct("first_word", "n_words", "similarity")
    rank = F.struct(-F.col("similarity"), "first_word", "n_words")
    best = matches.groupBy("doc_id", "item_id").agg(
        F.min_by(window, rank).alias("best")
    )
    leaks = best.groupBy("doc_id").agg(
        F.max("best.similarity").alias("similarity"),
        F.sort_array(F.collect_list(F.struct("item_id", "best.*"))).alias("leaks"),
    )
    return (
        texts.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("leaks").alias("contaminated"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def find_matching_windows(
    texts: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Every window of ``distinct_documents`` that matches an item, with both their ids."""
    width = settings.shingle_words
    item_texts = benchmark.select("item_id", null_to_empty("text")).distinct()
    items = materialize(_with_fingerprint(_with_shingles(item_texts, width)))

    stretches = materialize(_candidate_windows(texts, items, settings))
    suspects = _with_shingles(
        join_by_id(texts, stretches.select("doc_id"), "semi"), width
    )
    windows = (
        suspects.repartition(shuffle_partitions(texts.sparkSession), "doc_id")
        .join(stretches, "doc_id")
        .select("doc_id", "n_words", "shingles", F.inline("windows"))
        .withColumn(
            "shingles", F.slice("shingles", F.col("first_word") + 1, F.col("size"))
        )
    )
    pairs = join_within_hamming_radius(
        materialize(_with_fingerprint(windows)),
        items.select(
            "item_id",
            "fingerprint",
            F.size("shingles").alias("size"),
            F.col("occurrences").alias("item_occurrences"),
        ),
        settings.radius,
    )
    overlap = F.size(F.array_intersect("occurrences", "item_occurrences"))
    similarity = overlap / (F.size("occurrences") + F.col("size") - overlap)
    return pairs.select(
        "doc_id",
        "item_id",
        "first_word",
        F.least(F.size("occurrences") + width - 1, "n_words").alias("n_words"),
        similarity.alias("similarity"),
    ).filter(F.col("similarity") >= settings.threshold)


def simhash(features: Column) -> Column:
    """Bit ``b`` is set if it is set in most of an array's hashes."""

    def with_bit(fingerprint: Column, bit: Column) -> Column:
        votes = F.aggregate(
            features, F.lit(0), lambda count, value: count + F.getbit(value, bit)
        )
        return F.shiftleft(fingerprint, 1).bitwiseOR(
            (2 * votes > F.size(features)).cast("bigint")
        )

    return F.aggregate(
        F.sequence(F.lit(_BITS - 1), F.lit(0)), F.lit(0).cast("bigint"), with_bit
    )


def join_within_hamming_radius(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join the rows of equal ``size`` whose ``fingerprint`` differs in at most ``radius`` bits.

    Equal fingerprints are looked up once, however many rows have them. The result has the other
    columns of both sides.
    """

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(name, F.struct("size", "fingerprint")).drop(
            "size", "fingerprint"
        )

    def cells(rows: DataFrame, name: str, flips: list[dict]) -> DataFrame:
        shifted = F.call_function(
            "shiftright", F.col(name)["fingerprint"], F.col("shift")
        )
        value = shifted.bitwiseAND(2**_BLOCK_BITS - 1).bitwiseXOR(F.col("flip"))
        cell = F.struct(
            F.col(name)["size"].alias("size"), "shift", value.alias("value")
        )
        variants = F.inline(literal_array(flips, "struct<shift int, flip bigint>"))
        return (
            rows.select(name)
            .distinct()
            .select(name, variants)
            .select(name, cell.alias("cell"))
        )

    probes = keyed(probes, "probe")
    indexed = keyed(indexed, "entry")
    # The probes make a few of the flips that a block may need, which keeps the index small.
    tolerance = radius // _BLOCKS
    index = materialize(
        cells(indexed, "entry", _block_flip_masks(tolerance - tolerance // 3))
    )
    met = skew_join(
        cells(probes, "probe", _block_flip_masks(tolerance // 3)), index, "cell"
    )
    distance = F.bit_count(
        F.col("probe.fingerprint").bitwiseXOR(F.col("entry.fingerprint"))
    )
    close = materialize(
        met.filter(distance <= radius).select("probe", "entry").distinct()
    )
    pairs = skew_join(skew_join(probes, close, "probe"), indexed, "entry")
    return pairs.withColumn("size", F.col("entry.size")).drop("probe", "entry")


def _block_flip_masks(most: int) -> list[dict]:
    """For each block, every way to flip at most so many of its bits."""
    return [
        {"shift": block * _BLOCK_BITS, "flip": sum(1 << bit for bit in bits)}
        for block in range(_BLOCKS)
        for count in range(most + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    return with_pushdown_barrier(texts, "words", words).drop("text")


def _shingle_starts(width: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))


def _shingle_hash_at(start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", start + shift) for shift in range(width)))


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace each ``text`` that has words by ``n_words`` and the hashes of its ``shingles``."""
    shingles = F.transform(
        _shingle_starts(width), lambda start: _shingle_hash_at(start, width)
    )
    worded = _with_words(texts).filter(F.size("words") > 0)
    return worded.withColumns({"n_words": F.size("words"), "shingles": shingles}).drop(
        "words"
    )


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of ``shingles``, and their ``occurrences`` with repeats told apart.

    The overlap of two multisets is then the size of a plain intersection.
    """
    shingles = F.col("shingles")
    numbered = F.transform(
        shingles,
        lambda shingle, at: F.xxhash64(
            shingle, at - F.array_position(shingles, shingle)
        ),
    )
    in_order = with_pushdown_barrier(rows, "shingles", F.sort_array(shingles))
    told_apart = with_pushdown_barrier(in_order, "occurrences", numbered)
    return told_apart.withColumn("fingerprint", simhash(F.col("occurrences")))


def _candidate_windows(
    texts: DataFrame, items: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Per document, the ``first_word`` and ``size`` of the ``windows`` that can't be ruled out."""
    width = settings.shingle_words
    threshold = settings.threshold
    listed = items.select(
        F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    known = materialize(listed.distinct())
    shingles = (
        _with_words(texts)
        .select("*", F.explode(_shingle_starts(width)).alias("at"))
        .select(
            "doc_id",
            "at",
            F.greatest(F.size("words") - width + 1, F.lit(1)).alias("length"),
            _shingle_hash_at(F.col("at"), width).alias("shingle"),
        )
    )
    if known.count() <= settings.broadcast_shingles:
        hits = shingles.join(F.broadcast(known), "shingle")
    else:
        hits = skew_join(shingles, known, "shingle")

    size = F.col("size")
    length = F.col("length")
    places = F.col("places")
    span = F.least(size, length)
    needed = F.ceil(threshold / (1 + threshold) * (size + span) - 1e-9).cast("int")

    def starts_around(place: Column, index: Column) -> Column:
        """The windows that hold this hit and enough of the following ones."""
        last_needed = F.get(places, index + needed - 1)
        first = F.greatest(last_needed - span + 1, F.lit(0))
        last = F.least(place, length - span)
        return F.when(
            last_needed.isNotNull() & (first <= last), F.sequence(first, last)
        )

    starts = F.array_distinct(
        F.flatten(F.array_compact(F.transform(places, starts_around)))
    )
    return (
        hits.groupBy("doc_id", "length", "size")
        .agg(F.sort_array(F.collect_list("at")).alias("places"))
        .select("doc_id", F.explode(starts).alias("first_word"), "size")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first_word", "size")).alias("windows"))
    )
