"""Shared helpers for null handling, deduplication and joining documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.literals import named
from labelmill.sources.scratch import materialize

# Broadcasting a few numeric columns for this many documents takes about 100 to 300 MB.
MAX_BROADCAST_DOCUMENTS = 3_000_000
# The Bloom filter has MAX_BROADCAST_DOCUMENTS 64-bit words. At this many ids per word, its false
# positive rate is about 40%.
_MAX_IDS_PER_WORD = 32


def null_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns.

    Rows with a null id are dropped, and null texts become empty strings.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return docs.filter(F.isnotnull("doc_id")).select(
        doc_id, null_to_empty("text"), *extra_cols
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return F.struct(*map(named, df.columns)).alias("row")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lexicographically greatest text.

    The duplicate check reads only the key column. If all keys are unique, no text is shuffled.
    """
    if df.groupBy(key).agg(F.count("*").alias("rows")).filter("rows > 1").isEmpty():
        return df
    row = row_struct(df)
    max_row = F.max_by(row, F.struct(null_to_empty(text_col), F.md5(F.to_json(row))))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def distinct_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply ``select_id_and_text`` and deduplicate by id, for operators that compare documents."""
    return deduplicate_by_id(select_id_and_text(docs, *extra_cols))


def join_by_id(
    docs: DataFrame, metadata: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join documents to a narrow table of fixed-width metadata for a subset of them.

    ``metadata`` is materialized and counted to choose a join strategy. Up to
    ``MAX_BROADCAST_DOCUMENTS`` rows are broadcast, which is much cheaper than shuffling the texts.
    For up to 32 times as many rows, a fixed-size Bloom filter is broadcast and only the texts that
    pass it are shuffled. Above that, or if broadcast joins are disabled, all texts are shuffled.
    Every strategy gives the same result. ``how`` must be ``inner``, ``semi`` or ``anti``.
    """
    metadata = materialize(metadata)
    can_broadcast = (
        docs.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    n_rows = metadata.count()
    broadcast_limit = MAX_BROADCAST_DOCUMENTS
    if not can_broadcast or n_rows > broadcast_limit * _MAX_IDS_PER_WORD:
        return docs.join(metadata.hint("merge"), key, how)
    if n_rows <= broadcast_limit:
        return docs.join(F.broadcast(metadata), key, how)
    candidates, unmatched = _split_by_bloom_filter(docs, metadata, key, broadcast_limit)
    joined = candidates.join(metadata.hint("merge"), key, how)
    return joined.unionByName(unmatched) if how == "anti" else joined


def _split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, key: str, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those possibly in ``ids`` and those definitely not.

    Each id sets two bits in one of ``n_words`` 64-bit words, so the filter is a table that can be
    built with an aggregation and probed with a join.
    """

    def get_word_and_mask(df: DataFrame) -> tuple[Column, Column]:
        word, *bits = (
            F.xxhash64(F.lit(seed), df[key].cast("bigint")) for seed in range(3)
        )
        one = F.lit(1).cast("bigint")
        first, second = (
            F.call_function("shiftleft", one, F.pmod(bit, 64)) for bit in bits
        )
        return F.pmod(word, n_words), first.bitwiseOR(second)

    word, mask = get_word_and_mask(ids)
    bloom_filter = materialize(
        ids.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    word, mask = get_word_and_mask(docs)
    might_contain = (bloom_filter["word"] == word) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    bloom_filter = F.broadcast(bloom_filter)
    return docs.join(bloom_filter, might_contain, "semi"), docs.join(
        bloom_filter, might_contain, "anti"
    )
