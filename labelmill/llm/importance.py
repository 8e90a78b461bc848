"""Select raw documents that resemble a target corpus (importance resampling; Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one to the target corpus and one
to the raw corpus. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top k gives a weighted sample without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices
from labelmill.llm.documents import select_id_and_text, null_to_empty
from labelmill.llm.tasks import Batches, Columns, map_batches, map_partitions
from labelmill.llm.words import Words
from labelmill.operators.ordering import with_position
from labelmill.sources.scratch import materialize


@dataclass(frozen=True)
class ImportanceSettings:
    """Settings for importance resampling.

    ``buckets`` is the number of hash buckets in each model. The target model is smoothed with an
    average of ``prior_count`` pseudocounts per bucket, following the raw distribution, so that
    n-grams missing by chance from a small target corpus are not penalised.
    """

    buckets: int = 2**16
    prior_count: float = 10.0
    seed: int = 0


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    settings: ImportanceSettings = ImportanceSettings(),
) -> DataFrame:
    """Return each row's ``log_weight``, sampling ``rank`` and ``kept`` flag.

    ``target`` only needs a ``text`` column. The sample size is ``fraction`` of the row count,
    rounded to an integer. Sampling is deterministic for a given seed regardless of partitioning,
    and no text is shuffled.

    Null or blank texts have ``n_features`` 0 and log weight 0. If the target is empty, all log
    weights are 0 and sampling is uniform. Long texts are not truncated. Duplicate rows and ids are
    preserved, and ties are broken by ``doc_id``. Rows with a null ``doc_id`` are dropped and other
    columns are ignored. Empty input returns an empty result.
    """
    texts = select_id_and_text(docs)
    raw_counts = _bucket_counts(texts, settings.buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = _bucket_counts(
        target.select(null_to_empty("text")), settings.buckets
    )
    prior = settings.prior_count * settings.buckets
    ratios = (target_counts / raw_probs + prior) / (target_counts.sum() + prior)

    score_batch = partial(_compute_log_weights, np.log(ratios))
    weights = map_batches(
        texts, score_batch, "doc_id bigint, n_features bigint, log_weight double"
    )
    return gumbel_top_k(materialize(weights), fraction, settings.seed)


def gumbel_top_k(weights: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Add ``rank`` and ``kept`` columns using Gumbel top-k sampling.

    ``weights`` must have ``doc_id`` and ``log_weight``. Ranking uses a range-partitioned sort, so
    the sample can be as large as the input.
    """
    sample_size = round(fraction * weights.count())
    perturbed = weights.withColumn(
        "descending", -(F.col("log_weight") + _gumbel_noise(seed))
    )
    ranked = with_position(perturbed, ["descending", "doc_id"], "rank")
    return ranked.select(
        *weights.columns, "rank", (F.col("rank") <= sample_size).alias("kept")
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return -F.ln(-F.ln(uniform))


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram.

    Tokenization is case-sensitive and treats punctuation runs as words. All bigrams of a repeated
    word share one bucket, because the signal is the repetition rather than the word itself.
    """
    words, _ = Words.of(texts).split_punctuation(keep=True)
    hashes = words.hashes()
    text_idx = parent_indices(words.offsets)
    left = hashes[:-1]
    right = hashes[1:]
    is_bigram = text_idx[:-1] == text_idx[1:]
    bigrams = (mix64(left * GOLDEN_GAMMA + right) * (left != right))[is_bigram]
    features = np.concatenate([hashes, bigrams]) % buckets
    return features.astype(np.int64), np.concatenate(
        [text_idx, text_idx[1:][is_bigram]]
    )


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        local_counts = np.zeros(buckets, np.int64)
        for batch in batches:
            local_counts += np.bincount(
                hashed_ngrams(batch["text"], buckets)[0], minlength=buckets
            )
        nonzero_buckets = np.flatnonzero(local_counts)
        yield {"bucket": nonzero_buckets, "ngrams": local_counts[nonzero_buckets]}

    partial_counts = map_partitions(
        texts.select("text"), count_ngrams, "bucket int, ngrams bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def _compute_log_weights(log_ratios: np.ndarray, batch: pa.RecordBatch) -> Columns:
    features, text_idx = hashed_ngrams(batch["text"], len(log_ratios))
    return {
        "doc_id": batch["doc_id"],
        "n_features": np.bincount(text_idx, minlength=len(batch)),
        "log_weight": np.bincount(text_idx, log_ratios[features], len(batch)),
    }
