"""Detect toxic passages, even when they make up a small fraction of a long document.

Each word is scored by the log-odds of its term in toxic versus clean text, under a Dirichlet prior.
Ordinary words score slightly below zero, so the maximal scoring segments of a text are its toxic
passages. With log-odds scores, the top segment score among ``n`` clean words follows an extreme
value distribution: it reaches ``s`` with probability ``1 - exp(-K n exp(-s))`` (Karlin and
Altschul, 1990). This gives each passage a p-value adjusted for text length. A document's evidence
is the sum of ``-ln p`` over its significant passages, calibrated to a probability by logistic
regression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.arrays import list_sums, parent_indices, run_offsets
from labelmill.llm.documents import select_id_and_text, row_struct
from labelmill.llm.labelled import sample_labelled_documents
from labelmill.llm.segments import maximal_segments
from labelmill.llm.tasks import Columns, map_batches, map_texts
from labelmill.llm.words import Words
from labelmill.sources.scratch import materialize

# Prefixes of these lengths are terms alongside whole words, to cover inflected and unseen forms.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SPACED_WORD = re.compile(r"[^\x20\x09-\x0d]+")
_SCAN_SCHEMA = (
    "n_words bigint, passages array<struct<start int, stop int, log_odds double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    ``max_documents`` limits the number of labelled documents and ``max_terms`` the vocabulary size.
    A term must be at least ``min_lift`` times as frequent in toxic text as in clean text, and the
    difference must be statistically significant. The Dirichlet prior adds ``prior_count``
    pseudocounts to each term, split between the classes in proportion to their total word counts.
    """

    max_documents: int = 200_000
    max_terms: int = 50_000
    min_lift: float = 5.0
    prior_count: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted term weights and calibration parameters.

    ``log_odds`` has one entry per term, plus a final entry for out-of-vocabulary words. Terms
    ending in ``*`` are stems. ``chance_rate`` is the ``K`` of the extreme value distribution, and
    a passage is significant if its p-value is at most ``significance``.
    """

    terms: list[str]
    log_odds: np.ndarray
    chance_rate: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0
    significance: float = 0.05


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored and conflicting labels resolve to 1. Exact duplicates and most
    near-duplicates are counted once. If either class has no examples, the model has no terms and
    assigns every text the same score.
    """
    examples = _deduplicate_examples(
        sample_labelled_documents(docs, labels, "toxic", settings.max_documents)
    )
    model = _fit_term_weights(
        examples, _select_terms(examples, settings), settings.prior_count
    )
    points = (
        _with_score(examples, model)
        .groupBy(F.round(F.log1p("evidence"), 2), "label")
        .count()
    )
    intercept, slope = _fit_logistic(
        np.array(sorted(points.collect()), float).reshape(-1, 3)
    )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``score`` (0 to 1), ``evidence``, ``n_words`` and significant ``passages``.

    Each passage has zero-based character offsets ``start`` and ``stop`` (exclusive), ``log_odds``
    and ``p_value``. The score depends only on the text and requires no shuffle.

    Texts that are null, empty or contain no words get no passages and the minimum score. Long texts
    are not truncated. Duplicate rows and ids are preserved, and identical texts get the same score.
    Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input produces an
    empty result.
    """
    scored = _with_score(select_id_and_text(docs), model)
    return scored.select("doc_id", "score", "evidence", "n_words", "passages")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows that ``score_toxicity`` scores below the threshold, with all columns unchanged.

    Rows are scored within their input partition, so the corpus is scanned once with no join or
    shuffle. A score equal to the threshold counts as toxic.
    """
    scored = _with_score(select_id_and_text(docs, row_struct(docs)), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash.

    Otherwise the words of a heavily duplicated text would be learned as toxic.
    """
    examples = materialize(examples)
    min_hashes = map_batches(
        examples, _min_shingle_hashes, "doc_id long, label boolean, family long"
    )
    representatives = min_hashes.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return examples.join(
        F.broadcast(materialize(representatives.select("doc_id"))),
        "doc_id",
        "left_semi",
    )


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> list[str]:
    counts = materialize(
        map_batches(
            examples, _count_distinct_words, "term string, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    total_toxic, total_clean, n_tests = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count_if(F.col("toxic") > 1)
    ).first()
    if not (total_toxic and total_clean and n_tests):
        return []
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_share = total_toxic / (total_toxic + total_clean)

    def llr_component(count: Column, expected_share: float) -> Column:
        return F.coalesce(
            count * F.ln(count / ((toxic + clean) * expected_share)), F.lit(0.0)
        )

    # Fewer than one in n terms is expected to have a log-likelihood ratio above ln(n) by chance.
    log_likelihood_ratio = llr_component(toxic, toxic_share) + llr_component(
        clean, 1 - toxic_share
    )
    meets_min_lift = toxic / toxic_share >= settings.min_lift * clean / (
        1 - toxic_share
    )
    top_terms = (
        counts.filter(meets_min_lift & (log_likelihood_ratio > math.log(n_tests)))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .take(settings.max_terms)
    )
    return sorted(row.term for row in top_terms)


def _fit_term_weights(
    examples: DataFrame, terms: list[str], prior_count: float
) -> ToxicityModel:
    """Estimate smoothed log-odds for each term.

    A word counts only toward its longest matching term, so stem counts exclude longer matches.
    """
    if not terms:
        return ToxicityModel(terms, np.zeros(1))
    schema = "term_no int, toxic bigint, clean bigint"
    partial_counts = map_batches(
        examples, partial(_count_words, pa.array(terms)), schema
    )
    counts = np.zeros((len(terms) + 1, 2))
    for term_no, *term_counts in (
        partial_counts.groupBy("term_no").sum("toxic", "clean").collect()
    ):
        counts[term_no] = term_counts
    is_used = np.append(counts[:-1].any(axis=1), True)
    counts = counts[is_used] + prior_count * counts.sum(axis=0) / counts.sum()
    toxic_freq, clean_freq = (counts / counts.sum(axis=0)).T
    # Segments start at words with non-negative scores, so their share of toxic text bounds K.
    chance_rate = float(toxic_freq[toxic_freq >= clean_freq].sum())
    return ToxicityModel(
        list(compress(terms, is_used)), np.log(toxic_freq / clean_freq), chance_rate
    )


def _fit_logistic(points: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and slope to (input, label, count) rows using Newton's method.

    Pseudo-observations (a few clean ones with no evidence and a toxic one with strong evidence) and
    Platt's label smoothing keep the fit finite and increasing on small or perfectly separable data.
    """
    inputs, labels, counts = np.vstack([points, [0, 0, 8], [4, 1, 1]]).T
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones(len(inputs)), inputs])
    coefficients = np.zeros(2)
    for _ in range(200):
        predicted = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (
            counts * predicted * (1 - predicted)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - predicted)))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _with_score(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    scan = partial(_find_passages, pa.array(model.terms, pa.string()), model.log_odds)
    evidence_df = _with_evidence(map_texts(texts, scan, _SCAN_SCHEMA), model)
    logit = model.intercept + model.slope * F.log1p("evidence")
    return evidence_df.withColumn("score", 1 / (1 + F.exp(-logit)))


def _with_evidence(scanned: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``evidence`` and keep only significant passages.

    If no passage is significant, the evidence falls back to that of the top-scoring passage.
    """

    def neg_log_p(passage: Column) -> Column:
        log_expected = F.ln(model.chance_rate * F.col("n_words")) - passage["log_odds"]
        exact = -F.ln(-F.expm1(-F.exp(log_expected)))
        return F.when(log_expected < -30, -log_expected).otherwise(exact)

    def with_p_value(passage: Column) -> Column:
        return passage.withField("p_value", F.exp(-neg_log_p(passage)))

    significant = F.filter(
        "passages", lambda x: neg_log_p(x) >= -math.log(model.significance)
    )
    total_evidence = F.aggregate(
        significant, F.lit(0.0), lambda acc, x: acc + neg_log_p(x)
    )
    evidence = F.greatest(
        total_evidence, F.array_max(F.transform("passages", neg_log_p))
    )
    return scanned.withColumns(
        {"evidence": evidence, "passages": F.transform(significant, with_p_value)}
    )


def _candidate_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield stems by increasing length (null where a word is too short), then the whole words."""
    vocabulary = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
    yield vocabulary


def _longest_term_indices(words: Words, terms: pa.Array) -> np.ndarray:
    """Return the index of each word's longest matching term, or ``len(terms)`` if none matches."""
    indices = [
        pc.index_in(candidates, terms)
        for candidates in _candidate_terms(words.vocabulary)
    ]
    return pc.coalesce(*reversed(indices)).fill_null(len(terms)).to_numpy()[words.codes]


def _normalize_words(texts: pa.Array) -> Words:
    return Words.of(texts).lower().split_punctuation(keep=False)[0]


def _min_shingle_hashes(batch: pa.RecordBatch) -> Columns:
    shingles, offsets = Words.of(batch["text"]).shingles(4)
    min_hashes = np.minimum.reduceat(shingles, offsets[:-1]).view(np.int64)
    return {"doc_id": batch["doc_id"], "label": batch["label"], "family": min_hashes}


def _count_distinct_words(batch: pa.RecordBatch) -> Columns:
    """Count the words matching each term by label, counting each word once per document."""
    words = _normalize_words(batch["text"])
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)
    pairs = np.sort(
        words.codes.astype(np.int64) * len(batch) + parent_indices(words.offsets)
    )
    word_codes, doc_indices = np.divmod(pairs[run_offsets(pairs)[:-1]], len(batch))
    clean, toxic = _count_by_label(
        word_codes, is_toxic[doc_indices], len(words.vocabulary)
    ).T
    word_counts = pa.concat_tables(
        pa.table({"term": terms, "toxic": toxic, "clean": clean}).filter(
            toxic + clean > 0
        )
        for terms in _candidate_terms(words.vocabulary)
    )
    aggregations = [("toxic", "sum"), ("clean", "sum")]
    term_counts = (
        word_counts.drop_null()
        .group_by("term", use_threads=False)
        .aggregate(aggregations)
    )
    return {
        name.removesuffix("_sum"): term_counts[name].combine_chunks()
        for name in term_counts.column_names
    }


def _count_words(terms: pa.Array, batch: pa.RecordBatch) -> Columns:
    words = _normalize_words(batch["text"])
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)
    term_indices = _longest_term_indices(words, terms)
    counts = _count_by_label(
        term_indices, is_toxic[parent_indices(words.offsets)], len(terms) + 1
    )
    seen = np.flatnonzero(counts.any(axis=1))
    return {"term_no": seen, "toxic": counts[seen, 1], "clean": counts[seen, 0]}


def _count_by_label(indices: np.ndarray, is_toxic: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(2 * indices + is_toxic, minlength=2 * size).reshape(size, 2)


def _find_passages(terms: pa.Array, log_odds: np.ndarray, texts: pa.Array) -> Columns:
    raw_words = Words.of(texts)
    words, part_offsets = raw_words.lower().split_punctuation(keep=False)
    scores = log_odds[_longest_term_indices(words, terms)]
    raw_word_indices = parent_indices(part_offsets)
    passages = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(list_sums(scores > 0, words.offsets)):
        row_slice = slice(words.offsets[row], words.offsets[row + 1])
        matches = list(_SPACED_WORD.finditer(texts[row].as_py()))
        match_indices = raw_word_indices[row_slice] - raw_words.offsets[row]
        passages[row] = [
            (
                matches[match_indices[start]].start(),
                matches[match_indices[stop - 1]].end(),
                score,
            )
            for start, stop, score in maximal_segments(scores[row_slice])
        ]
    return {"n_words": np.diff(words.offsets), "passages": passages}
