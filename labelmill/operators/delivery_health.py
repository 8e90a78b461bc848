"""Compute data quality metrics per delivery and score their deviation from feed baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.columns import LABEL_COLUMNS
from labelmill.functions import text
from labelmill.functions.keys import not_blank, not_missing
from labelmill.operators.evaluation import with_pushdown_barrier
from labelmill.operators.joins import skew_join

# Fractions of a delivery's rows. Only an increase is anomalous.
DEFECT_RATES = (
    "missing_keys",
    "malformed_keys",
    "unfamiliar_labels",
    "malformed_confidences",
    "repeated_rows",
)
# Metrics that can be anomalous in either direction.
LEVEL_METRICS = ("size", "mean_confidence")
METRICS = (*DEFECT_RATES, *LEVEL_METRICS)

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_delivery_metrics(
    labels_df: DataFrame, deliveries_df: DataFrame, known_labels_df: DataFrame
) -> DataFrame:
    """Add ``row_count`` and ``METRICS`` to each delivery. An empty one's only metric is ``size``.

    ``size`` is log-scaled, so halving and doubling deviate equally from the baseline. Duplicates
    are estimated with an approximate distinct count to avoid shuffling rows.
    """
    key = F.col("image_id")
    features = F.struct(
        (not_blank(key) & not_missing(key)).alias("has_key"),
        text.matches(key, text.IMAGE_ID_FORMAT).alias("sound_key"),
        text.number_if_matches(F.col("confidence"), text.CONFIDENCE_FORMAT).alias(
            "confidence"
        ),
        F.xxhash64(*LABEL_COLUMNS).alias("hash"),
    )
    has_key = F.col("traits.has_key")
    confidence = F.col("traits.confidence")
    row_count = F.count("*")
    distinct_count = F.approx_count_distinct(F.when(has_key, F.col("traits.hash")))
    defect_counts = {
        "missing_keys": F.count_if(~has_key),
        "malformed_keys": F.count_if(has_key & ~F.col("traits.sound_key")),
        "unfamiliar_labels": F.count_if(F.isnull("familiar")),
        "malformed_confidences": F.count_if(confidence.isNull()),
        "repeated_rows": F.greatest(F.count_if(has_key) - distinct_count, F.lit(0)),
    }
    lookup_df = known_labels_df.select("label_name", F.lit(True).alias("familiar"))
    metrics_df = (
        with_pushdown_barrier(
            skew_join(labels_df, lookup_df, "label_name", "left"), "traits", features
        )
        .groupBy("delivery_id")
        .agg(
            row_count.alias("row_count"),
            *[(defect_counts[name] / row_count).alias(name) for name in DEFECT_RATES],
            F.round(F.avg(confidence), 6).alias("mean_confidence"),
        )
    )
    return (
        deliveries_df.join(metrics_df, "delivery_id", "left")
        .fillna(0, ["row_count"])
        .withColumn("size", F.log1p("row_count"))
    )


def compute_feed_baselines(metrics_df: DataFrame) -> DataFrame:
    """Compute each metric's quartiles per feed. Unlike means, they are robust to outliers."""
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in METRICS
    ]
    return metrics_df.groupBy("feed").agg(F.struct(*quartiles).alias("norms"))


def with_deviations(metrics_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Add ``deviations``, a struct of each metric's robust z-score relative to its feed's median.

    The standard deviation combines the feed's own variance with the sampling variance for a
    delivery of this size, so one bad row in five is not an outlier. With no baseline, scores are 0.
    """

    def z_score(name: str) -> Column:
        q1, median, q3 = (F.col("norms")[name][index] for index in range(3))
        if name == "size":
            sampling_variance = F.exp(-median) + 0.01
        else:
            row_count = F.greatest("row_count", F.lit(1))
            sampling_variance = (
                median * (1 - median) + 1 / row_count
            ) / row_count + 0.0001
        stddev = F.sqrt(((q3 - q1) / _NORMAL_IQR) ** 2 + sampling_variance)
        return F.zeroifnull((F.col(name) - median) / stddev).alias(name)

    return (
        skew_join(metrics_df, baselines_df, "feed", "left")
        .withColumn("deviations", F.struct(*map(z_score, METRICS)))
        .drop("norms")
    )


def worst_deviation() -> Column:
    """Return a struct of the highest anomaly ``score`` and its metric name as ``measure``."""
    deviations = F.col("deviations")
    scores = {name: deviations[name] for name in DEFECT_RATES}
    scores |= {name: F.abs(deviations[name]) for name in LEVEL_METRICS}
    return F.greatest(
        *[
            F.struct(s.alias("score"), F.lit(name).alias("measure"))
            for name, s in scores.items()
        ]
    )
