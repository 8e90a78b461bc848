"""Predict delivery rejections from past operator reviews."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators import delivery_health as health
from labelmill.operators.deliveries import LEARNING_CUTOFF, received_before
from labelmill.sources import files
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.tables import load_table

# Require several deliveries per leaf to avoid overfitting to occasional incorrect reviews.
_RANDOM_FOREST_PARAMS = {"numTrees": 40, "maxDepth": 5, "minInstancesPerNode": 3}
_EXAMPLES_PER_TASK = 100_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class RejectionModel:
    """A random forest trained on deviations from each feed's baseline of accepted deliveries.

    It takes the output of ``compute_delivery_metrics`` and regresses on ``rejected`` as 0 or 1, so
    a prediction is the rejection rate among similar deliveries. If the training data has only one
    class, no forest is trained and every delivery is scored as ``base_risk``.
    """

    norms: DataFrame
    forest: RandomForestRegressionModel | None
    base_risk: float

    @classmethod
    def train(cls, metrics: DataFrame, seed: int = 0) -> RejectionModel:
        """Train a model on the deliveries that have been reviewed."""
        reviewed_df = metrics.filter(F.isnotnull("rejected"))
        baselines = materialize(
            health.compute_feed_baselines(reviewed_df.filter(~F.col("rejected")))
        )
        total_count, rejected_count = reviewed_df.agg(
            F.count("*"), F.count_if("rejected")
        ).first()
        forest = None
        if 0 < rejected_count < total_count:
            training_df = _with_features(reviewed_df, baselines).withColumn(
                "label", F.expr("double(rejected)")
            )
            # Bootstrap sampling depends on row order, so fix the order for reproducible training.
            num_partitions = max(
                _MIN_TASKS, math.ceil(total_count / _EXAMPLES_PER_TASK)
            )
            sorted_df = training_df.repartition(
                num_partitions, "delivery_id"
            ).sortWithinPartitions("delivery_id")
            forest = RandomForestRegressor(**_RANDOM_FOREST_PARAMS, seed=seed).fit(
                sorted_df
            )
        return cls(baselines, forest, (rejected_count + 1) / (total_count + 2))

    def score(self, metrics: DataFrame) -> DataFrame:
        """Return each delivery's ``row_count`` and rejection ``risk``, from 0 to 1."""
        risk = F.lit(self.base_risk)
        if self.forest:
            metrics = self.forest.transform(_with_features(metrics, self.norms))
            risk = F.col("prediction")
        return metrics.select("delivery_id", "row_count", risk.alias("risk"))

    def save(self, path: str) -> None:
        """Save the complete model via a staging directory, replacing any existing model."""
        spark = self.norms.sparkSession
        with files.staged(spark, path, replace=True) as staging:
            self.norms.write.parquet(f"{staging}/norms")
            files.write_json(
                spark, f"{staging}/model.json", {"base_risk": self.base_risk}
            )
            if self.forest:
                self.forest.save(f"{staging}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RejectionModel:
        """Load a saved model to score new deliveries without retraining."""
        has_forest = files.exists(spark, f"{path}/forest")
        return cls(
            spark.read.parquet(f"{path}/norms"),
            RandomForestRegressionModel.load(f"{path}/forest") if has_forest else None,
            files.read_json(spark, f"{path}/model.json")["base_risk"],
        )


def _with_features(metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    # The raw defect rates let the model generalize to feeds that have no baseline yet.
    features = F.array(
        health.worst_deviation()["score"],
        *[F.col("deviations")[name] for name in health.METRICS],
        *map(F.zeroifnull, health.DEFECT_RATES),
    )
    return health.with_deviations(metrics, baselines).withColumn(
        "features", array_to_vector(features)
    )


def predict_rejected_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = LEARNING_CUTOFF,
) -> DataFrame:
    """Train on deliveries received before ``cutoff`` and score later ones for rejection risk.

    The model is saved as ``rejection_model``. Review outcomes of later deliveries are not used.
    """
    tables = (
        load_table(spark, data_dir, n)
        for n in ("label_rows", "deliveries", "label_codes")
    )
    metrics = materialize(health.compute_delivery_metrics(*tables))
    model = RejectionModel.train(metrics.filter(received_before(cutoff)))
    model.save(f"{output_folder(spark, output_dir)}/rejection_model")
    return model.score(metrics.filter(~received_before(cutoff)).drop("rejected"))
