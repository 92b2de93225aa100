"""Logistic regression on examples with a ``family_no`` and a binary (0 or 1) ``label``."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, log, rint

from cartwise.operators.joins import lookup_join
from cartwise.sources import folders
from cartwise.sources.scratch import materialize
from cartwise.sources.tables import save

# Pseudo-count that smooths each family's positive rate towards the global rate.
SMOOTHING = 20
RESOLUTION = 0.02


@dataclass(frozen=True)
class Classifier:
    """Logistic regression with ``weights`` for the input features and ``family_odds``.

    ``family_odds`` is a target encoding: log odds from ``tallies``, smoothed towards ``prior``.
    """

    tallies: DataFrame
    prior: float
    weights: dict[str, float]
    intercept: float

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        model_path: str,
        resolution: float = RESOLUTION,
    ) -> "Classifier":
        """Fit the model to all examples, with features rounded to ``resolution``, and save it."""
        family_counts = examples.groupBy("family_no").agg(
            F.sum("label").alias("hits"), count("*").alias("tries")
        )
        family_counts = save(family_counts, f"{model_path}/tallies")
        positives, total = family_counts.selectExpr(
            "nvl(sum(hits), 0)", "nvl(sum(tries), 0)"
        ).first()
        prior = (positives + 1) / (total + 2)

        weights, intercept = {"family_odds": 1.0}, 0.0
        if 0 < positives < total:
            # Exclude each example's own label from its family's odds to prevent target leakage.
            leave_one_out = {
                "hits": col("hits") - col("label"),
                "tries": col("tries") - 1,
            }
            joined_df = lookup_join(examples, family_counts, ["family_no"]).withColumns(
                leave_one_out
            )
            input_cols = [*feature_cols, "family_odds"]
            weights, intercept = _fit(
                _with_log_odds(joined_df, prior), input_cols, resolution
            )

        parameters = {"prior": prior, "weights": weights, "intercept": intercept}
        folders.write_text_file(
            examples.sparkSession, f"{model_path}/fit.json", json.dumps(parameters)
        )
        return cls(family_counts, **parameters)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "Classifier":
        parameters = json.loads(folders.read_text_file(spark, f"{model_path}/fit.json"))
        return cls(spark.read.parquet(f"{model_path}/tallies"), **parameters)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``probability`` that the label is 1."""
        joined_df = lookup_join(examples, self.tallies, ["family_no"], "left").fillna(
            0, ["hits", "tries"]
        )
        terms = (col(name) * weight for name, weight in self.weights.items())
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return _with_log_odds(joined_df, self.prior).withColumn(
            "probability", probability
        )


def _with_log_odds(df: DataFrame, prior: float) -> DataFrame:
    positives = col("hits") + SMOOTHING * prior
    total = col("tries") + SMOOTHING
    return df.withColumn("family_odds", log(positives / (total - positives)))


def _fit(
    examples: DataFrame, input_cols: list[str], resolution: float
) -> tuple[dict[str, float], float]:
    """Fit on one weighted row per label and rounded feature vector to keep iterations cheap."""
    grouped = examples.groupBy(
        "label",
        *((rint(col(c) / resolution) * resolution).alias(c) for c in input_cols),
    )
    train_df = materialize(grouped.count()).withColumn(
        "features", array_to_vector(array(*input_cols))
    )
    model = LogisticRegression(
        maxIter=20, tol=1e-4, regParam=1e-4, weightCol="count"
    ).fit(train_df)
    return dict(zip(input_cols, model.coefficients.toArray().tolist())), model.intercept
