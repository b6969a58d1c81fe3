"""Logistic regression on a small set of categorical features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.workspace import Workspace

_NUM_HASHED_FEATURES = 2**14


@dataclass(frozen=True)
class TraitRegression:
    """Logistic regression with a coefficient for each categorical feature value.

    ``traits`` maps feature names to string expressions. ``fitted`` is None if the training set
    was empty.
    """

    traits: Mapping[str, Column]
    fitted: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label_column: str,
        weight: Column,
    ) -> "TraitRegression":
        """Fit the model on all rows to predict a boolean label.

        Rows with the same features and label are aggregated into one weighted row, so the cost per
        iteration does not grow with the row count.
        """
        label = col(label_column).cast("double").alias("label")
        grouped = df.withColumns(features).groupBy(*features, label)
        with Workspace(df.sparkSession) as workspace:
            weighted_df = workspace.keep(grouped.agg(F.sum(weight).alias("weight")))
            if weighted_df.isEmpty():
                return cls(features, None)
            regression = LogisticRegression(
                weightCol="weight",
                family="binomial",
                regParam=0.01,
                tol=1e-4,
                maxIter=50,
            )
            return cls(
                features, regression.fit(_hash_features(weighted_df, list(features)))
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class probability as ``score``, or 0.5 if no model was fitted."""
        if self.fitted is None:
            return df.withColumn("score", lit(0.5))
        scored_df = self.fitted.transform(
            _hash_features(df.withColumns(self.traits), list(self.traits))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def _hash_features(df: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Apply feature hashing, which needs no vocabulary; unseen values have no learned weight."""
    hasher = FeatureHasher(
        inputCols=feature_columns,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)
