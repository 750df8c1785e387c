"""Training and scoring of small MLlib models.

Rows with identical features are first aggregated into weighted samples, so the cost of each
optimizer iteration scales with the number of feature combinations rather than the row count.
"""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from fleetmart.session import cut_lineage, map_concurrently

NUM_HASH_FEATURES = 1 << 15
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def predict_probability(
    train_df: DataFrame,
    score_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    shrinkage: float,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the probability ``chance`` to ``score_df``.

    ``label_col`` is boolean. ``shrinkage`` is the L2 regularization strength. It is fixed, so it
    limits overfitting on rare categories and matters less as the training set grows. If the
    training set does not contain both classes, the smoothed base rate is predicted.
    """
    label = col(label_col).cast("double").alias("label")
    weighted_df = cut_lineage(train_df.groupBy(*features, label).count())
    num_rows, num_positives = weighted_df.agg(
        F.sum("count"), F.sum(col("count") * col("label"))
    ).first()
    if not num_positives or num_positives == num_rows:
        return score_df.withColumn(
            "chance", lit(((num_positives or 0) + 1) / ((num_rows or 0) + 2))
        )
    encoder = _build_feature_encoder(weighted_df, features)
    model = LogisticRegression(**_ridge_params(shrinkage, num_rows)).fit(
        encoder.transform(weighted_df)
    )
    probability = vector_to_array(col("probability"))[1].alias("chance")
    return model.transform(encoder.transform(score_df)).select(
        *score_df.columns, probability
    )


def predict_value(
    train_df: DataFrame,
    score_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    shrinkage: float,
) -> DataFrame:
    """Fit a ridge regression on ``train_df`` and add the prediction ``estimate`` to ``score_df``.

    If the labels have no variance, that constant is predicted, or 0 if the training set is empty.
    """
    grouped = train_df.dropna(subset=[label_col]).groupBy(*features)
    weighted_df = cut_lineage(
        grouped.agg(avg(label_col).alias("label"), count("*").alias("count"))
    )
    num_rows, min_label, max_label = weighted_df.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return score_df.withColumn("estimate", lit(min_label or 0.0))
    encoder = _build_feature_encoder(weighted_df, features)
    regression = LinearRegression(
        predictionCol="estimate", **_ridge_params(shrinkage, num_rows)
    )
    model = regression.fit(encoder.transform(weighted_df))
    return model.transform(encoder.transform(score_df)).select(
        *score_df.columns, "estimate"
    )


def assign_clusters(
    df: DataFrame, features: Sequence[str], groups: int, starts: int = 4
) -> DataFrame:
    """Run k-means on the standardized ``features`` and add each row's ``cluster_id``.

    K-means can converge to a poor local optimum, so the best of several seeded runs is used.
    """
    df = cut_lineage(df)
    if df.isEmpty():
        return df.withColumn("cluster_id", lit(0))
    encoded_df = _build_feature_encoder(df, features).transform(df)
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
    scaled_df = scaler.fit(encoded_df).transform(encoded_df)

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=groups, seed=seed, featuresCol="scaled", predictionCol="cluster_id"
        )
        return k_means.fit(scaled_df)

    models = map_concurrently(df.sparkSession, fit, range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*df.columns, "cluster_id")


def _build_feature_encoder(df: DataFrame, features: Sequence[str]) -> Transformer:
    """Return a transformer that encodes the feature columns as the vector column ``features``.

    String columns use feature hashing, so no vocabulary is collected, the model size is
    bounded, and null or unseen values have no effect.
    """
    column_params = {"inputCols": list(features), "outputCol": "features"}
    if any(data_type == "string" for _, data_type in df.select(*features).dtypes):
        return FeatureHasher(numFeatures=NUM_HASH_FEATURES, **column_params)
    return VectorAssembler(**column_params)


def _ridge_params(shrinkage: float, num_rows: int) -> dict:
    return {
        "weightCol": "count",
        "regParam": shrinkage / num_rows,
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
        "tol": TOLERANCE,
    }
