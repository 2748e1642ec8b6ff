"""Housing market segmentation by home value, price-to-income ratio and rent-to-income ratio."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.model.scoring import average_by_zip, score_zip_areas
from homereach.workspace import materialize

FEATURES = {
    "value_z": "median_home_value",
    "price_z": "price_to_income_ratio",
    "rent_z": "annual_rent_to_income_ratio",
}


def standardize(zips: DataFrame) -> DataFrame:
    """Log-transform the positive features and convert to z-scores; constant features become 0."""
    log_features = zips.select(
        "zip", *(F.log(source).alias(name) for name, source in FEATURES.items())
    )
    log_features = materialize(log_features).dropna()
    stats = log_features.agg(
        *(F.struct(F.avg(n), F.stddev_pop(n), F.min(n) < F.max(n)) for n in FEATURES)
    ).first()
    return log_features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
        }
    )


def segment(zips: DataFrame, num_segments: int = 6, seed: int = 1) -> DataFrame:
    """Cluster ZIPs with k-means on their standardized features."""
    scaled_df = standardize(zips)
    if scaled_df.isEmpty():
        return scaled_df.withColumn("segment", F.lit(0))
    features_df = scaled_df.withColumn("features", array_to_vector(F.array(*FEATURES)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.02, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def zip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the scored ZIPs into six market segments."""
    return segment(
        average_by_zip(score_zip_areas(spark, data_dir), list(FEATURES.values()))
    )
