"""Cluster properties into market segments by price level, unit size, age and height."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from leaselake.functions.rents import has_rent_and_area, price_per_sqft
from leaselake.workspace import checkpoint

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9
_MAX_ITERATIONS = 1000


def segment_properties(history: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Assign each property a `segment_no` using k-means on its four standardized mean features."""
    features = {
        "age": col("built"),
        "price_level": log(price_per_sqft()),
        "unit_size": log("unit_sqft"),
        "height": log("stories"),
    }
    valid_df = history.filter(
        isnotnull("built") & has_rent_and_area() & (col("stories") > 0)
    )
    means = (avg(value).alias(name) for name, value in features.items())
    properties = checkpoint(
        valid_df.groupBy("id").agg(count("*").alias("n_rows"), *means)
    )

    # MLlib fails if k exceeds the number of distinct points.
    k = properties.select(*features).distinct().limit(k).count()
    feature_stats = properties.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in features)
    ).first()
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, feature_stats)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not standardized:
        return properties.select("id", "n_rows", lit(0).alias("segment_no"))
    features_df = properties.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    kmeans = KMeans(
        k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.005, predictionCol="segment_no"
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"the segments didn't settle in {_MAX_ITERATIONS} passes")
    return model.transform(features_df).select("id", "n_rows", "segment_no")
