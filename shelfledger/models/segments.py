"""Customer segmentation by review count, average rating and average thank count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from shelfledger.functions.numbers import is_valid_rating
from shelfledger.schemas import REVIEWS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import (
    materialize,
    resolve_output_folder,
    temporary_steps,
)

_FEATURE_COLUMNS = ("reviews", "avg_rating", "avg_thanks")


def segment_reviewers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers with k-means on standardised features. Segments are numbered from least to most active.

    Each segment's size, centroid and feature means are written to ``segments``.
    """
    profiles = (
        Dataset(spark, data_dir)
        .table(REVIEWS)
        .filter(isnotnull("customer_id") & is_valid_rating())
        .groupBy("customer_id")
        .agg(count("*"), avg("rating"), avg(greatest("thank_count", lit(0))))
        .toDF("customer_id", *_FEATURE_COLUMNS)
    )
    folder = resolve_output_folder(spark, output_dir, "segments")
    with temporary_steps(spark):
        profiles = materialize(profiles)
        features = _standardise_features(
            profiles, ln("reviews"), F.col("avg_rating"), log1p("avg_thanks")
        )
        members = (folder / "members").write_table(
            _with_segment(profiles.withColumn("point", features), segments, seed)
        )
    centroid = array(
        *(avg(F.col("point")[index]) for index in range(len(_FEATURE_COLUMNS)))
    )
    means = (avg(name).alias(name) for name in _FEATURE_COLUMNS)
    summary = members.groupBy("segment").agg(
        count("*").alias("customers"), centroid.alias("centre"), *means
    )
    (folder / "segments").write_table(summary)
    return members.drop("point")


def _standardise_features(df: DataFrame, *features: Column) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    return array(
        *(
            (col - mean) / stddev if varies else lit(0.0)
            for col, (mean, stddev, varies) in zip(features, stats)
        )
    )


def _with_segment(df: DataFrame, segments: int, seed: int) -> DataFrame:
    if df.isEmpty():
        return df.withColumn("segment", lit(0))
    vectors = df.withColumn("features", array_to_vector(F.col("point")))
    # The block solver fails if there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=seed, tol=0.01, solver="row").fit(vectors)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectors).select(
        *df.columns, get(segment_ids, "prediction").alias("segment")
    )
