"""Cluster postings into regional markets by their coordinates."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from boardflow.functions.numbers import cast_if_matches
from boardflow.session import materialize_and_count
from boardflow.sources.dataset import read_table

NUM_KMEANS_RUNS = 5

_COORDINATE_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def extract_valid_coordinates(postings: DataFrame) -> DataFrame:
    """Return (job_id, lat, lon) for postings with valid coordinates. Feeds send (0, 0) for an unknown location."""
    coords = (
        cast_if_matches(name, _COORDINATE_PATTERN, "double").alias(name)
        for name in ("lat", "lon")
    )
    return postings.select("job_id", *coords).filter(
        "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)"
    )


def cluster_market_regions(postings: DataFrame, num_regions: int) -> DataFrame:
    """Run k-means on the distinct valid coordinates and return each geolocated posting's region and centroid."""
    geolocated = extract_valid_coordinates(postings)
    features = array_to_vector(array("lat", "lon"))
    points, point_count = materialize_and_count(
        geolocated.groupBy("lat", "lon").count()
    )
    if not point_count:
        return geolocated.selectExpr(
            "job_id", "1 AS region_no", "lat AS centre_lat", "lon AS centre_lon"
        )

    model = _fit_best_kmeans(points.withColumn("features", features), num_regions)
    centroid = lit([centre.tolist() for centre in model.clusterCenters()])[
        col("prediction")
    ]
    return model.transform(geolocated.withColumn("features", features)).select(
        "job_id",
        (col("prediction") + 1).alias("region_no"),
        centroid[0].alias("centre_lat"),
        centroid[1].alias("centre_lon"),
    )


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with several seeds in parallel and return the model with the lowest training cost.

    A single run often splits one market and merges two others.
    """

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # With k initialization steps, every point gets a centroid even when there are only a few points.
        return KMeans(
            k=k, weightCol="count", initSteps=k, maxIter=200, tol=1e-3, seed=seed
        ).fit(points)

    with ThreadPoolExecutor(NUM_KMEANS_RUNS) as pool:
        return min(
            pool.map(fit, range(NUM_KMEANS_RUNS)),
            key=lambda model: model.summary.trainingCost,
        )


def job_market_regions(
    spark: SparkSession, data_dir: str, regions: int = 8
) -> DataFrame:
    """Cluster the postings into regional markets, ignoring their city names."""
    return cluster_market_regions(
        read_table(spark, data_dir, "search_by_jobid"), regions
    )
