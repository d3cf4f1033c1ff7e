"""Clustering of machines by the distribution of their faults across subsystems."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultlog.operators.files import FILE_KEY
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import with_window_columns, group_sum, position
from faultlog.runtime.scratch import materialize, create_scratch_folder
from faultlog.sources.store import empty_frame

# MLlib fails unless initialization finds k distinct profiles; this is enough steps for any fleet.
_KMEANS_INIT_STEPS = 6


def machine_fault_clusters(
    errors: DataFrame, k: int = 6, min_errors: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster machines with k-means on the share of their errors in each log file.

    ``distance`` is the exact Euclidean distance from a machine's profile to its cluster centroid.
    """
    counts = errors.select("seq", *FILE_KEY).distinct().groupBy(*FILE_KEY).count()
    shares = materialize(
        with_window_columns(
            counts, ["machine_id"], ["file_name"], n_errors=group_sum("count")
        )
        .filter(F.col("n_errors") >= min_errors)
        .selectExpr("machine_id", "n_errors", "file_name", "count / n_errors AS share")
    )
    if shares.isEmpty():
        schema = "machine_id bigint, n_errors bigint, cluster int, distance double"
        return empty_frame(errors.sparkSession, schema)

    clusters = _assign_clusters(_build_profile_vectors(shares), k, seed).select(
        "machine_id", "cluster"
    )
    return _compute_centroid_distances(materialize(shares.join(clusters, "machine_id")))


def _build_profile_vectors(shares: DataFrame) -> DataFrame:
    """Build a sparse feature vector for each machine, with one dimension per file name."""
    file_names = shares.select("file_name").distinct()
    feature_index = with_window_columns(file_names, [], ["file_name"], place=position())
    entries = F.expr("sort_array(collect_list(struct(int(place - 1) AS index, share)))")
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(feature_index.count()).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    # Spark SQL has no sparse vector constructor, so round-trip a matching struct through Parquet.
    spark = shares.sparkSession
    path = f"{create_scratch_folder(spark, 'profiles')}/rows"
    indexed_shares = join_lookup(shares, feature_index, ["file_name"])
    indexed_shares.groupBy("machine_id").agg(vector.alias("features")).write.parquet(
        path
    )
    schema = StructType().add("machine_id", "long").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)


def _assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    distinct_profiles = materialize(profiles.groupBy("features").count())
    k = min(k, distinct_profiles.count())
    if k == 1:
        return profiles.withColumn("cluster", F.lit(0))
    k_means = KMeans(
        k=k,
        initSteps=_KMEANS_INIT_STEPS,
        maxIter=50,
        tol=2e-3,
        seed=seed,
        weightCol="count",
        predictionCol="cluster",
    )
    return k_means.fit(distinct_profiles).transform(profiles)


def _compute_centroid_distances(members: DataFrame) -> DataFrame:
    """Compute each machine's Euclidean distance to its cluster centroid.

    Expands |profile - mean|^2 so that no rows are needed for files in which a machine has no
    errors. The explicitly broadcast tables have only one row per cluster.
    """
    # Each profile sums to 1, so a cluster's shares sum to its number of machines.
    sizes = members.groupBy("cluster").agg(F.expr("sum(share) AS size"))
    centroids = (
        members.groupBy("cluster", "file_name")
        .agg(F.expr("sum(share) AS total"))
        .join(F.broadcast(sizes), "cluster")
        .selectExpr("cluster", "file_name", "total / size AS mean")
    )
    squared_norms = centroids.groupBy("cluster").agg(F.expr("sum(mean * mean) AS norm"))
    return (
        join_lookup(members, centroids, ["cluster", "file_name"])
        .groupBy("machine_id", "n_errors", "cluster")
        .agg(F.expr("sum(share * (share - 2 * mean)) AS rest"))
        .join(F.broadcast(squared_norms), "cluster")
        .selectExpr(
            "machine_id",
            "n_errors",
            "cluster",
            "sqrt(greatest(norm + rest, 0)) AS distance",
        )
    )
