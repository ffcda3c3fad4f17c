"""Driver clustering by mean grid position, mean finishing position and share of classified finishes."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit, stddev_pop

from lapledger.models.training import feature_vector
from lapledger.runtime import write_with_metrics
from lapledger.sources import files
from lapledger.sources.tables import Tables

_FEATURE_COLUMNS = ("mean_grid", "mean_order", "classified_share")
_MIN_RESULTS = 5

# Features with a standard deviation up to this value are treated as constant, allowing for floating-point error.
_SPREAD_EPSILON = 1e-12


def cluster_driver_profiles(
    tables: Tables, model_dir: str, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return the profile and k-means ``cluster`` of every driver with at least five grid starts.

    Features are standardised first so that none dominates. Writes ``profiles`` and ``clusters.json`` (the scaling
    statistics and the centroids in standardised units) to ``model_dir``, which must be a new directory.
    """
    grid_starts = tables.results.filter(
        "driverid IS NOT NULL AND positionorder IS NOT NULL AND grid > 0"
    )
    career_stats = grid_starts.groupBy("driverid").agg(
        expr("count(*) AS results"),
        expr("avg(grid) AS mean_grid"),
        expr("avg(positionorder) AS mean_order"),
        expr("count(position) / count(*) AS classified_share"),
    )
    profiles, metrics = write_with_metrics(
        career_stats.filter(f"results >= {_MIN_RESULTS}").drop("results"),
        f"{model_dir}/profiles",
        **{f"{name}_mean": avg(name) for name in _FEATURE_COLUMNS},
        **{f"{name}_deviation": stddev_pop(name) for name in _FEATURE_COLUMNS},
    )
    varying_features = [
        name
        for name in _FEATURE_COLUMNS
        if (metrics[f"{name}_deviation"] or 0) > _SPREAD_EPSILON
    ]
    scaled_features = {
        name: f"({name} - {metrics[name + '_mean']}D) / {metrics[name + '_deviation']}D"
        for name in varying_features
    }

    centroids = [{}]
    clustered = profiles.withColumn("cluster", lit(0))
    if varying_features:
        features_df = profiles.withColumn("features", feature_vector(scaled_features))
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=1e-3, predictionCol="cluster"
        ).fit(features_df)
        centroids = [
            dict(zip(varying_features, centroid.tolist(), strict=True))
            for centroid in model.clusterCenters()
        ]
        clustered = model.transform(features_df).drop("features")
    model_json = json.dumps({"scaling": metrics, "centres": centroids})
    files.create_text(profiles.sparkSession, f"{model_dir}/clusters.json", model_json)
    return clustered
