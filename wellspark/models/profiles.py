"""Cluster wells by production profile to cross-check the predefined well types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.numeric import log_volume
from wellspark.models import UNLIMITED_ITERATIONS
from wellspark.operators.cleaning import filter_identified_wells
from wellspark.workspace import materialize

PROFILE_FEATURES = {
    "log_oil": "oil_prod",
    "log_gas": "gas_prod",
    "log_water": "water_prod",
}

# Training converges when no centroid moves further than this, equivalent to a 1% change in volume.
CONVERGENCE_TOLERANCE = 0.01


def well_profile_clusters(
    summary_df: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster wells with k-means on their log-transformed mean annual oil, gas and water volumes."""
    profiles_df = (
        filter_identified_wells(summary_df)
        .groupBy("api_num")
        .agg(
            *(
                log_volume(F.avg(volume_col)).alias(name)
                for name, volume_col in PROFILE_FEATURES.items()
            )
        )
    )
    profiles_df = materialize(profiles_df, "well-profiles")
    # k-means requires at least two distinct points.
    if not any(
        profiles_df.agg(
            *(F.min(name) < F.max(name) for name in PROFILE_FEATURES)
        ).first()
    ):
        return profiles_df.withColumn("cluster_id", F.lit(0))
    assembled_df = VectorAssembler(
        inputCols=list(PROFILE_FEATURES), outputCol="features"
    ).transform(profiles_df)
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=UNLIMITED_ITERATIONS,
        predictionCol="cluster_id",
    )
    return kmeans.fit(assembled_df).transform(assembled_df).drop("features")
