"""Clusters of diseases with similar weighted age profiles.

The profile of a disease is its weighted share of each age band (genders
pooled, NULL weights dropped), aggregated by Spark over all its records.
The profiles are clustered with Spark ML's k-means and every cluster is
named after the band that dominates its centre: child-heavy, young-adult,
middle-age or elderly-heavy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, norm_band, weighted_share
from sharestats.functions.joins import materialized

# Cluster label for each dominant band, in band order.
BAND_LABELS: dict[str, str] = {
    "0_18": "child-heavy",
    "19_35": "young-adult-heavy",
    "36_60": "middle-age-heavy",
    "61_plus": "elderly-heavy",
}


def weighted_profiles(norm: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Unrounded weighted band shares and total per disease; diseases without a profile dropped."""
    profiles = norm.filter(F.col("pop_affected").isNotNull()).groupBy("disease_name").agg(
        *[weighted_share("pop_affected", norm_band(b), digits=None).alias(f"pct_{b}")
          for b in bands],
        F.sum("pop_affected").alias("total_affected"))
    present = None
    for b in bands:
        cond = F.col(f"pct_{b}").isNotNull()
        present = cond if present is None else (present & cond)
    return profiles.filter(present)


def age_profile_clusters(norm: DataFrame, k: int = 4, seed: int = 7,
                         bands: Sequence[str] = BANDS) -> DataFrame:
    """Assign each disease to one of ``k`` k-means clusters of its weighted age profile."""
    # one row per disease; fitting reads it several times
    profiles = materialized(weighted_profiles(norm, bands))
    n = profiles.count()
    features = VectorAssembler(inputCols=[f"pct_{b}" for b in bands], outputCol="features")
    assembled = features.transform(profiles)
    if n == 0:
        return profiles.select("disease_name", *[f"pct_{b}" for b in bands], "total_affected",
                               F.lit(None).cast("int").alias("cluster_id"),
                               F.lit(None).cast("string").alias("cluster_label"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster_id").fit(assembled)
    centres = model.clusterCenters()
    spark = norm.sparkSession
    labels = spark.createDataFrame(
        [(i, BAND_LABELS.get(bands[int(c.argmax())], bands[int(c.argmax())]))
         for i, c in enumerate(centres)], "cluster_id int, cluster_label string")
    assigned = model.transform(assembled).drop("features")
    out = assigned.join(F.broadcast(labels), "cluster_id")
    return out.select("disease_name",
                      *[F.round(f"pct_{b}", 2).alias(f"pct_{b}_weighted") for b in bands],
                      "total_affected", F.col("cluster_id").cast("int"), "cluster_label")
