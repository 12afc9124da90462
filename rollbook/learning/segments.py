"""Agency segmentation using k-means clustering on each agency's applicant mix."""

import posixpath

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.plans.applications import classify, is_registered
from rollbook.plans.commission import has_agent
from rollbook.plans.reports import with_reported_agents
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sinks.publish import publishing

SHARE_FEATURES = (
    "enrolled_share",
    "postgraduate_share",
    "pathway_share",
    "pres_sessional_share",
)
POSTGRADUATE_LEVELS = ("PGT", "PGR")
_SEEDS = range(20)


def compute_agency_shares(
    applications: DataFrame, agents: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the application count and the four `SHARE_FEATURES` for each reported agency."""
    conditions = (
        is_registered(),
        F.col("level").isin(*POSTGRADUATE_LEVELS),
        F.col("pathway") == rules.pathway_label,
        F.col("pres_sessional_course") == rules.flag_yes,
    )
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(SHARE_FEATURES, conditions)
    )
    return (
        with_reported_agents(classify(applications, rules), agents, rules=rules)
        .filter(has_agent())
        .groupBy("agent_code")
        .agg(F.count("*").alias("applications"), *shares)
    )


def publish_segments(
    shares: DataFrame, output: str, num_segments: int = 5
) -> DataFrame:
    """Publish segment assignments (`agencies`) and centroids (`centres`) to `<output>/segments`."""
    location = posixpath.join(output, "segments")
    with storage.staged(shares) as shares, publishing(
        shares.sparkSession, location
    ) as staging_dir:
        assignments = assign_segments(shares, num_segments)
        agencies = storage.store(assignments, posixpath.join(staging_dir, "agencies"))
        centroids = agencies.groupBy("segment").agg(
            F.count("*").alias("agencies"),
            *(F.avg(share).alias(share) for share in SHARE_FEATURES),
        )
        centroids.write.parquet(posixpath.join(staging_dir, "centres"))
    return storage.read_materialized(agencies, posixpath.join(location, "agencies"))


def assign_segments(shares: DataFrame, num_segments: int) -> DataFrame:
    """Add a zero-based `segment`. No segment is empty if there are enough distinct points."""
    features = shares.withColumn("point", F.array(*SHARE_FEATURES))
    # Small agencies often have identical features, so cluster distinct points weighted by count.
    points = features.groupBy("point").count()
    sample_points = sorted(row.point for row in points.head(num_segments + 1))
    if len(sample_points) <= num_segments:
        points_array = F.array(*map(F.lit, sample_points)).cast("array<array<double>>")
        segment = (F.array_position(points_array, F.col("point")) - 1).cast("int")
        return features.withColumn("segment", segment).drop("point")

    kmeans = KMeans(
        k=num_segments,
        featuresCol="vector",
        weightCol="count",
        predictionCol="segment",
        maxIter=300,
        tol=1e-9,
    )
    vector_column = {"vector": array_to_vector("point")}
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(
            points.sortWithinPartitions("point").withColumns(vector_column)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(features.withColumns(vector_column)).drop(
                "point", "vector"
            )
    raise RuntimeError(f"no start of k-means filled all {num_segments} segments")
