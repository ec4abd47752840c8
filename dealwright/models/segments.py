"""Customer segmentation using k-means on deal count, wins, revenue and activity count."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import closed_win_rate, outcome_counts, won_amount
from dealwright.metrics.patterns import with_metrics
from dealwright.session import map_concurrently
from dealwright.sources.files import materialize

MEASURES = ("total_deals", "won_deals", "won_amount", "total_activities")

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 4
_MAX_ITERATIONS = 40


def cluster_companies(
    companies: DataFrame, deals: DataFrame, activities: DataFrame, max_clusters: int = 5
) -> DataFrame:
    """Return the measures and ``segment`` of each company that has deals; segment 0 has the smallest customers.

    Measures are log-transformed and standardised so that neither revenue nor a single very large customer
    dominates the distances.
    """
    totals = materialize(
        with_metrics(deals, activities)
        .groupBy("company_id")
        .agg(
            F.expr("count(*) AS total_deals"),
            *outcome_counts(),
            F.coalesce(won_amount(), F.lit(0)).alias("won_amount"),
            F.expr("sum(total_activities) AS total_activities"),
        )
        .join(companies.selectExpr("id AS company_id"), "company_id")
    )
    points = totals.withColumn("features", _standardise_features(totals))
    # Small customers often have identical feature vectors, so deduplicate the vectors and weight them by count.
    weighted_points = materialize(
        points.groupBy("features").agg(F.expr("double(count(*)) AS weight"))
    )
    n_clusters = weighted_points.limit(max_clusters).count()
    if n_clusters < 2:
        return totals.withColumn("segment", F.lit(0))

    model = _fit_best_model(weighted_points, n_clusters)
    sorted_cluster_ids = sorted(
        range(n_clusters),
        key=[centre.sum() for centre in model.clusterCenters()].__getitem__,
    )
    segment = (
        F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")).cast("int") - 1
    )
    return model.transform(points).select(*totals.columns, segment.alias("segment"))


def describe_segments(company_segments: DataFrame) -> DataFrame:
    """Return each segment's company count, totals and win rate."""
    sums = [F.sum(name).alias(name) for name in (*MEASURES, "lost_deals")]
    totals = company_segments.groupBy("segment").agg(
        F.expr("count(*) AS companies"), *sums
    )
    return totals.withColumn("win_rate", closed_win_rate())


def _standardise_features(totals: DataFrame) -> Column:
    """Build a vector of log-transformed measures, each scaled to mean 0 and variance 1, or set to 0 if constant."""
    log_features = [F.expr(f"log1p(greatest({name}, 0))") for name in MEASURES]
    stats = totals.select(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ]
    )
    scaled = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats.first())
    ]
    return array_to_vector(F.array(*scaled))


def _fit_best_model(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means to the distinct points with several seeds; return the lowest-cost model with no empty cluster."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            weightCol="weight",
            maxIter=_MAX_ITERATIONS,
            tol=1e-3,
            seed=seed,
        ).fit(points)

    models = map_concurrently(
        points.sparkSession, fit, range(_NUM_INITIALISATIONS)
    ).values()
    valid_models = [model for model in models if all(model.summary.clusterSizes)]
    if valid_models:
        return min(valid_models, key=lambda model: model.summary.trainingCost)
    # With very few points, every run can leave a cluster empty. Using data points as the centres prevents this.
    return KMeans(
        k=n_clusters, weightCol="weight", initMode="random", maxIter=0, seed=0
    ).fit(points)
