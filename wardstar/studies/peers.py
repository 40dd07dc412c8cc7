"""Case-mix peer groups for benchmarking specialised facilities against similar ones."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    transform,
    try_element_at,
    zeroifnull,
)

from wardstar.functions.exact import ratio
from wardstar.model.totals import StagingTotals, Totals
from wardstar.operators.grouping import collect_bounded, with_group_sums
from wardstar.operators.neighbours import nearest_by_cosine
from wardstar.sources.scratch import cached, materialize

MAX_CATEGORIES = 10_000
MAX_INITIALIZATIONS = 20

_PROFILES_PER_PARTITION = 20_000
_MAX_ITERATIONS_PER_INIT = 10_000


def _compute_case_mix(totals: Totals, code_col: str, min_cases: int) -> DataFrame:
    """Return totals by facility and `code_col` for facilities with at least `min_cases` cases."""
    case_mix = totals.by("facility_name", code_col)
    case_mix = with_group_sums(
        case_mix, ["facility_name"], "facility", "cases", "cost_cents"
    )
    return case_mix.filter(col("facility_cases") >= min_cases)


def similar_facilities(
    totals: Totals, min_cases: int = 100, num_peers: int = 5
) -> DataFrame:
    """Find each facility's nearest peers by cosine similarity of cases per diagnosis group."""
    features = materialize(
        _compute_case_mix(totals, "apr_drg_code", min_cases).select(
            expr("facility_name AS item"),
            expr("apr_drg_code AS feature"),
            expr("cases AS count"),
            ratio("facility_cost_cents", "facility_cases").alias("mean"),
        )
    )
    mean_costs = features.select("item", "mean").distinct()
    return (
        nearest_by_cosine(features.drop("mean"), num_peers)
        .join(mean_costs, "item")
        .join(mean_costs.toDF("peer", "peer_mean"), "peer")
        .select(
            expr("item AS facility_name"),
            expr("peer AS peer_name"),
            expr("rank AS peer_rank"),
            "similarity",
            ratio("mean", "peer_mean").alias("cost_ratio"),
        )
    )


def _build_share_profiles(
    totals: StagingTotals, min_cases: int, max_categories: int
) -> DataFrame:
    """Build each facility's array of major diagnostic category shares, ordered by category."""
    # The prefix gives a null category its own non-null map key.
    shares = materialize(
        _compute_case_mix(totals, "apr_mdc_code", min_cases)
        .selectExpr("*", "concat_ws(':', 'mdc', apr_mdc_code) AS category")
        .groupBy("facility_name", expr("facility_cases AS total_cases"))
        .agg(
            expr(
                "map_from_entries(collect_list((category, cases / facility_cases))) AS shares"
            )
        )
    )
    category_df = shares.selectExpr("explode(map_keys(shares)) AS category").distinct()
    categories = collect_bounded(category_df, max_categories, "categories")[
        "category"
    ].to_pylist()
    profile = transform(
        lit(sorted(categories)).cast("array<string>"),
        lambda category: zeroifnull(try_element_at("shares", category)),
    )
    return shares.select("facility_name", "total_cases", profile.alias("profile"))


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, max_inits: int
) -> list[list[float]]:
    """Fit k-means centroids, retrying with new seeds until it converges with no empty clusters.

    If there are at most `num_clusters` distinct profiles, returns them as the centroids.
    """
    with cached(profiles.groupBy("profile").count()) as distinct_profiles:
        num_profiles = distinct_profiles.count()
        if num_profiles <= num_clusters:
            return sorted(row.profile for row in distinct_profiles.collect())
        # Initialization samples per partition, so partitioning and row order must be deterministic.
        points = (
            distinct_profiles.repartition(
                math.ceil(num_profiles / _PROFILES_PER_PARTITION) + 1, "profile"
            )
            .sortWithinPartitions("profile")
            .withColumn("features", array_to_vector("profile"))
        )
        for attempt in range(max_inits):
            model = KMeans(
                k=num_clusters,
                weightCol="count",
                seed=attempt,
                initSteps=3 + attempt,
                tol=1e-12,
                maxIter=_MAX_ITERATIONS_PER_INIT,
            ).fit(points)
            num_nonempty = sum(
                cluster_size > 0 for cluster_size in model.summary.clusterSizes
            )
            if (
                num_nonempty == num_clusters
                and model.summary.numIter < _MAX_ITERATIONS_PER_INIT
            ):
                return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise ArithmeticError(
        f"No seeding converged on {num_clusters} clusters that all have members."
    )


def facility_peer_clusters(
    totals: StagingTotals,
    min_cases: int = 100,
    num_clusters: int = 6,
    max_categories: int = MAX_CATEGORIES,
    max_inits: int = MAX_INITIALIZATIONS,
) -> DataFrame:
    """Cluster facilities by their major diagnostic category shares using k-means.

    `distance` is the Euclidean distance from a facility's profile to its cluster centroid.
    """
    profiles = _build_share_profiles(totals, min_cases, max_categories)
    centroids_json = json.dumps(_fit_centroids(profiles, num_clusters, max_inits))
    centroids = from_json(lit(centroids_json), "array<array<double>>")
    sq_dist = "aggregate(zip_with(centre, profile, (x, y) -> pow(x - y, 2)), 0D, (a, b) -> a + b)"
    return (
        profiles.withColumn("centres", centroids)
        .withColumn("distances", expr(f"transform(centres, centre -> sqrt({sq_dist}))"))
        .selectExpr(
            "facility_name",
            "total_cases",
            "INT(array_position(distances, array_min(distances)) - 1) AS cluster",
            "array_min(distances) AS distance",
        )
    )
