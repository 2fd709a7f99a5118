"""Per-36-minute production profiles, with playing style clustering and outlier detection."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from hoopmart.errors import ConvergenceError
from hoopmart.functions.scalars import any_null, double_literal, is_finite
from hoopmart.model import Table
from hoopmart.operators.frames import aggregate
from hoopmart.runtime import materialize
from hoopmart.sources.tables import literal_table

PROFILE_STATS = ("pts", "reb", "ast", "stl", "blk", "fg3a")
MIN_MINUTES = 500

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom, rounded.
OUTLIER_THRESHOLD = 22.5

FINE_CLUSTERS_PER_STYLE = 20
SEEDING_ATTEMPTS = 30
SEEDING_ITERATIONS = 15
MAX_PASSES = 200
CONVERGENCE_TOLERANCE = 0.005

STYLES = Table(
    "styles",
    {"stat": "string", "mean": "double", "scale": "double", "centres": "array<double>"},
)


@dataclass(frozen=True)
class Styles:
    """K-means model with one centroid per playing style. Stats are standardized as ``(value - mean) * scale``."""

    means: np.ndarray
    scales: np.ndarray
    centres: np.ndarray

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Return each profile's nearest cluster as ``archetype``, with the ``distance`` to its centroid."""
        return _assign_clusters(
            _standardize(profiles, self.means, self.scales), self.centres, self.centres
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            PROFILE_STATS,
            self.means.tolist(),
            self.scales.tolist(),
            self.centres.T.tolist(),
            strict=True,
        )
        return literal_table(spark, STYLES, rows)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Styles":
        rows = sorted(df.collect(), key=lambda row: PROFILE_STATS.index(row.stat))
        _, means, scales, centres = map(np.array, zip(*rows, strict=True))
        return cls(means, scales, centres.T)


def build_production_profiles(facts: DataFrame) -> DataFrame:
    """Return total ``minutes`` and per-36 stats for players with at least ``MIN_MINUTES`` in complete career rows."""
    complete = facts.filter(
        f"NOT {any_null(['player_id', *PROFILE_STATS])} AND min > 0 AND {is_finite('min')}"
    )
    rates = [f"sum({stat}) * 36D / sum(min) AS {stat}" for stat in PROFILE_STATS]
    return aggregate(complete, ["player_id"], "sum(min) AS minutes", *rates).filter(
        f"minutes >= {MIN_MINUTES}"
    )


def fit_style_clusters(profiles: DataFrame, count: int = 5) -> tuple[Styles, DataFrame]:
    """Fit k-means to the profiles. Return the model and each player's ``archetype`` and ``distance`` to its centroid.

    A single initialization often merges two styles, so MLlib first reduces the profiles to many
    micro-clusters and several initializations are tried on those. The best is refined on all profiles
    until almost none are reassigned. Raises ``ConvergenceError`` if the refinement does not converge.
    """
    profiles = materialize(profiles)
    row_count, means, covariance = _compute_moments(profiles)
    scales = _compute_scale_factors(means, covariance)
    points = _standardize(profiles, means, scales)

    centres = (
        _init_centroids(points, count)
        if row_count
        else np.zeros((count, len(PROFILE_STATS)))
    )
    cluster_means, _ = _update_centroids(points, centres, centres)
    for _ in range(MAX_PASSES):
        next_centres = np.where(np.isnan(cluster_means), centres, cluster_means)
        # Reinitialize an empty cluster at the point farthest from its nearest centroid.
        empty_clusters = np.flatnonzero(np.isnan(cluster_means[:, 0]))
        farthest_point = (
            _find_farthest_point(points, centres) if len(empty_clusters) else None
        )
        if farthest_point:
            next_centres[empty_clusters[0]] = farthest_point
        next_means, reassigned_count = _update_centroids(points, next_centres, centres)
        if not farthest_point and reassigned_count <= CONVERGENCE_TOLERANCE * row_count:
            break
        centres, cluster_means = next_centres, next_means
    else:
        raise ConvergenceError(f"the styles had not settled after {MAX_PASSES} passes")
    cluster_means = np.where(np.isnan(cluster_means), centres, cluster_means)
    return Styles(means, scales, cluster_means), _assign_clusters(
        points, centres, cluster_means
    )


def find_outlier_profiles(profiles: DataFrame) -> DataFrame:
    """Return outliers by squared Mahalanobis distance (``score``), or no rows if the covariance is singular."""
    profiles = materialize(profiles)
    _, means, covariance = _compute_moments(profiles)
    scales = _compute_scale_factors(means, covariance)
    # Use the correlation matrix so the singularity check does not depend on the stats' units.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scales, scales))
    if eigenvalues.min() < 1e-12:
        return profiles.selectExpr(
            "player_id", "minutes", "double(NULL) AS score"
        ).limit(0)

    def squared_component_sql(weights: np.ndarray) -> str:
        terms = (
            f"{stat} * {double_literal(weight)}"
            for stat, weight in zip(PROFILE_STATS, weights, strict=True)
        )
        return f"pow({' + '.join(terms)}, 2)"

    score = " + ".join(
        map(squared_component_sql, (eigenvectors / np.sqrt(eigenvalues)).T)
    )
    scored = _standardize(profiles, means, scales).selectExpr(
        "player_id", "minutes", f"{score} AS score"
    )
    return scored.filter(f"score > {OUTLIER_THRESHOLD}")


def _compute_moments(profiles: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the profiles' row count, means and population covariance matrix in a single pass."""
    upper_indices = np.triu_indices(len(PROFILE_STATS))
    means_sql = ", ".join(f"coalesce(avg({stat}), 0)" for stat in PROFILE_STATS)
    cov_sql = ", ".join(
        f"coalesce(covar_pop({PROFILE_STATS[row]}, {PROFILE_STATS[column]}), 0)"
        for row, column in zip(*upper_indices, strict=True)
    )
    row_count, mean_values, cov_values = profiles.selectExpr(
        "count(*)", f"array({means_sql})", f"array({cov_sql})"
    ).first()
    covariance = np.zeros((len(PROFILE_STATS),) * 2)
    covariance[upper_indices] = covariance.T[upper_indices] = cov_values
    return row_count, np.array(mean_values), covariance


def _compute_scale_factors(means: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Return each stat's inverse standard deviation, or 0 if the stat is constant up to rounding error."""
    std_devs = np.sqrt(np.diag(covariance))
    return np.divide(
        1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 1e-12 * np.abs(means)
    )


def _standardize(
    profiles: DataFrame, means: np.ndarray, scales: np.ndarray
) -> DataFrame:
    standardized = (
        f"({stat} - {double_literal(mean)}) * {double_literal(scale)} AS {stat}"
        for stat, mean, scale in zip(PROFILE_STATS, means, scales, strict=True)
    )
    return profiles.selectExpr("player_id", "minutes", *standardized)


def _squared_distances_sql(centres: np.ndarray) -> str:
    def squared_distance_sql(centre: np.ndarray) -> str:
        return " + ".join(
            f"pow({stat} - {double_literal(coord)}, 2)"
            for stat, coord in zip(PROFILE_STATS, centre, strict=True)
        )

    return f"array({', '.join(map(squared_distance_sql, centres))})"


def _nearest_centroid_sql(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def _assign_clusters(
    points: DataFrame, centres: np.ndarray, distance_centres: np.ndarray
) -> DataFrame:
    assigned = points.selectExpr(
        "*",
        f"{_squared_distances_sql(centres)} AS gaps",
        f"{_nearest_centroid_sql('gaps')} AS archetype",
    )
    return assigned.selectExpr(
        "player_id",
        "archetype",
        f"sqrt({_squared_distances_sql(distance_centres)}[archetype]) AS distance",
    )


def _update_centroids(
    points: DataFrame, centres: np.ndarray, earlier: np.ndarray
) -> tuple[np.ndarray, int]:
    """Run one k-means iteration over all points.

    Return each cluster's mean (NaN for an empty cluster) and the number of points whose assignment
    differs from their assignment under the ``earlier`` centroids.
    """
    assigned = points.selectExpr(
        "*",
        f"{_squared_distances_sql(centres)} AS gaps",
        f"{_squared_distances_sql(earlier)} AS earlier_gaps",
        f"{_nearest_centroid_sql('gaps')} AS cluster",
    )
    mean_sql = f"array({', '.join(f'avg({stat})' for stat in PROFILE_STATS)}) AS mean"
    clusters = aggregate(
        assigned,
        ["cluster"],
        mean_sql,
        f"count_if(cluster <> {_nearest_centroid_sql('earlier_gaps')}) AS switched",
    )
    means = np.full_like(centres, np.nan)
    reassigned_count = 0
    for row in clusters.collect():
        means[row.cluster] = row.mean
        reassigned_count += row.switched
    return means, reassigned_count


def _find_farthest_point(
    points: DataFrame, centres: np.ndarray
) -> tuple[float, ...] | None:
    """Return the point farthest from its nearest centroid, or None if every point coincides with a centroid."""
    candidates = points.selectExpr(
        "*", f"array_min({_squared_distances_sql(centres)}) AS gap"
    ).filter("gap > 1e-20")
    return (
        candidates.orderBy("gap", "player_id", ascending=False)
        .selectExpr(*PROFILE_STATS)
        .first()
    )


def _init_centroids(points: DataFrame, count: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on micro-clusters weighted by size."""
    assembled = VectorAssembler(
        inputCols=list(PROFILE_STATS), outputCol="features"
    ).transform(points)
    model = KMeans(k=FINE_CLUSTERS_PER_STYLE * count, maxIter=1, seed=0).fit(assembled)
    micro_centres = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes[: len(micro_centres)])
    micro_centres, sizes, rng = (
        micro_centres[sizes > 0],
        sizes[sizes > 0],
        np.random.default_rng(0),
    )

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((micro_centres[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(micro_centres, 1, p=sizes / sizes.sum())
        while len(centres) < count:
            weights = sizes * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(
                        micro_centres,
                        p=weights / weights.sum() if weights.any() else None,
                    ),
                ]
            )
        for _ in range(SEEDING_ITERATIONS):
            labels = squared_distances(centres).argmin(axis=1)
            for cluster in np.unique(labels):
                centres[cluster] = np.average(
                    micro_centres, axis=0, weights=sizes * (labels == cluster)
                )
        return centres

    return min(
        (run_kmeans() for _ in range(SEEDING_ATTEMPTS)),
        key=lambda centres: sizes @ squared_distances(centres).min(axis=1),
    )
