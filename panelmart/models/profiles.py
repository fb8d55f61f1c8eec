"""Country feature vectors: standardised decade means of life expectancy and adult mortality."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    get,
    lit,
    sqrt,
    struct,
    transform,
)

from panelmart.models.scaling import standardize
from panelmart.operators.cells import filter_not_null
from panelmart.operators.neighbours import nearest_neighbours
from panelmart.operators.ordering import bucket_index, with_row_index
from panelmart.operators.refining import study_means
from panelmart.study import RATES

FEATURE_COLUMNS = list(RATES)

# Maps each cluster ID to its mean feature vector.
Centroids = dict[int, list[float]]


def build_health_profiles(panel: DataFrame) -> DataFrame:
    """Return feature z-scores for countries that have all five means. Constant features score 0."""
    profiles, z_scores, _ = standardize(
        filter_not_null(study_means(panel, RATES), FEATURE_COLUMNS), FEATURE_COLUMNS
    )
    return profiles.select("country_name", *z_scores).toDF(
        "country_name", *FEATURE_COLUMNS
    )


def find_nearest_neighbours(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact `k` nearest neighbours of each country."""
    neighbours = nearest_neighbours(
        profiles.withColumnRenamed("country_name", "name"), FEATURE_COLUMNS, k
    )
    return neighbours.toDF("country_name", "place", "peer_name", "distance")


def first_principal_component(profiles: DataFrame) -> DataFrame:
    """Return each profile's PC1 score, oriented to increase with life expectancy, and the explained variance ratio."""
    features = list(map(col, FEATURE_COLUMNS))
    mean_products = array(
        *(coalesce(avg(x * y), lit(0.0)) for x in features for y in features)
    )
    covariance = np.reshape(
        profiles.agg(mean_products).first()[0], (len(features), len(features))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    weights = eigenvectors[:, -1]
    reference_weight = next(
        weight
        for weight in (weights[FEATURE_COLUMNS.index("life_total")], *weights)
        if abs(weight) > 1e-12
    )
    score = sum(
        feature * float(weight)
        for feature, weight in zip(features, weights * np.sign(reference_weight))
    )
    explained_ratio = (
        float(eigenvalues[-1] / covariance.trace()) if covariance.trace() else None
    )
    return profiles.select(
        "country_name",
        score.alias("score"),
        lit(explained_ratio).cast("double").alias("explained_share"),
    )


def cluster_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Run k-means and return each country's `cluster_id` and `distance` to its centroid.

    Clusters are initialised from `k` equal-frequency life expectancy buckets rather than at random,
    so the result is independent of partitioning and never worse than those buckets. Iterates until
    the centroids converge, at which point every country is assigned to its nearest centroid.
    """
    assignments = with_row_index(profiles, ["life_total", "country_name"]).withColumn(
        "cluster_id", bucket_index(k)
    )
    centroids, history = _compute_centroids(assignments), []
    while centroids and _round_centroids(centroids) not in history:
        history.append(_round_centroids(centroids))
        assignments = profiles.withColumn("cluster_id", _nearest_centroid(history[-1]))
        centroids = _compute_centroids(assignments)
    assigned_centroid = get(
        lit(
            [
                centroids.get(cluster_id, [0.0] * len(FEATURE_COLUMNS))
                for cluster_id in range(k)
            ]
        ),
        "cluster_id",
    )
    return assignments.select(
        "country_name",
        "cluster_id",
        sqrt(_squared_distance(assigned_centroid)).alias("distance"),
    )


def _compute_centroids(assignments: DataFrame) -> Centroids:
    """Compute the centroid of each non-empty cluster."""
    return dict(
        sorted(
            assignments.groupBy("cluster_id")
            .agg(array(*map(avg, FEATURE_COLUMNS)))
            .collect()
        )
    )


def _round_centroids(centroids: Centroids) -> Centroids:
    """Round centroids so that floating-point summation order cannot affect tie-breaking."""
    return {
        cluster_id: np.round(centroid, 10).tolist()
        for cluster_id, centroid in centroids.items()
    }


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the cluster ID of the centroid nearest to a profile, breaking ties by lowest ID."""
    vectors = lit(list(centroids.values()))
    distances = transform(
        vectors,
        lambda centroid, i: struct(_squared_distance(centroid), i.alias("place")),
    )
    return get(lit(list(centroids)), array_min(distances)["place"])


def _squared_distance(centroid: Column) -> Column:
    return sum(
        (col(feature) - centroid[i]) ** 2 for i, feature in enumerate(FEATURE_COLUMNS)
    )
