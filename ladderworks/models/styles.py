"""Play style analysis on per-match statistics: similarity search, clustering and a 2D PCA projection."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.models.features import RATES, per_match_rates, standardized_rates
from ladderworks.models.kmeans import with_clusters
from ladderworks.models.moments import Moments, weighted_sum
from ladderworks.operators.neighbours import nearest_neighbours
from ladderworks.session import cached

NEIGHBOURS = 5
STYLES = 4


def find_similar_players(player_stats: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Find each established player's exact nearest neighbours by standardized rates. Ties go to the older record."""
    points = standardized_rates(player_stats).withColumnsRenamed(
        {"doc_id": "id", "player": "name"}
    )
    return nearest_neighbours(points, RATES, k).withColumnRenamed("name", "player")


def cluster_play_styles(player_stats: DataFrame, num_styles: int = STYLES) -> DataFrame:
    """Return each established player's k-means cluster on standardized rates and the distance to its centre."""
    with cached(standardized_rates(player_stats).select("player", *RATES)) as players:
        clustered = with_clusters(players, RATES, num_styles)
    return clustered.select("player", F.col("cluster").alias("style_no"), "distance")


def project_players_pca(player_stats: DataFrame) -> DataFrame:
    """Project each established player's standardized rates onto the first two principal components."""
    rates = per_match_rates(player_stats)
    moments = Moments.of(rates, RATES)
    _, eigenvectors = np.linalg.eigh(moments.correlations(rates))
    components = (
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[::-1]
    )
    scores = (
        weighted_sum(RATES, axis).alias(name)
        for name, axis in zip(("first_score", "second_score"), components)
    )
    return moments.standardize(rates).select("player", *scores)
