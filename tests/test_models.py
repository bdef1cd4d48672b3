"""Test models against brute-force NumPy implementations and against simple baselines on held-out players."""

import numpy as np
import pandas as pd
import pytest

from ladderworks.analytics.standings import compute_clipped_baselines
from ladderworks.models import skill
from ladderworks.models.kmeans import with_clusters
from ladderworks.models.trends import HUBER_DELTA, fit_huber_lines
from ladderworks.plans.shared_sql import COUNTERS
from ladderworks.sources.tables import read_table
from tests.awkward_tables import LADDER, write_tables
from tests.population import population
from tests.support import assert_same_rows, at, create_dataframe, to_tuples


@pytest.fixture(scope="module", params=["sample", "built"])
def training_dir(request, tmp_path_factory) -> str:
    """Return a directory with enough players to train on: sample data, or synthetic data with known relationships and edge cases."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(tmp_path_factory.mktemp("population"), **population())


def align_by_player(result_df, reference_pdf: pd.DataFrame) -> pd.DataFrame:
    result_pdf = result_df.toArrow().to_pandas().set_index("player")
    assert sorted(result_pdf.index) == sorted(reference_pdf.index)
    return result_pdf.loc[reference_pdf.index]


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def lowest_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(25):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_good_clusters(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray
) -> None:
    assert set(labels) == {1, 2, 3, 4}
    centroid_sq_distances = squared_distances(
        points,
        np.array([points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]),
    )
    assert distances == pytest.approx(
        np.sqrt(centroid_sq_distances[np.arange(len(points)), labels - 1]), abs=1e-8
    )
    assert (distances**2 <= centroid_sq_distances.min(axis=1) + 1e-8).mean() >= 0.98
    assert (distances**2).sum() <= 1.1 * lowest_kmeans_cost(points, 4) + 1e-9


@pytest.mark.parametrize("shape", ["lone outliers", "rare spots near the middle"])
def test_kmeans_finds_clusters_missed_by_uniform_sampling(spark, shape):
    points = {
        "lone outliers": np.vstack(
            [np.random.default_rng(1).normal(size=(9_000, 2)), [[900, 0], [-900, 0]]]
        ),
        "rare spots near the middle": np.vstack(
            [np.repeat([[1, 0], [-1, 0]], 9_000, axis=0), [[0, 0.1], [0, -0.1]]]
        ),
    }[shape]
    actual = np.array(
        to_tuples(
            with_clusters(
                create_dataframe(spark, "x double, y double", points.tolist()),
                ["x", "y"],
                4,
            )
        )
    )
    assert_good_clusters(actual[:, :2], actual[:, 2].astype(int), actual[:, 3])


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    actual = to_tuples(
        with_clusters(
            create_dataframe(spark, "x double", [(0.1,)] * 7 + [(-0.7,)]), ["x"], 4
        ).distinct()
    )
    assert sorted(row[1:] for row in actual) == [(1, 0.0), (2, 0.0)]


def huber_loss(x: np.ndarray, y: np.ndarray, intercept: float, slope: float) -> float:
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= HUBER_DELTA,
        abs_residuals**2 / 2,
        HUBER_DELTA * (abs_residuals - HUBER_DELTA / 2),
    ).mean()


def lowest_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum Huber loss, found by nested bisection on the signs of the two partial derivatives."""

    def find_root(decreasing_fn, bound: float) -> float:
        low, high = -bound, bound
        for _ in range(110):
            middle = (low + high) / 2
            low, high = (middle, high) if decreasing_fn(middle) > 0 else (low, middle)
        return low

    def clip_residuals(intercept: float, slope: float) -> np.ndarray:
        return np.clip(y - intercept - slope * x, -HUBER_DELTA, HUBER_DELTA)

    def fit_intercept(slope: float) -> float:
        return find_root(
            lambda intercept: clip_residuals(intercept, slope).sum(),
            np.abs(y - slope * x).max(),
        )

    x_centred = x - np.median(x)
    slope = find_root(
        lambda slope: clip_residuals(fit_intercept(slope), slope) @ x_centred, 1e6
    )
    return huber_loss(x, y, fit_intercept(slope), slope)


def assert_optimal_fits(fits_df, points_pdf: pd.DataFrame) -> None:
    points_by_chart = {
        chart: group
        for chart, group in points_pdf.groupby("chart")
        if group["x"].nunique() > 1
    }
    fits = to_tuples(fits_df)
    assert {chart: size for chart, size, *_ in fits} == {
        chart: len(group) for chart, group in points_by_chart.items()
    }
    for chart, _, intercept, slope, mean_loss in fits:
        x = points_by_chart[chart]["x"].to_numpy()
        y = points_by_chart[chart]["y"].to_numpy()
        assert mean_loss == pytest.approx(
            huber_loss(x, y, intercept, slope), rel=1e-7
        ), chart
        assert mean_loss <= lowest_huber_loss(x, y) * (1 + 1e-5) + 1e-15, chart


def test_huber_fits_are_optimal_on_edge_cases(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 50, 300)
    charts = {
        "exact": (x, 2 * x + 1),
        "two points": ([1, 2], [500, -500]),
        "far lever": ([*x, 1e9], [*(x / 10 + rng.normal(size=300)), 0]),
        "wide scatter": (x, 1_000 * rng.standard_cauchy(300)),
        "upright": ([3, 3], [1, 2]),
    }
    rows = [
        (chart, float(a), float(b))
        for chart, axes in charts.items()
        for a, b in zip(*axes)
    ]
    points_df = create_dataframe(spark, "chart string, x double, y double", rows)
    assert_optimal_fits(
        fit_huber_lines(points_df), pd.DataFrame(rows, columns=points_df.columns)
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_models_predict_null_without_training_data(spark):
    record = {"player": "a", "tier": "Unplaced", **dict.fromkeys(COUNTERS, 10)}
    ladder_df = create_dataframe(spark, "tier_ladder", LADDER)
    assert to_tuples(
        skill.predict_leagues(
            create_dataframe(spark, "player_stats", [record]), ladder_df
        )
    ) == [("a", None, False, None)]
    null_headshots_df = create_dataframe(
        spark, "player_stats", [record | {"headshots": None}]
    )
    assert to_tuples(skill.estimate_headshots(null_headshots_df)) == [
        ("a", None, False, None)
    ]


@pytest.mark.parametrize("flaw", ["damage follows kills", "one tier"])
def test_impact_weights_are_null_for_degenerate_data(spark, flaw):
    records = [
        {
            "tier": LADDER[0 if flaw == "one tier" else i % 4][0],
            "kills": i,
            "assists": i * i,
            "damage": i % 5 if flaw == "one tier" else 137 * i,
            "matches": 10 + i % 3,
        }
        for i in range(30)
    ]
    weights_df = skill.fit_impact_weights(
        create_dataframe(spark, "player_stats", records),
        create_dataframe(spark, "tier_ladder", LADDER),
    )
    assert to_tuples(weights_df) == [(30, *[None] * 6)]


def test_sigma_clipping_keeps_value_at_exactly_three_sigma(spark):
    tiers = {
        "edge": [0.1] * 9 + [0.7],
        "beyond": [0.1] * 10 + [0.7],
        "cascade": [1.0] * 20 + [9.0, 1e4, 1e30],
    }
    records = [
        {"tier": tier, "kills": 1, "damage": value}
        for tier, values in tiers.items()
        for value in values
    ]
    baselines_df = compute_clipped_baselines(
        create_dataframe(spark, "player_stats", records)
    )
    expected = [
        ("edge", 10, 0, 0, 0.7),
        ("beyond", 10, 1, 1, 0.1),
        ("cascade", 20, 3, 3, 1.0),
    ]
    assert_same_rows(
        baselines_df.select("tier", "kept", "removed", "rounds", "high_value"), expected
    )
