"""Test distributed operators against brute-force results on skewed data, where one key holds a third of the rows."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladderworks.operators._regions import Regions
from ladderworks.operators.components import connected_components
from ladderworks.operators.latest import merge_latest, replace_latest
from ladderworks.operators.neighbours import nearest_neighbours
from ladderworks.operators.pareto import top_fronts
from ladderworks.operators.ranks import (
    median,
    top_rows,
    value_counts,
    with_cumulative_counts,
)
from ladderworks.operators.skew import salted_join, with_group_totals
from ladderworks.operators.time_ranges import MAX_RANGES, TimeRanges
from ladderworks.operators.timeline import (
    Timeline,
    following,
    highest_before,
    previous,
    sum_from_here,
    sum_so_far,
)
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    get_physical_plan,
    count_rows_read,
    settings_of,
)

# Without these settings, Spark would coalesce the small test inputs into one partition or broadcast them.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_skewed_dataframe(spark, num_rows: int):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(num_rows).select("id", key.alias("key"))


def max_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("sampled", ["the rows", "other rows", "no rows"])
def test_timeline_matches_sequential_scan_for_any_sample(spark, sampled):
    rng = random.Random(1)
    keys = ["hot"] * 15 + [None] * 10 + list("abcdefghijklmnopqrst")
    data = [
        (
            rng.choice(keys),
            rng.choice([0, 0, 5, 9]),
            i,
            rng.choice([None, None, i % 17]),
        )
        for i in range(900)
    ]
    df = create_dataframe(spark, "key string, at bigint, no bigint, value bigint", data)
    sample_df = {
        "the rows": df,
        "other rows": df.withColumn("no", -F.col("no")),
        "no rows": df.limit(0),
    }[sampled]
    window_fns = (previous, following, highest_before, sum_so_far, sum_from_here)
    measures = {
        window_fn.__name__: window_fn(F.col("value")) for window_fn in window_fns
    }

    expected = []
    for key in set(keys):
        group_rows = sorted(
            (row for row in data if row[0] == key), key=lambda row: row[1:3]
        )
        for index, row in enumerate(group_rows):
            before, after = (
                [r[3] for r in frame if r[3] is not None]
                for frame in (group_rows[:index], group_rows[index + 1 :])
            )
            window_values = (
                before[-1] if before else None,
                after[0] if after else None,
                max(before, default=None),
            )
            expected.append(
                (
                    *row,
                    *window_values,
                    sum(before) + (row[3] or 0),
                    sum(after) + (row[3] or 0),
                )
            )
    assert_same_rows(
        Timeline(sample_df, ["key"], ["at", "no"]).scan(df, **measures), expected
    )


def test_timeline_distributes_hot_key_across_partitions(spark):
    with settings_of(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        df = create_skewed_dataframe(spark, 30_000)
        numbered_df = Timeline(df, ["key"], ["id"]).scan(df, no=sum_so_far(F.lit(1)))
        assert max_partition_share(numbered_df.filter(F.col("no") > 0)) < 0.08


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_avoids_skew(spark, how):
    with settings_of(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        df = create_skewed_dataframe(spark, 9_000).withColumn(
            "key", F.when(F.col("id") % 10 > 0, F.col("key"))
        )
        lookup_df = (
            create_skewed_dataframe(spark, 8_000)
            .groupBy("key")
            .agg(F.min("id").alias("first"))
        )
        joined_df = salted_join(df, lookup_df, ["key"], how, spread_by=["id"])
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert (
            max_partition_share(joined_df.filter(F.coalesce("first", F.lit(0)) >= 0))
            < 0.08
        )


def test_precomputed_counts_avoid_skew_without_recounting(spark):
    with settings_of(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        df = create_skewed_dataframe(spark, 9_000).withColumn(
            "key", F.when(F.col("id") % 10 > 0, F.col("key"))
        )
        counts_df = df.groupBy("key").agg(F.count("*").alias("n"))
        joined_df = salted_join(
            df, counts_df, ["key"], "left", spread_by=["id"], counts=counts_df
        )
        assert_same_rows(joined_df, df.join(counts_df, "key", "left"))
        assert (
            max_partition_share(joined_df.filter(F.coalesce("n", F.lit(0)) >= 0)) < 0.08
        )
        assert (
            count_rows_read(spark, lambda: Timeline(df, ["key"], ["id"], total=9_000))
            == 9_000
        )
        numbered_df = Timeline(df, ["key"], ["id"], total=9_000).scan(
            df, no=sum_so_far(F.lit(1))
        )
        assert max_partition_share(numbered_df.filter(F.col("no") > 0)) < 0.08


@pytest.mark.parametrize("size", [300, 300_000])
def test_hot_keys_are_split_regardless_of_input_size(spark, size):
    df = create_skewed_dataframe(spark, size)
    joined_df = salted_join(df, df.select("key").distinct(), ["key"], spread_by=["id"])
    numbered_df = Timeline(df, ["key"], ["id"]).scan(df, no=sum_so_far(F.lit(1)))
    assert "_salt" in get_physical_plan(joined_df) and "_slice" in get_physical_plan(
        numbered_df
    )
    assert (joined_df.count(), numbered_df.agg(F.max("no")).first()[0]) == (
        size,
        size // 3,
    )


@pytest.mark.parametrize(
    "days", [[], [0], [-30_000, 0, 0, 9], range(0, 30_000, 7)], ids=len
)
def test_time_ranges_cover_batch_and_exclude_gaps(spark, days):
    batch_df = create_dataframe(
        spark, "at timestamp", [(at(days=day),) for day in days]
    )
    ranges = TimeRanges.of(batch_df, "at")
    minute = timedelta(minutes=1)
    assert_same_rows(batch_df.filter(ranges.cover("at")), batch_df)
    assert str(ranges.cover("at")).count(" OR ") < MAX_RANGES
    if len(days) <= MAX_RANGES:
        offset_by_row = {
            (at(days=day, minutes=offset),): offset
            for day in days
            for offset in (-600, -2, -1, 0, 2, 3, 600)
        }
        filtered_df = create_dataframe(
            spark, "at timestamp", list(offset_by_row)
        ).filter(ranges.cover("at", minute, 2 * minute))
        assert_same_rows(
            filtered_df,
            [row for row, offset in offset_by_row.items() if -1 <= offset <= 2],
        )


def test_time_range_predicate_pushdown_skips_files_in_gaps(spark, tmp_path):
    days_df = create_dataframe(
        spark, "at timestamp", [(at(days=day),) for day in range(10)]
    )
    days_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/log")
    ranges = TimeRanges.of(
        create_dataframe(spark, "at timestamp", [(at(),), (at(days=9),)]), "at"
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/log").filter(ranges.cover("at"))
    assert len(filtered_df.collect()) == 2
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(at," in get_physical_plan(
        filtered_df
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2


def test_merge_ignores_nulls_and_replace_overwrites_with_nulls(spark):
    updates = [("a", 2, None, 12), ("a", 1, "Gold", 20)]
    df = create_dataframe(
        spark, "player string, seq int, tier string, kills int", updates * 2
    )
    for latest_fn, expected in (
        (merge_latest, ("Gold", 12, 1, 2)),
        (replace_latest, (None, 12, 1, 2)),
    ):
        latest_df = latest_fn(df, ["player"], F.col("seq"), ["tier", "kills"])
        assert get_physical_plan(latest_df).count("Exchange") == 1
        assert_same_rows(
            latest_df.select("tier", "kills", "first_order", "last_order"), [expected]
        )


def test_numeric_columns_are_merged_without_sort(spark):
    df = create_dataframe(
        spark,
        "player string, seq bigint, kills double",
        [("a", 1, 5.0), ("a", 2, math.nan), ("a", 3, None)],
    )
    merged_df = merge_latest(df, ["player"], F.col("seq"), ["kills"])
    assert "Sort" not in get_physical_plan(merged_df)
    assert_same_rows(
        merged_df.select("kills", "field_orders.kills", "last_order").toDF(*"abc"),
        [(math.nan, 2, 3)],
    )


def test_group_totals_distribute_hot_key_across_partitions(spark):
    with settings_of(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        totals_df = with_group_totals(
            create_skewed_dataframe(spark, 9_000), ["key"], ["id"], size=F.count("*")
        )
        assert_same_rows(
            totals_df.groupBy("size").count(), [(3_000, 3_000), (1, 6_000)]
        )
        assert max_partition_share(totals_df.filter(F.col("size") > 0)) < 0.08


def test_top_rows_applies_limit_before_shuffle(spark):
    df = create_skewed_dataframe(spark, 100)
    assert "TakeOrderedAndProject" in get_physical_plan(top_rows(df, ["key", "id"], 3))
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_rows(df, ["id"], 3, ["key"])
    )


def test_cumulative_counts_and_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        None: [0.0, -0.0, -0.01, 1e300],
        "one": [4.0],
        "even": [round(rng.gauss(0, 3), 1) for _ in range(400)],
        "odd": [round(rng.expovariate(0.001), 2) for _ in range(301)],
    }
    df = create_dataframe(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    cumulative_df = with_cumulative_counts(
        value_counts(df, ["key"], "value"), ["key"], "value"
    )
    expected = [
        (
            key,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for key, values in groups.items()
        for value in set(values)
    ]
    assert_same_rows(cumulative_df, expected)
    medians = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(cumulative_df.groupBy("key").agg(median("value")), medians)


@pytest.mark.parametrize("edges_per_chunk", [100, 10_000])
def test_connected_components_on_chain_star_and_ring_graphs(spark, edges_per_chunk):
    chain = list(itertools.pairwise(f"chain{i:04}" for i in range(600)))
    star = [("star", f"star{i}") for i in range(400)]
    ring = [(f"ring\0{src}", f"ring\0{dst}") for src, dst in ("ab", "bc", "ca", "ba")]
    edges_df = create_dataframe(
        spark, "a string, b string", [*chain, *star, *ring, ("loop", "loop")]
    )
    with settings_of(spark, LARGE_TABLE_CONF):
        components_df = connected_components(edges_df, edges_per_chunk)
    nodes_by_component = defaultdict(list)
    for node, component_id in components_df.collect():
        nodes_by_component[component_id].append(node)
    expected = [
        sorted({node for edge in edges for node in edge})
        for edges in (chain, ring, star)
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def brute_force_pareto_fronts(points: np.ndarray, num_fronts: int) -> list[tuple]:
    remaining, ranked = np.unique(points, axis=0), []
    for front_rank in range(1, num_fronts + 1):
        is_dominated = np.array(
            [(remaining >= point).all(axis=1).sum() > 1 for point in remaining],
            dtype=bool,
        )
        ranked += [(*point, front_rank) for point in remaining[~is_dominated].tolist()]
        remaining = remaining[is_dominated]
    return ranked


@pytest.mark.parametrize(
    "points_per_task", [100_000, 60], ids=["in one task", "on a grid"]
)
@pytest.mark.parametrize("trade_off", [0, 1], ids=["independent", "trading off"])
def test_pareto_fronts_match_brute_force(spark, points_per_task, trade_off):
    points = np.random.default_rng(3).integers(-7, 8, (900, 3)).astype(float)
    points[:, 2] -= trade_off * 3 * points[:, :2].sum(axis=1)
    points[:300] = points[0]
    df = create_dataframe(
        spark, "a double, b double, c double", points.tolist()
    ).repartition(4)
    assert_same_rows(
        top_fronts(df, ["a", "b", "c"], 3, points_per_task),
        brute_force_pareto_fronts(points, 3),
    )


@pytest.mark.parametrize(
    "shape", ["cloud with a crowd", "lattice with ties", "three points", "one spot"]
)
def test_nearest_neighbours_are_exact(spark, monkeypatch, shape):
    # Lower the region limit to force the larger datasets to be split into layers.
    monkeypatch.setattr("ladderworks.operators.neighbours.MAX_SHARES", 6)
    rng = np.random.default_rng(4)
    points = {
        "cloud with a crowd": np.vstack(
            [rng.standard_t(2, (6_000, 3)), np.ones((3_000, 3))]
        ),
        "lattice with ties": rng.integers(0, 12, (1_500, 3)).astype(float),
        "three points": rng.normal(size=(3, 3)),
        "one spot": np.zeros((40, 3)),
    }[shape]
    points = rng.permutation(points)
    df = create_dataframe(
        spark,
        "id bigint, x double, y double, z double",
        [(point_id, *coords) for point_id, coords in enumerate(points.tolist())],
    )
    expected = []
    for point_id, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbour_ids = [
            other_id
            for other_id in np.argsort(distances, kind="stable")[:6].tolist()
            if other_id != point_id
        ][:5]
        expected += [
            (str(point_id), rank, str(other_id), float(distances[other_id]))
            for rank, other_id in enumerate(neighbour_ids, 1)
        ]
    neighbours_df = nearest_neighbours(
        df.withColumn("name", F.col("id").cast("string")), ["x", "y", "z"], 5, 400
    )
    assert_same_rows(neighbours_df, expected, tolerance=1e-12)


@pytest.mark.parametrize("tied_at", [0.0, 40.0, 100.0])
def test_regions_stay_balanced_with_ties_on_widest_axis(tied_at):
    points = np.random.default_rng(5).uniform(size=(60_000, 3)) * [100, 1, 1]
    points[::3, 0] = tied_at
    region_sizes = [
        len(rows) for _, rows in Regions.dividing(points[:6_000], 60).homes(points)
    ]
    assert sum(region_sizes) == len(points) and max(region_sizes) < 2_000
