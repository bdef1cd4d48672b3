"""Exact k-nearest-neighbour search for every point in a low-dimensional space.

Space is partitioned into regions with roughly equal point counts, based on a sample. Each point is first queried
against its own region, which bounds its search radius, and then only against other regions within that radius.
Within a region the same pruning is applied to small leaves, so no group needs a full pairwise comparison.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ladderworks.operators import _regions
from ladderworks.operators._regions import Regions, nearest
from ladderworks.operators.ranks import top_rows
from ladderworks.operators.skew import (
    MAX_SHARES,
    SAMPLES_PER_BUCKET,
    draw_sample,
    salted_join,
)
from ladderworks.session import materialize, register_module_by_value, task_count

register_module_by_value(_regions.__name__)

POINTS_PER_REGION = 50_000
# Columns describing a neighbour, in the sort order used for ranking.
_NEIGHBOUR_COLUMNS = ("distance", "found_id", "found")


def _partition_space(
    points: DataFrame, axes: list[str], points_per_region: int
) -> tuple[Regions, int, int]:
    """Return the regions, their count, and the salts per region needed to compensate for the limit on that count."""
    num_points = points.count()
    num_regions = min(
        max(num_points // points_per_region, task_count(points.sparkSession)),
        MAX_SHARES,
    )
    sample = np.array(
        draw_sample(points.select(*axes), num_regions * SAMPLES_PER_BUCKET, num_points)
    ).reshape(-1, len(axes))
    num_regions = max(min(num_regions, len(sample) // (SAMPLES_PER_BUCKET // 2)), 1)
    return (
        Regions.dividing(sample, num_regions),
        num_regions,
        max(num_points // (num_regions * points_per_region), 1),
    )


def _with_region(
    points: DataFrame, axes: list[str], regions: Regions, num_salts: int
) -> DataFrame:
    @F.pandas_udf("int")
    def get_region_id(coordinates: pd.DataFrame) -> pd.Series:
        region_ids = np.zeros(len(coordinates), dtype=np.int32)
        for region_id, indices in regions.homes(coordinates.to_numpy()):
            region_ids[indices] = region_id
        return pd.Series(region_ids)

    return points.withColumn(
        "region",
        get_region_id(F.struct(*axes)) * num_salts
        + F.pmod(F.hash("id"), F.lit(num_salts)),
    )


def _search_own_region(
    points: DataFrame, axes: list[str], num_partitions: int, k: int
) -> DataFrame:
    """Add ``distance``, ``found_id`` and ``found`` (name) arrays for each point's nearest neighbours in its region."""

    def search_region(region_pdf: pd.DataFrame) -> pd.DataFrame:
        region_pdf = region_pdf.sort_values("id")
        vectors, ids, names = (
            region_pdf[columns].to_numpy() for columns in (axes, "id", "name")
        )
        distances, indices = nearest(vectors, vectors, np.full(len(vectors), np.inf), k)
        return region_pdf.assign(
            distance=list(distances),
            found_id=list(ids[indices]),
            found=list(names[indices]),
        )

    schema = f"{points.schema.toDDL()}, distance array<double>, found_id array<bigint>, found array<string>"
    return (
        points.repartitionById(num_partitions, "region")
        .groupBy("region")
        .applyInPandas(search_region, schema)
    )


def _search_other_regions(
    local_results: DataFrame,
    axes: list[str],
    regions: Regions,
    num_salts: int,
    queries_per_shard: int,
    k: int,
) -> DataFrame:
    """Find candidate neighbours in other regions within the search radius, keyed by the query point's ``id``.

    Only the first point at each location is queried. A region with many queries is sharded across tasks.
    """

    def route_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            in_range = regions.reached(
                batch[axes].to_numpy(), batch["radius"].to_numpy()
            )
            routes = [
                (region_id * num_salts + salt, indices)
                for region_id, indices in in_range
                for salt in range(num_salts)
            ]
            indices = np.concatenate([indices for _, indices in routes])
            targets = np.concatenate(
                [
                    np.full(len(indices), region_id, dtype=np.int32)
                    for region_id, indices in routes
                ]
            )
            is_remote = targets != batch["region"].to_numpy()[indices]
            yield batch.iloc[indices[is_remote]].assign(region=targets[is_remote])

    def search_region(
        region_pdf: pd.DataFrame, query_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        region_pdf = region_pdf.sort_values("id")
        vectors, ids, names = (
            region_pdf[columns].to_numpy() for columns in (axes, "id", "name")
        )
        distances, indices = nearest(
            vectors, query_pdf[axes].to_numpy(), query_pdf["radius"].to_numpy(), k
        )
        matches = np.nonzero(np.isfinite(distances))
        columns = (
            query_pdf["id"].to_numpy()[matches[0]],
            distances[matches],
            ids[indices[matches]],
            names[indices[matches]],
        )
        return pd.DataFrame(dict(zip(("id", *_NEIGHBOUR_COLUMNS), columns)))

    radius = F.array_max("distance").alias("radius")
    query_points = local_results.where(F.col("copy_no") == 1).select(
        "id", "region", *axes, radius
    )
    routed_queries = materialize(
        query_points.mapInPandas(route_queries, query_points.schema)
    )
    # Small table: one row per region, i.e. per tens of thousands of points.
    shard_counts = routed_queries.groupBy("region").agg(
        F.ceil(F.count("*") / queries_per_shard).cast("int").alias("shifts")
    )

    def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
        sharded = (
            df.join(shard_counts, "region").withColumn("shift", shard).drop("shifts")
        )
        return sharded.repartition(
            task_count(df.sparkSession), "region", "shift"
        ).groupBy("region", "shift")

    all_shards = F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    point_groups = group_by_shard(
        local_results.select("id", "name", "region", *axes), all_shards
    )
    query_groups = group_by_shard(
        routed_queries, F.pmod(F.xxhash64("id"), F.col("shifts")).cast("int")
    )
    return point_groups.cogroup(query_groups).applyInPandas(
        search_region, "id bigint, distance double, found_id bigint, found string"
    )


def nearest_neighbours(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    points_per_region: int = POINTS_PER_REGION,
) -> DataFrame:
    """Return the ``k`` nearest other points for each point as ``name, place, neighbour, distance``.

    ``points`` must have a unique integer ``id``, a ``name`` and finite coordinates. Ties are broken by lowest id.
    Among points with identical coordinates, only the k + 1 lowest ids can be neighbours, and all share the same
    candidates, so each distinct location is searched once.
    """
    axes, k_with_self = list(axes), k + 1
    points = points.select("id", "name", *axes)
    eligible = materialize(top_rows(points, ["id"], k_with_self, axes, place="copy_no"))
    regions, num_regions, num_salts = _partition_space(
        eligible, axes, points_per_region
    )
    local_results = materialize(
        _search_own_region(
            _with_region(eligible, axes, regions, num_salts),
            axes,
            num_regions * num_salts,
            k_with_self,
        )
    )
    remote_results = _search_other_regions(
        local_results, axes, regions, num_salts, points_per_region, k_with_self
    )
    remote_results = top_rows(remote_results, _NEIGHBOUR_COLUMNS, k_with_self, ["id"])
    # Each collected list has at most k + 1 entries.
    remote_by_id = remote_results.groupBy("id").agg(
        F.collect_list(F.struct(*_NEIGHBOUR_COLUMNS)).alias("more")
    )
    top_k = F.slice(
        F.sort_array(
            F.concat(F.arrays_zip(*_NEIGHBOUR_COLUMNS), F.coalesce("more", F.array()))
        ),
        1,
        k_with_self,
    )
    locations = (
        local_results.where(F.col("copy_no") == 1)
        .join(remote_by_id, "id", "left")
        .select(*axes, top_k.alias("best"))
    )
    neighbours = F.filter(
        "best",
        lambda candidate: (candidate["found_id"] != F.col("id"))
        & (candidate["distance"] < np.inf),
    )
    return (
        salted_join(points, locations, axes, spread_by=["id"])
        .select("name", F.posexplode(F.slice(neighbours, 1, k)).alias("index", "hit"))
        .select(
            "name",
            (F.col("index") + 1).alias("place"),
            F.col("hit.found").alias("neighbour"),
            "hit.distance",
        )
    )
