"""Test each catalog query against its reference SQL on realistic, edge-case and empty tables."""

import importlib
import json
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from ladderworks.plans.catalog import QUERIES
from tests.support import get_physical_plan

REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# These queries sum doubles, so rounding depends on the order of addition. All others must match exactly.
SUMMING_QUERIES = {
    "clipped_tier_baselines",
    "csv_to_dashboard_job",
    "daily_kpi_history",
    "dashboard_csv_job",
    "dashboard_store_job",
    "headshot_outliers",
    "league_rollup",
    "report_kpi_cards",
    "scatter_density_grid",
    "stream_live_tier_kpis",
    "tier_population_forecast",
    "topic_to_dashboard_job",
}
PYTHON_WORKER_QUERIES = {"leaderboard_pareto_fronts", "player_name_variants"}
DATA_DIR_FIXTURES = ("awkward_dir", "sample_dir", "empty_dir")


class QueryResult(NamedTuple):
    rows: pa.Table
    # Physical plans of the result and of every intermediate write or checkpoint.
    plans: str


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future for each selected query and data directory. Queries run concurrently because small ones leave most cores idle."""
    plans_by_query = defaultdict(list)
    sc = spark.sparkContext

    def with_plan_capture(method: Callable, get_df: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            plans_by_query[sc.getLocalProperty("test.query")].append(
                get_physical_plan(get_df(target))
            )
            return method(target, *args, **kwargs)

        return wrapper

    def run_query(name: str, data_dir: str) -> QueryResult:
        # Streaming queries and concurrent writes inherit this local property from the thread that starts them.
        sc.setLocalProperty("test.query", query_key := f"{name} {data_dir}")
        result_df = QUERIES[name](spark, data_dir)
        return QueryResult(
            result_df.toArrow(),
            "".join([get_physical_plan(result_df), *plans_by_query.pop(query_key, [])]),
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    futures: dict[tuple[str, str], Future] = {}
    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_capture(dataframe_cls.checkpoint, lambda df: df),
        )
        for name, dir_fixture in dict.fromkeys(
            (params["name"], params["folder"]) for params in selected_params
        ):
            futures[name, dir_fixture] = pool.submit(
                run_query, name, request.getfixturevalue(dir_fixture)
            )
        yield futures
        pool.shutdown(cancel_futures=True)


def normalise_json(table: pa.Table) -> pa.Table:
    if "value_json" not in table.column_names:
        return table
    json_strings = [
        json.dumps(json.loads(text)) for text in table["value_json"].to_pylist()
    ]
    return table.drop_columns("value_json").append_column(
        "value_json", pa.array(json_strings, pa.string())
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - REFERENCE_SQL.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    outcomes, name, folder
):
    assert outcomes[name, folder].result().rows.num_rows == 0
