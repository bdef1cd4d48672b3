"""Dashboard refresh jobs. Each refresh builds all panels from one input snapshot and replaces them together."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.analytics import dashboard
from ladderworks.functions.numbers import finite_or_null
from ladderworks.ingest import reports
from ladderworks.operators.columns import existing_columns
from ladderworks.operators.latest import FIRST_ORDER
from ladderworks.session import cached
from ladderworks.sources.csv_export import CsvExport
from ladderworks.sources.stores import KeyedStore, SnapshotStore

log = logging.getLogger(__name__)


def _publish(
    source_df: DataFrame, panels: dict[str, DataFrame], output_path: str
) -> SnapshotStore:
    # count() populates the cache up front. Otherwise, each concurrent panel write would start populating it.
    log.info(
        "refreshing %d tables in %s from %d rows",
        len(panels),
        output_path,
        source_df.count(),
    )
    store = SnapshotStore(source_df.sparkSession, output_path)
    store.replace(panels, uuid.uuid4().hex)
    return store


def refresh_from_records(
    records_df: DataFrame, output_path: str, position: str = "doc_id"
) -> SnapshotStore:
    """Write the KPI row and all panels for player records, deriving any missing metrics."""
    players_df = dashboard.with_panel_metrics(records_df)
    with cached(
        players_df.select(
            position, *existing_columns(players_df, reports.KNOWN_COLUMNS)
        )
    ) as players_df:
        kpis_df = dashboard.kpis(players_df)
        tables = {"kpis": kpis_df, "kpi_cards": dashboard.kpi_cards(kpis_df)}
        return _publish(
            players_df, tables | dashboard.panels(players_df, position), output_path
        )


def refresh_from_store(player_store: KeyedStore, output_path: str) -> SnapshotStore:
    """Write the KPI row and all panels from a consumer's player store, using first arrival as the record order."""
    return refresh_from_records(
        player_store.read_with_orders(), output_path, position=FIRST_ORDER
    )


def refresh_from_reports(
    lines_df: DataFrame, output_path: str, manifest_df: DataFrame | None = None
) -> SnapshotStore:
    """Write each uploaded report's KPI row and the panels its columns support. Missing metrics are not derived.

    The optional ``manifest_df`` maps each ``report_id`` to its file and is written with the panels as ``reports``.
    """
    with cached(reports.read_rows(lines_df)) as rows_df:
        kpis_df = dashboard.compute_report_kpis(reports.layouts(lines_df), rows_df)
        tables = {
            "kpis": kpis_df,
            "kpi_cards": dashboard.kpi_cards(kpis_df, ["report_id"]),
        }
        if manifest_df is not None:
            tables["reports"] = manifest_df
        return _publish(
            rows_df,
            tables | dashboard.panels(rows_df, "line_no", ["report_id"]),
            output_path,
        )


def export_report(
    records_df: DataFrame, output_path: str, position: str = "doc_id"
) -> CsvExport:
    """Export all player records, sorted by ``position``, as a dashboard CSV report, overwriting any previous export.

    Missing metrics are derived. Non-finite numbers are written as empty cells.
    """
    players_df = (
        dashboard.with_panel_metrics(records_df)
        .orderBy(position)
        .select(*reports.KNOWN_COLUMNS)
    )
    finite_columns = {
        name: finite_or_null(F.col(name))
        for name, data_type in players_df.dtypes
        if data_type == "double"
    }
    report = CsvExport(records_df.sparkSession, output_path, players_df.schema)
    report.replace(players_df.withColumns(finite_columns), uuid.uuid4().hex)
    return report
