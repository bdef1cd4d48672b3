"""The two meanings of an upsert, as aggregates.

merge
    Every field keeps its last *present* value, so a partial update leaves the other fields alone.
replace
    The last row wins as a whole, so a null overwrites an older value.

Rows are first *stamped* with their order and then *folded* per key. Folded rows are stamped rows again, so a log
can be folded in any pieces, in any order, and more than once. Both folds combine on the map side, which absorbs
hot keys, and both work on streams. A null order ranks before all others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_ORDER = "first_order"
LAST_ORDER = "last_order"
FIELD_ORDERS = "field_orders"


def with_row_order(rows: DataFrame, order: Column) -> DataFrame:
    """Prepare rows for ``fold_rows``."""
    return rows.withColumns({FIRST_ORDER: order, LAST_ORDER: order})


def _is_present(rows: DataFrame, field: str) -> Column:
    return (
        F.col(f"has_{field}") if f"has_{field}" in rows.columns else F.isnotnull(field)
    )


def with_field_orders(
    rows: DataFrame, order: Column, fields: Sequence[str]
) -> DataFrame:
    """Prepare rows for ``fold_fields``: each present field becomes a pair of ``order`` and ``value``.

    A field is present where it is not null or, if there is such a column, where ``has_<field>`` is true.
    """
    stamp = order.alias("order")
    entries = {
        name: F.when(
            _is_present(rows, name), F.struct(stamp, F.col(name).alias("value"))
        )
        for name in fields
    }
    return rows.withColumns({FIRST_ORDER: order, LAST_ORDER: order} | entries)


def merge_latest_rows(
    stamped: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """One row per key, with the fields of its last row and the totals of the ``summed`` columns."""
    folded = stamped.groupBy(*keys).agg(
        F.min(FIRST_ORDER).alias(FIRST_ORDER),
        F.max(F.struct(LAST_ORDER, *fields)).alias("_last"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return folded.select(*keys, FIRST_ORDER, "_last.*", *summed)


def merge_latest_fields(
    stamped: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """One row per key, with the last present entry of each field."""
    lasts = (F.max(name).alias(name) for name in (LAST_ORDER, *fields))
    return stamped.groupBy(*keys).agg(F.min(FIRST_ORDER).alias(FIRST_ORDER), *lasts)


def unpack_ordered_fields(stamped: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Plain values again, and ``field_orders`` to tell where each came from."""
    orders = F.struct(*(F.col(f"{name}.order").alias(name) for name in fields))
    return stamped.withColumns(
        {name: F.col(f"{name}.value") for name in fields} | {FIELD_ORDERS: orders}
    )


def merge_latest(
    rows: DataFrame, keys: Sequence[str], order: Column, fields: Sequence[str]
) -> DataFrame:
    """Per key, the last present value of each field by a non-null order, with the columns of ``unstamp_fields``.

    Orders and values are kept apart here, so numeric fields in a numeric order are merged by hashing, without a sort.
    """
    orders = {name: F.when(_is_present(rows, name), order) for name in fields}
    merged = rows.groupBy(*keys).agg(
        F.min(order).alias(FIRST_ORDER),
        F.max(order).alias(LAST_ORDER),
        *(F.max_by(name, at).alias(name) for name, at in orders.items()),
        *(F.max(at).alias(f"_{name}_order") for name, at in orders.items()),
    )
    field_orders = F.struct(*(F.col(f"_{name}_order").alias(name) for name in fields))
    return merged.select(
        *keys, FIRST_ORDER, LAST_ORDER, *fields, field_orders.alias(FIELD_ORDERS)
    )


def replace_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    fields: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Per key, the fields of the last row, nulls included."""
    return merge_latest_rows(with_row_order(rows, order), keys, fields, summed)
