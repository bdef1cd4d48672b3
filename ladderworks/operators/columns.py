"""Projection helpers that depend on a DataFrame's schema or on Catalyst optimizer behaviour."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, in the requested order."""
    present = set(df.columns)
    return [name for name in columns if name in present]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst inlines a projected expression into every filter that references it, but never inlines generator output.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def explode_variants(variants: Iterable[dict[str, Column]]) -> Column:
    """Return a generator column that explodes each row into one row per variant, with that variant's named columns."""
    return F.inline(
        F.array(
            *(
                F.struct(*(value.alias(name) for name, value in variant.items()))
                for variant in variants
            )
        )
    )
