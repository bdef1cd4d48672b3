"""Hot key detection and salted joins for skewed data.

A table is modelled as equal-sized *buckets*, several per task. A key is hot if its rows exceed one bucket. Hot keys
are detected from a sample whose size depends on the cluster rather than the data. The sample only affects how work
is distributed, never the results.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderworks.session import task_count

BUCKETS_PER_TASK = 8
SAMPLES_PER_BUCKET = 24
MAX_SHARES = 20_000
# At about 50 bytes per row of ids in Spark's hash table, this keeps a broadcast within 50 MB.
MAX_BROADCAST_IDS = 1_000_000
_SALT = "_salt"


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict of any size as a single literal; ``F.lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def draw_sample(rows: DataFrame, sample_size: int, row_count: int) -> list[tuple]:
    """Collect about ``sample_size`` random rows, or all rows if ``row_count`` is smaller."""
    if not row_count:
        return []
    return [
        tuple(row)
        for row in rows.sample(min(1.0, sample_size / row_count), seed=0).collect()
    ]


def _bucket_count(rows: DataFrame) -> int:
    return min(BUCKETS_PER_TASK * task_count(rows.sparkSession), MAX_SHARES)


def sample_for_buckets(rows: DataFrame, row_count: int | None = None) -> list[tuple]:
    """Sample about ``SAMPLES_PER_BUCKET`` rows per bucket. Pass ``row_count`` to avoid an extra scan."""
    return draw_sample(
        rows,
        SAMPLES_PER_BUCKET * _bucket_count(rows),
        rows.count() if row_count is None else row_count,
    )


def estimate_hot_key_buckets(sample: Sequence[tuple]) -> dict[int, int]:
    """Estimate the bucket count for each hot key hash in the sample's first column, most frequent first."""
    counts = Counter(row[0] for row in sample).most_common()
    return {
        key: -(-count // SAMPLES_PER_BUCKET)
        for key, count in counts
        if count > SAMPLES_PER_BUCKET
    }


def _hot_key_buckets_from_counts(counts: DataFrame) -> dict[int, int]:
    """Like ``estimate_hot_key_buckets``, but computed from key hashes and their row counts ``n``."""
    ((row_count,),) = counts.agg(F.sum("n")).collect()
    bucket_size = max((row_count or 0) // _bucket_count(counts), SAMPLES_PER_BUCKET)
    buckets_by_key: Counter[int] = Counter()
    for key, count in counts.filter(F.col("n") > bucket_size).collect():
        buckets_by_key[key] += -(-count // bucket_size)
    return dict(buckets_by_key.most_common())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join skewed ``rows`` to a ``lookup`` table of any size that has few rows per key.

    Rows with a hot key (which may be null) are salted by their ``spread_by`` columns to distribute them across
    tasks, and only the lookup rows for hot keys are replicated. If ``rows`` is expensive to compute, pass a cheaper
    DataFrame with a similar key distribution as ``sample_from``. Pass ``counts`` (the keys and their row counts
    ``n``) to skip sampling.
    """
    key_hash = F.xxhash64(*keys)
    if counts is None:
        buckets_by_key = estimate_hot_key_buckets(
            sample_for_buckets(
                (rows if sample_from is None else sample_from).select(key_hash)
            )
        )
    else:
        buckets_by_key = _hot_key_buckets_from_counts(counts.select(key_hash, "n"))
    if not buckets_by_key:
        return rows.join(lookup, list(keys), how)
    bucket_map = F.map_from_arrays(
        collection_literal(list(buckets_by_key), "array<bigint>"),
        collection_literal([*buckets_by_key.values()], "array<int>"),
    )
    num_salts = F.when(
        key_hash.isin(list(buckets_by_key)), bucket_map[key_hash]
    ).otherwise(1)
    salted_rows = rows.withColumn(_SALT, F.pmod(F.hash(*spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if ``keys`` is empty. Keys must not be null.

    Uses ``salted_join`` because a window would send all rows of a hot key to one task.
    """
    totals = rows.groupBy(*keys).agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items())).alias(
            "_totals"
        )
    )
    if keys:
        joined = salted_join(rows, totals, keys, spread_by=spread_by)
    else:
        joined = rows.withColumn("_totals", totals.scalar())
    return joined.select(*rows.columns, "_totals.*")
