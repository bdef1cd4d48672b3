"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderworks.operators.skew import salted_join
from ladderworks.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Approximate number of edges that a task processes at a time.
EDGES_PER_CHUNK = 1_000_000


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    src, dst = edges.columns
    normalized = edges.select(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    )
    return materialize(normalized.where(F.col("low") != F.col("high")).distinct())


def _min_connected_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's connected component within a chunk of edges."""
    roots = np.arange(num_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _find_representatives(edges: DataFrame, num_chunks: int, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash that is reachable within a chunk of edges."""

    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if chunk := list(batches):
            endpoints = pa.concat_arrays(
                [batch[column] for column in ("low", "high") for batch in chunk]
            ).dictionary_encode()
            nodes = endpoints.dictionary
            hashes = pd.util.hash_array(
                nodes.to_numpy(zero_copy_only=False), categorize=False
            )
            priorities = pd.util.hash_array(hashes + np.uint64(seed)).view(np.int64)
            sort_order = np.argsort(priorities)
            ranks = np.argsort(sort_order)
            roots = sort_order[
                _min_connected_nodes(
                    ranks[endpoints.indices.to_numpy()].reshape(2, -1).T,
                    len(priorities),
                )[ranks]
            ]
            yield pa.record_batch(
                {"node": nodes, "lot": priorities[roots], "leader": nodes.take(roots)}
            )

    node_type = edges.dtypes[0][1]
    candidates = edges.repartition(num_chunks).mapInArrow(
        find_local_representatives, f"node {node_type}, lot bigint, leader {node_type}"
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))
    )


def _replace_with_representatives(
    df: DataFrame,
    column: str,
    representatives: DataFrame,
    spread_by: str,
    sample_from: DataFrame,
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmatched nodes unchanged."""
    lookup = representatives.toDF(column, "_leader")
    joined = salted_join(
        df, lookup, [column], "left", spread_by=[spread_by], sample_from=sample_from
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each non-isolated ``node`` of a two-column edge list with its component's representative (``leader``).

    Each round contracts every node into a nearby representative. This is expected to shrink each component by at
    least a constant factor, so even a long chain takes a logarithmic number of rounds, each on a smaller graph.
    Contraction ends when the edges fit in one chunk. The per-round mappings are then composed in reverse order.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while (num_chunks := edges.count() // edges_per_chunk + 1) > 1:
        representatives = _find_representatives(edges, num_chunks, seed=len(mappings))
        mappings.append(representatives)
        contracted = edges.withColumn("edge", F.xxhash64("low", "high"))
        for column in ("low", "high"):
            contracted = _replace_with_representatives(
                contracted, column, representatives, spread_by="edge", sample_from=edges
            )
        edges = _deduplicate_edges(contracted.drop("edge"))
    components = _find_representatives(edges, num_chunks, seed=len(mappings))
    for representatives in reversed(mappings):
        components = materialize(
            _replace_with_representatives(
                representatives,
                "leader",
                components,
                spread_by="node",
                sample_from=representatives,
            )
        )
    return components
