"""Exact Jaccard similarity self-join of documents on their word shingles.

The corpus is pruned in stages, none of which introduces false negatives:

1. Deduplicate identical texts.
2. Drop texts with too many corpus-unique shingles to reach the threshold. This eliminates most of a corpus.
3. Apply prefix filtering: two similar texts must share one of their shortest inverted lists, so those lists assign
   each text to a few candidate groups (*neighbourhoods*).
4. Run DivideSkip on each neighbourhood. Large neighbourhoods are searched block by block, and then only the texts
   that may still be missing a link are probed against the other blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderworks.llm._batches import (
    to_list_array,
    iter_chunks,
    from_list_array,
    map_texts,
    run_offsets,
    mix64,
    use_small_batches,
    normalise_text,
)
from ladderworks.llm._divide_skip import (
    build_inverted_lists,
    verify_candidate_pairs,
    find_spanning_edges,
)
from ladderworks.llm._joins import (
    assign_block,
    explode_block_ids,
    semi_join_ids,
    explode_block_pairs,
    find_connected_components,
    anti_join_ids,
)
from ladderworks.llm._shingles import build_shingle_sets
from ladderworks.operators.skew import salted_join, with_group_totals
from ladderworks.session import materialize

BLOCK_TEXTS = 256
_BLOCK_SHINGLES = 1_000_000
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_SHARED_KEY = 0
_SHINGLE_COUNTS_SCHEMA = "doc_ids array<bigint>, sizes array<int>"


def _assign_canonical_ids(texts: DataFrame) -> DataFrame:
    """Return each id's text ``digest``, ``bytes``, count of ``rows`` and smallest id with that text (``original``)."""
    by_id = texts.select(
        "doc_id",
        F.struct(F.unhex(F.sha2("text", 256)), F.octet_length("text")).alias("text"),
    )
    by_id = by_id.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.count("*").alias("rows")
    )
    by_id = materialize(
        by_id.select("doc_id", "rows", "text.*").toDF(
            "doc_id", "rows", "digest", "bytes"
        )
    )
    return materialize(
        with_group_totals(by_id, ["digest"], ["doc_id"], original=F.min("doc_id"))
    )


def _deduplicate_texts(texts: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Return one row per distinct text, keyed by its canonical id."""
    is_canonical = F.col("doc_id") == F.col("original")
    is_repeated = F.col("rows") > 1
    unique_texts = anti_join_ids(
        texts, canonical_ids.filter(~is_canonical | is_repeated).select("doc_id")
    )
    repeated_ids = canonical_ids.filter(is_canonical & is_repeated).select(
        "doc_id", "digest"
    )
    if repeated_ids.isEmpty():
        return unique_texts
    repeated_texts = semi_join_ids(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))), repeated_ids
    )
    return unique_texts.unionByName(repeated_texts.select("doc_id", "text").distinct())


def _cap_hot_shingles(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Cap each shingle at two postings, enough to mark it as shared, so that hot shingles cannot skew a bucket.

    Excess postings only need to be counted, so they are bucketed by document id and rekeyed to ``_SHARED_KEY``.
    """
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    positions = np.arange(len(hashes))
    first, last = np.empty((2, len(hashes)), np.int64)
    first[codes[::-1]], last[codes] = positions[::-1], positions
    excess = np.flatnonzero((positions != first[codes]) & (positions != last[codes]))
    rekeyed = hashes.copy()
    rekeyed[excess] = mix64(doc_ids[excess].view(np.uint64)) << 32 | _SHARED_KEY
    return rekeyed


def _count_shingles(texts: DataFrame, shingle_size: int, num_buckets: int) -> DataFrame:
    """Return ``n_shingles`` for each non-blank text, and a lower bound on how many are unique to it (``own``).

    This is the only stage that shuffles every shingle, so they are packed into arrays of 32-bit keys per bucket id.
    A hash collision can only make a shingle look shared, and later stages remove those false positives.
    """

    def sort_by_bucket(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        packed = np.sort(
            ((hashes >> 32) * num_buckets >> 32 << 32).view(np.int64)
            | np.arange(len(hashes))
        )
        return packed >> 32, packed % 2**32

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, offsets = build_shingle_sets(chunk["text"], shingle_size)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
            hashes = _cap_hot_shingles(hashes, doc_ids)
            bucket_ids, order = sort_by_bucket(hashes)
            doc_ids = doc_ids[order]
            doc_offsets = run_offsets(bucket_ids, doc_ids)
            bucket_offsets = run_offsets(bucket_ids)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[bucket_offsets[:-1]],
                    "doc_ids": to_list_array(
                        doc_ids[doc_offsets[:-1]],
                        np.searchsorted(doc_offsets, bucket_offsets),
                    ),
                    "sizes": to_list_array(
                        np.diff(doc_offsets).astype(np.int32),
                        np.searchsorted(doc_offsets, bucket_offsets),
                    ),
                    "keys": to_list_array(
                        hashes.astype(np.int32)[order], bucket_offsets
                    ),
                }
            )

    def count_unique_shingles(bucket: pa.Table) -> pa.Table:
        doc_ids, sizes, keys = (
            from_list_array(bucket[name])[0] for name in ("doc_ids", "sizes", "keys")
        )
        postings = keys.astype(np.int64) << 32
        postings |= np.repeat(np.arange(len(doc_ids), dtype=np.int32), sizes)
        postings.sort()
        doc_indices, keys = postings.view(np.int32).reshape(-1, 2).T
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_unique = is_boundary[:-1] & is_boundary[1:] & (keys != _SHARED_KEY)
        unique_counts = np.bincount(
            doc_indices[is_unique], minlength=len(doc_ids)
        ).astype(np.int32)
        bucket_ids, order = sort_by_bucket(mix64(doc_ids.view(np.uint64)))
        offsets = run_offsets(bucket_ids)
        columns = {"doc_ids": doc_ids, "sizes": sizes, "own": unique_counts}
        return pa.table(
            {
                "bucket": bucket_ids[offsets[:-1]],
                **{
                    name: to_list_array(columns[name][order], offsets)
                    for name in columns
                },
            }
        )

    def sum_by_document(bucket: pa.Table) -> pa.Table:
        doc_ids, sizes, unique_counts = (
            from_list_array(bucket[name])[0] for name in ("doc_ids", "sizes", "own")
        )
        doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        sizes, unique_counts = (
            np.bincount(doc_indices, counts).astype(np.int64)
            for counts in (sizes, unique_counts)
        )
        return pa.table({"doc_id": doc_ids, "n_shingles": sizes, "own": unique_counts})

    use_small_batches(texts.sparkSession)
    by_shingle = texts.mapInArrow(
        partition_shingles, f"bucket bigint, {_SHINGLE_COUNTS_SCHEMA}, keys array<int>"
    ).groupBy("bucket")
    by_doc = by_shingle.applyInArrow(
        count_unique_shingles,
        f"bucket bigint, {_SHINGLE_COUNTS_SCHEMA}, own array<int>",
    ).groupBy("bucket")
    return materialize(
        by_doc.applyInArrow(
            sum_by_document, "doc_id bigint, n_shingles bigint, own bigint"
        )
    )


def _materialize_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    def hash_shingles(chunk: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(chunk, shingle_size)
        return to_list_array(hashes.view(np.int64), offsets)

    shingles = map_texts(texts.sparkSession, "text", hash_shingles, "array<bigint>")
    return materialize(texts.select("doc_id", shingles.alias("shingles")))


def _build_neighbourhoods(
    shingle_sets: DataFrame, threshold_pct: int, block_texts: int
) -> DataFrame:
    """Assign texts to neighbourhoods (``hood``) and blocks so that any two similar texts share a neighbourhood.

    Uses prefix filtering. With inverted lists ordered by length, the first list that two similar texts share must
    leave enough lists in each text to cover the required overlap. Each list in that prefix assigns its text to the
    neighbourhood keyed by the list's smallest document id.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    postings = shingle_sets.select("doc_id", size, F.explode("shingles").alias("key"))
    list_stats = (
        postings.groupBy("key")
        .agg(F.count("*").alias("length"), F.min("doc_id").alias("hood"))
        .filter("length > 1")
    )
    shared_postings = salted_join(postings, list_stats, ["key"], spread_by=["doc_id"])
    shared_postings = shared_postings.groupBy("doc_id", "size", "length", "hood").agg(
        F.count("*").alias("n")
    )
    suffix_size = F.sum("n").over(
        Window.partitionBy("doc_id").orderBy(F.desc("length"), F.desc("hood"))
    )
    prefixes = shared_postings.withColumn("reach", suffix_size).filter(
        100 * F.col("reach") >= threshold_pct * F.col("size")
    )
    # The smaller text of a pair must share a larger fraction of its shingles. If no member can, there are no pairs.
    can_be_smaller = F.bool_or(
        (100 + threshold_pct) * F.col("reach") >= 2 * threshold_pct * F.col("size")
    )
    members = materialize(
        prefixes.groupBy("doc_id", "size", "hood").agg(
            can_be_smaller.alias("can_be_smaller")
        )
    )
    members = with_group_totals(
        members,
        ["hood"],
        ["doc_id"],
        has_pairs=F.bool_or("can_be_smaller") & (F.count("*") > 1),
        blocks=F.ceil(
            F.greatest(F.count("*") / block_texts, F.sum("size") / _BLOCK_SHINGLES)
        ),
    )
    block = assign_block("doc_id", F.col("blocks")).alias("block")
    return materialize(
        members.filter("has_pairs").select(
            "hood", "doc_id", "can_be_smaller", block, "blocks"
        )
    )


def _find_component_edges(
    tiles: DataFrame, shingle_sets: DataFrame, group_keys: list[str], threshold_pct: int
) -> DataFrame:
    """Find edges between components by searching ``doc_id, component, asks`` rows grouped by ``group_keys``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        node_attrs = (tile[name].to_numpy() for name in ("component", "asks"))
        edges = np.array(
            [
                *find_spanning_edges(
                    *from_list_array(tile["shingles"]), *node_attrs, threshold_pct
                )
            ],
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    return (
        tiles.join(shingle_sets, "doc_id")
        .groupBy(*group_keys)
        .applyInArrow(find_tile_edges, "one bigint, other bigint")
    )


def _build_cross_block_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a multi-block neighbourhood with each batch of probe texts (``asks``).

    Every missing edge has an endpoint outside the largest component, and an endpoint that can be the smaller text.
    Probing with either set is therefore sufficient, so the one with fewer texts is used.
    """
    multi_block = members.filter("blocks > 1").join(components, "doc_id", "left")
    multi_block = materialize(
        multi_block.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_sizes = multi_block.groupBy("hood", "blocks", "component")
    component_sizes = component_sizes.agg(
        F.count("*").alias("n"), F.count_if("can_be_smaller").alias("smaller")
    )
    num_outside = F.sum("n") - F.max("n")
    num_smaller = F.sum("smaller")
    neighbourhoods = component_sizes.groupBy("hood").agg(
        F.when(
            num_outside <= num_smaller,
            F.max_by("component", F.struct("n", "component")),
        ).alias("largest"),
        F.ceil(F.max("blocks") * F.least(num_outside, num_smaller) / F.sum("n")).alias(
            "batches"
        ),
    )
    candidates = salted_join(
        multi_block,
        neighbourhoods.filter("batches > 0"),
        ["hood"],
        spread_by=["doc_id"],
    )
    indexed = candidates.withColumns(
        {"batch": explode_block_ids(F.col("batches")), "asks": F.lit(False)}
    )
    probes = candidates.filter(
        F.coalesce(F.col("component") != F.col("largest"), "can_be_smaller")
    ).withColumns(
        {
            "block": explode_block_ids(F.col("blocks")),
            "batch": assign_block("doc_id", F.col("batches")),
            "asks": F.lit(True),
        }
    )
    return indexed.unionByName(probes).select(
        "hood", "block", "batch", "doc_id", "component", "asks"
    )


def _assign_components(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id, component`` for every text with at least one link."""
    blocks = members.select(
        "hood",
        "block",
        "doc_id",
        F.col("doc_id").alias("component"),
        F.lit(True).alias("asks"),
    )
    components = find_connected_components(
        _find_component_edges(blocks, shingle_sets, ["hood", "block"], threshold_pct),
        "doc_id",
        "component",
    )
    tiles = materialize(_build_cross_block_tiles(members, components))
    if tiles.isEmpty():
        return components
    edges = materialize(
        _find_component_edges(
            tiles, shingle_sets, ["hood", "block", "batch"], threshold_pct
        )
    )
    return (
        components
        if edges.isEmpty()
        else find_connected_components(edges.union(components), "doc_id", "component")
    )


def _count_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    canonical_ids: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Return ``doc_id, n_links`` per distinct text, counting its exact duplicates and all copies of similar texts.

    Pairs are aggregated within each task and never shuffled. A pair that occurs in several neighbourhoods is counted
    only in the one with the lowest id.
    """

    def count_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        hood_id, left_block, right_block = (part.as_py() for part in key)
        doc_ids, copy_counts, block_ids = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "block")
        )
        candidate_mask = np.outer(block_ids == left_block, block_ids == right_block)
        if left_block == right_block:
            candidate_mask = np.triu(candidate_mask, 1)
        hood_ids, offsets = from_list_array(tile["hoods"])
        lower_indices = np.flatnonzero(hood_ids < hood_id)
        for row, inverted_lists in enumerate(
            build_inverted_lists(
                hood_ids[lower_indices], np.searchsorted(lower_indices, offsets)
            )
        ):
            for seen_rows, _ in inverted_lists:
                candidate_mask[row, seen_rows] = False
        adjacency = verify_candidate_pairs(
            *from_list_array(tile["shingles"]), candidate_mask, threshold_pct
        )
        link_counts = adjacency @ copy_counts + copy_counts @ adjacency
        return pa.table({"doc_id": doc_ids, "links": link_counts}).filter(
            link_counts > 0
        )

    copy_counts = canonical_ids.groupBy(F.col("original").alias("doc_id")).agg(
        F.count("*").alias("copies")
    )
    neighbourhoods = members.groupBy("doc_id").agg(
        F.collect_list("hood").alias("hoods")
    )
    tiles = explode_block_pairs(
        members.join(shingle_sets, "doc_id")
        .join(neighbourhoods, "doc_id")
        .join(copy_counts, "doc_id")
    )
    tile_counts = tiles.groupBy("hood", "first", "second").applyInArrow(
        count_tile_links, "doc_id bigint, links bigint"
    )
    with_exact_duplicates = tile_counts.union(
        copy_counts.select("doc_id", F.col("copies") - 1)
    )
    return with_exact_duplicates.groupBy("doc_id").agg(F.sum("links").alias("n_links"))


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold_pct: int = 80,
    shingle_size: int = 5,
    block_texts: int = BLOCK_TEXTS,
    count_links: bool = False,
) -> DataFrame:
    """Group near-duplicate ``doc_id, text`` rows and return ``doc_id, n_shingles, component_id`` per document.

    A document's shingles are its distinct n-grams of ``shingle_size`` words; a shorter document is a single shingle.
    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. Two documents
    are linked when their Jaccard similarity is at least ``threshold_pct`` percent (inclusive). ``component_id`` is the
    smallest id in the document's connected component, including its own.

    Cost is linear in the size of a group of exact or near duplicates. A task searches at most about twice
    ``block_texts`` texts at once, and fewer if they are very long; this setting does not affect the results.

    ``count_links`` adds ``n_links``, the exact number of other documents directly linked to each one. This compares
    every pair of distinct near duplicates, in block pairs, so its cost is quadratic in the group size.

    Null or blank texts have no shingles and no links. Rows with a null id are dropped. Rows that share an id are
    treated as one document, using the text with the smallest SHA-256. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), normalise_text("text").alias("text")
    ).filter("doc_id IS NOT NULL")
    canonical_ids = _assign_canonical_ids(texts)
    distinct_texts = _deduplicate_texts(texts, canonical_ids)
    text_bytes = (
        canonical_ids.filter("doc_id = original").agg(F.sum("bytes")).first()[0] or 0
    )
    num_buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    shingle_counts = _count_shingles(distinct_texts, shingle_size, num_buckets)
    candidates = shingle_counts.filter(
        100 * (F.col("n_shingles") - F.col("own"))
        >= threshold_pct * F.col("n_shingles")
    )
    shingle_sets = _materialize_shingle_sets(
        semi_join_ids(distinct_texts, candidates.select("doc_id")), shingle_size
    )
    members = _build_neighbourhoods(shingle_sets, threshold_pct, block_texts)

    results = shingle_counts.join(
        _assign_components(members, shingle_sets, threshold_pct), "doc_id", "left"
    )
    if count_links:
        results = results.join(
            _count_links(members, shingle_sets, canonical_ids, threshold_pct), "doc_id"
        )
    results = results.withColumn(
        "component", F.coalesce("component", "doc_id")
    ).withColumnRenamed("doc_id", "original")
    return salted_join(
        canonical_ids, results, ["original"], "left", spread_by=["doc_id"]
    ).select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 80, shingle_size: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Rows with a null id are kept, and rows that share an id are kept or dropped together.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, threshold_pct, shingle_size)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return anti_join_ids(docs, materialize(duplicate_ids)).to(docs.schema)
