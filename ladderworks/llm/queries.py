"""Queries that run the corpus operators on a directory of standard tables, replacing large outputs with digests."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.llm import bpe
from ladderworks.llm._batches import from_list_array
from ladderworks.llm.jaccard import find_near_duplicate_groups
from ladderworks.llm.language import fit_languages
from ladderworks.llm.packing import pack
from ladderworks.llm.pii import DETECTORS
from ladderworks.llm.sanitise import sanitise
from ladderworks.llm.tables import read_corpus, resolve_vocabulary_path
from ladderworks.llm.token_files import TokenFiles
from ladderworks.llm.top_k import quantise, top_k
from ladderworks.llm.toxicity import fit_toxicity
from ladderworks.llm.vector_dedup import near_duplicates
from ladderworks.session import work_folder


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a quarter of the labels for evaluation."""
    docs = read_corpus(spark, sf_dir, "documents")
    is_held_out = _in_fold(4, 2)
    model = fit_toxicity(
        docs, read_corpus(spark, sf_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links, duplicate group and keep flag at a cosine similarity threshold of 0.95."""
    return near_duplicates(read_corpus(spark, sf_dir, "embeddings"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those spans, and all sanitised spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_corpus(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by quantised inner product, excluding itself."""
    vectors = quantise(read_corpus(spark, sf_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack(
        read_corpus(spark, sf_dir, "documents"),
        resolve_vocabulary_path("word_bpe_49k.json"),
        end_id=2,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, length and checksum."""

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(id_lists)
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())],
            pa.int64(),
        )

    files = TokenFiles(spark, work_folder(spark, "tokens"))
    files.write(
        read_corpus(spark, sf_dir, "documents"),
        resolve_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    docs = read_corpus(spark, sf_dir, "documents")
    is_held_out = _in_fold(3, 1)
    predictions = fit_languages(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_corpus(spark, sf_dir, "documents"),
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"),
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
