"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. Its output is written
to Parquet and read back, so stages are never recomputed and do not depend on data cached on executors.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.llm.jaccard import drop_near_duplicates
from ladderworks.llm.language import fit_languages
from ladderworks.llm.packing import pack, assemble_sequences
from ladderworks.llm.sanitise import sanitise
from ladderworks.llm.tables import read_corpus, resolve_vocabulary_path
from ladderworks.llm.toxicity import fit_toxicity
from ladderworks.session import build_session, work_folder
from ladderworks.sources.stores import SnapshotStore


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the original row in a struct so that operators cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column.

    A document's own ``lang`` may be null or wrong. If every ``lang`` is null, only documents without letters are dropped.
    """
    return (
        fit_languages(docs)
        .identify(_wrap_original_row(docs))
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on the corpus's labelled examples. Null and empty texts are kept."""
    model = fit_toxicity(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return model.score(_wrap_original_row(docs)).filter("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first of each group. Documents with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that reveal it. Only the ``text`` and ``n_chars`` of affected documents change."""
    # Blank the nested copy of the text to avoid storing and shuffling it twice.
    wrapped = _wrap_original_row(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    n_chars = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
        F.col("row.n_chars")
    )
    masked_row = (
        F.col("row").withField("text", F.col("sanitised")).withField("n_chars", n_chars)
    )
    return sanitise(wrapped).select(masked_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and their positions in 4096-token sequences."""
    chunks = pack(docs, resolve_vocabulary_path("word_bpe_49k.json"), end_id=2)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def resume(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Run each stage that has no complete snapshot in the shared directory ``work``, and save its output there.

    Partial output from an interrupted stage is ignored. The directory must be used for only one corpus.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        store = SnapshotStore(spark, f"{work}/{name}")
        if not store.names():
            store.replace({"rows": stage(spark, docs, sf_dir)}, name)
        docs = store.read("rows")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving their output in the session's shared directory."""
    return resume(spark, sf_dir, work_folder(spark, "corpus"))


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder of corpus tables into padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results; name it again to resume a run",
    )
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    chunks = (
        resume(spark, args.tables, args.work) if args.work else run(spark, args.tables)
    )
    assemble_sequences(chunks, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
