"""Schemas and access helpers for training corpus tables and vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in ``CORPUS_SCHEMAS`` from ``<data_dir>/<table_name>.parquet``, using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the driver opens the file. Its contents are sent to the executors.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
