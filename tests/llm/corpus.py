"""Synthetic texts and helpers for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderworks.llm.tables import CORPUS_SCHEMAS
from tests.support import create_dataframe

# Synthetic languages, each with its own syllables for generating words.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu ta to ra ri ro".split(),
    "bb": "sch ung ber keit pf tz ach ein ö ü ge ver".split(),
    "cc": "пра ве ст ов ни ка до ль ще ую ми ро".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "x",
    "12 345 !!!",
    "twice the same text",
    "twice the same text",
    "It's  two   spaces,\n\n\nthree lines \n and a tab\there. I'll don't 'quote' ",
    "no break    wide 　\u0085 \x1c\x1f \x00nul ﻿mark",
    "Ça coûte 5 €, ΣΟΦΟΣ İstanbul é ́ 漢字 かな 👩‍👩‍👧 🎉",
    "<|endoftext|> <|startoftext|>",
    "a" * 3_000 + " " * 300 + "-" * 1_001,
    " ".join(f"word{i % 977}" for i in range(30_000)),
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate a text of ``num_words`` random words in the given synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame, using dict keys or zero-based list indices as IDs."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_dataframe(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("in the way") for name in col_names})


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
