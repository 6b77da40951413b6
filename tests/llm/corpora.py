"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bucketframe.llm.corpus import SCHEMAS
from tests.support import make_arrow_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept spans start end row id word bits size n key rank label data count term position copies quality "
    "kind chars host path anchor first weight component_id"
).split()

# Texts that every operator must handle, with IDs that the tests do not otherwise use.
EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "?!"),
    (9005, "É 𝔘 \0 İ ß"),
    (None, "no id"),
]


def make_corpus_df(spark, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition corpus DataFrame with extra columns that collide with internal column names."""
    rows = spark.createDataFrame(
        make_arrow_table(rows, SCHEMAS[table_name])
    ).repartition(3)
    return rows.withColumns(
        {
            column: lit("extra")
            for column in CONFLICTING_COLUMNS
            if column not in rows.columns
        }
    )


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return make_corpus_df(spark, "documents", rows)


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each ID to its text, dropping null IDs and keeping the maximum text per ID as the operators do."""
    texts: dict[int, str] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)]


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, n_words, alphabet))


def write_corpus(output_dir, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    os.makedirs(output_dir, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            os.path.join(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                os.path.join(data_dir, f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()
