"""Corpus table schemas and readers, plus the null and duplicate handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ifnull,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from bucketframe.llm.joins import bloom_anti_join
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize
from bucketframe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", greatest: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep, for each key, the row with the largest value in the `greatest` column.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    non_null_df = df.where(col(key).isNotNull())
    duplicate_keys = (
        non_null_df.groupBy(key).count().where(col("count") > 1).select(key)
    )
    if duplicate_keys.isEmpty():
        return non_null_df
    duplicate_keys = materialize(duplicate_keys, "repeated-ids")
    row_struct = struct(*(non_null_df[f"`{name}`"] for name in non_null_df.columns))
    duplicates_df = skew_safe_join(
        non_null_df.select(col(key).alias("id"), row_struct.alias("row")),
        duplicate_keys.toDF("id"),
        ["id"],
        "left_semi",
    )
    deduplicated_df = duplicates_df.groupBy("id").agg(
        max_by("row", struct(col("row")[greatest], to_json("row"))).alias("row")
    )
    return bloom_anti_join(non_null_df, duplicate_keys, key).unionByName(
        materialize(deduplicated_df.select("row.*"), "merged-rows")
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` with one row per ID (see `deduplicate_by_key`), treating null text as empty."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return ifnull(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("data")


def to_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return `doc_id` and a 0/1 `label`. Nulls are dropped, and conflicting labels resolve to 1."""
    binary_labels = labels.select(
        col("doc_id").cast("long"),
        (col(column).cast("int") > 0).cast("int").alias("label"),
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def uniform(*columns: Column | str, seed: int) -> Column:
    """Hash the columns and seed to a uniform value in the open interval (0, 1) that is stable across retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(2**52)
