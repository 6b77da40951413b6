"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bucketframe.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Omitted trailing columns are filled with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[table_name]))


def write_tables(folder, **tables: Iterable[tuple]) -> str:
    """Write every table in `SCHEMAS` to `folder` as Parquet. Omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            os.path.join(folder, f"{name}.parquet"),
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = os.path.join(data_dir, f"{name}.parquet")
            file_pattern = (
                os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            )
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a list of tuples."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates.

    If `expected` is a DataFrame or Arrow table, column names and types must also match.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(expected)
        expected = collect_rows(expected)
    actual_counts = Counter(map(_round_floats, collect_rows(actual)))
    expected_counts = Counter(map(_round_floats, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} lacking {missing[:3]}"


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in arrow_table.schema
    ]


def _round_floats(row: tuple) -> tuple:
    return tuple(
        round(value, 12) if isinstance(value, float) else value for value in row
    )


def append_crc32(data: bytes) -> bytes:
    """Return `data` with its big-endian CRC-32 checksum appended."""
    return data + zlib.crc32(data).to_bytes(4, "big")


def make_byte_sequence(size: int) -> bytes:
    return (bytes(range(256)) * (size // 256 + 1))[:size]


def make_valid_body(size: int) -> bytes:
    """Build a test object body of `size` bytes, including its checksum, without Spark."""
    return append_crc32(make_byte_sequence(size - 4))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns from a Parquet table without Spark."""
    return collect_rows(
        pq.read_table(
            os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
        )
    )


@contextmanager
def spark_settings(spark, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on this same DataFrame, it is the final AQE plan."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
