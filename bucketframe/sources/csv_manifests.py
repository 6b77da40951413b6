"""Export and import listings as standard CSV files, preserving every key exactly on a round trip."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from bucketframe.sources.scratch import save_with_metrics

log = logging.getLogger(__name__)

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
RECORDS_PER_FILE = 2_000_000

# Use RFC 4180 quoting and disable Spark's default whitespace trimming. Nulls are written as
# empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Spark writes only millisecond precision by default. Set this on write only: the default parser
# already handles this format, and is faster than an explicit pattern.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class IncompleteManifestError(ValueError):
    """Raised when a loaded manifest's row count does not match the expected count."""


@dataclass(frozen=True)
class LoadedManifest:
    """A manifest's parsed `rows`, with the raw text of any corrupt records in `unreadable`."""

    rows: DataFrame
    unreadable: DataFrame
    n_rows: int
    n_unreadable: int


def export_manifest(df: DataFrame, output_dir: str) -> int:
    """Write `df` as CSV files to a new directory and return the row count."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("n_rows")).write
    writer.options(
        **_CSV_OPTIONS,
        timestampFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(output_dir)
    return observation.get["n_rows"]


def import_manifest(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    table_path: str,
    expected_rows: int | None = None,
) -> LoadedManifest:
    """Load CSV files into a new Parquet table, validating the row count if `expected_rows` is given."""
    # The reader treats any field equal to `nullValue` as null, even if quoted. With a random sentinel,
    # only unquoted empty fields are read as null. `charToEscapeQuoteEscaping` must be set explicitly,
    # because it defaults to NUL and the reader would then drop NUL characters.
    reader = spark.read.schema(f"{schema}, unreadable string").options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        charToEscapeQuoteEscaping='"',
        columnNameOfCorruptRecord="unreadable",
    )
    is_valid = isnull("unreadable")
    records_df, metrics = save_with_metrics(
        reader.csv(input_dir),
        table_path,
        n_rows=count_if(is_valid),
        n_unreadable=count_if(~is_valid),
    )
    log.info(
        "loaded %(n_rows)d manifest rows; %(n_unreadable)d records were unreadable",
        metrics,
    )
    if expected_rows not in (None, metrics["n_rows"]):
        raise IncompleteManifestError(
            f"expected {expected_rows} rows but loaded {metrics['n_rows']}; "
            f"the {metrics['n_unreadable']} unreadable records are in {table_path}"
        )
    return LoadedManifest(
        records_df.where(is_valid).drop("unreadable"),
        records_df.where(~is_valid).select("unreadable"),
        **metrics,
    )
