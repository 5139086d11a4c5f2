"""Write tables as CSV and read them back without altering free-text fields."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feira.sources.versions import VersionedFolder

# RFC 4180 quoting. Spark's defaults would escape quotes with a backslash and trim whitespace.
_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

LINE_END = "\n"

# Files with multiline fields are not splittable, so cap their size.
RECORDS_PER_FILE = 1_000_000


def add_timestamp_suffix(name: str, run_time: datetime) -> str:
    """Append the run timestamp to ``name``, e.g. ``reviews_20180904_063000``."""
    return f"{name}_{run_time:%Y%m%d_%H%M%S}"


def write_csv(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write UTF-8 CSV with a header to a new folder. Nulls and empty strings both become empty fields."""
    writer = df.write.options(
        **_FORMAT, lineSep=LINE_END, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(folder)


def replace_csv(df: DataFrame, path: str) -> str:
    """Publish ``df`` as the current version of the CSV output at ``path`` and return the version's folder."""
    with VersionedFolder(df.sparkSession, path).publish() as folder:
        write_csv(df, folder)
    return folder


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_sep: str | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read well-formed CSV with a header. Without a schema, column types are inferred or left as strings.

    Without ``line_sep``, Spark detects the line separator and may also rewrite line breaks inside quoted fields.
    """
    reader = spark.read.options(
        **_FORMAT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(
        path,
        schema=schema,
        inferSchema=infer_types and schema is None,
        lineSep=line_sep,
    )
