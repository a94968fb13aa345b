"""JSON Lines and CSV readers and writers, configured for lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}

# Spark reads any field equal to `nullValue` (by default the empty string) as null. With a sentinel
# that never occurs in the data, only unquoted empty fields are null and `""` stays an empty string.
_UNUSED_NULL_MARKER = "\0no value\0"

# Fields may contain newlines, so CSV files are not splittable and each is read by a single task.
ROWS_PER_CSV_FILE = 500_000


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files, failing on any record that does not match `schema`."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_TIMESTAMP_OPTIONS)
        .json(path)
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write `rows` as JSON Lines files to `path`, which must not already exist."""
    rows.write.options(**_TIMESTAMP_OPTIONS).json(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, strict: bool = True
) -> DataFrame:
    """Read CSV files, mapping columns by position and skipping each file's header.

    If `strict` is true, fail on any row that does not match `schema`. Otherwise missing fields
    are null and extra fields are ignored, which suits spreadsheets with ragged rows.
    """
    return (
        spark.read.schema(schema)
        .options(multiLine=True, nullValue=_UNUSED_NULL_MARKER, **_CSV_OPTIONS)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV files with headers to `path`, which must not already exist."""
    rows.write.options(maxRecordsPerFile=ROWS_PER_CSV_FILE, **_CSV_OPTIONS).csv(path)
