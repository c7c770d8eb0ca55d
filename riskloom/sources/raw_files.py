"""Text file I/O: read raw application lines, and write and read typed CSV."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.applicant import FIELDS_SCHEMA
from riskloom.sources import files
from riskloom.sources.tables import read_repartitioned, table_path

INGESTED_SCHEMA = f"line_id bigint, {FIELDS_SCHEMA}, target int"

# Codes may contain commas, quotes, line breaks and padding, and must round-trip unchanged.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless text files. Line ids are unique, and stable for a given set of files."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name AS file_name",
        "value AS line",
    )


def read_application_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``application_lines``, falling back to text files in ``raw``, then in ``folder``."""
    if files.exists(spark, table_path(folder, "application_lines")):
        return read_repartitioned(spark, folder, "application_lines")
    raw_path = f"{folder}/raw"
    return read_text_lines(spark, raw_path if files.exists(spark, raw_path) else folder)


def write_ingested(rows: DataFrame, folder: str) -> None:
    """Write typed applications as CSV with a header."""
    rows.write.csv(f"{folder}/applications.csv", **_CSV_FORMAT)


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV output of :func:`write_ingested`."""
    reader = spark.read.schema(INGESTED_SCHEMA).options(multiLine=True, mode="FAILFAST")
    return reader.csv(f"{folder}/applications.csv", **_CSV_FORMAT)
