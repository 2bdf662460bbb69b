"""Write outputs as headed CSV or JSON records into versioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from latelens.sources.versioned import latest_version, new_version_path

# Text keeps its outer blanks, and a quoted empty field differs from a missing value.
CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "", "escape": '"', "quoteAll": "false",
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Spark's reader can't give back empty text as such; it puts this in its place.
EMPTY_TEXT = "\u0001empty\u0001"
# Rows in a CSV file; one file with line breaks in its fields is read by one task.
CSV_FILE_ROWS = 500_000


def write_output(df: DataFrame, path: str, fmt: str) -> str:
    """Write df as headed CSV (gzip files) or JSON records to a new folder; return its path."""
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        w.options(**CSV_OPTIONS, emptyValue='""', maxRecordsPerFile=CSV_FILE_ROWS, compression="gzip").csv(path)
    elif fmt == "json":
        w.option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV output with a declared schema, columns matched by header name."""
    return with_empty_text(spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=EMPTY_TEXT, multiLine=True)
                           .option("enforceSchema", "false").csv(path))


def with_empty_text(df: DataFrame) -> DataFrame:
    """Put empty text back where the CSV reader left its mark."""
    return df.select(*(F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
                       if f.dataType == StringType() else F.col(f.name) for f in df.schema.fields))


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def export_csv(df: DataFrame, target: str) -> str:
    """Write df as a headed CSV (no index column) that replaces the previous output."""
    return write_output(df, new_version_path(target), "csv")


def export_json_records(df: DataFrame, target: str) -> str:
    """Write one JSON object per row with null fields kept, replacing the previous output."""
    return write_output(df, new_version_path(target), "json")


def current_output(spark: SparkSession, target: str) -> str:
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no complete output under {target}")
    return path
