"""Load the logistics tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelens.schemas import LOGISTICS_TABLES, TABLE_SCHEMAS
from latelens.sources.sinks import CSV_OPTIONS, EMPTY_TEXT, with_empty_text


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Columns are found by name, never by position, so a file whose columns come
    in another order, or carry extra columns, still loads correctly; a missing
    column is an error.  Floating NaN becomes null, because Spark orders NaN
    above every number and it would otherwise pass '>' tests that a missing
    value must fail.
    """
    schema = TABLE_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks declared columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.dataType.typeName() == "double":
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one logistics table by name; an unknown name or missing table raises."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLE_SCHEMAS)}")
    # Parquet matches a supplied schema to the file's columns by name, so no
    # inference job is needed; spark.read raises PATH_NOT_FOUND when the table is absent.
    return conform(spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name)), name)


def load_csv_table(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """Read one logistics table from headed CSV, <csv_dir>/<name>.csv, with its declared columns and types.

    Columns are found by their header.  An unquoted empty field is null, a quoted one is empty text,
    and all other text stays as it is.  A missing file or column, or a value that doesn't fit its
    type, is an error.
    """
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLE_SCHEMAS)}")
    raw = with_empty_text(spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY_TEXT, multiLine=True).csv(
        f"{csv_dir.rstrip('/')}/{name}.csv"))
    missing = [f.name for f in TABLE_SCHEMAS[name].fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks declared columns {missing}")

    def typed(column: str, kind: str) -> Column:
        value = F.col(column).try_cast(kind)
        wrong = F.concat(F.lit(f"{name}.{column} is no {kind}: "), F.col(column))
        return F.when(F.col(column).isNotNull() & value.isNull(), F.raise_error(wrong)).otherwise(value)

    return conform(raw.select(*(typed(f.name, f.dataType.simpleString()).alias(f.name)
                                for f in TABLE_SCHEMAS[name].fields)), name)


def load_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five logistics tables by name; any missing table raises."""
    return {name: load_table(spark, data_dir, name) for name in LOGISTICS_TABLES}


def dataset_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its stored row count, computed by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("dataset_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_source_glob(data_dir: str, name: str) -> str:
    """Path pattern a file stream source can watch for a table.

    File stream sources list a directory or a glob; a glob that matches the
    table's file (or folder) works for either layout.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
