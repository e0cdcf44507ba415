"""The seven raw feeds: declared schemas, readers and blanking.

Source systems export every business column as text, exactly as typed
upstream, so every business column is declared ``StringType`` and nothing
is inferred. ``loaded_at`` is the landing timestamp of a row and is kept as
a timestamp where a feed has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replenish.config import NA_TOKENS
from replenish.functions.text import blank_missing


def _schema(columns: list[str], landed: bool) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if landed:
        fields.append(T.StructField("loaded_at", T.TimestampType(), True))
    return T.StructType(fields)


FEED_SCHEMAS: dict[str, T.StructType] = {
    "uniform_issues": _schema(
        ["issue_id", "employee_id", "item", "size", "region_code", "issue_date", "quantity"], True),
    "uniform_returns": _schema(
        ["return_id", "employee_id", "item", "size", "region_code", "return_date", "reason",
         "quantity"], True),
    "inventory_snapshots": _schema(
        ["snapshot_id", "snapshot_date", "region_code", "item", "size", "stock_qty"], True),
    "employees": _schema(
        ["employee_id", "name", "role", "region_code", "hire_date", "is_active"], False),
    "lead_times": _schema(
        ["lt_id", "region_code", "item", "supplier", "lead_time_days", "valid_from", "valid_to"],
        False),
    "regions": _schema(["region_code", "region_name", "country", "cluster"], False),
    "sizes": _schema(["size_code", "size_label", "sort_order", "notes"], False),
}
FEED_NAMES = tuple(FEED_SCHEMAS)

#: Tables that planners keep by hand; they are read where a job needs them.
PLANNING_SCHEMAS: dict[str, T.StructType] = {
    "unit_costs": _schema(["cost_id", "item", "size", "unit_cost", "valid_from"], False),
    "headcount_plan": _schema(["region_code", "current_employees", "planned_employees"], False),
}


def feed_path(source_dir: str, name: str) -> str:
    """Location of a feed's Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed from Parquet with its declared schema."""
    schema = (FEED_SCHEMAS | PLANNING_SCHEMAS)[name]
    df = spark.read.schema(schema).parquet(feed_path(source_dir, name))
    return df.select(*schema.fieldNames())


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw feed from delimited text with a header, as declared strings.

    Such files carry no ``loaded_at``. Quoted fields may contain delimiters,
    doubled quotes and line breaks; an empty field reads as NULL and is blanked
    later like any other missing value.
    """
    columns = [f for f in FEED_SCHEMAS[name].fields if f.name != "loaded_at"]
    return (spark.read.schema(T.StructType(columns))
            .option("header", True).option("escape", '"').option("enforceSchema", False)
            .option("multiLine", True).option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def blank_feed(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Blank every string column: NULL and NA tokens become ''.

    Rows are neither dropped nor merged and other text keeps its case,
    padding and accents.
    """
    cols = [
        blank_missing(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def blanked_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw feed as every job reads it: declared schema, blanked."""
    return blank_feed(read_feed(spark, source_dir, name))
