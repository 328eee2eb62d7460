"""Table preparation: scanning, loading into a declared schema and materialising results.

These are the steps that precede every analysis: read a table (optionally in a fixed order),
make sure its columns have the declared types, and store a result so that later jobs read it
instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from bizlens.operators import output_root, write_table
from bizlens.sources import SCHEMAS, read_table
from bizlens.sources.tables import table_path

LEDGER_ORDER = ("customer_id", "txn_date", "txn_type", "txn_amount")


def scan(df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """All rows of a table, sorted by ``order`` when given (a range-partitioned global sort)."""
    return df.orderBy(*order) if order else df


def conform(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Columns of ``schema``, in its order, each cast to its declared type.

    Casts follow ANSI rules, so a value that cannot be read as its type fails the load instead
    of turning into NULL. A column missing from ``df`` fails too.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in struct.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs, distinct values and range of every column, and the repeated rows of every table.

    Each table is reduced to its distinct rows with their counts, then all columns of all tables are
    counted in one pass over (column, value) pairs. A pair is all that is kept of a value, so it names
    its column by a number and holds the value in one form; the ends of a range are written as text
    last. Whole numbers, text, dates, times and booleans are supported.
    """

    def entry(position: int, name: str, kind: DataType) -> Column:
        whole = isinstance(kind, IntegralType)
        return F.struct(
            F.lit(position).alias("position"),
            F.when(F.col(name).isNotNull(), F.struct(  # orders as the value does, and tells values apart
                (F.col(name) if whole else F.lit(None)).cast("bigint").alias("number"),
                (F.lit(None) if whole else F.col(name)).cast("string").alias("text"),
            )).alias("value"),
        )

    def shown(end: str) -> Column:
        time = F.date_format(F.col(end)["text"].cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")
        return F.when(F.col("is_time"), time).otherwise(
            F.coalesce(F.col(end)["number"].cast("string"), F.col(end)["text"])
        ).alias(end)

    counted, names = None, []
    for table, df in tables.items():
        fields = df.schema.fields
        columns = [entry(i, f.name, f.dataType) for i, f in enumerate(fields, len(names))]
        names += [(i, table, f.name, "timestamp" in f.dataType.typeName()) for i, f in enumerate(fields, len(names))]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        own = rows.select("_copies", F.inline(F.array(*columns)))
        counted = own if counted is None else counted.union(own)
    found = (
        counted.groupBy("position", "value")
        .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
        .groupBy("position")
        .agg(
            F.sum("_rows").alias("row_count"),
            (F.sum("_rows") - F.sum("_distinct_rows")).alias("repeated_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("_rows"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    listed = found.sparkSession.createDataFrame(
        names, "position int, table_name string, column_name string, is_time boolean"
    )
    counts = ("row_count", "repeated_rows", "null_count", "distinct_count")
    return listed.join(found, "position", "left").select(
        "table_name", "column_name",
        *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts),  # an empty table
        shown("min_value"), shown("max_value"),
    )


def table_scan(
    spark: SparkSession,
    data_dir: str,
    name: str = "customer_transactions",
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """A raw table's rows in a fixed order (by default the ledger by customer and date)."""
    return scan(read_table(spark, data_dir, name), order)


def table_typed_load(
    spark: SparkSession, data_dir: str, name: str = "pizza_orders"
) -> DataFrame:
    """A raw table read as stored and conformed to its declared schema."""
    stored = spark.read.parquet(table_path(data_dir, name))
    return conform(stored, SCHEMAS[name])


def table_materialize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "runner_orders",
) -> DataFrame:
    """A table written over its stored copy and read back (a fresh copy per run)."""
    path = f"{output_root(spark, out_dir)}/{name}_copy"
    return write_table(read_table(spark, data_dir, name), path)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of all raw tables, as stored."""
    return profile({name: read_table(spark, data_dir, name) for name in SCHEMAS})
