"""Incremental ledger reports on Structured Streaming.

The ledger is read as a file stream. A stateful streaming aggregation keeps one running aggregate
per key (per customer, or per customer and month) in the state store, and the checkpoint records
which files have been consumed. A stopped job therefore resumes without losing or double-counting
rows, and late rows simply update the aggregate of the key they belong to. Sums, counts and maxima
do not depend on arrival order, so the published result is the same however the input was split
into micro-batches.

Every micro-batch emits only the keys it changed (update mode), each with its full current value.
``foreachBatch`` appends those rows, tagged with the batch id, to the published table's change
log; nothing is rewritten or deleted. The table's current content is, for every key, its row
from the latest batch (:func:`current_rows`), an upsert applied on read. A batch re-run after a
failure appends the same values under the same batch id again, so it changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import month_start, year_month
from bizlens.operators.storage import complete_folders, new_snapshot_id, output_root, shared_dir
from bizlens.plans.bank import counted_ledger
from bizlens.sources.tables import SCHEMAS, table_path

# Keeps large keyed state on local disk instead of executor heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system (False if it cannot be
    asked, which streams the table as a single file)."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(p).isDirectory()
    except AttributeError:
        return False


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw table ``name`` of ``data_dir`` as a stream of new files.

    A table stored as a folder is streamed from that folder; a table stored as one file is
    streamed from ``data_dir`` with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)


def read_ledger_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ledger as a stream of new files."""
    return read_table_stream(spark, data_dir, "customer_transactions", max_files_per_trigger)


def balance_aggregates(ledger: DataFrame) -> DataFrame:
    """Running balance, row count and latest date per customer over counted rows."""
    return counted_ledger(ledger).groupBy("customer_id").agg(
        F.sum("amount").alias("balance"),
        F.count(F.lit(1)).alias("txns"),
        F.max("txn_date").alias("last_txn_date"),
    )


def monthly_aggregates(ledger: DataFrame) -> DataFrame:
    """Signed monthly total per customer over counted rows."""
    return (
        counted_ledger(ledger)
        .groupBy("customer_id", month_start(F.col("txn_date")).alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .select("customer_id", year_month(F.col("month")).alias("year_month"), "amount")
    )


BATCH = "_batch"
THROUGH = "through"
# Micro-batches between consolidated snapshots of a change log.
COMPACT_EVERY = 50


def append_changes(batch: DataFrame, table: str, batch_id: int) -> None:
    """Append one micro-batch's changed rows to the table's change log."""
    batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
        f"{table}/changes"
    )


def _latest_snapshot(spark: SparkSession, table: str, schema: str):
    """The newest completely written snapshot and the last batch it covers, or (None, None)."""
    covered = {
        int(folder.rsplit("/", 2)[1].removeprefix(f"{THROUGH}=")): folder
        for folder in complete_folders(spark, f"{table}/snapshots", f"{THROUGH}=*/*")
    }
    if not covered:
        return None, None
    through = max(covered)
    rows = spark.read.schema(schema).parquet(covered[through])
    return rows.withColumn(BATCH, F.lit(through).cast("bigint")), through


def current_rows(
    spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str], schema: str
) -> DataFrame:
    """Each key's latest row: the newest snapshot, updated by the changes logged after it.

    Every change file holds one batch id, so the filter on later batches lets Parquet skip the
    files already covered by the snapshot. Empty if nothing was written yet.
    """
    parts = []
    snapshot, through = _latest_snapshot(spark, table, schema)
    if snapshot is not None:
        parts.append(snapshot)
    try:
        changes = spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(f"{table}/changes")
        if through is not None:
            changes = changes.filter(F.col(BATCH) > through)
        parts.append(changes)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(
    spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str], schema: str,
    through: int,
) -> None:
    """Append a consolidated snapshot of the table as of batch ``through``.

    Nothing is removed: later reads start from this snapshot and skip the change files it
    covers. Each snapshot has a folder of its own and counts once its write is done, so one that
    was interrupted is never read, and a batch that runs again writes another.
    """
    current = current_rows(spark, table, keys, values, schema)
    current.write.parquet(f"{table}/snapshots/{THROUGH}={through}/{new_snapshot_id()}")


@contextmanager
def _state_store(spark: SparkSession, provider: str | None) -> Iterator[None]:
    """Start a query with ``provider`` as its state store, leaving the session as it was."""
    if not provider:
        yield
        return
    previous = spark.conf.get(_STATE_STORE_KEY, None)
    spark.conf.set(_STATE_STORE_KEY, provider)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_STATE_STORE_KEY)
        else:
            spark.conf.set(_STATE_STORE_KEY, previous)


def run_change_stream(
    aggregates: DataFrame,
    table: str,
    checkpoint: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: str,
    state_store: str | None = STATE_STORE,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Process every available input of ``aggregates``, log its changed rows in ``table`` and
    append a consolidated snapshot every ``compact_every`` batches."""
    spark = aggregates.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, table, keys, values, schema, batch_id)

    with _state_store(spark, state_store):
        query = (
            aggregates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(apply)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def table_locations(spark: SparkSession, name: str, data_dir: str, out_dir: str | None):
    """A stream's published table and its checkpoint, one per input and output location: the
    checkpoint remembers which files that table has seen."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    table = f"{output_root(spark, out_dir)}/{name}-{tag}"
    checkpoint = f"{shared_dir(spark)}/bizlens-streams/{name}-{hashlib.sha1(table.encode()).hexdigest()[:12]}"
    return table, checkpoint


BALANCE_SCHEMA = "customer_id BIGINT, balance BIGINT, txns BIGINT, last_txn_date DATE"
BALANCE_KEYS, BALANCE_VALUES = ["customer_id"], ["balance", "txns", "last_txn_date"]
MONTHLY_SCHEMA = "customer_id BIGINT, year_month STRING, amount BIGINT"
MONTHLY_KEYS, MONTHLY_VALUES = ["customer_id", "year_month"], ["amount"]


def balance_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_store: str | None = STATE_STORE,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Bring the current-balance table up to date with the ledger stream and return it."""
    aggregates = balance_aggregates(read_ledger_stream(spark, data_dir, max_files_per_trigger))
    run_change_stream(
        aggregates, table, checkpoint, BALANCE_KEYS, BALANCE_VALUES, BALANCE_SCHEMA,
        state_store, compact_every,
    )
    return current_rows(spark, table, BALANCE_KEYS, BALANCE_VALUES, BALANCE_SCHEMA)


def monthly_net_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_store: str | None = STATE_STORE,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Bring the monthly net table up to date with the ledger stream and return it."""
    aggregates = monthly_aggregates(read_ledger_stream(spark, data_dir, max_files_per_trigger))
    run_change_stream(
        aggregates, table, checkpoint, MONTHLY_KEYS, MONTHLY_VALUES, MONTHLY_SCHEMA,
        state_store, compact_every,
    )
    return current_rows(spark, table, MONTHLY_KEYS, MONTHLY_VALUES, MONTHLY_SCHEMA)


def bank_balance_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep every customer's current balance up to date from the ledger stream."""
    table, checkpoint = table_locations(spark, "bank_balance_stream", data_dir, out_dir)
    return balance_stream(spark, data_dir, table, checkpoint)


def bank_monthly_net_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the per-customer monthly net table incrementally from the ledger stream."""
    table, checkpoint = table_locations(spark, "bank_monthly_net_stream", data_dir, out_dir)
    return monthly_net_stream(spark, data_dir, table, checkpoint)
