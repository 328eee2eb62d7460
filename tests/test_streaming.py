"""The streaming ledger tables survive stops and restarts and equal their batch versions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bizlens.plans import bank
from bizlens.streaming import ledger

LEDGER = "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT"


def _chunks(seed: int = 8):
    """Ledger rows in arrival order: dated batches, then late rows with earlier dates."""
    # Every row here is made up for the test, including names, comments and ids.
    rnd = random.Random(seed)
    types = ["deposit", "purchase", "withdrawal", " Deposit", "withdrawal ", None]
    chunks = []
    for month in range(1, 5):
        rows = []
        for _ in range(120):
            day = dt.date(2020, month, rnd.randint(1, 28))
            c = 4242 if rnd.random() < 0.3 else rnd.randint(1, 25)  # one busy customer
            rows.append((c, day, rnd.choice(types), None if rnd.random() < 0.02 else rnd.randint(0, 900)))
        chunks.append(rows)
    chunks.append([(c, dt.date(2020, 1, 3), "deposit", 50) for c in (1, 2, 4242)])  # late rows
    return chunks


def _write(spark, rows, path):
    spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(path)


def test_streams_resume_without_loss_or_double_counting(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = f"{work}/data"
    source = f"{data}/customer_transactions.parquet"
    chunks = _chunks()
    for rows in chunks[:2]:
        _write(spark, rows, source)
    kwargs = dict(max_files_per_trigger=1, compact_every=2)  # snapshots between the batches
    balances = ledger.balance_stream(spark, data, f"{work}/balances", f"{work}/ck_b", **kwargs)
    monthly = ledger.monthly_net_stream(spark, data, f"{work}/monthly", f"{work}/ck_m", **kwargs)
    assert balances.count() > 0 and monthly.count() > 0

    for rows in chunks[2:]:  # the job was stopped; more files arrive, late rows last
        _write(spark, rows, source)
    for _ in range(2):  # the second restart finds nothing new and must change nothing
        balances = ledger.balance_stream(spark, data, f"{work}/balances", f"{work}/ck_b", **kwargs)
        monthly = ledger.monthly_net_stream(spark, data, f"{work}/monthly", f"{work}/ck_m", **kwargs)

    snapshots = spark.read.parquet(f"{work}/balances/snapshots").select("through").distinct()
    assert snapshots.count() >= 2  # reads started from a consolidated snapshot

    everything = spark.createDataFrame([r for rows in chunks for r in rows], LEDGER)
    expected_monthly = sorted(bank.monthly_net(everything).collect())
    assert sorted(monthly.collect()) == expected_monthly
    counted = bank.counted_ledger(everything)
    expected_balances = sorted(
        tuple(r)
        for r in counted.groupBy("customer_id").agg(
            F.sum("amount"), F.count(F.lit(1)), F.max("txn_date")
        ).collect()
    )
    got = sorted((r.customer_id, r.balance, r.txns, r.last_txn_date) for r in balances.collect())
    assert got == expected_balances


def test_streams_over_an_empty_ledger_publish_empty_tables(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = f"{work}/data"
    spark.createDataFrame([], LEDGER).write.parquet(f"{data}/customer_transactions.parquet")
    balances = ledger.balance_stream(spark, data, f"{work}/balances", f"{work}/ck_b")
    monthly = ledger.monthly_net_stream(spark, data, f"{work}/monthly", f"{work}/ck_m")
    assert balances.count() == 0 and monthly.count() == 0
    assert monthly.columns == ["customer_id", "year_month", "amount"]


def test_an_interrupted_snapshot_is_not_read(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (["customer_id", "year_month"], ["amount"], ledger.MONTHLY_SCHEMA)
    rows = [(c, "2020-01", 10 * c) for c in range(1, 6)]
    ledger.append_changes(spark.createDataFrame(rows, ledger.MONTHLY_SCHEMA), table, 0)
    partial = spark.createDataFrame(rows[:2], ledger.MONTHLY_SCHEMA).write
    # Files without the marker of a finished write, as an interrupted commit leaves them.
    partial.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/snapshots/through=0/interrupted"
    )
    assert sorted(map(tuple, ledger.current_rows(spark, table, *args).collect())) == rows
    ledger.compact(spark, table, *args, 0)  # the batch runs again
    assert sorted(map(tuple, ledger.current_rows(spark, table, *args).collect())) == rows


def test_only_a_missing_change_log_counts_as_empty(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keys, values = ["customer_id", "year_month"], ["amount"]
    assert ledger.current_rows(spark, table, keys, values, ledger.MONTHLY_SCHEMA).count() == 0
    ledger.append_changes(spark.createDataFrame([(1, "2020-01", 5)], ledger.MONTHLY_SCHEMA), table, 0)
    with pytest.raises(AnalysisException, match="COLUMN_ALREADY_EXISTS"):
        ledger.current_rows(spark, table, keys, values, f"{ledger.MONTHLY_SCHEMA}, AMOUNT BIGINT")
