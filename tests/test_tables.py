"""Published tables: written over earlier copies, split in one pass, and read back whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlens.operators import read_current, write_split, write_table
from bizlens.plans import delivery, subscriptions, tables
from bizlens.sources import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_connection


def test_write_table_replaces_the_earlier_copy(spark, scratch_dir):
    path = f"{scratch_dir}/replace"
    write_table(spark.range(10), path)
    again = write_table(spark.range(3), path)
    assert sorted(r.id for r in again.collect()) == [0, 1, 2]
    assert sorted(r.id for r in read_current(spark, path).collect()) == [0, 1, 2]
    # nothing is deleted: the earlier snapshot is still there
    assert spark.read.parquet(path).select("snapshot").distinct().count() == 2


def test_split_tolerates_an_empty_side(spark, scratch_dir):
    df = spark.range(5)
    kept, rest = write_split(df, f"{scratch_dir}/split", F.col("id") >= 0, "ok", "bad")
    assert kept.count() == 5 and rest.count() == 0


def test_rating_checks_write_valid_rows_and_a_quarantine(spark, tmp_path_factory):
    # Every row here is made up for the test, including the comments.
    data = tmp_path_factory.mktemp("ratings")
    rows = [(1, 10, 5, None), (2, 11, 9, None), (3, 12, None, "x" * 60), (4, 13, 1, "  ok  ")]
    spark.createDataFrame(rows, "rating_id BIGINT, order_id BIGINT, rating INT, comment STRING") \
        .write.parquet(str(data / "order_ratings.parquet"))
    out = str(data / "out")
    got = delivery.delivery_validate_ratings(spark, str(data), out)
    assert {r.rating_id: r.is_valid for r in got.collect()} == {1: True, 2: False, 3: False, 4: True}
    quarantine = spark.read.parquet(f"{out}/order_ratings_checked/snapshot=*/status=quarantine")
    assert sorted(r.rating_id for r in quarantine.collect()) == [2, 3]


def test_payments_table_is_stored_per_year(spark, tmp_path_factory):
    data = tmp_path_factory.mktemp("subs")
    rows = [(1, 0, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 1, 8))]
    spark.createDataFrame(rows, "customer_id BIGINT, plan_id INT, start_date DATE") \
        .write.parquet(str(data / "subscriptions.parquet"))
    out = str(data / "out")
    first = subscriptions.subs_payments(spark, str(data), out).count()
    second = subscriptions.subs_payments(spark, str(data), out).count()
    assert first == second == 12
    stored = spark.read.parquet(f"{out}/subs_payments")
    assert stored.select("year").distinct().collect()[0].year == 2020


def test_conform_fails_on_unreadable_values(spark):
    import pytest

    from bizlens.plans import tables

    good = spark.createDataFrame([("1", "2020-01-01")], "a STRING, b STRING")
    typed = tables.conform(good, "a INT, b DATE")
    assert typed.first().asDict() == {"a": 1, "b": dt.date(2020, 1, 1)}
    bad = spark.createDataFrame([("x", "2020-01-01")], "a STRING, b STRING")
    with pytest.raises(Exception):
        tables.conform(bad, "a INT, b DATE").collect()
    with pytest.raises(ValueError):
        tables.conform(good, "a INT, c DATE")


def test_scan_is_sorted(spark):
    from bizlens.plans import tables

    df = spark.createDataFrame([(3,), (1,), (2,)], "k INT")
    assert [r.k for r in tables.scan(df, ["k"]).collect()] == [1, 2, 3]


def test_an_empty_replacement_is_current_and_an_unfinished_one_is_not(spark, scratch_dir):
    path = f"{scratch_dir}/replaced"
    write_table(spark.range(5), path)
    write_table(spark.range(0), path)
    assert read_current(spark, path).count() == 0
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/snapshot=99990101"
    )
    assert read_current(spark, path).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_profile_matches_plain_counts(spark, dataset):
    folder = data_root() / dataset
    con = duck_connection(folder)
    wanted = []
    for table in SCHEMAS:
        rows, different = con.sql(
            f"SELECT (SELECT COUNT(*) FROM {table}), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))"
        ).fetchall()[0]
        for c, kind in zip(con.table(table).columns, con.table(table).types):
            shown = f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if str(kind) == "TIMESTAMP" else f"CAST({c} AS VARCHAR)"
            ends = ", ".join(f"(SELECT {shown} FROM (SELECT {f}({c}) AS {c} FROM {table}))" for f in ("MIN", "MAX"))
            counts = con.sql(f"SELECT COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}), {ends} FROM {table}").fetchall()[0]
            wanted.append((table, c, rows, rows - different, *counts))
    assert_same_rows(tables.table_profile(spark, str(folder)).collect(), wanted, dataset)


def test_profile_of_an_empty_table_lists_its_columns(spark):
    empty = spark.createDataFrame([], "id bigint, seen timestamp_ntz, ok boolean")
    assert sorted(map(tuple, tables.profile({"t": empty}).collect())) == [
        ("t", c, 0, 0, 0, 0, None, None) for c in ("id", "ok", "seen")
    ]


def test_profile_of_odd_rows(spark):
    # Every row here is made up for the test.
    at = dt.datetime(2020, 1, 1, 10)
    rows = [(-5, "", at, True), (-5, "", at, True), (9, "null", at.replace(microsecond=1), None), (10, None, None, False),
            (None, "é", None, None), (None, None, None, None), (None, None, None, None)]
    odd = spark.createDataFrame(rows, "row_count bigint, name string, seen timestamp_ntz, ok boolean").repartition(3)
    void = spark.createDataFrame([(None,), (None,)], "id int")
    assert sorted(map(tuple, tables.profile({"odd": odd, "void": void}).collect())) == [
        ("odd", "name", 7, 2, 3, 3, "", "é"),
        ("odd", "ok", 7, 2, 4, 2, "false", "true"),
        ("odd", "row_count", 7, 2, 3, 3, "-5", "10"),
        ("odd", "seen", 7, 2, 4, 2, "2020-01-01 10:00:00", "2020-01-01 10:00:00"),
        ("void", "id", 2, 1, 2, 0, None, None),
    ]


def test_profile_shuffles_each_value_in_one_form(spark):
    rows = spark.createDataFrame([(1, "a")], "id bigint, name string")
    plan = tables.profile({"t": rows})._jdf.queryExecution().optimizedPlan().toString()
    pairs = next(line for line in plan.splitlines() if "Generate inline" in line)
    assert pairs.count("cast(") <= 1 and "decimal" not in pairs and "t AS table_name" not in plan
