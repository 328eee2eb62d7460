"""Bank planning: how long deposits stay, active customers of any period, storage forecasts and moves.

Input: the ledger and the node register, as in :mod:`bizlens.plans.bank`. As there, ledger rows are
first reduced to one row per customer and day or month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import year_month
from bizlens.operators import broadcast_if_small, output_root, tasks_for, write_table
from bizlens.operators.storage import SNAPSHOT, complete_folders, new_snapshot_id
from bizlens.plans.bank import counted_ledger, customer_storage
from bizlens.sources import read_table

PERIODS = (1, 7, 30, 90, 365)
#: Logarithm of the counters in a sketch: 16,384 of them keep the standard error under 0.9 %.
SKETCH_SIZE = 14
SUMMARY = "txn_date DATE, customers BINARY"
#: Weights tried when a forecast is fitted.
WEIGHTS = tuple(k / 10 for k in range(1, 10))
FEWEST_MONTHS = 6
#: Width of the id ranges in which customers of equal storage are ranked.
BLOCK = 100_000


def deposit_age(txns: DataFrame) -> DataFrame:
    """How long deposited money stays before it is taken out, the oldest deposits first.

    Count a customer's money in units, in the order of deposit and in the order of withdrawal: unit k
    in is unit k out. The running totals of both sides cut this line into pieces, and every piece has
    one deposit date and one date out, those of the next totals at or above it. So both sides are
    merged in one pass over a customer's days, without pairing deposits with withdrawals.

    One row per customer, ``deposit_date`` and ``out_date`` that share units, with their ``amount`` and
    the ``days`` between (below 0 where a deposit repaid an overdraft). Money still there has no
    ``out_date``, overdrafts never repaid have no ``deposit_date``.

    Few rows share a customer and day, so adding up before the shuffle would hold nearly all rows of a
    task in memory. Rows are dealt out first, into more partitions the larger the ledger is.
    """
    tasks = tasks_for(txns)
    dealt = lambda rows, *keys: rows.repartition(tasks, *keys) if tasks else rows
    # Negative amounts are no valid ledger rows.
    ledger = counted_ledger(txns.where(F.col("txn_amount") >= 0))
    inward = F.when(F.col("amount") > 0, F.col("amount")).otherwise(0)
    outward = F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0)
    so_far = Window.partitionBy("customer_id").orderBy("txn_date")
    daily = dealt(ledger, "customer_id", "txn_date").groupBy("customer_id", "txn_date").agg(
        F.sum(inward).cast("bigint").alias("put"), F.sum(outward).cast("bigint").alias("taken")
    )
    days = (
        dealt(daily, "customer_id")
        .withColumn("all_put", F.sum("put").over(so_far))
        .withColumn("all_taken", F.sum("taken").over(so_far))
    )
    day, none = F.col("txn_date"), F.lit(None).cast("date")
    mark = lambda total, put, taken: F.struct(total.alias("total"), put.alias("put_on"), taken.alias("taken_on"))
    marks = F.array_compact(F.array(
        F.when(F.col("put") > 0, mark(F.col("all_put"), day, none)),
        F.when(F.col("taken") > 0, mark(F.col("all_taken"), none, day)),
    ))
    totals = days.select("customer_id", F.inline(marks))
    down = Window.partitionBy("customer_id").orderBy(F.desc("total"))
    next_above = lambda c: F.last(c, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0))
    pieces = totals.select(
        "customer_id",
        next_above("put_on").alias("deposit_date"),
        next_above("taken_on").alias("out_date"),
        (F.col("total") - F.lead("total", 1, 0).over(down)).alias("amount"),
    )
    # Where both sides reach the same total, the second of the two rows has both dates and the amount.
    return pieces.where(F.col("amount") > 0).withColumn("days", F.datediff("out_date", "deposit_date"))


# ---------------------------------------------------------------------------------------------
# Active customers of any period


def record_activity(txns: DataFrame, path: str) -> None:
    """Store one summary of the active customers for every date in ``txns`` under ``path``.

    A summary is a sketch of the distinct customers, some kilobytes however many there are. Rows that
    arrive later are recorded the same way: they add to the summaries of their own dates only, and
    recording a row again changes nothing.
    """
    sketch = F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE))
    txns.groupBy("txn_date").agg(sketch.alias("customers")).write.parquet(f"{path}/{SNAPSHOT}={new_snapshot_id()}")


def recorded_activity(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one per date."""
    folders = complete_folders(spark, path, f"{SNAPSHOT}=*")
    stored = spark.read.schema(SUMMARY).parquet(*folders) if folders else spark.createDataFrame([], SUMMARY)
    return stored.groupBy("txn_date").agg(F.hll_union_agg("customers").alias("customers"))


def active_customers(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Distinct active customers of the last 1, 7, 30, ... days of every date, from daily summaries.

    Sketches can overlap without counting anybody twice. So summaries of 2, 4, 8, ... days are built
    by joining two halves, and two of those cover any period. All of it works on one row per date.
    """
    by_date = Window.orderBy("date")
    join = lambda a, b: F.coalesce(F.hll_union(a, b), a, b)
    reach = summaries.agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
    dates = reach.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("date")
    )
    table = dates.join(summaries.withColumnRenamed("txn_date", "date"), "date", "left").withColumnRenamed("customers", "span")
    span, counts = 1, {}
    for days in sorted(periods):
        while span * 2 <= days:
            table = table.withColumn("span", join(F.col("span"), F.lag("span", span).over(by_date)))
            span *= 2
        covered = F.col("span") if days == span else join(F.col("span"), F.lag("span", days - span).over(by_date))
        counts[days] = f"in_{days}"
        table = table.withColumn(counts[days], F.coalesce(F.hll_sketch_estimate(covered), F.lit(0)).cast("bigint"))
    rows = F.array(*(F.struct(F.lit(d).alias("days"), F.col(c).alias("customers")) for d, c in counts.items()))
    return table.select(F.col("date").alias("period_end"), F.inline(rows))


# ---------------------------------------------------------------------------------------------
# Storage of the coming months


def _smoothed(series: Column, a: Column, b: Column) -> Column:
    """Level, trend and summed squared errors after a series of three or more values."""
    state = lambda level, trend, errors: F.struct(level.alias("level"), trend.alias("trend"), errors.alias("errors"))

    def step(s: Column, y: Column) -> Column:
        ahead = s["level"] + s["trend"]
        level = a * y + (1 - a) * ahead
        miss = y - F.greatest(ahead, F.lit(0.0))
        return state(level, b * (level - s["level"]) + (1 - b) * s["trend"], s["errors"] + miss * miss)

    start = state(F.get(series, F.lit(1)), F.get(series, F.lit(1)) - F.get(series, F.lit(0)), F.lit(0.0))
    return F.aggregate(F.slice(series, F.lit(3), F.size(series)), start, step)


def storage_forecast(storage: DataFrame, months: int = 3) -> DataFrame:
    """Forecast of every region's storage, with the error it would have made on the last months.

    ``storage`` has ``month`` (first day), ``region_id`` and ``storage``, any number of rows each. A
    series runs from the region's first month to the last of all, with 0 where it has none. Level and
    trend are smoothed exponentially; the weights that predict each next month best are kept, ties by
    the smaller. Regions with fewer than six months give no forecast.

    The fit is a fold over the series inside a projection, one row per region and pair of weights.
    """
    per_month = (
        storage.where(F.col("region_id").isNotNull())
        .groupBy("region_id", "month").agg(F.sum("storage").cast("double").alias("storage"))
    )
    last = storage.agg(F.max("month")).scalar()
    known = F.map_from_entries(F.collect_list(F.struct("month", "storage")))
    spans = per_month.groupBy("region_id").agg(known.alias("known"), F.min("month").alias("first")).select(
        "region_id", "known", F.sequence("first", last, F.expr("interval 1 month")).alias("months")
    )
    series = spans.where(F.size("months") >= FEWEST_MONTHS).select(
        "region_id",
        F.element_at("months", -1).alias("last"),
        F.transform("months", lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0.0))).alias("series"),
    )
    weights = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in WEIGHTS for b in WEIGHTS))
    before = F.slice("series", F.lit(1), F.size("series") - months)

    def fit(values: Column, name: str) -> Column:
        """The smoothed state under the best weights."""
        return F.min(F.struct(
            _smoothed(values, F.col("a"), F.col("b"))["errors"].alias("errors"), "a", "b",
            _smoothed(values, F.col("a"), F.col("b")).alias("state"),
        )).alias(name)

    ahead = lambda state, h: F.greatest(state["level"] + h * state["trend"], F.lit(0.0))
    steps = F.sequence(F.lit(1), F.lit(months))
    misses = F.transform(
        steps, lambda h: F.abs(F.get("series", F.size("series") - months + h - 1) - ahead(F.col("held.state"), h))
    )
    return (
        series.select("*", F.inline(weights))
        .groupBy("region_id", "last", "series").agg(fit(F.col("series"), "all"), fit(before, "held"))
        .withColumn("error", F.aggregate(misses, F.lit(0.0), lambda total, m: total + m) / months)
        .select("region_id", "last", "all", "error", F.explode(steps).alias("h"))
        .select(
            "region_id",
            year_month(F.add_months("last", F.col("h"))).alias("year_month"),
            ahead(F.col("all.state"), F.col("h")).alias("storage"),
            "error",
        )
    )


# ---------------------------------------------------------------------------------------------
# Even storage on the nodes of a region


def node_rebalance(storage: DataFrame, nodes: DataFrame) -> DataFrame:
    """The fewest customers to move to other nodes of their region so that no node is overfull.

    ``storage`` has one row per customer with ``region_id``, ``node_id`` and ``storage`` (0 or more);
    ``nodes`` lists the nodes of every region, also empty ones. A node may hold its even share of the
    region's storage plus the largest customer. A fuller one gives up its largest customers, ties by
    smaller id, until it is within that limit.

    The plan is made on a histogram, one row per node and size of customer. Movers of a region are
    laid end to end by size, and so is the room that its emptier nodes have up to their even share; a
    mover goes where it begins. The last one on a node can exceed the share by its own size only,
    which the limit allows. Customers then only need their rank among those of equal size, which is
    counted over blocks of ids, so that very many of one size do not meet in one task.
    """
    sizes = storage.groupBy("region_id", "node_id", "storage").agg(F.count(F.lit(1)).alias("n"))
    held = sizes.groupBy("region_id", "node_id").agg(
        F.sum(F.col("storage") * F.col("n")).alias("held"), F.max("storage").alias("largest")
    )
    region = Window.partitionBy("region_id")
    loads = (
        nodes.select("region_id", "node_id").distinct().join(held, ["region_id", "node_id"], "left")
        .select("region_id", "node_id", F.coalesce("held", F.lit(0)).alias("held"), F.coalesce("largest", F.lit(0)).alias("largest"))
        .withColumn("nodes", F.count(F.lit(1)).over(region))
        .withColumn("total", F.sum("held").over(region))
        .withColumn("limit", F.max("largest").over(region) + F.expr("total div nodes"))
        # Room up to the even share, times the number of nodes to keep it whole
        .withColumn("room", F.greatest(F.col("total") - F.col("held") * F.col("nodes"), F.lit(0)))
        .withColumn("room_end", F.sum("room").over(region.orderBy("node_id")))
    )
    full = loads.where(F.col("held") > F.col("limit")).select(
        "region_id", "node_id", "nodes", (F.col("held") - F.col("limit")).alias("excess")
    )
    from_largest = Window.partitionBy("region_id", "node_id").orderBy(F.desc("storage"))
    earlier = from_largest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("excess") - F.coalesce(F.sum(F.col("storage") * F.col("n")).over(earlier), F.lit(0))
    leaving = (
        sizes.join(broadcast_if_small(full), ["region_id", "node_id"])
        .withColumn("left", left)
        .where(F.col("left") > 0)
        .withColumn("movers", F.least("n", F.expr("(left + storage - 1) div storage")))
    )
    line = region.orderBy("node_id", F.desc("storage")).rowsBetween(Window.unboundedPreceding, -1)
    leaving = leaving.select(
        "region_id", "node_id", "storage", "movers", "nodes",
        F.coalesce(F.sum(F.col("storage") * F.col("movers")).over(line), F.lit(0)).alias("begin"),
    )
    rooms = loads.where(F.col("room") > 0).groupBy("region_id").agg(
        F.sort_array(F.collect_list(F.struct("room_end", F.col("node_id").alias("to_node")))).alias("rooms")
    )
    size = ["region_id", "node_id", "storage"]
    candidates = storage.join(broadcast_if_small(leaving), size).withColumn("block", F.floor(F.col("customer_id") / BLOCK))
    in_blocks = Window.partitionBy(*size).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = candidates.groupBy(*size, "block").agg(F.count(F.lit(1)).alias("n")).select(
        *size, "block", F.coalesce(F.sum("n").over(in_blocks), F.lit(0)).alias("before")
    )
    ranked = (
        candidates.groupBy(*size, "block", "movers", "nodes", "begin")
        .agg(F.sort_array(F.collect_list("customer_id")).alias("ids"))
        .join(before, [*size, "block"])
        .select(*size, "movers", "nodes", "begin", "before", F.posexplode("ids").alias("at", "customer_id"))
        .withColumn("rank", F.col("before") + F.col("at"))
        .where(F.col("rank") < F.col("movers"))
    )
    return (
        ranked.withColumn("place", (F.col("begin") + F.col("rank") * F.col("storage")) * F.col("nodes"))
        .join(broadcast_if_small(rooms), "region_id")
        .select(
            "customer_id", "region_id", F.col("node_id").alias("from_node"),
            F.get(F.filter("rooms", lambda r: r["room_end"] > F.col("place")), F.lit(0))["to_node"].alias("to_node"),
            F.col("storage").cast("bigint").alias("storage"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Jobs: read the raw tables from a data directory and run one analysis.


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions")


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_nodes")


def bank_deposit_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposit_age(_txns(spark, data_dir))


def bank_active_any_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily summaries of the ledger and answer every period from them."""
    path = f"{output_root(spark, out_dir)}/bank_active_any_period/{new_snapshot_id()}"
    record_activity(_txns(spark, data_dir), path)
    return active_customers(recorded_activity(spark, path))


def bank_storage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_forecast(customer_storage(_txns(spark, data_dir), _nodes(spark, data_dir)))


def bank_node_rebalance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the last month's storage per customer and plan the moves on it."""
    storage = customer_storage(_txns(spark, data_dir), _nodes(spark, data_dir))
    last = storage.agg(F.max("month")).scalar()
    current = storage.where((F.col("month") == last) & F.col("node_id").isNotNull()).select(
        "customer_id", "region_id", "node_id", "storage"
    )
    stored = write_table(current, f"{output_root(spark, out_dir)}/bank_customer_storage")
    return node_rebalance(stored, _nodes(spark, data_dir))
