"""Retention analyses of subscribers: how long they stay, the journeys they share and what they are worth.

Input: the ``subscriptions`` change log, as in :mod:`bizlens.plans.subscriptions`. Each report first
reduces it to one row per customer (a customer has a handful of events), then to counts whose number
depends on the plans and the calendar only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import date_lit, months_between_whole
from bizlens.operators import output_root, write_table
from bizlens.plans.subscriptions import CHURN, HORIZON, PAID_PLANS, PLAN_PERIOD_MONTHS, PLAN_PRICES
from bizlens.sources import read_table

PATTERN_ROWS = "pattern STRING, length INT, customers BIGINT, churned BIGINT"


def survival(subs: DataFrame, data_end: dt.date = HORIZON) -> DataFrame:
    """Share of subscribers left after each number of days, per first paid plan (Kaplan-Meier).

    A subscriber's day 0 is their first date with a paid plan, the smallest plan id if there are
    several. They churn on the first churn event from then on; a later return changes nothing. Those
    who never churn count as at risk until ``data_end`` and then drop out without lowering the
    share, which a plain ratio of churned to all subscribers would get wrong.

    One row per plan and day with churn: ``at_risk`` is the number still observed on that day,
    ``survival`` the product of ``1 - churned / at_risk`` over the days so far.
    """
    paid = F.when(F.col("plan_id").isin(*PAID_PLANS), F.struct("start_date", "plan_id"))
    per_customer = (
        subs.where(F.col("start_date") <= date_lit(data_end))
        .groupBy("customer_id")
        .agg(
            F.min(paid).alias("first"),
            F.collect_set(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).alias("exits"),
        )
        .where(F.col("first").isNotNull())
    )
    start = F.col("first.start_date")
    exit_date = F.array_min(F.filter("exits", lambda d: d >= F.col("first.start_date")))
    per_day = (
        per_customer.select(F.col("first.plan_id").alias("plan_id"), start.alias("start"), exit_date.alias("exit"))
        .groupBy("plan_id", F.datediff(F.coalesce("exit", date_lit(data_end)), "start").alias("day"))
        .agg(F.count(F.lit(1)).alias("left"), F.count("exit").alias("churned"))
    )
    by_plan = Window.partitionBy("plan_id")
    at_risk = F.sum("left").over(by_plan.orderBy(F.desc("day")))
    kept = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_plan.orderBy("day"))
    return (
        per_day.withColumn("at_risk", at_risk)
        .where(F.col("churned") > 0)
        .select("plan_id", "day", "at_risk", "churned", kept.alias("survival"))
    )


def distinct_journeys(subs: DataFrame) -> DataFrame:
    """Every distinct sequence of plans (``journey``) with the number of customers who took it.

    Events are ordered by start date, then plan id; repeated rows are one event.
    """
    steps = F.sort_array(F.collect_set(F.struct("start_date", "plan_id")))
    return (
        subs.groupBy("customer_id").agg(steps.alias("steps"))
        .groupBy(F.col("steps.plan_id").alias("journey"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def journey_patterns(subs: DataFrame, path: str, min_share: float = 0.01) -> DataFrame:
    """Plan sequences that at least ``min_share`` of all customers went through, gaps allowed.

    Grows patterns plan by plan. Behind each pattern stand the rests of the journeys after its first
    occurrence, so a longer pattern only reads the rests of the shorter one, and equal rests are one
    row with a count. A pattern that is too rare is dropped with its rests, since no longer one can
    be more frequent. The rests of each length are written under ``path``.

    ``churned`` counts customers whose journey ends with churn, ``share`` is not rounded.
    """
    counts = [F.sum("customers").alias("customers"), F.sum("churned").alias("churned")]
    rests = write_table(distinct_journeys(subs).select(
        F.lit("").alias("pattern"),
        F.col("journey").alias("rest"),
        "customers",
        F.when(F.element_at("journey", -1) == CHURN, F.col("customers")).otherwise(0).cast("bigint").alias("churned"),
    ), f"{path}/rests")
    everyone = rests.agg(F.sum("customers")).first()[0] or 0
    least = F.lit(Decimal(str(min_share)) * everyone)
    found = subs.sparkSession.createDataFrame([], PATTERN_ROWS)
    length = 0
    while not rests.isEmpty():
        length += 1
        grown = (
            rests.select("*", F.explode(F.array_distinct("rest")).alias("plan"))
            .select(
                F.concat_ws(">", F.nullif("pattern", F.lit("")), "plan").alias("pattern"),
                F.slice("rest", F.array_position("rest", F.col("plan")).cast("int") + 1, F.size("rest")).alias("rest"),
                "customers", "churned",
            )
            .groupBy("pattern", "rest").agg(*counts)
        )
        grown = write_table(grown, f"{path}/rests")
        frequent = grown.groupBy("pattern").agg(*counts).where(F.col("customers") >= least)
        found = found.union(frequent.select("pattern", F.lit(length), "customers", "churned"))
        rests = grown.where(F.size("rest") > 0).join(frequent.select("pattern"), "pattern", "left_semi")
    return found.select(
        "pattern", "length", "customers", (F.col("customers") / F.lit(everyone)).alias("share"), "churned"
    )


def monthly_steps(subs: DataFrame, data_end: dt.date = HORIZON) -> DataFrame:
    """How often customers on one plan at a month end were on which plan at the next.

    Returns ``plan_id``, ``next_plan`` and ``steps``. A plan that covers k month ends gives k - 1 steps
    to itself and one to the next plan that covers any, so months are counted, not listed.
    """
    order = Window.partitionBy("customer_id").orderBy("start_date")
    until = F.coalesce(F.lead("start_date").over(order), date_lit(data_end + dt.timedelta(days=1)))
    held = (
        subs.where(F.col("start_date") <= date_lit(data_end))
        .groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
        .withColumn("ends", months_between_whole(until, F.col("start_date")))
        .where(F.col("ends") > 0)
        .withColumn("next_plan", F.lead("plan_id").over(order))
    )
    step = lambda plan, n: F.struct(plan.alias("next_plan"), n.cast("bigint").alias("n"))
    steps = F.array(step(F.col("plan_id"), F.col("ends") - 1), step(F.col("next_plan"), F.lit(1)))
    return (
        held.select("plan_id", F.inline(steps))
        .where(F.col("next_plan").isNotNull() & (F.col("n") > 0))
        .groupBy("plan_id", "next_plan").agg(F.sum("n").alias("steps"))
    )


def _monthly_fees() -> dict[int, Fraction]:
    return {plan: Fraction(PLAN_PRICES[plan]) / months for plan, months in PLAN_PERIOD_MONTHS.items()}


def absorbed_value(
    steps: Mapping[int, Mapping[int, int]], fees: Mapping[int, Fraction], end: int = CHURN
) -> dict[int, Fraction | None]:
    """What is still earned from each state of a chain until it reaches ``end``.

    ``steps`` counts the observed steps between states. A state is worth, on average over its steps,
    the fee of the next state plus what that one is worth. States are eliminated one by one: each is
    replaced by where it leads, which is exact with fractions. None for states that can get stuck.
    """
    def reached(state: int) -> set[int]:
        seen, todo = set(), [state]
        while todo:
            here = todo.pop()
            if here not in seen:
                seen.add(here)
                todo += steps.get(here, ()) if here != end else ()
        return seen

    sound = [s for s in steps if s != end and all(end in reached(r) for r in reached(s))]
    gain, share = {}, {}
    for state in sound:
        total = sum(steps[state].values())
        share[state] = {other: Fraction(n, total) for other, n in steps[state].items()}
        gain[state] = sum(part * fees.get(other, 0) for other, part in share[state].items())

    def replace(state: int, gone: int) -> None:
        part = share[state].pop(gone, 0)
        gain[state] += part * gain[gone]
        for other, p in share[gone].items():
            share[state][other] = share[state].get(other, 0) + part * p

    for gone in sound:
        leave = 1 - share[gone].pop(gone, 0)  # a state that stays repeats its gain until it leaves
        gain[gone] /= leave
        share[gone] = {other: p / leave for other, p in share[gone].items()}
        for state in sound:
            if state != gone:
                replace(state, gone)
    return {s: gain[s] if s in gain else None for s in steps if s != end}


def expected_value(subs: DataFrame, data_end: dt.date = HORIZON) -> DataFrame:
    """Revenue still to be expected from a customer on each plan until they churn.

    Customers are followed from month end to month end; a month on a plan earns its monthly fee. The
    counts of steps between plans are one row per pair of plans, and the values follow from them on
    the driver. ``expected_revenue`` is NULL where customers can end on a plan that nobody leaves.
    """
    steps: dict[int, dict[int, int]] = {}
    for plan, after, n in monthly_steps(subs, data_end).collect():
        steps.setdefault(plan, {})[after] = n
    values = absorbed_value(steps, _monthly_fees())
    rows = [(p, sum(steps[p].values()), None if v is None else float(v)) for p, v in sorted(values.items())]
    return subs.sparkSession.createDataFrame(rows, "plan_id INT, steps BIGINT, expected_revenue DOUBLE")


# ---------------------------------------------------------------------------------------------
# Jobs: read the raw table from a data directory and run one analysis.


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def subs_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival(_subs(spark, data_dir))


def subs_journey_patterns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return journey_patterns(_subs(spark, data_dir), f"{output_root(spark, out_dir)}/subs_journey_patterns")


def subs_expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_value(_subs(spark, data_dir))
