"""Subscription analyses: journeys, churn, plan mix, upgrade timing, billing and base growth.

Input: ``subscriptions``, a change log where a row holds until the customer's next row. Plan
roles are parameters (defaults below). Exact repeated rows are one event, and a customer's events
are ordered by start date, then plan id. A customer's change log is short (a handful of events
per year), so per-customer windows here run over bounded groups; all the billing work is array
expansion inside projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import (
    date_lit,
    month_start,
    months_between_whole,
    round_ratio,
    share_pct,
    trunc_div,
    year_month,
)
from bizlens.operators import (
    anchored_dates,
    distinct_share,
    explode_drifting_dates,
    month_starts,
    output_root,
    period_growth,
    write_table,
)
from bizlens.sources import read_table

# Plan ids and names of the service's catalogue.
PLAN_NAMES: Mapping[int, str] = {
    0: "trial",
    1: "basic monthly",
    2: "pro monthly",
    3: "pro annual",
    4: "churn",
}
# Plan prices; trials are free and churn has no price.
PLAN_PRICES: Mapping[int, Decimal | None] = {
    1: Decimal("9.90"),
    2: Decimal("19.90"),
    3: Decimal("199.00"),
    4: None,
}
# Billing period in months of each paid plan.
PLAN_PERIOD_MONTHS: Mapping[int, int] = {1: 1, 2: 1, 3: 12}
TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
PAID_PLANS = (BASIC, PRO_MONTHLY, PRO_ANNUAL)
JOURNEY_IDS = (1, 2, 11, 13, 15, 16, 18, 19)
REPORT_YEAR = 2020
HORIZON = dt.date(2021, 4, 30)
MONEY = "decimal(18,2)"


# ---------------------------------------------------------------------------------------------
# Shared steps


def _lookup(mapping: Mapping, key: Column, cast: str | None = None) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(cast) if cast else F.lit(v)]
    return F.create_map(*pairs)[key]


def plan_name(plan: Column, names: Mapping[int, str] = PLAN_NAMES) -> Column:
    return _lookup(names, plan)


def plan_price(plan: Column, prices: Mapping[int, Decimal | None] = PLAN_PRICES) -> Column:
    return _lookup(prices, plan, MONEY)


def events(subs: DataFrame) -> DataFrame:
    """Distinct events (exact repeated rows are one event)."""
    return subs.select("customer_id", "plan_id", "start_date").distinct()


def _in_year(c: Column, year: int) -> Column:
    return c.between(date_lit(dt.date(year, 1, 1)), date_lit(dt.date(year, 12, 31)))


def _event_order() -> Window:
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def plan_sequence(subs: DataFrame) -> DataFrame:
    """Each distinct event with its plan name and its rank by start date (ties share)."""
    w = Window.partitionBy("customer_id").orderBy("start_date")
    return events(subs).select(
        "customer_id",
        "plan_id",
        "start_date",
        plan_name(F.col("plan_id")).alias("plan_name"),
        F.rank().over(w).cast("int").alias("plan_rank"),
    )


def plan_intervals(subs: DataFrame) -> DataFrame:
    """Non-trial events with price and the next non-trial event's start date."""
    paid = events(subs).filter(F.col("plan_id") != TRIAL)
    return paid.select(
        "customer_id",
        "plan_id",
        plan_name(F.col("plan_id")).alias("plan_name"),
        "start_date",
        plan_price(F.col("plan_id")).alias("price"),
        F.lead("start_date").over(_event_order()).alias("next_date"),
    )


def _trial_annual_pairs(subs: DataFrame) -> DataFrame:
    """Days from each trial event to each annual event of the same customer.

    A customer's trial and annual events are each a handful of distinct dates, so the pairing
    stays bounded per customer.
    """
    e = events(subs)
    trials = e.filter(F.col("plan_id") == TRIAL).select(
        "customer_id", F.col("start_date").alias("trial_date")
    )
    annual = e.filter(F.col("plan_id") == PRO_ANNUAL).select(
        "customer_id", F.col("start_date").alias("annual_date")
    )
    return trials.join(annual, "customer_id").select(
        "customer_id", F.datediff("annual_date", "trial_date").alias("days")
    )


# ---------------------------------------------------------------------------------------------
# Analyses


def journeys(subs: DataFrame, ids: Sequence[int] = JOURNEY_IDS) -> DataFrame:
    """Plan history of the chosen customers."""
    return (
        events(subs.filter(F.col("customer_id").isin(*ids)))
        .select("customer_id", "plan_id", "start_date", plan_name(F.col("plan_id")).alias("plan_name"))
    )


def customer_count(subs: DataFrame) -> DataFrame:
    """Customers ever seen."""
    return subs.agg(F.count_distinct("customer_id").alias("customers"))


def trials_by_month(subs: DataFrame) -> DataFrame:
    """Trial starts per month number, years merged."""
    return (
        events(subs.filter(F.col("plan_id") == TRIAL))
        .groupBy(F.month("start_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("trials"))
    )


def trials_by_month_start(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar month, years kept apart."""
    return (
        events(subs.filter(F.col("plan_id") == TRIAL))
        .groupBy(month_start(F.col("start_date")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("trials"))
    )


def events_after_year(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Distinct events starting after ``year``, per plan."""
    later = subs.filter(F.col("start_date") >= date_lit(dt.date(year + 1, 1, 1)))
    return (
        events(later)
        .groupBy("plan_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("plan_id", plan_name(F.col("plan_id")).alias("plan_name"), "events")
    )


def churn_rate(subs: DataFrame) -> DataFrame:
    """Customers with any churn event, and their unrounded share of all customers."""
    return subs.agg(
        F.count_distinct(F.when(F.col("plan_id") == CHURN, F.col("customer_id"))).alias("churned"),
        F.count_distinct("customer_id").alias("customers"),
    ).withColumn("pct", share_pct(F.col("churned"), F.col("customers")))


def churn_after_trial(subs: DataFrame) -> DataFrame:
    """Customers whose rank-2 event is churn, with their share rounded to 3 places."""
    ranked = plan_sequence(subs)
    second_is_churn = (F.col("plan_rank") == 2) & (F.col("plan_id") == CHURN)
    return ranked.agg(
        F.count_distinct(F.when(second_is_churn, F.col("customer_id"))).alias("churned"),
        F.count_distinct("customer_id").alias("customers"),
    ).withColumn(
        "pct", round_ratio(F.lit(100) * F.col("churned"), F.col("customers"), 3)
    )


def plan_after_trial(subs: DataFrame) -> DataFrame:
    """Distribution of rank-2 plans, as distinct customers and share of all customers."""
    ranked = plan_sequence(subs).select(
        "customer_id", F.when(F.col("plan_rank") == 2, F.col("plan_name")).alias("plan_name")
    )
    return distinct_share(ranked, "plan_name", "customer_id", "customers")


def plan_snapshot(subs: DataFrame, as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Spread of customers over their latest plan on ``as_of``; both plans count on a tie."""
    e = events(subs.filter(F.col("start_date") <= date_lit(as_of)))
    latest = F.max("start_date").over(Window.partitionBy("customer_id"))
    current = e.select(
        "customer_id",
        F.when(F.col("start_date") == latest, F.col("plan_id")).alias("plan_id"),
    )
    return distinct_share(current, "plan_id", "customer_id", "customers").select(
        "plan_id", plan_name(F.col("plan_id")).alias("plan_name"), "customers", "pct"
    )


def annual_upgrades(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Customers starting the annual plan during ``year``."""
    return subs.filter(
        (F.col("plan_id") == PRO_ANNUAL) & _in_year(F.col("start_date"), year)
    ).agg(F.count_distinct("customer_id").alias("customers"))


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Mean days over all (trial, annual) event pairs of a customer, truncated.

    The pair sum is computed per customer without forming the pairs:
    ``sum over pairs (a - t) = n_trials x sum(a) - n_annual x sum(t)`` on day numbers.
    """
    e = events(subs).filter(F.col("plan_id").isin(TRIAL, PRO_ANNUAL))
    day = F.datediff("start_date", F.lit(dt.date(1970, 1, 1))).cast("bigint")
    is_trial = F.col("plan_id") == TRIAL
    per_customer = e.groupBy("customer_id").agg(
        F.count_if(is_trial).alias("nt"),
        F.sum(F.when(is_trial, day)).alias("st"),
        F.count_if(~is_trial).alias("na"),
        F.sum(F.when(~is_trial, day)).alias("sa"),
    ).filter((F.col("nt") > 0) & (F.col("na") > 0))
    return per_customer.agg(
        trunc_div(
            F.sum(F.col("nt") * F.col("sa") - F.col("na") * F.col("st")),
            F.sum(F.col("nt") * F.col("na")),
        ).alias("avg_days")
    )


def _bucket_counts(pairs: DataFrame, bucket: Column) -> DataFrame:
    return (
        pairs.select("customer_id", bucket.alias("bucket"))
        .groupBy("bucket")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def upgrade_buckets(subs: DataFrame) -> DataFrame:
    """Trial-to-annual days in bands 0-30, 31-60, 61-90; every other count, 91 to 120
    included, is reported as 'more than 120 days'."""
    d = F.col("days")
    bucket = (
        F.when(d.between(0, 30), "0-30 days")
        .when(d.between(31, 60), "31-60 days")
        .when(d.between(61, 90), "61-90 days")
        .otherwise("more than 120 days")
    )
    return _bucket_counts(_trial_annual_pairs(subs), bucket)


def upgrade_buckets_uniform(subs: DataFrame, width: int = 30) -> DataFrame:
    """Trial-to-annual days in uniform bands of ``width`` days: 0-30, 31-60, 61-90, ..."""
    band = F.floor(F.greatest(F.col("days") - 1, F.lit(0)) / width)
    label = F.when(band == 0, F.lit(f"0-{width} days")).otherwise(
        F.concat(
            (band * width + 1).cast("string"), F.lit("-"),
            (band * width + width).cast("string"), F.lit(" days"),
        )
    )
    return _bucket_counts(_trial_annual_pairs(subs), label)


def downgrades(subs: DataFrame) -> DataFrame:
    """Per customer, pairs of a pro monthly event and a later-ranked basic monthly event.

    For each basic event, the pro monthly events on strictly earlier dates are counted with a
    range window, so pairs are counted without being formed.
    """
    e = events(subs).withColumn("_day", F.datediff("start_date", F.lit(dt.date(1970, 1, 1))))
    earlier = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(
        Window.unboundedPreceding, -1
    )
    pro_before = F.sum(F.when(F.col("plan_id") == PRO_MONTHLY, 1).otherwise(0)).over(earlier)
    counted = e.withColumn("_pro_before", F.coalesce(pro_before, F.lit(0)))
    return (
        counted.filter(F.col("plan_id") == BASIC)
        .groupBy("customer_id")
        .agg(F.sum("_pro_before").cast("bigint").alias("pairs"))
        .filter(F.col("pairs") > 0)
    )


def downgrade_count(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Customers with a basic event directly after a pro monthly event, within ``year``."""
    e = events(subs).withColumn("_prev", F.lag("plan_id").over(_event_order()))
    direct = (
        (F.col("plan_id") == BASIC)
        & (F.col("_prev") == PRO_MONTHLY)
        & _in_year(F.col("start_date"), year)
    )
    return e.agg(F.count_distinct(F.when(direct, F.col("customer_id"))).alias("customers"))


def _priced_steps(steps: DataFrame, tie: str) -> DataFrame:
    """Amount and order of expanded payment rows.

    An annual payment right after a basic one (by payment date, then ``tie``) is reduced by
    the basic price; ``payment_order`` ranks rows by payment date.
    """
    by_date = Window.partitionBy("customer_id").orderBy("payment_date", tie, "plan_id")
    credit = (F.col("plan_id") == PRO_ANNUAL) & (F.lag("plan_id").over(by_date) == BASIC)
    amount = F.when(credit, F.col("price") - plan_price(F.lit(BASIC))).otherwise(F.col("price"))
    return steps.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "payment_date",
        amount.cast(MONEY).alias("amount"),
        F.rank()
        .over(Window.partitionBy("customer_id").orderBy("payment_date"))
        .cast("int")
        .alias("payment_order"),
    )


def payments(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One year's payments as the billing system computes them.

    Each interval ends at the next event, or at the year's end when there is none or it falls
    after the year; an annual or churn interval with no next event emits its start only. Dates
    step monthly from the previous date (so the day of month can drift down), and only plans
    1 to 3 within the year are kept.
    """
    year_end = date_lit(dt.date(year, 12, 31))
    iv = plan_intervals(subs)
    nxt = F.col("next_date")
    end = (
        F.when(nxt.isNull() & F.col("plan_id").isin(PRO_ANNUAL, CHURN), F.lit(None).cast("date"))
        .when(nxt.isNull() | (nxt > year_end), year_end)
        .otherwise(nxt)
    )
    paid = iv.filter(F.col("plan_id").isin(*PAID_PLANS))
    steps = explode_drifting_dates(paid, "start_date", end, "payment_date").filter(
        _in_year(F.col("payment_date"), year)
    )
    return _priced_steps(steps, "plan_id")


def subscriber_months(
    subs: DataFrame, horizon: dt.date = HORIZON, year: int = REPORT_YEAR
) -> DataFrame:
    """Monthly steps held on a paid plan up to the data horizon, as the billing system computes them.

    As :func:`payments`, but an interval with no next event, or whose next event falls after
    ``year``, runs to ``horizon``; annual plans also step monthly; there is no year filter; and
    churn rows are dropped. Two intervals of one plan may give the same date; both rows stay.
    """
    late = date_lit(dt.date(year + 1, 1, 1))
    nxt = F.col("next_date")
    end = (
        F.when(nxt.isNull() & (F.col("plan_id") == CHURN), F.lit(None).cast("date"))
        .when(nxt.isNull() | (nxt >= late), date_lit(horizon))
        .otherwise(nxt)
    )
    paid = plan_intervals(subs).filter(F.col("plan_id") != CHURN)
    steps = explode_drifting_dates(paid, "start_date", end, "payment_date")
    return _priced_steps(steps, "start_date")


def payments_anchored(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One year's payments under the stated billing rules, due dates anchored to plan starts.

    * A move from pro monthly to annual takes effect on the first pro monthly due date on or
      after the event; every other event takes effect on its own date.
    * A paid plan effective from ``e`` pays on ``e + k`` periods (calendar months from ``e``),
      strictly before the earliest effective date of the customer's later events and within
      the year. Churn and trials pay nothing.
    * A move from basic to a pro plan that takes effect off a basic due date takes the basic
      price off the new plan's first payment.
    """
    w = _event_order()
    e = events(subs).select(
        "*",
        F.lag("plan_id").over(w).alias("prev_plan"),
        F.lag("start_date").over(w).alias("prev_start"),
    )
    prev_start = F.col("prev_start")
    start = F.col("start_date")
    k0 = months_between_whole(start, prev_start)
    same_month_due = F.add_months(prev_start, k0)
    first_due = F.when(same_month_due >= start, same_month_due).otherwise(
        F.add_months(prev_start, k0 + 1)
    )
    delayed = (F.col("prev_plan") == PRO_MONTHLY) & (F.col("plan_id") == PRO_ANNUAL)
    e = e.withColumn("eff", F.when(delayed, first_due).otherwise(start))
    later = w.rowsBetween(1, Window.unboundedFollowing)
    e = e.withColumn("bound", F.min("eff").over(later))

    period = _lookup(PLAN_PERIOD_MONTHS, F.col("plan_id"))
    year_start = date_lit(dt.date(year, 1, 1))
    year_end = date_lit(dt.date(year, 12, 31))
    last_k = F.floor(months_between_whole(year_end, F.col("eff")) / period).cast("int")
    kd = months_between_whole(F.col("eff"), prev_start)
    off_due = F.add_months(prev_start, kd) != F.col("eff")
    credited = (
        (F.col("prev_plan") == BASIC)
        & F.col("plan_id").isin(PRO_MONTHLY, PRO_ANNUAL)
        & off_due
    )
    paid = e.filter(F.col("plan_id").isin(*PAID_PLANS)).select(
        "customer_id", "plan_id", "bound",
        F.coalesce(credited, F.lit(False)).alias("credited"),
        F.posexplode(
            anchored_dates(F.col("eff"), period, F.lit(0), last_k)
        ).alias("k", "payment_date"),
    )
    kept = paid.filter(
        F.col("payment_date").between(year_start, year_end)
        & (F.col("bound").isNull() | (F.col("payment_date") < F.col("bound")))
    )
    price = plan_price(F.col("plan_id"))
    amount = F.when(
        F.col("credited") & (F.col("k") == 0), price - plan_price(F.lit(BASIC))
    ).otherwise(price)
    by_date = Window.partitionBy("customer_id").orderBy("payment_date")
    return kept.select(
        "customer_id",
        "plan_id",
        plan_name(F.col("plan_id")).alias("plan_name"),
        "payment_date",
        amount.cast(MONEY).alias("amount"),
        F.rank().over(by_date).cast("int").alias("payment_order"),
    )


def start_growth(subs: DataFrame) -> DataFrame:
    """Paid plan starts per month and the rounded change from the previous month with starts."""
    per_month = (
        events(subs.filter(F.col("plan_id").isin(*PAID_PLANS)))
        .groupBy(year_month(F.col("start_date")).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("current_count"))
    )
    return period_growth(per_month, "year_month")


def base_growth(subs: DataFrame, horizon: dt.date = HORIZON) -> DataFrame:
    """Subscriber-month rows per month (a customer on two plans counts twice) and growth."""
    per_month = (
        subscriber_months(subs, horizon)
        .groupBy(year_month(F.col("payment_date")).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("current_count"))
    )
    return period_growth(per_month, "year_month")


def base_growth_distinct(subs: DataFrame, horizon: dt.date = HORIZON) -> DataFrame:
    """Distinct customers on a paid plan on some day of each month up to ``horizon``."""
    e = events(subs).withColumn("_next", F.lead("start_date").over(_event_order()))
    end = F.least(
        F.coalesce(F.date_sub("_next", 1), date_lit(horizon)), date_lit(horizon)
    )
    active = e.filter(F.col("plan_id").isin(*PAID_PLANS)).select(
        "customer_id", F.explode(month_starts(F.col("start_date"), end)).alias("_m"),
        F.col("start_date"), end.alias("_end"),
    ).filter(F.col("start_date") <= F.col("_end"))
    per_month = active.groupBy(year_month(F.col("_m")).alias("year_month")).agg(
        F.count_distinct("customer_id").alias("current_count")
    )
    return period_growth(per_month, "year_month")


def customer_lifecycle(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One row per customer: trial date, first paid plan, current plan, churn and the year's
    payments as the billing system computes them."""
    order = F.struct("start_date", "plan_id")
    paid = F.col("plan_id").isin(*PAID_PLANS)
    per_customer = events(subs).groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).alias("trial_date"),
        F.min_by("plan_id", F.when(paid, order)).alias("first_paid_plan"),
        F.max_by("plan_id", order).alias("current_plan"),
        F.bool_or(F.col("plan_id") == CHURN).alias("churned"),
    )
    paid_in_year = payments(subs, year).groupBy("customer_id").agg(
        F.sum("amount").alias("_paid")
    )
    return per_customer.join(paid_in_year, "customer_id", "left").select(
        "customer_id",
        "trial_date",
        "first_paid_plan",
        "current_plan",
        "churned",
        F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY).alias(f"paid_{year}"),
    )


def monthly_revenue(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Payments and revenue per month of ``year``, from the billing system's payment table."""
    return (
        payments(subs, year)
        .groupBy(year_month(F.col("payment_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").cast(MONEY).alias("revenue"),
        )
    )


def management_metrics(subs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Customers by plan at each month end of ``year``, new and churned ones, and revenue."""
    first_month, last_month = (date_lit(dt.date(year, m, 1)) for m in (1, 12))
    month = F.trunc("start_date", "month")
    following = F.trunc(F.lead("start_date").over(_event_order()), "month")
    until = F.least(F.coalesce(F.add_months(following, -1), last_month), last_month)
    dated = events(subs).select(
        "customer_id",
        "plan_id",
        month.alias("month"),
        month_starts(F.greatest(month, first_month), until).alias("_held"),
        F.lag("start_date").over(_event_order()).isNull().alias("_new"),
    )
    held = dated.select("plan_id", F.explode("_held").alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        *(F.count_if(F.col("plan_id") == p).alias(f"plan_{p}") for p in (TRIAL, 1, 2, 3)),
    )
    moves = dated.filter(F.year("month") == year).groupBy("month").agg(
        F.count_if("_new").alias("new_customers"),
        F.count_distinct(F.when(F.col("plan_id") == 4, F.col("customer_id"))).alias("churned"),
    )
    revenue = payments(subs, year).groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.sum("amount").cast(MONEY).alias("revenue")
    )
    months = subs.sparkSession.range(1).select(
        F.explode(month_starts(first_month, last_month)).alias("month")
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    active = count("plan_0") + count("plan_1") + count("plan_2") + count("plan_3")
    earned = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    ratio = lambda part, whole: F.when(whole != 0, part.cast("double") / whole.cast("double"))
    return (
        months.join(held, "month", "left").join(moves, "month", "left").join(revenue, "month", "left")
        .select(
            year_month(F.col("month")).alias("year_month"),
            count("customers").alias("customers"),
            active.alias("active"),
            (active - count("plan_0")).alias("paying"),
            count("plan_0").alias("trial"),
            count("plan_1").alias("basic_monthly"),
            count("plan_2").alias("pro_monthly"),
            count("plan_3").alias("pro_annual"),
            count("new_customers").alias("new_customers"),
            count("churned").alias("churned"),
            ratio(count("new_customers"), count("churned")).alias("new_per_churned"),
            earned.alias("revenue"),
            ratio(earned, active).alias("revenue_per_active"),
        )
    )


def retention_cohorts(
    subs: DataFrame, days: Sequence[int] = (7, 30, 90, 180, 365), data_end: dt.date = HORIZON
) -> DataFrame:
    """Share of each month's new customers still subscribed some days after joining.

    A cohort gets a row for a number of days only once all of it has been observed that long.
    """
    joined = F.min("start_date").over(Window.partitionBy("customer_id"))
    last_plan = lambda d: F.max_by(
        "plan_id",
        F.when(F.col("start_date") <= F.date_add("_joined", d), F.struct("start_date", "plan_id")),
    )
    customers = events(subs).withColumn("_joined", joined).groupBy("customer_id", "_joined").agg(
        F.array(*(
            F.struct(F.lit(d).alias("day"), (last_plan(d) != 4).alias("kept")) for d in days
        )).alias("_days")
    )
    return (
        customers.select(F.trunc("_joined", "month").alias("_month"), F.inline("_days"))
        .filter(F.date_add(F.last_day("_month"), F.col("day")) <= date_lit(data_end))
        .groupBy("_month", "day")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("kept").alias("retained"))
        .select(
            year_month(F.col("_month")).alias("cohort"), "day", "customers", "retained",
            share_pct(F.col("retained"), F.col("customers")).alias("pct"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Jobs


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def subs_journeys(
    spark: SparkSession, data_dir: str, ids: Sequence[int] = JOURNEY_IDS
) -> DataFrame:
    return journeys(_subs(spark, data_dir), ids)


def subs_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_count(_subs(spark, data_dir))


def subs_trials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials_by_month(_subs(spark, data_dir))


def subs_trials_by_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials_by_month_start(_subs(spark, data_dir))


def subs_events_after_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_after_year(_subs(spark, data_dir))


def subs_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate(_subs(spark, data_dir))


def subs_plan_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_sequence(_subs(spark, data_dir))


def subs_churn_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_after_trial(_subs(spark, data_dir))


def subs_plan_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_after_trial(_subs(spark, data_dir))


def subs_plan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_snapshot(_subs(spark, data_dir))


def subs_annual_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_upgrades(_subs(spark, data_dir))


def subs_days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_annual(_subs(spark, data_dir))


def subs_upgrade_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return upgrade_buckets(_subs(spark, data_dir))


def subs_upgrade_buckets_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    return upgrade_buckets_uniform(_subs(spark, data_dir))


def subs_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    return downgrades(_subs(spark, data_dir))


def subs_downgrade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return downgrade_count(_subs(spark, data_dir))


def subs_plan_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_intervals(_subs(spark, data_dir))


def subs_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the year's payments over that year's earlier copy and return them."""
    path = f"{output_root(spark, out_dir)}/subs_payments/year={year}"
    return write_table(payments(_subs(spark, data_dir), year), path)


def subs_payments_anchored(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the year's anchored payments and return them."""
    path = f"{output_root(spark, out_dir)}/subs_payments_anchored/year={year}"
    return write_table(payments_anchored(_subs(spark, data_dir), year), path)


def subs_subscriber_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_months(_subs(spark, data_dir))


def subs_start_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return start_growth(_subs(spark, data_dir))


def subs_base_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_growth(_subs(spark, data_dir))


def subs_base_growth_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_growth_distinct(_subs(spark, data_dir))


def subs_customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lifecycle(_subs(spark, data_dir))


def subs_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(_subs(spark, data_dir))


def subs_management_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return management_metrics(_subs(spark, data_dir))


def subs_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_cohorts(_subs(spark, data_dir))
