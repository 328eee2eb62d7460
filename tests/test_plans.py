"""Physical plans: no Python evaluation, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.conftest import data_root

MODULES = ("bizlens.plans.bank", "bizlens.plans.loyalty", "bizlens.plans.delivery",
           "bizlens.plans.subscriptions", "bizlens.plans.retail", "bizlens.plans.tables",
           "bizlens.plans.retention", "bizlens.plans.bank_planning")
PREFIXES = ("bank_", "loyalty_", "delivery_", "subs_", "retail_", "table_")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


def _jobs():
    for name in MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.startswith(PREFIXES) and fn.__module__ == name:
                yield fname, fn


# Operators a window's input may pass through before reaching the shuffle that feeds it.
PASS_THROUGH = {"Sort", "Project", "Filter", "Generate", "Window", "WindowGroupLimit",
                "BroadcastHashJoin", "Union", "Expand", "InputAdapter", "ColumnarToRow",
                "AQEShuffleRead"}
AGGREGATES = {"HashAggregate", "ObjectHashAggregate", "SortAggregate"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.inputPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def _window_inputs(plan) -> list[list[str]]:
    """For each window, what the shuffles feeding it read (past projections and filters)."""
    windows, stack = [], [plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window":
            windows.append(node)
        stack.extend(_children(node))
    found = []
    for window in windows:
        reached, todo = [], _children(window)[:1]
        while todo:
            node = todo.pop()
            name = node.nodeName()
            if name == "Exchange":
                below = _children(node)[0]
                while below.nodeName() in {"Project", "Filter", "InputAdapter"} or \
                        below.nodeName().startswith("WholeStageCodegen"):
                    below = _children(below)[0]
                reached.append(below.nodeName())
            elif name in PASS_THROUGH or name.startswith("WholeStageCodegen"):
                kids = _children(node)
                todo.extend(kids[:1] if name == "BroadcastHashJoin" else kids)
            else:
                reached.append(name)
        found.append(reached)
    return found


@pytest.mark.parametrize("name,job", list(_jobs()), ids=lambda v: v if isinstance(v, str) else "")
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, name, job):
    df = job(spark, str(data_root() / "sf0.001"))
    plan = _plan(df)
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    # Ordered windows only run over reduced rows, so a key holding many raw rows stays cheap.
    for reached in _window_inputs(_physical(df)):
        assert reached and all(r in AGGREGATES for r in reached), f"{name}: window over {reached}"


def test_window_check_flags_a_window_over_raw_rows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from bizlens.plans import bank
    from bizlens.sources import read_table

    raw = bank.counted_ledger(read_table(spark, str(data_root() / "sf0.001"), "customer_transactions"))
    naive = raw.withColumn("b", F.sum("amount").over(Window.partitionBy("customer_id").orderBy("txn_date")))
    assert _window_inputs(_physical(naive)) == [["Scan parquet "]]


def test_scans_read_only_needed_columns_with_pushed_filters(spark):
    from bizlens.plans import bank, delivery, retail

    base = str(data_root() / "sf0.001")
    plan = _plan(retail.retail_quantity(spark, base))
    assert "ReadSchema: struct<qty:int>" in plan
    plan = _plan(bank.bank_closing_balance(spark, base))
    assert "IsNotNull(txn_amount)" in plan
    plan = _plan(bank.bank_customers_by_region(spark, base))
    assert "ReadSchema: struct<customer_id:bigint,region_id:int>" in plan
    plan = _plan(delivery.delivery_success_rate(spark, base))
    assert "ReadSchema: struct<order_id:bigint,runner_id:bigint,cancellation:string>" in plan
