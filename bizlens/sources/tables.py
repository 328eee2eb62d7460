"""Declared schemas of the raw operational tables and a reader that enforces them.

Each table is one Parquet dataset named ``<name>.parquet`` under a data directory. Reading with
an explicit schema skips schema inference, keeps column types stable when a file is rewritten by
another exporter, and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL for every raw table, as exported by the source systems (nothing is cleaned).
SCHEMAS: dict[str, str] = {
    # loyalty
    "diner_sales": "customer_id STRING, order_date DATE, product_id INT",
    "diner_menu": "product_id INT, product_name STRING, price INT",
    "diner_members": "customer_id STRING, join_date DATE",
    # delivery
    "pizza_orders": (
        "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, extras STRING, "
        "order_time TIMESTAMP_NTZ"
    ),
    "runner_orders": (
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
        "duration STRING, cancellation STRING"
    ),
    "order_ratings": "rating_id BIGINT, order_id BIGINT, rating INT, comment STRING",
    "pizza_recipes": "pizza_id INT, pizza_name STRING, toppings STRING",
    "pizza_toppings": "topping_id INT, topping_name STRING",
    # subscriptions
    "runners": "runner_id BIGINT, registration_date DATE",
    "subscriptions": "customer_id BIGINT, plan_id INT, start_date DATE",
    # bank
    "customer_nodes": (
        "customer_id BIGINT, region_id INT, node_id INT, start_date DATE, end_date DATE"
    ),
    "customer_transactions": (
        "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT"
    ),
    "bank_regions": "region_id INT, region_name STRING",
    # retail
    "retail_sales": (
        "prod_id STRING, qty INT, price INT, discount INT, member BOOLEAN, txn_id STRING, "
        "start_txn_time TIMESTAMP_NTZ"
    ),
    "product_details": "product_id STRING, product_name STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
