"""Domain analyses, one module per business.

Each module holds DataFrame-level analyses (pure functions of DataFrames and parameters) and,
under the query's name, a job that reads the raw tables from a data directory and runs it. Some
queries also ship a DuckDB statement in ``plans/sql/<query>.sql`` that states the same result
in plain SQL over the raw tables; the test suite checks the Spark plan against it.
"""

from __future__ import annotations

from importlib import resources

# Modules that hold the jobs of each query-name prefix, searched in order.
DOMAIN_MODULES = {
    "loyalty": "bizlens.plans.loyalty",
    "delivery": ("bizlens.plans.delivery", "bizlens.streaming.live"),
    "table": ("bizlens.plans.tables", "bizlens.plans.delivery"),
    "subs": ("bizlens.plans.subscriptions", "bizlens.plans.retention"),
    "bank": (
        "bizlens.plans.bank", "bizlens.plans.bank_planning", "bizlens.streaming.ledger", "bizlens.streaming.live",
    ),
    "retail": "bizlens.plans.retail",
}


def reference_sql(name: str) -> str | None:
    """The DuckDB statement that states query ``name``'s result, if there is one."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all queries that have a DuckDB statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
