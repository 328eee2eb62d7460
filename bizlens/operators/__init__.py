"""Reusable relational building blocks for the domain analyses."""

from bizlens.operators.joins import broadcast_if_small, drop_unmatched_if_small, is_small, tasks_for
from bizlens.operators.metrics import (
    approx_percentiles,
    distinct_share,
    exact_percentiles,
    period_growth,
)
from bizlens.operators.storage import (
    output_root,
    read_current,
    shared_dir,
    write_split,
    write_table,
)
from bizlens.operators.temporal import (
    anchored_dates,
    daily_balances,
    explode_drifting_dates,
    month_starts,
    running_total,
)

__all__ = [
    "anchored_dates",
    "approx_percentiles",
    "broadcast_if_small",
    "daily_balances",
    "distinct_share",
    "drop_unmatched_if_small",
    "explode_drifting_dates",
    "exact_percentiles",
    "is_small",
    "month_starts",
    "output_root",
    "period_growth",
    "read_current",
    "running_total",
    "shared_dir",
    "tasks_for",
    "write_split",
    "write_table",
]
