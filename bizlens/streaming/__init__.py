"""Incremental versions of the ledger reports on Structured Streaming."""

from bizlens.streaming.ledger import (
    append_changes,
    balance_stream,
    bank_balance_stream,
    bank_monthly_net_stream,
    compact,
    current_rows,
    monthly_net_stream,
    read_ledger_stream,
)

__all__ = [
    "append_changes",
    "balance_stream",
    "bank_balance_stream",
    "bank_monthly_net_stream",
    "compact",
    "current_rows",
    "monthly_net_stream",
    "read_ledger_stream",
]
