"""Warehouse table layouts. Partitioning by month lets month filters prune partitions."""

from fleetmart.sources.warehouse import TableLayout

SLOTS = TableLayout("month_id", ("scheduled_departure",), gather=False)
EVENT_FACT = TableLayout("month_id", ("time_id",), gather=False)
DAILY_FACT = TableLayout("month_id", ("calendar_date",))
DAILY_SUMMARY = TableLayout("month_id", ("day",))
BY_MONTH = TableLayout("month_id")
