"""Readers and writers: parquet tables, delivered CSV exports and CSV sinks."""

from riskloom.sources.tables import (
    card_payments,
    export_lines,
    ip_country_ranges,
    purchases,
    read_table,
)

__all__ = ["read_table", "purchases", "ip_country_ranges", "card_payments", "export_lines"]
