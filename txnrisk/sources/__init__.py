"""Readers for the landed feed tables, the CSV exports and stored warehouse tables."""

from txnrisk.sources.feed import (
    read_csv_export,
    read_feed_file,
    read_lookup_requests,
    read_rule_catalog,
    read_store_listing,
    read_txn_raw,
    source_prefix,
    table_path,
    table_scan,
)
from txnrisk.sources.csv import classify_lines, csv_scan, header_audit

__all__ = [
    "classify_lines",
    "csv_scan",
    "header_audit",
    "read_csv_export",
    "read_feed_file",
    "read_lookup_requests",
    "read_rule_catalog",
    "read_store_listing",
    "read_txn_raw",
    "source_prefix",
    "table_path",
    "table_scan",
]
