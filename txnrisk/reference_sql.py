"""Reference SQL for DuckDB that states what several jobs return, used to test them.

Each ``.sql`` file beside the operators (or the streaming jobs) computes one result over the landed tables
(``feed_file``, ``txn_raw``, ...), registered as views under their own names.  A first line
``-- uses: a, b`` names shared relations (canonical rows, hourly summary, segments, ...) that
are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "operators", Path(__file__).parent / "streaming"]

# Shared relations and the file that defines each.
RELATIONS = {
    "canonical": "canonical_rows",
    "hourly": "hourly",
    "segments": "segments",
    "velocity": "velocity",
    "hashed": "hashed",
    "kept": "kept",
    "kept_accounts": "kept_accounts",
    "all_accounts": "all_accounts",
}

# Jobs whose default-parameter result a reference query states exactly.
REFERENCE_QUERIES = [
    "validate_feed",
    "rejected_rows",
    "audit_file_headers",
    "source_prefix",
    "hourly_summary",
    "overview_kpis",
    "hourly_timeseries",
    "volume_rate_series",
    "top_fraud_hours",
    "hourly_spikes",
    "flag_performance",
    "flag_precision_recall",
    "segment_rates",
    "amount_buckets",
    "segment_rollup",
    "fraud_by_type",
    "fraud_scope",
    "filter_segments",
    "segment_risk_tiers",
    "segment_grid",
    "risk_matrix",
    "top_risk_segments",
    "segments_by_rate",
    "segment_shares",
    "fraud_concentration",
    "rate_vs_impact_rank",
    "bucket_rate_trend",
    "sample_hash",
    "stratified_sample",
    "sample_rate_for_budget",
    "sample_composition",
    "load_stats",
    "sample_enrichment",
    "sampling_corrected_rates",
    "classify_accounts",
    "build_account_dimension",
    "assign_transaction_keys",
    "build_fact_transactions",
    "account_velocity",
    "velocity_flags",
    "account_lookup",
    "top_fraud_accounts",
    "one_shot_fraud_accounts",
    "inbound_account_profile",
    "top_receiving_accounts",
    "fraud_rate_by_account_type",
    "constraint_audit",
    "replayed_deliveries",
    "late_rows_by_file",
    "table_footprint",
    "latest_complete_versions",
    "rule_backtest",
    "fan_in_then_cash_out",
    "transfer_cash_out_chains",
    "amount_outlier_for_account",
    "fraud_exposure_hops",
    "stream_validate_feed",
    "stream_hourly_summary",
    "stream_segment_rates",
    "stream_account_velocity",
    "stream_rule_alerts",
    "load_star_schema",
    "incremental_star_load",
    "verify_load",
    "orphan_fact_rows",
    "key_audit",
    "refresh_aggregate_versioned",
    "hourly_type_summary",
    "fraud_rate_by_account_pair_type",
    "balance_consistency_by_type",
    "csv_feed_validate",
    "double_postings",
    "fraud_feature_table",
    "inbound_then_outbound_velocity",
    "serve_dashboard_reads",
    "expire_old_versions",
    "budget_sample",
    "find_amount_thresholds",
    "peak_account_velocity",
    "account_statements",
    "incremental_refresh_aggregates",
    "account_velocity_in_hours",
    "stream_star_load",
]


def sql_text(name: str) -> str:
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL named {name}")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:") :].split(",") if u.strip()]
    return []


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name`` with every shared relation it needs."""
    body = sql_text(name)
    order: list[str] = []

    def visit(rel: str) -> None:
        for dep in _uses(sql_text(RELATIONS[rel])):
            visit(dep)
        if rel not in order:
            order.append(rel)

    for rel in _uses(body):
        visit(rel)
    if not order:
        return body
    ctes = ",\n".join(f"{rel} AS (\n{sql_text(RELATIONS[rel]).strip()}\n)" for rel in order)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).strip()
    if code[:15].upper() == "WITH RECURSIVE ":
        return f"WITH RECURSIVE {ctes},\n{code[15:]}"
    if code[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{code[5:]}"
    return f"WITH {ctes}\n{code}"
