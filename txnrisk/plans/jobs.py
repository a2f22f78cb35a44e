"""Job entry points: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the landed feed tables from ``tables_dir``, validates them into canonical
transactions and applies one operator chain.  Jobs that write take a fresh folder under the
session's ``spark.checkpoint.dir``.  Parameters keep their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import (
    graph,
    model,
    overview,
    patterns,
    quality,
    quantiles,
    receivers,
    review_queue,
    rules,
    sampling,
    segments,
    star,
    statements,
    storage,
    validation,
    velocity,
)
from txnrisk.plans import changes, dashboard, feed_load, findings, load, refresh, star_store, warehouse
from txnrisk.runtime import COMPACT, checkpoint, fresh_dir, stage
from txnrisk.schema import CANONICAL_SCHEMA, DEFAULT_SAMPLE_RATE
from txnrisk.sources import feed
from txnrisk.streaming import feed_stream


def canonical_rows(spark: SparkSession, tables_dir: str, keep_file_id: bool = False) -> DataFrame:
    """Canonical transactions of the feed in ``tables_dir`` (lazy; nothing is written)."""
    return validation.validate_feed(
        feed.read_feed_file(spark, tables_dir), feed.read_txn_raw(spark, tables_dir), keep_file_id
    )


def hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.hourly_summary(canonical_rows(spark, tables_dir))


def segment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_rates(canonical_rows(spark, tables_dir))


def kept_rows(spark: SparkSession, tables_dir: str, rate: float = DEFAULT_SAMPLE_RATE) -> DataFrame:
    return sampling.stratified_sample(canonical_rows(spark, tables_dir), rate)


def all_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account dimension over every canonical row (sample rate 1)."""
    return star.build_account_dimension(canonical_rows(spark, tables_dir))


def velocity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return velocity.account_velocity(canonical_rows(spark, tables_dir), all_accounts(spark, tables_dir))


# --- feed validation -------------------------------------------------------------------------


def validate_feed(spark, tables_dir):
    """Validate the feed, write the canonical table and quarantine, and return the canonical rows."""
    written = feed_load.write_validated_feed(
        feed.read_feed_file(spark, tables_dir), feed.read_txn_raw(spark, tables_dir), fresh_dir(spark, "validated-feed")
    )
    return feed_load.canonical_rows(written)


def audit_file_headers(spark, tables_dir):
    """One verdict per delivered file: exact header, first delivery of its name, accepted."""
    return validation.audit_file_headers(feed.read_feed_file(spark, tables_dir))


def rejected_rows(spark, tables_dir):
    """Write the quarantine table and return it: every row that is not canonical, with the first rule it breaks."""
    rejected = validation.rejected_rows(feed.read_feed_file(spark, tables_dir), feed.read_txn_raw(spark, tables_dir))
    return stage(rejected, "quarantine")[0]


def source_prefix(spark, tables_dir, limit: int | None = None):
    """The first raw feed rows by position (before validation), for smoke loads; all without a limit."""
    return feed.source_prefix(feed.read_txn_raw(spark, tables_dir), limit)


def csv_feed_validate(spark, tables_dir):
    """Validate CSV exports, write their lines and quarantine, and return the canonical rows by file and line."""
    lines = feed_load.write_validated_exports(feed.read_csv_export(spark, tables_dir), fresh_dir(spark, "csv-exports"))
    return _rows_by_line(lines)


def recover_rejected_exports(spark, tables_dir):
    """Recover the rows of CSV exports refused for a header that still names every column."""
    lines, _ = feed_load.write_recovered_exports(feed.read_csv_export(spark, tables_dir), fresh_dir(spark, "csv-exports"))
    return _rows_by_line(lines)


def _rows_by_line(lines: DataFrame) -> DataFrame:
    """Valid lines by file and line number instead of feed position."""
    values = [c for c in CANONICAL_SCHEMA.fieldNames() if c != "source_row_id"]
    return lines.filter("valid").select("file_id", "line_no", *values)


# --- hourly overview -------------------------------------------------------------------------


def hourly_summary(spark, tables_dir):
    """Per hour: volume, fraud count and rate, amounts and flag errors."""
    return hourly(spark, tables_dir)


def overview_kpis(spark, tables_dir):
    """One row of dashboard headline figures from the hourly summary."""
    return overview.overview_kpis(hourly(spark, tables_dir))


def hourly_timeseries(spark, tables_dir, step_min: int | None = None, step_max: int | None = None):
    """Hourly summary rows within optional step bounds, for the dashboard chart."""
    return overview.hourly_timeseries(hourly(spark, tables_dir), step_min, step_max)


def volume_rate_series(spark, tables_dir):
    """Chart series of hourly volume and fraud rate as doubles."""
    return overview.volume_rate_series(hourly(spark, tables_dir))


def top_fraud_hours(spark, tables_dir, limit: int = 10):
    """Hours with the highest fraud rate, with no volume floor."""
    return overview.top_fraud_hours(hourly(spark, tables_dir), limit)


def hourly_spikes(spark, tables_dir, min_rate_pct: float = 100, min_volume: int = 50):
    """Hours at or above a fraud rate, marked low-confidence below a volume floor."""
    return overview.hourly_spikes(hourly(spark, tables_dir), min_rate_pct, min_volume)


def flag_performance(spark, tables_dir):
    """The operator's fraud flag scored against the label: flagged, false positives, missed."""
    return overview.flag_performance(canonical_rows(spark, tables_dir))


def flag_precision_recall(spark, tables_dir):
    """Confusion counts, precision and recall of the operator's fraud flag."""
    return overview.flag_precision_recall(canonical_rows(spark, tables_dir))


# --- segments ----------------------------------------------------------------------------------


def segment_rates(spark, tables_dir):
    """Fraud rate and volume per transaction type and amount bucket."""
    return segment_table(spark, tables_dir)


def amount_buckets(spark, tables_dir):
    """Every transaction's amount bucket and sort order."""
    return segments.amount_buckets(canonical_rows(spark, tables_dir))


def segment_rollup(spark, tables_dir):
    """Segment measures with per-type subtotals and a grand total."""
    return segments.segment_rollup(canonical_rows(spark, tables_dir))


def fraud_by_type(spark, tables_dir):
    """Fraud count, rate and dollars per transaction type, highest rate first."""
    return segments.fraud_by_type(canonical_rows(spark, tables_dir))


def fraud_scope(spark, tables_dir):
    """Transaction types with and without fraud, with the volume on each side."""
    return segments.fraud_scope(segments.fraud_by_type(canonical_rows(spark, tables_dir)))


def filter_segments(spark, tables_dir, type_name=None, amount_bucket=None, min_fraud_rate_pct=None):
    """Segment explorer: segments matching an optional type, bucket and rate floor."""
    return segments.filter_segments(segment_table(spark, tables_dir), type_name, amount_bucket, min_fraud_rate_pct)


def segment_risk_tiers(spark, tables_dir):
    """Each segment's risk tier from its fraud rate."""
    return segments.segment_risk_tiers(segment_table(spark, tables_dir))


def segment_grid(spark, tables_dir):
    """The full five-by-five type and bucket grid; absent cells stay distinct from 0%."""
    return segments.segment_grid(segment_table(spark, tables_dir))


def risk_matrix(spark, tables_dir):
    """Fraud-rate heat map: one row per type, one column per amount bucket."""
    return segments.risk_matrix(segment_table(spark, tables_dir))


def top_risk_segments(spark, tables_dir, limit: int = 5, min_transactions: int = 50):
    """Highest-rate segments with enough volume, for the risk callout."""
    return segments.top_risk_segments(segment_table(spark, tables_dir), limit, min_transactions)


def segments_by_rate(spark, tables_dir):
    """All segments ranked by fraud rate."""
    return segments.segments_by_rate(segment_table(spark, tables_dir))


def segment_shares(spark, tables_dir):
    """Each segment's share of fraud dollars, fraud cases and transactions."""
    return segments.segment_shares(segment_table(spark, tables_dir))


def fraud_concentration(spark, tables_dir):
    """Running share of fraud dollars held by the top segments."""
    return segments.fraud_concentration(segment_table(spark, tables_dir))


def rate_vs_impact_rank(spark, tables_dir):
    """Segments ranked by fraud rate beside their rank by fraud dollars."""
    return segments.rate_vs_impact_rank(segment_table(spark, tables_dir))


def bucket_rate_trend(spark, tables_dir):
    """Within each type, the rise or fall of the fraud rate from bucket to bucket."""
    return segments.bucket_rate_trend(segment_table(spark, tables_dir))


# --- sampling ------------------------------------------------------------------------------------


def sample_hash(spark, tables_dir):
    """Each transaction's hash text and 32-bit sampling hash."""
    return sampling.sample_hashes(canonical_rows(spark, tables_dir))


def stratified_sample(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """All fraud rows and a reproducible hash-chosen share of the others."""
    return kept_rows(spark, tables_dir, rate)


def sample_rate_for_budget(spark, tables_dir, target_rows: int = 850000):
    """The non-fraud sample rate that fits a target number of stored rows."""
    return sampling.sample_rate_for_budget(canonical_rows(spark, tables_dir), target_rows)


def budget_sample(spark, tables_dir, target_rows: int = 850000):
    """All fraud rows and exactly the wanted number of others, chosen by their sampling hash."""
    return sampling.budget_sample(canonical_rows(spark, tables_dir), target_rows)


def load_stats(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """Rows scanned and kept by the sample, percent kept, distinct accounts kept."""
    return sampling.load_stats(canonical_rows(spark, tables_dir), rate)


def sample_enrichment(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """Fraud rate of the sample against the full data; whether all fraud survived."""
    return sampling.sample_enrichment(canonical_rows(spark, tables_dir), rate)


def sample_composition(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """Rows, fraud rows and fraud rate of the kept sample."""
    return sampling.sample_composition(kept_rows(spark, tables_dir, rate))


def sampling_corrected_rates(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """Segment fraud rates of the sample corrected back to population rates."""
    return sampling.sampling_corrected_rates(kept_rows(spark, tables_dir, rate), rate)


# --- star schema ---------------------------------------------------------------------------------


def classify_accounts(spark, tables_dir):
    """Every account ID typed as customer or merchant by its prefix."""
    return star.classify_accounts(canonical_rows(spark, tables_dir))


def build_account_dimension(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """Accounts of the kept rows with dense keys in first-seen order."""
    return star.build_account_dimension(kept_rows(spark, tables_dir, rate))


def assign_transaction_keys(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """Kept transactions numbered 1 to N in source order."""
    return star.assign_transaction_keys(kept_rows(spark, tables_dir, rate)).select("source_row_id", "transaction_key")


def build_fact_transactions(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """The fact table: kept rows with sender, receiver and type keys resolved."""
    kept = checkpoint(kept_rows(spark, tables_dir, rate))
    return star.build_fact_transactions(
        star.assign_transaction_keys(kept, materialize=False), star.build_account_dimension(kept), star.seed_transaction_types(spark)
    )


# --- accounts ------------------------------------------------------------------------------------


def account_velocity(spark, tables_dir):
    """Per sending account: counts, exact distinct receivers, amounts, span and rate, with its key."""
    return velocity_table(spark, tables_dir)


def velocity_flags(spark, tables_dir):
    """Display flags per account profile: any fraud, rate applicable, single transaction."""
    return velocity.velocity_flags(velocity.sender_profiles(canonical_rows(spark, tables_dir)))


def account_lookup(spark, tables_dir):
    """Typed account look-ups answered with the outbound profile or why there is none."""
    rows = canonical_rows(spark, tables_dir)
    return velocity.account_lookup(
        feed.read_lookup_requests(spark, tables_dir), velocity.sender_profiles(rows), star.classify_accounts(rows)
    )


def top_fraud_accounts(spark, tables_dir, limit: int = 10):
    """Accounts sending the most fraud, a mule-account signal."""
    return velocity.top_fraud_accounts(velocity.fraud_sender_profiles(canonical_rows(spark, tables_dir)), limit)


def one_shot_fraud_accounts(spark, tables_dir, min_amount: float = 1000000):
    """Fraud senders with one large transaction to one receiver (account-takeover drains)."""
    return velocity.one_shot_fraud_accounts(velocity.fraud_sender_profiles(canonical_rows(spark, tables_dir)), min_amount)


def inbound_account_profile(spark, tables_dir):
    """Per receiving account: rows and fraud received, exact distinct senders, amounts, span."""
    return velocity.inbound_account_profile(canonical_rows(spark, tables_dir))


def top_receiving_accounts(spark, tables_dir, limit: int = 20):
    """Accounts receiving the most transactions."""
    return velocity.top_receiving_accounts(velocity.inbound_account_profile(canonical_rows(spark, tables_dir)), limit)


def fraud_rate_by_account_type(spark, tables_dir):
    """Shared fraud measures by the sender's account type."""
    return velocity.fraud_rate_by_account_type(canonical_rows(spark, tables_dir))


def approx_distinct_counterparties(spark, tables_dir):
    """Per sender: row count and a sketch estimate of distinct receivers."""
    return velocity.approx_distinct_counterparties(canonical_rows(spark, tables_dir))


def approx_active_senders_by_step(spark, tables_dir):
    """Per hour: row count and a sketch estimate of distinct senders."""
    return velocity.approx_active_senders_by_step(canonical_rows(spark, tables_dir))


# --- data quality ------------------------------------------------------------------------------


def constraint_audit(spark, tables_dir):
    """Violations of each schema rule over every raw row."""
    return quality.constraint_audit(feed.read_txn_raw(spark, tables_dir))


def replayed_deliveries(spark, tables_dir):
    """File names delivered more than once and whether the deliveries held the same rows."""
    return quality.replayed_deliveries(feed.read_feed_file(spark, tables_dir), feed.read_txn_raw(spark, tables_dir))


def late_rows_by_file(spark, tables_dir):
    """Per accepted file: rows that arrive after a later hour was already delivered."""
    feed_file = feed.read_feed_file(spark, tables_dir)
    accepted = validation.audit_file_headers(feed_file).filter("accepted")
    return quality.late_rows_by_file(accepted, canonical_rows(spark, tables_dir, keep_file_id=True))


# --- warehouse listing -------------------------------------------------------------------------


def table_footprint(spark, tables_dir, cap_mb: int = 500):
    """Bytes per warehouse table, largest first, against a storage cap."""
    return storage.table_footprint(feed.read_store_listing(spark, tables_dir), cap_mb)


def latest_complete_versions(spark, tables_dir):
    """Per stored table, the newest version folder that finished writing."""
    return storage.latest_complete_versions(feed.read_store_listing(spark, tables_dir))


def expire_old_versions(spark, tables_dir, keep: int = 1, grace_hours: int = 12):
    """Which stored version folders can be deleted without disturbing readers or running writes."""
    return storage.expire_old_versions(feed.read_store_listing(spark, tables_dir), keep, grace_hours)


# --- stored star schema ----------------------------------------------------------------------


def _loaded_star(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE) -> str:
    root = fresh_dir(spark, "star")
    feed_file, txn_raw = feed.read_feed_file(spark, tables_dir), feed.read_txn_raw(spark, tables_dir)
    load.load_star_schema(spark, feed_file, txn_raw, root, rate)
    return root


def load_star_schema(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE, reset: bool = False):
    """Load the sample into a new star and return the written fact."""
    root = fresh_dir(spark, "star")
    return load.load_star_schema(
        spark, feed.read_feed_file(spark, tables_dir), feed.read_txn_raw(spark, tables_dir), root, rate, reset
    )


def csv_star_load(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE, reset: bool = False, limit: int | None = None):
    """Load a new star from CSV exports, or from their first lines only, and return the written fact."""
    exports = feed.read_csv_export(spark, tables_dir)
    return load.load_csv_exports(spark, exports, fresh_dir(spark, "star"), rate, reset, limit)


def incremental_star_load(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE, batches: int = 3):
    """Append the feed to a new star in consecutive file batches, each submitted twice."""
    root = fresh_dir(spark, "star")
    return load.load_in_batches(
        spark, feed.read_feed_file(spark, tables_dir), feed.read_txn_raw(spark, tables_dir), root, batches, rate
    )


def verify_load(spark, tables_dir, expected_min_rows: int = 0):
    """Post-load verification counts and status of a freshly loaded star."""
    root = _loaded_star(spark, tables_dir)
    return quality.verify_load(
        star_store.read_fact(spark, root),
        star_store.read_accounts(spark, root),
        star_store.read_types(spark, root),
        expected_min_rows,
    )


def orphan_fact_rows(spark, tables_dir):
    """Fact rows of a freshly loaded star whose sender has no account row."""
    root = _loaded_star(spark, tables_dir)
    return quality.orphan_fact_rows(star_store.read_fact(spark, root), star_store.read_accounts(spark, root))


def refresh_aggregates(spark, tables_dir, names: list[str] | None = None):
    """Load the whole feed (rate 1) and refresh the hourly, segment and velocity tables."""
    root = _loaded_star(spark, tables_dir, rate=1.0)
    return refresh.refresh_aggregates(spark, root, f"{root}/warehouse", names)


def incremental_refresh_aggregates(spark, tables_dir, loads: int = 4):
    """Load the feed in several steps, bring the aggregates up to date after each, and return their rows."""
    aggregates = changes.refresh_after_loads(
        spark, feed.read_feed_file(spark, tables_dir), feed.read_txn_raw(spark, tables_dir), fresh_dir(spark, "refreshed"), loads
    )
    return changes.stored_items(aggregates)


def account_velocity_in_hours(spark, tables_dir, step_min: int = 1, step_max: int = 168):
    """Sender profiles over a range of hours, from stored hourly parts with exact sets of receivers."""
    root = _loaded_star(spark, tables_dir, rate=1.0)
    parts = checkpoint(receivers.hourly_sender_parts(star_store.read_fact(spark, root)), COMPACT)
    profiles = receivers.profiles_between(parts, star_store.read_accounts(spark, root), step_min, step_max)
    return profiles.select(
        "account_id",
        "total_transactions",
        "fraud_transactions",
        "distinct_counterparties",
        "total_amount_sent",
        "max_amount_sent",
        "first_step",
        "last_step",
    )


def key_audit(spark, tables_dir):
    """Key uniqueness and reference checks over a loaded star and its refreshed aggregates."""
    root = _loaded_star(spark, tables_dir, rate=1.0)
    out = f"{root}/warehouse"
    refresh.refresh_aggregates(spark, root, out)
    return quality.key_audit(
        star_store.read_accounts(spark, root),
        star_store.read_types(spark, root),
        star_store.read_fact(spark, root),
        refresh.read_aggregate(spark, out, "hourly"),
        refresh.read_aggregate(spark, out, "segment"),
        refresh.read_aggregate(spark, out, "velocity"),
    )


def serve_dashboard_reads(spark, tables_dir):
    """Store the hourly, segment and velocity tables, then answer every dashboard read from them."""
    root = _loaded_star(spark, tables_dir, rate=1.0)
    out = f"{root}/warehouse"
    for name in refresh.REFRESH_ORDER:
        refresh.refresh_aggregate(spark, root, out, name)
    return dashboard.dashboard_reads(spark, out, feed.read_lookup_requests(spark, tables_dir))


def refresh_aggregate_versioned(spark, tables_dir, name: str = "velocity", keep_previous: bool = True):
    """Publish one aggregate as the version after the highest folder in the warehouse listing."""
    root = _loaded_star(spark, tables_dir, rate=1.0)
    table = refresh.AGGREGATES[name]
    listing = feed.read_store_listing(spark, tables_dir)
    top = (
        listing.select(F.regexp_extract("file_path", rf"^warehouse/{table}/v=([0-9]+)/", 1).alias("v"))
        .filter(F.col("v") != "")
        .agg(F.max(F.col("v").cast("int")))
        .first()[0]
    )
    out = f"{root}/warehouse"
    next_version = (top or 0) + 1 if keep_previous else None
    version, rows = refresh.refresh_aggregate(spark, root, out, name, keep_previous, next_version)
    newest = max(refresh.version_numbers(spark, f"{out}/{table}"))
    marker = f"{out}/{table}/v={newest:04d}/_SUCCESS"
    return spark.createDataFrame(
        [(table, version, rows, warehouse.exists(spark, marker))],
        "table_name string, new_version int, rows_written bigint, complete boolean",
    )


def findings_run(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """The seven findings result sets over the stored sample and the warehouse listing."""
    sample = checkpoint(kept_rows(spark, tables_dir, rate))  # read by six of the result sets
    return findings.findings_run(sample, feed.read_store_listing(spark, tables_dir))


# --- rules, patterns and the money-flow graph ---------------------------------------------------


def rule_backtest(spark, tables_dir):
    """Each candidate review rule back-tested: rows to review, hits, precision, recalls."""
    return rules.rule_backtest(canonical_rows(spark, tables_dir), feed.read_rule_catalog(spark, tables_dir))


def find_amount_thresholds(spark, tables_dir, min_precision_pct: float = 50):
    """Per type, the lowest amount from which reviewing everything is precise enough."""
    return rules.find_amount_thresholds(canonical_rows(spark, tables_dir), min_precision_pct)


def peak_account_velocity(spark, tables_dir, hours: int = 24):
    """Each sender's busiest day-long stretch."""
    return statements.peak_account_velocity(canonical_rows(spark, tables_dir), hours)


def account_statements(spark, tables_dir):
    """Every transaction of each looked-up account in time order, with breaks in its recorded balance."""
    return statements.account_statements(feed.read_lookup_requests(spark, tables_dir), canonical_rows(spark, tables_dir))


def trace_stolen_money(spark, tables_dir):
    """All rows that money of a fraudulent transfer can pass through, to the points where it can leave."""
    return statements.trace_stolen_money(canonical_rows(spark, tables_dir))


def review_rule_order(spark, tables_dir):
    """Review rules in the order in which each adds the most precise new catches."""
    return rules.review_rule_order(canonical_rows(spark, tables_dir), feed.read_rule_catalog(spark, tables_dir))


def double_postings(spark, tables_dir):
    """Transactions posted more than once, and the amount by which they overstate the volume."""
    return patterns.double_postings(canonical_rows(spark, tables_dir))


def inbound_then_outbound_velocity(spark, tables_dir, hours: int = 24):
    """Likely mule accounts: transfers in and cash-outs within a few hours, ranked by amount."""
    return patterns.inbound_then_outbound_velocity(canonical_rows(spark, tables_dir), hours)


def fraud_feature_table(spark, tables_dir, window_steps: int = 24):
    """Every transaction with what was known about its accounts before it, for fraud models."""
    return patterns.fraud_feature_table(canonical_rows(spark, tables_dir), window_steps)


def fan_in_then_cash_out(spark, tables_dir, window_steps: int = 24, min_inbound: int = 2):
    """Cash-outs by accounts that received several transfers shortly before."""
    return patterns.fan_in_then_cash_out(canonical_rows(spark, tables_dir), window_steps, min_inbound)


def transfer_cash_out_chains(spark, tables_dir, max_lag: int = 0):
    """Transfers followed by an equal cash-out by the receiver, found without labels."""
    return patterns.transfer_cash_out_chains(canonical_rows(spark, tables_dir), max_lag)


def amount_outlier_for_account(spark, tables_dir, min_history: int = 3, factor: float = 10):
    """Transactions far above the same sender's earlier average."""
    return patterns.amount_outlier_for_account(canonical_rows(spark, tables_dir), min_history, factor)


def account_components(spark, tables_dir):
    """Accounts grouped into connected components of the money-flow graph."""
    return graph.account_components(canonical_rows(spark, tables_dir))


def fraud_exposure_hops(spark, tables_dir, max_hops: int = 2):
    """Accounts within a few money hops of a fraud sender, with distance."""
    return graph.fraud_exposure_hops(canonical_rows(spark, tables_dir), max_hops)


# --- streaming -------------------------------------------------------------------------------


def _streamed(spark, tables_dir) -> str:
    """Stream the raw feed through validation into a new deployment folder."""
    base = fresh_dir(spark, "stream")
    read_manifest = lambda: feed.read_feed_file(spark, tables_dir)
    feed_stream.stream_validate_feed(spark, tables_dir, read_manifest, base, file_glob="txn_raw.parquet")
    return base


def stream_validate_feed(spark, tables_dir):
    """Streaming validation of the feed into the canonical table and quarantine."""
    return feed_stream.read_canonical_sink(spark, _streamed(spark, tables_dir))


def stream_hourly_summary(spark, tables_dir):
    """The hourly summary kept current by a stream, late rows included."""
    return feed_stream.stream_hourly_summary(spark, _streamed(spark, tables_dir))


def stream_segment_rates(spark, tables_dir):
    """Segment rates kept current by a stream."""
    return feed_stream.stream_segment_rates(spark, _streamed(spark, tables_dir))


def stream_account_velocity(spark, tables_dir):
    """Sender profiles kept current by a stream, with exact distinct receivers."""
    return feed_stream.stream_account_velocity(spark, _streamed(spark, tables_dir))


def stream_star_load(spark, tables_dir, rate: float = DEFAULT_SAMPLE_RATE):
    """The star schema kept loaded by a stream; returns its fact."""
    return feed_stream.stream_star_load(spark, _streamed(spark, tables_dir), fresh_dir(spark, "star"), rate)


def stream_rule_alerts(spark, tables_dir):
    """One alert per streamed transaction and matching review rule."""
    rules_table = feed.read_rule_catalog(spark, tables_dir)
    return feed_stream.stream_rule_alerts(spark, _streamed(spark, tables_dir), rules_table)


# --- estimates and models ----------------------------------------------------------------------


def quantile_amount_buckets(spark, tables_dir):
    """Data-driven amount bucket edges per type from approximate quantiles."""
    return quantiles.quantile_amount_buckets(canonical_rows(spark, tables_dir))


def daily_review_queue(spark, tables_dir, review_pct: float = 2, history_days: int = 7):
    """A ranked queue for each day, scored by fraud rates of earlier days only."""
    return review_queue.daily_review_queue(canonical_rows(spark, tables_dir), review_pct, history_days)


def train_fraud_classifier(spark, tables_dir):
    """A gradient-boosted fraud classifier trained on non-held-out rows, scoring the held-out rows."""
    return model.train_fraud_classifier(canonical_rows(spark, tables_dir))


# --- further fraud views -------------------------------------------------------------------------


def hourly_type_summary(spark, tables_dir):
    """Shared fraud measures per hour and transaction type."""
    return overview.hourly_type_summary(canonical_rows(spark, tables_dir))


def fraud_rate_by_account_pair_type(spark, tables_dir):
    """Shared fraud measures per sender and receiver account type."""
    return velocity.fraud_rate_by_account_pair_type(canonical_rows(spark, tables_dir))


def balance_consistency_by_type(spark, tables_dir):
    """Per type: balance mismatches, drained senders and their fraud rate."""
    return patterns.balance_consistency_by_type(canonical_rows(spark, tables_dir))
