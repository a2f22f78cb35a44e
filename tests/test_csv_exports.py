"""CSV exports: quoting and damaged lines, loads that equal those of the feed tables, and line limits."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from txnrisk.operators import star, validation
from txnrisk.plans import feed_load, load, star_store
from txnrisk.schema import CSV_COLUMNS, CSV_EXPORT_SCHEMA, EXPECTED_HEADER
from txnrisk.sources import csv, feed

GOOD = "1,PAYMENT,5.5,C1,0,0.00,M1,-1,2,0,00"


def _exports(spark, *contents, name=None):
    rows = [(i, name or f"f{i}", datetime(2030, 1, i), text) for i, text in enumerate(contents, start=1)]
    return spark.createDataFrame(rows, CSV_EXPORT_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_and_their_reasons(spark):
    # Damaged lines made up for the test.
    lines = {
        GOOD: None,
        GOOD.replace("C1", '"C,1"'): None,
        GOOD.replace("C1", '"C1"x'): "fields",
        GOOD + ",": "fields",
        ",,,,,,,,,,": "step",
        GOOD.replace("1,P", "1.0,P"): "step",
        GOOD.replace("1,P", "99999999999,P"): "step",
        GOOD.replace("5.5", "5.555"): "amount",
        GOOD.replace("5.5", "1e3"): "amount",
        GOOD.replace("C1", " C1"): "orig_account",
        GOOD.replace("-1", "NaN"): "balance",
        GOOD + "\r": "is_flagged_fraud",
        EXPECTED_HEADER: "step",
    }
    content = "\r\n".join([EXPECTED_HEADER, "", *lines])
    found = csv.classify_lines(_exports(spark, content)).orderBy("line_no").collect()
    assert [(r["line_no"], r["reason"]) for r in found] == list(enumerate(lines.values(), start=3))
    assert found[1]["nameOrig"] == "C,1"


def test_rejected_files(spark):
    text = f"{EXPECTED_HEADER}\n{GOOD}"
    found = csv.classify_lines(_exports(spark, text, text, "\ufeff" + text, "", name="same"))
    assert _rows(found.select("file_id", "reason").filter("reason is not null")) == [(2, "repeat_delivery"), (3, "file_header")]


def test_load_equals_that_of_the_tables(spark, data_dir):
    feed_file = feed.read_feed_file(spark, f"{data_dir}/odd")
    txn_raw = feed.read_txn_raw(spark, f"{data_dir}/odd")
    line = F.concat_ws(",", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CSV_COLUMNS))
    lines = txn_raw.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("row_no", line.alias("line")))).alias("lines"))
    content = F.concat_ws("\n", "header", F.col("lines.line"))
    exports = feed_file.join(lines, "file_id").select("file_id", "file_name", "received_at", content.alias("content"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    from_text = load.load_csv_exports(spark, exports, f"{root}/text")
    assert _rows(from_text) == _rows(load.load_star_schema(spark, feed_file, txn_raw, f"{root}/tables"))
    assert from_text.count() > 0


def test_limit_counts_invalid_lines_of_accepted_files(spark):
    exports = _exports(spark, f"x\n{GOOD}", f"{EXPECTED_HEADER}\n\n{GOOD}\nbad", f"{EXPECTED_HEADER}\n{GOOD}\n{GOOD}")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert [load.load_csv_exports(spark, exports, f"{root}/{n}", 1.0, limit=n).count() for n in (0, 1, 3)] == [3, 1, 2]
    fact = star_store.read_fact(spark, f"{root}/3")
    back = star.fact_as_canonical(fact, star_store.read_accounts(spark, f"{root}/3"), star_store.read_types(spark, f"{root}/3"))
    assert [r["orig_account_id"] for r in back.collect()] == ["C1", "C1"]


def test_files_are_recovered_by_the_names_in_their_header(spark):
    names = EXPECTED_HEADER.split(",")
    values = GOOD.split(",")
    turned, more = names[::-1], [*names[:3], "note", *names[3:]]
    # Headers damaged on purpose for the test.
    files = [
        f"{','.join(turned)}\n{','.join(values[::-1])}",
        f"\ufeff{EXPECTED_HEADER.upper()}\r\n{GOOD}\r\n{GOOD},1",
        ",".join(f'"{n}"' for n in more) + f"\n{','.join([*values[:3], 'a b', *values[3:]])}",
        f"{EXPECTED_HEADER}\n{GOOD}",
        f"{EXPECTED_HEADER.replace('step', 'stp')}\n{GOOD}",
        f"{EXPECTED_HEADER},step\n{GOOD},1",
        "",
    ]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, rejected = feed_load.write_recovered_exports(_exports(spark, *files), f"{out}/apart")
    assert _rows(rejected.select("file_id", "file_reason")) == [(5, "file_header"), (6, "file_header"), (7, "file_header")]
    assert _rows(lines.select("file_id", "line_no", "reason").fillna("")) == [(1, 2, ""), (2, 2, ""), (2, 3, "fields"), (3, 2, "")]
    whole = csv.classify_lines(_exports(spark, *files)).filter("reason is null")
    expected = validation.to_canonical(whole).drop("source_row_id").first()
    assert {tuple(r) for r in feed_load.canonical_rows(lines).drop("source_row_id").collect()} == {tuple(expected)}
    _, again = feed_load.write_recovered_exports(_exports(spark, files[0], files[0], name="same"), f"{out}/repeated")
    assert _rows(again.select("file_id", "file_reason")) == [(2, "repeat_delivery")]
