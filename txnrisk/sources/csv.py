"""Reading the exported CSV files themselves, for feeds that land as text rather than tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from txnrisk.operators import validation
from txnrisk.schema import CSV_COLUMNS, CSV_SCHEMA, EXPECTED_HEADER

# A line's place in the feed is its file_id above these bits and its line number below them.
LINE_BITS = 31


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV files with the fixed 11-column schema.

    ``enforceSchema=False`` makes Spark compare each file's header with the schema, which
    catches reordered columns; the exact, case-sensitive check is ``header_audit``.  The
    source file and its byte offset come along so rows can be traced back to their file.
    """
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def header_audit(spark: SparkSession, path: str, expected: str = EXPECTED_HEADER) -> DataFrame:
    """One verdict per CSV file under ``path``: its first line and whether it equals ``expected``.

    Reads the files as text and keeps the line at the smallest byte offset of each file, so
    every file is judged in one distributed pass whatever the number of files.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value"),
    )
    first = lines.groupBy("file_path").agg(
        F.min_by(F.col("value"), F.struct("block_start", "pos")).alias("header")
    )
    return first.select(
        "file_path",
        "header",
        F.coalesce(F.col("header") == F.lit(expected), F.lit(False)).alias("header_ok"),
    )


def _typed(text: Column, kind: DataType) -> Column:
    """``text`` as a value of ``kind``; null when it is spelled otherwise or too large."""
    if isinstance(kind, StringType):
        return text
    spelling = r"\A-?[0-9]+(\.[0-9]{1,2})?\z" if isinstance(kind, DecimalType) else r"\A[0-9]+\z"
    return F.when(text.rlike(spelling), text.try_cast(kind))


def _fields(line: Column) -> Column:
    """The fields of a line as written, each after the comma before it."""
    # With a comma before the line, each match is one field and its comma.  Text that is left over
    # follows a closing quote.
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*"|[^,]*)'), F.lit(0))


def _value(field: Column) -> Column:
    """A field without its comma and without quotes around the whole of it."""
    return F.regexp_replace(F.substring(field, 2, 1 << 30), r'(?s)\A"(.*)"\z', "$1")


def _header(exports: DataFrame) -> Column:
    return F.split("content", "\r?\n", 2)[0]


def classify_lines(exports: DataFrame, expected: str = EXPECTED_HEADER) -> DataFrame:
    """Every non-empty line after the header of whole CSV files, typed by position.

    ``exports`` holds one file a row: file_id, file_name, received_at, content.  Lines end at LF or
    CR LF.  A field wholly inside double quotes loses them and may contain commas; nothing is
    trimmed.  ``line_no`` counts every line of the file, the header being 1, and ``row_no`` orders
    lines by file and line.  ``file_reason`` says why the whole file is rejected, and ``reason`` is
    the first rule the line breaks: the file's, ``fields`` for a wrong number of fields, or a row
    rule; both are null for good lines.
    """
    file_reason = F.when(_header(exports) != expected, "file_header").when(F.col("_first").isNull(), "repeat_delivery")
    in_order = F.array(*map(F.lit, range(len(CSV_COLUMNS))))
    return _classify(_with_first(exports).withColumns({"file_reason": file_reason, "places": in_order, "width": F.lit(len(CSV_COLUMNS))}))


def read_renamed_headers(exports: DataFrame, expected: str = EXPECTED_HEADER) -> DataFrame:
    """Files whose header is not ``expected``, with the place of each column where the header tells it.

    Returns file_id, file_name, content, file_reason, places and width (fields a line).  Names are
    compared without a leading byte-order mark, quotes around them, and ASCII case; further columns
    are allowed.  ``file_reason`` is ``file_header`` if a name is missing or repeated, and
    ``repeat_delivery`` for all but the first delivery of a file name.
    """
    line = F.regexp_replace(_header(exports), "^\ufeff", "")
    lowered = lambda text: F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    wanted = [name.lower() for name in CSV_COLUMNS]
    named = (
        _with_first(exports)
        .filter(_header(exports) != expected)
        .withColumn("_marked", _fields(line))
        .withColumn("_names", F.transform("_marked", lambda field: lowered(_value(field))))
    )
    whole = F.concat_ws("", "_marked") == F.concat(F.lit(","), line)
    once = [F.size(F.array_remove("_names", name)) == F.size("_names") - 1 for name in wanted]
    unclear = ~reduce(Column.__and__, once, whole)
    return named.select(
        "file_id",
        "file_name",
        "content",
        F.when(unclear, "file_header").when(F.col("_first").isNull(), "repeat_delivery").alias("file_reason"),
        F.array(*((F.array_position("_names", name) - 1).cast("int") for name in wanted)).alias("places"),
        F.size("_names").alias("width"),
    )


def recover_lines(renamed: DataFrame) -> DataFrame:
    """The lines of the files that ``read_renamed_headers`` accepts, each value by the name of its column.

    Otherwise as ``classify_lines``.
    """
    return _classify(renamed.filter("file_reason is null"))


def _with_first(exports: DataFrame) -> DataFrame:
    firsts = validation.first_deliveries(exports.select("file_id", "file_name", "received_at"))
    return exports.select("file_id", "file_name", "content").join(firsts, "file_id", "left")


def _classify(files: DataFrame) -> DataFrame:
    """Typed lines of files with file_reason, the place of each column, and the number of fields."""
    split = (
        files.select("file_id", "file_reason", "places", "width", F.posexplode(F.split("content", "\r?\n")).alias("_pos", "line"))
        .filter("_pos > 0 and line != ''")
        .withColumn("line_no", F.col("_pos") + 1)
        .withColumn("_fields", _fields(F.col("line")))
    )
    whole = (F.size("_fields") == F.col("width")) & (F.concat_ws("", "_fields") == F.concat(F.lit(","), "line"))

    def field(number: int) -> Column:
        return F.when(whole, _value(F.get("_fields", F.get("places", F.lit(number)))))

    too_large = F.raise_error(F.lit(f"file_id does not fit {63 - LINE_BITS} bits"))
    file_id = F.when(F.col("file_id") >= 1 << (63 - LINE_BITS), too_large.cast("long")).otherwise(F.col("file_id"))
    kinds = {f.name: f.dataType for f in CSV_SCHEMA.fields}
    typed = split.select(
        (F.shiftleft(file_id, LINE_BITS) + F.col("line_no")).alias("row_no"),
        "file_id",
        "line_no",
        "line",
        "file_reason",
        F.when(~whole, "fields").alias("_shape"),
        # Spark copies expressions into those that use them, but not out of a generator: each field is
        # parsed once, whatever number of rules reads it.
        F.inline(F.array(F.struct(*(_typed(field(i), kinds[name]).alias(name) for i, name in enumerate(CSV_COLUMNS))))),
    )
    reason = validation.first_broken_rule(F.coalesce("file_reason", "_shape"))
    return typed.withColumn("reason", reason).drop("_shape")
