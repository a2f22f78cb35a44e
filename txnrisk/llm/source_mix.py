"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words.  A document is taken a whole number of times plus,
with a probability equal to the rest, once more.  Those fractional probabilities are not drawn
one by one: they move through the null space of two constraints, the number of documents and
the number of words taken, until all but a few have become 0 or 1 (Deville and Tille, "Efficient
balanced sampling: the cube method", 2004).  Blocks of documents do this in parallel; what each
leaves open is gathered and moved on, and only the last one or two documents of a source have to
land by rounding.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.runtime import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 2_000
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """source, source_size, documents and target: the words that the mix takes from each source.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times
    all words by weight.  A target stops at ``most`` times its source's words, and the rest is
    shared again among the others.  That has a closed form: in order of words per weight, a
    leading part of the sources is full, and the others stand at one common level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    # These windows see one row per source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(0))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    filled = by_fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        totals.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(min(share, most))))
        .withColumn("weight_after", F.sum("weight").over(everything) - F.sum("weight").over(filled))
        .withColumn("cap_to_here", F.sum("cap").over(filled))
    )
    # Level of the open sources if those before this one are full; the first that holds is right.
    level = (F.col("wanted") - F.col("cap_to_here") + F.col("cap")) / (F.col("weight_after") + F.col("weight"))
    holds = level * F.col("weight") <= F.col("cap")
    return (
        ranked.withColumn("level", F.min_by(F.when(holds, level), F.when(holds, F.struct(F.col("cap") / F.col("weight"), "place"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "documents", "target")
    )


def balance(chances: list[float], sizes: list[int], draw: random.Random) -> list[float]:
    """Move chances until at most two are neither 0 nor 1, keeping their sum and the expected size."""
    chances, open_ = list(chances), []
    for unit, chance in enumerate(chances):
        if 0 < chance < 1:
            open_.append(unit)
        while len(open_) == 3:
            a, b, c = (sizes[i] for i in open_)
            # Orthogonal to (1, 1, 1) and to the sizes; any direction of sum 0 will do if those agree.
            direction = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
            ahead = [((1 - chances[i]) / d if d > 0 else -chances[i] / d, i) for i, d in zip(open_, direction, strict=True) if d]
            back = [(chances[i] / d if d > 0 else (chances[i] - 1) / d, i) for i, d in zip(open_, direction, strict=True) if d]
            (up, up_unit), (down, down_unit) = min(ahead), min(back)
            step, done = (up, up_unit) if draw.random() * (up + down) < down else (-down, down_unit)
            for i, d in zip(open_, direction, strict=True):
                moved = chances[i] + step * d
                chances[i] = float(round(moved)) if i == done or abs(moved - round(moved)) < 1e-9 else moved
            open_ = [i for i in open_ if 0 < chances[i] < 1]
    return chances


def land(chances: list[float], sizes: list[int]) -> list[float]:
    """Round what is still open, largest first, so that the words taken stay nearest to their sum."""
    chances, debt = list(chances), 0.0
    for i in sorted((i for i, p in enumerate(chances) if 0 < p < 1), key=lambda i: -sizes[i]):
        expected = chances[i] * sizes[i] + debt
        chances[i] = float(abs(expected - sizes[i]) < abs(expected))
        debt = expected - chances[i] * sizes[i]
    return chances


def _balance_blocks(rows: DataFrame, block: Column, last: bool) -> DataFrame:
    """Run ``balance`` in each block of each source; with ``last``, land the rest too."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        sizes = rows["size"].to_pylist()
        draw = random.Random(f"{rows['source'][0].as_py()}/{rows['block'][0].as_py()}/{len(rows)}")
        chances = balance(rows["chance"].to_pylist(), sizes, draw)
        chances = land(chances, sizes) if last else chances
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chances))

    blocked = rows.withColumn("block", block)
    return blocked.groupBy("source", "block").applyInArrow(run, blocked.schema).drop("block")


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    weights: tuple[float, ...] = WEIGHTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size (words), source_size, target, copies.

    See ``source_targets`` for the targets.  No document is taken more than ``most`` times (rounded
    up), reruns agree, and the words taken from a source differ from its target by the landing of
    at most two documents.  Null and empty texts have size 0; a null source is a source of its own;
    repeated rows are separate documents; other columns are ignored; an empty table gives no rows.
    """
    sizes = checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = checkpoint(source_targets(sizes, share, most, weights))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = (
        sizes.join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
        .drop("target_source")
        .withColumn("whole", F.floor(rate + 1e-12))
        .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    )
    largest = targets.agg(F.max("documents")).first()[0] or 0
    settled = []
    while largest > block_rows:
        # Blocks of a hot source share its rows; each leaves at most two documents open.
        blocks = F.ceil(F.col("documents") / block_rows)
        rows = checkpoint(_balance_blocks(rows, F.pmod(F.xxhash64("doc_id", "size"), blocks), last=False))
        still_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(rows.filter(~still_open))
        rows = rows.filter(still_open).withColumn("documents", 2 * blocks)
        largest = 2 * -(-largest // block_rows)
    rows = _balance_blocks(rows, F.lit(0).cast("long"), last=True)
    for part in settled:
        rows = rows.unionByName(part)
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    )


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as many times as it is taken, with the columns of ``docs``.

    Rows that repeat a doc_id are all taken as often as the one taken most.
    """
    copies = checkpoint(mix.groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0"))
    # ``copies`` grows with the documents, so it is never broadcast.
    taken = docs.alias("docs").join(copies.alias("mix").hint("merge"), F.col("docs.doc_id").eqNullSafe(F.col("mix.doc_id")))
    return taken.select("docs.*", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))).alias("_copy")).drop("_copy")
