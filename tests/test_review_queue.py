"""The daily queue learns from earlier days only, and catches most fraud."""

from pyspark.sql import functions as F

from txnrisk.operators import review_queue, validation
from txnrisk.sources import feed


def test_queue_of_the_feed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = validation.validate_feed(feed.read_feed_file(spark, folder), feed.read_txn_raw(spark, folder)).cache()
    queue = review_queue.daily_review_queue(rows).cache()
    day = F.expr("cast((step - 1) div 24 + 1 as int)")
    sizes = {r["day"]: r["count"] for r in rows.groupBy(day.alias("day")).count().filter("day > 7").collect()}
    found = {}
    for r in queue.orderBy("day", "position").collect():
        found.setdefault(r["day"], []).append(r)
    assert {d: len(q) for d, q in found.items()} == {d: -(-n * 2 // 100) for d, n in sizes.items()}
    for q in found.values():
        assert [r["position"] for r in q] == list(range(1, len(q) + 1))
        assert all(a["fraud_score"] >= b["fraud_score"] for a, b in zip(q, q[1:]))
    late_fraud = rows.filter(day > 7).filter("is_fraud").count()
    assert queue.filter("is_fraud").count() >= 0.6 * late_fraud > 0

    # Other labels from day 12 on change no score up to that day.
    changed = rows.withColumn("is_fraud", F.when(day >= 12, ~F.col("is_fraud")).otherwise(F.col("is_fraud")))
    scores = lambda frame: sorted(map(tuple, frame.filter("day <= 12").select("day", "position", "source_row_id", "fraud_score").collect()))
    assert scores(review_queue.daily_review_queue(changed)) == scores(queue)
    assert review_queue.daily_review_queue(rows.limit(0)).count() == 0
