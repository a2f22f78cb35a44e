"""The findings report: seven result sets over the loaded sample and the warehouse listing.

1 sample composition, 2 fraud by type, 3 segments by fraud rate, 4 flag performance,
5 top fraud accounts, 6 top fraud hours, 7 table footprint.  The result sets have different
columns, so each row is returned as JSON beside its set name and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import overview, sampling, segments, storage, velocity

RESULT_SETS = [
    "sample_composition",
    "fraud_by_type",
    "segments_by_rate",
    "flag_performance",
    "top_fraud_accounts",
    "top_fraud_hours",
    "table_footprint",
]


def findings_run(sample: DataFrame, listing: DataFrame, cap_mb: int = 500) -> DataFrame:
    """All seven result sets over canonical ``sample`` rows and a warehouse ``listing``."""
    by_type = segments.fraud_by_type(sample)
    sets = {
        "sample_composition": (sampling.sample_composition(sample), None),
        "fraud_by_type": (by_type, "position"),
        "segments_by_rate": (segments.segments_by_rate(segments.segment_rates(sample)), "rank"),
        "flag_performance": (overview.flag_performance(sample), None),
        "top_fraud_accounts": (velocity.top_fraud_accounts(velocity.sender_profiles(sample)), "rank"),
        "top_fraud_hours": (overview.top_fraud_hours(overview.hourly_summary(sample)), "rank"),
        "table_footprint": (storage.table_footprint(listing, cap_mb), "position"),
    }
    out = None
    for number, name in enumerate(RESULT_SETS, start=1):
        df, pos = sets[name]
        part = df.select(
            F.lit(number).alias("result_number"),
            F.lit(name).alias("result_set"),
            (F.col(pos) if pos else F.lit(1)).cast("int").alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
        )
        out = part if out is None else out.unionByName(part)
    return out
