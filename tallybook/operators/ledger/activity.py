"""Ledger activity per team, estimated with HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tallybook.functions.days import month_start

# 2**13 registers give a standard error of about 1.2% in at most 8 KiB per sketch.
SKETCH_BITS = 13


def estimate_activity(postings: DataFrame) -> DataFrame:
    """Count entries and estimate distinct transactions and shops per team-month, team and month.

    The journal is scanned once; the team and month rollups merge the team-month sketches.
    """
    team_month_sketches = (
        postings.dropna(subset=["team_id", "day"])
        .groupBy("team_id", month_start("day").alias("month"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("transaction_id", SKETCH_BITS).alias("transactions"),
            hll_sketch_agg("shop_id", SKETCH_BITS).alias("shops"),
        )
    )
    sketches_by_level = team_month_sketches.selectExpr(
        """stack(3, 'team_month', team_id, month, 'team', team_id, NULL, 'month', NULL, month)
           AS (level, team_id, month)""",
        "entries",
        "transactions",
        "shops",
    )
    return sketches_by_level.groupBy("level", "team_id", "month").agg(
        F.sum("entries").alias("entry_count"),
        hll_sketch_estimate(hll_union_agg("transactions")).alias("transaction_count"),
        hll_sketch_estimate(hll_union_agg("shops")).alias("shop_count"),
    )
