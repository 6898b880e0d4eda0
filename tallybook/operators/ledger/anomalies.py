"""Anomaly detection for journal entries, based on each team's posting patterns.

A *posting pattern* (the ``habit`` column) is an account and a direction: debit, credit or reversal.
An entry is anomalous if its amount is an outlier for the pattern, if the team rarely uses the
pattern, or if it takes effect long before or after it was booked. Each component is on the scale
of a negative log probability, so the components can be summed into one score.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from tallybook.functions.days import to_local_date
from tallybook.operators.joins import join_lookup
from tallybook.operators.ordered import SlicedWindow
from tallybook.operators.sizes import total_bytes
from tallybook.rules import LEDGER_RULES, LedgerRules
from tallybook.session import materialize, materialize_with_metrics

# Weight of a pattern's cross-team prior, as a pseudo-count of entries.
PATTERN_PRIOR = 5
# Log amounts are scaled by this factor and cast to integers, so their sums are order-independent.
SIZE_SCALE = 100
# Variance floor: even a pattern with one fixed amount is assumed to vary by about 10%.
MIN_VARIANCE = (0.1 * SIZE_SCALE) ** 2


class PostingPatterns(NamedTuple):
    """Statistics with one row per team and posting pattern, and their size in bytes."""

    rows: DataFrame
    size: int


def fit_posting_patterns(postings: DataFrame) -> PostingPatterns:
    """Compute each pattern's frequency and log-amount statistics, per team and across all teams."""
    team_stats, metrics = materialize_with_metrics(
        _with_pattern_features(postings)
        .groupBy("team_id", "habit")
        .agg(
            count("*").alias("entries"),
            F.sum("size").alias("sizes"),
            expr("sum(CAST(size * size AS DECIMAL(18,0))) AS squares"),
        ),
        entries=F.sum("entries"),
        # Doubled to cover the columns added below, which are no larger than these.
        size=2 * total_bytes("team_id", "habit", "entries", "sizes", "squares"),
    )
    global_stats = team_stats.groupBy("habit").agg(
        expr("sum(sizes) / sum(entries) AS common_size"),
        expr("double(sum(squares)) / sum(entries) AS common_square"),
        (F.sum("entries") / (metrics["entries"] or 1)).alias("common_share"),
    )
    team_stats = team_stats.withColumns(
        {
            "team_entries": F.sum("entries").over(Window.partitionBy("team_id")),
            "squares": col("squares").cast("double"),
        }
    )
    pattern_stats = join_lookup(
        team_stats,
        global_stats,
        ["habit"],
        spread="team_id",
        lookup_bytes=metrics["size"],
    )
    return PostingPatterns(pattern_stats, metrics["size"])


def score_anomalies(
    postings: DataFrame, patterns: PostingPatterns, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Score the postings that ``patterns`` was fitted on, and report each one's main ``reason``."""
    with_stats = join_lookup(
        _with_pattern_features(postings),
        patterns.rows,
        ["team_id", "habit"],
        spread="id",
        lookup_bytes=patterns.size,
    )
    # Use leave-one-out statistics, so that a lone outlier can't skew its own baseline.
    smoothed_pattern_count = f"(entries - 1 + {PATTERN_PRIOR})"
    smoothed_team_count = f"(team_entries - 1 + {PATTERN_PRIOR})"
    with_baseline = with_stats.selectExpr(
        "*",
        f"(sizes - size + {PATTERN_PRIOR} * common_size) / {smoothed_pattern_count} AS mean",
        f"(squares - size * size + {PATTERN_PRIOR} * common_square) / {smoothed_pattern_count} AS mean_square",
        f"(entries - 1 + {PATTERN_PRIOR} * common_share) / {smoothed_team_count} AS share",
    )
    variance = greatest(expr("mean_square - mean * mean"), lit(MIN_VARIANCE))
    days_late = datediff(to_local_date("transaction_created", rules.zone), "day")
    component_scores = with_baseline.withColumns(
        {
            "amount": expr("(size - mean) * (size - mean)") / (2 * variance),
            "rare_posting": -log("share"),
            "timing": 2 * log1p(F.abs(zeroifnull(days_late))),
        }
    )
    return component_scores.selectExpr(
        "team_id",
        "id AS entry_id",
        "day",
        "account",
        "debit",
        "credit",
        f"rint(expm1(mean / {SIZE_SCALE})) AS usual_amount",
        "amount + rare_posting + timing AS score",
        """CASE greatest(amount, rare_posting, timing)
               WHEN amount THEN 'amount' WHEN timing THEN 'timing' ELSE 'rare_posting'
           END AS reason""",
    )


def build_review_queue(scores: DataFrame) -> DataFrame:
    """Rank each team's entries by descending score, adding the 1-based rank as ``place``.

    Large teams are ranked in range slices to avoid sending all their rows to one task.
    """
    scores = materialize(scores.withColumn("ordinariness", -col("score")))
    rank_window = SlicedWindow.measure(
        scores, ["team_id"], ["ordinariness", "entry_id"]
    )
    return rank_window.running(scores, sums={"place": "1"}).drop("ordinariness")


def _with_pattern_features(postings: DataFrame) -> DataFrame:
    """Drop postings without a team; add the pattern (``habit``) and scaled log amount (``size``)."""
    direction = """CASE WHEN least(debit, credit) < 0 THEN 'reversal'
                        WHEN debit >= credit THEN 'debit' ELSE 'credit' END"""
    return postings.filter("team_id IS NOT NULL").selectExpr(
        "*",
        f"concat_ws('/', account, {direction}) AS habit",
        f"bigint({SIZE_SCALE} * log1p(abs(double(debit) - double(credit)))) AS size",
    )
