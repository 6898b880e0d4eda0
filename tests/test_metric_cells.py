"""Tests for converting metrics to and from counter store cells, and for the metric export."""

from tallybook.functions import metric_keys
from tallybook.jobs.metric_export import export_metrics
from tallybook.operators.ledger.cells import cells_to_rows, rows_to_cells
from tallybook.plans import ledger
from tests.support import assert_same_rows, at


def test_rows_round_trip_through_cells(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    for family, query in {
        metric_keys.DAY_TEAM_TO_TEAM: ledger.daily_team_to_team_account,
        metric_keys.TEAM_BALANCE: ledger.team_last_balance,
    }.items():
        df = query(spark, data_dir).select(*family.dimensions, *family.measures)
        cells = rows_to_cells(df, family).selectExpr(
            "*", "1 AS seq", "now() AS updated_at"
        )
        assert_same_rows(cells_to_rows(cells, family).select(*df.columns), df.dropna())


def test_export_upserts_recent_metrics_and_preserves_other_rows(landing, target):
    def read_exported():
        return target.read("exported_team_account").select(
            "team_id", "debit", "credit", "balance"
        )

    landing.add(
        "metric_cells",
        [
            (1, "team_account/1/cash/debit", 5, "2020-01-01"),
            (2, "team_account/1/cash/credit", 2, "2023-02-28"),
            (3, "team_account/2/cash/debit", 7, "2023-06-01"),
            (4, "team_account/2/cash/debit", 8, "2023-02-27"),
            (5, "team_account/t3/cash/debit", 9, "2023-06-01"),
            (6, "team_accounts/3/cash/debit", 9, "2023-06-01"),
        ],
    )
    export_metrics(landing.source, target, at("2024-02-29"))
    assert len(target.names()) == 4
    assert_same_rows(read_exported(), [(1, 5, 2, 0)])
    assert_same_rows(target.read("malformed_cells").select("seq"), [(5,)])
    assert not any(export_metrics(landing.source, target, at("2024-02-29")).values())

    landing.add("metric_cells", [(7, "team_account/2/cash/balance", 8, "2025-01-01")])
    export_metrics(landing.source, target, at("2025-06-01"))
    assert_same_rows(read_exported(), [(1, 5, 2, 0), (2, 8, 0, 8)])
