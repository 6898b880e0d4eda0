"""Tests for column expressions: dates, currency, text parsing, JSON and metric keys."""

import hashlib
import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, to_json

from tallybook.functions.days import date_range, to_local_date
from tallybook.functions.json_values import is_json
from tallybook.functions.metric_keys import DAY_TEAM_ACCOUNT, metric_id
from tallybook.functions.money import format_rupiah
from tallybook.functions.source_text import json_value, parse_text, to_snake_case
from tests.support import at, day, make_df, tuples


def evaluate(spark, data_type, inputs, expression):
    """Evaluate an expression over column ``x`` and map each input to its result."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs]).select(
        expression
    )
    return dict(zip(inputs, (value for (value,) in tuples(df)), strict=True))


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        (
            "UTC",
            {
                "2026-01-01T00:00:00": "2026-01-01",
                "2025-12-31T23:59:59.999999": "2025-12-31",
                "1969-12-31T23:59:59.5": "1969-12-31",
            },
        ),
        (
            "Asia/Jakarta",
            {"2025-12-31T17:00": "2026-01-01", "2025-12-31T16:59": "2025-12-31"},
        ),
    ],
)
def test_to_local_date_uses_given_time_zone_instead_of_session_zone(
    spark, zone, expected
):
    actual = evaluate(spark, "TIMESTAMP", expected, to_local_date("x", zone))
    assert actual == {timestamp: day(text) for timestamp, text in expected.items()}


def test_date_range_is_ascending_or_empty(spark):
    dates = date_range(col("x"), lit(day("2026-03-09")))
    assert evaluate(spark, "DATE", ["2026-03-07", "2026-03-10", None], dates) == {
        "2026-03-07": [day("2026-03-07"), day("2026-03-08"), day("2026-03-09")],
        "2026-03-10": [],
        None: [],
    }


def test_format_rupiah(spark):
    expected = {
        224923535: "224.923.535,00",
        -1234.5: "-1.234,50",
        -123: "-123,00",
        0: "0,00",
        "-0.05": "-0,05",
        "12345678901234567890.12": "12.345.678.901.234.567.890,12",
        None: None,
    }
    assert (
        evaluate(spark, "DECIMAL(28,2)", expected, format_rupiah(col("x"))) == expected
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        ("boolean", {"t": True, "f": False}, ["true", "yes", "1", ""]),
        (
            "bigint",
            {"-7": -7, str(2**63 - 1): 2**63 - 1},
            [" 7", "7\n", "7.0", str(2**63), ""],
        ),
        (
            "decimal(18,2)",
            {"-1250.50": Decimal("-1250.50"), "0.125": Decimal("0.13")},
            ["NaN", "Infinity", "1" * 17],
        ),
        ("double", {"1e-05": 1e-05, "-Infinity": float("-inf")}, ["1d", "0x1p3"]),
        (
            "timestamp",
            {
                "2026-05-02 09:30:00.25+07": at("2026-05-02T02:30:00.25"),
                "2026-05-02T02:30:00.25Z": at("2026-05-02T02:30:00.25"),
                "2026-05-01 23:00:00-03:30": at("2026-05-02T02:30:00"),
            },
            [
                "infinity",
                "-infinity",
                "now",
                "2026-02-30 00:00:00Z",
                "2026-05-02 09:30:00",
            ],
        ),
    ],
)
def test_parse_text_casts_valid_values_and_nulls_invalid_values(
    spark, data_type, fitting, unfit
):
    expected = fitting | dict.fromkeys([*unfit, None])
    assert (
        evaluate(spark, "STRING", expected, parse_text(col("x"), data_type)) == expected
    )


def test_parse_text_rejects_unsupported_types(spark):
    with pytest.raises(ValueError, match="array"):
        parse_text(col("x"), "array<int>")


def test_json_value_conversion_is_typed_and_lossless(spark):
    cases = [
        (16, "t", True),
        (20, "9007199254740993", 9007199254740993),
        (25, "12", "12"),
        (701, "2.5", Decimal("2.5")),
        (701, "NaN", "NaN"),
        (1700, "-12345678901234567.25", Decimal("-12345678901234567.25")),
        (1184, "2026-05-02 09:30:00.25+07", "2026-05-02T02:30:00.25Z"),
        (1184, "infinity", "infinity"),
        (3802, '{"a": [1]}', {"a": [1]}),
        (3802, '{"a": [1', '{"a": [1'),
        (1009, "{a,b}", "{a,b}"),
    ]
    df = make_df(spark, "type_id BIGINT, text STRING", [case[:2] for case in cases])
    actual = tuples(df.select(to_json(json_value(col("text"), col("type_id")))))
    assert [json.loads(text, parse_float=Decimal) for (text,) in actual] == [
        c[2] for c in cases
    ]


def test_is_json_requires_single_complete_value(spark):
    valid = ['{"a": 1}', " [1, 2] ", "null", '"x"', "7"]
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "1, 2",
        "[1]]",
        '{"a":',
        "{'a': 1}",
        "NaN",
        "",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys([*malformed, None], False)
    assert evaluate(spark, "STRING", expected, is_json(col("x"))) == expected


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("ID", "id"),
        ("TeamID", "team_id"),
        ("OrderMpTotal", "order_mp_total"),
        ("HTTPCode", "http_code"),
        ("status", "status"),
    ],
)
def test_snake_case(name, column):
    assert to_snake_case(name) == column


def test_is_cell_requires_exact_key_family_match(spark):
    expected = {
        "day_team_account/2025-02-28/31/cash/debit": True,
        "day_team_account/2025-02-28/031//balance": True,
        "day_team_account/2025-02-30/31/cash/debit": False,
        "day_team_account/2025-2-28/31/cash/debit": False,
        "day_team_account/2025-02-28/٣١/cash/debit": False,
        "day_team_account/2025-02-28/31/cash/debit\n": False,
        "day_team_account/2025-02-28/31/cash/last_balance": False,
        "day_team_account/2025-02-28/31/debit": False,
        "day_team_account_toteam/2025-02-28/31/cash/4/debit": False,
        f"day_team_account/2025-02-28/{'1' * 19}/cash/debit": False,
    }
    assert (
        evaluate(spark, "STRING", expected, DAY_TEAM_ACCOUNT.is_cell("x")) == expected
    )


def test_metric_id_is_reproducible_without_spark(spark):
    keys = [f"team_account/{team}/käse" for team in range(8)]
    expected = {
        k: int.from_bytes(hashlib.md5(k.encode()).digest()[:8], signed=True)
        for k in keys
    }
    assert evaluate(spark, "STRING", keys, metric_id("x")) == expected
