"""Tests for column expressions. All malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, lit

from pegledger.functions import amounts, dates, json
from pegledger.functions.addresses import mentioned_account, remote_chain
from tests.compare import rows_in_order


def evaluate_expression(spark, expression, cases: dict) -> dict:
    """Map each input to the expression's result, given columns `text` (raw) and `body` (parsed)."""
    input_df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    return dict(
        rows_in_order(json.with_body(input_df, "text").select("text", expression))
    )


def test_number_parsing_accepts_sign_fraction_exponent_and_padding(spark):
    numbers = {
        "25": 25,
        " -3 ": -3,
        "+1.5": 1.5,
        "2e3": 2000,
        ".5": 0.5,
        "7.": 7,
        "25E-2": 0.25,
    }
    extreme = {
        "1e32": 1e32,
        "-" + "9" * 38: -1e38,
        "9" * 39: 1e39,
        "1e99": 1e99,
        "1e-999999999": 0,
    }
    invalid = [
        "",
        "n/a",
        "25uusdc",
        "1,000",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "٣",
        None,
    ]
    cases = numbers | extreme | dict.fromkeys(invalid)
    assert evaluate_expression(spark, amounts.try_parse_number("text"), cases) == cases
    assert (
        evaluate_expression(
            spark, amounts.to_micro_units(amounts.parse_exact_amount("text")), cases
        )
        == cases
    )


def test_parse_number_raises_on_malformed_input_but_allows_null(spark):
    cases = {"25": 25, None: None}
    assert evaluate_expression(spark, amounts.parse_number("text"), cases) == cases
    with pytest.raises(PySparkException, match="Malformed amount: n/a"):
        spark.range(1).select(amounts.parse_number(lit("n/a"))).collect()


def test_parse_whole_units_requires_one_to_thirty_ascii_digits(spark):
    cases = {"007": 7, "9" * 30: 10**30 - 1}
    cases |= dict.fromkeys(["9" * 31, "", "1\n", " 1", "-1", "1.0"])
    assert evaluate_expression(spark, amounts.parse_whole_units("text"), cases) == cases


def test_amounts_keep_full_precision_until_converted_for_display(spark):
    supply = amounts.units_to_exact_amount(lit(Decimal(2**53 + 1)))
    stored = amounts.with_token_columns(
        spark.range(1).select("id", supply.alias("supply_micro"))
    )
    assert stored.columns == ["id", "supply", "supply_micro"]
    assert rows_in_order(amounts.drop_token_columns(stored)) == [
        (0, {"whole": 2**53 + 1, "rest": 0})
    ]
    assert rows_in_order(amounts.drop_exact_columns(stored)) == [(0, 2**53 / 1e6)]


def test_json_parsing_requires_a_single_complete_value(spark):
    valid = ['{"a": "x"}', ' {\n "a" : "x" } ', '{"a": "y", "a": "x"}']
    invalid = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"},{}',
        '{"a": "x"}]',
        "{'a': 'x'}",
        "",
        None,
    ]
    invalid += ['{"a": "x"},1] junk', '{"a": "x"},0]']
    cases = dict.fromkeys(valid, "x") | dict.fromkeys(
        [*invalid, '[{"a": "x"}]', '{"A": "x"}']
    )
    assert (
        evaluate_expression(spark, json.json_string(json.BODY, "$.a"), cases) == cases
    )


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (json.json_string, ["5", None, None, None, None, "[x", None, None, None]),
        (
            json.json_scalar,
            ["5", "5", "5", "1" + "0" * 24, "true", "[x", None, None, None],
        ),
        (json.json_whole_units, [5, 5, None, 10**24, None, None, None, None, None]),
        (json.json_has, [True] * 8 + [False]),
    ],
)
def test_json_readers_distinguish_field_types(spark, reader, expected):
    fields = [
        '"5"',
        "5",
        "5.0",
        "1" + "0" * 24,
        "true",
        '"[x"',
        "[5]",
        '{"b": 5}',
        "null",
    ]
    cases = {
        f'{{"a": {field}}}': value
        for field, value in zip(fields, expected, strict=True)
    }
    assert evaluate_expression(spark, reader(json.BODY, "$.a"), cases) == cases


def test_json_whole_units_rejects_large_number_with_zero_fraction(spark):
    digits = "1" + "0" * 19
    cases = {f'{{"a": {digits}.0}}': None}
    cases |= {f'{{"b": "\\".0", "c": [1.0, {digits}.00], "a":{digits}.0 }}': None}
    cases[
        f'{{"a": {digits}, "b": {digits}.0, "c": {digits}.05, "d": {digits}.0e1}}'
    ] = (10**19)
    assert (
        evaluate_expression(spark, json.json_whole_units(json.BODY, "$.a"), cases)
        == cases
    )
    string_cases = {f'{{"a": "[{digits}.0]"}}': f"[{digits}.0]"}
    assert (
        evaluate_expression(spark, json.json_string(json.BODY, "$.a"), string_cases)
        == string_cases
    )


def test_json_readers_do_not_raise_on_pathological_input(spark):
    numbers = [
        "1e400",
        "1e-400",
        "-0.0",
        "0.0000001",
        "100.0",
        "9" * 39,
        "9" * 2000,
        "1e9999999",
    ]
    nested = [
        "[" * 900 + "]" * 900,
        "[" * 5000,
        '{"": {"`": 1}}',
        f"[0.{'1' * 37}, {'9' * 38}]",
    ]
    strings = [
        r'"\ud800"',
        r'"\u0000"',
        '"' + "7" * 70_000 + '"',
        '"1e-999"',
        '"0e999"',
    ]
    cases = dict.fromkeys(f'{{"a": {field}}}' for field in numbers + nested + strings)
    assert (
        evaluate_expression(spark, json.json_whole_units(json.BODY, "$.a"), cases)
        == cases
    )
    parsed = evaluate_expression(
        spark, amounts.try_parse_number(json.json_scalar(json.BODY, "$.a")), cases
    )
    assert set(parsed.values()) == {None, 0, 1e-7, 100, 1e39, float("inf")}
    assert set(
        evaluate_expression(spark, json.json_is_object(json.BODY), cases).values()
    ) == {True, False}


def test_mentioned_account_strips_quotes_without_trimming_or_lowercasing(spark):
    cases = {'"home1a"': "home1a", 'ho"me1a': "home1a", " home1a": None, "HOME1A": None}
    assert evaluate_expression(spark, mentioned_account("text"), cases) == cases


def test_remote_chain_is_derived_from_address_prefix(spark):
    cases = {"0xabc": "evm", "osmo1zed": "osmo", "OSMO1": "unknown", "": "unknown"}
    assert evaluate_expression(spark, remote_chain("text"), cases) == cases


@pytest.mark.parametrize(
    ("run_time", "first_day"),
    [("2025-03-10 08:00", 10), ("2025-03-10 00:00", 9), ("2025-03-10 02:00+02:00", 9)],
)
def test_one_day_lookback_includes_previous_day_only_at_utc_midnight(
    run_time, first_day
):
    assert dates.lookback_start(datetime.fromisoformat(run_time), 1) == date(
        2025, 3, first_day
    )


@pytest.mark.parametrize("offsets", [[], [3], [0, 1, 2, 50], range(0, 100, 3)])
def test_on_days_filters_to_requested_dates(spark, offsets):
    hourly_df = spark.range(2400).selectExpr(
        "timestamp_seconds(id * 3600) AS block_timestamp"
    )
    days = {date(1970, 1, 1) + timedelta(days=offset) for offset in offsets}
    daily_counts = (
        hourly_df.filter(dates.on_days(days)).groupBy(dates.to_utc_date()).count()
    )
    assert dict(rows_in_order(daily_counts)) == dict.fromkeys(days, 24)
