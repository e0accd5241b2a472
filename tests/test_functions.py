"""Tests for timestamp arithmetic, typed JSON access, exact rounding and error patterns."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_dicts, values
from tidemill.functions import times
from tidemill.functions.exact import exact_mean, exact_percent, exact_sum
from tidemill.functions.text import extract_error_pattern
from tidemill.functions.variants import Json, has_valid_sentinel, parse_with_sentinel
from tidemill.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns


def evaluate(spark, inputs, expression, data_type=STRING):
    """Evaluate the expression for each input and return an ``{input: result}`` dict.

    The expression can reference the input as column ``x`` and its parsed JSON as ``doc``.
    """
    df = make_df(spark, columns(x=data_type), [{"x": value} for value in inputs])
    df = df.withColumn("doc", F.try_parse_json(F.col("x").cast("string")))
    return {
        row["x"]: row["y"]
        for row in collect_dicts(df.select("x", expression.alias("y")))
    }


def test_parses_only_complete_iso_timestamps(spark):
    noon = datetime(2024, 1, 31, 12, tzinfo=UTC)
    expected = {
        "2024-01-31T12:00:00Z": noon,
        "2024-01-31 12:00:00": noon,
        "2024-01-31T17:30:00+05:30": noon,
        "2024-01-31T04:00:00-08:00": noon,
        "2024-01-31T12:00:00.1234569": noon.replace(microsecond=123456),
    }
    malformed = [
        "2024",
        "2024-01-31",
        "12:00:00",
        "now",
        "",
        " ",
        None,
        "31/01/2024 12:00",
    ]
    out_of_range = ["2024-02-30T12:00:00", "2024-01-31T24:00:00", "0000-01-01T00:00:00"]
    expected |= dict.fromkeys([*malformed, *out_of_range, "2024-01-31T12:00:00ZZ"])
    assert evaluate(spark, expected, times.parse_iso_timestamp(F.col("x"))) == expected


def test_floors_timestamps_in_utc_including_pre_epoch(spark):
    end_of_day = datetime(2024, 1, 31, 23, 59, 59, 999999, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    time_parts = F.struct(
        times.floor_timestamp("x", times.HOUR), times.utc_date("x"), times.utc_hour("x")
    )
    actual = evaluate(spark, [end_of_day, pre_epoch], time_parts, TIMESTAMP)
    assert list(actual[end_of_day].values()) == [
        datetime(2024, 1, 31, 23, tzinfo=UTC),
        end_of_day.date(),
        23,
    ]
    assert list(actual[pre_epoch].values()) == [
        pre_epoch.replace(minute=0),
        date(1969, 12, 31),
        23,
    ]


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (
            Json.string,
            {
                '"12"': "12",
                '""': "",
                "12": None,
                "true": None,
                "null": None,
                "[]": None,
            },
        ),
        (
            Json.number,
            {"12": 12.0, "1.5": 1.5, "2e3": 2000.0, '"12"': None, "true": None},
        ),
        (
            Json.whole_number,
            {
                "64": 64,
                "64.0": 64,
                "1e2": 100,
                "64.5": None,
                '"64"': None,
                str(2**63): None,
            },
        ),
        (
            Json.is_empty,
            dict.fromkeys(["null", '""', "0", "0.0", "0e0", "false", "[]", "{}"], True),
        ),
        (
            Json.is_empty,
            dict.fromkeys(['" "', '"0"', '"null"', "1", "true", "[0]"], False),
        ),
        (
            Json.string_list,
            {'["a", "b"]': ["a", "b"], "[]": [], '["a", 1]': None, '"a"': None},
        ),
        (
            Json.type_name,
            {
                "1.5": "number",
                '"1"': "string",
                "null": "null",
                "[1]": "array",
                "{}": "object",
            },
        ),
    ],
)
def test_json_accessors_preserve_types(spark, read, expected):
    assert evaluate(spark, expected, read(Json("doc"))) == expected


def test_distinguishes_missing_key_from_json_null(spark):
    expected = {
        '{"a": {}}': "default",
        '{"a": [1]}': "default",
        '{"a": {"b.c": null}}': None,
    }
    assert (
        evaluate(spark, expected, Json("doc")["a"]["b.c"].string("default")) == expected
    )


def test_rejects_trailing_content_after_json_value(spark):
    expected = dict.fromkeys(["{} x", "{}{}", "{},{}", "{}]", "{},0]", "", None], False)
    expected[' {"a": 1} '] = True
    raw_df = make_df(spark, columns(x=STRING), [{"x": text} for text in expected])
    parsed_df = raw_df.withColumn("parsed", parse_with_sentinel(F.col("x")))
    assert (
        dict(
            parsed_df.select(
                "x", has_valid_sentinel(Json("parsed"), F.col("x"))
            ).collect()
        )
        == expected
    )


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [1.005],
        [-1.005],
        [0.01, 0.02],
        [-0.01, -0.02],
        [0.1, 0.2],
        [99999.99, 100000.02],
    ]
    for _ in range(300):
        magnitude, scale = 10 ** rng.randint(0, 8), rng.choice([2, 2, 3, 6])
        count = rng.choice([1, 2, 4])
        groups.append(
            [round(rng.uniform(-magnitude, magnitude), scale) for _ in range(count)]
        )
    rows = [
        {"key": key, "x": x} for key, group in enumerate(groups) for x in [*group, None]
    ]

    def round_half_up(value, unit):
        return float(value.quantize(Decimal(unit), ROUND_HALF_UP))

    totals = [sum(Decimal(repr(x)) for x in group) for group in groups]
    expected = [
        (
            key,
            round_half_up(total, "0.01"),
            *(round_half_up(total / len(group), unit) for unit in ("0.01", "0.1")),
        )
        for key, (total, group) in enumerate(zip(totals, groups))
    ]
    grouped = make_df(spark, columns(key=BIGINT, x=DOUBLE), rows).groupBy("key")
    result_df = grouped.agg(exact_sum("x"), exact_mean("x"), exact_mean("x", 1)).toDF(
        *"kabc"
    )
    assert values(result_df, *"kabc") == expected


def test_aggregates_include_extreme_values_without_overflow(spark):
    rows = [{"x": 1e300, "n": 2**63 - 1}, {"x": 1.0, "n": 2**63 - 1}]
    df = make_df(spark, columns(x=DOUBLE, n=BIGINT, none=DOUBLE), rows)
    result_df = df.agg(
        exact_sum("x"), exact_mean("n"), exact_sum("none"), exact_mean("none")
    )
    assert tuple(result_df.first()) == (1e300, 2.0**63, None, None)


def test_sum_of_large_values_preserves_cent_precision_in_any_order(spark):
    amounts = [1e22, 0.01, 20000000000000.01, -1e22, -2e13, 3e17, -3e17]
    rows = [{"k": k, "x": x} for k in range(7) for x in amounts[k:] + amounts[:k]]
    sums_df = (
        make_df(spark, columns(k=BIGINT, x=DOUBLE), rows)
        .groupBy("k")
        .agg(exact_sum("x"))
    )
    assert values(sums_df.toDF("k", "total"), "total") == [0.02] * 7


def test_percentages_round_half_up(spark):
    df = make_df(
        spark, columns(a=BIGINT, b=BIGINT), [{"a": 1, "b": 32}, {"a": 0, "b": 5}]
    )
    assert values(df.select(exact_percent("a", "b").alias("rate")), "rate") == [
        0.0,
        3.13,
    ]


def test_extracts_error_pattern_from_first_line(spark):
    expected = {
        "  Lock\ton ROW-7   lost\r\n  at line 3": "lock on # lost",
        "ÉCHEC n°4 Ünï": "Échec # Ünï",
        "\nonly a trace": "",
        None: "",
        "x" * 200_000: "x" * 200_000,
    }
    assert evaluate(spark, expected, extract_error_pattern(F.col("x"))) == expected
