"""Tests for parsing numbers, dates and durations from strings. The corrupted values are synthetic."""

import random
from contextlib import suppress
from datetime import date
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from lapledger.functions import parsing
from lapledger.operators import cleaning
from lapledger.schemas import OPERATIONAL, RAW, TableSpec
from tests.support import make_dataframe, settings, collect_tuples

ALWAYS_UNREADABLE = [None, "", " ", r"\N", "NaN", "Infinity", "-", "١"]

CASES = {
    parsing.whole_number: {
        **dict.fromkeys(
            [
                "7",
                "07",
                "7.0",
                " 7",
                "7\n",
                "+7",
                "7.",
                "70e-1",
                ".7E1",
                "0000000000007",
            ],
            7,
        ),
        **dict.fromkeys(["0", "-0.0", "0e999999"], 0),
        "2147483647": 2**31 - 1,
        "-2147483648.000": -(2**31),
        **dict.fromkeys(
            [
                "1.5",
                "12T",
                "1d",
                "3,412,007",
                "2147483648",
                "1e999",
                "1e-999",
                "0x1",
                "1 1",
            ]
        ),
        "1." + "0" * 40 + "1": None,
    },
    parsing.identifier: {
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        " -7.0 ": -7,
        **dict.fromkeys(["9223372036854775808", "7.5", "7L"]),
    },
    parsing.decimal_number: {
        " 201.5 ": 201.5,
        "-.5e1": -5.0,
        **dict.fromkeys(["201,5", "198.2 kph", "187d", "1e999", "0x1p3", "."]),
    },
    parsing.iso_date: {
        **dict.fromkeys(
            [
                "2020-02-29",
                " 2020-02-29\t",
                "2020-02-29 23:59:59",
                "2020-02-29T23:30:00.5-08:00",
            ],
            date(2020, 2, 29),
        ),
        **dict.fromkeys(
            [
                "1971-02-30",
                "0000-00-00",
                "0000-01-01",
                "31/13/1968",
                "2020-2-9",
                "2020",
                "2020-02-09 x",
            ]
        ),
    },
    parsing.duration_ms: {
        "9.001": 9_001,
        "23.456": 23_456,
        "1:30.013": 90_013,
        "10:75.000": 675_000,
        "1:02:03.004": 3_723_004,
        "99:99:99.999": 362_439_999,
        **dict.fromkeys(
            [
                "1:3.013",
                "100.000",
                "1:30.01",
                "+1.430",
                "1:30.013 ",
                "1:30.013\n",
                "1:00:00:00.000",
            ]
        ),
    },
    parsing.clock_seconds: {
        "00:00:00": 0,
        "23:59:59": 86_399,
        **dict.fromkeys(["24:00:00", "12:60:00", "1:00:00", "12:00:00\n"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parser_returns_expected_value_or_null(spark, reader, ansi):
    expected = CASES[reader] | dict.fromkeys(ALWAYS_UNREADABLE)
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    ):
        df = make_dataframe(spark, "text string", [(text,) for text in expected])
        assert dict(collect_tuples(df.select("text", reader("text")))) == expected


def test_integer_parsing_matches_exact_arithmetic(spark):
    rng = random.Random(13)

    def random_digits() -> str:
        return "".join(
            rng.choices("0000000127", k=rng.choice([0, 1, 2, 5, 10, 11, 25]))
        )

    def parse_exact(text: str) -> int | None:
        with suppress(ValueError):
            value = Fraction(text)
            return (
                int(value)
                if value.denominator == 1 and -(2**31) <= value < 2**31
                else None
            )
        return None

    signs = ["", "-", " +"]
    points = ["", "."]
    exponents = ["", "e0", "E3", "e-2", "e+9 ", "e-20", "e22", "e"]
    texts = {
        rng.choice(signs)
        + random_digits()
        + rng.choice(points)
        + random_digits()
        + rng.choice(exponents)
        for _ in range(9000)
    }
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    assert dict(collect_tuples(df.select("text", parsing.whole_number("text")))) == {
        text: parse_exact(text) for text in texts
    }


def test_coercion_uses_column_names_and_is_idempotent(spark):
    df = make_dataframe(
        spark, "dob string, rank string, grid string", [("1980-05-06", "2.0", "3.0")]
    )
    assert collect_tuples(cleaning.coerce(cleaning.coerce(df))) == [
        (date(1980, 5, 6), 2, "3.0")
    ]


def test_non_iso_date_formats_are_parsed_only_when_specified(spark):
    df = make_dataframe(
        spark, "date string", [("07/01/1985",), ("1985-01-08",), ("31/13/1968",)]
    )
    assert collect_tuples(cleaning.coerce_dates(df)) == [
        (None,),
        (date(1985, 1, 8),),
        (None,),
    ]
    assert collect_tuples(cleaning.coerce_dates(df, ["dd/MM/yyyy"])) == [
        (date(1985, 1, 7),),
        (date(1985, 1, 8),),
        (None,),
    ]


def test_strict_cast_accepts_missing_values_and_rejects_malformed_values(spark):
    speed_col = cleaning.sentinel_cast("speed", "double", strict=True)
    valid_df = make_dataframe(spark, "speed string", [("201.5",), (r"\N",), (None,)])
    assert collect_tuples(valid_df.select(speed_col)) == [(201.5,), (None,), (None,)]
    with pytest.raises(PySparkException, match="201,5"):
        make_dataframe(spark, "speed string", [("201,5",)]).select(speed_col).collect()


def test_cleaning_fails_if_column_to_drop_is_missing(spark):
    with pytest.raises(ValueError, match="constructorref"):
        cleaning.clean(
            make_dataframe(spark, "constructorid bigint, name string", []),
            "constructors",
        )


def test_conform_matches_by_name_and_rejects_unknown_columns(spark):
    spec = TableSpec.of("teams", "id bigint, name string, founded int")
    assert collect_tuples(
        cleaning.conform(
            make_dataframe(spark, "founded string, id int", [("1950.0", 4)]), spec
        )
    ) == [(4, None, 1950)]
    with pytest.raises(ValueError, match="colour"):
        cleaning.conform(make_dataframe(spark, "id bigint, colour string", []), spec)


def test_operational_schema_declares_expected_constraints():
    assert list(OPERATIONAL) == list(RAW) and len(OPERATIONAL) == 13
    assert [name for name, spec in OPERATIONAL.items() if not spec.key] == ["pit_stops"]
    assert sum(len(spec.foreign_keys) for spec in OPERATIONAL.values()) == 17
