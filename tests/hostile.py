"""Generate a small adversarial archive with a high rate of edge cases and malformed values.

All data is synthetic, including the deliberately corrupted text. IDs are sampled from small pools so that
duplicates, ties, orphans and nulls occur in every combination.
"""

import random

from lapledger.schemas import RAW

_TEXTS = [
    "plain",
    "Plain ",
    " lead",
    "",
    r"\N",
    "NA",
    "null",
    "#N/A N/A",
    "#hash",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nbreaks",
    "tab\tbed",
    "Åñé/日本🏁",
    "é" * 255,
]
_OVERLONG_TEXT = "🏁" * 256
_NUMBERS = [
    "1",
    "1",
    "1",
    "2",
    "3",
    "4",
    "1.0",
    " 1 ",
    "+2",
    "03",
    "1e0",
    "30e-1",
    ".3e1",
    "2.",
    "0",
    "-1",
]
_INVALID_NUMBERS = [
    "1.5",
    "1st",
    "1d",
    "NaN",
    "Infinity",
    "3,412",
    "2147483648",
    "0x1",
    "١",
    "-",
    "",
    r"\N",
    "NA",
]
_DURATIONS = [
    "1:20.000",
    "1:20.500",
    "80.000",
    "9.999",
    "0:01:20.000",
    "1:99.000",
    "99:59:59.999",
    "0.000",
]
_INVALID_DURATIONS = [
    "1:2.000",
    "100.000",
    "1:20.00",
    " 1:20.000",
    "1:20.000\n",
    "1:2x.000",
    "",
    r"\N",
]
_CLOCK_TIMES = [
    "00:00:00",
    "14:00:00",
    "14:01:00",
    "14:02:01",
    "14:02:30",
    "14:03:30",
    "14:10:00",
    "23:59:59",
]
_INVALID_CLOCK_TIMES = ["24:00:00", "14:60:00", "4:00:00", "14:00:00 ", r"\N"]
_INVALID_DATES = [
    "1971-02-30",
    "0000-00-00",
    "31/13/1968",
    "2020-1-5",
    "2020",
    "2020-01-05x",
    "",
    r"\N",
]
_FORENAMES = ["Tavrin", "TAVRIN ", " Tavrin", "Tävrin", "Bo", "bo "]
_SURNAMES = [
    "Oskelmund",
    "oskelmund ",
    "Oskelmünd",
    "Oskelmun",
    "Soskelmunt",
    "skelmunde",
    "Li",
    "L",
    "Ło",
    "Lee",
]
_TEAMS = ["Korvessa", "KORVESSA ", " Korvessa", "Körvessa", "Adler"]
_STATUSES = [
    "Brakes",
    "rear BRAKES ",
    "Bräkes",
    "Brake line",
    "Flag",
    "Flag",
    "flag",
    None,
    _OVERLONG_TEXT,
]
_YEARS = [2015, 2016, 2018, 2019, 2019, 2020, 2021, 2023]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate raw rows for all twelve tables.

    Only primary IDs are guaranteed to be valid. Laps that share a key are exact duplicates.
    """
    rng = random.Random(seed)
    ids = {
        "circuitid": [1, 2, 3, 4, 5],
        "raceid": [-3, 0, *range(2**53, 2**53 + 22)],
        "driverid": [-7, 0, *range(2**53, 2**53 + 38)],
        "constructorid": list(range(2**40, 2**40 + 14)),
        "statusid": list(range(len(_STATUSES))),
    }

    def generate_date(years: list[int]) -> str:
        if rng.random() < 0.12:
            return rng.choice(_INVALID_DATES)
        day = f"{rng.choice(years)}-{rng.choice(['01-05', '12-31'])}"
        return rng.choice(
            ["{}", "{}", " {}\t", "{} 23:30:00", "{}T23:30:00-08:00"]
        ).format(day)

    def make_sampler(*choices: list):
        return lambda: rng.choice([value for values in choices for value in values])

    samplers_by_name = {
        **{
            column: make_sampler(pool[:6] * 3, pool, [999])
            for column, pool in ids.items()
        },
        **dict.fromkeys(
            ["q1", "q2", "q3", "duration", "time"],
            make_sampler(_DURATIONS * 2, _INVALID_DURATIONS),
        ),
        "year": make_sampler(_YEARS),
        "date": lambda: generate_date(list(range(2005, 2024))),
        "dob": lambda: generate_date([1970]),
        "forename": make_sampler(_FORENAMES * 3, ["", " ", "NA"]),
        "surname": make_sampler(_SURNAMES),
        "points": make_sampler(
            [0.0, -0.0, 0.1, 0.2, 0.3, 1.5, 25.0, -3.0] * 15, [float("nan")]
        ),
        "lap": make_sampler(list(range(-1, 9)), [63, 64]),
    }
    samplers_by_name_and_type = {
        **{
            (column, "string"): make_sampler(_NUMBERS * 2, _INVALID_NUMBERS)
            for column in RAW["results"].columns
        },
        ("milliseconds", "int"): make_sampler(
            [80_000, 80_500, 9_999, 81_234, 95_000] * 5, [0, -5, 2**31 - 1]
        ),
    }
    samplers_by_type = {
        "int": make_sampler([0, 1, 1, 2, 3, 4]),
        "double": lambda: rng.uniform(-90, 90),
        "string": make_sampler(_TEXTS),
    }

    def generate_value(column: str, data_type: str) -> object:
        if rng.random() < 0.06:
            return None
        if data_type == "string" and column != "surname" and rng.random() < 0.008:
            return _OVERLONG_TEXT
        return (
            samplers_by_name.get(column)
            or samplers_by_name_and_type.get((column, data_type))
            or samplers_by_type[data_type]
        )()

    def generate_row(table: str, **overrides: object) -> dict:
        columns = RAW[table].columns.items()
        return {
            column: generate_value(column, data_type)
            for column, data_type in columns
            if column not in overrides
        } | overrides

    def generate_rows(table: str, keys: list[int]) -> list[dict]:
        return [generate_row(table, **{RAW[table].key[0]: key}) for key in keys]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 100

    car_keys = [
        (race, driver)
        for race in [*ids["raceid"][:8], 999]
        for driver in [*ids["driverid"][:6], 999]
    ]
    lap_keys = [
        (*car_key, lap)
        for car_key in car_keys
        for lap in [*range(-1, 10), 63, 64, 200]
        if rng.random() < 0.93
    ]
    tables = {
        "circuits": generate_rows("circuits", ids["circuitid"]),
        "races": generate_rows("races", ids["raceid"]),
        "drivers": generate_rows("drivers", ids["driverid"]),
        "constructors": [
            generate_row(
                "constructors", constructorid=key, name=rng.choice([*_TEAMS, None])
            )
            for key in ids["constructorid"]
        ],
        "statuses": [
            generate_row("statuses", statusid=key, status=text)
            for key, text in enumerate(_STATUSES)
        ],
        "results": generate_rows(
            "results", [*range(-510, 900, 3), 2**62 + 95, 2**62 + 96]
        ),
        "qualifying": generate_rows("qualifying", list(range(250))),
        "constructor_results": generate_rows("constructor_results", list(range(150))),
        "constructor_standings": generate_rows(
            "constructor_standings", list(range(150))
        ),
        "driver_standings": generate_rows("driver_standings", list(range(300))),
        "lap_times": add_duplicates(
            [
                generate_row("lap_times", raceid=race, driverid=driver, lap=lap)
                for race, driver, lap in lap_keys
            ]
        ),
        "pit_stops": add_duplicates(
            [
                generate_row(
                    "pit_stops",
                    time=rng.choice(_CLOCK_TIMES * 3 + _INVALID_CLOCK_TIMES),
                )
                for _ in range(500)
            ]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
