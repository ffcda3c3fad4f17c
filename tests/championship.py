"""A synthetic three-race championship, small enough to compute expected results by hand."""

from lapledger.schemas import RAW


def _build_raw_rows(table: str, columns: str, *rows: tuple) -> list[dict]:
    return [
        dict.fromkeys(RAW[table].columns) | dict(zip(columns.split(), row, strict=True))
        for row in rows
    ]


def championship_tables() -> dict[str, list[dict]]:
    """Return raw rows that satisfy every constraint. Two drivers share a name, and 2020 has no races."""
    table_data = {
        "circuits": (
            "circuitid name country",
            (1, "North Ring", "Sweden"),
            (2, "Bay Street", "Chile"),
            (3, "Idle Park", "Peru"),
        ),
        "races": (
            "raceid year round circuitid name date",
            (10, 2019, 1, 1, "North GP", "2019-03-31"),
            (11, 2019, 2, 2, "Bay GP", "2019-04-01 14:00:00"),
            (12, 2021, 1, 1, "North GP", "2021-12-31"),
        ),
        "drivers": (
            "driverid forename surname",
            (1, "Ana", "Roy"),
            (2, "Bo", "Lee"),
            (3, "Bo", "Lee"),
            (4, None, "Solo"),
        ),
        "constructors": (
            "constructorid name",
            (1, "AFX"),
            (2, "Adler"),
            (3, "Äero"),
            (4, None),
            (5, "bolt"),
        ),
        "statuses": (
            "statusid status",
            (1, "Finished"),
            (4, "Collision"),
            (23, "Brakes"),
            (135, "Brake duct"),
        ),
        "results": (
            "resultid raceid driverid constructorid position points statusid",
            (1, 10, 1, 1, "1", 25.0, 1),
            (2, 10, 2, 2, r"\N", 0.0, 23),
            (3, 10, 4, 2, r"\N", 0.0, 135),
            (4, 11, 1, 1, "2", 0.5, 1),
            (5, 11, 2, 2, "1.0", 25.0, 1),
            (6, 11, 4, 2, r"\N", None, 999),
            (7, 12, 1, 1, r"\N", 0.0, 4),
            (8, 12, 3, 2, "1", 25.0, 1),
        ),
        "qualifying": (
            "qualifyid raceid driverid position",
            (1, 10, 1, 1),
            (2, 11, 1, 1),
            (3, 11, 2, 2),
            (4, 12, 3, 1),
        ),
        "pit_stops": (
            "raceid driverid stop milliseconds",
            (10, 1, 1, 20500),
            (10, 1, 2, 21250),
            (11, 2, 1, None),
        ),
        "lap_times": (
            "raceid driverid lap milliseconds",
            (10, 1, 1, 90_000),
            (10, 1, 2, 91_500),
        ),
        "driver_standings": (
            "driverstandingsid raceid driverid points",
            (1, 10, 1, 25.0),
        ),
        "constructor_standings": (
            "constructorstandingsid raceid constructorid points",
            (1, 10, 1, 25.0),
        ),
        "constructor_results": (
            "constructorresultsid raceid constructorid points",
            (1, 10, 1, 25.0),
        ),
    }
    return {table: _build_raw_rows(table, *data) for table, data in table_data.items()}
