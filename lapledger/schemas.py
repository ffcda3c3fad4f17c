"""Schemas, primary keys and foreign keys of the raw, operational and warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

# Maximum string length, in code points, that an operational table accepts.
MAX_TEXT_LENGTH = 255

# Columns that are cast by name in every table that has them. Unparseable values become null.
DATE_COLUMNS = ("date", "dob")
INTEGER_COLUMNS = ("number", "position", "milliseconds", "fastestlap", "rank")

# The table that each foreign-key column references. statusid is not a declared foreign key.
PARENT_TABLES = {
    "circuitid": "circuits",
    "raceid": "races",
    "driverid": "drivers",
    "constructorid": "constructors",
}

# Composite keys for a driver's race entry and for one lap of that entry.
CAR_KEY = ["raceid", "driverid"]
LAP_KEY = ["raceid", "driverid", "lap"]


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, Spark column types, primary key, foreign keys and optional bucketing column."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = ()
    bucket_by: str | None = None

    @classmethod
    def of(
        cls, name: str, ddl: str, *key_cols: str, bucket_by: str | None = None
    ) -> "TableSpec":
        """Build a spec from a DDL string such as ``"year int, url string"`` and the primary-key columns."""
        return cls(
            name,
            dict(column.split() for column in ddl.split(", ")),
            key_cols,
            bucket_by=bucket_by,
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def quarantine(self) -> "TableSpec":
        """The spec of the quarantine table for this table's rejected rows. It has no primary key."""
        metadata_cols = {"table_name": "string", "reason": "string", "detail": "string"}
        return TableSpec(
            f"{self.name}_quarantine",
            {**self.columns, **metadata_cols},
            bucket_by=self.bucket_by,
        )


def _by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


# The raw export schemas in load order: every parent table comes before its children.
RAW = _by_name(
    TableSpec.of(
        "circuits",
        "circuitid bigint, circuitref string, name string, location string, country string, "
        "lat double, lng double, alt int, url string",
        "circuitid",
    ),
    TableSpec.of(
        "races",
        "raceid bigint, year int, round int, circuitid bigint, name string, date string, time string, "
        "url string, fp1_date string, fp1_time string, fp2_date string, fp2_time string, fp3_date string, "
        "fp3_time string, quali_date string, quali_time string, sprint_date string, sprint_time string",
        "raceid",
    ),
    TableSpec.of(
        "drivers",
        "driverid bigint, driverref string, number string, code string, forename string, surname string, "
        "dob string, nationality string, url string",
        "driverid",
    ),
    TableSpec.of(
        "constructors",
        "constructorid bigint, constructorref string, name string, nationality string, url string",
        "constructorid",
    ),
    TableSpec.of(
        "constructor_results",
        "constructorresultsid bigint, raceid bigint, constructorid bigint, points double, status string",
        "constructorresultsid",
    ),
    TableSpec.of(
        "constructor_standings",
        "constructorstandingsid bigint, raceid bigint, constructorid bigint, points double, position int, "
        "positiontext string, wins int",
        "constructorstandingsid",
    ),
    TableSpec.of(
        "driver_standings",
        "driverstandingsid bigint, raceid bigint, driverid bigint, points double, position int, "
        "positiontext string, wins int",
        "driverstandingsid",
    ),
    TableSpec.of(
        "results",
        "resultid bigint, raceid bigint, driverid bigint, constructorid bigint, number string, grid int, "
        "position string, positiontext string, positionorder int, points double, laps int, time string, "
        "milliseconds string, fastestlap string, rank string, fastestlaptime string, "
        "fastestlapspeed string, statusid bigint",
        "resultid",
    ),
    TableSpec.of(
        "lap_times",
        "raceid bigint, driverid bigint, lap int, position int, time string, milliseconds int",
        *LAP_KEY,
    ),
    TableSpec.of(
        "pit_stops",
        "raceid bigint, driverid bigint, stop int, lap int, time string, duration string, milliseconds int",
    ),
    TableSpec.of(
        "qualifying",
        "qualifyid bigint, raceid bigint, driverid bigint, constructorid bigint, number int, position int, "
        "q1 string, q2 string, q3 string",
        "qualifyid",
    ),
    TableSpec.of("seasons", "year int, url string", "year"),
    TableSpec.of("statuses", "statusid bigint, status string", "statusid"),
)

# Uncorrected lap times as measured by the timing loop. They are not part of the export.
LAP_FEED = TableSpec.of(
    "lap_feed", "raceid bigint, driverid bigint, lap int, milliseconds int", *LAP_KEY
)

# The tables required in every export. seasons is optional, and no report reads it.
EXPORTED_TABLES = tuple(name for name in RAW if name != "seasons")

# Raw columns that are unused downstream and dropped during staging.
DROPPED_COLUMNS = {
    "races": (
        "time",
        "fp1_date",
        "fp1_time",
        "fp2_date",
        "fp2_time",
        "fp3_date",
        "fp3_time",
        "quali_date",
        "quali_time",
        "sprint_date",
        "sprint_time",
    ),
    "drivers": ("driverref", "number", "code"),
    "constructors": ("constructorref",),
    "constructor_results": ("status",),
    "constructor_standings": ("positiontext",),
    "driver_standings": ("positiontext",),
}


def _to_operational_spec(raw: TableSpec) -> TableSpec:
    type_overrides = dict.fromkeys(DATE_COLUMNS, "date") | dict.fromkeys(
        INTEGER_COLUMNS, "int"
    )
    columns = {
        column: type_overrides.get(column, data_type)
        for column, data_type in raw.columns.items()
        if column not in DROPPED_COLUMNS.get(raw.name, ())
    }
    foreign_keys = tuple(
        column for column in columns if PARENT_TABLES.get(column, raw.name) != raw.name
    )
    return TableSpec(raw.name, columns, raw.key, foreign_keys)


OPERATIONAL = _by_name(*map(_to_operational_spec, RAW.values()))

# The star schema in build order: dimensions, then facts.
WAREHOUSE = _by_name(
    TableSpec.of(
        "dim_date",
        "date_id int, full_date date, year int, month int, day int, quarter int, season int",
        "date_id",
    ),
    TableSpec.of(
        "dim_race", "race_id bigint, name string, round int, url string", "race_id"
    ),
    TableSpec.of(
        "dim_circuit",
        "circuit_id bigint, name string, location string, country string, lat double, lng double, alt int",
        "circuit_id",
    ),
    TableSpec.of(
        "dim_driver",
        "driver_id bigint, full_name string, dob date, nationality string",
        "driver_id",
    ),
    TableSpec.of(
        "dim_constructor",
        "constructor_id bigint, name string, nationality string",
        "constructor_id",
    ),
    TableSpec.of("dim_status", "status_id bigint, status string", "status_id"),
    TableSpec.of(
        "fact_race_results",
        "race_result_id bigint, date_id int, race_id bigint, circuit_id bigint, driver_id bigint, "
        "constructor_id bigint, qualifying_position int, grid_position int, finish_position int, "
        "points double, laps_completed int, fastest_lap_time string, fastest_lap_speed double, "
        "status_id bigint, pit_stops bigint, total_pit_stop_duration double",
        "race_result_id",
        bucket_by="race_id",
    ),
    TableSpec.of(
        "fact_lap_times",
        "race_id bigint, driver_id bigint, lap int, position int, lap_time double",
        "race_id",
        "driver_id",
        "lap",
        bucket_by="race_id",
    ),
    TableSpec.of(
        "fact_constructor_standings",
        "race_id bigint, constructor_id bigint, points double, position int, wins int",
        "race_id",
        "constructor_id",
    ),
    TableSpec.of(
        "fact_driver_standings",
        "race_id bigint, driver_id bigint, points double, position int, wins int",
        "race_id",
        "driver_id",
    ),
)
