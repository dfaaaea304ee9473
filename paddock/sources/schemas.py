"""Declared schemas and load specifications of the eight raw datasets.

Every reader passes one of these schemas, so no read ever infers types.  Each
spec also records how a delivery of the dataset is laid out in a dated delivery
folder, which keys the dataset declares non-null, how its columns are renamed
on load, and whether a load replaces the whole table or only the delivered
races.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column names and types of each raw dataset, in delivered order (camelCase as delivered).
RAW_DDL = {
    "circuits": "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    "races": "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
             "time STRING, url STRING",
    "constructors": "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    "drivers": "driverId BIGINT, driverRef STRING, number INT, code STRING, "
               "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    "results": "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
               "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
               "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
               "fastestLapSpeed STRING, statusId INT",
    "pit_stops": "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
                 "milliseconds INT",
    "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    "qualifying": "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                  "position INT, q1 STRING, q2 STRING, q3 STRING",
}

DATASETS = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw dataset is delivered and how it lands in the processed layer."""

    name: str
    table: str                      # processed table name
    file_format: str                # "csv" or "json" inside a dated delivery folder
    file_name: str                  # file or folder name inside the dated folder
    options: dict = field(default_factory=dict)
    keys: tuple = ()                # declared non-null keys
    renames: dict = field(default_factory=dict)
    drops: tuple = ("url",)
    partition_by: str | None = None  # processed partition column, if any
    replace: str = "whole"          # "whole" table or "race" partitions

    @property
    def ddl(self) -> str:
        """The declared columns as DDL text."""
        return RAW_DDL[self.name]

    @property
    def names(self) -> list[str]:
        """Column names in delivered order (read from the DDL text, no session needed)."""
        names, depth, field = [], 0, ""
        for ch in self.ddl + ",":
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            if ch == "," and depth == 0:
                names.append(field.strip().split(" ")[0])
                field = ""
            else:
                field += ch
        return names

    @property
    def schema(self) -> T.StructType:
        """The declared columns as a schema."""
        return T.StructType.fromDDL(self.ddl)

    @property
    def landed_schema(self) -> T.StructType:
        """The raw schema plus the delivery date of each row."""
        return T.StructType.fromDDL(self.ddl + ", file_date STRING")


SPECS = {
    "circuits": DatasetSpec(
        "circuits", "circuits", "csv", "circuits.csv", {"header": "true"}, ("circuitId",),
        {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude", "lng": "longitude",
         "alt": "altitude"}),
    "races": DatasetSpec(
        "races", "races", "csv", "races.csv", {"header": "true"}, ("raceId",),
        {"raceId": "race_id", "circuitId": "circuit_id", "year": "race_year"},
        drops=("url", "date", "time"), partition_by="race_year"),
    "constructors": DatasetSpec(
        "constructors", "constructors", "json", "constructors.json", {}, (),
        {"constructorId": "constructor_id", "constructorRef": "constructor_ref", "name": "constructor_name"}),
    "drivers": DatasetSpec(
        "drivers", "drivers", "json", "drivers.json", {}, ("driverId",),
        {"driverId": "driver_id", "driverRef": "driver_ref"}),
    "results": DatasetSpec(
        "results", "results", "json", "results.json", {}, ("resultId",),
        {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
         "constructorId": "constructor_id", "positionText": "position_text",
         "positionOrder": "position_order", "fastestLap": "fastest_lap",
         "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
        drops=("statusId",), partition_by="race_id", replace="race"),
    "pit_stops": DatasetSpec(
        "pit_stops", "pitstops", "json", "pit_stops.json", {"multiLine": "true"},
        ("raceId", "driverId", "stop"), {"raceId": "race_id", "driverId": "driver_id"},
        drops=(), partition_by="race_id", replace="race"),
    "lap_times": DatasetSpec(
        "lap_times", "lap_times", "csv", "lap_times", {"header": "false"},
        ("raceId", "driverId", "lap"), {"raceId": "race_id", "driverId": "driver_id"},
        drops=(), partition_by="race_id", replace="race"),
    "qualifying": DatasetSpec(
        "qualifying", "qualifying", "json", "qualifying", {"multiLine": "true"},
        ("constructorId", "driverId"),
        {"qualifyId": "qualifying_id", "raceId": "race_id", "driverId": "driver_id",
         "constructorId": "constructor_id"},
        drops=(), partition_by="race_id", replace="race"),
}

# Keys checked by the strict pre-load validation (the keys each dataset declares non-null).
STRICT_KEYS = {name: spec.keys for name, spec in SPECS.items()}

# Column order of each processed table; lineage follows the data and the partition column comes last.
LINEAGE = ("data_source", "file_date", "ingestion_date")
PROCESSED_COLUMNS = {
    "circuits": ("circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude",
                 "altitude") + LINEAGE,
    "races": ("race_id", "round", "circuit_id", "name", "race_timestamp") + LINEAGE + ("race_year",),
    "constructors": ("constructor_id", "constructor_ref", "constructor_name", "nationality") + LINEAGE,
    "drivers": ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality") + LINEAGE,
    "results": ("result_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
                "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank",
                "fastest_lap_time", "fastest_lap_speed") + LINEAGE + ("race_id",),
    "pit_stops": ("driver_id", "stop", "lap", "time", "duration", "milliseconds") + LINEAGE + ("race_id",),
    "lap_times": ("driver_id", "lap", "position", "time", "milliseconds") + LINEAGE + ("race_id",),
    "qualifying": ("constructor_id", "driver_id", "number", "position", "q1", "q2", "q3",
                   "qualifying_id") + LINEAGE + ("race_id",),
}
