"""Schema definitions for the input tables, lake layers and warehouse."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def flat_schema(ddl: str) -> StructType:
    """Parse ``"name type, name type"`` into a schema. Unlike ``StructType.fromDDL``, this needs no SparkSession."""
    fields = (column.split() for column in ddl.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in fields]
    )


DIVERSION_SLOTS = range(1, 6)

_DIVERSION_COLUMNS = ",".join(
    f"""div{n}airport string, div{n}airportid bigint, div{n}airportseqid bigint, div{n}wheelson int,
    div{n}totalgtime double, div{n}longestgtime double, div{n}wheelsoff int, div{n}tailnum string"""
    for n in DIVERSION_SLOTS
)

# Bronze: the columns of the monthly on-time feed, in file order. `year` and `month` identify the delivery.
FLIGHTS = flat_schema(f"""
    year int, quarter int, month int, dayofmonth int, dayofweek int, flightdate date,
    reporting_airline string, dot_id_reporting_airline bigint, iata_code_reporting_airline string,
    tail_number string, flight_number_reporting_airline string,
    originairportid bigint, originairportseqid bigint, origincitymarketid bigint, origin string,
    origincityname string, originstate string, originstatefips string, originstatename string, originwac int,
    destairportid bigint, destairportseqid bigint, destcitymarketid bigint, dest string,
    destcityname string, deststate string, deststatefips string, deststatename string, destwac int,
    crsdeptime int, deptime int, depdelay double, depdelayminutes double, depdel15 double,
    departuredelaygroups int, deptimeblk string, taxiout double, wheelsoff int,
    wheelson int, taxiin double, crsarrtime int, arrtime int, arrdelay double, arrdelayminutes double,
    arrdel15 double, arrivaldelaygroups int, arrtimeblk string,
    cancelled double, cancellationcode string, diverted double,
    crselapsedtime double, actualelapsedtime double, airtime double, flights double, distance double,
    distancegroup int,
    carrierdelay double, weatherdelay double, nasdelay double, securitydelay double, lateaircraftdelay double,
    firstdeptime int, totaladdgtime double, longestaddgtime double,
    divairportlandings int, divreacheddest double, divactualelapsedtime double, divarrdelay double,
    divdistance double, {_DIVERSION_COLUMNS}
""")

FLIGHT_KEY = (
    "flightdate",
    "reporting_airline",
    "flight_number_reporting_airline",
    "origin",
    "dest",
)
DELIVERY_KEY = ("year", "month")
FLIGHT_MONTH_KEY = ("flight_year", "flight_month")
ROUTE_KEY = ("origin_code", "destination_code")

# Silver: the 72 columns of the cleaned and enriched flight table, in stored order.
SILVER_COLUMNS = tuple("""
    flightdate reporting_airline iata_code_reporting_airline tail_number flight_number_reporting_airline
    origin origincityname originstate dest destcityname deststate
    crsdeptime deptime depdelay depdelayminutes depdel15 departuredelaygroups
    crsarrtime arrtime arrdelayminutes arrivaldelaygroups cancelled cancellationcode diverted
    crselapsedtime actualelapsedtime airtime flights distance distancegroup
    carrierdelay weatherdelay nasdelay securitydelay lateaircraftdelay
    flightdate_null reporting_airline_null origin_null dest_null
    dep_delay_flag same_origin_destination is_domestic_flag
    year month flightnull originnull total_nulls total_null_count
    crs_dep_time_std crs_arr_time_std crs_dep_minutes crs_arr_minutes
    crs_dep_minutes_safe crs_arr_minutes_safe
    is_cancelled is_diverted is_departure_delayed is_arrival_delayed arrival_delay_category_bucket
    flight_year flight_month flight_quarter day_of_week
    airline_code origin_code destination_code cancellation_reason
    origin_lat origin_lon dest_lat dest_lon haversine_distance_km
    """.split())

AIRPORTS = flat_schema("""
    code string, city string, country string, elevation bigint, iata string, icao string,
    lat double, lon double, name string, state string, tz string
""")

AIRLINE_SNAPSHOTS = flat_schema(
    "snapshot_date date, airline_code string, airline_name string"
)

AIRLINE_DIMENSION = flat_schema("""
    airline_code string, airline_name string, airport_name string, carrier_plane string,
    is_carrier_flight boolean, effective_start_date date, effective_end_date date, is_current boolean
""")

FLIGHT_LINES = flat_schema("file_name string, line_no bigint, line string")
FLIGHT_ARCHIVES = flat_schema("archive_name string, content binary")
AIRPORT_FILES = flat_schema("file_name string, content string")
STAGED_FILES = flat_schema("path string, arrived_at timestamp, content binary")


@dataclass(frozen=True)
class GoldTarget:
    """Maps a Gold folder to its warehouse table, key columns and schema."""

    folder: str
    table: str
    key: tuple[str, ...]
    schema: StructType


AIRLINE_TARGET = GoldTarget(
    folder="gold_airline",
    table="monthly_airline_api",
    key=(*FLIGHT_MONTH_KEY, "airline_code", "reporting_airline"),
    schema=flat_schema("""
        flight_year bigint, flight_month bigint, airline_code string, reporting_airline string,
        avg_distance_travelled double, total_distance_travelled double
    """),
)

ROUTE_TARGET = GoldTarget(
    folder="gold_route_kpi",
    table="annual_route_performance",
    key=("flight_year", *ROUTE_KEY),
    schema=flat_schema("""
        flight_year bigint, route string, origin_code string, destination_code string,
        number_of_flights bigint, avg_arrival_delay double, avg_distance_travelled double,
        total_delayed_flights bigint, total_on_time_flights bigint, number_of_airlines_on_route bigint,
        on_time_percentage_airline_percentage double
    """),
)

AIRPORT_TARGET = GoldTarget(
    folder="gold_airport_departure_kpi",
    table="airport_departure_kpi",
    key=(*FLIGHT_MONTH_KEY, "origin_code"),
    schema=flat_schema("""
        flight_year bigint, flight_month bigint, origin_code string, name string, city string, state string,
        lon double, lat double, total_departure bigint, total_cancelled_departure bigint,
        avg_delayed_departure double, total_on_time_departure bigint, avg_route_distance double,
        number_of_flights_operating bigint, avg_airtime double, departure_on_time_percentage double,
        year_month string
    """),
)

DELAY_CAUSE_TARGET = GoldTarget(
    folder="gold_delay_cause",
    table="delay_cause_table",
    key=(*FLIGHT_MONTH_KEY, "airline_code"),
    schema=flat_schema("""
        flight_year bigint, flight_month bigint, airline_code string, total_minutes_delayed double,
        total_weather_delayed_minutes double, total_carrier_delayed_minutes double,
        total_security_delayed_minutes double, total_late_aircraft_delayed_minutes double,
        weather_delay_percentage double, carrier_delay_percentage double,
        security_delay_percentage double, late_aircraft_delay_percentage double
    """),
)

GOLD_TARGETS = (AIRLINE_TARGET, ROUTE_TARGET, AIRPORT_TARGET, DELAY_CAUSE_TARGET)
