"""Input tables sampled from small sets of edge-case values, so ties, nulls and boundary values often coincide.

All names and contents, including the corrupt files, are synthetic test data.
"""

import json
import random

import pyarrow as pa

from skyledger.schemas import GOLD_TARGETS
from tests.support import (
    CSV_HEADER,
    csv_line,
    day,
    file_lines,
    parquet_bytes,
    staged_file_row,
    zip_bytes,
)

# Month and year ends, both DST transitions, and the boundaries of the calendar dimension.
DATES = """
    2020-12-31 2021-01-01 2021-03-13 2021-03-14 2021-03-15 2021-11-07 2021-12-30 2021-12-31 2022-01-01
    2022-01-28 2022-01-29 2022-01-31 2022-02-01 2022-06-30 2022-07-01 2022-12-03 2022-12-31 2023-01-01
""".split()
CLOCK_TIMES = [
    0,
    5,
    59,
    100,
    130,
    230,
    600,
    645,
    700,
    759,
    800,
    900,
    945,
    1200,
    1600,
    2000,
    2301,
    2359,
    2400,
    975,
    2575,
]
AIRPORTS = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "aaa",
    " BBB",
    "XXX",
    "YYY",
    "ÉÉÉ",
    "",
]
AIRLINES = ["XA", "XA", "XA", "XB", "XB", "xb", "XC", "XA ", ""]
MINUTES = [
    -20.0,
    -1.0,
    0.0,
    0.0,
    0.5,
    14.0,
    14.5,
    15.0,
    15.5,
    16.0,
    44.0,
    44.5,
    45.0,
    120.0,
    121.0,
    150.0,
    1500.0,
]
FLAG_VALUES = [0.0, 0.0, 0.0, 0.0, 1.0, 2.0]

FLIGHT_VALUES = {
    "flightdate": [day(text) for text in DATES],
    "reporting_airline iata_code_reporting_airline": AIRLINES,
    "tail_number": ["N1", "N1", "N2", "N3", "n1", ""],
    "flight_number_reporting_airline": ["1", "1", "2", "01"],
    "origin dest": AIRPORTS,
    "originstate deststate": ["S1", "S2", "s1", ""],
    "origincityname": ["Aton, S1", "Ünïcödé \U0001f6eb", ""],
    "crsdeptime deptime crsarrtime arrtime": CLOCK_TIMES,
    "depdelay depdelayminutes arrdelay arrdelayminutes": MINUTES,
    "carrierdelay weatherdelay nasdelay securitydelay lateaircraftdelay": [
        None,
        None,
        0.0,
        0.5,
        15.0,
        30.0,
    ],
    "depdel15": [0.0, 1.0],
    "arrivaldelaygroups": [-2, 0, 0, 1, 12],
    "cancelled diverted": FLAG_VALUES,
    "cancellationcode": ["A", "B", "C", "D", "E", "b", "A "],
    "taxiout taxiin": [0.0, 0.5, 5.0, 15.0, 45.0, 100.0],
    "airtime actualelapsedtime crselapsedtime": [
        -5.0,
        0.0,
        30.0,
        59.5,
        60.0,
        90.0,
        400.0,
    ],
    "distance": [0.0, 0.5, 100.0, 100.5, 200.0, 301.0, 345.0, 700.0],
    "div1airport div2airport div5airport": [None] * 12 + ["CCC", "ccc", ""],
    "div1wheelsoff div2wheelsoff div5wheelsoff": [None, 1200],
    "div1totalgtime div2totalgtime div5totalgtime": [None, 10.0, 25.0],
}

CELL_VALUES = {
    "flightdate": [
        "2021-03-01",
        "2022-01-31",
        "2020-02-29",
        "2021-02-29",
        "2021-3-1",
        "2021-03-01 ",
        "",
    ],
    "reporting_airline": ['"XA"', '"XB"', '" XA"', '""', ""],
    "iata_code_reporting_airline": ['"XA"', '"xb"', '""'],
    "flight_number_reporting_airline": ['"1"', "2", '" "', '"-"', '""', ""],
    "origin": ['"AAA"', '"aaa"', '"XXX"', ""],
    "origincityname": ['"Aton, S1"', '"Étang, S2"', "Aton, S1"],
    "crsdeptime": [
        '"0905"',
        '"2400"',
        "905.00",
        "9.50",
        "2147483647",
        "2147483648",
        "-5",
        "+5",
    ],
    "originairportid": ["10001", "9223372036854775807", "9223372036854775808"],
    "distance": [
        "500.00",
        "-3",
        '"12.5"',
        "NaN",
        "N/A",
        "1e3",
        " 7",
        "7.",
        ".5",
        "7d",
        "Infinity",
        "",
    ],
}

DELIVERY_NAMES = """
    a_1987_present_2021_3.{} a_1987_present_2021_03.{} 1987_present_2022_1.{} b_1987_present_2022_13.{}
    b_1987_present_2022_2.{}.bak c_1987_present_2022_123.{} _d%20+é_1987_present_2022_2.{}
""".split()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for all eight input tables."""
    rng = random.Random(seed)
    return {
        "flights": _generate_flights(rng),
        "airports": _generate_airports(rng),
        "airport_files": _generate_airport_files(rng),
        "airline_snapshots": _generate_airline_snapshots(rng),
        "airline_versions": _generate_airline_versions(rng),
        "flight_lines": _generate_flight_lines(rng),
        "flight_archives": _generate_flight_archives(rng),
        "staged_files": _generate_staged_files(rng),
    }


def _generate_row(
    rng: random.Random, values: dict[str, list], null_probability: float = 0.05
) -> dict:
    return {
        name: None if rng.random() < null_probability else rng.choice(choices)
        for names, choices in values.items()
        for name in names.split()
    }


def _generate_flights(rng: random.Random) -> list[dict]:
    delivery_values = {"year": [2021, 2022], "month": [1, 2, 12]}
    rows = [
        _generate_row(rng, FLIGHT_VALUES) | _generate_row(rng, delivery_values, 0)
        for _ in range(2000)
    ]
    return (
        rows
        + rng.sample(rows, 100)
        + [
            row | _generate_row(rng, delivery_values, 0)
            for row in rng.sample(rows, 100)
        ]
    )


def _generate_airports(rng: random.Random) -> list[dict]:
    time_zones = [
        "America/New_York",
        "America/Chicago",
        "Pacific/Guam",
        "America/St_Johns",
        "Mars/Olympus",
        "+02:00",
    ]
    fixed_rows = [
        {
            "code": f"A{n}",
            "iata": letter * 3,
            "country": "US",
            "lat": 30.0 + 5 * n,
            "lon": -100.0,
            "tz": time_zone,
        }
        for n, (letter, time_zone) in enumerate(zip("ABCDEF", time_zones, strict=True))
    ]
    values = {
        "code": [f"K{n}" for n in range(25)],
        "iata": ["AAA", "BBB", "GGG", "HHH", "III", "JJJ", "KKK", "aaa", ""],
        "country": ["US", "US", "US", "us", "CA"],
        "city name state": ["Aton", "aton", "Étang", ""],
        "elevation": [-10, 0, 5000],
        "lat": [30.0, 35.0, 64.5, -14.25],
        "lon": [-100.0, -179.5, 179.5],
    }
    random_rows = [_generate_row(rng, values) for _ in range(40)]
    return [
        *fixed_rows,
        *random_rows,
        *random_rows[:5],
        {"code": "CY", "iata": "YYY", "country": "CA"},
    ]


def _generate_airport_files(rng: random.Random) -> list[dict]:
    airports = _generate_airports(rng)
    malformed_airport = {
        "code": "Z1",
        "country": "US",
        "elevation": "high",
        "lat": 40,
        "lon": "12.5",
        "runways": [{"n": 1}],
    }
    contents = {
        "first.json": json.dumps(airports[:30], indent=2),
        "second.json": json.dumps(
            [*airports[30:], malformed_airport], indent=1, ensure_ascii=False
        ),
        "none.json": "[]",
        "cut.json": json.dumps([{"code": "Z2", "country": "US"}] * 2, indent=2)[:-2],
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _generate_airline_snapshots(rng: random.Random) -> list[dict]:
    values = {
        "airline_code": ["XA", "XB", "xb", "XZ"],
        "airline_name": ["Alpha", "Alpha", "alpha", "Alpha ", "Ébène"],
    }
    dates = [day(text) for text in DATES[2:-2]]
    return [
        _generate_row(rng, values, 0.15) | {"snapshot_date": rng.choice(dates)}
        for _ in range(90)
    ]


def _generate_airline_versions(rng: random.Random) -> list[dict]:
    values = {
        "airline_code": ["XA", "XB", "XZ"],
        "airline_name": ["Alpha", "alpha", "Unknown Airline"],
    }
    periods = {
        "effective_start_date": [
            day("2020-01-01"),
            day("2021-03-14"),
            day("2022-01-01"),
        ],
        "effective_end_date": [None, day("2021-03-14"), day("2022-01-01")],
        "is_current is_carrier_flight": [True, False],
    }
    return [
        _generate_row(rng, values, 0.15) | _generate_row(rng, periods, 0)
        for _ in range(14)
    ]


def _generate_csv_lines(rng: random.Random, count: int) -> list[str]:
    """Generate CSV lines with up to two edge-case cells each, plus blank, truncated, overlong and duplicate lines."""
    edge_case_columns = (
        rng.sample(sorted(CELL_VALUES), rng.randrange(3)) for _ in range(count)
    )
    lines = [
        csv_line(**{name: rng.choice(CELL_VALUES[name]) for name in names})
        for names in edge_case_columns
    ]
    lines += [
        "",
        " ",
        ",",
        "#note",
        lines[0],
        lines[0][:40],
        lines[0][:-1],
        f"{lines[0]}x",
        f"{lines[0]},x,y",
    ]
    rng.shuffle(lines)
    return lines


def _generate_flight_lines(rng: random.Random) -> list[dict]:
    files = {
        name.format("csv"): _generate_csv_lines(rng, 60) for name in DELIVERY_NAMES
    }
    files["sound_1987_present_2021_4.csv"] = [csv_line(), "", csv_line(quarter="2.00")]
    files["bare_1987_present_2022_3.csv"] = []
    for column, cells in CELL_VALUES.items():
        for n, cell in enumerate(cells):
            files[f"{column}{n}_1987_present_2021_5.csv"] = [
                csv_line(),
                csv_line(**{column: cell}),
            ]
    rows = [row for name, lines in files.items() for row in file_lines(name, *lines)]
    rng.shuffle(rows)
    return rows


def _generate_flight_archives(rng: random.Random) -> list[dict]:
    def generate_csv(line_ending: str) -> bytes:
        return line_ending.join([CSV_HEADER, *_generate_csv_lines(rng, 20)]).encode()

    contents = {
        name.format("zip"): zip_bytes({"data.csv": generate_csv("\n")})
        for name in DELIVERY_NAMES
    }
    edge_case_archives = [
        zip_bytes(
            {
                "readme.html": b"<p>",
                "z/first.csv": generate_csv("\r\n") + b"\r\n",
                "a.csv": generate_csv("\n"),
            }
        ),
        zip_bytes(
            {
                "data.csv": generate_csv("\r")
                .replace("É".encode(), b"\xc9")
                .replace(b'"XB"', b'"X\xff"')
            }
        ),
        zip_bytes({"data.CSV": generate_csv("\n")}),
        zip_bytes({"data.csv": CSV_HEADER.encode()}),
        zip_bytes({"data.csv": b""}),
        zip_bytes({"data.csv": generate_csv("\n")})[:-30],
        b"<html>Not found</html>",
        b"",
    ]
    contents |= {
        f"z{n}_1987_present_2022_{n % 2 + 1}.zip": content
        for n, content in enumerate(edge_case_archives)
    }
    return [
        {"archive_name": name, "content": content} for name, content in contents.items()
    ]


def _generate_gold_file(rng: random.Random, target) -> bytes:
    values_by_type = {
        "bigint": [2019, 2020, None],
        "double": [0.25, 7.5, None],
        "string": ["AAA", "aaa", None],
    }
    arrow_types = {
        "bigint": [pa.int32(), pa.int64()],
        "double": [pa.float64()],
        "string": [pa.string()],
    }
    row_count = rng.choice([0, 5, 30])
    fields = rng.sample(target.schema.fields, len(target.schema) - rng.randrange(3))
    columns = (
        {"Batch_Note": pa.array(["x"] * row_count, pa.string())}
        if rng.random() < 0.3
        else {}
    )
    for field in fields:
        data_type = field.dataType.simpleString()
        name = rng.choice([field.name, field.name.upper()])
        columns[name] = pa.array(
            rng.choices(values_by_type[data_type], k=row_count),
            rng.choice(arrow_types[data_type]),
        )
    return parquet_bytes(row_group_size=10, **columns)


def _generate_staged_files(rng: random.Random) -> list[dict]:
    contents = {
        "notes.txt": b"",
        "gold_other/a.parquet": parquet_bytes(flight_year=[2020]),
    }
    for target in GOLD_TARGETS:
        files = [_generate_gold_file(rng, target) for _ in range(6)]
        contents |= {
            f"{target.folder}/{n}.parquet": content
            for n, content in enumerate([*files, files[0]])
        }
        edge_case_files = {
            "cut.parquet": files[1][:-9],
            "blank.parquet": b"",
            "_SUCCESS": b"",
            "upper.PARQUET": files[2],
        }
        contents |= {
            f"{target.folder}/{name}": content
            for name, content in edge_case_files.items()
        }
    arrival_dates = ["2021-06-01", "2021-12-31", "2022-01-01", "2022-05-01"]
    return [
        staged_file_row(path, content, rng.choice(arrival_dates))
        for path, content in contents.items()
    ]
