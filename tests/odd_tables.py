"""Synthetic input tables for tests. Much of the data is deliberately malformed.

Values are sampled from short lists so that nulls, ties and duplicate keys are common.
"""

import gzip
import hashlib
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airstrata.columns import (
    AUDIT_COLUMNS,
    AVERAGES,
    CODES,
    COORDINATE_COLUMNS,
    STATION_COLUMNS,
    TIME_COLUMN,
)
from airstrata.sources.inputs import SCHEMAS

START_TIMES = (
    datetime(2022, 12, 31, 4),
    datetime(2023, 12, 30, 20),
    datetime(2024, 3, 30, 22),
)
STATIONS = (
    ("Norland", "East_Coast", "Avon", "Mill"),
    ("Norland", "East Coast", "Avon", "Mill"),
    ("Norland", "East_Coast", "Avon", " MILL "),
    ("Norland", "East_Coast", "Avon", 'Gate "B", Süd: 12.50'),
    ("Norland", "East_Coast", "Avon", 'GATE "B", SÜD: 12.50'),
    ("Norland", "East_Coast", "Avon", None),
    ("Norland", "East_Coast", "Avon", ""),
    ("Norland", "West", "Avon", "Mill"),
    ("Norland", None, "Brill", "Dock"),
    ("Norland", "Brill", None, "Dock"),
    (None, None, None, None),
)
COORDINATES = (
    ("10.5", "20.25"),
    ("10.5", "20.26"),
    ("10.5", "20.24"),
    ("11.0", "20.5"),
    ("11.5", "21.0"),
    ("-0.01", "-0.5"),
    ("0.2", "179.99"),
    ("0.2", "-179.98"),
    ("120.5", "10.5"),
    ("5000", "-99999.9999999"),
    (None, "5"),
    ("5", None),
    (None, None),
)
READING_VALUES = (
    "9",
    "57",
    "57",
    "120",
    "2.5",
    "-2.5",
    "0",
    "-0.0",
    "007",
    "12.49999",
    "350",
    "NA",
    None,
)
MALFORMED_READING_VALUES = (
    "",
    "na",
    "n/a",
    "12,5",
    "-",
    "1e2",
    " 5",
    "5\n",
    "1234567890",
    ".5",
    "٥",
)
INVALID_POLLUTANT_CODES = ("pm2.5", "NO2 ", "O3", None)
EDGE_CASE_COORDINATES = (
    "NA",
    "",
    "12,5",
    "999999.9",
    "99999.99999995",
    True,
    "10.50000005",
)
MALFORMED_TIMESTAMPS = (
    "NA",
    "2-1-2024 03:00:00",
    "31-02-2024 00:00:00",
    "02-01-2024 24:00:00",
    None,
    5,
)
OUTLIER_TIMESTAMPS = ("01-01-2020 00:00:00", "01-01-2030 00:00:00")
EDGE_CASE_FILE_NAMES = (
    "_hidden",
    ".dot/x",
    "a b/50% +1 (2)",
    "größe/[x]*",
    "a:b",
    "../up",
    "@2024@",
)


def write(folder: Path) -> str:
    """Write all five input tables to the folder as Parquet files and return its path."""
    rng = random.Random(7)
    files = stage_files(rng)
    tables = {
        "stage_files": files,
        "raw_aqi": raw_aqi(rng, files),
        "pollutant_readings": pollutant_readings(rng),
        "station_hours": station_hours(rng),
        "restated_hours": restated_hours(rng),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(SCHEMAS[name])
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def station_hours(rng: random.Random) -> list[dict]:
    rows = []
    for station in STATIONS:
        for start in START_TIMES:
            coordinates = rng.choice(COORDINATES)
            levels = _random_pollutant_levels(rng)
            for hour in range(50):
                coordinates = (
                    rng.choice(COORDINATES) if rng.random() < 0.08 else coordinates
                )
                levels = (
                    _random_pollutant_levels(rng) if rng.random() < 0.15 else levels
                )
                if rng.random() < 0.05 or hour == 30:
                    continue
                event_time = start + timedelta(hours=hour)
                rows += [
                    _make_station_hour(event_time, station, coordinates, levels)
                ] * rng.choice((1, 1, 1, 2))
                if rng.random() < 0.06:
                    offset_time = event_time + timedelta(
                        seconds=rng.choice((0, 1800, 3599.000001))
                    )
                    rows.append(
                        _make_station_hour(
                            offset_time,
                            station,
                            rng.choice(COORDINATES),
                            _random_pollutant_levels(rng),
                        )
                    )
    return rows


def restated_hours(rng: random.Random) -> list[dict]:
    rows = []
    stations = (*STATIONS, ("Norland", "West", "Newtown", "Park"))
    for start in (*START_TIMES, datetime(2024, 5, 1)):
        for hour in rng.sample(range(50), 4):
            event_time = start + timedelta(hours=hour)
            for delay_days in rng.sample(range(1, 600), rng.randint(1, 3)):
                for station in rng.choices(stations, k=rng.randint(1, 6)):
                    row = _make_station_hour(
                        event_time,
                        station,
                        rng.choice(COORDINATES),
                        _random_pollutant_levels(rng),
                    )
                    rows += [
                        {**row, "restated_at": event_time + timedelta(delay_days)}
                    ] * rng.choice((1, 2))
    return rows


def pollutant_readings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(4000):
        start, step = rng.choice(START_TIMES), timedelta(
            minutes=rng.choice((60, 60, 30))
        )
        event_time = start + step * rng.randrange(14)
        station_index = rng.randrange(len(STATIONS))
        row = {
            TIME_COLUMN: event_time,
            **_make_location(
                STATIONS[station_index],
                rng.choice((COORDINATES[station_index], COORDINATES[-1])),
            ),
            "pollutant_id": _random_pollutant_code(rng),
            **{
                f"pollutant_{stat}": _random_reading_value(rng)
                for stat in ("min", "avg", "max")
            },
            **dict.fromkeys(AUDIT_COLUMNS),
        }
        for _ in range(rng.choice((1, 1, 2))):
            loaded_at = rng.choice(
                (None, *(start + timedelta(3) for start in START_TIMES))
            )
            rows.append({**row, "_copy_data_ts": loaded_at})
    return rows


def raw_aqi(rng: random.Random, files: list[dict]) -> list[dict]:
    rows = []
    for raw_id in rng.sample(range(-5, 500), 90):
        event_time = _random_document_time(rng)
        document = _random_document(rng, event_time)
        document["records"] = rng.choices(
            (document["records"], [], None, {"city": "x"}), (20, 1, 1, 1)
        )[0]
        file = rng.choice(files)
        name = file["file_name"]
        md5 = hashlib.md5(file["content"]).hexdigest()
        rows.append(
            {
                "id": raw_id,
                TIME_COLUMN: event_time,
                "json_data": rng.choices(
                    (json.dumps(document), '{"records": []}'), (9, 1)
                )[0],
                "record_count": rng.choice((0, document["total"], document["total"])),
                "json_version": rng.choice(("2.1", "3.0", "")),
                "_stg_file_name": rng.choice((None, "Zed", "ähm", name, name)),
                "_stg_file_load_ts": rng.choice(
                    (None, event_time, event_time + timedelta(hours=2))
                ),
                "_stg_file_md5": rng.choice((None, "0" * 32, md5)),
                "_copy_data_ts": rng.choice(
                    (
                        None,
                        *(
                            event_time + timedelta(seconds=lag)
                            for lag in (-1.5, 7200.5, 7201, 9e7)
                        ),
                    )
                ),
            }
        )
    for row in rows[::5]:
        row["json_data"] = _add_duplicate_key(row["json_data"])
    return rows


def stage_files(rng: random.Random) -> list[dict]:
    def make_json(**overrides: object) -> str:
        document = {**_random_document(rng, _random_document_time(rng)), **overrides}
        return json.dumps(
            document, indent=rng.choice((None, 2)), ensure_ascii=rng.random() < 0.5
        )

    duplicate_payload = make_json()
    payloads = [
        *(make_json() for _ in range(40)),
        *[duplicate_payload] * 3,
        f" \n\t{make_json()}\r\n",
        *(
            make_json(total=total)
            for total in ("3", "NA", "", 2.5, "2.0", None, True, [1], -4, "007")
        ),
        *(make_json(version=version) for version in (None, 3, "", False)),
        *(
            make_json(records=records)
            for records in ([], None, "x", {"0": {}}, [5], [None], [[]])
        ),
        *(
            make_json(records=[{"last_update": timestamp}])
            for timestamp in MALFORMED_TIMESTAMPS
        ),
        make_json().replace('"version": "2.1"', '"version": 2.10'),
        make_json().replace('"total"', '"Total"'),
        make_json().replace('"', "'"),
        *(
            make_json() + suffix
            for suffix in (
                " retry",
                "\n" + make_json(),
                "," + make_json(),
                "]",
                "] [",
                ',"x"]',
            )
        ),
        *("", "", " ", "null", "5", "{}", "<html></html>"),
        _add_duplicate_key(make_json()),
        *(f"[{make_json()}]", make_json()[:-9], '{"a": NaN}'),
    ]
    files = []
    for index, payload in enumerate(payloads):
        name = f"{rng.choice(EDGE_CASE_FILE_NAMES) if index % 4 == 0 else 'feed_1/aqi'}{index}.json"
        is_gzip = rng.random() < 0.3
        content = (
            gzip.compress(payload.encode(), mtime=0) if is_gzip else payload.encode()
        )
        files.append((name + ".gz" * is_gzip, content))
    files += [
        (f"{'long' * 70}/{'ü' * 120}.json", duplicate_payload.encode()),
        ("broken/cut.json.gz", gzip.compress(make_json().encode())[:-12]),
        ("broken/plain.json.gz", make_json().encode()),
        ("broken/empty.json.gz", b""),
        ("broken/zipped.json", gzip.compress(make_json().encode())),
        (
            "broken/latin.json",
            make_json(title="x").replace('"x"', '"é"').encode("latin-1"),
        ),
    ]
    return [
        {
            "file_name": name,
            "last_modified": START_TIMES[1]
            + timedelta(seconds=rng.randrange(60) * 3000.000001),
            "content": content,
        }
        for name, content in files
    ]


def _add_duplicate_key(json_text: str) -> str:
    return json_text.replace("{", '{"title": "first", "title": "second", ', 1)


def _random_document_time(rng: random.Random) -> datetime:
    is_feed_stalled = rng.random() < 0.3
    if is_feed_stalled:
        return START_TIMES[1]
    return rng.choice(START_TIMES[:2]) + timedelta(hours=3 * rng.randrange(12))


def _random_document(rng: random.Random, event_time: datetime) -> dict:
    records = [_random_record(rng, event_time) for _ in range(rng.randint(1, 25))]
    records[0]["last_update"] = f"{event_time:%d-%m-%Y %H:%M:%S}"
    if rng.random() < 0.15:
        records += rng.sample([None, 7, '{"city": "x"}', [{"city": "y"}], {}], 2)
    return {"version": "2.1", "total": len(records), "records": records}


def _random_record(rng: random.Random, event_time: datetime) -> dict:
    station_index = rng.choice((0, 0, 0, 1, 3, 3, 8, 10))
    fields = {
        **dict(zip(STATION_COLUMNS, STATIONS[station_index])),
        **dict(zip(COORDINATE_COLUMNS, COORDINATES[station_index])),
    }
    fields.update(
        pollutant_id=_random_pollutant_code(rng),
        pollutant_avg=_random_reading_value(rng),
        pollutant_max=_random_reading_value(rng),
    )
    fields["last_update"] = f"{event_time:%d-%m-%Y %H:%M:%S}"
    edge_case_fields = rng.choices(
        (
            {},
            {rng.choice(COORDINATE_COLUMNS): rng.choice(EDGE_CASE_COORDINATES)},
            {"latitude": 10.5, "pollutant_avg": rng.choice((57, 12.5, -3))},
            {"last_update": rng.choice((*MALFORMED_TIMESTAMPS, *OUTLIER_TIMESTAMPS))},
            {
                "City": "Other",
                "unit": rng.choice(("index", [1], {"a": 1}, False, None)),
            },
        ),
        (12, 1, 3, 1, 1),
    )[0]
    fields.update(edge_case_fields)
    return {
        name: v for name, v in fields.items() if v is not None or rng.random() < 0.5
    }


def _random_pollutant_levels(rng: random.Random) -> list[int]:
    choices = (0, 0, 0, -3, 1, 50, 51, 150, 200, 201, 300, 301, 401)
    return [rng.choice(choices[: rng.choice((4, 7, len(choices)))]) for _ in AVERAGES]


def _make_station_hour(
    event_time: datetime, station: tuple, coordinates: tuple, levels: list[int]
) -> dict:
    return {
        TIME_COLUMN: event_time,
        **_make_location(station, coordinates),
        **dict(zip(AVERAGES, levels)),
    }


def _make_location(station: tuple, coordinates: tuple) -> dict:
    degrees = [coordinate and Decimal(coordinate) for coordinate in coordinates]
    return {
        **dict(zip(STATION_COLUMNS, station)),
        **dict(zip(COORDINATE_COLUMNS, degrees)),
    }


def _random_pollutant_code(rng: random.Random) -> str | None:
    return rng.choice(INVALID_POLLUTANT_CODES if rng.random() < 0.08 else CODES)


def _random_reading_value(rng: random.Random) -> str | None:
    return rng.choice(
        MALFORMED_READING_VALUES if rng.random() < 0.05 else READING_VALUES
    )
