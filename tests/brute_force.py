"""Row-by-row Python reference implementation of the load, silver and scoring rules."""

import gzip
import hashlib
import json
import re
import zlib
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from typing import NamedTuple

POLLUTANT_CODES = ("PM2.5", "PM10", "SO2", "NO2", "NH3", "CO", "OZONE")
POLLUTANT_LABELS = ("PM25", "PM10", "SO2", "NO2", "NH3", "CO", "O3")


class Envelope(NamedTuple):
    time: datetime | None
    total: int | None
    version: str | None
    records: list | None


def parse_json(text: str) -> object:
    """Parse JSON, preserving numbers as strings."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def parse_envelope(file: dict) -> Envelope | None:
    """Parse a file's JSON envelope, or return None if the file is unreadable."""
    try:
        content = file["content"]
        if file["file_name"].endswith(".gz"):
            content = gzip.decompress(content)
        body = parse_json(content.decode())
    except (ValueError, OSError, EOFError, zlib.error):
        return None
    if not isinstance(body, dict):
        return None
    records = body["records"] if isinstance(body.get("records"), list) else None
    first_record = records[0] if records and isinstance(records[0], dict) else {}
    total = as_text(body.get("total")) or ""
    return Envelope(
        parse_feed_timestamp(as_text(first_record.get("last_update")) or ""),
        int(total) if re.fullmatch("-?[0-9]+", total) else None,
        as_text(body.get("version")),
        records,
    )


def parse_feed_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.strptime(text, "%d-%m-%Y %H:%M:%S")
    except ValueError:
        return None
    return timestamp if f"{timestamp:%d-%m-%Y %H:%M:%S}" == text else None


def get_validation_errors(file: dict) -> list[str]:
    envelope = parse_envelope(file)
    if envelope is None:
        return ["unreadable"]
    checks = {
        "no_records": not envelope.records,
        "bad_reading_time": envelope.records and envelope.time is None,
        "bad_total": envelope.total is None,
        "no_version": envelope.version is None,
        "total_mismatch": None not in (envelope.total, envelope.records)
        and envelope.total != len(envelope.records),
    }
    return [name for name, failed in checks.items() if failed]


def is_good(file: dict) -> bool:
    return set(get_validation_errors(file)) <= {"total_mismatch"}


def md5(file: dict) -> str:
    return hashlib.md5(file["content"]).hexdigest()


def raw_envelope(file: dict) -> tuple:
    """Return a valid file's reading time, total, version, name, load time and checksum."""
    return (
        *parse_envelope(file)[:3],
        file["file_name"],
        file["last_modified"],
        md5(file),
    )


def find_new_files(files: list[dict], raw_rows: list[dict]) -> list[dict]:
    loaded = {(row["_stg_file_name"], row["_stg_file_md5"]) for row in raw_rows}
    return [f for f in files if is_good(f) and (f["file_name"], md5(f)) not in loaded]


def compute_station_hour_aqi(files: list[dict], raw_rows: list[dict]) -> list[tuple]:
    """Return the expected station-hour rows after loading ``files``.

    Each row holds the time, location, seven pollutant averages, prominent pollutant and AQI.
    """
    candidates = defaultdict(list)
    for row in raw_rows:
        body = parse_json(row["json_data"])
        recency = _recency_key(
            row["_stg_file_load_ts"], row["_stg_file_name"], row["id"]
        )
        candidates[row["index_record_ts"]].append((recency, body.get("records")))
    for file in find_new_files(files, raw_rows):
        envelope = parse_envelope(file)
        recency = _recency_key(file["last_modified"], file["file_name"], float("inf"))
        candidates[envelope.time].append((recency, envelope.records))

    rows = []
    for time, documents in candidates.items():
        _, records = max(documents, key=lambda candidate: candidate[0])
        for location, readings in _group_readings_by_location(
            records if isinstance(records, list) else []
        ).items():
            levels = [
                to_integer(max(readings[code], default=None, key=str.encode))
                for code in POLLUTANT_CODES
            ]
            if None not in levels:
                country, state, *rest = location
                normalised_state = state and state.replace("_", " ")
                rows.append(
                    (time, country, normalised_state, *rest, *levels, *score(levels))
                )
    return rows


def to_integer(text: str | None) -> int | None:
    if text in (None, "NA"):
        return 0
    if not re.fullmatch("-?[0-9]{1,9}([.][0-9]+)?", text):
        return None
    return int(Decimal(text).to_integral_value(ROUND_HALF_UP))


def score(levels: list[int]) -> tuple[str, int]:
    has_required_pollutants = (
        max(levels[:2]) > 0 and sum(level != 0 for level in levels[2:]) >= 2
    )
    return POLLUTANT_LABELS[levels.index(max(levels))], (
        max(levels) if has_required_pollutants else 0
    )


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def _recency_key(
    loaded_at: datetime | None, file_name: str | None, raw_id: float
) -> tuple:
    return (
        loaded_at or datetime.min,
        file_name is not None,
        (file_name or "").encode(),
        raw_id,
    )


def _group_readings_by_location(records: list) -> dict[tuple, dict[str, list[str]]]:
    by_location = defaultdict(lambda: defaultdict(list))
    for record in records:
        fields = record if isinstance(record, dict) else {}
        try:
            coordinates = [
                _parse_coordinate(as_text(fields.get(axis)))
                for axis in ("latitude", "longitude")
            ]
        except InvalidOperation:
            continue
        names = [
            as_text(fields.get(name))
            for name in ("country", "state", "city", "station")
        ]
        readings = by_location[(*names, *coordinates)][fields.get("pollutant_id")]
        if fields.get("pollutant_avg") is not None:
            readings.append(as_text(fields["pollutant_avg"]))
    return by_location


def _parse_coordinate(text: str | None) -> Decimal | None:
    degrees = (
        None if text is None else Decimal(text).quantize(Decimal("1e-7"), ROUND_HALF_UP)
    )
    if degrees is not None and abs(degrees) >= 100_000:
        raise InvalidOperation(text)
    return degrees
