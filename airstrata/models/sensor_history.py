"""Compare each of a station's readings with adjacent readings, inside a Spark task.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

READINGS_SCHEMA = (
    "station_id BIGINT, sensor INT, hour INT, value BIGINT, own_gap DOUBLE, peer_gap DOUBLE, "
    "floor DOUBLE, ceiling DOUBLE, repeats INT"
)
BASELINE_COLUMNS = {"own_gap": "DOUBLE", "peer_gap": "DOUBLE", "repeats": "INT"}

# A sensor's last three values define its recent level only if the latest is at most this old.
_RECENT_HOURS = 6


def readings(sensors: Sequence[str], station: pa.Table) -> pa.Table:
    """Return the history gap, peer gap and repeat count for each sensor and hour with a value.

    ``floor`` and ``ceiling`` are the tightest lower and upper bounds on the peer gap over three
    readings that start or end with this one. ``sensor`` is an index into ``sensors``.
    """
    station, tables = station.sort_by("hour"), []
    for index, name in enumerate(sensors):
        columns = {
            "station_id": station["station_id"],
            "sensor": np.full(station.num_rows, index, np.int32),
            "hour": station["hour"],
            **_compare_with_history(station, name),
        }
        tables.append(pa.table(columns).filter(columns["value"].is_valid()))
    return pa.concat_tables(tables)


def pivot_baseline_columns(sensors: Sequence[str], station: pa.Table) -> pa.Table:
    """Return one row per hour, with every sensor's ``BASELINE_COLUMNS`` in wide format."""
    station = station.sort_by("hour")
    columns = {"station_id": station["station_id"]}
    for name in sensors:
        sensor_columns = _compare_with_history(station, name)
        columns |= {
            f"{name}_{column}": sensor_columns[column] for column in BASELINE_COLUMNS
        }
    return pa.table(columns)


def _compare_with_history(station: pa.Table, name: str) -> dict[str, pa.Array]:
    hour = station["hour"].to_numpy()
    peer_gap = station[f"{name}_gap"].to_numpy()
    value = station[f"{name}_value"].fill_null(0).to_numpy()

    reliable_gaps = np.where(
        station[f"{name}_has_majority"].to_numpy(), peer_gap, np.nan
    )
    padded = np.pad(reliable_gaps, 2, constant_values=np.nan)
    windows = np.stack([padded[:-2], padded[1:-1], padded[2:]])
    rolling_min = windows.min(axis=0)
    rolling_max = windows.max(axis=0)
    is_repeat = np.append(False, (np.diff(hour) == 1) & (value[1:] == value[:-1]))
    columns = {
        "value": value,
        "own_gap": _rolling_median_gaps(hour, station[f"{name}_level"].to_numpy()),
        "peer_gap": peer_gap,
        "floor": np.fmax(rolling_min[:-2], rolling_min[2:]),
        "ceiling": np.fmin(rolling_max[:-2], rolling_max[2:]),
        "repeats": hour - np.maximum.accumulate(np.where(is_repeat, hour[0], hour)),
    }
    is_missing = value == 0
    return {
        key: pa.array(values, mask=is_missing | np.isnan(values))
        for key, values in columns.items()
    }


def _rolling_median_gaps(hour: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return each level minus the median of the previous three, or NaN if too few or too old."""
    valid_indices = np.flatnonzero(~np.isnan(levels))
    valid_levels = levels[valid_indices]
    lags = np.stack([valid_levels[2:-1], valid_levels[1:-2], valid_levels[:-3]])
    median = lags.sum(axis=0) - lags.min(axis=0) - lags.max(axis=0)
    is_recent = np.diff(hour[valid_indices])[2:] <= _RECENT_HOURS
    gaps = np.full(len(hour), np.nan)
    gaps[valid_indices[3:]] = np.where(is_recent, valid_levels[3:] - median, np.nan)
    return gaps
