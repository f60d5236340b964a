"""Persist small amounts of job state between runs."""

import json

from pyspark.sql import SparkSession

from airstrata.sources.paths import CorruptFileError, SharedPath


class StateFile:
    """A JSON object, ``content``, persisted on storage that may not support atomic renames.

    Writes alternate between two files, so an interrupted write leaves the prior revision intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = [SharedPath(spark, f"{path}-{slot}.json") for slot in range(2)]
        saved_states = filter(None, map(_try_read_json, self._files))
        latest_state = max(
            saved_states, key=lambda state: state["revision"], default={}
        )
        self._revision = latest_state.get("revision", 0)
        self.content = latest_state.get("content", {})

    def save(self) -> None:
        state = {"revision": self._revision + 1, "content": self.content}
        self._files[state["revision"] % 2].write_bytes(json.dumps(state).encode())
        self._revision += 1


def _try_read_json(file: SharedPath) -> dict | None:
    try:
        return json.loads(file.read_bytes()) if file.exists() else None
    except (CorruptFileError, json.JSONDecodeError):
        return None
