"""Track the stale periods of each derived table.

A job marks periods as stale before changing them, and a table's entry is cleared only
after the table has been written. An interrupted run can therefore be resumed from any
point, at worst repeating an overwrite.
"""

import threading
from collections.abc import Iterable
from datetime import datetime

from airstrata.sources.periods import Periods
from airstrata.sources.state import StateFile
from airstrata.sources.warehouse import Warehouse


class Backlog:
    """A warehouse's pending refreshes. Changes persist immediately; instances are thread-safe."""

    def __init__(self, warehouse: Warehouse, name: str = "backlog"):
        self._state = StateFile(warehouse.spark, f"{warehouse.root}/operations/{name}")
        self._tables = self._state.content
        self._lock = threading.Lock()

    def periods(self, table: str) -> set[int]:
        return set(self._tables.get(table, {}).get("periods", ()))

    def waiting_since(self, table: str) -> datetime | None:
        """Return the upload time of the oldest loaded file not yet reflected in the table."""
        since = self._tables.get(table, {}).get("since")
        return datetime.fromisoformat(since) if since else None

    def add(
        self, tables: Iterable[str], periods: Periods, since: datetime | None = None
    ) -> None:
        """Mark ``periods`` of ``tables`` as stale. ``since`` is the earliest triggering upload time."""
        if not periods:
            return
        with self._lock:
            for table in tables:
                earliest_upload = min(
                    filter(None, (since, self.waiting_since(table))), default=None
                )
                self._tables.setdefault(table, {}).update(
                    periods=sorted(self.periods(table).union(periods)),
                    since=earliest_upload.isoformat() if earliest_upload else None,
                )
            self._state.save()

    def distrust(self, table: str) -> bool:
        """Flag stored rows in the stale periods as unsafe to reuse, and return the previous flag.

        Call this before reusing rows, so that if the job is interrupted the next run recomputes them.
        """
        with self._lock:
            entry = self._tables.setdefault(table, {})
            was_invalidated, entry["distrusted"] = entry.get("distrusted", False), True
            self._state.save()
        return was_invalidated

    def clear(self, table: str) -> None:
        with self._lock:
            self._tables.pop(table, None)
            self._state.save()
