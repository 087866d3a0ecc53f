"""Trips from a stream of status rows, with each plate's rows kept in Spark's streaming state.

A trip ends at the plate's next row. A row that arrives, however late, can therefore change
only itself and the row before it. To find its neighbours without reading the plate's past,
the state keeps the rows by the hour, and which hours hold rows by blocks of hours. What a
batch reads and writes depends on the rows it brings, not on how long the plate has been
running.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

HOUR = 3_600_000_000
BLOCK = 1024
TRIP_ROWS = "history_id bigint, plate string, started bigint, ended bigint"


class TripSessions(StatefulProcessor):
    """Per plate: takes (plate, at, history_id, on_trip) rows, gives every trip they start or change.

    ``at`` is in microseconds. Rows are ordered by time, then history_id; a row that comes
    again changes nothing. An open trip has no end.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getMapState("hours", "hour bigint", "at array<bigint>, history_id array<bigint>, on_trip array<boolean>")
        self.blocks = handle.getMapState("blocks", "block bigint", "hours array<bigint>")
        self.spans = handle.getValueState("spans", "blocks array<bigint>")

    def _hour(self, hour: int) -> list[tuple[int, int, bool]]:
        if hour not in self._rows:
            kept = self.hours.getValue((hour,)) if hour in self._block(hour // BLOCK) else None
            self._rows[hour] = [(int(a), int(i), bool(t)) for a, i, t in zip(*kept)] if kept else []
        return self._rows[hour]

    def _block(self, block: int) -> list[int]:
        if block not in self._held:
            kept = self.blocks.getValue((block,)) if block in self._known else None
            self._held[block] = [int(h) for h in kept[0]] if kept else []
        return self._held[block]

    def _neighbour(self, row: tuple[int, int, bool], step: int) -> tuple[int, int, bool] | None:
        """The row just before (-1) or after (1) a stored one."""
        hour = row[0] // HOUR
        rows = self._hour(hour)
        at = bisect_left(rows, row) + step
        if 0 <= at < len(rows):
            return rows[at]
        hours = self._block(hour // BLOCK)
        at = bisect_left(hours, hour) + step
        if not 0 <= at < len(hours):
            blocks = self._known
            block = bisect_left(blocks, hour // BLOCK) + step
            if not 0 <= block < len(blocks):
                return None
            hours, at = self._block(blocks[block]), 0 if step > 0 else -1
        return self._hour(hours[at])[0 if step > 0 else -1]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues=None) -> Iterator[pd.DataFrame]:
        known = self.spans.get() if self.spans.exists() else None
        self._known = [int(b) for b in known[0]] if known else []
        self._rows, self._held, new = {}, {}, []
        for frame in rows:
            for row in zip(frame["at"].tolist(), frame["history_id"].tolist(), frame["on_trip"].tolist()):
                hour = row[0] // HOUR
                stored = self._hour(hour)
                place = bisect_left(stored, row)
                if place < len(stored) and stored[place] == row:
                    continue
                if not stored:
                    insort(self._block(hour // BLOCK), hour)
                    if hour // BLOCK not in self._known:
                        insort(self._known, hour // BLOCK)
                stored.insert(place, row)
                new.append(row)
        if not new:
            return
        for hour in {r[0] // HOUR for r in new}:
            self.hours.updateValue((hour,), tuple(list(c) for c in zip(*self._rows[hour])))
        for block in {r[0] // HOUR // BLOCK for r in new}:
            self.blocks.updateValue((block,), (self._held[block],))
        self.spans.update((self._known,))
        changed = {r for row in new for r in (row, self._neighbour(row, -1)) if r and r[2]}
        trips = [(r[1], key[0], r[0], after[0] if (after := self._neighbour(r, 1)) else None) for r in sorted(changed)]
        if trips:
            ids, plates, started, ended = zip(*trips)
            yield pd.DataFrame({"history_id": ids, "plate": plates, "started": started, "ended": pd.array(ended, "Int64")})

    def close(self) -> None:
        pass
