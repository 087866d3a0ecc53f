"""Trips kept in streaming state: late rows anywhere, and the cost of a batch. The status rows are made up."""

from __future__ import annotations

import random
import tempfile

import pandas as pd
from fleetsync.streaming.trips import HOUR, TripSessions


class KeptState:
    """The streaming state of one plate in a dictionary, counting what is read."""

    def __init__(self):
        self.kept, self.reads = {}, 0

    def getMapState(self, name, *schemas):
        return self

    getValueState = getMapState

    def getValue(self, key):
        self.reads += 1
        return self.kept.get(key)

    def updateValue(self, key, value):
        self.kept[key] = value

    def exists(self):
        return "value" in self.kept

    def get(self):
        self.reads += 1
        return self.kept["value"]

    def update(self, value):
        self.kept["value"] = value


class Handle:
    def __init__(self):
        self.states = {}

    def getMapState(self, name, *schemas):
        return self.states.setdefault(name, KeptState())

    getValueState = getMapState

    def reads(self):
        return sum(s.reads for s in self.states.values())


def by_hand(rows):
    rows = sorted(set(rows))
    return {i: (at, after[0] if after else None) for (at, i, trip), after in zip(rows, [*rows[1:], None]) if trip}


def feed(handle, trips, batch):
    job = TripSessions()
    job.init(handle)
    for out in job.handleInputRows(("P",), iter([pd.DataFrame(batch, columns=["at", "history_id", "on_trip"])])):
        for r in out.itertuples():
            trips[r.history_id] = (r.started, None if pd.isna(r.ended) else int(r.ended))


def test_rows_may_arrive_in_any_order():
    rng = random.Random(4)
    rows = [(rng.choice([rng.randrange(40) * HOUR // 4, rng.randrange(9000) * HOUR, 5 * HOUR]), i, rng.random() < 0.5) for i in range(600)]
    handle, trips, at = Handle(), {}, 0
    while at < len(rows):
        size = rng.randint(1, 40)
        feed(handle, trips, rows[at : at + size] + rows[max(0, at - 2) : at])
        at += size
        assert trips == by_hand(rows[:at])


def test_a_late_row_does_not_read_the_past_again():
    handle, trips = Handle(), {}
    feed(handle, trips, [(k * HOUR, k, True) for k in range(20_000)])
    before = handle.reads()
    feed(handle, trips, [(9_000 * HOUR + 5, 99_999, True)])
    assert trips[9_000] == (9_000 * HOUR, 9_000 * HOUR + 5) and trips[99_999] == (9_000 * HOUR + 5, 9_001 * HOUR)
    assert handle.reads() - before <= 6
