"""The streamed last known contact, stopped, resumed and fed out of order, against the fill over all rows at once."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pandas as pd
from fleetwise.plans.rules import keep_vehicle_name
from fleetwise.sources.tables import SCHEMAS
from fleetwise.streaming.last_contact import SPAN_DAYS, ContactHistory, last_contact_updates


class _State:
    """Stream state in memory that counts its writes."""

    def __init__(self):
        self.values, self.writes = {}, 0

    def getMapState(self, name, *_):
        return self

    getValueState = getMapState

    def getValue(self, key):
        return self.values[key]

    def get(self):
        return self.values.get("all")

    def updateValue(self, key, value):
        self.values[key] = value
        self.writes += 1

    def update(self, value):
        self.updateValue("all", value)


def test_names_of_a_group_share_state_but_not_contacts():
    rng, state, history, found, contacts = random.Random(3), _State(), ContactHistory(), {}, {}
    history.init(state)
    for _ in range(5):
        rows = [(f"V{rng.randrange(60)}", rng.randrange(3 * SPAN_DAYS), rng.choice([1, 2]), rng.choice([None, None, "Ann", "Zoë"])) for _ in range(300)]
        for name, day, vehicle, contact in rows:
            contacts[name, day, vehicle] = max(contact or "", contacts.get((name, day, vehicle)) or "") or None
        state.writes = 0
        frame = pd.DataFrame(rows, columns=["name", "day", "id", "contact"])
        for changes in history.handleInputRows((0,), iter([frame[:100], frame[100:]]), None):
            found.update({(name, day, vehicle): contact for name, day, vehicle, contact in changes.itertuples(index=False)})
        assert state.writes <= 4, "one write for each span of days and one for the last contacts, however many names there are"
        expected, last = {}, {}
        for key in sorted(contacts):
            expected[key] = last.get(key[0])
            last[key[0]] = contacts[key] or last.get(key[0])
        assert found == expected
