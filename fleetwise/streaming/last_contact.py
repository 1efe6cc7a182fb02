"""The last contact known before each vehicle-day, kept right while snapshot days arrive in any order.

Vehicle names are dealt into a fixed number of groups. The stream's state holds, per group, the last contact of each name and day
in one short list, and apart from it the vehicles of each span of 32 days. A batch reads only those spans that it adds rows to or
whose earlier contacts it changes. It never reads earlier batches again. What changes is merged into a stored table by batch
number, so a batch that is run again changes nothing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import StructType

from fleetwise.plans.rules import keep_vehicle_name
from fleetwise.session import new_table_path, store_for_run
from fleetwise.sources.tables import stream_table
from fleetwise.streaming.keyed_table import KeyedTable

LAST_CONTACTS = "name string, date date, id long, earlier_contact string, batch long"
_CHANGES = "name string, day int, id long, earlier_contact string"
SPAN_DAYS = 32
# State that was stored with one number of groups cannot be read with another.
GROUPS = 1 << 14
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def earlier_contacts(contacts: dict[int, str | None], before: str | None) -> dict[int, str | None]:
    """For each vehicle id of a day, in order, the last contact before it; ``before`` is the last one of earlier days."""
    found = {}
    for vehicle in sorted(contacts):
        found[vehicle] = before
        before = before if contacts[vehicle] is None else contacts[vehicle]
    return found


def add_contact(contacts: dict[int, str | None], vehicle: int, contact: str | None) -> None:
    """Of several contacts of one vehicle on one day the greatest counts."""
    known = contacts.get(vehicle)
    contacts[vehicle] = contact if known is None or (contact is not None and contact > known) else known


class ContactHistory(StatefulProcessor):
    """Passes on each vehicle-day that is new or whose earlier contact changes.

    Asking Spark for state takes longer than working on it, so names share it in groups. It is kept as JSON text, since Spark
    converts the elements of an array in state one by one.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._spans = handle.getMapState("spans", "span int", "vehicles string")
        self._lasts = handle.getValueState("lasts", "days string")

    def _read(self, span: int) -> dict[str, dict[int, dict[int, str | None]]]:
        """The contact of each vehicle of each name on each day of a span of days."""
        names: dict[str, dict[int, dict[int, str | None]]] = {}
        for name, rows in json.loads(self._spans.getValue((span,))[0]).items():
            days = names[name] = {}
            for day, vehicle, contact in rows:
                days.setdefault(day, {})[vehicle] = contact
        return names

    def _write(self, span: int, names: dict[str, dict[int, dict[int, str | None]]]) -> None:
        self._spans.updateValue((span,), (json.dumps({
            name: [(day, vehicle, contact) for day, contacts in days.items() for vehicle, contact in contacts.items()]
            for name, days in names.items()}),))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        state = self._lasts.get()
        lasts = json.loads(state[0]) if state else {}
        filled, spans = {day // SPAN_DAYS for days in lasts.values() for day, _ in days}, {}

        def of_day(name: str, day: int) -> dict[int, str | None]:
            span = day // SPAN_DAYS
            if span not in spans:
                spans[span] = self._read(span) if span in filled else {}
            return spans[span].setdefault(name, {}).setdefault(day, {})

        stored: dict[str, dict[int, dict[int, str | None]]] = {}
        for frame in rows:
            for name, day, vehicle, contact in zip(*(frame[c].tolist() for c in ("name", "day", "id", "contact"))):
                contacts = of_day(name, day)
                days = stored.setdefault(name, {})
                if day not in days:
                    days[day] = dict(contacts)
                add_contact(contacts, vehicle, contact)
        for span in {day // SPAN_DAYS for days in stored.values() for day in days}:
            self._write(span, spans[span])
        changes = []
        for name, before in stored.items():
            old = dict(lasts.get(name, []))
            new = dict(old)
            for day in before:
                new[day] = next((contact for _, contact in sorted(of_day(name, day).items(), reverse=True) if contact is not None), None)
            lasts[name] = sorted(new.items())
            was = now = None
            for day, last in lasts[name]:
                if day in before or was != now:
                    contacts = of_day(name, day)
                    known = earlier_contacts(before.get(day, contacts), was)
                    changes += [(name, day, vehicle, contact) for vehicle, contact in earlier_contacts(contacts, now).items()
                                if vehicle not in known or known[vehicle] != contact]
                was = was if old.get(day) is None else old[day]
                now = now if last is None else last
        self._lasts.update((json.dumps(lasts),))
        yield pd.DataFrame(changes, columns=["name", "day", "id", "earlier_contact"])

    def close(self) -> None:
        pass


def last_contact_changes(snapshot: DataFrame) -> DataFrame:
    """From a stream of snapshot rows, a stream of vehicle-days that are new or whose earlier contact changes.

    Rows without a name, day or id have no place in the order and are left out, as are test vehicles.
    """
    rows = snapshot.where(keep_vehicle_name(F.col("name")) & F.col("date").isNotNull() & F.col("id").isNotNull())
    return rows.select(
        F.pmod(F.xxhash64("name"), F.lit(GROUPS)).cast("int").alias("name_group"), "name", F.unix_date("date").alias("day"), "id",
        F.col("contact_full_name").alias("contact")).groupBy("name_group").transformWithStateInPandas(ContactHistory(), _CHANGES, "update", "none")


def last_contact_table(spark: SparkSession, root: str) -> KeyedTable:
    """The last contact before each vehicle-day, by name, day and id."""
    return KeyedTable(spark, os.path.join(root, "table"), StructType.fromDDL(LAST_CONTACTS), keys=["name", "date", "id"],
                      version="batch", partition_by="date")


def start_last_contacts(snapshot: DataFrame, root: str) -> StreamingQuery:
    """Start a stream that takes in all snapshot rows there are and keeps the table below ``root`` current."""
    spark = snapshot.sparkSession
    table = last_contact_table(spark, root)

    def merge(changes: DataFrame, batch: int) -> None:
        # Stored first, since the merge reads its rows more than once and the state must be updated once.
        table.merge(store_for_run(changes.select(
            "name", F.date_from_unix_date("day").alias("date"), "id", "earlier_contact", F.lit(batch).cast("long").alias("batch")),
            "last-contact-changes"))

    # State of several parts needs this store. A stream keeps the settings it was started with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return last_contact_changes(snapshot).writeStream.outputMode("update").foreachBatch(merge).option(
            "checkpointLocation", os.path.join(root, "_checkpoint")).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def last_contact_updates(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The last contact known before each vehicle-day: ``name``, ``date``, ``id`` and ``earlier_contact`` (null if there was none).

    Vehicles that share a name share its contacts, in order of day and id. ``root`` holds the stream's state and the
    table; running again with the same ``root`` takes in only what is new.
    """
    root = root or new_table_path(spark, "last_contacts")
    start_last_contacts(stream_table(spark, base_dir, "vehicle_snapshots", max_files_per_trigger), root).awaitTermination()
    return last_contact_table(spark, root).read().drop("batch")
