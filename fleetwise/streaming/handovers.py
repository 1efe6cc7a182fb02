"""Handovers of vehicles between contacts, kept right while snapshot days arrive late, twice or corrected.

The stream keeps the latest version of each day per vehicle as Spark state, 32 bytes a day. A batch touches only the vehicles
in it, never reads earlier batches, and passes on the handovers that it adds, changes or takes back. These are merged into a
stored table by batch number, so a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from fleetwise.session import new_table_path, store_for_run
from fleetwise.sources.tables import stream_table
from fleetwise.streaming.keyed_table import KeyedTable

HANDOVERS = "id long, date date, previous_contact_id long, contact_id long, last_held date, holds boolean, batch long"
_CHANGES = "id long, day int, previous_contact_id long, contact_id long, last_day int, holds boolean"


def latest_days(versions: np.ndarray) -> np.ndarray:
    """The greatest version of each day, by day. Columns: day, time loaded, whether someone holds the vehicle, and who."""
    ordered = versions[np.lexsort(versions.T[::-1])]
    return ordered[np.append(ordered[1:, 0] != ordered[:-1, 0], True)] if len(ordered) else ordered


def handovers_of(days: np.ndarray) -> dict[int, tuple[int, int, int]]:
    """Previous holder, new holder and the previous one's last day, by day of handover."""
    held = days[days[:, 2] == 1]
    new = np.flatnonzero(held[1:, 3] != held[:-1, 3])
    return {int(held[i + 1, 0]): (int(held[i, 3]), int(held[i + 1, 3]), int(held[i, 0])) for i in new}


def _changed_handovers(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = np.frombuffer(state.get[0], np.int64).reshape(-1, 4) if state.exists else np.empty((0, 4), np.int64)
    before = handovers_of(known)
    for frame in frames:
        known = latest_days(np.concatenate([known, frame[["day", "loaded", "held", "holder"]].to_numpy(np.int64)]))
    state.update((known.tobytes(),))
    after = handovers_of(known)
    rows = [(key[0], day, *found, True) for day, found in after.items() if before.get(day) != found]
    rows += [(key[0], day, *found, False) for day, found in before.items() if day not in after]
    yield pd.DataFrame(rows, columns=["id", "day", "previous_contact_id", "contact_id", "last_day", "holds"])


def handover_changes(snapshot: DataFrame) -> DataFrame:
    """From a stream of snapshot rows, a stream of handovers that came up or changed (``holds``) or are no longer right."""
    holder = F.when(F.col("historically_current"), F.col("contact_id"))
    versions = snapshot.where("id IS NOT NULL AND date IS NOT NULL").select(
        "id", F.unix_date("date").cast("long").alias("day"), F.coalesce(F.unix_micros(F.col("loaded_at").cast("timestamp")), F.lit(-2**63)).alias("loaded"),
        holder.isNotNull().cast("long").alias("held"), F.coalesce(holder, F.lit(0)).cast("long").alias("holder"))
    return versions.groupBy("id").applyInPandasWithState(
        _changed_handovers, _CHANGES, "versions binary", "update", GroupStateTimeout.NoTimeout)


def handover_table(spark: SparkSession, root: str) -> KeyedTable:
    """All handovers ever found, by day; those taken back have ``holds`` false."""
    return KeyedTable(spark, os.path.join(root, "table"), StructType.fromDDL(HANDOVERS), keys=["id", "date"], version="batch", partition_by="date")


def vehicle_handovers(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each handover of a vehicle from one contact to the next, and the days it stood idle between them.

    ``root`` holds the stream's state and the table; running again with the same ``root`` takes in only what is new.
    """
    root = root or new_table_path(spark, "vehicle_handovers")
    table = handover_table(spark, root)

    def merge(changes: DataFrame, batch: int) -> None:
        # Stored first, since the merge reads its rows more than once and the state must be updated once.
        table.merge(store_for_run(changes.select(
            "id", F.date_from_unix_date("day").alias("date"), "previous_contact_id", "contact_id",
            F.date_from_unix_date("last_day").alias("last_held"), "holds", F.lit(batch).cast("long").alias("batch")), "handover-changes"))

    source = stream_table(spark, base_dir, "vehicle_snapshots", max_files_per_trigger)
    handover_changes(source).writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", os.path.join(root, "_checkpoint")).trigger(availableNow=True).start().awaitTermination()
    return table.read().where("holds").select(
        "id", "date", "previous_contact_id", "contact_id", "last_held", (F.date_diff("date", "last_held") - 1).alias("idle_days"))
