"""A manifest of a dataset: one hash that vouches for every row, and a short proof for each row.

Rows are the leaves of a hash tree for each group (a language, say); every eight consecutive nodes become one, until one is
left. The roots of the groups form a last tree in the same way. Equal rows in equal order always give the same root.

Trees are kept as logs: a node is written as soon as all below it is complete, so what stands left of a node never changes
as rows are added. The log is built in aligned blocks of 4,096 leaves, each by itself, and a node's place in it follows from
its level, its number and the number of leaves alone. A proof is read from these places; no pointers are stored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.session import store_for_run

RUN, HEIGHT = 8, 4
BLOCK = RUN**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SIZE = 32
_ROW_BITS = 33
_LOG = "tree string, block long, n long, total long, top binary, log binary"
_PATH = "tree string, block long, before array<binary>, after array<binary>"


def row_hash(fields: list[Column]) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, or a dash for null."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
             for text in (field.cast("string") for field in fields)]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def node_hash(nodes: bytes) -> bytes:
    """The node above a run of nodes, given one after another; they are hashed as hexadecimal text."""
    return hashlib.sha256(nodes.hex().encode()).digest()


def tree_height(leaves: int) -> int:
    """Levels above the leaves of a tree that ends in one node."""
    height = 0
    while RUN**height < leaves:
        height += 1
    return height


def node_places(level: int, nodes: np.ndarray, leaves: int, height: int) -> np.ndarray:
    """Where nodes of one level stand in the log of a tree, from the sizes of the subtrees complete before them."""
    begin = nodes * RUN**level
    end = np.minimum(begin + RUN**level, leaves)
    below = sum((-(-end // RUN**j) for j in range(level)), np.zeros_like(nodes))
    return below + nodes + sum((begin // RUN**j for j in range(level + 1, height + 1)), np.zeros_like(nodes))


def write_log(leaves: list[bytes], height: int) -> bytes:
    """All nodes of a tree in the order in which they are complete."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(height)]

    def close(level: int) -> None:
        above = node_hash(b"".join(waiting[level]))
        waiting[level].clear()
        add(level + 1, above)

    def add(level: int, node: bytes) -> None:
        log.append(node)
        if level < height:
            waiting[level].append(node)
            if len(waiting[level]) == RUN:
                close(level)

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return b"".join(log)


def leaf_paths(log: bytes, leaves: int, height: int, above: list[tuple[bytes, bytes]]) -> list[list[tuple[bytes, bytes]]]:
    """For each leaf of a log the nodes before and after it in its run, then those of the node above, and so on.

    ``above`` is how the way goes on from the log's last node.
    """
    paths = [above]
    for level in reversed(range(height)):
        places = node_places(level, np.arange(-(-leaves // RUN**level)), leaves, height) * _SIZE
        nodes = [log[at:at + _SIZE] for at in places.tolist()]
        lower = []
        for run, path in enumerate(paths):
            run_nodes = b"".join(nodes[run * RUN:(run + 1) * RUN])
            lower += [[(run_nodes[:at], run_nodes[at + _SIZE:]), *path] for at in range(0, len(run_nodes), _SIZE)]
        paths = lower
    return paths


def _height(total: int) -> int:
    """A block of a larger tree always reaches full height, even if its last runs have one node."""
    return HEIGHT if total > BLOCK else tree_height(total)


def _numbered(leaves: DataFrame, order: str) -> DataFrame:
    """Number the leaves of each tree from 0 (``rank``) and add the tree's size (``total``).

    Rows are ranged over all tasks in order, so a large tree is spread; only each range's counts are compared.
    """
    n = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", order, "digest"]
    placed = store_for_run(leaves.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn(
        "place", F.monotonically_increasing_id()), "manifest-order").withColumn("part", F.shiftright("place", _ROW_BITS))
    own = Window.partitionBy("tree")
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("shift"), F.sum("n").over(own).alias("total"))
    return placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("place") - F.col("shift")).drop("part", "place", "shift")


def _in_blocks(leaves: DataFrame) -> DataFrame:
    return leaves.withColumn("block", F.floor(F.col("rank") / BLOCK))


def _written(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("rank")
    total = leaves["total"][0].as_py()
    log = write_log(leaves["digest"].to_pylist(), _height(total))
    return pa.table({"tree": leaves["tree"][:1], "block": leaves["block"][:1], "n": [len(leaves)], "total": [total],
                     "top": [log[-_SIZE:]], "log": [log]})


def build_logs(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all trees in blocks, from ``tree``, ``rank``, ``total`` and ``digest`` of the leaves.

    The last nodes of the blocks are the leaves of the next table, until every tree has ended in one block.
    """
    logs = []
    while not logs or not logs[-1].where(F.col("total") > BLOCK).isEmpty():
        if logs:
            leaves = logs[-1].where(F.col("total") > BLOCK).select(
                "tree", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("top").alias("digest"))
        blocks = _in_blocks(leaves.select("tree", "rank", "total", "digest"))
        logs.append(store_for_run(blocks.groupBy("tree", "block").applyInArrow(_written, _LOG), "manifest-log"))
    return logs


def tree_roots(logs: list[DataFrame]) -> DataFrame:
    """The last node of each tree: ``tree`` and ``digest``."""
    roots = [log.where(F.col("total") <= BLOCK).select("tree", F.col("top").alias("digest")) for log in logs]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return roots[0]


def _paths_of(row: dict) -> list[list[tuple[bytes, bytes]]]:
    return leaf_paths(row["log"], row["n"], _height(row["total"]), list(zip(row["before"], row["after"])))


def _lower_paths(batches):
    for batch in batches:
        for row in batch.to_pylist():
            paths = _paths_of(row)
            first = row["block"] * BLOCK
            yield pa.record_batch([
                pa.array([row["tree"]] * len(paths)), pa.array(range(first, first + len(paths)), pa.int64()),
                pa.array([[a for a, _ in p] for p in paths], pa.list_(pa.binary())),
                pa.array([[b for _, b in p] for p in paths], pa.list_(pa.binary()))], ["tree", "block", "before", "after"])


def block_paths(logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first table of logs with the way (``before``, ``after``) from each block's last node to the very top.

    ``above`` has the way from each tree's root: ``tree``, ``before`` and ``after``.
    """
    lower = None
    for log in reversed(logs):
        # Trees of one block end here; the blocks of larger ones are the leaves of the table above.
        known = log.where(F.col("total") <= BLOCK).select("tree", "block").join(above.select("tree", "before", "after"), "tree")
        paths = log.join(known if lower is None else known.unionByName(lower), ["tree", "block"])
        lower = paths.mapInArrow(_lower_paths, _PATH)
    return paths


def _checked(rows: pa.Table, log: pa.Table) -> pa.Table:
    rows = rows.sort_by("rank")
    proofs, folded = [], []
    for path, node in zip(_paths_of(log.to_pylist()[0]), rows["received"].to_pylist()):
        proofs.append(node_hash(b"".join(a + b for a, b in path)))
        for before, after in path:
            node = node_hash(before + node + after)
        folded.append(node)
    return pa.table({"tree": rows["tree"], "doc_id": rows["doc_id"], "leaf": rows["digest"],
                     "proof": pa.array(proofs, pa.binary()), "folded": pa.array(folded, pa.binary())})


def prove_documents(docs: DataFrame, received: dict[str, str] | None = None, fields: tuple[str, ...] = FIELDS,
                    group: str = "lang") -> DataFrame:
    """Build the manifest of ``docs`` and check each row, as it was received elsewhere, against it.

    ``received`` names, for a field, the column that holds its value as received; other fields arrived unchanged. A group's rows
    are in ascending order of ``doc_id``, rows with equal ids in that of their hashes. Nulls come first and count as values of their own.
    Columns, hashes in hexadecimal: ``doc_id``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (of the nodes
    that prove the row), ``folded_root`` (what these nodes and the received row lead to) and ``verified``. An empty table gives none.
    """
    received = received or {}
    # A group's name, in an order that has null before all texts.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = store_for_run(docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_hash([F.col(c) for c in fields]).alias("digest"),
        row_hash([F.col(received.get(c, c)) for c in fields]).alias("received")), "manifest-leaves")
    leaves = _numbered(leaves, "doc_id")
    logs = build_logs(leaves)
    subroots = store_for_run(tree_roots(logs), "manifest-roots")

    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    top_logs = build_logs(groups)
    none = F.array().cast("array<binary>")
    tops = block_paths(top_logs, tree_roots(top_logs).select("tree", none.alias("before"), none.alias("after")))
    ways = tops.mapInArrow(_lower_paths, _PATH).select(F.col("block").alias("rank"), "before", "after")
    above = store_for_run(groups.select(F.col("name").alias("tree"), "rank", F.col("digest").alias("subroot")).join(ways, "rank"), "manifest-tops")
    root = tree_roots(top_logs).first()

    paths = block_paths(logs, above)
    checked = _in_blocks(leaves).select("tree", "block", "rank", "doc_id", "digest", "received").groupBy("tree", "block").cogroup(
        paths.select("tree", "block", "n", "total", "log", "before", "after").groupBy("tree", "block")).applyInArrow(
        _checked, "tree string, doc_id long, leaf binary, proof binary, folded binary")
    return checked.join(above.select("tree", "subroot"), "tree").withColumn("root", F.lit(root and root.digest).cast("binary")).select(
        "doc_id", *(F.lower(F.hex(c)).alias(name) for c, name in [
            ("leaf", "leaf"), ("subroot", "subroot"), ("root", "root"), ("proof", "proof_sha256"), ("folded", "folded_root")]),
        (F.col("folded") == F.col("root")).alias("verified"))
