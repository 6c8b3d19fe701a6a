"""A Merkle manifest of a dataset: one hash that stands for all rows, and proofs for each of them.

Rows hash to leaves.  Every eight neighbouring nodes hash to one of the next
level until one is left.  Aligned builders each take 512 neighbouring leaves and
append all nodes above them to a log in the order they are completed, children
before their parent.  What the builders end with are the leaves of the next,
much shorter round.  As the size of every subtree is known, so is the place of
each node in its log: proofs are read from there without a search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendflow.session import stored

#: Nodes that make one of the next level, and levels that one builder makes.
FAN, LEVELS = 8, 3
SPAN = FAN**LEVELS
PATH = "array<struct<before:string,after:string>>"


def leaf(*columns: str | Column) -> Column:
    """Hash of a row: each value as its length in bytes, ``:`` and the value, or ``-`` if NULL."""
    fields = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def height(leaves: int) -> int:
    """Levels above ``leaves`` leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes of the tree over ``leaves`` in the order they are completed, ``levels`` above the leaves."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == FAN and level < levels:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(level + 1, hashlib.sha256("".join(run).encode()).hexdigest())

    for node in leaves:
        complete(0, node)
    for level in range(levels):  # runs of fewer nodes at the end
        if waiting[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Place in the log of node ``index`` of a level, from the sizes of the subtrees completed by then."""
    start, stop = index * FAN**level, min((index + 1) * FAN**level, leaves)
    inside = sum(-(-stop // FAN**m) for m in range(level + 1))
    return inside + sum(start // FAN**m for m in range(level + 1, levels + 1)) - 1


@lru_cache(maxsize=64)
def _runs(leaves: int, levels: int) -> list[list[list[int]]]:
    """For each level, the places in the log of every run of nodes that are hashed together."""
    runs = []
    for level in range(levels):
        nodes = [position(level, i, leaves, levels) for i in range(-(-leaves // FAN**level))]
        runs.append([nodes[i:i + FAN] for i in range(0, len(nodes), FAN)])
    return runs


def siblings(log: Sequence[str], leaves: int, levels: int, index: int) -> list[dict[str, str]]:
    """What stands before and after a leaf, then its parents, when they are hashed; lowest first."""
    steps = []
    for runs in _runs(leaves, levels):
        run, at = runs[index // FAN], index % FAN
        steps.append({"before": "".join([log[i] for i in run[:at]]), "after": "".join([log[i] for i in run[at + 1:]])})
        index //= FAN
    return steps


def proof_text(path: Column | str) -> Column:
    """The siblings of a path, lowest first, from left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(node: Column | str, path: Column | str) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    start = F.col(node) if isinstance(node, str) else node
    return F.aggregate(path, start, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``, each row's number in its tree by ``key``, and ``n``, the tree's rows; no tree is sorted in one task."""
    rows = stored(rows.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node")
                  .withColumn("_row", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("_row", 33).alias("_part")
    # One row for each task and tree; they place the tasks' rows one after the other.
    starts = rows.groupBy("tree", part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    starts = starts.select("tree", "_part", F.sum("_rows").over(tree).alias("n"), (
        F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return rows.withColumn("_part", part).join(starts, ["tree", "_part"]).select(
        "tree", "n", (F.col("_row") + F.col("_shift")).alias("at"), "node", "row")


def _logged(nodes: DataFrame) -> DataFrame:
    """(tree, n, block, rows, log): aligned blocks of ``SPAN`` nodes with the log of the nodes above them."""
    blocks = nodes.groupBy("tree", "n", F.floor(F.col("at") / SPAN).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "node", "row"))).alias("leaves"))
    blocks = blocks.select("tree", "n", "block", F.col("leaves.row").alias("rows"), F.col("leaves.node").alias("log"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["log"] = [append_log(nodes, min(LEVELS, height(n))) for nodes, n in zip(batch["log"], batch["n"])]
            yield batch

    return stored(blocks.mapInPandas(build, blocks.schema), "manifest-log")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The logs of all rounds, lowest first, and (tree, node) of the roots."""
    most = nodes.agg(F.max("n")).first()[0] or 1
    rounds = [_logged(nodes)]
    while True:
        above = rounds[-1].select("tree", F.ceil(F.col("n") / SPAN).alias("n"), F.col("block").alias("at"),
                                  F.element_at("log", -1).alias("node"))
        most = -(-most // SPAN)
        if most == 1:
            return rounds, above.select("tree", "node")
        rounds.append(_logged(above.withColumn("row", F.struct(F.col("at").alias("block")))))


def _paths(blocks: DataFrame, above: DataFrame, carried: list[str]) -> DataFrame:
    """Every row of ``blocks`` with its path to the top: the steps in its log, then those ``above`` the block."""
    names = blocks.schema["rows"].dataType.elementType.names
    opened = blocks.join(above, ["tree", "block"])

    def open_log(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                rows, levels = block["rows"], min(LEVELS, height(block["n"]))
                own = [siblings(block["log"], len(rows), levels, i) for i in range(len(rows))]
                rest = list(block["path"])
                yield pd.DataFrame({
                    "tree": block["tree"], **{c: block[c] for c in carried},
                    **{name: [r[name] for r in rows] for name in names}, "path": [steps + rest for steps in own]})

    fields = [opened.schema[c] for c in ("tree", *carried)] + blocks.schema["rows"].dataType.elementType.fields
    return opened.mapInPandas(open_log, StructType([*fields, opened.schema["path"]]))


def _descend(rounds: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """The rows of the lowest round with their paths; ``tops`` has (tree, path) and what all rows of a tree carry."""
    paths = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        paths = _paths(blocks, paths, carried)
    return paths.drop("tree")


def proofs(rows: DataFrame, group: str, key: str, node: str) -> DataFrame:
    """All ``rows`` with ``subroot``, ``root`` and the ``path`` of siblings that leads from leaf to root.

    Each value of ``group`` has its own tree over its rows in order of ``key``,
    NULL first; rows with equal keys are ordered by ``node``, their leaf hash.
    The roots of the trees, in order of the group, are the leaves of the tree
    that ends in ``root``.  A single leaf is its own root.  An empty table has
    no rows.  Other columns are carried along; ``subroot``, ``root`` and
    ``path`` must be free.
    """
    # Text that sorts like the group, so that NULL is a group like any other.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rounds, roots = _grow(_numbered(rows.select(
        tree.alias("tree"), F.col(key).alias("key"), F.col(node).alias("node"), F.struct(*rows.columns).alias("row"))))
    top_rounds, top = _grow(_numbered(roots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "node",
        F.struct(F.col("tree").alias("below"), F.col("node").alias("subroot")).alias("row"))))
    groups = _descend(top_rounds, top.select("tree", F.col("node").alias("root"), F.array().cast(PATH).alias("path")),
                      ["root"])
    return _descend(rounds, groups.withColumnRenamed("below", "tree"), ["subroot", "root"])
