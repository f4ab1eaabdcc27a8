"""A manifest of a dataset as a tree of SHA-256 digests, with a check of single rows against its root.

The leaves of each tree stand in order; every eight consecutive nodes are
hashed into their parent until one node remains.  Trees are built in sections
of several levels, each section in one task, so a tree may hold any share of
the rows.  To check a row, a parent keeps the state of its hash before each
child: folding copies the state at the row's place, feeds it the row's digest
and then only the siblings to the right, level by level up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import stored
from churnlens.operators.joins import join_small

FANOUT = 8
LEVELS = 4  # levels of a section, which then has up to 4,096 nodes
NODE = "tree string, position long, size long, digest string"
PATH = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 byte count, a colon and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def number_nodes(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position`` (from 0) and ``size`` of each ``tree``, in the given order of its nodes.

    Rows are sorted by range and written, so a row's place in its file gives
    its position once the rows of the earlier files are known.
    """
    nodes = stored(stored(nodes, "nodes").orderBy("tree", *order), "sorted")
    placed = nodes.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    tree = Window.partitionBy("tree")
    # One row per file, and one more per tree that starts within a file.
    files = placed.groupBy("tree", "file").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    files = files.select("tree", "file", (F.sum("n").over(tree.orderBy("file")) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("size"))
    return join_small(placed, files, ["tree", "file"]).withColumn("position", F.col("at") + F.col("shift")).drop("file", "at", "shift")


class Parent:
    """The digest of a run of nodes, and the state of its hash before each of them."""

    def __init__(self, children: list[str]):
        state, self.children, self.states = hashlib.sha256(), children, []
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, place: int, digest: str) -> str:
        """The digest with another child at ``place``, from the state kept there and the siblings to its right."""
        state = self.states[place].copy()
        state.update((digest + "".join(self.children[place + 1:])).encode())
        return state.hexdigest()


def section_levels(digests: Sequence[str], size: int, height: int) -> list[list[Parent]]:
    """The parents of one section of a tree with ``size`` nodes, lowest level first."""
    levels, nodes = [], list(digests)
    while size > 1 and len(levels) < height:
        levels.append([Parent(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes, size = [parent.digest for parent in levels[-1]], -(-size // FANOUT)
    return levels


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes themselves and then the tops of their sections, up to one node per tree."""
    span = FANOUT ** height

    def top(section: pd.DataFrame) -> pd.DataFrame:
        section = section.sort_values("position")
        first = section.iloc[0]
        levels = section_levels(section["digest"], first["size"], height)
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // span],
                             "size": [-(-first["size"] // span)],
                             "digest": [levels[-1][0].digest if levels else first["digest"]]})

    floors = [nodes.select("tree", "position", "size", "digest")]
    while True:
        section = F.floor(F.col("position") / span).alias("section")
        floors.append(stored(floors[-1].groupBy("tree", section).applyInPandas(top, NODE), "tops"))
        if not floors[-1].where("size > 1").head(1):
            return floors


def path_within(levels: list[list[Parent]], place: int) -> list[dict[str, str]]:
    """The siblings to the left and to the right of a node, level by level."""
    path = []
    for parents in levels:
        children, at = parents[place // FANOUT].children, place % FANOUT
        path.append({"left": "".join(children[:at]), "right": "".join(children[at + 1:])})
        place //= FANOUT
    return path


def beneath(nodes: DataFrame, above: DataFrame, height: int, work, schema: str) -> DataFrame:
    """Apply ``work(nodes, levels, path)`` to each section, with the path from its top to the root.

    ``above`` has ``tree``, ``position`` (of the section) and ``path``.
    """

    def section(own: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("position")
        return work(own, section_levels(own["digest"], own["size"].iloc[0], height), list(top["path"].iloc[0]))

    lower = nodes.groupBy("tree", F.floor(F.col("position") / FANOUT ** height).alias("section"))
    return lower.cogroup(above.groupBy("tree", F.col("position").alias("section"))).applyInPandas(section, schema)


def extend_paths(floors: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """``tree``, ``position`` and ``path`` to the root for every node of the lowest of ``floors``."""

    def extend(nodes: pd.DataFrame, levels: list[list[Parent]], path: list) -> pd.DataFrame:
        return pd.DataFrame({"tree": nodes["tree"], "position": nodes["position"],
                             "path": [path_within(levels, i) + path for i in range(len(nodes))]})

    for nodes in reversed(floors):
        above = stored(beneath(nodes, above, height, extend, f"tree string, position long, path {PATH}"), "paths")
    return above


def fold_rows(nodes: pd.DataFrame, levels: list[list[Parent]], path: list) -> pd.DataFrame:
    """``proof_sha256`` and ``folded_root`` of each row of a section, from its ``changed`` digest."""
    higher = []  # the states before the section's place in each level above it
    for step in path:
        state = hashlib.sha256(step["left"].encode())
        higher.append((state, step["right"].encode()))
    upper = "".join(step["left"] + step["right"] for step in path)
    proofs, roots = [], []
    for place, digest in enumerate(nodes["changed"]):
        siblings = "".join(step["left"] + step["right"] for step in path_within(levels, place))
        proofs.append(hashlib.sha256((siblings + upper).encode()).hexdigest())
        for parents in levels:
            digest = parents[place // FANOUT].fold(place % FANOUT, digest)
            place //= FANOUT
        for before, right in higher:
            state = before.copy()
            state.update(digest.encode() + right)
            digest = state.hexdigest()
        roots.append(digest)
    return nodes[["tree", "key", "digest"]].assign(proof_sha256=proofs, folded_root=roots)


def check_rows(rows: DataFrame, height: int = LEVELS) -> DataFrame:
    """Build the tree of ``rows`` and fold a digest of each row back to the root.

    ``rows`` has a ``group``, a ``key`` that orders it there (nulls first, equal
    keys by digest), the row's ``digest``, and a ``changed`` digest to be checked
    in its place.  Each group is a tree; the tops of all groups, the null group
    first and then in byte order, form the last one.  Returns per row ``key``,
    ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings on the way
    up) and ``folded_root``.  An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = stored(number_nodes(rows.select(tree.alias("tree"), "key", "digest", "changed"), ["key", "digest"]), "leaves")
    # Pandas would turn whole numbers beside nulls into floating ones.
    leaves = leaves.withColumn("key", F.col("key").cast("string"))
    floors = climb(leaves, height)
    tops = floors[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    tops = stored(number_nodes(tops, ["group"]), "trees")
    last = climb(tops, height)

    start = last[-1].select("tree", "position", F.array().cast(PATH).alias("path"))
    paths = extend_paths(last[:-1], start, height)
    groups = tops.join(paths, ["tree", "position"]).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "path")
    above = extend_paths(floors[1:-1], groups, height)
    folded = beneath(leaves, above, height, fold_rows, "tree string, key string, digest string, proof_sha256 string, folded_root string")
    subroots = tops.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"))
    root = last[-1].select(F.col("digest").alias("root"))  # one row
    return join_small(folded, subroots, ["tree"]).crossJoin(F.broadcast(root)).select(
        F.col("key").cast("long"), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root")
