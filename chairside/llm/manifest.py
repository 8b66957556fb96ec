"""A hash tree over a dataset: one digest for all rows, and proof of what any row does to it.

Rows are leaves, in order within their group; up to eight neighbours make a
node, up to the group's root, and the groups' roots make the dataset's root in
the same way. While a node's digest is computed, the hash state before each
child is copied. To see what a changed child does to the node, the copy for its
place takes in the new digest and those to its right; those to its left are
never read again.

Tasks build and refold subtrees of ``8 ** LEVELS`` nodes. What lies above a
subtree reaches its task as one short list of nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.numbering import numbered
from chairside.llm.storage import materialised

FANOUT = 8
LEVELS = 3
SUBTREE = FANOUT**LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: for each value its number of bytes, a colon and the value as text, or ``-`` if null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def height(n: int) -> int:
    """How many times ``n`` nodes are joined until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


class Node:
    """Up to eight digests, with the hash state before each."""

    def __init__(self, children: list[bytes]):
        self.children = children
        self.before = []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def folded(self, place: int, child: bytes) -> bytes:
        """The node's digest if ``child`` stood at ``place``."""
        state = self.before[place].copy()
        state.update(child)
        for right in self.children[place + 1 :]:
            state.update(right)
        return state.hexdigest().encode()

    def siblings(self, place: int) -> bytes:
        return b"".join(self.children[:place] + self.children[place + 1 :])


def build(digests: list[bytes], levels: int) -> list[list[Node]]:
    """The nodes above these digests, level by level."""
    out = []
    for _ in range(levels):
        out.append([Node(digests[k : k + FANOUT]) for k in range(0, len(digests), FANOUT)])
        digests = [node.digest for node in out[-1]]
    return out


def _levels(n_rows: int) -> int:
    return min(LEVELS, height(n_rows))


def _subtree_roots(nodes: DataFrame) -> DataFrame:
    """One row per subtree of ``nodes`` (tree, index, n_rows, digest): the same columns, one storey up."""

    def join(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        n = table["n_rows"][0].as_py()
        digests = [d.encode() for d in table["digest"].to_pylist()]
        root = build(digests, _levels(n))[-1][0].digest.decode() if n > 1 else digests[0].decode()
        return pa.table({"tree": table["tree"][:1], "index": pa.array([key[1].as_py()]), "n_rows": pa.array([-(-n // SUBTREE)]), "digest": [root]})

    subtree = F.floor(F.col("index") / SUBTREE).cast("long").alias("subtree")
    return nodes.select("tree", "index", "n_rows", "digest").groupBy("tree", subtree).applyInArrow(join, "tree string, index long, n_rows long, digest string")


#: Nodes above a subtree, from the lowest up: all children of each, and the place of the one below.
STEPS = pa.list_(pa.struct([("place", pa.int32()), ("children", pa.list_(pa.string()))]))
ABOVE = pa.struct([("root", pa.string()), ("subroot", pa.string()), ("steps", STEPS)])
ABOVE_TYPE = "struct<root: string, subroot: string, steps: array<struct<place: int, children: array<string>>>>"


def _descend(nodes: DataFrame, above: DataFrame, per_subtree: Callable[[pa.Table, list[list[Node]], dict[str, Any]], pa.Table], schema: str) -> DataFrame:
    """``per_subtree(rows by index, nodes over them level by level, what is above)`` for each subtree of ``nodes``.

    ``above`` has a row (tree, index, above) for each subtree.
    """

    def one(key: tuple, table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        levels = build([d.encode() for d in table["digest"].to_pylist()], _levels(table["n_rows"][0].as_py()))
        return per_subtree(table, levels, above["above"][0].as_py())

    subtree = F.floor(F.col("index") / SUBTREE).cast("long").alias("subtree")
    return nodes.groupBy("tree", subtree).cogroup(above.groupBy("tree", F.col("index").alias("subtree"))).applyInArrow(one, schema)


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """What is above each of ``nodes``, from what is above their subtrees."""

    def extend(table: pa.Table, levels: list[list[Node]], above: dict[str, Any]) -> pa.Table:
        out = []
        for at in range(len(table)):
            steps = []
            for level in levels:
                at, place = divmod(at, FANOUT)
                steps.append({"place": place, "children": [c.decode() for c in level[at].children]})
            out.append(above | {"steps": steps + above["steps"]})
        return pa.table({"tree": table["tree"], "index": table["index"], "above": pa.array(out, ABOVE)})

    return materialised(_descend(nodes, above, extend, f"tree string, index long, above {ABOVE_TYPE}"))


def _storeys(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their subtrees, the roots of those roots' subtrees and so on, up to one root per tree."""
    out = [nodes]
    most = nodes.agg(F.max("n_rows")).first()[0] or 0
    while most > 1:
        out.append(materialised(_subtree_roots(out[-1])))
        most = -(-most // SUBTREE)
    return out


def prove_rows(rows: DataFrame) -> DataFrame:
    """What each row of a dataset adds to its hash tree, and the tree's root if the row were another one.

    ``rows`` has id (its order within the group), group (a string), digest and claimed: the digest of the row as someone
    else has it, or as it is to become. The result has id, digest, subroot (the group's), root (the dataset's),
    proof_sha256 (of all siblings on the way to the root), folded_root (with ``claimed`` in the row's place) and
    verified, true if that is the root.

    Null groups come first and are a group of their own, as null ids come first within a group. Rows with equal ids
    stand in the order of their digests. An empty dataset has no rows. Other columns are ignored.
    """
    # a null group sorts before the empty one
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree")
    leaves = materialised(rows.select("id", tree, "digest", "claimed"))
    groups = _storeys(numbered(leaves, "tree", ["id", "digest", "claimed"]))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    dataset = _storeys(numbered(subroots, "tree", ["group"]))

    above = F.struct(F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"), F.expr("from_json('[]', 'array<struct<place: int, children: array<string>>>')").alias("steps"))
    paths = dataset[-1].select("tree", "index", above.alias("above"))
    for storey in reversed(dataset[:-1]):
        paths = _extended(storey, paths)
    paths = dataset[0].select("index", "group", "digest").join(paths.select("index", "above"), "index")
    paths = paths.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("index"), F.col("above").withField("subroot", F.col("digest")).alias("above"))
    for storey in reversed(groups[1:-1]):
        paths = _extended(storey, paths)

    def prove(table: pa.Table, levels: list[list[Node]], above: dict[str, Any]) -> pa.Table:
        upper = [(Node([c.encode() for c in step["children"]]), step["place"]) for step in above["steps"]]
        upper_siblings = b"".join(node.siblings(place) for node, place in upper)
        proofs, folded = [], []
        for at, claimed in enumerate(table["claimed"].to_pylist()):
            digest, siblings = claimed.encode(), sha256()
            for level in levels:
                at, place = divmod(at, FANOUT)
                siblings.update(level[at].siblings(place))
                digest = level[at].folded(place, digest)
            for node, place in upper:
                digest = node.folded(place, digest)
            siblings.update(upper_siblings)
            proofs.append(siblings.hexdigest())
            folded.append(digest.decode())
        same = {c: pa.array([above[c]] * len(table), pa.string()) for c in ("subroot", "root")}
        verified = pa.array([root == above["root"] for root in folded])
        return pa.table({"id": table["id"], "digest": table["digest"]} | same | {"proof_sha256": proofs, "folded_root": folded, "verified": verified})

    kind = rows.schema["id"].dataType.simpleString()
    return _descend(groups[0], paths, prove, f"id {kind}, digest string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
