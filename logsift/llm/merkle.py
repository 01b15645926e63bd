"""A Merkle manifest of a dataset: digests that prove each document's content and place.

Each group (a source, say) has a tree over its documents in order of their ids, in which every
run of ``ARITY`` neighbours becomes their digest; the groups' roots form one more such tree.

Trees are built in blocks: aligned subtrees of ``ARITY ** HEIGHT`` leaves, each the work of one
task, whose roots are the leaves of the next blocks.  So no task holds a whole group, and a
job runs per ``HEIGHT`` levels.  A block keeps its nodes in van Emde Boas order: a subtree is
stored as its upper half followed by the subtrees below it, each laid out the same way.  A path
from a leaf then touches few stretches of memory whatever their size, and places
follow from arithmetic alone, for writing nodes as for reading siblings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.session import materialize

ARITY, HEIGHT = 3, 6
#: Leaves of a block, and bytes of a digest written in hex.
BLOCK, DIGEST = ARITY**HEIGHT, 64
#: The tree over the groups' roots has no group of its own.
TOP = "top"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's columns in hex: ``-`` for a null, else the byte count, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def _nodes(height: int) -> int:
    return (ARITY ** (height + 1) - 1) // (ARITY - 1)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` below the root of a subtree of ``height``."""
    place = np.zeros_like(index)
    while height:
        upper = (height - 1) // 2  # the halves have upper + 1 and height - upper levels of nodes
        if depth <= upper:
            height = upper
            continue
        depth, height = depth - upper - 1, height - upper - 1
        which = index // ARITY**depth
        place += _nodes(upper) + which * _nodes(height)
        index = index - which * ARITY**depth
    return place


class Subtree:
    """The nodes over some leaves that follow each other, of which the last run may be shorter."""

    def __init__(self, height: int, leaves: int, nodes: np.ndarray | None = None):
        self.height = height
        self.nodes = np.zeros(_nodes(height), f"S{DIGEST}") if nodes is None else nodes
        #: Nodes there are at each depth, the root's being 0.
        self.widths = [-(-leaves // ARITY ** (height - depth)) for depth in range(height + 1)]

    @staticmethod
    def height_of(leaves: int) -> int:
        """Levels above so many leaves until one node remains."""
        height = 0
        while ARITY**height < leaves:
            height += 1
        return height

    @classmethod
    def build(cls, height: int, leaves: list[bytes]) -> Subtree:
        tree, level = cls(height, len(leaves)), leaves
        for depth in range(height, -1, -1):
            if depth < height:
                level = [sha256(b"".join(level[i : i + ARITY])).hexdigest().encode() for i in range(0, len(level), ARITY)]
            tree.nodes[address(height, depth, np.arange(len(level)))] = level
        return tree

    def siblings(self) -> list[list[tuple[int, bytes]]]:
        """For each leaf, from the lowest level up: its place in its run and the others of the run."""
        leaves = np.arange(self.widths[-1])
        paths = [[] for _ in leaves]
        for depth in range(self.height, 0, -1):
            width = self.widths[depth]
            level = self.nodes[address(self.height, depth, np.arange(width))].tolist()
            own = leaves // ARITY ** (self.height - depth)
            for path, at in zip(paths, own.tolist()):
                start, turn = at - at % ARITY, at % ARITY
                path.append((turn, b"".join(level[start:at] + level[at + 1 : start + ARITY])))
        return paths


def fold(digest: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that a digest leads to with the siblings on its path."""
    for turn, others in path:
        cut = turn * DIGEST
        digest = sha256(others[:cut] + digest + others[cut:]).hexdigest().encode()
    return digest


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position``, the place of a row in its ``tree`` in the given order, and ``leaves``, the tree's size.

    Rows are sorted by ranges, so that a tree of any size is spread over all tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    row = F.monotonically_increasing_id()
    numbered = materialize(rows.sparkSession, ranged.select("*", row.alias("_row"), F.shiftrightunsigned(row, 33).alias("_part")))
    parts = numbered.groupBy(F.col("tree").alias("_tree"), F.col("_part").alias("_of")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")
    )
    before = F.expr("coalesce(sum(_rows) over (partition by _tree order by _of rows between unbounded preceding and 1 preceding), 0)")
    starts = parts.select("_tree", "_of", "_first", before.alias("_start"), F.expr("sum(_rows) over (partition by _tree) as leaves"))
    joined = numbered.join(starts, (F.col("tree") == F.col("_tree")) & (F.col("_part") == F.col("_of")))
    return joined.select(*rows.columns, (F.col("_start") + F.col("_row") - F.col("_first")).alias("position"), "leaves")


BLOCKS = "tree string, block long, blocks long, height int, root string, nodes binary, ids array<long>, claims binary"


def _build(rows: pa.Table) -> pa.Table:
    """One block from its leaves (tree, position, leaves, digest, id, claim)."""
    rows = rows.sort_by("position")
    total, first = rows["leaves"][0].as_py(), rows["position"][0].as_py()
    height = HEIGHT if total > BLOCK else Subtree.height_of(total)
    tree = Subtree.build(height, [digest.encode() for digest in rows["digest"].to_pylist()])
    return pa.table(
        {
            "tree": rows["tree"][:1],
            "block": pa.array([first // BLOCK], pa.int64()),
            "blocks": pa.array([-(-total // BLOCK)], pa.int64()),
            "height": pa.array([height], pa.int32()),
            "root": [tree.nodes[0].decode()],
            "nodes": [tree.nodes.tobytes()],
            "ids": pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())),
            "claims": ["".join(rows["claim"].to_pylist()).encode()],
        }
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Blocks over the leaves, then over these blocks' roots, until each tree has one root."""
    spark, levels = leaves.sparkSession, []
    while True:
        rows = leaves.withColumn("block", F.expr(f"position div {BLOCK}"))
        levels.append(materialize(spark, rows.groupBy("tree", "block").applyInArrow(_build, BLOCKS)))
        open_trees = levels[-1].where("blocks > 1")
        if open_trees.isEmpty():
            return levels
        none = F.lit(None).cast("long")
        leaves = open_trees.select(
            "tree", F.col("block").alias("position"), F.col("blocks").alias("leaves"), F.col("root").alias("digest"),
            none.alias("id"), F.lit("").alias("claim"),
        )


PATH = "array<struct<turn: int, others: binary>>"


STEPS = pa.list_(pa.struct([("turn", pa.int32()), ("others", pa.binary())]))


def _leaf_paths(row: dict) -> tuple[Subtree, list[list[tuple[int, bytes]]]]:
    """A stored block's subtree, and the path of each of its leaves to the top."""
    tree = Subtree(row["height"], len(row["ids"]), np.frombuffer(row["nodes"], f"S{DIGEST}"))
    above = [(step["turn"], step["others"]) for step in row["above"]]
    return tree, [path + above for path in tree.siblings()]


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks with the path above them to each of their leaves' whole paths."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            paths = _leaf_paths(row)[1]
            steps = [[{"turn": turn, "others": others} for turn, others in path] for path in paths]
            position = row["block"] * BLOCK + np.arange(len(paths))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * len(paths)), pa.array(position, pa.int64()), pa.array(steps, STEPS)],
                names=["tree", "position", "path"],
            )


def _paths_below(levels: list[DataFrame], roots: DataFrame | None = None) -> DataFrame:
    """The lowest blocks with ``above``, the path from each block's root upwards.

    ``roots`` (of, start) holds the path above each tree's root; without it there is none.
    """
    paths = None
    for level in reversed(levels):
        whole = level.where("blocks = 1")
        if roots is None:
            whole = whole.withColumn("above", F.array().cast(PATH))
        else:
            whole = whole.join(roots, F.col("tree") == F.col("of")).select(*level.columns, F.col("start").alias("above"))
        if paths is not None:
            lower = paths.select(F.col("tree").alias("of"), "position", F.col("path").alias("above"))
            inner = level.where("blocks > 1").join(lower, (F.col("tree") == F.col("of")) & (F.col("block") == F.col("position")))
            whole = whole.unionByName(inner.select(*level.columns, "above"))
        if level is levels[0]:
            return whole
        paths = whole.mapInArrow(_descend, f"tree string, position long, path {PATH}")


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of each block: its proof and the root that its claimed digest leads to."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            tree, paths = _leaf_paths(row)
            own = tree.nodes[address(tree.height, tree.height, np.arange(len(paths)))].tolist()
            claims = [row["claims"][i : i + DIGEST] for i in range(0, len(row["claims"]), DIGEST)]
            columns = {
                "id": pa.array(row["ids"], pa.int64()),
                "leaf": pa.array([digest.decode() for digest in own]),
                "subroot": pa.array([row["subroot"]] * len(paths)),
                "proof": pa.array([b"".join(others for _, others in path).decode() for path in paths]),
                "folded_root": pa.array([fold(claim, path).decode() for claim, path in zip(claims, paths)]),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def verify_documents(docs: DataFrame, doc_id: str, group: str, digest: Column, claimed: Column) -> DataFrame:
    """Proves every document's digest and checks the claimed one against the dataset's root.

    ``digest`` is the leaf on record and ``claimed`` that of the copy to check (see
    ``leaf_digest``); neither may be null.  Returns id, leaf, subroot (its group's root), root, proof
    (the siblings' digests from the leaf to the root, joined), folded_root (where the
    claimed digest leads) and verified (whether that is the root).

    Leaves ascend by ``doc_id``, nulls first, and rows that repeat an id by digest; equal rows
    each have a leaf.  Groups ascend bytewise, null first, as a group like any other.  Other
    columns are ignored.  No rows give no rows.
    """
    spark = docs.sparkSession
    # Null comes before every other group, also before the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col(doc_id).cast("long").alias("id"), digest.alias("digest"), claimed.alias("claim")
    )
    levels = _levels(_placed(materialize(spark, leaves), ["id", "digest", "claim"]))

    roots = levels[0].where("blocks = 1").select("tree", "root")
    for level in levels[1:]:
        roots = roots.unionByName(level.where("blocks = 1").select("tree", "root"))
    groups = roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    groups = materialize(spark, _placed(groups, ["group"]))
    top = _levels(groups.select("tree", "position", "leaves", "digest", F.lit(None).cast("long").alias("id"), F.lit("").alias("claim")))
    over = _paths_below(top).mapInArrow(_descend, f"tree string, position long, path {PATH}").drop("tree")
    starts = groups.join(over, "position").select(F.col("group").alias("of"), F.col("path").alias("start"), F.col("digest").alias("subroot"))

    blocks = _paths_below(levels, starts.select("of", "start"))
    blocks = blocks.join(starts.select("of", "subroot"), F.col("tree") == F.col("of"))
    proofs = blocks.select("height", "nodes", "ids", "claims", "above", "subroot").mapInArrow(
        _prove, "id long, leaf string, subroot string, proof string, folded_root string"
    )
    root = top[-1].select("root").first()
    return proofs.select(
        "id", "leaf", "subroot", F.lit(root and root["root"]).cast("string").alias("root"), "proof", "folded_root"
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
