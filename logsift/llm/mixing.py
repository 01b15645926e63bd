"""Interleaves sources so that every stretch of the stream holds their target shares.

Each source is cut into blocks of equal volume.  Block ``i`` of a source with
weight ``w`` is released at slot ``floor(i / w)`` and due by slot
``ceil((i + 1) / w)``; giving each slot to the released block with the earliest
deadline meets every deadline (proportionate-fair scheduling), so at any point of
the stream a source is less than one block away from its exact share.

Releases and deadlines follow the exact weights from the start of a stretch, over which
the same sources have blocks left, to its end, so nothing adds up however long it is.
The schedule is worked out once, with four bytes a block, and each document finds its
slot from its block number.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.prefix_sums import total_before
from logsift.session import materialize


#: Weights are whole parts of this sum: far finer than a block in any stream.
PARTS = 1 << 31
#: Slots whose blocks are released together into the queue's input.
AHEAD = 1 << 20


def released(parts: np.ndarray, slot: int) -> np.ndarray:
    """Blocks of each lane that are released before ``slot``."""
    return -(-slot * parts // parts.sum())


def fair_order(parts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The lane of each slot until the first lane has no blocks left.

    ``parts`` are whole-numbered weights; every lane has at least one block.
    """
    total, lanes = int(parts.sum()), len(parts)
    length = int((-(-blocks * total // parts)).min())
    order = np.empty(length, np.int32)
    ready: list[int] = []
    for begin in range(0, length, AHEAD):
        end = min(begin + AHEAD, length)
        low, high = (np.minimum(released(parts, slot), blocks) for slot in (begin, end))
        count = high - low
        lane = np.repeat(np.arange(lanes), count)
        block = np.arange(len(lane)) - np.repeat(np.cumsum(count) - count - low, count)
        release, due = block * total // parts[lane], -(-(block + 1) * total // parts[lane])
        by_release = np.argsort(release, kind="stable")
        # The deadline and the lane in one number: a lane's own blocks come in their order.
        keys = (due * lanes + lane)[by_release].tolist()
        stops = np.searchsorted(release[by_release], np.arange(begin, end), side="right").tolist()
        at = 0
        for slot, stop in enumerate(stops, begin):
            while at < stop:
                heapq.heappush(ready, keys[at])
                at += 1
            if not ready:  # only in the last slot, if several lanes run out together
                return order[:slot]
            order[slot] = heapq.heappop(ready) % lanes
    return order


class Timetable:
    """Slots for all blocks of all lanes, as stretches in which the same lanes have blocks left."""

    def __init__(self, blocks: np.ndarray, weights: np.ndarray):
        left, done = blocks.astype(np.int64), np.zeros(len(blocks), np.int64)
        parts = np.maximum(1, np.rint(weights / weights.sum() * PARTS)).astype(np.int64)
        self.stretches: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]] = []
        start = 0
        while left.any():
            there = np.flatnonzero(left)
            order = there[fair_order(parts[there], left[there])]
            now = np.bincount(order, minlength=len(left))
            slots = np.argsort(order, kind="stable").astype(np.int32)
            share = np.where(left > 0, parts, 0)
            self.stretches.append((done.copy(), now, np.cumsum(now) - now, slots, share, start))
            done, left = done + now, left - now
            start += len(order)
        self.on_target = len(self.stretches[0][3]) if self.stretches else 0

    def look_up(self, lane: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Columns release, deadline, slot of each (lane, block)."""
        out = np.zeros((len(lane), 3), np.int64)
        for done, now, first_row, slots, share, start in self.stretches:
            i = block - done[lane]
            here = np.flatnonzero((i >= 0) & (i < now[lane]))
            at, i, total = lane[here], i[here], share.sum()
            found = (i * total // share[at], -(-(i + 1) * total // share[at]), slots[first_row[at] + i])
            out[here] = np.stack(found, axis=1) + start
        return out


def group_turns(sources: pd.DataFrame) -> pd.DataFrame:
    """For each block of a group's sources, which of the group's blocks it is."""
    sources = sources.sort_values("_queue")
    blocks = sources["blocks"].to_numpy(np.int64)
    source = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    turn = Timetable(blocks, sources["weight"].to_numpy(float)).look_up(source, number)[:, 2]
    return pd.DataFrame({"_of": sources["_queue"].to_numpy()[source], "_number": number, "_turn": turn})


def mix_sources(
    rows: DataFrame,
    source: str,
    volume: Column,
    spread: Column,
    weights: Mapping[str | None, float] | None = None,
    evenness: float = 0.5,
    block: int = 8192,
    lanes: int = 200,
) -> DataFrame:
    """Adds lane, block, release, deadline, slot and on_target to every row.

    Reading rows by ``slot`` gives the mix.  ``weights`` are the target shares by
    volume; without them a source's share follows its volume to the power
    ``evenness``, which lifts small sources.  Sources that ``weights`` leaves out have
    the share of their volume.  A null source is a source like any other.

    The ``lanes`` largest sources have a lane each.  The others are dealt to at most as
    many groups with a lane each, and the same schedule gives a group's blocks to its
    sources, which so stay less than two blocks away from their own shares.

    No row is dropped or repeated: when a source runs out, the others go on in
    proportion, and ``on_target`` is false from there.  Within a source rows
    follow ``spread``, a hash of their key; rows of no volume count as one unit.
    Existing columns of the result's names are replaced.

    The schedule takes four bytes a ``block`` and is sent to every task, so ``block`` should
    grow with the corpus: 64 MB for 100 TB makes 1.6 million blocks.
    """
    added = ("lane", "block", "release", "deadline", "slot", "on_target")
    kept = [c for c in rows.columns if c not in added]
    size = F.greatest(F.coalesce(volume.cast("long"), F.lit(1)), F.lit(1))
    # The source as a text that is never null.
    queue = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    own = (F.col(source).alias("_source"), queue.alias("_queue"), size.alias("_size"), spread.alias("_key"))
    sized = materialize(rows.sparkSession, rows.select(F.struct(*kept).alias("_row"), *own))
    volumes = sized.groupBy("_source", "_queue").agg(F.sum("_size").alias("volume"))
    if weights is None:
        weight = F.pow("volume", F.lit(evenness))
    else:
        total = max(1, volumes.agg(F.sum("volume")).first()[0] or 0)
        given = F.udf(lambda name: None if name not in weights else float(weights[name]), "double")
        weight = F.coalesce(given("_source"), F.col("volume") * (sum(weights.values()) / total))
    volumes = materialize(
        rows.sparkSession,
        volumes.select(
            "_queue", "volume", F.ceil(F.col("volume") / block).alias("blocks"), F.greatest(weight, F.lit(1e-9)).alias("weight")
        ),
    )
    largest = volumes.orderBy(F.desc("volume"), "_queue").limit(lanes).collect()
    numbers = {r["_queue"]: i for i, r in enumerate(largest)}
    groups = min(lanes, -(-(volumes.count() - len(largest)) // lanes))

    @F.pandas_udf("int")
    def lane_of(name: pd.Series, code: pd.Series) -> pd.Series:
        return pd.Series([numbers.get(s, len(numbers) + c % max(1, groups)) for s, c in zip(name, code)], dtype="int32")

    lane = lane_of("_queue", F.xxhash64("_queue"))
    small = volumes.select("*", lane.alias("lane")).where(F.col("lane") >= len(numbers))
    blocks = np.array([r["blocks"] for r in largest] + [0] * groups, np.int64)
    shares = np.array([r["weight"] for r in largest] + [1e-9] * groups, float)
    if groups:
        for r in small.groupBy("lane").agg(F.sum("blocks").alias("blocks"), F.sum("weight").alias("weight")).collect():
            blocks[r["lane"]], shares[r["lane"]] = r["blocks"], r["weight"]
    table = Timetable(blocks, shares)
    on_target = table.on_target

    @F.pandas_udf("release long, deadline long, slot long")
    def slot_of(lane: pd.Series, number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(table.look_up(lane.to_numpy(), number.to_numpy()), columns=["release", "deadline", "slot"])

    laned = materialize(rows.sparkSession, sized.select("*", lane.alias("lane")))
    placed = total_before(laned, "_queue", F.col("_key"), F.col("_size"), "_before").withColumn(
        "block", F.expr(f"_before div {block}")
    )
    if groups:
        turns = small.groupBy("lane").applyInPandas(group_turns, "_of string, _number long, _turn long")
        same = (F.col("_queue") == F.col("_of")) & (F.col("block") == F.col("_number"))
        placed = placed.join(turns, same, "left").withColumn("block", F.coalesce("_turn", "block"))
    return placed.withColumn("_at", slot_of("lane", "block")).select(
        "_row.*", "lane", "block", "_at.*", (F.col("_at.slot") < on_target).alias("on_target")
    )
