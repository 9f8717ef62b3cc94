"""The tracks that suit each listener best, by the inner product of their factors.

No inner product exceeds the product of the two lengths. So tracks are put into
blocks by falling length. The first block gives each listener a score to beat, and
only those other blocks are searched that hold a track long enough to beat it. The
result is the same as that of scoring all tracks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.numbering import numbered, settled

#: Neighbouring tracks of which only the best counts for a first estimate.
_STRETCH = 64


def _length():
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def best_in_blocks(asked: DataFrame, tracks: DataFrame, n: int, groups: int) -> DataFrame:
    """``u, i, score``: the best ``n`` tracks of ``block`` for each row of ``asked``, if above its ``floor``.

    ``seen`` holds the places in the block of tracks to leave out.
    """

    def best(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"u": [], "i": [], "score": []})]
        if len(asked) and len(stored):
            stored = stored.sort_values("place")
            ids, x = stored["i"].to_numpy(), np.stack(stored["features"].to_numpy()).T
            stretches = len(ids) // _STRETCH
            for start in range(0, len(asked), 256):
                part = asked.iloc[start : start + 256]
                scores = np.stack(part["features"].to_numpy()) @ x
                seen = part["seen"].to_list()
                scores[np.repeat(np.arange(len(part)), [len(s) for s in seen]), np.concatenate(seen).astype(int)] = -np.inf
                least = np.nextafter(part["floor"].to_numpy(np.float32), np.float32(np.inf))
                if stretches >= n:
                    # The best of n stretches are n tracks, so the n best score no less than these.
                    tops = scores[:, : stretches * _STRETCH].reshape(len(part), stretches, _STRETCH).max(axis=2)
                    least = np.maximum(least, np.partition(tops, stretches - n, axis=1)[:, stretches - n])
                row, column = np.nonzero(scores >= least[:, None])
                score = scores[row, column]
                order = np.lexsort((column, -score, row))
                row, column, score = row[order], column[order], score[order]
                kept = np.arange(len(row)) - np.searchsorted(row, row) < n
                row, column, score = row[kept], column[kept], score[kept]
                found.append(pd.DataFrame({"u": part["u"].to_numpy()[row], "i": ids[column], "score": score}))
        return pd.concat(found[1:] or found)

    # A fixed number of partitions: the rows are small for the work they make, so adaptive execution would merge them.
    asked, tracks = (side.repartition(groups, "block", "part").groupBy("block", "part") for side in (asked, tracks))
    return asked.cogroup(tracks).applyInPandas(best, "u int, i int, score double")


def best_unplayed(
    listeners: DataFrame, tracks: DataFrame, played: DataFrame, n: int, tracks_per_block: int = 32_768, listeners_per_part: int = 20_000
) -> DataFrame:
    """``u, i, score``: the best ``n`` tracks (``i, features``) that each listener (``u, features``) has not played, and some more.

    ``played`` has ``u, i``. A task scores one part of the listeners against one block of tracks.
    """
    tracks = numbered(tracks.select("i", "features", _length().alias("length")), "_nth", F.desc("length"), "i")
    block, place = F.floor(F.col("_nth") / tracks_per_block).cast("int"), (F.col("_nth") % tracks_per_block).cast("int")
    tracks = tracks.select("i", "features", "length", block.alias("block"), place.alias("place"))
    seen = played.join(tracks.select("i", "block", "place"), "i").groupBy("u", "block").agg(F.collect_list("place").alias("seen"))
    seen = settled(seen)
    listeners = settled(listeners.select("u", "features", _length().alias("size")))
    parts = max(1, -(-listeners.count() // listeners_per_part))
    listeners = listeners.withColumn("part", F.pmod(F.xxhash64("u"), F.lit(parts)))
    blocks = settled(tracks.groupBy("block").agg(F.max("length").alias("longest")))
    tracks = tracks.select("i", "features", "block", "place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

    def search(asked: DataFrame, blocks: int) -> DataFrame:
        asked = asked.join(seen, ["u", "block"], "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<int>")))
        return best_in_blocks(asked.select("u", "features", "floor", "seen", "block", "part"), tracks, n, max(1, blocks * parts))

    nothing = F.lit(float("-inf"))
    first = settled(search(listeners.withColumn("block", F.lit(0)).withColumn("floor", nothing), 1))
    floors = first.groupBy("u").agg(F.count(F.lit(1)).alias("_n"), F.min("score").alias("floor")).where(F.col("_n") == n)
    asked = listeners.join(floors.select("u", "floor"), "u", "left").fillna(float("-inf"), ["floor"])
    # Scores are single precision, so lengths get a little room.
    reaches = F.col("size") * F.col("longest") * 1.0001 > F.col("floor")
    others = blocks.where("block > 0")
    return first.unionByName(search(asked.join(F.broadcast(others), reaches), others.count()))
