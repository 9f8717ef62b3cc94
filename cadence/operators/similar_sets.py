"""The sets that share most of their members with a given one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.blocks import block_count, compare_blocks, packed
from cadence.operators.numbering import numbered, settled
from cadence.operators.ranking import top_k_per_group


def similar_sets(members: DataFrame, n: int, least: int, blocks: int | None = None) -> DataFrame:
    """``name, rank, other, common, similarity``: for each set, the ``n`` most similar ones.

    ``members`` has distinct rows ``name, member``. Similarity is the cosine,
    ``common / sqrt(size * other size)``; ties go to more common members, then to
    the smaller name. Only sets with ``least`` common members count.

    Sets are compared block by block, and each task passes on the best ``n`` of a
    set only. So a member of very many sets costs time, but its pairs of sets are
    never stored or sent.
    """
    large = members.groupBy("name").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least)
    # Names are numbered in their order, so that numbers decide ties as names do.
    # They are of the type that comparisons give back, so that the ranked sets need no further shuffle to get their names.
    names = settled(numbered(large.select("name"), "i", "name").select("name", F.col("i").cast("int")))
    people = numbered(members.select("member").distinct(), "m", "member")
    coded = members.join(names, "name").join(people, "member").select("i", F.col("m").cast("int"))
    coded = settled(coded)
    blocks = blocks or block_count(coded.count())
    sets = packed(coded.withColumn("block", F.pmod("i", F.lit(blocks))))

    def closest(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        return _closest(left, right, n, least)

    def best(found: pa.Table) -> pa.Table:
        return _best(found, n)

    found = compare_blocks(sets, sets, blocks, closest, "i int, j int, common long, similarity double", keep=best)
    ranked = top_k_per_group(found, ["i"], [F.desc("similarity"), F.desc("common"), F.col("j")], n)
    others = names.select(F.col("name").alias("other"), F.col("i").alias("j"))
    return ranked.join(names, "i").join(others, "j").select("name", "rank", "other", "common", "similarity")


def _best(found: pa.Table, n: int) -> pa.Table:
    """The first ``n`` rows of each set ``i`` in the order of the ranking."""
    found = found.sort_by([("i", "ascending"), ("similarity", "descending"), ("common", "descending"), ("j", "ascending")])
    sets = found["i"].to_numpy()
    return found.filter(pa.array(np.arange(len(sets)) - np.searchsorted(sets, sets) < n))


def _closest(left: pa.Table, right: pa.Table, n: int, least: int) -> Iterator[pa.RecordBatch]:
    """For each set ``i`` of ``left``, the ``n`` most similar sets ``j`` of ``right``; both have ``i, m``."""
    ours, members = (left[c].to_numpy() for c in ("i", "m"))
    order = np.argsort(ours, kind="stable")
    members = members[order]
    names, first, sizes = np.unique(ours[order], return_index=True, return_counts=True)
    # The sets of each member, one after the other.
    others, place, other_sizes = np.unique(right["i"].to_numpy(), return_inverse=True, return_counts=True)
    theirs = right["m"].to_numpy()
    order = np.argsort(theirs, kind="stable")
    place = place[order]
    edges = np.searchsorted(theirs[order], np.arange(max(members.max(), theirs.max()) + 2))
    held = []
    for name, start, size in zip(names.tolist(), first.tolist(), sizes.tolist()):
        own = members[start : start + size]
        met = np.concatenate([place[a:b] for a, b in zip(edges[own].tolist(), edges[own + 1].tolist())])
        if len(met) * 16 < len(others):
            found, common = np.unique(met, return_counts=True)
            enough = common >= least
            found, common = found[enough], common[enough]
        else:
            common = np.bincount(met, minlength=len(others))
            found = np.flatnonzero(common >= least)
            common = common[found]
        similarity = common / np.sqrt(size * other_sizes[found])
        similarity[others[found] == name] = -1
        if len(found) > n:
            best = similarity >= np.partition(similarity, -n)[-n]
            found, common, similarity = found[best], common[best], similarity[best]
        order = np.lexsort((found, -common, -similarity))[:n]
        order = order[similarity[order] > 0]
        held.append((np.full(len(order), name), others[found[order]], common[order], similarity[order]))
    columns = [np.concatenate(c) for c in zip(*held)]
    types = (pa.int32(), pa.int32(), pa.int64(), pa.float64())
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["i", "j", "common", "similarity"])
