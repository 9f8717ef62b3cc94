"""A Merkle manifest: one root that vouches for every row, and a proof for each.

A leaf's place among the leaves of its group is the number of smaller ids there.
That number comes from bitmaps instead of a sort: each group keeps a bit per id,
in words of 64, with the number of ids before each word, so a place is one lookup
and a count of bits. Places then name the slots of the next level: sixteen
neighbours fill one array, whose hash is a node of that level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.common import numbered, read, settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Each part of a bitmap's directory has at most 2 ** PART_BITS smaller ones; PARTS levels span all 64-bit ids.
PART_BITS, PARTS = 16, 3
#: The word that null ids lie in: before all others.
NULL_WORD = -(1 << 57) - 1
#: Nodes that become one of the next level.
ARITY = 16
STEP = "struct<left: string, right: string>"


def record_hash(*values: Column) -> Column:
    """SHA-256 over ``values`` in a form that no other values share: ``-`` for null, else ``bytes:value``."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _directory(words: DataFrame) -> DataFrame:
    """For each word of a group's bitmap, the rows ``before`` it and in the whole group (``size``).

    Sums run within parts of bounded size, and the parts are summed in turn.
    """
    order = Window.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("rows").over(order.partitionBy("group", "part")), F.lit(0))
    level, levels = words.select("group", "word", "rows"), []
    for _ in range(PARTS):
        levels.append(level.withColumn("part", F.shiftright("word", PART_BITS)))
        level = levels[-1].groupBy("group", F.col("part").alias("word")).agg(F.sum("rows").alias("rows"))
    size = F.sum("rows").over(Window.partitionBy("group")).alias("size")
    above = level.withColumn("part", F.lit(0)).select("group", "word", inside.alias("before"), size)
    for level in reversed(levels):
        placed = level.withColumn("inside", inside).join(above.withColumnRenamed("word", "part"), ["group", "part"])
        above = placed.select("group", "word", (F.col("before") + F.col("inside")).alias("before"), "size")
    return above


def leaf_places(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` with their ``place`` by ``id`` in their ``group``, from 0, and its ``size``; and the largest size.

    A null id comes first. Rows that share an id follow each other by ``hash``.
    """
    rows = settled(leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(NULL_WORD))))
    bits = F.coalesce(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")), F.lit(0))
    words = settled(rows.groupBy("group", "word").agg(bits.alias("bits"), F.count(F.lit(1)).alias("rows")))
    found = rows.join(words.join(_directory(words), ["group", "word"]), ["group", "word"])
    smaller = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    columns = [*leaves.columns, "place", "size"]
    placed = found.where("rows = bit_count(bits)").withColumn("place", F.col("before") + smaller).select(columns)
    if not words.where("rows > bit_count(bits)").isEmpty():
        # A bit cannot tell rows of one id apart, so words with such ids are numbered row by row.
        several = numbered(found.where("rows > bit_count(bits)"), "nth", "group", "word", "id", "hash")
        firsts = several.groupBy("group", "word").agg(F.min("nth").alias("first"))
        several = several.join(firsts, ["group", "word"]).withColumn("place", F.expr("before + nth - first"))
        placed = placed.union(several.select(columns))
    largest = words.groupBy("group").agg(F.sum("rows").alias("size")).agg(F.max("size")).first()[0]
    return placed, largest or 0


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of each group's tree, from the leaves up, and each group's ``top``.

    ``nodes`` has ``group, place, size, hash, row``. A level lists runs of
    :data:`ARITY` neighbours as ``slots``, keyed by the place of the node that
    they become. A group down to one node keeps it.
    """
    levels, row_type = [], nodes.schema["row"].dataType
    while largest > 1:
        slot = F.struct((F.col("place") % ARITY).alias("slot"), "hash", "row")
        run = F.floor(F.col("place") / ARITY).alias("place")
        runs = nodes.groupBy("group", run).agg(F.sort_array(F.collect_list(slot)).alias("slots"), F.first("size").alias("size"))
        levels.append(settled(runs))
        joined = F.sha2(F.array_join("slots.hash", ""), 256)
        nodes = levels[-1].select(
            "group",
            "place",
            F.ceil(F.col("size") / ARITY).alias("size"),
            F.when(F.col("size") == 1, F.col("slots.hash")[0]).otherwise(joined).alias("hash"),
            F.lit(None).cast(row_type).alias("row"),
        )
        largest = -(-largest // ARITY)
    return levels, nodes.select("group", "place", "hash", "row")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``hash, row`` of every leaf with its ``path`` upwards, which goes on as that of its group in ``tops``.

    All other columns of ``tops`` are passed down.
    """
    down = [c for c in tops.columns if c not in ("group", "place", "hash", "row", "path")]
    nodes = tops
    for runs in reversed(levels):
        members = runs.join(nodes.drop("hash", "row"), ["group", "place"]).select("*", F.posexplode("slots").alias("at", "node"))
        left = F.array_join(F.slice("slots.hash", F.lit(1), F.col("at")), "")
        right = F.array_join(F.slice("slots.hash", F.col("at") + 2, F.lit(ARITY)), "")
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        nodes = members.select(
            "group",
            (F.col("place") * ARITY + F.col("at")).alias("place"),
            "node.hash",
            "node.row",
            F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(step, "path")).alias("path"),
            *down,
        )
    return nodes


def manifest(rows: DataFrame) -> DataFrame:
    """An inclusion proof for every row of ``rows``: ``row, hash, subroot, root, path``.

    ``rows`` has ``group`` (string), ``id`` (long), the leaf's ``hash`` and a
    struct ``row`` of whatever shall be kept. Leaves of a group ascend by id,
    and every :data:`ARITY` neighbours become the hash of their joined hashes
    until one is left, the group's ``subroot``. Subroots, ordered by group, lead
    to the ``root`` in the same way; null is a group of its own and the first.
    ``path`` lists the joined hashes ``left`` and ``right`` of the row's node,
    from its own level up to the root. An empty table has no rows and no root.
    """
    # A mark before each name keeps the null group apart, and first.
    rows = rows.withColumn("group", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")))
    placed, largest = leaf_places(rows)
    levels, subroots = _climb(placed.select("group", "place", "size", "hash", "row"), largest)
    subroots = settled(subroots.select("group", F.col("place").alias("first"), "hash", "row"))
    count = subroots.count()
    ranked = numbered(subroots.select("group", "hash"), "place", "group")
    crown = ranked.select(F.lit("").alias("group"), "place", F.lit(count).alias("size"), "hash", F.struct("group").alias("row"))
    upper, root = _climb(crown, count)
    above = _descend(upper, root.select("*", F.col("hash").alias("root"), F.array().cast(f"array<{STEP}>").alias("path")))
    above = above.select("row.group", "path", "root")
    tops = subroots.join(above, "group").select(
        "group", F.col("first").alias("place"), "hash", "row", F.col("hash").alias("subroot"), "root", "path"
    )
    return _descend(levels, tops).select("row", "hash", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives when hashed upwards with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the proof still holds for a copy.

    The copies of about a fifth of the documents have their letters A-Z lowered,
    so their proofs fail unless there are none.
    """
    docs = read(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0

    def leaf(text: Column) -> Column:
        return record_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    copy = F.when(altered, leaf(F.translate("text", UPPER, LOWER)))
    rows = docs.select(
        F.col("source").alias("group"),
        F.col("doc_id").cast("long").alias("id"),
        leaf(F.col("text")).alias("hash"),
        F.struct("doc_id", copy.alias("copy")).alias("row"),
    )
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    found = manifest(rows).withColumn("folded_root", folded(F.coalesce("row.copy", "hash"), F.col("path")))
    return found.select(
        "row.doc_id",
        F.col("hash").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
