"""A Merkle manifest: one checksum for a dataset, and for each row a proof that it belongs to it.

Every source has a tree over its rows, and the sources' roots have one above them.
Rows are dealt in order into aligned blocks, and a task hashes the lower levels of
a whole block.  The levels above grow by a butterfly exchange: in each round, the
blocks of an aligned group send each other the roots that they have reached, and
each hashes their parent itself.  So every block ends up with the root and its own
proof, and nothing has to travel back down.

Digests are SHA-256 as lower-case hex text.  A proof is an array with one entry for
each level: the siblings' digests before and after the node, joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.ordering import with_running_total
from tunestar.session import fresh_folder

#: Children of a node.
FANOUT = 3
#: Levels that are hashed within a block, and the rows that these take.
DEPTH = 6
BLOCK = FANOUT**DEPTH
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value; a null as ``-``."""

    def counted(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(counted, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with a proof; equal to the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the lowest level up, each level from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _parents(nodes: Column) -> Column:
    """The next level of a tree; the last node may have fewer children."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _within_blocks(leaves: DataFrame) -> DataFrame:
    """``(tree, block, node, row, proof)`` for each of ``leaves(tree, place, places, leaf, row)``.

    ``node`` is the block's own root and ``proof`` leads there.
    """
    members = leaves.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("members"), F.first("places").alias("places")
    )
    several = F.col("places") > BLOCK

    def grown(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(several | (F.size(top) > 1), F.concat(levels, F.array(_parents(top)))).otherwise(levels)

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), F.array(F.transform("members", lambda m: m["leaf"])), grown)
    widths = F.array(*[F.lit(FANOUT**level) for level in range(DEPTH)])

    def proof(at: Column) -> Column:
        def level(nodes: Column, number: Column) -> Column:
            own = F.floor(at / F.element_at(widths, number + 1)).cast("int")
            first = own - own % FANOUT
            return F.struct(
                F.array_join(F.slice(nodes, first + 1, own - first), "").alias("before"),
                F.array_join(F.slice(nodes, own + 2, first + FANOUT - 1 - own), "").alias("after"),
            )

        return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), level)

    return members.withColumn("levels", levels).select(
        "tree", "block", F.element_at(F.element_at("levels", -1), 1).alias("node"),
        F.inline(F.transform("members", lambda m, at: F.struct(m["place"].alias("place"), m["row"].alias("row"), proof(at).alias("proof")))),
    )


def _exchanged(blocks: DataFrame) -> DataFrame:
    """``(tree, block, root, upper)`` for each of ``blocks(tree, block, blocks, node)``, ``upper`` being the rest of its proof.

    Empty blocks fill each tree up to a power of the fanout, so that every block
    has a partner in each round, and none has more to send than others.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    full = F.pow(F.lit(FANOUT), F.ceil(F.round(F.log(F.col("blocks").cast("double")) / F.log(F.lit(float(FANOUT))), 9))).cast("long")
    empty = blocks.where((F.col("blocks") > 1) & (F.col("block") == F.col("blocks") - 1) & (full > F.col("blocks")))
    state = blocks.select("tree", "block", "blocks", "node").union(
        empty.select("tree", F.explode(F.sequence("blocks", full - 1)), "blocks", F.lit(None).cast("string"))
    ).withColumn("upper", F.array().cast(PROOF))

    reach = 1
    while reach < most:
        own = F.expr(f"cast(block div {reach} % {FANOUT} as int)")
        growing = F.col("blocks") > reach
        # Every block sends its node to all of its group, and its proof to itself.
        partners = F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda to: F.struct(
            (F.col("block") + (to - own) * reach).alias("block"), own.alias("sender"), F.when(to == own, F.col("upper")).alias("upper")))
        alone = F.array(F.struct(F.col("block"), own.alias("sender"), F.col("upper")))
        sent = state.select("tree", "blocks", "node", F.explode(F.when(growing, partners).otherwise(alone)).alias("to"))
        got = sent.groupBy("tree", "blocks", F.col("to.block").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("to.sender", "node"))).alias("got"), F.first("to.upper", ignorenulls=True).alias("upper"))

        def nodes(keep) -> Column:
            return F.array_join(F.transform(F.filter("got", keep), lambda x: x["node"]), "")

        level = F.struct(nodes(lambda x: x["sender"] < own).alias("before"), nodes(lambda x: x["sender"] > own).alias("after"))
        parent = F.when(F.exists("got", lambda x: x["node"].isNotNull()), F.sha2(nodes(lambda x: F.lit(True)), 256))
        state = got.select(
            "tree", "block", "blocks",
            F.when(growing, parent).otherwise(F.col("got")[0]["node"]).alias("node"),
            F.when(growing, F.concat("upper", F.array(level))).otherwise(F.col("upper")).alias("upper"),
        )
        reach *= FANOUT
    return state.where("block < blocks").select("tree", "block", F.col("node").alias("root"), "upper")


def _proved(leaves: DataFrame) -> DataFrame:
    """``(tree, place, row, root, proof)`` for each of ``leaves(tree, place, places, leaf, row)``."""
    spark = leaves.sparkSession
    folders = [fresh_folder(spark, name) for name in ("merkle-blocks", "merkle-roots")]
    _within_blocks(leaves).write.parquet(folders[0])
    blocks = spark.read.parquet(folders[0])
    firsts = blocks.where(F.col("place") % BLOCK == 0)
    sizes = firsts.groupBy("tree").agg(F.count(F.lit(1)).alias("blocks"))
    _exchanged(firsts.select("tree", "block", "node").join(sizes, "tree")).write.parquet(folders[1])
    return blocks.join(spark.read.parquet(folders[1]), ["tree", "block"]).select(
        "tree", "place", "row", "root", F.concat("proof", "upper").alias("proof")
    )


def manifest(rows: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """All columns of ``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` is each row's digest.  A source's rows are in the order of ``order``,
    sources in the order of their names, nulls first; rows of equal order are in
    that of their digests, so equal tables have equal roots.  Every three
    consecutive nodes have one parent.  Pass the columns that are needed and no
    texts: all of them are moved.  They may have any names, but not hold maps.  No
    rows give no rows.
    """
    whole = rows.select(F.col(source).alias("source"), F.col(order).alias("order"), F.col(leaf).alias("leaf"), F.struct("*").alias("row"))
    # Stored, because sorting into ranges reads its input twice, and digests may come from long texts.
    folder = fresh_folder(rows.sparkSession, "merkle-leaves")
    whole.write.parquet(folder)
    whole = rows.sparkSession.read.schema(whole.schema).parquet(folder)
    placed = with_running_total(whole, ["source", "order", "leaf"], F.lit(1), "at")
    trees = placed.groupBy("source").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("places"))
    trees = with_running_total(trees, ["source"], F.lit(1), "tree")
    of = trees.select(F.col("source").alias("of"), "first", "places", "tree")
    leaves = placed.join(of, F.col("source").eqNullSafe(F.col("of")))
    proved = _proved(leaves.select("tree", (F.col("at") - F.col("first")).alias("place"), "places", "leaf", "row"))

    subroots = proved.where("place = 0").select("tree", "root")
    above = _proved(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("long").alias("places"),
        F.col("root").alias("leaf"), F.lit(True).alias("row"),
    )).select(F.col("place").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("above"))
    return proved.join(above, "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "above").alias("proof")
    )
