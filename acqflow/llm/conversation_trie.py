"""The tree of beginnings that conversations share, and what storing each beginning once would save."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqflow.llm.list_ranking import sums_to_the_end
from acqflow.llm.shared import WORD, stored
from acqflow.operators.ordering import with_position

# Fingerprint of a beginning: the 128 bits of its numbered turns' hashes, combined by exclusive or.
KEY = ("high", "low")
_STRETCH = 1024  # turns of one conversation that are combined in one group


def beginnings(turns: DataFrame) -> DataFrame:
    """For each turn of ``turns`` (conv_id, turn, role, text) the beginning that ends with it.

    Columns conv_id, depth (turns so far), high and low, the same of the beginning
    before it (before_high, before_low), and words (of this turn's text).
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(F.lit(0), "role", "text").alias("own_high"), F.xxhash64(F.lit(1), "text", "role").alias("own_low"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("own_high"), F.col("own_low")]
    placed = with_position(hashed, order, "place")
    starts = placed.groupBy("conv_id").agg(F.min("place").alias("start"))
    depth = F.col("place") - F.col("start") + 1
    rows = placed.join(starts, "conv_id").select(
        "conv_id", depth.alias("depth"), F.floor(depth / _STRETCH).alias("stretch"), "words",
        F.xxhash64("own_high", depth).alias("own_high"), F.xxhash64(depth, "own_low").alias("own_low"))
    # A long conversation is combined in stretches, then the stretches are: no task gets it whole.
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    rows = stored(rows.repartition("conv_id", "stretch").select(
        "*", *[F.bit_xor(f"own_{k}").over(within).alias(f"part_{k}") for k in KEY]), "turn-hashes")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("conv_id", "stretch").agg(*[F.bit_xor(f"own_{k}").alias(k) for k in KEY])
    stretches = stretches.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"earlier_{k}")
                                                         for k in KEY])
    keys = {k: F.col(f"part_{k}").bitwiseXOR(F.col(f"earlier_{k}")) for k in KEY}
    return rows.join(stretches, ["conv_id", "stretch"]).select(
        "conv_id", "depth", "words", *[v.alias(k) for k, v in keys.items()],
        *[v.bitwiseXOR(F.col(f"own_{k}")).alias(f"before_{k}") for k, v in keys.items()])


def _with_families(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their parent's conv_id and place, n_children, and the places of their first and last child."""
    families = nodes.filter("depth > 0").groupBy(*[F.col(f"before_{k}").alias(k) for k in KEY]).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("place").alias("first_child"), F.max("place").alias("last_child"))
    nodes = stored(nodes.join(families, list(KEY), "left").fillna(0, ["n_children"]), "trie-nodes")
    parents = nodes.filter("n_children > 0").select(
        *[F.col(k).alias(f"before_{k}") for k in KEY], F.col("conv_id").alias("parent_conv_id"),
        F.col("place").alias("parent"), F.col("last_child").alias("last_sibling"))
    return nodes.join(parents, [f"before_{k}" for k in KEY], "left")


def _tour(nodes: DataFrame) -> DataFrame:
    """The tree's tour as a linked list: node n is entered by arc 2n and left by arc 2n + 1."""
    enter, leave = F.col("place") * 2, F.col("place") * 2 + 1
    into = F.coalesce(F.col("first_child") * 2, leave)
    onward = (F.when(F.col("parent").isNull(), F.lit(-1)).when(F.col("place") == F.col("last_sibling"), F.col("parent") * 2 + 1)
              .otherwise(enter + 2))
    arcs = F.array(
        F.struct(enter.alias("node"), into.alias("after"), F.lit(1).cast("long").alias("arcs"),
                 (F.col("n_children") == 0).cast("long").alias("leaves"), F.col("saved").alias("saved")),
        F.struct(leave.alias("node"), onward.alias("after"), F.lit(1).cast("long").alias("arcs"),
                 F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
    return nodes.select(F.inline(arcs))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' beginnings, and where each conversation ends in it.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, null
    first; those of one number by a hash of what they say. Null role or text
    counts as empty, rows without conv_id are left out. ``conversations`` (conv_id)
    adds conversations that have no turns.

    Nodes: conv_id (the smallest that begins so) and depth name a node, which also
    has parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (both of the
    whole subtree), preorder (its place in a depth-first walk) and its key. The root
    has depth 0; without conversations there is no node. A node saves its last
    turn's words for each conversation but one. Ends: conv_id with the key of its last node.

    Subtree totals come from a tour that enters and leaves every node: the totals
    at the arc that leaves a node, less those at the arc that enters it.
    """
    found = stored(beginnings(turns), "beginnings")
    everyone = found.select("conv_id") if conversations is None else found.select("conv_id").unionByName(
        conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    lengths = everyone.select("conv_id", F.struct(F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(k) for k in KEY])
                              .alias("end")).unionByName(found.select("conv_id", F.struct("depth", *KEY).alias("end")))
    ends = stored(lengths.groupBy("conv_id").agg(F.max("end").alias("end")).select("conv_id", "end.*"), "conversation-ends")

    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
            .select(*[F.lit(0).cast("long").alias(k) for k in KEY], *[F.lit(None).cast("long").alias(f"before_{k}") for k in KEY],
                    F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words")))
    others = found.groupBy(*KEY).agg(*[F.min(c).alias(c) for c in ("before_high", "before_low", "depth", "conv_id")],
                                     F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"))
    nodes = root.unionByName(others).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).drop("words")
    siblings = [F.col(f"before_{k}").asc_nulls_first() for k in KEY] + [F.col("conv_id")]
    nodes = stored(_with_families(with_position(nodes, siblings, "place")), "trie-families")

    at = sums_to_the_end(_tour(nodes), ["arcs", "leaves", "saved"])
    entered = F.col("node") % 2 == 0
    def between(column: str):
        return F.sum(F.when(entered, F.col(column)).otherwise(-F.col(column))).alias(f"n_{column}")
    totals = at.groupBy(F.floor(F.col("node") / 2).alias("place")).agg(
        between("leaves"), between("saved"), F.max(F.when(entered, F.col("arcs"))).alias("arcs_left"))
    # Of the arcs before a node is entered, one for each level above it has no partner yet.
    preorder = ((2 * nodes.count() - F.col("arcs_left") + F.col("depth")) / 2).cast("long")
    return nodes.join(totals, "place").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("n_saved").alias("saved_tokens"),
        preorder.alias("preorder"), *KEY), ends
