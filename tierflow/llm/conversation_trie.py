"""The prefix trie of conversations: which ones begin alike, and what sharing their turns saves.

A node is a distinct sequence of first turns. Its name is a hash that every conversation finds for
itself, so equal beginnings meet without comparing texts. Totals over subtrees are rolled up in
bands of a fixed number of depths: inside a band every node adds its values to the nodes above it;
then the topmost nodes of all bands form a smaller trie, which is rolled up in the same way, and
their totals are passed to the band above. A node therefore never meets more than one band of
ancestors, and the number of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.ordering import in_order, joined_digest, part
from tierflow.llm.storage import stored

BAND = 16


def _running(rows: DataFrame, out: str, value: Column, total, merge) -> DataFrame:
    """``rows`` with ``out``, the total of ``value`` over a conversation's turns up to each one.

    A conversation's rows are summed up range by range. Few conversations run from one range into
    the next, at most one per range, so what they bring along fits into a broadcast.
    """
    here = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    brought = (
        rows.groupBy("conv_id", "part").agg(total(value).alias("_sum"))
        .select("conv_id", "part", total("_sum").over(earlier).alias("_brought")).where("_brought is not null")
    )
    joined = rows.join(F.broadcast(brought), ["conv_id", "part"], "left")
    return joined.withColumn(out, merge(total(value).over(here), F.coalesce("_brought", F.lit(0)))).drop("_brought")


def _places(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node`` and ``words`` (of its last text) of every turn."""
    texts = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    rows = in_order(texts, ["conv_id", F.asc_nulls_first("turn"), "role", "text"], [
        "conv_id", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    ]).withColumn("part", part())
    rows = stored(_running(rows, "depth", F.lit(1), F.sum, lambda x, y: x + y), "depths")
    # A prefix is the combination of its turns' hashes, each taken together with its depth.
    for name, value in (("x", F.xxhash64("depth", "a", "b")), ("y", F.xxhash64("b", "depth", "a"))):
        rows = _running(rows, name, value, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return rows.select("conv_id", "depth", _name(F.col("x"), F.col("y")).alias("node"), "words")


def _name(x: Column, y: Column) -> Column:
    return F.unhex(F.concat(*[F.lpad(F.hex(v), 16, "0") for v in (x, y)]))


def _with_paths(places: DataFrame) -> DataFrame:
    """``places`` with ``path``: the nodes above, up to the nearest top of a band.

    The top of a band ends the band above it too, so it has a full path of that band.
    """
    band = F.floor(F.col("depth") / BAND)
    ends_band = (F.col("depth") > 0) & (F.col("depth") % BAND == 0)
    way = F.sort_array(F.collect_list(F.struct("depth", *[c for c in places.columns if c not in ("conv_id", "depth")])))
    return (
        places.withColumn("band", F.explode(F.when(ends_band, F.array(band - 1, band)).otherwise(F.array(band))))
        .groupBy("conv_id", "band").agg(way.alias("way"))
        .select("conv_id", "band", "way.node", F.posexplode("way").alias("i", "step"))
        .where("i > 0 or band = 0")
        .select("conv_id", "step.*", F.slice(F.col("node"), F.lit(1), F.col("i")).alias("path"))
    )


def _roll_up(places: DataFrame, nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``node`` and ``sums``, each added up over the node's subtree.

    ``nodes`` has one row per node with depth, path and own values; ``places`` has the nodes that
    each conversation passes.
    """
    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*[F.sum(c).alias(c) for c in sums])

    top = F.col("depth") % BAND == 0
    itself = F.array("node")
    reached = F.when(top, itself).otherwise(F.concat("path", itself))
    within = stored(added(nodes.select(F.explode(reached).alias("node"), *sums)), "band-totals")
    tops = nodes.where(top).select("node", "path", "depth")
    if tops.where("depth > 0").isEmpty():
        return within
    upper = places.where(top).withColumn("depth", (F.col("depth") / BAND).cast("long"))
    upper_nodes = _with_paths(upper).groupBy("node").agg(F.first("depth").alias("depth"), F.first("path").alias("path"))
    whole = stored(_roll_up(upper, stored(upper_nodes.join(within, "node"), "tops"), sums), "top-totals")
    # The first node of a path is a top itself, whose total is complete.
    passed = whole.join(tops, "node").select(F.explode(F.slice("path", 2, BAND)).alias("node"), *sums)
    return added(within.join(tops, "node", "left_anti").unionByName(passed)).unionByName(whole)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and ``node`` and ``conv_id`` of where each conversation ends.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by turn,
    null first, equal ones by role and text; a null role or text counts as empty, and rows without
    a conv_id are left out. ``conversations`` lists ids in ``conv_id``, so that those without turns
    can take part: they end at the root. Without any conversation both results are empty.

    Per node: ``node`` (its name, 16 bytes; the root's are zeros), ``parent``, ``depth``,
    ``conv_id`` (the smallest that passes it), ``parent_conv_id``, ``n_convs`` passing it,
    ``n_children``, ``n_leaves`` in its subtree, and ``saved_tokens``: the words that need no second
    reading if each turn of the subtree is read once for all conversations that share it.
    """
    found = _places(turns)
    ids = found.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(bytes(16)).alias("node"), F.lit(0).cast("long").alias("words")
    )
    places = stored(found.unionByName(roots), "places")
    nodes = _with_paths(places).groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("path").alias("path"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
    )
    nodes = stored(nodes.withColumn("parent", F.try_element_at("path", F.lit(-1))), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
    }), "nodes")
    totals = _roll_up(places, nodes, ["n_leaves", "saved_tokens"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = (
        nodes.drop("path", "words", "n_leaves", "saved_tokens").join(totals, "node").join(above, "parent", "left")
        .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    )
    last = places.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    return trie, last.select("node", "conv_id")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes without their names, with ``ends_sha256``: a digest of the conversations that end there.

    The digest is SHA-256 of their ids, ascending and joined by commas; of nothing if there are none.
    """
    trie, ends = prefix_trie(turns, conversations)
    digests = joined_digest(ends.withColumn("id", F.col("conv_id").cast("string")), "node", "conv_id", "id", ",")
    return trie.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
