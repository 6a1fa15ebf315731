"""The prefix tree of conversations, with totals over every subtree.

A node is a sequence of first turns that at least one conversation starts with.  It is known by
a hash of its turns, which every conversation can work out for itself.

Totals rise in bands of fixed height.  Within a band each node adds its values to its ancestors
there, sixteen at most.  The nodes at the top of the bands then hold the totals of their band
and form a tree of their own, sixteen times lower, to which the same is done until one band is
left.  On the way back, the finished totals of the tops below a band are added to the nodes
inside it.  So neither the number of rows nor that of rounds grows with long conversations:
a thousand turns take three rounds, a million take five.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.llm.skew import join_hot_keys
from statframe.sources.files import save_and_reload

HEIGHT = 16
CHUNK = 1000  # turns or conversations whose order is settled in one group
NODE = ["depth", "a", "b"]


def with_earlier_chunks(df: DataFrame, total: str, values: dict[str, str]) -> DataFrame:
    """Add, under each new name, the ``total`` of a column over the earlier chunks of the same conversation."""
    parts = df.groupBy("conv", "chunk").agg(*[F.expr(f"{total}({value})").alias(name) for name, value in values.items()])
    earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.expr(f"{total}({name})").over(earlier), F.lit(0)).alias(name) for name in values]
    return df.join(parts.select("conv", "chunk", *before), ["conv", "chunk"])


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv, chunk, depth, role, text) for each row of ``turns`` (conv, turn, role, text): depth counts from 1.

    NULL turns come first, ties are ordered by role, then text; a NULL role or text counts as
    empty.  Very long conversations are numbered in chunks, so none has to fit one task.
    """
    chunk = F.coalesce(F.expr(f"turn div {CHUNK}"), F.lit(-(2**63)))
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv is not null").select("conv", chunk.alias("chunk"), "turn", role, text, F.lit(1).alias("row"))
    order = Window.partitionBy("conv", "chunk").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = with_earlier_chunks(rows, "sum", {"before": "row"}).withColumn("depth", F.row_number().over(order) + F.col("before"))
    return rows.select("conv", "chunk", F.col("depth").cast("long").alias("depth"), "role", "text")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv, depth, a, b, up_a, up_b, size): each conversation's nodes, from the root down.

    ``a`` and ``b`` hash the turns up to here, ``up_a`` and ``up_b`` those up to the one before;
    ``size`` is the length of the last text in characters.
    """
    hashes = [F.xxhash64(F.lit(salt), "depth", "role", "text").alias(name) for salt, name in ((1, "own_a"), (2, "own_b"))]
    rows = number_turns(turns).select("conv", "chunk", "depth", F.char_length("text").cast("long").alias("size"), *hashes)
    rows = with_earlier_chunks(save_and_reload(rows, "numbered-turns"), "bit_xor", {"a": "own_a", "b": "own_b"})
    so_far = Window.partitionBy("conv", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({name: F.bit_xor(f"own_{name}").over(so_far).bitwiseXOR(F.col(name)) for name in ("a", "b")})
    above = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(f"up_{name}") for name in ("a", "b")]
    nothing = F.lit(0).cast("long")
    everyone = turns.select("conv").union(conversations.select("conv")).where("conv is not null").distinct()
    roots = everyone.select("conv", *[nothing.alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "size")])
    return roots.unionByName(rows.select("conv", "depth", "a", "b", *above, "size"))


def band_paths(steps: DataFrame, unit: int) -> DataFrame:
    """(conv, band, path): the nodes of each conversation in each band, and the top of the next one.

    Bands are ``HEIGHT`` nodes high and hold every ``unit``-th node.
    """
    place = F.expr(f"depth div {unit}")
    rows = steps.where(F.col("depth") % unit == 0).select("conv", place.alias("place"), "a", "b")
    band, step = F.expr(f"place div {HEIGHT}"), F.col("place") % HEIGHT
    inside = rows.select("conv", band.alias("band"), F.struct(step.alias("step"), "a", "b").alias("node"))
    below = rows.where((F.col("place") > 0) & (step == 0))
    below = below.select("conv", (band - 1).alias("band"), F.struct(F.lit(HEIGHT).cast("long").alias("step"), "a", "b").alias("node"))
    return inside.union(below).groupBy("conv", "band").agg(F.collect_list("node").alias("path"))


def lift(values: DataFrame, paths: DataFrame, unit: int, from_below: bool) -> DataFrame:
    """Add the values of nodes to themselves and their ancestors in the band, or to the band above.

    The smallest conversation of a node is that of its own row, as a node's conversations are its
    ancestors', too.
    """
    band, step = F.expr(f"depth div {unit * HEIGHT}"), F.expr(f"depth div {unit}") % HEIGHT
    if from_below:
        band, step = band - 1, F.lit(HEIGHT - 1)
    rows = values.select("conv", band.alias("band"), step.alias("last"), "leaves", "saved").join(paths, ["conv", "band"])
    ancestors = F.filter("path", lambda node: node.step <= F.col("last"))
    rows = rows.select("conv", "band", "leaves", "saved", F.explode(ancestors).alias("node"))
    depth = (F.col("band") * HEIGHT + F.col("node.step")) * unit
    return add_up(rows.select("conv", depth.alias("depth"), "node.a", "node.b", "leaves", "saved"))


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(NODE).agg(F.min("conv").alias("conv"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def subtree_totals(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """(depth, a, b, conv, leaves, saved): both values summed over the subtree of each node."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    values, unit, rounds = nodes, 1, []
    while True:
        paths = save_and_reload(band_paths(steps, unit), "trie-paths")
        values = save_and_reload(lift(values, paths, unit, from_below=False), "trie-bands")
        rounds.append((unit, paths, values))
        unit *= HEIGHT
        if deepest < unit:
            break
        values = values.where(F.col("depth") % unit == 0)
    totals = values
    for unit, paths, values in reversed(rounds[:-1]):
        below = lift(totals.where("depth > 0"), paths, unit, from_below=True)
        totals = save_and_reload(add_up(values.unionByName(below)), "trie-totals")
    return totals


def end_digests(steps: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256): SHA-256 of the ids of the conversations that end at a node, in order.

    Ids are joined to text in chunks; the chunks of a node then stream through one hash.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"]), strict=True):
                if at == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append([*node, digest.hexdigest()])
                    node, digest = at, hashlib.sha256(ids.encode())
            yield table(done)
        if node:
            yield table([[*node, digest.hexdigest()]])

    def table(done: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*done, strict=True) if done else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*NODE, "ends_sha256"])

    ends = steps.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("node")).select("node.*", "conv")
    chunks = ends.groupBy(*NODE, F.expr(f"conv div {CHUNK}").alias("chunk")).agg(F.sort_array(F.collect_list("conv")).alias("ids"))
    chunks = chunks.select(*NODE, "chunk", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    together = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return together.mapInArrow(rows, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv, turn, role, text).

    Returns conv_id, the node's smallest conversation, and depth, which together name the node;
    parent_conv_id (NULL for the root); n_convs, the conversations that start with the node's turns;
    n_children; n_leaves, the childless nodes of its subtree; saved_tokens, the characters that
    storing each turn of the subtree once would save; and ends_sha256, a digest of the
    conversations that end here.

    ``conversations`` (conv) may name others that have no turns; they end at the root.  Turns
    of a NULL conversation take no part.  Repeated rows are turns of their own.  Without any
    conversation there is no node.
    """
    steps = save_and_reload(prefixes(turns, turns if conversations is None else conversations), "trie-steps")
    nodes = steps.groupBy(NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.any_value(c).alias(c) for c in ("up_a", "up_b", "size")]
    )
    nodes = save_and_reload(nodes, "trie-nodes")
    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    below = nodes.where("depth > 0")
    children = below.groupBy(up).agg(F.count("*").alias("n_children"))
    nodes = save_and_reload(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")
    values = nodes.select(*NODE, "conv", leaf.alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    totals = subtree_totals(values, steps)

    parents = nodes.where("n_children > 0").select(*NODE, F.col("conv").alias("parent_conv_id"), "n_children")
    links = below.select("conv", F.col("depth").alias("child_depth"), *up)
    links = join_hot_keys(links, parents, NODE, "n_children").select("conv", F.col("child_depth").alias("depth"), "parent_conv_id")

    found = nodes.join(totals.drop("conv"), NODE).join(end_digests(steps), NODE, "left").join(links, ["conv", "depth"], "left")
    return found.select(
        F.col("conv").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
