"""The prefix trie of conversations that branch off one another.

A branch is a conversation that starts with the first turns of another one and
goes on with its own.  The trie has a node for every different sequence of first
turns.  Training jobs that keep a node's states compute shared turns once.

No branched conversation is ever written out.  Sequences of turns form a monoid under
concatenation, and so do their fingerprints: a turn at depth d counts as its own hash times
the base's d-th power, and the products of a sequence are added.  The fingerprint of a
branch's prefix is that of its head plus that of its own turns, moved to their new depth by
one multiplication.  So every prefix costs one row with a few numbers, whatever its length.

Equal fingerprints are verified: each row refers to the first stored turn with the
same role and text, compared as texts, and all members of a node must refer to
the same turn.  As this holds for their parents too, they are equal turn by turn.
Should two different turns or prefixes ever share a fingerprint, others are drawn.

Sums over subtrees take as many rounds as the logarithm of the depth up to which
conversations share turns.

Defined results: null roles and texts count as empty; rows without a conv_id are left out;
repeated rows are turns of their own.  Without conversations there is no node, not even a root.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.storage import job_dir, stored
from starcast.llm.turns import joined_digests, ordered_turns, turn_places

#: Fingerprints are numbers modulo these primes, so that products fit 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587)
BASES = (1103515245, 1812433253, 69069069)
LANES = range(len(PRIMES))
#: Turns whose products are added in one piece.
BLOCK = 1000


def power(base: int, exponent: str, prime: int) -> Column:
    """``base`` to a power below 2^31 (a column or difference of columns), modulo ``prime``."""
    product = "1L"
    for bit in range(31):  # multiply by the squares that the exponent's bits name
        product = f"({product} * if(shiftright({exponent}, {bit}) & 1 = 0, 1, {pow(base, 1 << bit, prime)}) % {prime})"
    return F.expr(product)


def prefix_sums(turns: DataFrame, folder: str) -> DataFrame:
    """Turns with the fingerprint of their conversation up to them (sum0, sum1, ...) and before them (last0, ...)."""
    sums = [f"sum{k}" for k in LANES]
    turns = turns.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumns(
        {f"term{k}": F.col(f"hash{k}") * power(BASES[k], "place", p) % p for k, p in enumerate(PRIMES)})
    turns = stored(turns.drop(*[f"hash{k}" for k in LANES]), f"{folder}/terms")
    inside = Window.partitionBy("conv_id", "block").orderBy("place")
    local = stored(turns.withColumns({s: F.sum(f"term{k}").over(inside) % PRIMES[k] for k, s in enumerate(sums)}), f"{folder}/blocks")
    # Long conversations: add what the blocks before come to.
    totals = local.groupBy("conv_id", "block").agg(*[F.max_by(s, "place").alias(s) for s in sums])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "block", *[(F.sum(s).over(earlier) % PRIMES[k]).alias(f"before{k}")
                                                 for k, s in enumerate(sums)]).filter("block > 0")
    whole = local.join(before, ["conv_id", "block"], "left").withColumns(
        {s: (F.col(s) + F.coalesce(f"before{k}", F.lit(0))) % PRIMES[k] for k, s in enumerate(sums)})
    return stored(whole.select("conv_id", "place", "ref", "size", *sums, *[
        F.pmod(F.col(s) - F.col(f"term{k}"), F.lit(PRIMES[k])).alias(f"last{k}") for k, s in enumerate(sums)]), f"{folder}/sums")


def referred(turns: DataFrame, seed: int, folder: str) -> DataFrame | None:
    """Each turn's hashes and ``ref``, the first row with the same role and text; None if different turns share all hashes."""
    hashes = [f"hash{k}" for k in LANES]
    hashed = turns.withColumns({h: F.pmod(F.xxhash64(F.lit(f"{seed} {k}"), "role", "text"), F.lit(PRIMES[k]))
                                for k, h in enumerate(hashes)})
    narrow = stored(hashed.select("conv_id", "row", F.length("text").cast("bigint").alias("size"), *hashes), f"{folder}/hashes-{seed}")
    repeated = stored(narrow.groupBy(*hashes).agg(F.min("row").alias("ref"), F.count("*").alias("copies"))
                      .filter("copies > 1").drop("copies"), f"{folder}/repeated-{seed}")
    turn = F.struct("role", "text")
    unequal = (hashed.join(repeated, hashes).groupBy("ref").agg(F.min(turn).alias("least"), F.max(turn).alias("most"))
               .filter("least <> most"))
    if unequal.limit(1).count():
        return None
    return narrow.join(repeated, hashes, "left").withColumn("ref", F.coalesce("ref", "row"))


def node(depth: Column, sums: list[Column]) -> Column:
    return F.struct(depth.cast("bigint").alias("depth"), *[s.cast("bigint").alias(f"sum{k}") for k, s in enumerate(sums)])


def prefix_rows(turns: DataFrame, branches: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The prefixes of all branched conversations, those of one head counted together, and each one's last node.

    Prefixes: node, parent, ref and size of the last turn, n_convs, conv_id (the smallest).
    """
    sizes = stored(turns.groupBy("conv_id").agg(F.max("place").alias("n")), f"{folder}/sizes")
    marks = turns.select("conv_id", "place", *[f"sum{k}" for k in LANES])
    at = lambda name: marks.select(F.col("conv_id").alias(f"{name}_id"), F.col("place").alias(f"{name}_place"),
                                   *[F.col(f"sum{k}").alias(f"{name}{k}") for k in LANES])
    branches = stored(
        branches.join(sizes, "conv_id")
        .join(sizes.select(F.col("conv_id").alias("base_id"), F.col("n").alias("base_n")), "base_id", "left")
        .withColumn("head", F.least("skipped", F.coalesce("base_n", F.lit(0))))
        .join(at("head"), (F.col("base_id") == F.col("head_id")) & (F.col("head") == F.col("head_place")), "left")
        .join(at("own"), (F.col("conv_id") == F.col("own_id")) & (F.col("skipped") == F.col("own_place")), "left")
        .select("conv_id", "base_id", "n", "skipped", "head",
                *[power(pow(BASES[k], -1, p), "skipped - head", p).alias(f"shift{k}") for k, p in enumerate(PRIMES)],
                *[F.coalesce(f"{name}{k}", F.lit(0)).alias(f"{name}{k}") for name in ("head", "own") for k in LANES]),
        f"{folder}/branches")

    sums, lasts = [[F.col(f"{name}{k}") for k in LANES] for name in ("sum", "last")]
    own = turns.join(branches.drop("base_id"), "conv_id").filter("place > skipped")
    moved = lambda s, k, p: (F.col(f"head{k}") + F.pmod(s - F.col(f"own{k}"), F.lit(p)) * F.col(f"shift{k}") % p) % p
    own = own.withColumn("depth", F.col("head") + F.col("place") - F.col("skipped")).withColumns(
        {f"{name}{k}": moved(F.col(f"{name}{k}"), k, p) for name in ("sum", "last") for k, p in enumerate(PRIMES)})
    prefix = lambda rows, n: rows.select(
        node(F.col("depth"), sums).alias("node"), node(F.col("depth") - 1, lasts).alias("parent"), "ref", "size",
        n.alias("n_convs"), F.col("conv_id"), (F.col("place") == F.col("n")).alias("last"))
    own = stored(prefix(own, F.lit(1).cast("bigint")), f"{folder}/own")

    heads = branches.filter("head > 0").groupBy("base_id", "head").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("least"))
    shared = turns.withColumnRenamed("conv_id", "base_id").join(heads, "base_id").filter("place <= head")
    shared = prefix(shared.select(F.col("place").alias("depth"), "place", *sums, *lasts, "ref", "size",
                                  "n_convs", F.col("least").alias("conv_id"), F.lit(0).alias("n")), F.col("n_convs"))
    short = branches.filter("n <= skipped").select(
        node(F.col("head"), [F.col(f"head{k}") for k in LANES]).alias("node"), "conv_id")
    root = node(F.lit(0), [F.lit(0) for _ in LANES])
    top = branches.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast(own.schema["parent"].dataType).alias("parent"), F.lit(-1).cast("bigint").alias("ref"),
        F.lit(0).cast("bigint").alias("size"), "n_convs", "conv_id")
    return own.drop("last").unionByName(shared.drop("last")).unionByName(top), own.filter("last").select("node", "conv_id").unionByName(short)


def subtree_sums(nodes: DataFrame, folder: str) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of nodes, each summed over all nodes below as well.

    Every round adds the sums of the nodes whose ancestor at the current distance
    a node is, and doubles the distance.
    """
    state = stored(nodes, f"{folder}/sums-0")
    for i in count(1):
        if not state.filter("above is not null").limit(1).count():
            return state.drop("above")
        below = state.filter("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
        higher = state.select(F.col("node").alias("above"), F.col("above").alias("higher"))
        state = stored(state.join(below, "node", "left").join(higher, "above", "left").select(
            "node", F.col("higher").alias("above"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens")), f"{folder}/sums-{i}")


def build_trie(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, with what sharing their turns saves.

    ``turns`` has conv_id (a number), turn, role and text.  ``branches`` has conv_id, base_id and
    ``skipped``: the conversation starts with so many turns of the base (all, if it has fewer)
    and goes on with its own after its first ``skipped``.  Without it, conversations stay as they are.

    A node has ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that needn't be read again) and
    ``ends_sha256``, the digest of the conversations that end there.
    """
    folder = job_dir(turns.sparkSession, "trie")
    turns = ordered_turns(turns.filter("conv_id is not null").withColumns(
        {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")}), folder)
    places = turn_places(turns, folder)
    if branches is None:
        branches = turns.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("skipped")).distinct()
    for seed in count():
        hashed = referred(turns, seed, folder)
        if hashed is None:
            continue
        job = f"{folder}/{seed}"
        prefixes, ends = prefix_rows(prefix_sums(hashed.join(places, ["conv_id", "row"]), job), branches, job)
        nodes = stored(prefixes.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("parent").alias("parent"),
            F.min("size").alias("size"), F.min("ref").alias("ref"), F.max("ref").alias("other")), f"{job}/nodes")
        if not nodes.filter("ref <> other").limit(1).count():
            break
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children", "single"]), f"{job}/children")
    # A node of one conversation has one leaf below and saves nothing, so only shared nodes need sums.
    shared = nodes.filter("n_convs > 1").select(
        "node", F.col("parent").alias("above"), (F.col("single") + (F.col("n_children") == 0).cast("bigint")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    digests = joined_digests(ends.select("node", "conv_id", F.col("conv_id").cast("string").alias("name")), ["node"], "conv_id", "name", ",")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtree_sums(shared, job), "node", "left").join(parents, "parent", "left").join(digests, "node", "left")
            .select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).cast("bigint").alias("saved_tokens"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
