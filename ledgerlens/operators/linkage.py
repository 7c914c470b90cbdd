"""Entity linkage and event sequences: shared devices and accounts, connected users, running totals, bursts, top-k.

Hot keys are the rule here (one device shared by users everywhere, one user
holding a large share of transactions), so every per-key step is either a
partial aggregation, a group limit planned before the shuffle, or a window
over (key, time block) instead of the key alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import first_row, micros
from ..session import checkpoint_root
from ..functions.windows import prefix_sums, trailing_sums, with_value_blocks
from ..sources.io import stored


def top_shared_devices(links: DataFrame, n: int = 10, device: str = "device_id", user: str = "user_id") -> DataFrame:
    """The n devices with the most distinct users, ties by device id, with rank 1..n.

    The distinct count first deduplicates (device, user) pairs map-side, so a
    device shared by everyone still reaches one task as one partial count per
    map task.
    """
    counts = links.groupBy(device).agg(F.countDistinct(user).alias("user_count"))
    top = counts.orderBy(F.col("user_count").desc(), F.col(device).asc()).limit(n)
    w = Window.orderBy(F.col("user_count").desc(), F.col(device).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), device, "user_count")


def shared_attribute_pairs(df: DataFrame, entity: str, attr: str, cell_size: int = 2_000) -> DataFrame:
    """Distinct entity pairs (a < b) that share a non-null attribute value.

    The answer is every pair inside each attribute group, so its size is the
    sum of squared group sizes. To spread a large group over many tasks, each
    group's members are hashed into s = ceil(size / cell_size) cells, and the
    pair work is cut into s x s cell pairs: a member of cell i is sent to the
    s tasks (i, j) as the left side and to the s tasks (j, i) as the right
    side. Each pair meets in exactly one task; small groups use one cell.
    """
    members = df.where(F.col(attr).isNotNull()).select(F.col(attr).alias("_attr"), F.col(entity).alias("_e")).distinct()
    sizes = members.groupBy("_attr").agg(F.count(F.lit(1)).alias("_size"))
    cells = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(cell_size))).cast("int")
    m = members.join(sizes, "_attr").withColumn("_cells", cells)
    m = m.withColumn("_cell", F.pmod(F.xxhash64("_e"), F.col("_cells")).cast("int"))
    fan = F.sequence(F.lit(0), F.col("_cells") - 1)
    left = m.select("_attr", F.col("_e").alias("user_a"), F.col("_cell").alias("_i"), F.explode(fan).alias("_j"))
    right = m.select("_attr", F.col("_e").alias("user_b"), F.explode(fan).alias("_i"), F.col("_cell").alias("_j"))
    pairs = left.join(right, ["_attr", "_i", "_j"]).where(F.col("user_a") < F.col("user_b"))
    return pairs.select("user_a", "user_b").distinct()


def _star_step(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step over undirected edges (src, dst) of integer node ids.

    Large-star links every larger neighbour of u to the smallest node of u's
    neighbourhood; small-star links u and its smaller neighbours to the
    smallest of them. Both keep the components and shrink their depth.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst"))
    if large:
        nbr = both
    else:
        nbr = both.where(F.col("dst") < F.col("src"))
    low = nbr.groupBy("src").agg(F.min("dst").alias("_m")).select(
        "src", F.least(F.col("_m"), F.col("src")).alias("_m"))
    low = stored(low)
    j = nbr.join(low, "src")
    if large:
        out = j.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    else:
        out = j.select(F.col("dst").alias("src"), F.col("_m").alias("dst")).unionByName(
            low.select("src", F.col("_m").alias("dst")))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _edge_checksum(edges: DataFrame) -> tuple:
    """Number of distinct edges and two sums of their hashes."""
    half = [F.sum(F.xxhash64("src", "dst", F.lit(seed)).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *half).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) of every node of an undirected graph given as (src, dst) long ids.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) until a round changes no
    edge. Each round's edges are checkpointed to the session's checkpoint
    folder, so the lineage stays short and a lost executor only redoes one
    round.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    cur = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    before, now = None, _edge_checksum(cur)
    while now != before:  # both steps only ever lower labels, so the edges settle
        cur = _star_step(_star_step(cur, large=True), large=False).checkpoint()
        before, now = now, _edge_checksum(cur)
    # After convergence every non-root node has one edge to its root, the smallest node of its component.
    parent = cur.groupBy("src").agg(F.min("dst").alias("_p"))
    return nodes.join(parent, nodes["node"] == parent["src"], "left").select(
        "node", F.coalesce(F.col("_p"), F.col("node")).alias("label"))


def user_components(links: DataFrame, user: str = "user_id", device: str = "device_id") -> DataFrame:
    """Users connected through shared devices: component id (smallest user id) and size per user.

    Users and devices are distinct node kinds; they are packed into one id
    space as 2 * id (users) and 2 * id + 1 (devices), so the graph is the
    bipartite link table itself and no user-pair table is ever built.
    """
    e = links.where(F.col(user).isNotNull() & F.col(device).isNotNull()).select(
        (F.col(user) * 2).alias("src"), (F.col(device) * 2 + 1).alias("dst")).distinct()
    labels = connected_components(e)
    users = labels.where(F.col("node") % 2 == 0).select((F.col("node") / 2).cast("long").alias(user), "label")
    comp = users.groupBy("label").agg(F.min(user).alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return users.join(comp, "label").select(user, "component_id", "component_size")


def running_totals(df: DataFrame, key: str, order_cols: list[str], amount: str, out_col: str = "running_amount",
                   time_col: str | None = None) -> DataFrame:
    """Cumulative ``amount`` per key in ``order_cols`` order; tied rows get separate totals.

    A distributed prefix sum: rows are cut into time blocks of about equal
    size over the whole table, so a key holding a large share of rows spans
    many (key, block) tasks; block totals are accumulated per key.
    """
    time_col = time_col or order_cols[0]
    staged = df.withColumn("_us", micros(time_col))
    staged = with_value_blocks(staged, "_us")
    out = prefix_sums(staged, [key], "_blk", [F.col(c) for c in order_cols], {out_col: F.col(amount).cast("double")})
    return out.drop("_us", "_blk")


def bursty_users(df: DataFrame, key: str, time_col: str, k: int = 3, minutes: int = 5) -> DataFrame:
    """Keys with more than k rows in some closed window [t - minutes, t]; with the largest such count.

    Rows are first counted per key and instant. A window's count is then the
    difference of two running counts, so the work is linear in the rows, also
    for a key with very many rows in one window.
    """
    instants = stored(df.select(key, micros(time_col).alias("_us")).groupBy(key, "_us").agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_instant", F.monotonically_increasing_id()))
    counted = trailing_sums(instants, key, "_us", "_instant", {"w": minutes * 60 * 1_000_000 + 1}, {"n": F.col("_n")})
    return counted.groupBy(key).agg(F.max("n_w").alias("max_in_window")).where(F.col("max_in_window") > k)


def top_k_per_key(df: DataFrame, key: str, score: str, tie: str, k: int = 2) -> DataFrame:
    """The k highest scores per key (equal scores kept as separate rows), rank 1..k, ties by ``tie``.

    The rank filter is planned as a group limit before the shuffle, so at
    most k rows per key leave each map task.
    """
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(tie).asc())
    ranked = df.select(key, tie, score, F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast("int"), tie, score)


def group_size_report(df: DataFrame, attr: str) -> dict:
    """Largest group size and pair count of an attribute, to size a pair job before running it."""
    sizes = df.where(F.col(attr).isNotNull()).groupBy(attr).count()
    row = first_row(sizes.agg(F.max("count").alias("largest"), F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("pairs")))
    return {"largest": int(row.get("largest") or 0), "pairs": int(math.floor(row.get("pairs") or 0))}
