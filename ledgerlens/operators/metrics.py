"""Model evaluation metrics as Spark aggregations: classification, ranking curves, regression, lists, clusters, uplift.

Every metric takes a DataFrame and column names. Curve metrics first count
rows per distinct score and then take cumulative sums over the distinct
scores in blocks (see :func:`prefix_sums`), so no step gathers all rows in
one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import first_row, ratio
from ..functions.quantiles import running_counts, values_at
from ..functions.windows import prefix_sums, with_value_blocks
from ..sources.io import stored

EPS = 2.220446049250313e-16


def _safe(num: Column, den: Column) -> Column:
    """num / den, 0 when undefined."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Row count per observed (label, pred) pair."""
    return df.groupBy(F.col(label).cast("int").alias("label"), F.col(pred).cast("int").alias("pred")).agg(
        F.count(F.lit(1)).alias("cnt"))


def classification_metrics(df: DataFrame, label: str = "label", pred: str = "pred", classes=(0, 1), pos_label: int = 1) -> DataFrame:
    """Accuracy, precision, recall and F1 as 'binary', 'macro' and 'weighted' rows; undefined ratios are 0."""
    y, p = F.col(label), F.col(pred)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(y == p).alias("correct")]
    for c in classes:
        aggs += [F.count_if((p == c) & (y == c)).alias(f"tp{c}"), F.count_if(p == c).alias(f"pp{c}"),
                 F.count_if(y == c).alias(f"sup{c}")]
    wide = df.agg(*aggs)
    per = {}
    for c in classes:
        prec = _safe(F.col(f"tp{c}"), F.col(f"pp{c}"))
        rec = _safe(F.col(f"tp{c}"), F.col(f"sup{c}"))
        f1 = _safe(2 * prec * rec, prec + rec)
        per[c] = (prec, rec, f1)
    acc = _safe(F.col("correct"), F.col("n"))
    k = len(classes)
    macro = [sum((per[c][i] for c in classes), F.lit(0.0)) / k for i in range(3)]
    weighted = [_safe(sum((per[c][i] * F.col(f"sup{c}") for c in classes), F.lit(0.0)), F.col("n")) for i in range(3)]
    rows = {"binary": per[pos_label], "macro": macro, "weighted": weighted}
    # The three rows come from the one aggregate row, so the input is read once.
    entries = [F.struct(F.lit(name).alias("average"), acc.alias("accuracy"), v[0].alias("precision"),
                        v[1].alias("recall"), v[2].alias("f1")) for name, v in rows.items()]
    return wide.select(F.inline(F.array(*entries)))


def score_counts(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score, with cumulative counts at or above each score."""
    counts = df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    counts = counts.cache()
    staged = with_value_blocks(counts.withColumn("_neg_score", -F.col("score")), "_neg_score")
    staged = staged.withColumn("_key", F.lit(0))
    return prefix_sums(staged, ["_key"], "_blk", [F.col("score").desc()], {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}).drop(
        "_key", "_blk", "_neg_score")


def _totals(counts: DataFrame) -> tuple[int, int]:
    t = first_row(counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")))
    return int(t.get("p") or 0), int(t.get("n") or 0)


def auc_and_average_precision(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC-AUC and step-wise average precision from one pass of counts per distinct score."""
    c = score_counts(df, label, score)
    p, n = _totals(c)
    below = F.lit(n) - F.col("cum_neg")
    auc = (F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))) / F.lit(float(p) * n)) if p and n else F.lit(None)
    ap = (F.sum(F.col("pos") * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))) / F.lit(float(p))) if p \
        else F.lit(None)
    return c.agg(auc.cast("double").alias("roc_auc"), ap.cast("double").alias("average_precision"))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """P(positive scores above negative), ties one half; null if a class is empty."""
    c = score_counts(df, label, score)
    p, n = _totals(c)
    if p == 0 or n == 0:
        return df.sparkSession.createDataFrame([(None,)], "roc_auc double")
    # Negatives strictly below a score are all negatives minus those at or above it.
    below = F.lit(n) - F.col("cum_neg")
    return c.agg((F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))) / F.lit(float(p) * n)).alias("roc_auc"))


def average_precision(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Step-wise AP over distinct thresholds; null without positives."""
    c = score_counts(df, label, score)
    p, _ = _totals(c)
    if p == 0:
        return df.sparkSession.createDataFrame([(None,)], "average_precision double")
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    return c.agg((F.sum(F.col("pos") * prec) / F.lit(float(p))).alias("average_precision"))


def roc_pr_curves(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One point per distinct threshold (flagged = score >= t) plus a start row with a null threshold."""
    c = score_counts(df, label, score)
    p, n = _totals(c)
    pts = c.select(
        F.col("score").alias("threshold"), F.col("cum_pos").cast("long").alias("tp"), F.col("cum_neg").cast("long").alias("fp"),
        F.try_divide(F.col("cum_pos").cast("double"), F.lit(float(p))).alias("tpr"),
        F.try_divide(F.col("cum_neg").cast("double"), F.lit(float(n))).alias("fpr"),
        ratio("cum_pos", F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
    )
    start = df.sparkSession.createDataFrame([(None, 0, 0, 0.0 if p else None, 0.0 if n else None, None)],
                                            "threshold double, tp bigint, fp bigint, tpr double, fpr double, precision double")
    return start.unionByName(pts)


def log_loss(df: DataFrame, label: str = "label", prob: str = "prob", eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return df.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))


def brier_score(df: DataFrame, label: str = "label", prob: str = "prob") -> DataFrame:
    return df.agg(F.avg(F.pow(F.col(prob).cast("double") - F.col(label).cast("double"), 2)).alias("brier"))


def regression_metrics(df: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    e = F.col(y).cast("double") - F.col(pred).cast("double")
    a = df.agg(
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(y).cast("double")).alias("_vp"), F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col(y).cast("double")), F.lit(EPS))).alias("mape"),
    )
    sst = F.col("_vp") * F.col("_n")
    return a.select("mae", "mse", F.sqrt("mse").alias("rmse"),
                    F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"), "mape")


def pinball_loss(df: DataFrame, y: str = "y", pred: str = "pred", q: float = 0.9) -> DataFrame:
    e = F.col(y).cast("double") - F.col(pred).cast("double")
    return df.agg(F.avg(F.greatest(F.lit(q) * e, F.lit(q - 1) * e)).alias("pinball"))


def ranked_lists(df: DataFrame, list_col: str, score: str, tie: str, rel: str) -> DataFrame:
    """Rank within each list (1 = highest score, ties by ``tie``) and the running relevant count.

    Both are prefix sums per list over score blocks, so a list that holds a
    large share of all rows is spread over as many tasks as it has blocks.
    """
    staged = df.select(
        list_col, F.col(rel).cast("double").alias("rel"), F.col(score).cast("double").alias("_s"),
        F.col(tie).alias("_tie"), (-F.col(score).cast("double")).alias("_neg"),
    )
    staged = with_value_blocks(staged, "_neg")
    out = prefix_sums(staged, [list_col], "_blk", [F.col("_s").desc(), F.col("_tie").asc()],
                      {"rank": F.lit(1).cast("long"), "hits": F.col("rel")})
    return out.drop("_neg", "_blk")


def ranking_metrics_at_k(df: DataFrame, list_col: str, score: str, tie: str, rel: str, k: int = 5) -> DataFrame:
    """Per list: precision@k, recall@k, AP, AP@k, DCG@k (exp2 gains) and NDCG@k."""
    r = ranked_lists(df, list_col, score, tie, rel)
    top = F.col("rank") <= k
    relevant = F.col("rel") > 0
    per = r.groupBy(list_col).agg(
        F.count(F.lit(1)).alias("_len"),
        F.sum(F.when(top, F.col("rel")).otherwise(0.0)).alias("_hits_k"),
        F.sum("rel").alias("_rel_all"),
        F.sum(F.when(relevant, F.col("hits") / F.col("rank")).otherwise(0.0)).alias("_ap_sum"),
        F.sum(F.when(relevant & top, F.col("hits") / F.col("rank")).otherwise(0.0)).alias("_apk_sum"),
        F.sum(F.when(top, (F.pow(F.lit(2.0), F.col("rel")) - 1) / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias("dcg_at_k"),
    )
    ideal_w = Window.partitionBy(list_col).orderBy(F.col("rel").desc())
    ideal = r.select(list_col, "rel", F.row_number().over(ideal_w).alias("_irank")).where(F.col("_irank") <= k).groupBy(list_col).agg(
        F.sum((F.pow(F.lit(2.0), F.col("rel")) - 1) / F.log2(F.col("_irank") + 1)).alias("_idcg"))
    out = per.join(ideal, list_col, "left")
    return out.select(
        list_col,
        (F.col("_hits_k") / F.least(F.lit(k), F.col("_len"))).alias("precision_at_k"),
        F.when(F.col("_rel_all") > 0, F.col("_hits_k") / F.col("_rel_all")).otherwise(0.0).alias("recall_at_k"),
        (F.col("_ap_sum") / F.greatest(F.lit(1.0), F.col("_rel_all"))).alias("ap"),
        (F.col("_apk_sum") / F.greatest(F.lit(1.0), F.col("_hits_k"))).alias("ap_at_k"),
        "dcg_at_k",
        F.when(F.col("_idcg") > 0, F.col("dcg_at_k") / F.col("_idcg")).otherwise(0.0).alias("ndcg_at_k"),
    )


def map_at_k(df: DataFrame, list_col: str, score: str, tie: str, rel: str, k: int = 5) -> DataFrame:
    """Mean AP@k over lists, normalised by hits inside the top k; 0 when there is no list.

    Only the top k of each list is ranked, which Spark plans as a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(list_col).orderBy(F.col(score).desc(), F.col(tie).asc())
    top = df.select(list_col, F.col(rel).cast("double").alias("rel"), F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    top = top.withColumn("hits", F.sum("rel").over(Window.partitionBy(list_col).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))
    per = top.groupBy(list_col).agg(
        (F.sum(F.when(F.col("rel") > 0, F.col("hits") / F.col("rank")).otherwise(0.0)) / F.greatest(F.lit(1.0), F.sum("rel"))).alias("apk"))
    return per.agg(F.count(F.lit(1)).alias("n_lists"), F.coalesce(F.avg("apk"), F.lit(0.0)).alias("map_at_k"))


def _first_rows_sum(rows: DataFrame, order_cols: list[str], descending: bool, value: str, r: int) -> float:
    """Sum of ``value`` over the first r rows ordered by ``order_cols`` (all ascending or all descending).

    Rows are ranked by a distributed prefix count over blocks of the leading
    column, so no task orders the whole set.
    """
    if r <= 0:
        return 0.0
    direction = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    lead = F.col(order_cols[0]).cast("double")
    staged = with_value_blocks(rows.withColumn("_lead", -lead if descending else lead), "_lead").withColumn("_key", F.lit(0))
    ranked = prefix_sums(staged, ["_key"], "_blk", [direction(c) for c in order_cols], {"_rank": F.lit(1).cast("long")})
    return ranked.where(F.col("_rank") <= r).agg(F.sum(value)).first()[0] or 0.0


def _extreme_sum(d: DataFrame, per_value: DataFrame, uplift: str, outcome: str, order_ties: list[str], n: int,
                 top: bool) -> float:
    """Outcome sum of the first n rows ranked by uplift (descending for the top, ascending for the bottom).

    Whole distinct uplift values are taken from a cumulative count over the
    per-value table; only the boundary value's tied rows are ordered by the
    tie columns (ascending at the top, descending at the bottom, so that the
    bottom is the tail of the top-down ranking).
    """
    staged = per_value.withColumn("_o", -F.col("_u") if top else F.col("_u"))
    staged = with_value_blocks(staged, "_o").withColumn("_key", F.lit(0))
    cum = prefix_sums(staged, ["_key"], "_blk", [F.col("_o").asc()], {"_cum": F.col("_c"), "_cs": F.col("_s")})
    b = cum.where(F.col("_cum") >= n).orderBy("_o").limit(1).first()
    before_n, before_sum = b["_cum"] - b["_c"], b["_cs"] - b["_s"]
    ties = d.where(F.col("_uv") == F.lit(b["_u"]))
    return before_sum + _first_rows_sum(ties, order_ties, not top, "_y", n - before_n)


def uplift_at_k(df: DataFrame, uplift: str, outcome: str, order_ties: list[str], k: float = 0.3) -> DataFrame:
    """Mean outcome of the top n minus the bottom n rows by uplift, n = max(1, floor(N k)); overall mean if N < 2n.

    Rows are ranked by uplift descending, ties by ``order_ties`` ascending.
    The tails are found from counts per distinct uplift value, so only the
    rows tied at each tail's boundary value are ever ordered.
    """
    d = df.where(F.col(uplift).isNotNull() & F.col(outcome).isNotNull()).select(
        *order_ties, F.col(uplift).cast("double").alias("_uv"), F.col(outcome).cast("double").alias("_y"))
    per_value = d.groupBy(F.col("_uv").alias("_u")).agg(F.count(F.lit(1)).alias("_c"), F.sum("_y").alias("_s")).cache()
    stats = first_row(per_value.agg(F.sum("_c").alias("n"), F.sum("_s").alias("s")))
    big_n = int(stats.get("n") or 0)
    n = max(1, math.floor(big_n * k))
    spark = df.sparkSession
    if big_n < 2 * n:
        mean = stats["s"] / big_n if big_n else None
        per_value.unpersist()
        return spark.createDataFrame([(big_n, n, mean)], "n_rows bigint, n bigint, uplift_at_k double")
    top = _extreme_sum(d, per_value, uplift, outcome, order_ties, n, top=True)
    bottom = _extreme_sum(d, per_value, uplift, outcome, order_ties, n, top=False)
    per_value.unpersist()
    return spark.createDataFrame([(big_n, n, (top - bottom) / n)], "n_rows bigint, n bigint, uplift_at_k double")


def qini_approx(df: DataFrame, uplift: str, treated: str, outcome: str, bins: int = 10) -> DataFrame:
    """Approximate Qini area: per ascending uplift bucket, treated mean minus overall mean (0 if no treated), trapezoid area.

    Buckets come from exact percentile edges of the average percent rank of
    the uplift score (ties share a rank); duplicate edges are dropped. Ranks
    and edges come from counts per distinct score with a distributed
    cumulative sum.
    """
    d = df.where(F.col(uplift).isNotNull() & F.col(outcome).isNotNull())
    total = d.count()
    if total == 0:
        return df.sparkSession.createDataFrame([(0, 0.0)], "n_buckets int, qini_area double")
    # Average percent rank of a tied group: (rows below + (group size + 1) / 2) / N.
    cum = running_counts(d, uplift).withColumn("_pr", (F.col("upto") - F.col("n") + (F.col("n") + 1) / 2.0) / F.lit(float(total))).cache()
    qs = [i / bins for i in range(bins + 1)]
    edges = sorted(set(values_at(cum, "_pr", total, qs)))
    if len(edges) < 2:
        cum.unpersist()
        return df.sparkSession.createDataFrame([(0, 0.0)], "n_buckets int, qini_area double")
    inner = edges[1:-1]
    # The rank rises with the score, so each edge is a lowest score of the bucket above it.
    limits = first_row(cum.agg(*[F.min(F.when(F.col("_pr") > F.lit(e), F.col("value"))).alias(f"b{i}") for i, e in enumerate(inner)])) if inner else {}
    b = sum((F.when(F.col(uplift) >= F.lit(x), 1).otherwise(0) for x in limits.values() if x is not None), F.lit(0))
    overall = first_row(d.agg(F.avg(F.col(outcome).cast("double")).alias("m")))["m"]
    per = d.groupBy(b.alias("bucket")).agg(
        F.avg(F.when(F.col(treated) == 1, F.col(outcome).cast("double"))).alias("_tm"),
        F.count(F.lit(1)).alias("_n"),
    ).orderBy("bucket").collect()
    cum.unpersist()
    vals = [(r["_tm"] - overall) if r["_tm"] is not None else 0.0 for r in per]
    area = float(np.trapezoid(vals)) if len(vals) > 1 else 0.0
    return df.sparkSession.createDataFrame([(len(vals), area)], "n_buckets int, qini_area double")


def _points(df: DataFrame, features: list[str], cluster: str) -> DataFrame:
    return df.select(F.col(cluster).alias("_k"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(features)])


def cluster_quality(df: DataFrame, features: list[str], cluster: str) -> DataFrame:
    """Silhouette, Davies-Bouldin and Calinski-Harabasz with Euclidean distance.

    One row with n_points and n_clusters; the scores are null with fewer than
    two clusters or as many clusters as points. Davies-Bouldin and
    Calinski-Harabasz come from per-cluster sums. The silhouette needs every
    pairwise distance: equal points are counted once with their number, and
    tiles of points meet in pairs, each pair of tiles in one task.
    """
    dims = len(features)
    xs = [f"_x{i}" for i in range(dims)]
    pts = _points(df, features, cluster)
    cents = pts.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"), *[F.avg(x).alias(f"_c{i}") for i, x in enumerate(xs)])
    cent_rows = cents.collect()
    k = len(cent_rows)
    n = sum(r["_n"] for r in cent_rows)
    spark = df.sparkSession
    if k < 2 or n <= k:
        return spark.createDataFrame([(n, k, None, None, None)], "n_points bigint, n_clusters bigint, silhouette double, davies_bouldin double, calinski_harabasz double")
    cmap = {r["_k"]: np.array([r[f"_c{i}"] for i in range(dims)]) for r in cent_rows}
    sizes = {r["_k"]: r["_n"] for r in cent_rows}
    cdf = spark.createDataFrame([(key, *map(float, v)) for key, v in cmap.items()],
                                T.StructType([T.StructField("_k", pts.schema["_k"].dataType)] +
                                             [T.StructField(f"_c{i}", T.DoubleType()) for i in range(dims)]))
    j = pts.join(F.broadcast(cdf), "_k")
    sq = sum(((F.col(x) - F.col(f"_c{i}")) ** 2 for i, x in enumerate(xs)), F.lit(0.0))
    within = j.groupBy("_k").agg(F.avg(F.sqrt(sq)).alias("s"), F.sum(sq).alias("w")).collect()
    s = {r["_k"]: r["s"] for r in within}
    wss = sum(r["w"] for r in within)
    overall = sum(cmap[c] * sizes[c] for c in cmap) / n
    bss = sum(sizes[c] * float(np.sum((cmap[c] - overall) ** 2)) for c in cmap)
    keys = list(cmap)
    db = 0.0
    for a in keys:
        worst = 0.0
        for b in keys:
            if a == b:
                continue
            d = float(np.sqrt(np.sum((cmap[a] - cmap[b]) ** 2)))
            worst = max(worst, (s[a] + s[b]) / d if d > 0 else float("inf"))
        db += worst
    db /= k
    ch = (bss / (k - 1)) / (wss / (n - k)) if wss > 0 else None
    sil = _silhouette(pts, xs, keys, sizes)
    return spark.createDataFrame([(n, k, sil, db, ch)], "n_points bigint, n_clusters bigint, silhouette double, davies_bouldin double, calinski_harabasz double")


#: Distinct points of a tile, on average, and of the largest tiles; a task holds two tiles and the distances of a few points at a time.
TILE, LARGEST_TILE = 2_000, 20_000
#: Tiles that give every core pairs to work on. Each point is sent once per tile, so more are made only when tiles get too large.
TILES = 16


def tile_count(points: int) -> int:
    return max(math.ceil(points / LARGEST_TILE), min(math.ceil(points / TILE), TILES))


def _silhouette(pts: DataFrame, xs: list[str], keys: list, sizes: dict) -> float:
    place = F.array_position(F.array(*map(F.lit, keys)), F.col("_k")).cast("int") - 1
    distinct = stored(pts.groupBy(place.alias("_c"), *xs).agg(F.count(F.lit(1)).cast("double").alias("_w")).withColumn(
        "_id", F.monotonically_increasing_id()))
    tiles = tile_count(distinct.count())
    tiled = distinct.withColumn("_tile", F.pmod(F.xxhash64("_id"), F.lit(tiles)))
    every = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    left, right = tiled.withColumn("_other", every), tiled.withColumnRenamed("_tile", "_other").withColumn("_tile", every)

    def distances(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        """Sum of the distances of each point in ``a`` to the points in ``b``, by cluster."""
        ours, theirs = a[xs].to_numpy(np.float64), b[xs].to_numpy(np.float64)
        by_cluster = np.zeros((len(b), len(keys)))
        by_cluster[np.arange(len(b)), b["_c"]] = b["_w"]
        few = max(1, 32 * TILE // max(len(theirs), TILE))
        sums = [np.sqrt(((ours[k:k + few, None] - theirs[None]) ** 2).sum(axis=2)) @ by_cluster for k in range(0, len(ours), few)]
        out = pd.DataFrame(np.concatenate(sums) if sums else np.zeros((0, len(keys))), columns=[f"_s{i}" for i in range(len(keys))])
        return pd.concat([a[["_id", "_c", "_w"]].reset_index(drop=True), out], axis=1)

    columns = [f"_s{i}" for i in range(len(keys))]
    pairs = left.groupBy("_tile", "_other").cogroup(right.groupBy("_tile", "_other")).applyInPandas(
        distances, "_id bigint, _c int, _w double, " + ", ".join(f"{c} double" for c in columns))
    sums = pairs.groupBy("_id", "_c", "_w").agg(*[F.sum(c).alias(c) for c in columns])
    n = F.array(*[F.lit(float(sizes[k])) for k in keys])
    own_n = F.get(n, F.col("_c"))
    means = F.transform(F.arrays_zip(F.array(*columns).alias("s"), n.alias("n")), lambda x, i: F.when(i != F.col("_c"), x["s"] / x["n"]))
    near = sums.select("_w", own_n.alias("n"), F.try_divide(F.get(F.array(*columns), F.col("_c")), own_n - 1).alias("a"), F.array_min(means).alias("b"))
    value = F.when(F.col("n") > 1, F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))).otherwise(0.0)
    return near.agg(F.sum(value * F.col("_w")) / F.sum("_w")).first()[0]
