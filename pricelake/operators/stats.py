"""Price statistics: pairwise correlation, histograms, kernel densities and clusters.

Correlation is computed from pairwise moment sums (a masked Gram matrix), so it never
joins a timestamp's prices with each other. Commodities are split into blocks; each row
is sent once to every block pair that contains its block, and one Arrow-batched task per
block pair builds its dense matrices with NumPy and returns all of its pairs, finished.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.components import connected_components
from pricelake.session import shared_dir

# Ship this module's task functions by value, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest block, and cells of one matrix of prices (timestamps by commodities): they bound a task's memory.
BLOCK, CELLS = 1024, 8_000_000

_PAIRS = "i INT, j INT, n_shared BIGINT, corr DOUBLE"


def _is_constant(x: np.ndarray, m: np.ndarray, other: np.ndarray, n: np.ndarray, variance: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Whether each column of ``x`` keeps one value where a column of ``other`` is present too.

    Only pairs whose variance is within rounding of zero are looked at value by value.
    """
    constant = np.zeros(n.shape, dtype=bool)
    doubtful = (n >= 2) & (variance <= 1e-9 * squares)
    for i in np.flatnonzero(doubtful.any(axis=1)):
        js, rows = np.flatnonzero(doubtful[i]), m[:, i] > 0
        shared, value = other[rows][:, js] > 0, x[rows, i][:, None]
        constant[i, js] = np.where(shared, value, np.inf).min(axis=0) == np.where(shared, value, -np.inf).max(axis=0)
    return constant


def _block_correlations(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Correlation and shared timestamps of every commodity of one block with every one of another."""
    times, at = np.unique(pdf["ts"].to_numpy(), return_inverse=True)
    blk, idx, price = pdf["blk"].to_numpy(), pdf["idx"].to_numpy(), pdf["x"].to_numpy()

    def matrices(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = blk == block
        ids, column = np.unique(idx[own], return_inverse=True)
        x, m = np.zeros((len(times), len(ids))), np.zeros((len(times), len(ids)))
        x[at[own], column], m[at[own], column] = price[own], 1.0
        return ids, x, m

    a, xa, ma = matrices(key[0])
    b, xb, mb = (a, xa, ma) if key[0] == key[1] else matrices(key[1])
    n, sa, sb = ma.T @ mb, xa.T @ mb, ma.T @ xb
    saa, sbb = (xa * xa).T @ mb, ma.T @ (xb * xb)
    count = np.maximum(n, 1)
    va, vb = saa - sa * sa / count, sbb - sb * sb / count
    flat = _is_constant(xa, ma, mb, n, va, saa) | _is_constant(xb, mb, ma, n.T, vb.T, sbb.T).T
    defined = (n >= 2) & ~flat & (va > 0) & (vb > 0)
    spread = np.sqrt(np.where(defined, va * vb, 1.0))
    corr = np.where(defined, np.clip((xa.T @ xb - sa * sb / count) / spread, -1.0, 1.0), np.nan)
    i, j = np.repeat(a, len(b)), np.tile(b, len(a))
    pairs = pd.DataFrame({"i": i, "j": j, "n_shared": n.ravel().astype("int64"), "corr": corr.ravel()})
    return pairs if key[0] == key[1] else pd.concat([pairs, pairs.rename(columns={"i": "j", "j": "i"})[["i", "j", "n_shared", "corr"]]])


def price_correlation(history: DataFrame, block_size: int | None = None) -> DataFrame:
    """Pearson correlation of price levels for every ordered pair of commodities.

    ``n_shared`` counts timestamps where both have a price; ``corr`` is null when fewer
    than two are shared or either series is constant over them. Every pair appears.
    Prices are centred on each commodity's mean first, which keeps the moment sums
    well conditioned. Only prices are shuffled, never pairs, whose number grows with the
    square of the commodities.
    """
    prices = history.groupBy("commodity_name", F.col("full_timestamp").alias("ts")).agg(
        F.avg(F.col("price_usd").cast("double")).alias("x")
    )
    # One row per commodity: bounded by the number of commodities, so one ordered window.
    names = prices.groupBy("commodity_name").agg(F.avg("x").alias("center"))
    names = names.withColumn("idx", (F.row_number().over(Window.orderBy("commodity_name")) - 1).cast("int"))
    names = names.cache()
    k = names.count()
    if block_size is None:
        instants = history.agg(F.approx_count_distinct("full_timestamp")).first()[0]
        block_size = max(16, min(BLOCK, CELLS // max(instants, 1), math.ceil(k / 8)))
    blocks = max(1, math.ceil(k / block_size))

    rows = prices.join(names.select("commodity_name", "idx", "center"), "commodity_name").select(
        "ts", "idx", (F.col("x") - F.col("center")).alias("x"), F.floor(F.col("idx") / block_size).cast("int").alias("blk")
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    routed = rows.select("*", other).select(
        "ts", "idx", "x", "blk", F.least("blk", "other").alias("bi"), F.greatest("blk", "other").alias("bj")
    )
    # a set number of tasks: little data makes much work here
    spread = routed.repartition(min(blocks * (blocks + 1) // 2, 10_000), "bi", "bj")
    pairs = spread.groupBy("bi", "bj").applyInPandas(_block_correlations, _PAIRS)
    a = names.select(F.col("idx").alias("i"), F.col("commodity_name").alias("commodity_a"))
    b = names.select(F.col("idx").alias("j"), F.col("commodity_name").alias("commodity_b"))
    return pairs.join(a, "i").join(b, "j").select("commodity_a", "commodity_b", "n_shared", "corr")


def _price_ranges(history: DataFrame, bins: int) -> DataFrame:
    p = F.col("price_usd").cast("double")
    r = history.groupBy("commodity_name").agg(F.min(p).alias("lo"), F.max(p).alias("hi"), F.count(F.lit(1)).alias("n"))
    same = F.col("lo") == F.col("hi")
    return r.select(
        "commodity_name",
        "n",
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))


def price_histogram(history: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of each commodity's prices in equal-width bins over its own range.

    A bin is [start, end) in double arithmetic and the last bin also holds the maximum;
    the estimated bin is corrected against those exact edges. Empty bins appear with 0.
    """
    ranges = _price_ranges(history, bins)
    p = F.col("price_usd").cast("double")
    lo, w = F.col("lo"), F.col("w")
    est = (F.floor((p - lo) / w) + 1).cast("int")

    def start(k):
        return lo + (k - 1).cast("double") * w

    def end(k):
        return lo + k.cast("double") * w

    fixed = F.when(p < start(est), est - 1).when((est < bins) & (p >= end(est)), est + 1).otherwise(est)
    binned = history.join(ranges, "commodity_name").select(
        "commodity_name", F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin")
    )
    counts = binned.groupBy("commodity_name", "bin").count()
    grid = ranges.select(
        "commodity_name", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, ["commodity_name", "bin"], "left").select(
        "commodity_name",
        "bin",
        (F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("w")).alias("bin_start"),
        F.when(F.col("bin") == bins, F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin").cast("double") * F.col("w"))
        .alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def price_density(history: DataFrame, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density of each commodity's prices on the histogram's count scale.

    Bandwidth ``s * n^(-1/5)`` (Scott's rule); ``points`` evenly spaced from min to max.
    Repeated prices are counted once with a weight, then each distinct price meets its
    commodity's grid points through a bounded ``explode``.
    """
    p = F.col("price_usd").cast("double")
    stats = history.groupBy("commodity_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(p).alias("s"), F.min(p).alias("lo"), F.max(p).alias("hi")
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    weights = history.groupBy("commodity_name", p.alias("price")).agg(F.count(F.lit(1)).alias("weight"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = weights.join(stats, "commodity_name").select(
        "commodity_name",
        "price",
        "weight",
        "n",
        "h",
        "lo",
        "hi",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
    ).withColumn(
        "x",
        F.when(F.col("point") == points, F.col("hi")).otherwise(
            F.col("lo") + (F.col("point") - 1).cast("double") * step
        ),
    )
    z = (F.col("x") - F.col("price")) / F.col("h")
    kernel = F.col("weight") * F.exp(-(z * z) / 2.0)
    summed = grid.groupBy("commodity_name", "point").agg(
        F.sum(kernel).alias("k"), F.first("x").alias("x"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
    )
    scale = F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    dens = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))) * scale
    return summed.select("commodity_name", F.col("point").cast("int"), F.col("x").alias("price"), dens.alias("density"))


def correlation_clusters(correlations: DataFrame, threshold: float = 0.9, min_shared: int = 10) -> DataFrame:
    """Groups of commodities linked by strong positive correlation.

    Two commodities are linked when they share at least ``min_shared`` timestamps and
    their correlation is at least ``threshold``; clusters are the connected components of
    the links, however long their chains. The cluster is named after its alphabetically
    first member.
    """
    a, b = F.col("commodity_a"), F.col("commodity_b")
    linked = (a < b) & (F.col("n_shared") >= min_shared) & (F.col("corr") >= threshold)
    shared_dir(correlations.sparkSession)
    # every name stands on the diagonal or in a link, so one pass over all pairs finds both
    kept = correlations.where(linked | (a == b)).select(a.alias("a"), b.alias("b")).checkpoint()
    names = kept.select(F.explode(F.array("a", "b")).alias("commodity_name")).distinct()
    links = kept.where("a < b")
    found = connected_components(links).withColumnRenamed("node", "commodity_name")
    labels = names.join(found, "commodity_name", "left").select(
        "commodity_name", F.coalesce("component", "commodity_name").alias("cluster")
    )
    size = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(size, "cluster").select("commodity_name", "cluster", F.col("cluster_size").cast("bigint"))
