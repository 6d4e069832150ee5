"""Natural breaks (Jenks) classification on a logarithmic scale.

Breaks are optimized on a histogram aggregated in Spark. Class statistics are then computed from
all values.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, floor, lit, log10

from landloom.kernels.ragged import first_per_group, expand_ranges
from landloom.operators.lineage import checkpoint_with_metrics

FIRST_BINS = 8192
# Maximum number of bins refined per pass, and the number of sub-bins each is split into.
NARROWED_BINS, NARROWING = 4096, 8

_BIN_KEY = ["width", "bin"]


def _build_histogram(binned_df: DataFrame) -> pa.Table:
    """Return the sorted non-empty bins of ``log``, with the within-bin squared error as ``hidden``."""
    sse_sql = "sum(count * rest * rest) - pow(sum(count * rest), 2) / sum(count)"
    is_splittable_sql = "min(value) < max(value) AND width >= 1e-15"
    bins_df = (
        binned_df.withColumn("rest", expr("log - bin * width"))
        .groupBy(*_BIN_KEY)
        .agg(
            F.min("value").alias("low"),
            F.sum("count").alias("weight"),
            expr("sum(count * log) / sum(count) AS mean"),
            expr(f"if({is_splittable_sql}, greatest({sse_sql}, 0), NULL) AS hidden"),
        )
    )
    return bins_df.toArrow().sort_by("low")


def _add_optimal_class(cost, prefix_sums):
    """Extend ``cost`` by one class, returning (minimum error, last class start) for each end index.

    Uses divide-and-conquer optimization. The optimal start is non-decreasing in the end index, so
    solving the midpoint of a range first bounds the candidate starts for both halves.
    """
    n_bins = len(cost) - 1
    best_cost = np.full(n_bins + 1, np.inf)
    best_start = np.zeros(n_bins + 1, np.int64)
    min_end, max_end, min_start, max_start = np.array(
        [[1], [n_bins], [0], [n_bins - 1]]
    )
    while len(min_end):
        mid = (min_end + max_end) // 2
        range_idx, start = expand_ranges(min_start, np.minimum(max_start, mid - 1) + 1)
        n, total, sum_squares = prefix_sums[:, mid[range_idx]] - prefix_sums[:, start]
        candidate_cost = cost[start] + sum_squares - total * total / n
        best_idx = first_per_group(range_idx, candidate_cost)
        best_cost[mid], best_start[mid] = candidate_cost[best_idx], start[best_idx]
        halves = np.hstack(
            [
                [min_end, mid - 1, min_start, best_start[mid]],
                [mid + 1, max_end, best_start[mid], max_start],
            ]
        )
        min_end, max_end, min_start, max_start = halves[:, halves[0] <= halves[1]]
    return best_cost, best_start


def _find_optimal_breaks(weight, mean, n_classes):
    """Return (minimum squared error, first bin of each class) for sorted bins, by dynamic programming."""
    centred = mean - np.average(mean, weights=weight)
    prefix_sums = np.array(
        [np.append(0, np.cumsum(weight * centred**power)) for power in range(3)]
    )
    cost = np.append(0, np.full(len(weight), np.inf))
    starts = []
    for _ in range(n_classes):
        cost, start = _add_optimal_class(cost, prefix_sums)
        starts.append(start)
    breaks = [len(weight)]
    for start in reversed(starts):
        breaks.insert(0, start[breaks[0]])
    return max(cost[-1], 0.0), breaks[:-1]


def _find_class_lower_bounds(
    counts: DataFrame, span: float, n_classes: int, tolerance: float
) -> list:
    """Return the minimum value of each class.

    The bins with the largest within-bin error are refined until the total error is provably within
    a relative ``tolerance`` of the optimum, or no bin can be split further.
    """
    binned_df = counts.withColumn("width", lit((span or 1.0) / FIRST_BINS))
    while True:
        binned_df = binned_df.withColumn("bin", floor(col("log") / col("width")))
        bins = _build_histogram(binned_df)
        weight = bins["weight"].to_numpy()
        mean = bins["mean"].to_numpy()
        error, breaks = _find_optimal_breaks(weight, mean, min(n_classes, len(bins)))
        splittable_bins = bins.drop_null().sort_by([("hidden", "descending")])
        within_bin_error = splittable_bins["hidden"].to_numpy().sum()
        error_lower_bound = max(math.sqrt(error) - math.sqrt(within_bin_error), 0) ** 2
        converged = (
            len(bins) >= n_classes
            and error + within_bin_error <= (1 + tolerance) * error_lower_bound
        )
        if converged or not len(splittable_bins):
            return bins["low"].take(breaks).to_pylist()
        refine_df = counts.sparkSession.createDataFrame(
            splittable_bins.select(_BIN_KEY).slice(0, NARROWED_BINS)
        )
        refine_df = broadcast(
            refine_df.withColumn("narrower", col("width") / NARROWING)
        )
        binned_df = binned_df.join(refine_df, _BIN_KEY, "left")
        binned_df = binned_df.withColumn("width", coalesce("narrower", "width")).drop(
            "narrower"
        )


def classify_natural_breaks(
    rows: DataFrame, value: str, n_classes: int, tolerance: float = 0.01
) -> DataFrame:
    """Split positive values into contiguous classes with near-minimal squared error of their log10.

    Returns ``class_index``, ``low``, ``high``, ``count`` and the sum of squared errors, ``sse``.
    """
    counts = (
        rows.groupBy(col(value).alias("value"))
        .count()
        .withColumn("log", log10("value"))
    )
    counts, metrics = checkpoint_with_metrics(counts, span=F.max("log") - F.min("log"))
    lower_bounds = (
        [1]
        if metrics["span"] is None
        else _find_class_lower_bounds(counts, metrics["span"], n_classes, tolerance)
    )
    class_index = sum((col("value") >= bound).cast("int") for bound in lower_bounds) - 1
    # Offsetting by the class's lower bound keeps both sums small, avoiding catastrophic cancellation.
    log_offset = col("log") - log10(lit(lower_bounds)[col("class_index")])
    return (
        counts.withColumn("class_index", class_index)
        .withColumn("above", log_offset)
        .groupBy("class_index")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("count").alias("count"),
            expr(
                "sum(count * above * above) - pow(sum(count * above), 2) / sum(count) AS sse"
            ),
        )
    )
