"""Cross-fitted models built from grouped counts and means.

Rows are assigned to folds by a hash of their ``id``, and each row is scored using out-of-fold
statistics only. Every row therefore gets a prediction without target leakage, and the error over
the labelled rows is a held-out error. Training is one aggregation and scoring is one join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    collect_list,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from landloom.operators.lineage import checkpoint_with_metrics
from landloom.operators.sizing import checkpoint_with_join_hint

NUM_FOLDS = 10
MIN_LABELS = 10

_GROUP_KEY = ["level", "group"]


def _with_feature_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    fold = pmod(xxhash64("id"), lit(NUM_FOLDS)).cast("int").alias("fold")
    return df.withColumn("profile", struct(fold, *features))


def _expand_to_training_folds(stats_df: DataFrame) -> DataFrame:
    """Replicate each profile's statistics to every fold except its own."""
    other_folds = array_remove(lit(list(range(NUM_FOLDS))), col("profile.fold"))
    replicated_df = stats_df.filter("n > 0").withColumn("fold", explode(other_folds))
    return replicated_df.withColumn(
        "profile", col("profile").withField("fold", col("fold"))
    )


def _explode_group_levels(levels: Sequence[Sequence[str]]) -> Column:
    """Explode a profile into (level, group) rows, giving its group key at each level."""
    group_keys = (
        struct(*(f"profile.{name}" for name in ("fold", *level))) for level in levels
    )
    return posexplode(array(*map(to_json, group_keys))).alias(*_GROUP_KEY)


def _join_predictions(
    df: DataFrame, model_df: DataFrame, n_labels: int | None
) -> DataFrame:
    model_df = (
        checkpoint_with_join_hint(model_df)
        if (n_labels or 0) >= MIN_LABELS
        else model_df.limit(0)
    )
    return df.join(model_df, "profile", "left").drop("profile")


def predict_smoothed_means(
    df: DataFrame, features: Sequence[str], target: str, prior_rows: Sequence[float]
) -> DataFrame:
    """Add ``predicted``: the hierarchical target mean, with each group shrunk towards its parent.

    Rows are grouped by the first feature, the first two, and so on. At each level the parent
    estimate has the weight of ``prior_rows`` rows. With too few labels, the prediction is null.
    """
    df = _with_feature_profile(df, features)
    stats_df = df.groupBy("profile").agg(
        count(target).alias("n"), F.sum(target).alias("total")
    )
    stats_df, metrics = checkpoint_with_metrics(stats_df, labels=F.sum("n"))
    levels = [features[:depth] for depth in range(len(features) + 1)]
    training_df = _expand_to_training_folds(stats_df).select(
        "n", "total", _explode_group_levels(levels)
    )
    training_df = training_df.groupBy(*_GROUP_KEY).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )

    def shrink_mean(prior_mean, stats):
        prior_weight = lit([0.0, *map(float, prior_rows)])[stats["level"]]
        return (stats["total"] + prior_weight * prior_mean) / (
            stats["n"] + prior_weight
        )

    level_stats = sort_array(
        collect_list(when(isnotnull("n"), struct("level", "n", "total")))
    )
    model_df = (
        stats_df.select("profile", _explode_group_levels(levels))
        .join(training_df, _GROUP_KEY, "left")
        .groupBy("profile")
        .agg(aggregate(level_stats, lit(0.0), shrink_mean).alias("predicted"))
    )
    return _join_predictions(df, model_df, metrics["labels"])


def predict_naive_bayes(
    df: DataFrame, features: Sequence[str], label: str, smoothing: float = 2.0
) -> DataFrame:
    """Add ``predicted`` and its ``confidence`` from a categorical naive Bayes classifier.

    Each per-class feature distribution is smoothed with ``smoothing`` pseudo-counts from the
    overall distribution. With too few labels, both columns are null.
    """
    df = _with_feature_profile(df, features)
    stats_df = df.groupBy("profile", col(label).alias("label")).agg(
        count(label).alias("n")
    )
    stats_df, metrics = checkpoint_with_metrics(stats_df, labels=F.sum("n"))
    levels = [[], *([name] for name in features)]
    n = col("n")
    training_df = _expand_to_training_folds(stats_df).select(
        "fold", "label", "n", _explode_group_levels(levels)
    )
    training_df = training_df.groupBy("fold", *_GROUP_KEY, "label").agg(
        F.sum("n").alias("n")
    )
    group_total, fold_total = (
        F.sum(n).over(Window.partitionBy("level", key)) for key in ("group", "fold")
    )
    # Scores are relative to a class with a zero count for the value, so such classes need no row.
    log_score = when(col("level") == 0, log(n) - len(features) * log(n + smoothing))
    log_score = log_score.otherwise(log1p(n / (smoothing * group_total / fold_total)))
    scores_df = (
        stats_df.dropDuplicates(["profile"])
        .select("profile", _explode_group_levels(levels))
        .join(
            training_df.select(*_GROUP_KEY, "label", log_score.alias("evidence")),
            _GROUP_KEY,
        )
        .groupBy("profile", "label")
        .agg(exp(F.round(F.sum("evidence"), 9)).alias("odds"))
    )
    model_df = scores_df.groupBy("profile").agg(
        F.max(struct("odds", "label"))["label"].alias("predicted"),
        (F.max("odds") / F.sum("odds")).alias("confidence"),
    )
    return _join_predictions(df, model_df, metrics["labels"])
