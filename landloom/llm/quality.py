"""Classify documents by their perplexity under an n-gram model trained on trusted text.

Perplexity varies by language, so each language has its own threshold. A document is rejected if its
perplexity exceeds a high quantile of the held-out trusted text. Thresholds are computed only from
trusted text, so the amount of low-quality data does not affect them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from landloom.llm.joins import join_group_stats, join_ids
from landloom.llm.kneser_ney import compute_perplexities, train_model
from landloom.operators.lineage import scratch_table

TRUSTED_QUANTILE = 0.995
# A language with fewer distinct held-out texts uses the higher of its own and the pooled quantile.
MIN_HELD_OUT = 10
# Hold out one in this many trusted texts. Splitting by text hash keeps duplicates together.
HOLDOUT_MODULUS = 8

# Quantiles are computed from an exact histogram of log-perplexities, rounded up to this bin width.
_LOG_PERPLEXITY_BIN_WIDTH = 0.01


def _perplexity_bin() -> Column:
    return ceil(col("log_perplexity") / _LOG_PERPLEXITY_BIN_WIDTH)


def _compute_thresholds(scored_df: DataFrame, quantile: float) -> DataFrame:
    """Return each language's highest accepted bin (``step``), or null if trusted text is lacking."""
    role = col("role")
    score = col("log_perplexity")
    histogram_df = scored_df.groupBy(
        col("lang").alias("key"), _perplexity_bin().alias("step")
    ).agg(
        count("*").alias("n_rows"),
        count(when(role != "unlabelled", score)).alias("trusted"),
        # Duplicate texts have the same score, so they are counted once.
        count_distinct(when(role == "held_out", score)).alias("held_out"),
    )

    def mark_quantile_bins(counts_df):
        window = Window.partitionBy("key")
        held_out = F.sum("held_out")
        cumulative = held_out.over(window.orderBy("step"))
        total = held_out.over(window)
        reaches_quantile = (total > 0) & (cumulative >= quantile * total)
        return counts_df.withColumn("reached", when(reaches_quantile, col("step")))

    pooled_df = (
        histogram_df.filter("held_out > 0")
        .groupBy("step")
        .agg(F.sum("held_out").alias("held_out"))
    )
    pooled_df = mark_quantile_bins(pooled_df.withColumn("key", lit(0))).agg(
        F.min("reached").alias("pooled")
    )
    sums = (F.sum(name).alias(name) for name in ("n_rows", "trusted", "held_out"))
    lang_stats_df = (
        mark_quantile_bins(histogram_df)
        .groupBy("key")
        .agg(F.min("reached").alias("own"), *sums)
    )
    threshold = when(col("held_out") >= MIN_HELD_OUT, col("own"))
    threshold = threshold.when(col("trusted") > 0, greatest("own", "pooled"))
    return lang_stats_df.crossJoin(broadcast(pooled_df)).select(
        "key", "n_rows", threshold.alias("step")
    )


def classify_quality(
    docs: DataFrame, trusted_df: DataFrame, trusted_quantile: float = TRUSTED_QUANTILE
) -> DataFrame:
    """Return each document's ``perplexity``, its language's ``max_perplexity``, and ``kept``.

    ``trusted_df`` holds the IDs of known high-quality documents. The ``role`` column marks each
    document as ``training``, ``held_out`` or ``unlabelled``. A null ``lang`` is treated as a
    separate language. A language with little held-out text uses the higher of its own threshold and
    the one pooled over all languages. A language with no trusted text is unknown to the model, so
    it has no threshold and its documents are kept. A document with no words or a null ID has no
    perplexity and is rejected. Rows with the same ID get the same perplexity.
    """
    is_held_out = pmod(xxhash64("text"), lit(HOLDOUT_MODULUS)) == 0
    role = when(col("trusted").isNull(), "unlabelled").when(is_held_out, "held_out")
    labelled_df = join_ids(
        docs.select("doc_id", "lang", "text"), trusted_df, "left", "trusted"
    )
    labelled_df = labelled_df.withColumn("role", role.otherwise("training"))
    model = train_model(labelled_df.filter("role = 'training'"))
    scored_df = labelled_df.drop("text", "trusted").join(
        compute_perplexities(docs, model), "doc_id", "left"
    )
    scored_df = scratch_table(scored_df.fillna({"n_words": 0}))
    thresholds_df = _compute_thresholds(scored_df, trusted_quantile)
    within_threshold = coalesce(_perplexity_bin() <= col("limit.step"), lit(True))
    return join_group_stats(scored_df, col("lang"), thresholds_df, "limit").select(
        *scored_df.drop("log_perplexity").columns,
        exp(col("limit.step") * _LOG_PERPLEXITY_BIN_WIDTH).alias("max_perplexity"),
        (col("perplexity").isNotNull() & within_threshold).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that pass ``classify_quality``."""
    rejected_df = classify_quality(docs, trusted_df).filter("NOT kept").select("doc_id")
    return join_ids(docs.filter(col("doc_id").isNotNull()), rejected_df, "left_anti")
