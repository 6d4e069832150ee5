"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions only.

A text is a bag of lower-cased words, each weighted by its count. For every sample, each term draws
r and c from Gamma(2, 1) and an offset from Uniform(0, 1), all from a hash of the term:

    level = floor(ln(weight) / r + offset)
    score = c / exp(r * (level - offset + 1))

The sample is the (term, level) with the lowest score. Two texts agree on it with a probability of
sum(min(weights)) / sum(max(weights)), their generalised Jaccard similarity.

The draws come from four uniform variates: r = -ln(u1 u2), c = -ln(u3 u4) and offset = -ln(u1) / r,
which is uniform and independent of r. The score is then c u2 (u1 u2) ** level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    inline_outer,
    least,
    length,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from landloom.llm.columns import let, words

NUM_SAMPLES = 64
# With this many digits, different samples collide with a probability of about 1 in 16 million.
HEX_DIGITS_PER_SAMPLE = 6

_LABEL_BITS = 4 * HEX_DIGITS_PER_SAMPLE
# The minimum score is exponentially distributed with the text's total weight as its rate. It
# exceeds this multiple of its mean once in 500 million samples, far less often than labels collide.
_SCORE_LIMIT = 20.0


def _weighted_terms(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys, term, weight, total) per distinct word, counted by sorting within each row."""
    tokens = let(
        words(lower("text")), lambda x: when(size(x) > 0, x).otherwise(lit([""]))
    )
    hashes, ends = col("hashes"), col("ends")

    def is_run_end(index):
        return ~hashes[index].eqNullSafe(get(hashes, index + 1))

    runs = arrays_zip(
        array_distinct(hashes).alias("term"),
        ends.alias("end"),
        F.slice(array_prepend(ends, -1), 1, size(ends)).alias("end_before"),
    )
    return (
        texts.withColumn(
            "hashes", sort_array(transform(tokens, lambda word: xxhash64(word)))
        )
        .withColumn("ends", F.filter(sequence(lit(0), size(hashes) - 1), is_run_end))
        .select(*keys, size(hashes).alias("total"), runs.alias("runs"))
        .select(*keys, "total", inline_outer("runs"))
        .selectExpr(*keys, "term", "end - end_before AS weight", "total")
    )


def _uniform_from_hash(bits: Column, field: int) -> Column:
    """Map one of the four 16-bit fields of a hash to a uniform value strictly between 0 and 1."""
    return (shiftrightunsigned(bits, 16 * field).bitwiseAND(0xFFFF) + 0.5) * 2.0**-16


def _draw_samples(terms: DataFrame, keys: Sequence[str], num_samples: int) -> DataFrame:
    """Return (keys, sample, draw) per candidate term. A draw packs the score above the label."""
    bits = xxhash64(col("term").bitwiseXOR(col("sample")))
    u1, u2, u3, u4 = (_uniform_from_hash(bits, field) for field in range(4))
    weight = col("weight")
    is_level_zero = weight * u2 < 1
    # Since c >= 1 - u3 * u4, most terms can be pruned without computing a logarithm.
    score_lower_bound = (1 - u3 * u4) * when(is_level_zero, u2).otherwise(
        u1 * u2 / weight
    )
    level = when(is_level_zero, 0).otherwise(floor(log(u1 / weight) / log(u1 * u2)))
    candidates = (
        terms.withColumn("sample", explode(sequence(lit(0), lit(num_samples - 1))))
        .filter(score_lower_bound * col("total") < _SCORE_LIMIT)
        .withColumn("level", level)
    )
    score = -log(u3 * u4) * u2 * F.pow(u1 * u2, "level")
    scaled_score = least(score * col("total") / _SCORE_LIMIT, lit(1.0)) * 2.0 ** (
        62 - _LABEL_BITS
    )
    label = shiftrightunsigned(xxhash64("term", "level", "sample"), 64 - _LABEL_BITS)
    draw = shiftleft(floor(scaled_score), _LABEL_BITS).bitwiseOR(label)
    return candidates.select(*keys, "sample", draw.alias("draw"))


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return each document's ``keys`` and ``fingerprint``, a string of hexadecimal samples.

    Terms are counted within each row and samples are aggregated map-side, so only one small row
    per document is shuffled. Texts that are null or contain no words all get the same
    fingerprint. Rows with equal keys, including null keys, are merged into one row using each
    term's maximum weight, so duplicate rows do not affect the result.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    terms = _weighted_terms(
        docs.select(*keys, "text").toDF(*key_cols, "text"), key_cols
    )
    min_draws = [
        expr(f"min(draw) FILTER (WHERE sample = {sample})")
        for sample in range(num_samples)
    ]
    draws_df = (
        _draw_samples(terms, key_cols, num_samples)
        .groupBy(*key_cols)
        .agg(array(*min_draws).alias("draws"))
    )

    def to_hex_label(draw):
        return F.right(
            lpad(F.hex(coalesce(draw, lit(0))), 16, "0"), lit(HEX_DIGITS_PER_SAMPLE)
        )

    fingerprint = lower(array_join(transform("draws", to_hex_label), ""))
    return draws_df.select(*key_cols, fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def split_samples(fingerprint):
        return regexp_extract_all(fingerprint, lit(f".{{{HEX_DIGITS_PER_SAMPLE}}}"), 0)

    matches = F.filter(
        zip_with(split_samples(left), split_samples(right), lambda a, b: a == b),
        lambda x: x,
    )
    return array_size(matches) * HEX_DIGITS_PER_SAMPLE / length(left)
