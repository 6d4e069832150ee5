"""Quality rules for documents and for the hosts that they come from, in built-in functions only.

A host most of whose documents break a rule is unlikely to have written the others well. Its
failure rate is shrunk towards that of all hosts with a beta prior fitted to them, so a host is
neither condemned nor cleared by a handful of documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from landloom.llm.columns import WORD_PATTERN, let, words
from landloom.llm.joins import join_group_stats
from landloom.operators.lineage import scratch_table

# The condition under which a document breaks each rule.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "many_symbols": "4 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}
SYMBOL_PATTERN = "[#*$%&|<>]"
PHRASE_WORDS = 3


@dataclass(frozen=True)
class BetaPrior:
    """A failure rate and the number of documents that it counts for."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def _count_repeated_words(tokens: Column) -> Column:
    """How many words lie in a phrase that occurs twice. Phrases are compared by a 64-bit hash."""

    def phrase(start):
        phrase_hash = xxhash64(*(tokens[start + step] for step in range(PHRASE_WORDS)))
        return struct(phrase_hash.alias("hash"), start.alias("start"))

    def repeated_starts(ordered):
        def has_twin(each, at):
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (each["hash"] == before["hash"]) | (each["hash"] == after["hash"])

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts):
        def new_words(start, at):
            return least(start - get(starts, at - 1), lit(PHRASE_WORDS))

        return aggregate(
            transform(starts, new_words), lit(0), lambda total, n: total + n
        )

    phrases = transform(sequence(lit(0), size(tokens) - PHRASE_WORDS), phrase)
    count = let(let(sort_array(phrases), repeated_starts), covered)
    return when(size(tokens) > PHRASE_WORDS, count).otherwise(0)


def compute_document_stats(docs: DataFrame, host: Column) -> DataFrame:
    """``doc_id``, ``host`` and the counts that the rules look at. All are 0 for a null text."""
    text = coalesce("text", lit(""))
    parts = docs.select(
        "doc_id",
        host.alias("host"),
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
    }
    return parts.select(
        "doc_id", "host", *(n.cast("long").alias(x) for x, n in counts.items())
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial law to the ``n_failed`` of ``n_rows`` per host, by its moments.

    What the rates vary beyond chance is the correlation of documents within a host (Kleinman,
    1973). The prior counts for one document at least, and at most for all of them.
    """
    n = col("n_rows").cast("double")
    failed = col("n_failed").cast("double")
    sums = [
        F.count("*"),
        F.sum(n),
        F.sum(failed),
        F.sum(n * n),
        F.sum(failed * failed / n),
    ]
    count, total, failures, squared_sizes, squared_rates = hosts.agg(*sums).first()
    if not count:
        return BetaPrior(0.0, 1.0)
    mean = failures / total
    variance = mean * (1 - mean)
    beyond_chance = squared_rates - total * mean**2 - variance * (count - 1)
    at_full_correlation = variance * (total - squared_sizes / total - (count - 1))
    if beyond_chance <= 0 or at_full_correlation <= 0:
        return BetaPrior(mean, total)
    return BetaPrior(
        mean, min(max(at_full_correlation / beyond_chance - 1, 1.0), total)
    )


def classify_by_host(
    docs: DataFrame,
    host: Column,
    rules: dict[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """One row per document with its counts, its ``failed_rules`` and the verdict on its host.

    ``host_kept`` says that the host's shrunk ``host_failure_rate`` is at most the given one, and
    ``kept`` that, besides, the document breaks no rule. Documents with a null host are judged as
    one host. A null or empty text is too short. Repeated rows are counted and returned each time.
    """
    broken = array(
        *(when(expr(condition), lit(name)) for name, condition in rules.items())
    )
    measured = compute_document_stats(docs, host).withColumn(
        "failed_rules", array_compact(broken)
    )
    measured = scratch_table(measured)
    failed = size("failed_rules") > 0
    hosts = measured.groupBy(col("host").alias("key")).agg(
        F.count("*").alias("n_rows"), count_if(failed).alias("n_failed")
    )
    hosts = hosts.withColumn(
        "rate", fit_prior(hosts).shrink(col("n_failed"), col("n_rows"))
    )
    host_kept = col("verdict.rate") <= max_failure_rate
    return join_group_stats(measured, col("host"), hosts, "verdict").select(
        *measured.columns,
        col("verdict.rate").alias("host_failure_rate"),
        host_kept.alias("host_kept"),
        (host_kept & ~failed).alias("kept"),
    )
