"""Classify strings as random or ordinary identifiers using two character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    concat,
    concat_ws,
    date_add,
    explode,
    flatten,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from landloom.llm.blocks import start_offsets
from landloom.llm.columns import let

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
CHARACTER_PATTERN = "[A-Za-z0-9+/_=-]"
# Expected number of documents sampled for training, and the target number of samples per format.
SAMPLE_DOCUMENTS = 1000
SAMPLES_PER_KIND = 2000

# Common words in source code identifiers, which the model would not learn from prose alone.
CODE_WORDS = """
abstract access account action adapter add address application array async attribute auth base
batch buffer builder button cache callback change channel check class client column command
component config connection container content context controller count create current custom data
database default delete description display document download element enable engine environment
error event exception export factory field file filter find format from function get global group
handler header helper http image import index initialize input instance interface internal invalid
item json key length level library list listener load local manager maximum message method minimum
model module name network number object option output package parameter parser password path policy
process project property provider query queue read register request resource response result retry
schema search secret security server service session set settings size source state status storage
stream string system table test thread timeout token type update user validate value version view
window with worker write
""".split()

_START_SYMBOL = "^"
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(byte)) % _NUM_SYMBOLS for byte in range(256)]
)
# Smoothing weight: the pseudo-count given to the next lower-order model in each context.
_BACKOFF = 8.0


def _encode(text: str) -> np.ndarray:
    return _BYTE_TO_SYMBOL[np.frombuffer(text.encode(), np.uint8)]


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(symbol | context), recursively interpolated down to the uniform distribution."""
    lower_order = (
        _transition_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    return (counts + _BACKOFF * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + _BACKOFF
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Trigram log ratios, ln P_random(c | a, b) - ln P_identifier(c | a, b), indexed by a, b, c."""

    log_ratios: np.ndarray

    def log_ratio(self, candidate: str) -> float:
        """Return the string's log-likelihood ratio. Positive means it is more likely random."""
        codes = _encode(2 * _START_SYMBOL + candidate)
        return float(self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].sum())

    def runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and ``log_ratio`` of each run of ``ALPHABET`` bytes."""
        codes = _BYTE_TO_SYMBOL.astype(np.uint8)[data]
        in_alphabet = codes < len(ALPHABET)
        boundaries = np.flatnonzero(np.diff(in_alphabet, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        codes = codes[in_alphabet].astype(np.int32)
        run_offsets = start_offsets(ends - starts)
        flat_indices = codes.copy()
        for stride in (_NUM_SYMBOLS, _NUM_SYMBOLS**2):
            codes = np.roll(codes, 1)
            codes[run_offsets] = len(ALPHABET)
            flat_indices += codes * stride
        return (
            starts,
            ends - starts,
            np.add.reduceat(self.log_ratios.take(flat_indices), run_offsets),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on (``sample``, ``is_random``) rows.

    Character trigrams are counted in Spark; the alphabet allows about 300,000 distinct ones. Rows
    containing a null are skipped. If either class has no samples, every log ratio is 0.
    """
    padded = concat(
        lit(2 * _START_SYMBOL),
        regexp_replace("sample", f"[^{CHARACTER_PATTERN[1:]}", _START_SYMBOL),
    )
    trigrams = explode(regexp_extract_all(padded, lit("(?=(...))"))).alias("triple")
    trigram_counts = (
        samples.select("is_random", trigrams)
        .dropna()
        .groupBy("is_random", "triple")
        .count()
    )
    trigram_counts = trigram_counts.toArrow()
    counts = np.zeros((2, *[_NUM_SYMBOLS] * 3))
    symbols = _encode("".join(trigram_counts["triple"].to_pylist())).reshape(-1, 3).T
    counts[trigram_counts["is_random"].to_numpy().astype(int), *symbols] = (
        trigram_counts["count"].to_numpy()
    )
    identifier_counts, random_counts = counts * (counts[0].any() and counts[1].any())
    return RandomnessModel(
        np.log(
            _transition_probabilities(random_counts)
            / _transition_probabilities(identifier_counts)
        ).astype(np.float32)
    )


def _generate_identifiers(vocabulary: Column, seed: Column) -> Column:
    """Generate typical identifiers, paths, numbers and filler from sampled words and digits."""

    def sample_word(position):
        return vocabulary[pmod(F.hash(seed, lit(position)), size(vocabulary))]

    digits = pmod(xxhash64(seed), lit(10**18)).cast("string")
    number = right(digits, pmod(F.hash(seed), lit(4)) + 1)
    date = date_add(lit("1990-01-01"), pmod(F.hash(seed), lit(20_000))).cast("string")

    def format_variants(phrase):
        pascal_case = replace(initcap(phrase), lit(" "))
        return array(
            replace(phrase, lit(" ")),
            upper(replace(phrase, lit(" "))),
            concat(lower(sample_word(4)), pascal_case),
            concat(pascal_case, number, initcap(sample_word(4))),
            concat(translate(phrase, " ", "_"), lit("="), number),
            upper(translate(phrase, " ", "_")),
            translate(concat_ws(" ", phrase, date, sample_word(4)), " ", "-"),
            translate(
                concat_ws(" ", lit(""), sample_word(4), number, phrase), " ", "/"
            ),
            digits,
            repeat(substr(lit("-=_/+0xX"), pmod(F.hash(seed), lit(8)) + 1, lit(1)), 20),
        )

    return let(lower(concat_ws(" ", *map(sample_word, range(4)))), format_variants)


def _generate_random_strings(seed: Column) -> Column:
    """Generate hash digests in common key and token encodings (hex, UUID and base64 variants)."""

    def hex_digest(salt):
        return sha2(concat_ws(" ", seed, lit(salt)), 256)

    def base64_digest(salt):
        return base64(unhex(hex_digest(salt)))

    return array(
        left(hex_digest(0), lit(40)),
        upper(left(hex_digest(1), lit(32))),
        regexp_replace(
            hex_digest(2), "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        base64_digest(3),
        translate(base64_digest(4), "+/=", "-_"),
        translate(base64_digest(5), "+/=", ""),
        upper(translate(base64_digest(6), "+/=", "27")),
        lower(translate(base64_digest(7), "+/=", "49")),
    )


def generate_labelled_samples(
    docs: DataFrame, n_docs: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training data for ``fit_randomness_model`` when no labelled data exists.

    Identifiers are built from ``CODE_WORDS`` and from the words of about ``n_docs`` hash-sampled
    documents, so that long words in the corpus's languages are not classified as random.
    """
    total_docs = max(docs.count(), 1)
    doc_hash = xxhash64("doc_id", "text")
    sampled_df = docs.filter(pmod(doc_hash, lit(total_docs)) < n_docs)
    prose_words = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z][a-z]{2,15}(?=[.,]?(?!\S))"), 0
    )
    iterations = sequence(
        lit(1), lit(max(SAMPLES_PER_KIND // min(n_docs, total_docs), 2))
    )

    def generate_doc_samples(doc_words):
        def generate_iteration_samples(iteration):
            seed = xxhash64("ticket", iteration)
            use_doc_words = (iteration % 2 == 0) & (size(doc_words) > 0)
            code_words = split(lit(" ".join(CODE_WORDS)), " ")
            vocabulary = when(use_doc_words, doc_words).otherwise(code_words)
            return array(
                struct(lit(False), _generate_identifiers(vocabulary, seed)),
                struct(lit(True), _generate_random_strings(seed)),
            )

        return flatten(transform(iterations, generate_iteration_samples))

    generated_df = sampled_df.select("text", doc_hash.alias("ticket")).select(
        inline(let(prose_words, generate_doc_samples))
    )
    return generated_df.toDF("is_random", "all").select(
        explode("all").alias("sample"), "is_random"
    )
