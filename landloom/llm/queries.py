"""Jobs that each apply one text operator to a full table with standard settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from landloom.llm.host_rules import classify_by_host
from landloom.llm.inputs import read_corpus_table, read_trusted_ids
from landloom.llm.jaccard_join import near_duplicates
from landloom.llm.language_id import fit_language_model, identify_languages
from landloom.llm.licences import scan_licences
from landloom.llm.mixing import plan_mix, round_robin_weights
from landloom.llm.packing import estimate_piece_count, pack_pieces
from landloom.llm.quality import classify_quality
from landloom.llm.randomness import fit_randomness_model, generate_labelled_samples
from landloom.llm.secret_scan import PATTERNS, format_spans, find_secrets
from landloom.llm.tokens import split_token_sequences

SOURCE_WEIGHTS = (5, 2, 1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and ``kept`` flag, using its source as the host.

    ``base_failed`` flags documents that are too short or consist mostly of repeated phrases.
    """
    classified_df = classify_by_host(_read_documents(spark, data_dir), col("source"))
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repeated_phrases"]))
    return classified_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_kept",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = _read_documents(spark, data_dir)
    pieces_df = (
        split_token_sequences(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces_df, n_pieces=estimate_piece_count(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on the 75% not ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    shares = transform(
        "mixture", lambda x: format_string("%s:%.3f", x["lang"], x["share"])
    )
    mixture = array_join(shares, ",").alias("mixture")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their category and the matching sentence ids."""
    joined_cols = {name: array_join(name, ",") for name in ("licences", "sentence_ids")}
    return scan_licences(_read_documents(spark, data_dir)).withColumns(joined_cols)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the regex spans.

    Regex spans cover the whole match, so an assignment's span includes the variable name.
    """
    docs = _read_documents(spark, data_dir)

    def filter_spans(*kinds):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind):
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity of 3-word shingles."""
    return near_duplicates(_read_documents(spark, data_dir), width=3, percent=90)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model of trusted documents."""
    return classify_quality(
        _read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a corpus-sized data mix.

    Source weights cycle through 5, 2, 1, and no source is repeated more than three times.
    """
    plan_df = plan_mix(
        _read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    words_taken = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )
