"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir). Every stage except the last returns the ``documents``
columns and passes extra columns through unchanged. The first stage drops documents with no id or
no words; a null language or source is treated as a regular value. Empty input produces empty
output. Usage:

    python corpus_pipeline.py run DATA_DIR --result FOLDER
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from landloom.cli import main
from landloom.llm.inputs import read_corpus_table, read_trusted_ids
from landloom.llm.jaccard_join import drop_near_duplicates
from landloom.llm.mixing import mix_documents, round_robin_weights
from landloom.llm.packing import pack_documents
from landloom.llm.quality import drop_low_quality
from landloom.llm.queries import SOURCE_WEIGHTS
from landloom.llm.randomness import fit_randomness_model, generate_labelled_samples
from landloom.llm.secret_scan import PLACEHOLDER, redact_secrets
from landloom.operators.lineage import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on the trusted documents."""
    return drop_low_quality(docs, read_trusted_ids(spark, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted documents."""
    redacted_df = redact_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs))
    )
    redacted_length = when(col("text").contains(PLACEHOLDER), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source meets its target share of words."""
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    main(commands={"run": run})
