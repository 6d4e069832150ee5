from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from landloom.operators.lineage import scratch_table
from tests.llm.test_jaccard_join import reference_components
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns


def run_stages(spark, docs_df, corpus_dir) -> list[list]:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(scratch_table(stage(spark, results[-1], corpus_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return [result.collect() for result in results]


@pytest.fixture(scope="module")
def stages(spark, corpus_dir, documents):
    """Return the input and each stage's output for the corpus plus edge-case rows and columns."""
    edge_cases = [
        {"doc_id": -i, "text": text, "source": None}
        for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    # A fake password for this test, in a language that has no quality threshold.
    edge_cases.append(
        {"doc_id": -99, "text": "log in with password: made-up-value", "lang": "xx"}
    )
    edge_cases = documents(
        [*edge_cases, {"doc_id": None, "text": "no id", "lang": None}]
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df = docs_df.unionByName(edge_cases.withColumn("n_chars", length("text")))
    return run_stages(
        spark, with_conflicting_columns(docs_df, "plan", "kept", "spans"), corpus_dir
    )


def test_quality_filter_keeps_most_documents_unchanged(stages):
    assert set(stages[1]) < set(stages[0]) and len(stages[1]) > 0.75 * len(stages[0])


def test_deduplication_keeps_one_document_per_near_duplicate_cluster(stages):
    components = reference_components(
        {row.doc_id: row.text for row in stages[1]}, 5, 80
    )
    assert sorted(row.doc_id for row in stages[2]) == sorted(
        {root for _, _, root in components}
    )
    assert len(stages[2]) < len(stages[1])


def test_mixing_upsamples_and_downsamples_documents(stages):
    assert set(stages[4]) < set(stages[3])
    assert 1 < max(Counter(stages[4]).values()) <= 3


def test_every_document_copy_is_packed(stages):
    first_piece_counts = Counter(row.doc_id for row in stages[5] if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in stages[4])
    assert len({(row.sequence_id, row.offset) for row in stages[5]}) == len(stages[5])


def test_empty_tables(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{corpus_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
