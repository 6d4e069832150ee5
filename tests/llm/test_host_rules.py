from importlib.resources import files

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from landloom.llm.host_rules import fit_prior, classify_by_host
from landloom.llm.queries import host_quality
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(table) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", table)
    query = (files("landloom.llm") / "sql/rule_counts.sql").read_text()
    return sorted(connection.sql(query).fetchall())


def test_job_matches_reference_sql(spark, corpus_dir):
    actual = host_quality(spark, corpus_dir).collect()
    expected = reference_counts(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").toArrow()
    )
    assert sorted(tuple(row[:7]) for row in actual) == expected
    assert not any(row.kept and row.base_failed for row in actual)


def test_counts_for_edge_case_texts(documents):
    docs = documents(
        [*EDGE_CASE_TEXTS, "a b c d a b c <e> #", generate_prose(1, 50_000, 200)]
    )
    conflicting_docs = with_conflicting_columns(
        docs, "host", "words", "verdict", "kept"
    )
    actual = sorted(
        map(
            tuple,
            classify_by_host(conflicting_docs, col("source"))
            .select(COUNT_COLUMNS)
            .collect(),
        )
    )
    assert actual == [
        row[: len(COUNT_COLUMNS)] for row in reference_counts(docs.toArrow())
    ]
    assert actual[0] == (0, 0, 0, 0, 0, 0)
    assert actual[5] == (5, 4, 4, 0, 0, 4)
    assert actual[8] == (8, 8, 32, 0, 2, 8)
    assert actual[9] == (9, 9, 11, 3, 0, 6)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_hosts_are_classified_by_smoothed_failure_rate(
    documents, configure, broadcast_bytes
):
    configure({"spark.landloom.broadcastBytes": str(broadcast_bytes)})
    # (passing, failing) document counts per host.
    host_counts = {f"site{n}": (18, 2) for n in range(30)} | {
        "spam": (4, 36),
        None: (3, 27),
        "new": (1, 2),
    }
    rows = [
        {"source": host, "text": generate_prose(n, 80) if n < n_passing else "short"}
        for host, (n_passing, n_failing) in host_counts.items()
        for n in range(n_passing + n_failing)
    ]
    actual = classify_by_host(documents(rows + rows[:1]), col("source")).collect()
    assert len(actual) == len(rows) + 1
    assert {row.host for row in actual if not row.host_kept} == {"spam", None}
    assert all(row.kept == (row.host_kept and not row.failed_rules) for row in actual)
    rates = {row.host: row.host_failure_rate for row in actual}
    assert 0.1 < rates["site1"] < rates["new"] < 0.5 < rates["spam"] < 0.9


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()), ["n_rows", "n_failed"]
    )
    prior = fit_prior(hosts)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input(documents):
    assert classify_by_host(documents([]), col("source")).collect() == []
