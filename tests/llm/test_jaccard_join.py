import random
import re
from itertools import combinations

import pytest

from landloom.llm import jaccard_join, parcels
from landloom.llm.jaccard_join import (
    assign_components,
    drop_near_duplicates,
    near_duplicates,
    find_similar_pairs,
)
from landloom.llm.queries import duplicate_components
from landloom.llm.shingles import build_ordered_sets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    words_of,
)


def shingles(text: str | None, width: int) -> set:
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(shingle_sets: dict, threshold_percent: int) -> dict:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    sizes = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for a, b, n in overlaps
        if n
    )
    return {
        (a, b): n / union
        for a, b, n, union in sizes
        if 100 * n >= threshold_percent * union
    }


def reference_components(
    texts: dict, width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in reference_similar_pairs(shingle_sets, threshold_percent):
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return sorted(
        (doc_id, len(doc_shingles), find_root(doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    )


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, vocab_size: int = 10**9
) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"x{rng.randrange(vocab_size)}"]
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Generate near-duplicates above and below the thresholds, edit chains, and texts sharing a passage."""
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        "one two",
        "Ü",
        "ü",
        generate_prose(1, 30_000),
        generate_prose(1, 29_000),
    ]
    for seed, length in enumerate((12, 30, 60, 100, 150)):
        texts += [
            apply_random_edits(generate_prose(seed + 2, length), n % 6, rng, 3)
            for n in range(30)
        ]
    chain = [generate_prose(20, 120)]
    while len(chain) < 25:
        chain.append(apply_random_edits(chain[-1], 1, rng))
    texts += chain + [
        f"{generate_prose(30, 100)} {generate_prose(40 + n, 2 * n)}" for n in range(25)
    ]
    texts += [" ".join(map(str, range(length))) for length in (11, 12, 14, 20, 22)]
    rng.shuffle(texts)
    return texts


def test_job_matches_brute_force_reference(spark, corpus_dir, corpus):
    texts = {doc_id: row["text"] for doc_id, row in corpus.items()}
    actual = duplicate_components(spark, corpus_dir).collect()
    assert sorted(actual) == reference_components(texts, 3, 90)


@pytest.mark.parametrize(
    ("width", "percent", "common_shingles"), [(3, 90, 40), (5, 80, 0)]
)
def test_similar_pairs_and_components_are_exact(
    documents, families, monkeypatch, width, percent, common_shingles
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    ordered_sets = build_ordered_sets(
        documents(families), width, percent, 20_000, common_shingles
    )
    expected = reference_components(dict(enumerate(families)), width, percent)
    assert sorted(assign_components(ordered_sets, crowded=12).collect()) == expected

    canonical_ids = {row.original for row in ordered_sets.documents.collect()}
    shingle_sets = {
        doc_id: shingles(families[doc_id], width) for doc_id in canonical_ids
    }
    expected_pairs = sorted(
        (*pair, similarity)
        for pair, similarity in reference_similar_pairs(shingle_sets, percent).items()
    )
    assert sorted(find_similar_pairs(ordered_sets).collect()) == expected_pairs


def test_large_cluster_is_connected_without_verifying_all_pairs(documents, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def counting_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", counting_verify)
    rng = random.Random(1)
    base_text = generate_prose(1, 200)
    texts = [apply_random_edits(base_text, 1 + n % 2, rng) for n in range(1500)] + [
        base_text
    ] * 500
    assert {
        row.component_id for row in near_duplicates(documents(texts)).collect()
    } == {0}
    assert sum(candidate_counts) < 5 * len(texts)


def test_deduplication_keeps_one_document_per_component(documents, as_on_a_cluster):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    rows = [
        (5, text),
        (-3, text + " more"),
        (9, other_text),
        (9, other_text),
        (9, "again"),
        (12, "AGAIN"),
    ]
    rows += [(None, text), (20, None), (21, None), (22, other_text + " more")]
    docs = documents([{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    docs = with_conflicting_columns(docs, "listed_id", "component_id", "variant")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        -3,
        9,
        9,
        9,
        20,
        21,
    ]


def test_empty_input(documents):
    assert near_duplicates(documents([])).collect() == []
