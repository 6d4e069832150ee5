import math
import random
import string
import time
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landloom.folders import list_dir, get_checkpoint_dir
from landloom.llm import kneser_ney, parcels
from landloom.llm.blocks import split_words
from landloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    compute_perplexities,
    train_model,
)
from landloom.llm.quality import classify_quality, drop_low_quality
from landloom.llm.queries import document_quality
from landloom.llm.vocabulary import ECHO, START, encode, encode_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_prose,
    with_conflicting_columns,
    words_of,
)
from tests.support.plans import get_shuffle_file_sizes


class ReferenceKneserNey:
    """Recursive, dict-based Kneser-Ney model. The empty string stands for ``ECHO``."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.vocabulary = {ngram[-1] for ngram in counts}
        self.next_bytes = defaultdict(Counter)
        for word in self.vocabulary:
            for prev_byte, next_byte in pairwise(f" {word} ".encode()):
                self.next_bytes[prev_byte][next_byte] += 1
        self.bytes = sum(self.next_bytes.values(), Counter())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, estimates = Counter(counts.values()), [0]
            if all(n[count] for count in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
            self.discounts[order] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [START, START, *words_of(text)]
        symbols = [START, START]
        symbols += (
            "" if u == v == w else w for u, v, w in zip(words, words[1:], words[2:])
        )
        return list(zip(symbols, symbols[1:], symbols[2:]))

    def spelling(self, word):
        probability = 1
        for prev_byte, next_byte in pairwise(f" {word} ".encode()):
            counts = self.next_bytes[prev_byte]
            n_distinct = len(counts) or 1
            unigram_prob = (self.bytes[next_byte] + 1) / (self.bytes.total() + 256)
            probability *= (counts[next_byte] + n_distinct * unigram_prob) / (
                counts.total() + n_distinct
            )
        return probability

    def probability(self, ngram, base_prob=None):
        base_prob = self.spelling(ngram[-1]) if base_prob is None else base_prob
        backoff_prob = (
            self.probability(ngram[1:], base_prob) if ngram[1:] else base_prob
        )
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        repeated_words = [
            word for word, ngram in zip(words_of(text), ngrams) if not ngram[-1]
        ]
        spelling_nll = -sum(math.log(self.spelling(word)) for word in repeated_words)
        return math.exp(
            (spelling_nll - sum(math.log(self.probability(g)) for g in ngrams))
            / len(ngrams)
        )


@pytest.mark.parametrize(
    ("words_per_shard", "bytes_per_task"), [(10**6, 10**9), (300, 500)]
)
def test_sharded_perplexities_match_reference_model(
    documents, monkeypatch, words_per_shard, bytes_per_task
):
    monkeypatch.setattr(parcels, "FAN_OUT", 12)
    train_texts = [
        generate_prose(seed, 150, 400) for seed in range(40)
    ] + EDGE_CASE_TEXTS
    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[0],
        generate_prose(98, 8000, 900),
        *(generate_prose(100 + n, 40) for n in range(20)),
    ]
    model = train_model(documents(train_texts), words_per_shard)
    docs_df = documents(
        [{"doc_id": 700 * (i - 5), "text": text} for i, text in enumerate(texts)]
    )
    actual = {
        row.doc_id: row.perplexity
        for row in compute_perplexities(docs_df, model, bytes_per_task).collect()
    }
    reference = ReferenceKneserNey(train_texts)
    expected = {
        700 * (i - 5): reference.perplexity(text)
        for i, text in enumerate(texts)
        if i > 2
    }
    assert actual == pytest.approx(expected, rel=1e-5)
    assert reference.discounts[3][1:] != list(FALLBACK_DISCOUNTS)
    context = reference.trigrams(train_texts[0])[5][:2]
    vocabulary_mass = sum(
        reference.probability((*context, word)) for word in reference.vocabulary
    )
    oov_mass = 1 - sum(map(reference.spelling, reference.vocabulary))
    assert vocabulary_mass + reference.probability(
        (*context, None), oov_mass
    ) == pytest.approx(1)


def test_multi_pass_scoring_matches_single_pass_and_cleans_up_shuffle_files(
    spark, documents
):
    texts = [generate_prose(seed, 5000, 900) for seed in range(8)]
    docs_df = documents(texts)
    input_size = len("".join(texts))
    model = train_model(documents(texts[:2]), 3000)
    expected = sorted(compute_perplexities(docs_df, model).collect())
    existing_files = get_shuffle_file_sizes(spark)
    scores_df = compute_perplexities(docs_df, model, input_size // 4)
    assert sorted(scores_df.collect()) == expected

    def get_new_shuffle_bytes():
        return sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )

    deadline = time.monotonic() + 5
    while get_new_shuffle_bytes() >= input_size / 10 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_new_shuffle_bytes() < input_size / 10


def test_training_leaves_only_model_files_on_disk(spark, documents):
    existing_dirs = set(list_dir(spark, get_checkpoint_dir(spark)))
    model = train_model(documents([generate_prose(seed, 200) for seed in range(5)]))
    model_files = model.trigrams.inputFiles() + model.bigrams.inputFiles()
    new_dirs = set(list_dir(spark, get_checkpoint_dir(spark))) - existing_dirs
    assert new_dirs == {file.split("/")[-2] for file in model_files}


def test_each_pass_scores_a_subset_of_documents(documents, monkeypatch):
    model = train_model(documents([generate_prose(0, 200)]))
    original_materialize = kneser_ney.tidy_scratch_table
    doc_ids_per_pass = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        codec = parcels.ShuffleCodec(1, {"doc_ids": np.int64})
        if "doc_ids" in materialized_df.columns:
            doc_ids_per_pass.append(
                [
                    doc_id
                    for row in materialized_df.collect()
                    for doc_id in codec.read(row)[0]
                ]
            )
        return materialized_df

    monkeypatch.setattr(kneser_ney, "tidy_scratch_table", materialize_spy)
    compute_perplexities(documents([generate_prose(1, 500)] * 9), model, 5000)
    assert list(map(sorted, doc_ids_per_pass)) == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


def test_scoring_task_loads_only_part_of_a_shard(documents):
    model = train_model(documents([" ".join(f"w{n}" for n in range(3000))]), 2000)
    trigram_counts = Counter()
    for row in (
        kneser_ney._counts_for_join(model, 0, 1, 1).filter("order = 3").collect()
    ):
        trigram_counts[row.shard] += len(model.sharding.post.read(row)[0])
    assert trigram_counts.total() == 3000 and max(trigram_counts.values()) < 600


def test_byte_level_encoding_matches_word_level_encoding():
    similar_words = [
        "x" * 40,
        *("x" * n + "y" + "x" * (39 - n) for n in range(40)),
        "x",
        "x\0",
        "\0",
    ]
    similar_words += [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "b" * 8 + "a" * 8 + "c" * 8,
    ]
    assert len(set(encode_texts(pa.array(similar_words))[0]) - {ECHO, START}) == len(
        similar_words
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a".join(map(chr, range(300))),
        "b b",
        "b b b",
    ]
    for batch in (
        pa.array(texts + similar_words),
        pa.array(texts)[2:],
        pa.array(["", " "]),
    ):
        words, (symbols, word_counts) = split_words(batch), encode_texts(batch)
        assert symbols.tolist() == encode(words).tolist()
        assert word_counts.tolist() == words.per_text.tolist()


def test_words_get_distinct_symbols_except_in_repeated_runs():
    words = split_words(
        pa.array(["the the the the", "the cat act Cat cat. dog! 12 #x"])
    )
    symbols = encode(words).tolist()
    assert symbols[:5] == [symbols[0], symbols[0], ECHO, ECHO, symbols[0]]
    assert (
        words.per_text.tolist() == [4, 8] and len(set(symbols[4:]) - {ECHO, START}) == 8
    )


def test_large_vocabulary_retains_rare_words(documents):
    words = [f"w{n:06}" for n in range(140_000)]
    seen, unseen = words[::2], words[1::2]
    model = train_model(documents([" ".join(seen[i::70]) for i in range(70)]))
    texts = [seen[0], seen[-1], unseen[0], unseen[-1]]
    scores = index_by_id(compute_perplexities(documents(texts), model))
    assert (
        10 * max(scores[doc_id].perplexity for doc_id in (0, 1)) < scores[2].perplexity
    )
    assert 10 * scores[1].perplexity < scores[3].perplexity


def test_out_of_vocabulary_words_are_scored_by_spelling(documents):
    train_texts = [generate_prose(seed, 200) for seed in range(40)]
    plausible_words = sorted(
        set(words_of(generate_prose(99, 2000))) - set(words_of(" ".join(train_texts)))
    )
    # Synthetic text, deliberately corrupted for this test.
    rng = random.Random(1)
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=len(word)))
        for word in plausible_words
    ]
    docs_df = documents([" ".join(plausible_words), " ".join(random_words), "x" * 5000])
    scores = index_by_id(
        compute_perplexities(docs_df, train_model(documents(train_texts)))
    )
    assert 100 * scores[0].perplexity < scores[1].perplexity
    assert scores[1].log_perplexity < scores[2].log_perplexity < math.inf


def test_job_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, corpus_dir, corpus
):
    actual = index_by_id(document_quality(spark, corpus_dir))
    assert actual.keys() == corpus.keys()
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    labels = [row for row in labels if corpus[row["doc_id"]]["text"]]
    high_quality_kept, low_quality_kept = (
        [actual[row["doc_id"]].kept for row in labels if row["quality"] == q]
        for q in (1, 0)
    )
    assert np.mean(high_quality_kept) >= 0.95 and np.mean(low_quality_kept) <= 0.5


def test_perplexity_threshold_is_per_language(spark, documents):
    vocabulary_sizes = {"plain": 30, "rich": 3000, None: 300}
    rows = [
        {"lang": lang, "text": generate_prose(n, 200, size)}
        for lang, size in vocabulary_sizes.items()
        for n in range(120)
    ]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_text = generate_prose(1, 100).replace(" ", "$$ ")
    cases = {
        1000: ("plain", generate_prose(500, 200, 3000), False),
        1001: ("rich", generate_prose(500, 200, 1500), True),
        1002: ("rich", corrupted_text, False),
        1003: (None, corrupted_text, False),
        1004: ("untrusted", corrupted_text, True),
        1005: ("plain", None, False),
        None: ("plain", generate_prose(500, 200, 30), False),
    }
    rows += [
        {"doc_id": doc_id, "lang": lang, "text": text}
        for doc_id, (lang, text, _) in cases.items()
    ]
    docs_df = with_conflicting_columns(
        documents(rows + rows[-6:-5]), "role", "trusted", "listed_id"
    )
    retained = drop_low_quality(docs_df, spark.range(360).union(spark.range(5)))
    assert retained.columns == docs_df.columns
    retained = Counter(row.doc_id for row in retained.collect())
    assert {doc_id: doc_id in retained for doc_id in cases} == {
        doc_id: expected for doc_id, (_, _, expected) in cases.items()
    }
    assert retained[1001] == 2 and all(retained[doc_id] == 1 for doc_id in range(360))


def test_threshold_ignores_corrupted_text_and_is_shared_by_low_resource_languages(
    spark, documents
):
    rows = [generate_prose(n, 200, 300) for n in range(160)] + [
        {"lang": "scarce", "text": generate_prose(7, 99, 99)}
    ]
    # Synthetic text, deliberately corrupted for this test.
    duplicated_text, other_text = generate_prose(1, 100).replace(
        " ", "$$ "
    ), generate_prose(2, 100).replace(" ", "# ")
    corrupted_rows = [
        *[duplicated_text] * 80,
        other_text,
        {"lang": "scarce", "text": other_text},
    ]
    actual = index_by_id(
        classify_quality(documents(rows + corrupted_rows), spark.range(len(rows)))
    )
    assert [actual[doc_id].kept for doc_id in sorted(actual)] == [True] * len(rows) + [
        False
    ] * len(corrupted_rows)
    max_held_out = max(
        row.perplexity for row in actual.values() if row.role == "held_out"
    )
    assert all(
        row.max_perplexity == pytest.approx(max_held_out, rel=0.011)
        for row in actual.values()
    )


def test_empty_trusted_set_or_empty_input(spark, documents):
    actual = index_by_id(classify_quality(documents(EDGE_CASE_TEXTS), spark.range(0)))
    assert [actual[doc_id].kept for doc_id in sorted(actual)] == [False] * 3 + [
        True
    ] * 6
    assert classify_quality(documents([]), spark.range(3)).collect() == []
