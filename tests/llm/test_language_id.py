import random
import zlib

import pytest

from landloom.llm.language_id import fit_language_model, identify_languages
from landloom.llm.queries import document_languages
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id, with_conflicting_columns

# Syllables for the synthetic test languages.
SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ra shi".split(),
    "bb": "sch ein ung ber lich ver ge st au en".split(),
    "cc": "при ост ни ко ва ль ть ра ме до".split(),
    "dd": "eau que oi ré ment ou ai le en ra".split(),
}


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=n)) for n in syllable_counts
    )


@pytest.fixture(scope="module")
def model(documents):
    rows = [
        {"lang": lang, "text": generate_text(lang, 400, seed)}
        for lang in SYLLABLES
        for seed in (1, 2)
    ]
    edge_case_rows = [
        {"lang": None, "text": "unlabelled"},
        {"lang": "zz", "text": None},
    ]
    return fit_language_model(documents(rows + edge_case_rows))


def test_held_out_accuracy(spark, corpus_dir, corpus):
    predictions = index_by_id(document_languages(spark, corpus_dir))
    assert predictions.keys() == corpus.keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out_rows = [
        row
        for doc_id, row in corpus.items()
        if predictions[doc_id].held_out and row["text"] and row["lang"]
    ]
    n_correct = sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out_rows
    )
    assert n_correct >= 0.97 * len(held_out_rows)


def test_detects_languages_and_proportions_in_mixed_text(documents, model):
    mixtures = [
        {"aa": 600},
        {"bb": 420, "dd": 180},
        {"cc": 3000, "aa": 2000, "bb": 1000},
        {"dd": 50_000},
    ]
    doc_segments = [
        {lang: generate_text(lang, n, 9) for lang, n in mixture.items()}
        for mixture in mixtures
    ]
    predictions = index_by_id(
        identify_languages(
            documents([" ".join(segments.values()) for segments in doc_segments]), model
        )
    )
    for doc_id, segments in enumerate(doc_segments):
        sizes = {lang: len(text.encode()) for lang, text in segments.items()}
        expected = {lang: size / sum(sizes.values()) for lang, size in sizes.items()}
        assert dict(predictions[doc_id].mixture) == pytest.approx(expected, abs=0.03)
        assert (
            predictions[doc_id].lang_pred,
            predictions[doc_id].score,
        ) == predictions[doc_id].mixture[0]
        assert predictions[doc_id].lang_pred == max(sizes, key=sizes.get)


def test_mixture_can_include_all_trained_languages(documents, model):
    segments = {
        lang: generate_text(lang, 300 + 100 * i, 9) for i, lang in enumerate(SYLLABLES)
    }
    text = " ".join(segments.values())
    expected = {
        lang: len(segment.encode()) / len(text.encode())
        for lang, segment in segments.items()
    }
    predictions = identify_languages(
        documents([generate_text("aa", 50), text, generate_text("bb", 50)], 1), model
    )
    predictions = index_by_id(predictions)
    assert dict(predictions[1].mixture) == pytest.approx(expected, abs=0.03)
    assert [dict(predictions[doc_id].mixture) for doc_id in (0, 2)] == [
        {"aa": 1},
        {"bb": 1},
    ]


def test_penalty_controls_number_of_detected_languages(documents, model):
    docs = documents([f"{generate_text('aa', 500)} {generate_text('bb', 20)}"])
    language_counts = [
        len(identify_languages(docs, model, penalty=p).first().mixture)
        for p in (12, 1e6)
    ]
    assert language_counts == [2, 1]


def test_edge_case_rows(documents, model):
    assert model.languages == sorted(SYLLABLES)
    rows = [
        *EDGE_CASE_TEXTS,
        "123 !!! \U0001f600",
        {"doc_id": None, "text": "kaki", "lang": None},
    ]
    docs = with_conflicting_columns(documents(rows), "mixture", "score")
    predictions = index_by_id(identify_languages(docs, model))
    assert {
        doc_id for doc_id, row in predictions.items() if row.lang_pred == "und"
    } == {0, 1, 2, 9}
    assert all(
        (row.lang_pred == "und") == (row.score == 0) and row.score <= 1
        for row in predictions.values()
    )
    assert predictions[None].lang_pred == "aa"
    assert identify_languages(docs.union(docs), model).count() == 2 * len(rows)


def test_empty_input_and_empty_training_set(documents, model):
    assert identify_languages(documents([]), model).collect() == []
    untrained_model = fit_language_model(documents([]))
    assert identify_languages(documents(["kaki"]), untrained_model).first()[1:] == (
        "und",
        0,
        [],
    )
