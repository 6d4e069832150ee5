import math
from collections import Counter

from pyspark.sql.functions import col

from landloom.llm.fingerprints import (
    HEX_DIGITS_PER_SAMPLE,
    NUM_SAMPLES,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
    words_of,
)


def weighted_jaccard(left: str, right: str) -> float:
    left = Counter(words_of(left.lower()))
    right = Counter(words_of(right.lower()))
    return (left & right).total() / (left | right).total()


def signature_similarity(left: str, right: str) -> float:
    offsets = range(0, len(left), HEX_DIGITS_PER_SAMPLE)
    return sum(
        left[i : i + HEX_DIGITS_PER_SAMPLE] == right[i : i + HEX_DIGITS_PER_SAMPLE]
        for i in offsets
    ) / len(offsets)


def test_collision_rate_matches_weighted_jaccard_similarity(documents):
    scenarios = {
        "other weights": lambda n: (
            f"a{n} " * 30 + f"b{n}",
            f"a{n} " * 9 + f"b{n} " * 6,
        ),
        "scaled": lambda n: (f"a{n} b{n} c{n} ", f"a{n} b{n} c{n} " * 4),
        "half shared": lambda n: [
            f"{generate_prose(n, 300)} {generate_prose(1000 * side + n, 300)} ".replace(
                " ", f"{n} "
            )
            for side in (1, 2)
        ],
    }
    trials = 80
    pairs = [
        make_pair(trial) for make_pair in scenarios.values() for trial in range(trials)
    ]
    actual = index_by_id(
        fingerprint_texts(documents([text for pair in pairs for text in pair]))
    )
    for scenario_index, scenario in enumerate(scenarios):
        pair_indices = range(scenario_index * trials, (scenario_index + 1) * trials)
        collision_rate = (
            sum(
                signature_similarity(actual[2 * i][1], actual[2 * i + 1][1])
                for i in pair_indices
            )
            / trials
        )
        expected = sum(weighted_jaccard(*pairs[i]) for i in pair_indices) / trials
        std_error = math.sqrt(expected * (1 - expected) / (trials * NUM_SAMPLES))
        assert abs(collision_rate - expected) < 4 * std_error, scenario


def test_edge_case_texts_get_full_length_fingerprints(documents):
    long_text = generate_prose(1, 60_000)
    texts = [*EDGE_CASE_TEXTS, "TWO words", long_text, long_text + " end" * 60_000]
    result = fingerprint_texts(
        with_conflicting_columns(documents(texts), "term", "sample", "hashes")
    )
    fingerprints = [row.fingerprint for _, row in sorted(index_by_id(result).items())]
    assert {len(fingerprint) for fingerprint in fingerprints} == {
        NUM_SAMPLES * HEX_DIGITS_PER_SAMPLE
    }
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] != fingerprints[3]
    assert fingerprints[4] == fingerprints[-3]
    assert 0.25 < signature_similarity(fingerprints[-2], fingerprints[-1]) < 0.75
    assert not uses_python_udf(result)


def test_duplicate_and_null_keys_produce_one_row(documents):
    rows = [{"doc_id": None, "text": "x y y"}] * 2 + [{"doc_id": 7, "text": "y x y"}]
    actual = index_by_id(fingerprint_texts(documents(rows)))
    assert actual[None].fingerprint == actual[7].fingerprint
    assert fingerprint_texts(documents([])).count() == 0


def test_similarity_is_fraction_of_matching_samples(spark):
    a, b, c = (letter * HEX_DIGITS_PER_SAMPLE for letter in "abc")
    pairs = spark.createDataFrame(
        [(a + b + c + a, a + c + c + b), (a, a), (a, None)], ["x", "y"]
    )
    actual = pairs.select(fingerprint_similarity(col("x"), col("y"))).collect()
    assert [row[0] for row in actual] == [0.5, 1, None]
