import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from landloom.llm.mixing import (
    mix_documents,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from landloom.llm.queries import source_mix
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns, words_of


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        allocations = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, allocation in allocations.items()
            if allocation > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_meets_targets(plan, rows):
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for row in rows:
        sizes[row["source"]] += len(words_of(row["text"]))
    for row in plan:
        plan_by_source[row.source].append(row)
    assert len(plan) == len(rows)
    for name, target in reference_targets(sizes).items():
        source_rows, sampling_rate = plan_by_source[name], target / (sizes[name] or 1)
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[name], target))
            for row in source_rows
        )
        assert all(
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
            for row in source_rows
            if row.size
        )
        abs_error = abs(sum(row.copies * row.size for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6


def test_job_meets_source_targets(spark, corpus_dir, corpus):
    plan = source_mix(spark, corpus_dir).collect()
    assert_meets_targets(plan, corpus.values())
    assert all(
        row.taken == row.copies * len(words_of(corpus[row.doc_id]["text"]))
        for row in plan
    )


def test_small_sources_are_capped_and_plan_is_deterministic(documents, as_on_a_cluster):
    doc_counts = {
        "A": 2,
        "B": 300,
        "a": 45,
        "é": 30,
        "\U0001f600": 9,
        "\uff21": 1,
        None: 50,
    }
    rows = [
        {"source": name, "text": "w " * (1 + n % 17)}
        for name, n_docs in doc_counts.items()
        for n in range(n_docs)
    ]
    rows += [{"source": "odd", "text": text} for text in EDGE_CASE_TEXTS] + [
        {"source": "", "text": None}
    ]
    weights = round_robin_weights((5, 2, 1))
    first_plan, second_plan = (
        plan_mix(documents(rows, n), weights, fan_in=4).collect() for n in (2, 7)
    )
    assert_meets_targets(first_plan, rows)
    assert sorted(first_plan) == sorted(second_plan)


def test_sampling_probability_is_independent_of_document_length(documents):
    sizes = (1, 5, 40)
    docs = documents(["w " * size for size in sizes * 2000])
    plans = [
        plan_mix(docs, named_weights({"web": 1}), 0.3, seed=seed).collect()
        for seed in (0, 1)
    ]
    assert sorted(plans[0]) != sorted(plans[1])
    for size in sizes:
        copy_counts = [row.copies for plan in plans for row in plan if row.size == size]
        assert sum(copy_counts) / len(copy_counts) == pytest.approx(0.3, abs=0.025)


def test_output_row_counts_match_planned_copies(documents):
    rows = [
        {"source": name, "text": "w " * n}
        for name in ("up", "down", "out")
        for n in range(20)
    ]
    rows += [{"doc_id": None, "source": "up", "text": "twice"}] * 2
    rows += [{"doc_id": 5, "source": "down", "text": "w " * 50_000}]
    docs = with_conflicting_columns(documents(rows), "plan")
    weights = named_weights({"up": 9, "down": 1})
    mixed = mix_documents(docs, weights)
    assert mixed.columns == docs.columns
    planned_copies = Counter()
    for row in plan_mix(docs, weights).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert (
        Counter((row.doc_id, row.source) for row in mixed.collect()) == planned_copies
    )
    assert (
        planned_copies[None, "up"] == 6
        and planned_copies[0, "up"] == planned_copies[45, "out"] == 0
    )


def test_empty_input(documents):
    assert mix_documents(documents([]), round_robin_weights((1,))).collect() == []
