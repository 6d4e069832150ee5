"""Identify the languages of documents with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each text is split into short segments, which are scored per language from their byte n-grams.
Expectation-maximisation (EM) estimates the proportion of segments in each language. A language is
added to a document's mixture only if it improves the log-likelihood by more than a penalty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from landloom.llm.blocks import (
    to_byte_buffer,
    map_blocks,
    broadcast_model,
    start_offsets,
    iter_text_blocks,
    sanitized_text,
)

UNDETERMINED = "und"
NGRAM_BYTES = (1, 2, 4)
SEGMENT_BYTES = 48
# Log-likelihood penalty per additional language, on top of the Bayesian information criterion.
LANGUAGE_PENALTY = 12.0
EM_STEPS = 12
# Maximum model size (hash slots x languages), which limits the number of n-gram hash slots.
MODEL_CELLS = 1 << 23
MAX_SLOT_BITS = 16

_SMOOTHING = 0.01
_BLOCK_CELLS = 1 << 22
# Maps every ASCII character other than a lowercase letter to a space.
_CASE_FOLD_TABLE = np.array(
    [b if b > 127 or chr(b).islower() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by n-gram hash slot (rows) and language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray

    @property
    def slot_bits(self) -> int:
        return len(self.log_probabilities).bit_length() - 1


def _ngram_slots(
    texts: pa.Array, slot_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash slot of the n-gram ending at each byte, per n-gram length, and text sizes.

    Texts are lowercased, and each run of ASCII non-letters is collapsed into a single space.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = to_byte_buffer(padded)
    data = _CASE_FOLD_TABLE[data]
    keep_mask = (data != 32) | (np.roll(data, 1) != 32)
    keep_mask[offsets[:-1]] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    data = data[keep_mask].astype(np.uint32)
    starts = start_offsets(sizes)
    ngrams, slots = np.zeros_like(data), []
    for length in range(1, max(NGRAM_BYTES) + 1):
        ngrams = np.roll(ngrams, 1)
        ngrams[starts] = 0
        ngrams = ngrams << 8 | data
        if length in NGRAM_BYTES:
            slots.append(ngrams * np.uint32(0x9E3779B1) >> (32 - slot_bits))
    return slots, sizes


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit an n-gram model on (``text``, ``lang``) rows, skipping rows where either is null."""
    labelled_df = labelled_df.dropna(subset=["lang", "text"]).select(
        "lang", sanitized_text()
    )
    languages = sorted(
        lang for (lang,) in labelled_df.select("lang").distinct().collect()
    )
    slot_bits = min(
        (MODEL_CELLS // max(len(languages), 1)).bit_length() - 1, MAX_SLOT_BITS
    )
    n_cells = len(languages) << slot_bits

    def count_ngrams(batches):
        counts = np.zeros(n_cells, np.int64)
        for block in iter_text_blocks(batches):
            slots, sizes = _ngram_slots(block["text"], slot_bits)
            lang_idx = pc.index_in(
                block["lang"], value_set=pa.array(languages)
            ).to_numpy()
            cell_offsets = np.repeat(lang_idx.astype(np.uint32) << slot_bits, sizes)
            for slot in slots:
                counts += np.bincount(cell_offsets + slot, minlength=n_cells)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    totals = (
        map_blocks(labelled_df, count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << slot_bits))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    # Smooth so that unseen n-grams are equally likely in every language, whatever its corpus size.
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << slot_bits)
    return LanguageModel(
        languages, np.ascontiguousarray(np.log(smoothed).T, np.float32)
    )


def _segment_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's language likelihoods (scaled to max 1) and segment counts per text."""
    slots, sizes = _ngram_slots(texts, model.slot_bits)
    counts = np.maximum(sizes // SEGMENT_BYTES, 1)
    shifts = np.repeat(
        start_offsets(sizes) - start_offsets(counts) * SEGMENT_BYTES, counts
    )
    starts = np.arange(counts.sum()) * SEGMENT_BYTES + shifts
    byte_log_probs = sum(model.log_probabilities.take(slot, axis=0) for slot in slots)
    # Each byte is scored once per n-gram length, so average to avoid overcounting the evidence.
    log_probs = np.add.reduceat(byte_log_probs, starts).astype(np.float64) / len(slots)
    return (
        np.exp(np.maximum(log_probs - log_probs.max(axis=1, keepdims=True), -200)),
        counts,
    )


def _run_em(
    likelihoods: np.ndarray, counts: np.ndarray, weights: np.ndarray, steps: int
):
    """Run EM and return each text's mixture weights and log-likelihood. Zero weights stay zero."""
    starts = start_offsets(counts)
    for step in range(steps + 1):
        weights = weights / weights.sum(axis=1, keepdims=True)
        marginals = np.einsum(
            "sl,sl->s", likelihoods, np.repeat(weights, counts, axis=0)
        )
        if step < steps:
            weights = weights * np.add.reduceat(
                likelihoods / marginals[:, None], starts
            )
    return weights, np.add.reduceat(np.log(marginals), starts)


def _infer_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's weights over its top k languages, choosing k by penalised likelihood."""
    uniform_weights = np.ones((len(counts), likelihoods.shape[1]))
    weights, _ = _run_em(likelihoods, counts, uniform_weights, EM_STEPS)
    rank = np.argsort(np.argsort(-weights, axis=1, kind="stable"), axis=1)
    best_weights, best_score = _run_em(likelihoods, counts, rank == 0, steps=0)
    cost = penalty + np.log(counts) / 2
    text_idx = np.arange(len(counts))
    for k in range(2, likelihoods.shape[1] + 1):
        # Log-likelihoods are at most 0, so prune texts where the penalty alone rules out a gain.
        can_improve = -(k - 1) * cost[text_idx] > best_score[text_idx]
        if not can_improve.any():
            break
        likelihoods = likelihoods[np.repeat(can_improve, counts)]
        text_idx = text_idx[can_improve]
        counts = counts[can_improve]
        top_k_weights = weights[text_idx] * (rank[text_idx] < k)
        candidate, score = _run_em(likelihoods, counts, top_k_weights, EM_STEPS // 4)
        score -= (k - 1) * cost[text_idx]
        improved = score > best_score[text_idx]
        best_weights[text_idx[improved]], best_score[text_idx[improved]] = (
            candidate[improved],
            score[improved],
        )
    return best_weights


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Return each document's ``lang_pred``, its share as ``score``, and the full ``mixture``.

    The mixture is an array of (lang, share), sorted by descending share and then by language.
    Predictions use only the text and require no shuffle. If the text is null or has no letters, or
    the model has no languages, the mixture is empty, ``lang_pred`` is ``und`` and the score is 0.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def predict(batches):
        local_model = get_model()
        languages = pa.array(local_model.languages, pa.string())
        for block in iter_text_blocks(batches, _BLOCK_CELLS // max(len(languages), 1)):
            weights = np.zeros((len(block), 0))
            if len(languages):
                segments = _segment_likelihoods(block["text"], local_model)
                weights = _infer_mixtures(*segments, penalty)
            doc_idx, lang_idx = np.nonzero(weights)
            lang_idx = lang_idx[np.lexsort((-weights[doc_idx, lang_idx], doc_idx))]
            fields = [languages.take(lang_idx), pa.array(weights[doc_idx, lang_idx])]
            mixture = pa.ListArray.from_arrays(
                np.searchsorted(doc_idx, np.arange(len(block) + 1)).astype(np.int32),
                pa.StructArray.from_arrays(fields, ["lang", "share"]),
            )
            yield block.drop_columns("text").append_column("mixture", mixture)

    has_letter = sanitized_text().rlike(r"\p{L}").alias("has_letter")
    texts_df = docs.select(docs["doc_id"].cast("long"), has_letter, sanitized_text())
    schema = "doc_id long, has_letter boolean, mixture array<struct<lang string, share double>>"
    predictions_df = map_blocks(texts_df, predict, schema)
    mixture = F.filter("mixture", lambda _: col("has_letter"))
    return predictions_df.select(
        "doc_id",
        coalesce(get(mixture, 0)["lang"], lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(get(mixture, 0)["share"], lit(0.0)).alias("score"),
        mixture.alias("mixture"),
    )
