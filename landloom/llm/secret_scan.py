"""Detect and redact secrets using regex patterns and a model of random-looking strings."""

import re
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, coalesce, concat_ws, transform

from landloom.llm.blocks import to_byte_buffer, broadcast_model, sanitized_text
from landloom.llm.randomness import CHARACTER_PATTERN, RandomnessModel
from landloom.operators.batches import configure_arrow_batch_size

# Maps each secret kind to (regex that captures the secret in group 1, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# In shorter strings, one rare letter is enough to make an ordinary word look random.
MIN_CANDIDATE_LENGTH = 12
CANDIDATE_PATTERN = f"{CHARACTER_PATTERN}{{{MIN_CANDIDATE_LENGTH},}}"
# A candidate is random if its log-likelihood ratio meets the total and per-character thresholds.
MIN_LOG_RATIO = 12.0
MIN_LOG_RATIO_PER_CHARACTER = 0.5
PLACEHOLDER = "[SECRET]"

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_COMBINED_PATTERN = "|".join(f"(?:{pattern})" for pattern, _ in PATTERNS.values())

Span = tuple[str, int, int]


def _find_pattern_spans(text: str, whole_matches: bool = False) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span(0 if whole_matches else 1)


def _iter_gaps(spans: list[Span], text_length: int) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) ranges before, between and after sorted spans, which may overlap."""
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield cursor, start
        cursor = max(cursor, end)
    yield cursor, text_length


def _log_ratio_threshold(length: np.ndarray | int) -> np.ndarray | float:
    return np.maximum(MIN_LOG_RATIO, MIN_LOG_RATIO_PER_CHARACTER * length)


def _find_secret_spans(
    text: str, model: RandomnessModel, whole_matches: bool = False
) -> list[Span]:
    def is_random(candidate):
        return model.log_ratio(candidate) >= _log_ratio_threshold(len(candidate))

    value_spans = sorted(_find_pattern_spans(text), key=itemgetter(1))
    find_candidates = re.compile(CANDIDATE_PATTERN).finditer
    candidates = (
        match
        for gap in _iter_gaps(value_spans, len(text))
        for match in find_candidates(text, *gap)
    )
    random_spans = [
        ("random", *match.span()) for match in candidates if is_random(match[0])
    ]
    pattern_spans = (
        list(_find_pattern_spans(text, whole_matches)) if whole_matches else value_spans
    )
    return sorted(pattern_spans + random_spans, key=itemgetter(1))


def _prefilter_texts(
    texts: pa.Array, model: RandomnessModel
) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for texts with a regex match or possibly random run, in linear time."""
    needs_scan = pc.match_substring_regex(texts, _COMBINED_PATTERN).to_numpy(
        zero_copy_only=False
    )
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
    )
    starts, lengths, log_ratios = model.runs(data)
    # The 1% tolerance covers rounding differences between batch and per-candidate scoring.
    maybe_random = (lengths >= MIN_CANDIDATE_LENGTH) & (
        log_ratios >= 0.99 * _log_ratio_threshold(lengths)
    )
    needs_scan[np.searchsorted(offsets, starts[maybe_random], "right") - 1] = True
    return ((row_idx, texts[row_idx].as_py()) for row_idx in np.flatnonzero(needs_scan))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Return each document's secret ``spans``: (kind, start, end) in code points, end exclusive.

    The kind is either a key of ``PATTERNS``, whose matches may overlap, or ``random`` for a run of
    12 or more ``CHARACTER_PATTERN`` characters outside those matches that the model classifies as
    random. Spans are sorted by start, then by kind in the order above. Null or empty text has no
    spans. No shuffle is needed, and duplicate rows are preserved.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the name.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_model = broadcast_model(docs.sparkSession, model)

    @arrow_udf("array<struct<kind string, start long, end long>>")
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        spans = [()] * len(texts)
        for row_idx, text in _prefilter_texts(texts, get_model()):
            spans[row_idx] = _find_secret_spans(text, get_model(), whole_matches)
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return docs.select("doc_id", find_spans_udf(sanitized_text()).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping spans.

    Other columns, null texts and texts without secrets are unchanged.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_model = broadcast_model(docs.sparkSession, model)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row_idx, text in _prefilter_texts(texts, get_model()):
            if spans := _find_secret_spans(text, get_model()):
                redacted[row_idx] = placeholder.join(
                    text[start:end] for start, end in _iter_gaps(spans, len(text))
                )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", coalesce(redact_udf(sanitized_text()), "text"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
