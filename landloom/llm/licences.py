"""Detect licences by sentence matching (based on German, Manabe and Inoue, 2010).

Each sentence is normalised and mapped to the IDs of the known licence sentences it contains.
Ordered rules then map the document's sequence of IDs to licences. Rules check both order and
completeness, so they can distinguish licences that differ by a single clause.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from landloom.llm.columns import let
from landloom.llm.licence_rules import CATEGORIES, KEYWORDS, RULES, SENTENCE_PATTERNS

# ID for a sentence that contains a licence keyword but matches no known pattern.
UNKNOWN = "unknown"

# A sentence ends at a blank line, or at ".", "!" or "?" followed by whitespace (except in "v." and
# "Inc."). A single line break is not a boundary, because notices are often hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\binc\.)\s|\n[ \t\r]*+\n"


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a lowercase sentence to space-padded words, without punctuation or comment markers."""
    cleaned = regexp_replace(concat(lit(" "), sentence, lit(" ")), "[^a-z0-9]+", " ")
    return replace(cleaned, lit("licenc"), lit("licens"))


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, substrings))


def _match_known_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs matched in a normalised sentence, in order. Clause lists may match several."""
    matches = [
        struct(regexp_instr(sentence, lit(f" (?:{pattern}) ")).alias("at"), lit(name))
        for name, pattern in patterns.items()
    ]
    matched_ids = sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
        "col2"
    ]
    return let(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(UNKNOWN)))
    )


def _extract_sentence_ids(
    text: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    # A keyword may span a line break, so prefilter the raw text on its longest word only.
    prefilter_words = sorted({max(keyword.split(), key=len) for keyword in keywords})

    def extract_ids(lower_text):
        candidates = F.filter(
            split(lower_text, _SENTENCE_END),
            lambda s: _contains_any(s, prefilter_words),
        )
        legal_sentences = F.filter(
            transform(candidates, _normalise_sentence),
            lambda s: _contains_any(s, keywords),
        )
        ids = flatten(
            transform(legal_sentences, lambda s: _match_known_sentences(s, patterns))
        )
        return when(_contains_any(lower_text, prefilter_words), ids).otherwise(array())

    return let(lower(text), extract_ids)


def _apply_licence_rules(
    sentence_ids: Column, rules: Sequence[tuple[str, str]]
) -> Column:
    """Apply the rules in order, replacing matched IDs, and return the distinct licences found."""
    sequence = array_join(
        transform(sentence_ids, lambda x: format_string("<%s>", x)), ""
    )
    for licence, rule in rules:
        pattern = "".join(
            f"(?:<{token[:-1]}>)?" if token.endswith("?") else f"<{token}>"
            for token in rule.split()
        )
        sequence = regexp_replace(sequence, pattern, f"[{licence}]")
    return array_distinct(regexp_extract_all(sequence, lit(r"\[(.*?)\]")))


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return each document's ``sentence_ids``, ``licences`` in text order, and ``category``.

    The category is that of the most restrictive licence. If no licence is detected, it is
    ``unknown`` when a sentence contains a licence keyword and ``none`` otherwise, including for
    null or empty text. No shuffle is required, and duplicate rows are preserved.
    """
    ids = _extract_sentence_ids(col("text"), sentences, keywords).alias("sentence_ids")
    has_legal_text = size("sentence_ids") > 0
    licences = when(
        has_legal_text, _apply_licence_rules(col("sentence_ids"), rules)
    ).otherwise(array())
    licence_names = array_join("licences", " ")
    category = coalesce(
        *(
            when(licence_names.rlike(pattern), name)
            for name, pattern in CATEGORIES.items()
        ),
        when(has_legal_text, UNKNOWN).otherwise("none"),
    )
    scanned_df = docs.select("doc_id", ids).withColumn("licences", licences)
    return scanned_df.withColumn("category", category)
