"""Synthetic test texts and reference implementations of the operators' shared helpers."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "a a a a",
    "no\u00a0break\u2003here \x1c\x85 \x00 nul",
    "\U0001f600 Ünï ÇODE İ ß 漢字 e\u0301",
    "same line\nsame line\n\n \nsame line\r\nsame line",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int, vocabulary_size: int = 5000) -> str:
    """Generate synthetic text with Zipf-like word frequencies, as in natural language."""
    rng = random.Random(seed)
    ranks = (int(vocabulary_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        str(rank * 37).translate(str.maketrans("0123456789", "aeiontsrld"))
        for rank in ranks
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns or need quoting."""
    column_names = ("key", "size", "count", "N", "a.b", "col", "pos", *extra_names)
    return df.select("*", *(lit("mine").alias(name) for name in column_names))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
