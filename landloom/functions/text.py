"""Normalization and formatting of names, codes and numbers."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    floor,
    format_number,
    lit,
    lower,
    nullif,
    translate,
    when,
)
from pyspark.sql.types import StringType

from landloom.functions.points import is_finite

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)
# Characters replaced with an underscore when converting a property name to a column name.
NAME_SEPARATORS = " -/"

_DECIMAL_NUMBER = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build a SQL string literal, hex-encoded so that no characters need escaping."""
    return f"string(X'{text.encode().hex()}')"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def trim_whitespace(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def column_name(name: str) -> str:
    """Trim and lowercase a name, replacing each separator with an underscore."""
    return (
        name.strip(WHITE_SPACE)
        .lower()
        .translate(dict.fromkeys(map(ord, NAME_SEPARATORS), "_"))
    )


def as_column_name(name: Column | str) -> Column:
    """Apply the ``normalize_column_name`` rules to the values of a column."""
    return translate(
        lower(trim_whitespace(name)), NAME_SEPARATORS, "_" * len(NAME_SEPARATORS)
    )


def _normalize_names(names: pa.Array) -> pa.Array:
    normalized = (
        name and unicodedata.normalize("NFC", name).lower()
        for name in names.to_pylist()
    )
    return pa.array(normalized, pa.string())


def name_match_key(name: Column | str) -> Column:
    """Trim, NFC-normalize and lowercase a name for matching. Accents are kept; blanks are null."""
    return arrow_udf(_normalize_names, StringType())(
        nullif(trim_whitespace(name), lit(""))
    )


def number_or_zero(text: Column | str) -> Column:
    """Parse trimmed text as a finite decimal number, such as '+7.' or '1.2e3', defaulting to 0."""
    text = trim_whitespace(text)
    number = when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return when(is_finite(number), number).otherwise(0.0)


def name_or_default(name: Column | str, default: str) -> Column:
    """Return the name, or ``default`` if it is null or empty."""
    return coalesce(nullif(name, lit("")), lit(default))


def format_thousands(number: Column) -> Column:
    """Round a double half up to an integer and format it with comma thousands separators."""
    rounded = when(
        F.abs(number) < 2.0**52, floor(number + 0.5).cast("double")
    ).otherwise(number)
    return format_number(rounded, 0)
