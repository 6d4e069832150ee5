"""Helpers to select, rename and validate columns, for layers whose schema varies by supplier."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from landloom.functions.text import column_name, named


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names, replacing each space, '-' and '/' with an underscore."""
    names = [column_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}.")
    return df.toDF(*names)


def existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the names that are columns of ``df``, in the order given."""
    present = set(df.columns)
    return [name for name in names if name in present]


def select_attributes(layer: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns that exist, followed by the geometry."""
    return layer.select(*map(named, existing_columns(layer, names)), "geometry")


def column_or_null(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return the column, or a typed null column of the same name if it is missing."""
    return named(name) if name in df.columns else lit(None).cast(data_type).alias(name)


def with_missing_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Add a typed null column for each name that is missing from ``df``."""
    columns = {
        name: column_or_null(df, name, data_type)
        for name, data_type in column_types.items()
    }
    return df.withColumns(columns)


def rename_and_move_last(df: DataFrame, name: str, new_name: str) -> DataFrame:
    """Rename a column and move it to the end."""
    return df.select(*map(named, df.drop(name).columns), named(name).alias(new_name))


def require_columns(df: DataFrame, names: Sequence[str], dataset_name: str) -> None:
    """Raise ``ValueError`` if any of the required columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"No {', '.join(missing)} in {dataset_name}, only {', '.join(df.columns)}."
        )
