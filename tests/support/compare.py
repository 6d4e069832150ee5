"""Helpers for order-independent row comparison."""

import pytest


def collect(df) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: list[dict], *key_cols: str) -> dict:
    """Index rows by the given columns, asserting that keys are unique."""
    rows_by_key = {
        tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def close(value, rel_tol=1e-9, abs_tol=1e-11):
    """Wrap ``value`` for approximate numeric comparison, recursing into dicts."""
    if isinstance(value, dict):
        return {key: close(item, rel_tol, abs_tol) for key, item in value.items()}
    return (
        None if value is None else pytest.approx(value, rel_tol, abs_tol, nan_ok=True)
    )


def _sort_key(row: dict):
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in values if isinstance(value, float)]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == {
            k: close(v) if isinstance(v, float) else v for k, v in expected_row.items()
        }
