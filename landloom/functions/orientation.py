"""Numerically robust orientation predicate (which side of a line a point is on) in SQL."""

Position = tuple[str, str]


def _two_diff_sql(*pairs: tuple[str, str]) -> str:
    """Build SQL for each p - q: rounded ``value``, ``high``/``low`` split and error ``lost``."""
    diffs = ", ".join(
        f"named_struct('p', {p}, 'q', {q}, 'value', {p} - {q})" for p, q in pairs
    )
    high = f"d.value * {2**27 + 1}d - (d.value * {2**27 + 1}d - d.value)"
    error = "d.p - (d.value + (d.p - d.value)) + (d.p - d.value - d.q)"
    fields = (
        f"'value', d.value, 'high', {high}, 'low', d.value - ({high}), 'lost', {error}"
    )
    return f"transform(array({diffs}), d -> named_struct({fields}))"


def _product_error_sql(a: str, b: str) -> str:
    """Build SQL for the rounding error in a product of ``_two_diff_sql`` values (Dekker, 1971)."""
    low_terms = f"{a}.high * {b}.low + {a}.low * {b}.high + {a}.low * {b}.low"
    product_error = f"{a}.high * {b}.high - {a}.value * {b}.value + {low_terms}"
    return f"({product_error} + ({a}.value * {b}.lost + {b}.value * {a}.lost))"


def orientation_sql(start: Position, end: Position, point: Position) -> str:
    """Build SQL giving 1 if ``point`` is left of ``start`` -> ``end``, -1 if right, 0 if collinear.

    When rounding could affect the sign, the error terms are added back, doubling the precision.
    """
    pairs = (
        (end[0], start[0]),
        (point[1], start[1]),
        (end[1], start[1]),
        (point[0], start[0]),
    )
    left, right = (
        "({} - {}) * ({} - {})".format(*a, *b) for a, b in (pairs[:2], pairs[2:])
    )
    error = (
        f"{_product_error_sql('f[0]', 'f[1]')} - {_product_error_sql('f[2]', 'f[3]')}"
    )
    error = f"transform(array({_two_diff_sql(*pairs)}), f -> {error})[0]"
    return f"""int(sign(nanvl(CASE
        WHEN abs({left} - {right}) >= 1e-15d * abs({left}) THEN {left} - {right}
        ELSE rint(({left} - {right} + {error}) / abs({left}) * 1e30d) END, 0d)))"""
