"""Invariants that any geometry simplification must satisfy."""

from tests.support import shapes as S


def _shape_structure(shape: dict) -> tuple:
    return (
        shape["type"],
        [len(polygon) for polygon in S.polygons(shape)],
        len(S.paths(shape)),
    )


def assert_simplified(before: dict, after: dict, tolerance: float) -> None:
    """Assert that each path is kept as an ordered subset of its vertices, within tolerance."""
    assert _shape_structure(after) == _shape_structure(before)
    for original, simplified in zip(S.paths(before), S.paths(after)):
        wrapped_vertices = iter(original + original[1:])
        assert all(position in wrapped_vertices for position in simplified)
        assert all(
            S.distance_to_paths([simplified], *xy) <= tolerance * (1 + 1e-9)
            for xy in original
        )


def douglas_peucker_vertex_limit(shape: dict, tolerance: float) -> int:
    return sum(
        max(S.douglas_peucker_count(path, tolerance), 5) for path in S.paths(shape)
    )
