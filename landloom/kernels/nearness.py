"""Pairwise distances between two bounded point sets, each a matrix with one row per axis."""

import numpy as np

# Further splitting is not worthwhile once a partition has this few members or candidate pairs.
FEW_MEMBERS, FEW_PAIRS = 24, 30_000


def _split_at_median(members, coords):
    middle = len(members) // 2
    members = members[np.argpartition(coords[np.ptp(coords, axis=1).argmax()], middle)]
    return members[middle:], members[:middle]


def kd_partition(points, max_size):
    """Yield partitions of at most ``max_size`` point indices, splitting on the widest axis."""
    stack = [np.arange(points.shape[1])]
    while stack:
        members = stack.pop()
        if len(members) > max_size:
            stack += _split_at_median(members, points.take(members, axis=1))
        elif len(members):
            yield members


def squared_box_distance_bounds(points, targets):
    """Return the min and max squared distance from the points' bounding box to each target."""
    below = points.min(axis=1)[:, None] - targets
    above = targets - points.max(axis=1)[:, None]
    near = np.maximum(np.maximum(below, above), 0)
    far = np.minimum(below, above)
    return np.einsum("ij,ij->j", near, near), np.einsum("ij,ij->j", far, far)


def squared_distances(points, targets):
    """Return the squared distance from each point (rows) to each target (columns)."""
    total, diff = np.zeros((2, points.shape[1], targets.shape[1]))
    for point_coords, target_coords in zip(points, np.ascontiguousarray(targets)):
        np.subtract(point_coords[:, None], target_coords, out=diff)
        total += np.square(diff, out=diff)
    return total


def iter_candidate_distances(points, targets, select_unresolved):
    """Yield (members, candidates, squared distances) for pairs that box bounds cannot resolve.

    The points are split recursively. For each partition, ``select_unresolved(members, candidates,
    lower, upper)`` receives the ``squared_box_distance_bounds`` of the targets that its parent
    left unresolved. It handles the candidates these bounds resolve and returns a mask of the rest.
    """
    stack = (
        [(np.arange(points.shape[1]), np.arange(targets.shape[1]))]
        if points.size
        else []
    )
    while stack:
        members, candidates = stack.pop()
        coords = points.take(members, axis=1)
        bounds = squared_box_distance_bounds(coords, targets.take(candidates, axis=1))
        candidates = candidates[select_unresolved(members, candidates, *bounds)]
        if len(members) > FEW_MEMBERS and len(members) * len(candidates) > FEW_PAIRS:
            stack += ((half, candidates) for half in _split_at_median(members, coords))
        elif len(candidates):
            yield members, candidates, squared_distances(
                coords, targets.take(candidates, axis=1)
            )


def filter_candidate_pairs(distance_blocks, predicate):
    """Return the (member, candidate) pairs for which ``predicate(members, sq_distances)`` holds."""
    pairs = [np.zeros((2, 0), int)]
    for members, candidates, sq_distances in distance_blocks:
        member, candidate = np.nonzero(predicate(members, sq_distances))
        pairs.append([members[member], candidates[candidate]])
    return np.hstack(pairs)
