"""Index arithmetic for ragged arrays: variable-length lists stored in flat arrays."""

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts):
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts):
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(start, stop):
    """Expand half-open ranges into (range index, value) arrays with one row per integer."""
    counts = np.maximum(stop - start, 0)
    parent = parent_indices(counts)
    return (
        parent,
        np.arange(len(parent)) + (start - counts_to_offsets(counts)[:-1])[parent],
    )


def run_starts(*keys):
    """Return a mask of the first row and every row where a key differs from the previous row."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def positions_in_runs(key):
    """Return each row's zero-based position within its run of equal keys."""
    is_run_start = run_starts(key)
    return (
        np.arange(len(key)) - np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    )


def factorize(*keys):
    """Encode distinct key tuples in ascending order as (code per row, first row per code)."""
    order = np.lexsort(keys[::-1])
    is_run_start = run_starts(*(key[order] for key in keys))
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return codes, order[is_run_start]


def odd_count_rows(*keys):
    """Return one row index per key tuple that occurs an odd number of times, in key order."""
    codes, first_rows = factorize(*keys)
    return first_rows[np.bincount(codes) % 2 == 1]


def first_per_group(group, *order_keys):
    """Return the index of each group's first row when sorted by ``order_keys``."""
    order = np.lexsort((*order_keys[::-1], group))
    return order[run_starts(group[order])]


def group_min(group, values, size):
    """Return the minimum of each group, or infinity for an empty group."""
    minima = np.full(size, np.inf)
    np.minimum.at(minima, group, values)
    return minima


def group_max(group, values, size):
    """Return the maximum of each group, or negative infinity for an empty group."""
    return -group_min(group, -values, size)


def component_roots(size, a, b):
    """Label ``size`` nodes with the lowest node in their component, given edges a[i]-b[i]."""
    root = np.arange(size)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


def pack_lists(counts, values):
    """Build an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_lengths(lists):
    """Return the length of each list in an Arrow list array, with 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def pack_structs(matrix, names):
    """Build an Arrow struct array with one field per matrix column."""
    return pa.StructArray.from_arrays(list(np.ascontiguousarray(matrix.T)), list(names))


def field_values(structs, name):
    """Return one field of an Arrow struct array as a NumPy array."""
    return structs.field(name).to_numpy(zero_copy_only=False)


def field_matrix(structs, names):
    """Return the named fields of an Arrow struct array as the columns of a matrix."""
    return np.column_stack([field_values(structs, name) for name in names])
