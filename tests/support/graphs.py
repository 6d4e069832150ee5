"""Reference graph algorithms over adjacency dicts."""


def hops_from(source, adjacency: dict) -> dict:
    """Return the shortest hop count to each reachable node, using breadth-first search."""
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def components(adjacency: dict) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {}
    for node in sorted(adjacency):
        if node not in labels:
            labels.update(dict.fromkeys(hops_from(node, adjacency), node))
    return labels


def density_clusters(neighbours: dict, core_nodes: set) -> dict:
    """Map each node to its DBSCAN cluster. Each node's neighbours must include the node itself."""
    core_labels = components(
        {node: neighbours[node] & core_nodes for node in core_nodes}
    )
    return {
        node: min(map(core_labels.get, neighbours[node] & core_nodes), default=None)
        for node in neighbours
    }
