"""Tests for jobs and operators on the region adjacency graph."""

import random

import pytest

from landloom.operators.districts import PartitionedGraph
from landloom.operators.graph import symmetrize_links, connected_components
from landloom.plain_sql import load_job_sql
from landloom.plans import neighbours
from tests.support import graphs
from tests.support.compare import assert_same_rows, collect, index_by_key


def _build_adjacency(nodes, links) -> dict:
    adjacency = {node: set() for node in nodes}
    for a, b in links:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


@pytest.fixture(scope="module")
def borders(sql, usable_regions):
    pairs = sql(load_job_sql("region_adjacency"))
    return _build_adjacency(
        usable_regions, ((row["region_a"], row["region_b"]) for row in pairs)
    )


def _assert_greedy_colouring(colours: dict, graph: dict):
    assert set(colours) == set(graph)
    for node, adjacent_nodes in graph.items():
        adjacent_colours = {colours[other] for other in adjacent_nodes}
        assert colours[node] not in adjacent_colours and adjacent_colours >= set(
            range(colours[node])
        )


def _nearest_sources(sources, graph: dict) -> dict:
    hops_by_source = {source: graphs.hops_from(source, graph) for source in sources}
    return {
        node: min(
            ((hops[node], s) for s, hops in hops_by_source.items() if node in hops),
            default=None,
        )
        for node in graph
    }


def test_landmass_components(run, usable_regions, borders):
    landmass_ids = graphs.components(borders)
    expected = []
    for key in usable_regions:
        members = [
            row
            for other, row in usable_regions.items()
            if landmass_ids[other] == landmass_ids[key]
        ]
        countries = {row["admin"] for row in members} - {None}
        counts = {"n_regions": len(members), "n_countries": len(countries)}
        expected.append({"region_id": key, "landmass_id": landmass_ids[key], **counts})
    assert_same_rows(run(neighbours.landmass_components), expected)


def test_hops_to_major_city(run, sql, borders):
    pairs = sql(load_job_sql("spatial_join"))
    hubs = {row["region_id"] for row in pairs if (row["pop_max"] or 0) >= 1_000_000}
    expected = [
        {
            "region_id": key,
            **dict(zip(("hops", "hub_region_id"), nearest or (None, None))),
        }
        for key, nearest in _nearest_sources(hubs, borders).items()
    ]
    assert_same_rows(run(neighbours.hops_to_major_city), expected)


def test_map_colouring(run, borders):
    rows = index_by_key(run(neighbours.map_colouring), "region_id")
    _assert_greedy_colouring(
        {key: row["color_index"] for key, row in rows.items()}, borders
    )
    assert all(row["n_neighbours"] == len(borders[key]) for key, row in rows.items())


def test_connected_components_across_multiple_tasks(spark, as_on_a_cluster):
    ids = random.Random(1).sample(range(-(10**15), 10**15), 1500)
    chain = list(zip(ids[:900], ids[1:901]))
    star = [(ids[1000], leaf) for leaf in ids[1001:]]
    links = random.Random(2).sample(chain + star, len(chain + star))
    result_df = connected_components(
        spark.createDataFrame(links, "a long, b long"), links_per_task=150
    )
    expected = graphs.components(_build_adjacency(ids[:901] + ids[1000:], links))
    assert dict(result_df.collect()) == expected


@pytest.fixture
def lattice(spark):
    """Build a partitioned lattice graph with missing links and isolated nodes in each partition."""
    rng, nodes = random.Random(3), range(240)
    links = [(a, a + step) for a in nodes for step in (1, 12, 13) if rng.random() < 0.7]
    links = [(a, b) for a, b in links if b in nodes and a % 17 and b % 17]
    graph_dfs = (
        spark.createDataFrame(
            [(n, n, 1) for n in nodes], "node long, place long, copies long"
        ),
        symmetrize_links(spark.createDataFrame(links, "a long, b long")),
    )
    return PartitionedGraph(*graph_dfs, district_size=40), _build_adjacency(
        nodes, links
    )


def test_hops_across_partitions(spark, lattice):
    graph, adjacency = lattice
    sources_df = spark.createDataFrame(
        [(n, n) for n in (1, 120, 123)], "node long, origin long"
    )
    actual = {
        row["node"]: (row["hops"], row["origin"])
        for row in collect(graph.hops_from(sources_df))
    }
    assert {node: actual.get(node) for node in adjacency} == _nearest_sources(
        (1, 120, 123), adjacency
    )


def test_colouring_across_partitions_terminates_with_isolated_nodes(lattice):
    graph, adjacency = lattice
    colours = {
        row["node"]: row["colours"][0][0] for row in collect(graph.greedy_colours())
    }
    _assert_greedy_colouring(colours, adjacency)
