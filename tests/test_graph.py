"""Compare the graph operators and ferry times with plain Python reference implementations."""

import heapq
import random

import pytest

from fleetmart.operators import graph
from fleetmart.plans.operations.network import ferry_time_to_base
from tests.comparison import run_sql
from tests.rows import sorted_rows, make_df

ROUTES_SQL = """
    SELECT departure_airport, arrival_airport,
        min(epoch_us(scheduled_arrival) - epoch_us(scheduled_departure)) // 60000000
    FROM flights
    WHERE NOT cancelled AND departure_airport <> arrival_airport
        AND scheduled_arrival >= scheduled_departure + INTERVAL 1 MINUTE
    GROUP BY ALL
"""
MAINTENANCE_BASES_SQL = """
    SELECT DISTINCT airport FROM maintenance_events WHERE kind = 'Revision' AND airport NOTNULL
"""


def dijkstra(edges, targets):
    """Return the (cost, hops, target) of the shortest path for each node that can reach a target."""
    shortest_paths = {}
    queue = sorted((0, 0, target, target) for target in targets)
    while queue:
        cost, hops, target, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (cost, hops, target)
            for source, destination, weight in edges:
                if destination == node:
                    heapq.heappush(queue, (cost + weight, hops + 1, target, source))
    return shortest_paths


def test_nearest_targets_breaks_ties_by_hops_and_then_by_target(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randint(1, 3)) for _ in range(170)
    ]
    targets = [5, 17, 40, 99]

    result = graph.nearest_targets(
        make_df(spark, "source destination weight", edges),
        make_df(spark, "node", list(zip(targets))),
    )

    assert sorted_rows(result) == sorted_rows(
        [(node, *path) for node, path in dijkstra(edges, targets).items()]
    )


@pytest.mark.parametrize("extracts", ["sample", "awkward", "empty"])
def test_ferry_times_match_shortest_paths_over_flown_routes(request, spark, extracts):
    source = request.getfixturevalue(extracts)
    routes = [tuple(row.values()) for row in run_sql(source, ROUTES_SQL).to_pylist()]
    bases = run_sql(source, MAINTENANCE_BASES_SQL)["airport"].to_pylist()
    paths = dijkstra(routes, bases)
    airports = {*bases, *(airport for route in routes for airport in route[:2])}

    expected = [(airport, *paths.get(airport, [None] * 3)) for airport in airports]
    assert sorted_rows(ferry_time_to_base(spark, source)) == sorted_rows(expected)


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [
        (300, 300)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for source, destination in edges:
        merged = components[source] | components[destination]
        components.update(dict.fromkeys(merged, merged))

    result = graph.connected_components(make_df(spark, "source destination", edges))

    expected = [
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    ]
    assert sorted_rows(result) == sorted_rows(expected)


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    iterations, cut_lineage = [], graph.cut_lineage
    monkeypatch.setattr(
        graph, "cut_lineage", lambda df: iterations.append(1) or cut_lineage(df)
    )
    chain_df = make_df(
        spark, "source destination", [(node, node + 1) for node in range(200)]
    )

    assert sorted_rows(graph.connected_components(chain_df)) == [
        (node, 0) for node in range(1, 201)
    ]
    assert len(iterations) <= 10
