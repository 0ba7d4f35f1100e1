"""Test the iterative graph operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import collect_by_key, connect_duckdb, make_df, rows
from tidebook.operators.graph import (
    connected_components,
    resolve_chains,
    find_component_roots,
)
from tidebook.queries.identity import account_identity_clusters
from tidebook.queries.options import SAMPLE_OPTIONS


def flood_fill_components(linked_groups):
    neighbours = defaultdict(set)
    for group in linked_groups:
        for node in group:
            neighbours[node].update(group)
    components = set()
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - visited
            )
        components.add(frozenset(visited))
    return components


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_component_root_is_minimum_node(edges):
    roots = find_component_roots(31, np.array(edges).T)
    assert all(
        roots[node] == min(component)
        for component in flood_fill_components(edges)
        for node in component
    )


def test_connected_components_across_many_small_chunks(spark, spark_settings):
    spark_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
        }
    )
    rng = random.Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(40)]
    edges += [("hub", f"leaf{n}") for n in range(900)] + [
        ("alone", "alone"),
        ("", "é"),
        ("é", ""),
    ]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(120)]
    edges_df = make_df(
        spark,
        "source string, target string",
        ({"source": a, "target": b} for a, b in edges),
    )
    members = defaultdict(set)
    for node, component in collect_by_key(
        connected_components(edges_df, batches_per_chunk=1), "node", "component"
    ).items():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == flood_fill_components(edges)
    assert all(component in nodes for component, nodes in members.items())


def test_empty_graph_returns_no_rows(spark):
    assert (
        connected_components(make_df(spark, "source string, target string", [])).count()
        == 0
    )
    assert resolve_chains(make_df(spark, "node string, target string", [])).count() == 0


@pytest.mark.parametrize("with_cycles", [False, True])
def test_resolve_chains_matches_naive_traversal(spark, with_cycles):
    targets = {f"long{n}": f"long{n + 1}" for n in range(70)} | {
        f"fan{n}": "long60" for n in range(50)
    }
    if with_cycles:
        targets |= {f"ring{n}": f"ring{(n + 1) % 7}" for n in range(7)} | {
            "self": "self",
            "tail0": "ring3",
        }
        targets |= {f"tail{n + 1}": f"tail{n}" for n in range(300)}

    def traverse_chain(node):
        for hops in range(len(targets) + 1):
            if node not in targets:
                return node, hops
            node = targets[node]
        return None, None

    edges_df = make_df(
        spark,
        "node string, target string",
        ({"node": n, "target": t} for n, t in targets.items()),
    )
    assert collect_by_key(resolve_chains(edges_df), "node", "chain_end", "hops") == {
        node: traverse_chain(node) for node in targets
    }


def test_identity_clusters_match_flood_fill(spark, odd_dir):
    linked_groups = connect_duckdb(odd_dir).sql(
        f"""
        SELECT ['company:' || hs_object_id] FROM crm_companies
        UNION ALL SELECT list('company:' || hs_object_id) FROM crm_companies
                  WHERE lower(domain) NOT IN {("", *SAMPLE_OPTIONS.rules.generic_domains)} GROUP BY lower(domain)
        UNION ALL SELECT ['workspace:' || id, 'company:' || hubspot_company_id, 'customer:' || stripe_customer_id]
                  FROM app_workspaces
        UNION ALL SELECT ['customer:' || customer_id, 'workspace:' || metadata.workspace_id,
                          'company:' || metadata.hubspot_company_id] FROM billing_subscriptions"""
    )
    clusters = flood_fill_components(
        [node for node in nodes if node] for (nodes,) in linked_groups.fetchall()
    )
    expected = [
        (
            node,
            min(cluster),
            len(cluster),
            Counter(member.split(":")[0] for member in cluster)["company"],
        )
        for cluster in clusters
        for node in cluster
    ]
    assert rows(account_identity_clusters(spark, odd_dir)) == sorted(expected)
