"""Test graph algorithms and fuzzy text matching against brute-force implementations."""

from collections import defaultdict
from itertools import combinations, product
from random import Random

from coursemill.operators.graph import resolve_terminal_nodes, connected_components
from coursemill.operators.similarity import (
    find_edit_distance_pairs,
    find_spanning_edges,
)
from tests.support import brute_force
from tests.support.compare import assert_rows


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1_000, node) for node in range(1_001, 1_300)]
    edges += [tuple(rng.sample(range(2_000, 2_400), 2)) for _ in range(180)]
    components = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    ).collect():
        components[row.component].add(row.node)
    assert set(
        map(frozenset, components.values())
    ) == brute_force.find_connected_components(edges)


def test_connected_components_ignores_self_loops_and_null_endpoints(spark):
    edges_df = spark.createDataFrame([(1, 1), (2, None)], "a int, b int")
    assert connected_components(edges_df).isEmpty()


def test_resolves_terminal_nodes_and_detects_cycles(spark):
    successors = {node: node + 1 for node in range(70)}
    successors |= {100: 101, 101: 102, 102: 100, 103: 102, 104: 104, 105: 33}
    edges_df = spark.createDataFrame(
        list(successors.items()), "node int, successor int"
    )
    expected = [
        (node, *brute_force.find_chain_end(successors, node)) for node in successors
    ]
    assert_rows(
        resolve_terminal_nodes(edges_df).select("node", "end", "hops"), expected
    )


def _generate_similar_texts(seed):
    """Generate short texts and long texts with a shared prefix, each with up to three typos."""
    rng = Random(seed)
    texts = set()
    for _ in range(130):
        text = rng.choice(
            ["", "ab", "ababa", "bacharelado em artes", "bacharelado em letras"]
        )
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "\U0001f3a8"])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def _close(pairs):
    scored_pairs = ((*pair, brute_force.edit_distance(*pair)) for pair in pairs)
    return [row for row in scored_pairs if row[2] in (1, 2)]


def _create_text_df(spark, texts):
    return spark.createDataFrame(
        [(text,) for text in [*texts, *texts[:5], None]], "text string"
    )


def test_refining_oversized_blocks_preserves_all_matching_pairs(spark):
    left_texts = _generate_similar_texts(4)
    right_texts = _generate_similar_texts(5)
    pairs_df = find_edit_distance_pairs(
        _create_text_df(spark, left_texts),
        _create_text_df(spark, right_texts),
        block_rows=2,
    )
    assert_rows(pairs_df, _close(product(left_texts, right_texts)))


def test_self_join_returns_each_pair_once(spark):
    texts = _generate_similar_texts(6)
    pairs_df = find_edit_distance_pairs(_create_text_df(spark, texts), block_rows=2)
    ordered_pairs_df = pairs_df.selectExpr(
        "least(text, other)", "greatest(text, other)", "distance"
    )
    assert_rows(ordered_pairs_df, _close(combinations(texts, 2)))


def test_spanning_edges_preserve_connected_components(spark):
    rng = Random(7)
    texts = {
        *_generate_similar_texts(7),
        *("".join(rng.choices("abcdef", k=8)) for _ in range(500)),
    }
    edges = (
        find_spanning_edges(_create_text_df(spark, sorted(texts)))
        .where("text != other")
        .collect()
    )
    expected = [pair[:2] for pair in _close(combinations(texts, 2))]
    assert brute_force.find_connected_components(
        list(map(tuple, edges))
    ) == brute_force.find_connected_components(expected)


def test_spanning_edge_count_stays_close_to_node_count(spark):
    names_df = spark.range(10_000).selectExpr("'coordenador ' || id")
    edges = list(map(tuple, find_spanning_edges(names_df).collect()))
    assert len(edges) < 11_000
    assert [
        len(component) for component in brute_force.find_connected_components(edges)
    ] == [10_000]
