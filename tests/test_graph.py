"""Test graph jobs against brute-force references and synthetic graphs with known structure."""

import random
from collections import defaultdict

import numpy as np
import pytest

from spinlake.graph import co_listening, queries
from spinlake.graph.adjacency import cached_adjacency
from spinlake.graph.co_listening import artist_co_listening
from spinlake.graph.communities import artist_communities, detect_communities
from spinlake.graph.components import artist_identity_groups, connected_components
from spinlake.graph.pagerank import _take_steps, pagerank
from tests.builders import (
    make_catalog,
    make_events,
    make_df,
    genre_sessions,
    play,
    song,
)
from tests.comparison import as_tuples, assert_rows, get_physical_plan


def exact_pagerank(nodes, edges):
    node_index = {node: i for i, node in enumerate(nodes)}
    transition = np.zeros((len(nodes), len(nodes)))
    for source, target, weight, *_ in edges:
        transition[node_index[source], node_index[target]] = weight
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition.T, teleport))
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [
            (0, 0, 1),
            (1, 2, 3),
            (2, 1, 1),
            (3, 1, 1),
            *((n, n + 1, 1) for n in range(3, 14)),
        ],
    ],
    ids=["no edges", "traps and a chain"],
)
def test_pagerank_matches_exact_solution_on_degenerate_graphs(
    spark, no_broadcasts, edges
):
    edges_df = make_df(spark, edges, source="bigint", target="bigint", weight="bigint")
    scores = pagerank(
        spark.range(16).toDF("node"), edges_df, damping=0.85, tolerance=1e-6
    )
    assert dict(as_tuples(scores)) == pytest.approx(
        exact_pagerank(range(16), edges), rel=1e-6
    )


def test_scores_below_broadcast_threshold_are_not_broadcast_each_iteration(
    spark, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", 10_000)
    plans = []

    def take_steps_spy(state, send):
        plans.append(get_physical_plan(send(state)))
        return _take_steps(state, send)

    monkeypatch.setattr(f"{pagerank.__module__}._take_steps", take_steps_spy)
    edges = [(n, n // 2, 1) for n in range(1, 100)]
    edges_df = make_df(spark, edges, source="bigint", target="bigint", weight="bigint")
    scores = pagerank(
        spark.range(100).toDF("node"), edges_df, damping=0.85, tolerance=1e-6
    )
    assert dict(as_tuples(scores)) == pytest.approx(
        exact_pagerank(range(100), edges), rel=1e-6
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_incoming_hub_edges_are_balanced_across_partitions(spark):
    edges = spark.range(330_000).selectExpr(
        "id % 5000 AS source", "id % 2 * id AS target"
    )
    nodes = spark.range(5000).toDF("node")
    with cached_adjacency(edges, nodes) as send:
        messages = send(nodes).selectExpr("spark_partition_id() AS task")
        partition_sizes = [
            size for _, size in messages.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 330_000 and max(partition_sizes) < 330_000 * 0.4


def test_hub_sharding_emits_each_edge_exactly_once(spark, no_broadcasts):
    pairs = [(0, n) for n in range(300)] + [(1, 2)]
    edges = make_df(spark, pairs, source="bigint", target="bigint")
    nodes = spark.range(3).toDF("node")
    with cached_adjacency(edges, nodes, hub_degree=10) as send:
        messages = send(nodes)
        assert_rows(messages.select("source", "target"), pairs)
        assert messages.filter("source = 0").select("shard").distinct().count() > 100


def test_connected_components_handles_long_chains_in_any_order(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((n, n + 1) for n in range(500, 600)), (900, 900)]
    components = connected_components(
        make_df(spark, edges * 2, left="int", right="int")
    )
    assert_rows(
        components,
        [(n, 0) for n in range(1, 200)] + [(n, 500) for n in range(501, 601)],
    )


def test_blank_names_do_not_link_artists(spark):
    names = [("c", "ÉA"), ("b", " éa "), ("b", "Bo"), ("a", "bo")]
    names += [("x", " "), ("y", ""), ("", "Bo")]
    catalog = make_catalog(
        spark, [song(artist_id=key, artist_name=name) for key, name in names]
    )
    assert_rows(
        artist_identity_groups(catalog),
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("x", "x", 1), ("y", "y", 1)],
    )


@pytest.mark.parametrize("marathons", [1, 2, 5, 70])
def test_co_listening_is_exact_with_any_number_of_large_sessions(spark, marathons):
    rng = random.Random(marathons)
    artists = [f"Artist {n}" for n in range(60)]
    session_sizes = [rng.randint(20, 60) for _ in range(marathons)] + [2, 3, 4] * 15
    sessions_by_artist = defaultdict(set)
    for session_id, size in enumerate(session_sizes):
        for artist in rng.sample(artists, size):
            sessions_by_artist[artist].add(session_id)

    expected = []
    for artist, sessions in sessions_by_artist.items():
        neighbours = sorted(
            (
                -len(sessions & other_sessions) / len(sessions | other_sessions),
                other_artist,
                len(sessions & other_sessions),
            )
            for other_artist, other_sessions in sessions_by_artist.items()
            if other_artist != artist and len(sessions & other_sessions) >= 2
        )
        for rank, (neg_jaccard, other_artist, shared_count) in enumerate(
            neighbours[:3], 1
        ):
            expected.append((artist, rank, other_artist, shared_count, -neg_jaccard))

    rows = [
        play(artist=artist, sessionid=n)
        for artist, sessions in sessions_by_artist.items()
        for n in sessions
    ]
    assert_rows(
        artist_co_listening(make_events(spark, rows), size=3, marathon_artists=10),
        expected,
    )


@pytest.mark.parametrize("marathons", [30, 100])
def test_large_sessions_among_regular_sessions_add_few_candidates(
    spark, monkeypatch, marathons
):
    rng, num_artists = random.Random(marathons), 1200
    sessions = [rng.sample(range(num_artists), 120) for _ in range(marathons)]
    clusters = [range(start, start + 12) for start in range(0, num_artists, 12)]
    sessions += [rng.sample(cluster, 5) for cluster in clusters for _ in range(50)]
    rows = [
        play(artist=f"{a}", sessionid=n)
        for n, artists in enumerate(sessions)
        for a in artists
    ]
    candidate_dfs = []
    generate_candidates = co_listening.marathon_candidates

    def candidates_spy(*args):
        candidate_dfs.append(generate_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(co_listening, "marathon_candidates", candidates_spy)
    assert (
        artist_co_listening(make_events(spark, rows), marathon_artists=100).count()
        == 10 * num_artists
    )
    assert candidate_dfs[0].count() < 10 * num_artists


def test_artists_far_apart_in_their_sessions_form_one_community(spark):
    rows = []
    for session_id in range(12):
        first, last = ("Ana", "Bo") if session_id % 2 else ("Cy", "Di")
        artist_sequence = [first, *[None] * 5]
        rows += [
            play(n, sessionid=session_id, artist=artist)
            for n, artist in enumerate(artist_sequence)
        ]
        rows.append(play(ts=None, sessionid=session_id, artist=last))
    result = artist_communities(make_events(spark, rows), resolution=0.5).select(
        "artist", "community"
    )
    assert_rows(result, [("Ana", "Ana"), ("Bo", "Ana"), ("Cy", "Cy"), ("Di", "Cy")])


def test_long_chain_is_merged_while_modularity_increases(spark):
    weighted_edges = [
        (*endpoints, 1) for n in range(149) for endpoints in ((n, n + 1), (n + 1, n))
    ]
    edges = make_df(
        spark, weighted_edges, source="bigint", target="bigint", weight="bigint"
    )
    assert (
        detect_communities(edges, resolution=0).select("community").distinct().count()
        == 1
    )


def test_communities_recover_ground_truth_genres(spark):
    isolated_plays = [
        play(artist="Loner", userid="9"),
        play(artist=None),
        play(userid="", artist="Shy"),
    ]
    rows = as_tuples(
        artist_communities(make_events(spark, genre_sessions() + isolated_plays))
    )
    communities = defaultdict(set)
    for artist, community, *_ in rows:
        communities[community].add(artist)
    assert all(
        size == len(communities[name]) and name in communities[name]
        for _, name, size, _ in rows
    )
    genres = [
        {artist.split()[0] for artist in members} - {"Star"}
        for members in communities.values()
    ]
    assert sorted(map(sorted, genres)) == [
        ["Folk"],
        ["Jazz"],
        ["Loner"],
        ["Punk"],
        ["Shy"],
    ]


def test_sparse_community_fragments_are_merged(spark, no_broadcasts):
    rng = random.Random(5)
    pairs = {
        (n, rng.randrange(n % 2, 200, 2)) for n in range(200) for _ in range(4)
    } | {(0, 1)}
    weighted_edges = [
        (*endpoints, 1) for a, b in pairs if a != b for endpoints in ((a, b), (b, a))
    ]
    edges = make_df(
        spark, weighted_edges, source="bigint", target="bigint", weight="bigint"
    )
    labels = as_tuples(detect_communities(edges, resolution=0.2))
    assert len(labels) == 200 and len({label for _, label in labels}) == 2
    assert len({(node % 2, label) for node, label in labels}) == 2
