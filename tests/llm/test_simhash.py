"""Test SimHash clustering against reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from solvara.llm import queries
from solvara.llm.graph import connected_components
from solvara.llm.simhash import build_anchor_edges
from solvara.sources.tables import create_small_dataframe
from tests.llm import made_up


def reference_fingerprint(text):
    words = made_up.split_words(made_up.ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges):
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, frozenset([left])) | component_by_node.get(
            right, frozenset([right])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {members for members in component_by_node.values() if len(members) > 1}


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir):
    fingerprints = {
        key: reference_fingerprint(row["text"])
        for key, row in made_up.read_rows(corpus_dir, "documents").items()
    }
    components = find_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    component_ids = {
        member: min(members) for members in components for member in members
    }
    expected = [
        (key, f"{value:016x}", component_ids.get(key, key))
        for key, value in sorted(fingerprints.items())
    ]
    assert sorted(queries.simhash_dedup(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_anchor_edges_preserve_connected_components(spark, max_distance):
    rng = random.Random(max_distance)
    values = {0, 1, 2**63, 2**63 + 1, 2**64 - 1}
    for _ in range(40):
        base_hash, bits = rng.getrandbits(64), [0, 63, *rng.sample(range(1, 63), 7)]
        values |= {
            base_hash ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            for _ in range(5)
        }
    fingerprints_df = create_small_dataframe(
        spark,
        zip(np.array(list(values), np.uint64).view(np.int64)),
        "fingerprint BIGINT",
    )
    edges = [
        (left % 2**64, right % 2**64)
        for left, right in build_anchor_edges(fingerprints_df, max_distance).collect()
    ]
    assert all((left ^ right).bit_count() <= max_distance for left, right in edges)
    reference_edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert find_connected_components(edges) == find_connected_components(
        reference_edges
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_on_path_and_star_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(1000, leaf) for leaf in range(1001, 1200)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)
    ] * 2
    edges_df = create_small_dataframe(
        spark, edges, "left BIGINT, right BIGINT"
    ).repartition(3)
    actual = connected_components(edges_df, links_per_task).collect()
    assert len({row.node for row in actual}) == len(actual)
    components = {
        frozenset(row.node for row in actual if row.component == component_id)
        for _, component_id in actual
    }
    assert components == find_connected_components(edges)
