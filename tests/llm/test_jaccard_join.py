"""Tests for the Jaccard join and its prefix tree against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelmill.llm import queries
from labelmill.llm.jaccard_join import drop_near_duplicates, find_jaccard_clusters
from labelmill.llm.prefix_tree import OrderedSets, find_similar_pairs
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents

SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
)


def brute_force_jaccard_join(
    rows: list[tuple], shingle_size: int = 5, percent: int = 75
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[str]:
        count = max(len(words) - shingle_size + 1, len(words) > 0)
        return {" ".join(words[i : i + shingle_size]) for i in range(count)}

    def is_similar(a: set[str], b: set[str]) -> bool:
        if not a or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        return 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)

    ids = [row[0] for row in rows]
    sets = [build_shingles(corpora.split_words(row[1])) for row in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(sets[i], sets[j])
    ]
    roots = corpora.reference_components(ids, [(ids[i], ids[j]) for i, j in edges])
    degrees = Counter(node for edge in edges for node in edge)
    return [(ids[i], len(sets[i]), roots[ids[i]], degrees[i]) for i in range(len(rows))]


@settings(deadline=None)
@given(SETS, st.integers(1, 100), st.sets(st.integers(0, 7)))
def test_prefix_tree_finds_similar_pairs_whose_first_common_element_is_marked(
    sets, percent, marked
):
    weights = np.array([1, 3, 1, 2, 5, 1, 1, 2])
    paths = [sorted(path) for path, _ in sets]
    sizes = np.array(
        [weights[sorted(path)].sum() + unshared_size for path, unshared_size in sets]
    )
    expected = [
        (i, j)
        for i, j in product(range(len(sets)), repeat=2)
        if (common := sorted(sets[i][0] & sets[j][0])) and common[0] in marked
        if (100 + percent) * weights[common].sum() >= percent * (sizes[i] + sizes[j])
    ]
    indices = np.arange(len(sets))
    is_marked = np.isin(range(8), list(marked))
    actual = find_similar_pairs(
        OrderedSets(sizes, paths, weights), indices, indices, percent, is_marked
    )
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(5, 75, 12), (1, 50, 1024)]
)
def test_skewed_clusters_chains_and_shared_passages_match_brute_force(
    spark, width, percent, block_sets
):
    rng = random.Random(width)

    def random_words(length: int) -> list[str]:
        return [f"w{rng.randrange(3000)}" for _ in range(length)]

    def mutate(words: list[str]) -> list[str]:
        position = rng.randrange(len(words))
        return (
            words[:position]
            + random_words(rng.randrange(3))
            + words[position + rng.randrange(3) :]
        )

    template = random_words(70)
    passage = random_words(40)
    stream = random_words(120)
    texts = (
        [mutate(template) for _ in range(70)]
        + [template] * 20
        + [template + random_words(1) for _ in range(10)]
    )
    texts += [passage + random_words(rng.randrange(15)) for _ in range(60)]
    texts += [stream[start : start + 39] for start in range(0, 40, 5)]
    texts += [random_words(rng.randrange(8)) for _ in range(30)] * 2
    rows = list(enumerate(" ".join(words) for words in rng.sample(texts, len(texts))))
    clusters_df = find_jaccard_clusters(
        make_documents(spark, rows).repartition(3), width, percent, block_sets
    )
    assert_same_rows(clusters_df, brute_force_jaccard_join(rows, width, percent))


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, f"{LONG_TEXT} more"),
        (8, "a b"),
        (9, "A\tB "),
        (10, "b a"),
        (11, ""),
    ]
    expected = (
        brute_force_jaccard_join([row for row in rows if row[0] is not None])
        + [(None,) * 4] * 2
    )
    assert_same_rows(find_jaccard_clusters(make_documents(spark, rows)), expected)


def test_keeps_smallest_id_per_cluster(odd_docs):
    deduped_rows = corpora.assert_rows_preserved(
        drop_near_duplicates(odd_docs), odd_docs
    )
    assert Counter(deduped_rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS if row[0] != 5
    )


def test_empty_input(no_docs):
    assert find_jaccard_clusters(no_docs).isEmpty()


def test_query_matches_brute_force(spark, supplied_folder):
    expected = brute_force_jaccard_join(
        corpora.stored(supplied_folder, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicate_groups(spark, supplied_folder), expected)
