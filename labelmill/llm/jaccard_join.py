"""An exact Jaccard self-join of documents on their word shingles, using prefix filtering.

Two similar sets must share an element early in the global order. Each set is therefore sent only
to the anchors of its prefix runs, and a cluster of near-duplicates shares the same few anchors.
Each anchor's task builds a prefix tree of its sets and emits the pairs whose first common run has
that anchor.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.columns import fingerprint
from labelmill.llm.frames import materialize, exclude_doc_ids
from labelmill.llm.linking import Pairs, SimilaritySearch, cluster_similar_rows
from labelmill.llm.prefix_tree import OrderedSets, find_similar_pairs
from labelmill.llm.shingles import build_ordered_shingle_sets

# Fixed cost per set, added to its run count. This bounds the number of pairs one task can emit.
_LOAD_PER_SET = 512


def find_jaccard_clusters(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 75,
    sets_per_block: int = 1024,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle set holds a text's distinct ``shingle_size``-word sequences, with ASCII letters
    lowercased. A shorter text forms a single shingle. The result is exact, barring collisions of
    the 64-bit shingle hashes. Each task holds two blocks of up to roughly ``sets_per_block`` sets.

    Returns, for each row, ``doc_id``, ``n_shingles``, ``component_id`` (smallest ID in its
    connected component) and ``n_links`` (number of direct matches). Texts that are null or have no
    words never match. Duplicate rows match each other, and rows with the same ID belong to the
    same component. Rows with a null ID are not compared and are null in every column.
    """
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the similarity from 1 to 100 percent"
        )
    n_shingles = F.col("n_shingles")
    n_shared = F.col("shared")
    has_id = F.col("doc_id").isNotNull()
    can_match = (n_shared > 0) & (100 * n_shared >= percent * n_shingles)
    # Sets with the same size and runs differ only in shingles that occur in no other set.
    matches_equivalent_sets = 100 * n_shared >= percent * (2 * n_shingles - n_shared)
    dedup_key = F.when(
        matches_equivalent_sets, fingerprint(n_shingles, "runs")
    ).otherwise(fingerprint("row"))
    shingle_sets_df = build_ordered_shingle_sets(
        docs.filter(has_id), shingle_size
    ).select(
        F.col("doc_id").alias("id"),
        n_shingles,
        F.when(can_match, dedup_key).alias("fingerprint"),
        F.when(can_match, F.struct(n_shingles, n_shared, "runs")).alias("set"),
    )
    search = SimilaritySearch(
        payload="set",
        groups=_prefix_anchors(F.col("set"), percent),
        load=F.size("set.runs") + _LOAD_PER_SET,
        block_load=sets_per_block * _LOAD_PER_SET,
        find_pairs=partial(_find_tile_pairs, percent=percent),
    )
    clusters_df = cluster_similar_rows(
        materialize(shingle_sets_df, "shingle-sets"), search
    )
    clusters_df = clusters_df.select(
        F.col("id").alias("doc_id"), n_shingles, "component_id", "n_links"
    )
    return clusters_df.unionByName(
        docs.filter(~has_id).select("doc_id"), allowMissingColumns=True
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each :func:`find_jaccard_clusters` component.

    Rows with a null ID or no words are always kept.
    """
    clusters_df = find_jaccard_clusters(docs, shingle_size, percent)
    return exclude_doc_ids(
        docs, clusters_df.filter("doc_id != component_id").select("doc_id")
    )


def _prefix_anchors(shingle_set: Column, percent: int) -> Column:
    """Return the anchors of the prefix runs, where enough of the set remains to reach ``percent``."""
    slack = 100 * shingle_set["shared"] - percent * shingle_set["n_shingles"]
    prefix_length = F.aggregate(
        shingle_set["runs"]["weight"],
        F.array(F.lit(0), slack),
        lambda acc, weight: F.array(
            acc[0] + (acc[1] >= 0).cast("int"), acc[1] - 100 * weight
        ),
        lambda acc: acc[0].cast("int"),
    )
    return F.array_distinct(F.slice(shingle_set["runs"]["anchor"], 1, prefix_length))


def _find_tile_pairs(
    anchor: int, tile: pa.Table, low: np.ndarray, high: np.ndarray, percent: int
) -> Pairs:
    """Rank the tile's runs in the global order and return its pairs of similar sets."""
    sizes, _, run_lists = tile["set"].combine_chunks().flatten()
    frequencies, run_ids, weights, anchors = (
        field.to_numpy() for field in run_lists.flatten().flatten()
    )
    _, first_indices, inverse = np.unique(
        run_ids, return_index=True, return_inverse=True
    )
    order = np.argsort(frequencies[first_indices], kind="stable")
    ranks = np.argsort(order)[inverse].tolist()
    ends = np.cumsum(run_lists.value_lengths()).tolist()
    paths = [ranks[start:end] for start, end in zip([0, *ends], ends)]
    sets = OrderedSets(sizes.to_numpy(), paths, weights[first_indices[order]])
    return find_similar_pairs(
        sets, low, high, percent, anchors[first_indices[order]] == anchor
    )
