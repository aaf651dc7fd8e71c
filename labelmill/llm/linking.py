"""A generic similarity self-join that returns clusters and link counts instead of pairs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.components import connected_components, local_connected_components
from labelmill.llm.frames import salted_join, materialize

Pairs = tuple[np.ndarray, np.ndarray]
PairFinder = Callable[[int, pa.Table, np.ndarray, np.ndarray], Pairs]

_TILE_RESULT_SCHEMA = "fingerprint binary, links bigint, node bigint, root bigint"


@dataclass(frozen=True)
class SimilaritySearch:
    """Defines how rows are assigned to candidate groups and how a task finds similar pairs.

    Attributes:
        payload: name of the column to compare.
        groups: expression over the payload that gives a row's distinct candidate group IDs.
        load: expression over the payload that gives a row's cost within a task.
        block_load: approximate total load of each block that a group is split into.
        find_pairs: takes a group ID, a table with the payload and two arrays of row indices, and
            returns the similar pairs between them. A pair may be reported by only one group.
    """

    payload: str
    groups: Column
    load: Column
    block_load: int
    find_pairs: PairFinder


def cluster_similar_rows(df: DataFrame, search: SimilaritySearch) -> DataFrame:
    """Replace ``fingerprint`` and the payload column with ``n_links`` and ``component_id``.

    ``df`` must have an ``id`` column. Rows with the same fingerprint link to each other and share
    the same neighbors, so they are deduplicated before the search. Rows with a null fingerprint
    have no links. Pairs are never shuffled: each task emits one link count and one root per row.
    """
    fingerprinted = df.filter(F.col("fingerprint").isNotNull())
    distinct_rows = fingerprinted.groupBy("fingerprint").agg(
        F.min("id").cast("bigint").alias("node"),
        F.count("*").alias("copies"),
        F.first(search.payload).alias(search.payload),
    )
    distinct_rows = materialize(distinct_rows, "distinct-rows")
    tiles = _assign_tiles(distinct_rows, search).join(distinct_rows, "fingerprint")
    by_tile = tiles.groupBy("group", "low_block", "high_block")
    tile_results = materialize(
        by_tile.applyInArrow(
            _make_tile_summarizer(search.find_pairs), _TILE_RESULT_SCHEMA
        ),
        "found-links",
    )

    duplicate_links = distinct_rows.select(
        "fingerprint", (F.col("copies") - 1).alias("links"), "node"
    )
    link_counts = duplicate_links.filter("links > 0").unionByName(
        tile_results.drop("root")
    )
    link_counts = link_counts.groupBy("fingerprint").agg(
        F.sum("links").alias("n_links"), F.min("node").alias("node")
    )
    with_counts = salted_join(
        df.drop(search.payload), link_counts, "fingerprint", "id", "left"
    )
    with_counts = materialize(
        with_counts.drop("fingerprint").fillna(0, "n_links"), "link-counts"
    )

    edges = tile_results.select("node", "root").union(with_counts.select("id", "node"))
    components = connected_components(edges).withColumnRenamed("node", "id")
    return (
        with_counts.drop("node")
        .join(components, "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
    )


def _assign_tiles(distinct_rows: DataFrame, search: SimilaritySearch) -> DataFrame:
    """Assign each group's members to tiles so that every pair is compared in exactly one tile.

    A tile is a ``group`` and a pair of its blocks; ``is_low`` indicates which block a row is in.
    This limits each task to two blocks, even for a skewed group containing a third of all rows.
    A typical group fits in one tile, and single-member groups are dropped.
    """
    members = distinct_rows.select(
        "fingerprint",
        search.load.alias("load"),
        F.explode(search.groups).alias("group"),
    )
    members = materialize(members, "group-members")
    num_blocks = F.least(F.ceil(F.sum("load") / search.block_load), F.count("*"))
    group_sizes = members.groupBy("group").agg(
        num_blocks.alias("blocks"), F.count("*").alias("members")
    )
    row_block = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    other_block = F.col("other_block")
    return (
        salted_join(
            members, group_sizes.filter("members > 1"), "group", spread_by="fingerprint"
        )
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "fingerprint",
            "group",
            F.least(row_block, other_block).alias("low_block"),
            F.greatest(row_block, other_block).alias("high_block"),
            (row_block <= other_block).alias("is_low"),
        )
    )


def _make_tile_summarizer(
    find_pairs: PairFinder,
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Build a function that returns a tile's linked rows with their link counts and roots.

    A row's root is the smallest node in its connected component within the tile.
    """

    def summarize(key: tuple, tile: pa.Table) -> pa.Table:
        group, low_block, high_block = (part.as_py() for part in key)
        tile = tile.sort_by("node")
        is_low, copies, nodes = (
            tile[name].to_numpy() for name in ("is_low", "copies", "node")
        )
        low_indices = np.flatnonzero(is_low)
        if low_block == high_block:
            left, right = find_pairs(group, tile, low_indices, low_indices)
            left, right = left[left < right], right[left < right]
        elif 0 < len(low_indices) < len(tile):
            left, right = find_pairs(group, tile, low_indices, np.flatnonzero(~is_low))
        else:
            left = right = low_indices[:0]
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = nodes[local_connected_components(len(tile), left, right)]
        columns = {
            "fingerprint": tile["fingerprint"],
            "links": link_counts,
            "node": nodes,
            "root": roots,
        }
        return pa.table(columns).filter(link_counts > 0)

    return summarize
