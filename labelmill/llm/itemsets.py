"""Frequent itemset mining for baskets of any length, and subset lookup within a basket."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# FP-growth enumerates frequent itemsets of every size, and a basket of n items has 2^n subsets.
_MAX_TREE_DEPTH = 13


class SubsetIndex:
    """An inverted index from items to itemsets, with IDs assigned in insertion order."""

    def __init__(self, itemsets: Iterable[Sequence[str]] = ()) -> None:
        self._sizes: list[int] = []
        self._postings: dict[str, list[int]] = {}
        for items in itemsets:
            self.add(items)

    def add(self, items: Sequence[str]) -> None:
        """Add an itemset to the index. Its items must be distinct."""
        for item in items:
            self._postings.setdefault(item, []).append(len(self._sizes))
        self._sizes.append(len(items))

    def within(self, items: Iterable[str]) -> list[int]:
        """Return the IDs of the itemsets contained in ``items``, which must be distinct."""
        match_counts = Counter(
            chain.from_iterable(self._postings.get(item, ()) for item in items)
        )
        return [
            itemset_id
            for itemset_id, count in match_counts.items()
            if count == self._sizes[itemset_id]
        ]


def mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_items: int
) -> DataFrame:
    """Return candidate itemsets of up to ``max_items`` items, mined from the ``items`` column.

    The result includes every such itemset that occurs in at least ``min_count`` baskets. It may
    also contain itemsets below that threshold, and an itemset may appear twice.

    FP-growth mines the short baskets, with the support threshold lowered by the number of long
    baskets, but by no more than half. An itemset that needs more support than that from the long
    baskets is frequent among them, and PrefixSpan finds it there with patterns capped at
    ``max_items``. No basket is truncated and no frequent itemset is missed.
    """
    is_long = F.size("items") > _MAX_TREE_DEPTH
    num_short, num_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
    slack = min(num_long, (min_count - 1) // 2)
    candidates_df = baskets.select("items").limit(0)
    # Subtract 0.5 from each target count, as both miners round fractional support up to a count.
    if num_short >= min_count - slack:
        fp_model = FPGrowth(minSupport=(min_count - slack - 0.5) / num_short).fit(
            baskets.filter(~is_long)
        )
        candidates_df = fp_model.freqItemsets.select("items").filter(
            F.size("items") <= max_items
        )
    if num_long > slack:
        prefix_span = PrefixSpan(
            minSupport=(slack + 0.5) / num_long, maxPatternLength=max_items
        )
        sequences_df = baskets.filter(is_long).select(
            F.array("items").alias("sequence")
        )
        patterns_df = prefix_span.findFrequentSequentialPatterns(sequences_df)
        candidates_df = candidates_df.union(patterns_df.select(F.flatten("sequence")))
    return candidates_df
