"""URL filtering with explicit allow/block rules and association rules mined from labelled URLs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded
from labelmill.llm.columns import ascii_lower, expand_struct
from labelmill.llm.frames import materialize
from labelmill.llm.itemsets import SubsetIndex, mine_candidate_itemsets

ALLOW, BLOCK = "allow", "block"
MAX_LISTED_RULES = 5_000_000
MAX_MINED_RULES = 1_000_000
MAX_FREQUENT_TOKENS = 100_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_URL_PART_NAMES = ("host", "path", "query")


class AssociationRule(NamedTuple):
    """A rule that predicts ``verdict`` for URLs containing all of ``tokens``.

    ``confidence`` is the fraction of matching labelled URLs that had this verdict.
    """

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


class RuleIndex:
    """Association rules in priority order, indexed by token.

    Rules are ranked by higher confidence, then higher support, then fewer tokens, then block
    before allow. A rule is pruned if a higher-priority rule uses a subset of its tokens, because
    it could never be selected. ``canonical_tokens`` maps each token to the equivalent token used
    in the rules.
    """

    def __init__(
        self, rules: Iterable[AssociationRule], canonical_tokens: Mapping[str, str]
    ) -> None:
        self.rules: list[AssociationRule] = []
        self._twins = canonical_tokens
        self._index = SubsetIndex()
        for rule in sorted(rules, key=_rule_sort_key):
            if not self._index.within(rule.tokens):
                self._index.add(rule.tokens)
                self.rules.append(rule)

    def strongest(self, tokens: Sequence[str]) -> AssociationRule | None:
        """Return the highest-priority matching rule, with its tokens mapped back to ``tokens``."""
        original_tokens = {
            self._twins.get(token, token): token
            for token in sorted(tokens, reverse=True)
        }
        if not (matches := self._index.within(original_tokens)):
            return None
        rule = self.rules[min(matches)]
        return rule._replace(
            tokens=tuple(sorted(original_tokens[token] for token in rule.tokens))
        )


def extract_url_part(url: Column, part_name: str) -> Column:
    """Extract the ``host`` (ASCII-lowercased), ``path`` or ``query`` after the first ``://``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    part = F.regexp_extract(
        F.coalesce(url, F.lit("")),
        _URL_PARTS_PATTERN,
        1 + _URL_PART_NAMES.index(part_name),
    )
    return ascii_lower(part) if part_name == "host" else part


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct letter or digit tokens, prefixed by URL part, e.g. ``path:shop``."""

    def tokenize_part(part_name: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(extract_url_part(url, part_name)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{part_name}:"), token)
        )

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_PART_NAMES)))


def apply_listed_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the matching ``rule`` and ``verdict``.

    ``rules`` maps a host and path prefix, e.g. ``example.org/ads/``, to ``allow`` or ``block``. A
    rule matches that path prefix on its host and all subdomains. The longest rule wins, with ties
    broken by the longer host. ``rule`` and ``verdict`` are null if no rule matches.
    """
    if len(rules) > MAX_LISTED_RULES or not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(
            f"Expected at most {MAX_LISTED_RULES:,} rules, each to allow or to block"
        )
    rules_by_host = defaultdict(list)
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        rules_by_host[host.lower()].append(
            (slash + path, {"rule": rule, "verdict": verdict})
        )
    max_host_labels = max((host.count(".") + 1 for host in rules_by_host), default=1)

    def find_longest_match(host: str, path: str) -> dict[str, str] | None:
        host_labels = host.split(".")[-max_host_labels:]
        candidates = (
            rules_by_host.get(".".join(host_labels[start:]), ())
            for start in range(len(host_labels))
        )
        matches = (
            rule
            for prefix, rule in chain.from_iterable(candidates)
            if path.startswith(prefix)
        )
        return max(matches, key=lambda rule: len(rule["rule"]), default=None)

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(map(find_longest_match, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    parsed = pages.withColumns(
        {name: extract_url_part(F.col("url"), name) for name in ("host", "path")}
    )
    return expand_struct(
        parsed, F.arrow_udf(match_rules, "rule string, verdict string")("host", "path")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    tokens_per_rule: int = 4,
) -> RuleIndex:
    """Use FP-growth to mine all token combinations that predict the ``verdict`` of a ``url``.

    Each distinct (URL, verdict) pair is one transaction containing all of the URL's tokens; rows
    without a verdict are ignored. A rule has at most ``tokens_per_rule`` tokens and must cover at
    least a ``min_support`` fraction of the transactions, and no fewer than ``min_urls``. Tokens
    that occur in exactly the same transactions, such as those from a URL template, are equivalent
    and are mined as a single item.
    """
    verdict, items = F.col("verdict"), F.col("items")
    urls = (
        labelled_urls.filter(verdict.isin(ALLOW, BLOCK))
        .select("url", verdict)
        .distinct()
    )
    row_hash = F.xxhash64("url", verdict)
    tokens = tokenize_url(F.col("url"))
    urls = materialize(
        urls.select(verdict, row_hash.alias("mark"), tokens.alias("tokens")),
        "url-tokens",
    )
    num_transactions = urls.count()
    min_count = max(1, min_urls, math.ceil(round(min_support * num_transactions, 6)))
    canonical_tokens = _find_frequent_tokens(urls, min_count)
    if not canonical_tokens:
        return RuleIndex([], canonical_tokens)

    frequent_tokens = F.split(
        F.lit(" ".join(sorted(set(canonical_tokens.values())))), " "
    )
    transactions = urls.select(
        verdict, F.array_intersect(frequent_tokens, "tokens").alias("tokens")
    )
    with_verdict = transactions.select(F.array_append("tokens", verdict).alias("items"))
    verdicts = F.lit([ALLOW, BLOCK])
    itemsets = mine_candidate_itemsets(with_verdict, min_count, tokens_per_rule + 1)
    itemsets = itemsets.filter(F.arrays_overlap(items, verdicts) & (F.size(items) > 1))
    itemsets = itemsets.select(F.sort_array(F.array_except(items, verdicts))).distinct()
    candidates = collect_bounded(itemsets, MAX_MINED_RULES, "token combinations")[
        0
    ].to_pylist()
    rules = (
        AssociationRule(
            tuple(candidates[candidate_index]),
            verdict_name,
            count / sum(counts),
            count / num_transactions,
        )
        for candidate_index, *counts in _count_verdicts(transactions, candidates)
        for verdict_name, count in zip((ALLOW, BLOCK), counts)
        if count >= min_count and count / sum(counts) >= min_confidence
    )
    return RuleIndex(rules, canonical_tokens)


def apply_mined_rules(pages: DataFrame, index: RuleIndex) -> DataFrame:
    """Add ``mined_rule``, ``mined_verdict`` and ``confidence`` from the best matching rule.

    All three are null if no rule matches, including when ``url`` is null. Requires no shuffle.
    """
    fields = {
        "mined_rule": pa.string(),
        "mined_verdict": pa.string(),
        "confidence": pa.float64(),
    }

    def match_rules(tokens: pa.Array) -> pa.Array:
        rules = map(index.strongest, tokens.to_pylist())
        matches = [
            rule and (" ".join(rule.tokens), rule.verdict, rule.confidence)
            for rule in rules
        ]
        return pa.array(matches, pa.struct(fields))

    match_udf = F.arrow_udf(
        match_rules, "mined_rule string, mined_verdict string, confidence double"
    )
    return expand_struct(pages, match_udf(tokenize_url(F.col("url"))))


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], default: str = ALLOW
) -> DataFrame:
    """Assign each row a ``verdict`` from a listed rule, falling back to a mined rule or ``default``.

    The listed rules provide the labels for rule mining. The result has the columns added by
    :func:`apply_listed_rules` and :func:`apply_mined_rules`. Duplicate rows get the same verdict.
    """
    labelled = apply_listed_rules(pages, rules)
    classified = apply_mined_rules(labelled, mine_rules(labelled))
    return classified.withColumn(
        "verdict", F.coalesce("verdict", "mined_verdict", F.lit(default))
    )


def _find_frequent_tokens(urls: DataFrame, min_count: int) -> dict[str, str]:
    """Map each token that occurs in at least ``min_count`` URLs to its canonical token.

    The canonical token is the first, in sort order, that occurs in exactly the same URLs.
    """
    counts = urls.select("mark", F.explode("tokens").alias("token")).groupBy("token")
    counts = counts.agg(F.count("*").alias("urls"), F.bit_xor("mark").alias("checksum"))
    frequent = counts.filter(F.col("urls") >= min_count)
    frequent = collect_bounded(frequent, MAX_FREQUENT_TOKENS, "frequent URL tokens")
    token_by_signature: dict[tuple[int, int], str] = {}
    rows = zip(*frequent.sort_by("token").to_pydict().values())
    return {
        token: token_by_signature.setdefault((count, checksum), token)
        for token, count, checksum in rows
    }


def _count_verdicts(
    transactions: DataFrame, candidates: list[list[str]]
) -> Iterable[tuple[int, ...]]:
    """Return (candidate index, allowed count, blocked count) over all URLs matching each candidate."""
    index = SubsetIndex(candidates)
    verdicts = (ALLOW, BLOCK)

    def match_candidates(tokens: pa.Array) -> pa.Array:
        return pa.array(
            list(map(index.within, tokens.to_pylist())), pa.list_(pa.int32())
        )

    count_exprs = (
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in verdicts
    )
    verdict_counts = transactions.groupBy("tokens").agg(*count_exprs)
    matches = verdict_counts.withColumn(
        "number", F.explode(F.arrow_udf(match_candidates, "array<int>")("tokens"))
    )
    totals = collect_bounded(
        matches.groupBy("number").sum(*verdicts), len(candidates), "rule counts"
    )
    return zip(*totals.to_pydict().values())


def _rule_sort_key(rule: AssociationRule) -> tuple:
    return (
        -rule.confidence,
        -rule.support,
        len(rule.tokens),
        rule.verdict != BLOCK,
        rule.tokens,
    )
