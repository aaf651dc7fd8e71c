"""Sentence-based license detection with ordered rules (German et al., 2010), as one projection.

Each text is split into sentences, and those containing license keywords are normalized and labeled
using a pattern catalog. Rules are then matched against the label sequence. Matching ignores line
wrapping, comment markers and case, but distinguishes a license with an added clause from the
original.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm import license_catalog as catalog
from labelmill.llm.columns import text_or_empty
from labelmill.llm.license_catalog import LicenseRule

NO_LICENSE = "none"

_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n[ \t\r]*\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = catalog.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = catalog.LICENSE_RULES,
    cues: Sequence[str] = catalog.LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect licenses in the full ``text`` of each row, without a shuffle.

    Adds three columns. ``license_sentences`` lists the legal sentences, each with its index
    (``number``), the original ``sentence`` and the matched pattern ``names``. ``licenses`` lists
    the distinct matched licenses in text order, and ``license_kind`` is the most restrictive of
    their kinds. Texts without a license, including null or empty ones, get the kind ``none``.
    Each row is processed independently.

    Only sentences containing a keyword from ``cues`` count as legal sentences, so custom
    ``sentence_patterns`` may require additional keywords.
    """
    text = text_or_empty()
    extracted = _extract_legal_sentences(text, sentence_patterns, cues)
    legal_sentences = F.when(_contains_keyword(text, cues), extracted).otherwise(
        F.array()
    )
    names = F.flatten(F.col("license_sentences.names"))
    licenses = F.when(F.size(names) > 0, _match_license_rules(names, rules)).otherwise(
        F.array()
    )
    return (
        docs.withColumn("license_sentences", legal_sentences)
        .withColumn("licenses", licenses)
        .withColumn("license_kind", _strictest_kind(F.col("licenses"), rules))
    )


def normalize_sentence(sentence: Column) -> Column:
    """Lowercase a sentence, strip punctuation, collapse whitespace and standardize spellings."""
    normalized = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    for variant, canonical in catalog.TERM_NORMALIZATIONS.items():
        normalized = F.regexp_replace(normalized, variant, canonical)
    return normalized


def _contains_keyword(text: Column, cues: Sequence[str]) -> Column:
    return _let(
        F.lower(text), lambda lowercased: reduce(or_, map(lowercased.contains, cues))
    )


def _extract_legal_sentences(
    text: Column, patterns: Mapping[str, str], cues: Sequence[str]
) -> Column:
    indexed_sentences = F.transform(
        F.split(text, _SENTENCE_BOUNDARY_PATTERN),
        lambda sentence, index: F.struct(
            index.alias("number"), sentence.alias("sentence")
        ),
    )
    return F.transform(
        F.filter(
            indexed_sentences, lambda entry: _contains_keyword(entry["sentence"], cues)
        ),
        lambda entry: entry.withField(
            "names",
            _let(
                normalize_sentence(entry["sentence"]),
                lambda normalized: _match_sentence_names(normalized, patterns),
            ),
        ),
    )


def _match_sentence_names(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the names of the matching patterns, in text order.

    Several patterns can match, because clauses without periods are parsed as a single sentence.
    """

    def locate_match(name: str, pattern: str) -> Column:
        matched_prefix = F.regexp_extract(sentence, rf"^.*?\b(?:{pattern})\b", 0)
        return F.struct(
            F.length(matched_prefix).alias("end"), F.lit(name).alias("name")
        )

    matches = F.filter(
        F.array(*map(locate_match, patterns, patterns.values())),
        lambda match: match["end"] > 0,
    )
    fallback = F.when(
        sentence.rlike(catalog.UNKNOWN_GRANT_PATTERN), "other-grant"
    ).otherwise("other")
    return _let(
        F.sort_array(matches)["name"],
        lambda names: F.when(F.size(names) > 0, names).otherwise(F.array(fallback)),
    )


def _match_license_rules(names: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialize the names as ``<a><b>``, apply each rule in order and extract the licenses."""
    sequence = F.concat(F.lit("<"), F.array_join(names, "><"), F.lit(">"))
    rewrites = F.array(
        *(
            F.array(F.lit(_rule_to_regex(rule)), F.lit(f"[{rule.license}]"))
            for rule in rules
        )
    )
    rewritten = F.aggregate(
        rewrites,
        sequence,
        lambda acc, rewrite: F.regexp_replace(acc, rewrite[0], rewrite[1]),
    )
    return F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[(.*?)\]")))


def _rule_to_regex(rule: LicenseRule) -> str:
    parts = (name.partition("?") for name in rule.sentences.split())
    return "".join(f"(?:<{re.escape(name)}>){optional}" for name, optional, _ in parts)


def _strictest_kind(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    def kind_if_present(kind: str) -> Column:
        names = [rule.license for rule in rules if rule.kind == kind]
        return F.when(
            F.exists(licenses, lambda license_name: license_name.isin(names)), kind
        )

    return F.coalesce(*map(kind_if_present, catalog.LICENSE_KINDS), F.lit(NO_LICENSE))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
