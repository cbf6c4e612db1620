"""Detect licence statements with ordered signature rules, using only built-in Spark functions.

Each text's words are first intersected with the rule keywords, so most texts skip regex matching
entirely and the rest run only a few patterns. Only the matches are shuffled, not the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.llm.columns import ascii_lower, document_key
from flightloom.llm.license_signatures import (
    CONFIDENCE,
    SIGNATURES,
    Priority,
    Signature,
)

# Runs of non-alphanumeric ASCII characters. Assumes the text is already lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def phrase_signature(label: str, phrase: str) -> Signature:
    """Build a pinned signature for a lower-case, single-spaced phrase, keyed by longest word."""
    return Signature(
        label, (max(phrase.split(), key=len),), phrase, Priority.NAME, pinned=True
    )


def _lookup_by_rule(values: list) -> Column:
    return F.get(F.lit(values), "rule")


def _candidate_rules(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the indices of the signatures that have a keyword in ``words``."""
    rules = defaultdict(list)
    for rule_id, signature in enumerate(signatures):
        for keyword in signature.keywords:
            rules[keyword].append(str(rule_id))
    keywords = F.lit(list(rules))
    rule_ids = F.expr(
        f"array({', '.join('array(' + ', '.join(n) + ')' for n in rules.values())})"
    )
    by_keyword = F.map_from_arrays(keywords, rule_ids)
    matched = F.array_intersect(words, keywords)
    return F.array_distinct(
        F.flatten(F.transform(matched, lambda keyword: by_keyword[keyword]))
    )


def _find_matches(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return each match's ``rule``, ``start`` and ``end``; unmatched documents get a null rule."""
    # Every word follows exactly one space, so a segment's word count equals its space count.
    padded = F.concat(
        F.lit(" "), ascii_lower(F.coalesce("text", F.lit(""))), F.lit(" ")
    )
    normalized = F.regexp_replace(padded, SEPARATORS, " ").alias("plain")
    texts = docs.select(document_key().alias("key"), normalized)
    texts = texts.withColumn("words", F.split("plain", " "))
    patterns = F.lit([f" (?:{signature.pattern})(?= )" for signature in signatures])

    def split_on_matches(rule: Column) -> Column:
        """Split the text into segments at a rule's matches. Odd-indexed segments are matches."""
        parts = F.split(F.regexp_replace("plain", patterns[rule], F.lit("|$0|")), r"\|")
        return F.transform(
            parts,
            lambda part, index: F.struct(
                rule.alias("rule"),
                index.alias("number"),
                (
                    F.octet_length(part) - F.octet_length(F.replace(part, F.lit(" ")))
                ).alias("size"),
            ),
        )

    segments_by_rule = F.transform(
        _candidate_rules(F.col("words"), signatures), split_on_matches
    )
    segments = F.flatten(F.filter(segments_by_rule, lambda parts: F.size(parts) > 1))
    n_words = (F.size("words") - 2).cast("long").alias("n_words")
    segments_df = (
        texts.select("key", n_words, segments.alias("found"))
        .select("key", "n_words", F.explode_outer("found").alias("stretch"))
        .select("key", "n_words", "stretch.*")
        .distinct()
    )

    end = F.sum("size").over(Window.partitionBy("key", "rule").orderBy("number"))
    return (
        segments_df.withColumns({"start": end - F.col("size"), "end": end})
        .filter("rule IS NULL OR number % 2 = 1")
        .drop("number", "size")
    )


def _resolve_overlaps(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return the ``_find_matches`` rows with their rule properties and a ``suppressed`` flag."""
    matches = _find_matches(docs, signatures).withColumns(
        {
            "label": _lookup_by_rule([signature.label for signature in signatures]),
            "priority": _lookup_by_rule(
                [int(signature.priority) for signature in signatures]
            ),
            "pinned": _lookup_by_rule([signature.pinned for signature in signatures]),
        }
    )
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")

    # Running min/max windows in both directions detect all overlaps without a self-join.
    def preceding_window(*sort_keys: Column):
        window = Window.partitionBy("key").orderBy(*sort_keys)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    order = start, -end, F.col("rule")
    earlier = preceding_window(*order)
    later = preceding_window(*(col.desc() for col in order))
    suppressed = F.lit(False)
    for level in map(int, Priority):
        is_superseded = (
            (F.max(F.when(priority == level, end)).over(earlier) >= end)
            | (F.max(F.when(priority > level, end)).over(earlier) > start)
            | (F.min(F.when(priority > level, start)).over(later) < end)
        )
        suppressed |= (priority == level) & is_superseded
    return matches.withColumn("suppressed", suppressed.eqNullSafe(True))


def detect_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return all full-text matches: ``doc_id``, ``label``, ``start``, ``end`` and ``priority``.

    Positions are zero-based word offsets, and ``end`` is exclusive. A match is ``suppressed`` if it
    overlaps a higher-priority match or is contained in one of equal priority. Ties go to the
    earlier rule. Nulls and duplicate rows are handled as in ``scan_licenses``.
    """
    matches = _resolve_overlaps(docs, signatures).filter(F.col("rule").isNotNull())
    return matches.select(
        "key.doc_id", "label", "start", "end", "priority", "suppressed"
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Aggregate the ``detect_licenses`` matches per document.

    Returns ``doc_id``, ``n_words``, the sorted ``labels`` of pinned or unsuppressed matches, their
    highest confidence as ``score``, and ``pinned_matches``, a sorted array of ``start`` and
    ``label`` structs. A document without matches gets empty arrays and a score of 0.

    Null text is treated as empty. Rows are deduplicated on ``doc_id`` and ``text``, and a null id
    is treated like any other id. Cost is linear in text length and match count. Other columns are
    ignored, and empty input produces empty output.
    """
    is_reported = F.col("label").isNotNull() & (F.col("pinned") | ~F.col("suppressed"))
    confidence = _lookup_by_rule(
        [CONFIDENCE[signature.priority] for signature in signatures]
    )
    pinned_match = F.when(F.col("pinned"), F.struct("start", "label"))
    summary = (
        _resolve_overlaps(docs, signatures)
        .groupBy("key", "n_words")
        .agg(
            F.sort_array(F.collect_set(F.when(is_reported, F.col("label")))).alias(
                "labels"
            ),
            F.max(F.when(is_reported, confidence).otherwise(0.0)).alias("score"),
            F.sort_array(F.collect_list(pinned_match)).alias("pinned_matches"),
        )
    )
    return summary.select("key.doc_id", "n_words", "labels", "score", "pinned_matches")
