"""Text summarization, sentiment, translation and question answering without a language model.

Each operator processes the full text, adds one column, and returns null for null input. Results are
deterministic, and their quality depends on the lexicon or glossary used.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.text import (
    WORD,
    WORD_WITHOUT_DIGITS,
    capitalise_first,
    keywords,
    split_sentences,
    words,
    split_on_word_boundaries,
)
from flightloom.operators.skew import repartition_if_small, salted_join
from flightloom.sources.scratch import job_scratch, materialize

MAX_DICTIONARY_TERMS = 500_000
"""Lexicons and glossaries are embedded in the query plan, so larger ones are rejected."""

MAX_SENTIMENT_WEIGHT = 5


def _hash_text(text_col: str) -> Column:
    """Return a SHA-256 digest, used to avoid shuffling the full text once per word."""
    return F.unhex(F.sha2(text_col, 256)).alias("_digest")


def _distinct_texts(df: DataFrame, text_col: str) -> DataFrame:
    return repartition_if_small(df.select(text_col).dropna().distinct())


def _join_text_results(df: DataFrame, text_col: str, results: DataFrame) -> DataFrame:
    """Left-join results computed once per distinct text back to the input rows."""
    return salted_join(df.select("*", _hash_text(text_col)), results, "_digest", "left")


def _build_term_lookup(entries: DataFrame) -> Callable[[Column], Column]:
    """Build a function that looks up a word in ``(term, value)`` entries, returning null if absent.

    Spark map lookups are linear scans, so the terms are hash-bucketed into many small maps.
    """
    pairs = entries.dropna().take(MAX_DICTIONARY_TERMS + 1)
    if len(pairs) > MAX_DICTIONARY_TERMS:
        raise ValueError(f"A dictionary may have at most {MAX_DICTIONARY_TERMS} terms.")
    buckets = [{} for _ in range(len(pairs) + 1)]
    for term, value in sorted(pairs, reverse=True):
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = value
    value_type = dict(entries.dtypes)["value"]
    bucket_maps = F.from_json(
        F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )
    return lambda word: F.get(bucket_maps, (F.crc32(word) % len(buckets)).cast("int"))[
        word
    ]


def score_sentiment(
    df: DataFrame, text_col: str, lexicon: DataFrame, output_col: str
) -> DataFrame:
    """Score each text by the mean weight of its lexicon matches, scaled to [-1, 1], or 0 if none.

    The lexicon has a lower-case ``term`` and a ``weight`` from -5 to 5 (Taboada et al., 2011).
    """
    entries = lexicon.select("term", F.col("weight").alias("value"))
    weights = F.array_compact(
        F.transform(words(F.col(text_col)), _build_term_lookup(entries))
    )
    total = F.aggregate("_weights", F.lit(0.0), lambda acc, weight: acc + weight)
    score = total / (MAX_SENTIMENT_WEIGHT * F.greatest(F.size("_weights"), F.lit(1)))
    weighted = repartition_if_small(df).withColumn("_weights", weights)
    return weighted.select(*df.columns, score.alias(output_col))


def translate(
    df: DataFrame,
    text_col: str,
    glossary: DataFrame,
    from_lang: str,
    to_lang: str,
    output_col: str,
) -> DataFrame:
    """Translate words found in the glossary in a single pass, preserving an initial capital.

    Unknown words and all separators are left unchanged.
    """
    language_filter = (F.col("from_lang") == from_lang) & (F.col("to_lang") == to_lang)
    entries = glossary.filter(language_filter & F.col("term").rlike(WORD))
    lookup_replacement = _build_term_lookup(
        entries.select("term", F.col("replacement").alias("value"))
    )

    def translate_token(token: Column) -> Column:
        replacement = lookup_replacement(F.lower(token))
        return (
            F.when(replacement.isNull(), token)
            .when(token.rlike(r"^\p{Lu}"), capitalise_first(replacement))
            .otherwise(replacement)
        )

    tokens = F.transform(split_on_word_boundaries(F.col(text_col)), translate_token)
    return repartition_if_small(df).select(
        *df.columns, F.array_join(tokens, "").alias(output_col)
    )


def extract_answer(
    df: DataFrame, text_col: str, question: str, output_col: str
) -> DataFrame:
    """Extract the sentence with the most question keywords, keeping the text after its last colon.

    Ties go to the earlier sentence. The answer is null if no keyword matches.
    """
    question_keywords = F.lit(keywords(question)).cast("array<string>")

    def score_sentence(sentence: Column, index: Column) -> Column:
        match_count = F.size(F.array_intersect(words(sentence), question_keywords))
        return F.struct(match_count.alias("hits"), -index, sentence.alias("sentence"))

    best_match = F.array_max(
        F.transform(split_sentences(F.col(text_col)), score_sentence)
    )
    answer = F.when(
        F.col("_best.hits") > 0, F.trim(F.substring_index("_best.sentence", ":", -1))
    )
    return (
        repartition_if_small(df)
        .withColumn("_best", best_match)
        .select(*df.columns, answer.alias(output_col))
    )


def _select_top_sentences(texts: DataFrame, text_count: int, length: int) -> DataFrame:
    """Return top-scoring sentence indices as ``_keep`` for texts over ``length`` sentences long."""
    weights = (
        texts.select(F.explode(F.array_distinct(F.flatten("sentences"))).alias("term"))
        .groupBy("term")
        .agg((text_count - F.count("*")).alias("weight"))
    )
    sentence_terms = (
        texts.filter(F.size("sentences") > length)
        .select("_digest", F.posexplode("sentences").alias("place", "terms"))
        .select("_digest", "place", F.explode_outer("terms").alias("term"))
    )
    # The list holds only two numbers per sentence of one text, however often that text occurs.
    ranked_sentences = F.sort_array(F.collect_list(F.struct(-F.col("score"), "place")))
    return (
        salted_join(
            sentence_terms, materialize(weights, "word-weights"), "term", "left"
        )
        .groupBy("_digest", "place")
        .agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("score"))
        .groupBy("_digest")
        .agg(F.slice(ranked_sentences, 1, length)["place"].alias("_keep"))
    )


def summarise(
    df: DataFrame, text_col: str, output_col: str, length: int = 3
) -> DataFrame:
    """Shorten each text to its ``length`` most distinctive sentences, in their original order.

    Each word without digits is weighted by the number of distinct texts that do not contain it. A
    sentence's score is the sum of its distinct words' weights (Luhn, 1958; Spärck Jones, 1972). Ties
    go to the earlier sentence. Each distinct text is tokenized once and scored only if too long.
    """
    sentences = split_sentences(F.col(text_col))
    terms = F.transform(
        sentences,
        lambda sentence: F.array_distinct(words(sentence, WORD_WITHOUT_DIGITS)),
    )
    columns = df.columns
    with job_scratch(df.sparkSession) as persist_result:
        tokenized = _distinct_texts(df, text_col).select(
            _hash_text(text_col), terms.alias("sentences")
        )
        texts = materialize(tokenized, "texts")
        text_count, max_sentence_count = texts.agg(
            F.count("*"), F.max(F.size("sentences"))
        ).first()
        if not text_count or max_sentence_count == 1:
            return df.withColumn(output_col, F.col(text_col))
        if max_sentence_count > length:
            df = _join_text_results(
                df,
                text_col,
                persist_result(_select_top_sentences(texts, text_count, length)),
            )
            sentences = F.filter(
                sentences,
                lambda _, index: F.isnull("_keep") | F.array_contains("_keep", index),
            )
    return df.select(*columns, F.array_join(sentences, " ").alias(output_col))
