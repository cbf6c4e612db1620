"""Tests for the four text operators using synthetic inputs and hand-computed results."""

from flightloom.operators import text
from flightloom.sources.tables import GLOSSARY, LEXICON, SCHEMAS
from tests.support import assert_same_rows, create_df


def create_text_df(spark, cases):
    """Create a DataFrame with each text twice, to verify that duplicates are preserved."""
    return create_df(spark, "body string", [(body,) for body in cases] * 2)


def assert_cases(result, cases):
    assert result.columns == ["body", "result"]
    assert_same_rows(result, list(cases.items()) * 2)


def test_sentiment(spark):
    lexicon_df = create_df(
        spark, SCHEMAS[LEXICON], [("grêle", -3), ("calm", 5), ("routine", 0)]
    )
    cases = {
        "GRÊLE, grêle;calm": -1 / 15,
        "calm routine": 0.5,
        "calm2 becalmed": 0.0,
        "": 0.0,
        None: None,
        "word " * 20_000 + "calm": 1.0,
    }
    assert_cases(
        text.score_sentiment(
            create_text_df(spark, cases), "body", lexicon_df, "result"
        ),
        cases,
    )


def test_translation(spark):
    entries = [
        ("to", "en", "fr", "à"),
        ("flight", "en", "fr", "vol"),
        ("vol", "en", "fr", "again"),
        ("gate", "en", "es", "puerta"),
        ("-", "en", "fr", "dash"),
    ]
    glossary_df = create_df(spark, SCHEMAS[GLOSSARY], entries)
    cases = {
        "Flight-to  TO\tgate, flights tO2 tO.": "Vol-à  À\tgate, flights tO2 à.",
        "nothing known": "nothing known",
        "": "",
        None: None,
    }
    assert_cases(
        text.translate(
            create_text_df(spark, cases), "body", glossary_df, "en", "fr", "result"
        ),
        cases,
    )


def test_answer_extraction(spark):
    cases = {
        "Gate: 5. Issue: leak. Issue category: a: hydraulic \t": "hydraulic \t",
        "An ISSUE, an issue!\nCategory: later": "An ISSUE, an issue!",
        "Issue category:": "",
        "What is the matter?": None,
        None: None,
    }
    result = text.extract_answer(
        create_text_df(spark, cases), "body", "What is the issue category?", "result"
    )
    assert_cases(result, cases)


def test_question_with_only_stop_words_returns_null(spark):
    cases = {"It is what it is.": None}
    assert_cases(
        text.extract_answer(
            create_text_df(spark, cases), "body", "What is it?", "result"
        ),
        cases,
    )


def test_summary_selects_sentences_by_term_rarity_and_preserves_order(spark):
    cases = {
        "Common. A1 B2 C3 D4! Rare rare rare rare?\n Fog ice.": "Rare rare rare rare? Fog ice.",
        "Common. 1. 2. 3.": "Common. 1.",
        "Common.\t\tShort.No break": "Common. Short.No break",
        "Common. " * 3000 + "Last word.": "Common. Last word.",
        None: None,
    }
    assert_cases(
        text.summarise(create_text_df(spark, cases), "body", "result", length=2), cases
    )


def test_large_lexicon_is_not_truncated(spark):
    lexicon_df = spark.range(50_000).selectExpr(
        "'w' || id AS term", "INT(id % 6) AS weight"
    )
    cases = {"w49997": 1.0, "w0 w5 w50000": 0.5}
    assert_cases(
        text.score_sentiment(
            create_text_df(spark, cases), "body", lexicon_df, "result"
        ),
        cases,
    )
