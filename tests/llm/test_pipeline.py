"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flightloom.llm.queries import PACKING_TOKENIZER
from flightloom.llm.tokens import tokenizer_path
from flightloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows


def write_corpus(spark, data_dir, rows):
    labels = {"lang": F.lit("xx"), "source": F.lit(None).cast("string")}
    docs_df = make_documents_df(spark, rows).withColumns(
        labels | {"n_chars": F.length("text").cast("long")}
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_texts = {n: generate_text(n, 40 * n) for n in range(1, 9)} | {
        9: generate_text(9, 6000)
    }
    passage = generate_text(50, 60)
    digits = " ".join(str(n**5 % 9973) for n in range(60))
    dirty_texts = {
        20: None,
        21: "buy now " * 50,
        22: digits,
        23: clean_texts[3],
        24: clean_texts[9] + " edited",
        25: f"{generate_text(25, 80)}<{passage}>",
        26: f"[{passage}]{generate_text(26, 80)}",
    }
    docs_df = write_corpus(
        spark, tmp_path, [*(clean_texts | dirty_texts).items(), (1, clean_texts[1])]
    )
    remaining_ids = set(clean_texts | dirty_texts)
    expected_dtypes = docs_df.dtypes
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {22}, {23, 24}, set()]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(tmp_path)), name),
            remaining_ids - removed_ids,
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    expected_texts = clean_texts | {
        25: f"{generate_text(25, 80)}<>",
        26: f"[]{generate_text(26, 80)}",
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert_same_rows(docs_df.select("doc_id", "text", "n_chars"), expected)

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokens_by_doc = {}
    for row in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4"))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(("stage", "rows_left"), list(enumerate([4, 10, 10, 13, 13])))
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, rows_left):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (20, generate_text(1, 20)),
        (20, generate_text(1, 20)),
        (20, generate_text(2, 20)),
    ]
    docs_df = write_corpus(spark, tmp_path, [*rows, (None, generate_text(3, 20))])
    assert (
        len(corpus_pipeline.STAGES[stage][1](spark, docs_df, str(tmp_path)).collect())
        == rows_left
    )


def test_language_filter_leaves_unlabelled_corpus_unchanged(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "text")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert_same_rows(
        corpus_pipeline.filter_language(spark, docs_df, str(tmp_path)), docs_df
    )


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
