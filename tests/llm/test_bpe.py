"""Test join-based BPE encoding and decoding against the tokenizers library on whole texts."""

import random
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from flightloom.llm.bpe import (
    build_word_table,
    decode_corpus,
    encode_documents,
    build_vocab_table,
)
from flightloom.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    bpe_round_trip,
    read_corpus,
)
from flightloom.llm.tokens import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def file():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


@pytest.mark.parametrize("common_words", [0, 300, 10**5])
def test_token_ids_match_library_for_any_common_word_limit(
    spark, file, library, common_words
):
    rng = random.Random(1)
    fragments = [
        *"  \n\t.,!'saé1<|> \u0085᠎​　\x1f\U0001e4d0😀",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 4000), " the" * 3000, "long" * 5000]
    rows = [*enumerate(texts), (None, "no id"), (1, "another text")]
    docs = make_documents_df(spark, rows + rows[-8:])
    word_table = build_word_table(docs, file, common_words)
    assert word_table.common.count() <= common_words
    actual = [
        (doc_id, tuple(ids))
        for doc_id, ids in encode_documents(docs, word_table).collect()
    ]
    encodings = library.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    assert_same_rows(
        actual, [(doc_id, tuple(e.ids)) for (doc_id, _), e in zip(rows, encodings)]
    )


def test_common_words_are_not_exploded_into_rows(spark, file, library, monkeypatch):
    texts = [" the cat" * 2000, " the" * 3000]
    docs = make_documents_df(spark, list(enumerate(texts)))
    row_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: count_rows(func(count_rows(batches))), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    actual = dict(encode_documents(docs, build_word_table(docs, file)).collect())
    assert actual == {
        doc_id: library.encode(text).ids for doc_id, text in enumerate(texts)
    }
    assert 0 < row_count.value < 20


def test_whitespace_and_special_tokens_are_not_split(spark, file, tmp_path):
    tokenizer = Tokenizer.from_file(file)
    extended_path = str(tmp_path / "tokenizer.json")
    tokenizer.add_special_tokens(["<|turn:end|>"])
    tokenizer.save(extended_path)
    spaces = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    texts = [f"{s} {s} é {s}{s} a{s}\n\nb.{s}  語 c{s}" for s in spaces] + [
        "so:<|turn:end|>ok."
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    actual = dict(
        encode_documents(docs, build_word_table(docs, extended_path, 3)).collect()
    )
    assert actual == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in enumerate(texts)
    }


def test_decoding_arbitrary_ids_matches_library(spark, file, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(300) for _ in range(rng.randrange(12))] for _ in range(400)
    ]
    id_lists += [list(range(0, 50_257, 5)), [50_256, 64, 99_999], None]
    encoded = create_df(
        spark, "row int, ids array<int>", [*enumerate(id_lists), (None, [64, None, 65])]
    )
    expected = [
        (row_id, library.decode(ids or [], False))
        for row_id, ids in enumerate(id_lists)
    ]
    assert_same_rows(decode_corpus(encoded, file), [*expected, (None, "ab")])


def test_sample_corpus_round_trip_is_lossless(spark, data_root, library):
    sample_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, text in (
        read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, sample_dir), expected)


def test_handles_empty_input_and_raises_on_missing_word(spark, file):
    word_table = build_word_table(make_documents_df(spark, []), file)
    assert encode_documents(make_documents_df(spark, []), word_table).collect() == []
    with pytest.raises(PySparkException, match="lacks the word: new"):
        encode_documents(make_documents_df(spark, [(1, "new")]), word_table).collect()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        build_vocab_table(spark, tokenizer_path(PACKING_TOKENIZER))
