"""Queries that run each corpus operator on a full table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm import (
    bpe,
    embeddings,
    language,
    licenses,
    ngram_model,
    packing,
    quality,
    repeats,
    simhash,
    urls,
)
from flightloom.llm.steps import stored_steps
from flightloom.llm.tokens import tokenizer_path
from flightloom.operators.skew import repartition_if_small
from flightloom.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    (urls.ALLOW, "com/"),
    (urls.BLOCK, "example.com/en/"),
    (urls.ALLOW, "www.example.com/en/"),
    (urls.BLOCK, "net/es/"),
    (urls.BLOCK, "net/fr/"),
)

# License phrases that a scan must always report.
BASE_PHRASES = (
    licenses.phrase_signature("mit", "under the mit license"),
    licenses.phrase_signature("apache-2", "apache license version 2"),
    licenses.phrase_signature("cc-by-nc", "cc by nc"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning it if needed to use all cores."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, table)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position."""
    docs = read_corpus(spark, data_dir)
    chunks = packing.chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2).alias("held_out")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the corpus from training."""
    docs = read_corpus(spark, data_dir)
    model = language.train_language_model(docs.filter(~_is_held_out()))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    vocab = bpe.build_vocab_table(spark, tokenizer_file)

    def digest_and_decode(encoded: DataFrame) -> DataFrame:
        digests = {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
        }
        decoded = bpe.decode_documents(encoded.withColumns(digests), vocab)
        return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")

    return bpe.encode_corpus(
        read_corpus(spark, data_dir), tokenizer_file, then=digest_and_decode
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, compression ratios and keep/drop decision."""
    return quality.assess_quality(read_corpus(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster embeddings within each label at a cosine similarity threshold of 0.98."""
    return embeddings.group_similar_embeddings(
        read_corpus(spark, data_dir, "embeddings")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking within Hamming distance 2."""
    return simhash.group_near_duplicates(read_corpus(spark, data_dir))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model trained on the whole corpus."""
    docs = read_corpus(spark, data_dir)
    with stored_steps(spark) as checkpoint:
        model = ngram_model.train_backoff_model(docs, order=3, leave_one_out=True)
        return checkpoint(ngram_model.score_documents(docs, model))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining text."""
    return repeats.find_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ``URL_RULES`` allow or block every page, directly or through an alias."""
    pages = read_corpus(spark, data_dir, "pages")
    return urls.apply_url_rules(pages, urls.build_rule_table(spark, URL_RULES))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and a summary of its ``BASE_PHRASES`` matches."""
    signatures = (*BASE_PHRASES, *licenses.SIGNATURES)
    base_labels = F.sort_array(F.array_distinct("pinned_matches.label"))
    return licenses.scan_licenses(read_corpus(spark, data_dir), signatures).select(
        "doc_id",
        "n_words",
        F.size("pinned_matches").cast("long").alias("n_base"),
        F.array_min("pinned_matches.start").alias("first_word"),
        F.array_max("pinned_matches.start").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
