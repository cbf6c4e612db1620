"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, and ``run`` materializes its output. All but the last
preserve the columns of ``docs``, including extra ones. Every stage accepts an empty DataFrame, and
texts are always processed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm import language, packing, quality, repeats, simhash
from flightloom.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_corpus
from flightloom.llm.steps import stored_steps
from flightloom.llm.tokens import tokenizer_path
from flightloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible.

    Null and empty texts count as too short. Each row is evaluated independently of its id.
    """
    return quality.drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labelled languages.

    Texts without letters match no language. Unlabelled rows are classified like any other. A corpus
    with no labels provides no training data, so it is returned unchanged.
    """
    model = language.train_language_model(docs)
    return language.filter_by_language(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose SimHash fingerprints are within Hamming distance 2.

    Keeps one row per group, the one with the smallest id (nulls last). Texts without words form a
    single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any duplicated passage of at least 200 bytes.

    All rows are retained, even if their text becomes empty. Null texts remain null.
    """
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a sequence and an offset.

    Every row is packed regardless of its id. A null or empty text yields only the end-of-document
    token.
    """
    chunks = packing.chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    chunk_cols = "doc_id", "piece", "start", "length"
    digest = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(chunks).select(
        *chunk_cols, digest, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with stored_steps(spark) as store:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return store(final_stage(spark, docs, sf_dir))
