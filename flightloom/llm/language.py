"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.batches import byte_lengths, slice_by_size, split_text_batches
from flightloom.llm.columns import text_as_bytes

UNDETERMINED = "und"

MAX_MODEL_CELLS = 2**25
"""Maximum model size (languages times buckets). Caps the broadcast matrix at 128 MB."""

_BLOCK = 2**18
"""Number of characters a task vectorizes at a time."""

_END, _BLANK = 0, ord(" ")
_LETTER_PLANES_END = 0x40000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _NgramVectorizer:
    """Converts texts to a sparse matrix of hashed n-gram counts, with one row per text.

    Letters are lower-cased, and each run of non-letters is collapsed to a single space.
    """

    def __init__(self, max_ngram: int, bucket_bits: int):
        self._longest = max_ngram
        self._shift = np.uint64(64 - bucket_bits)
        self.unused = 2**bucket_bits
        """Index of an extra column that collects the n-grams crossing a text boundary."""
        characters = np.arange(_LETTER_PLANES_END, dtype=np.uint32).view("U1")
        letters = np.flatnonzero(np.strings.isalpha(characters))
        uppercase = np.flatnonzero(
            np.strings.isupper(characters) & np.strings.isalpha(characters)
        )
        self._folded = np.full(_LETTER_PLANES_END, _BLANK, np.uint32)
        self._folded[letters] = letters
        self._folded[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase]

    def fold(self, texts: pa.Array) -> np.ndarray:
        """Concatenate texts as normalised code points, each space-padded and ending in ``_END``."""
        padded = [f" {text.decode(errors='replace')}  " for text in texts.to_pylist()]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        codes = self._folded[np.minimum(codes, _LETTER_PLANES_END - 1)]
        codes[np.cumsum([len(text) for text in padded]) - 1] = _END
        is_space = codes == _BLANK
        return codes[np.append(True, ~(is_space[1:] & is_space[:-1]))]

    def blocks(
        self, codes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield CSR blocks that sum to the count matrix, as (rows, row starts, columns)."""
        codes = np.append(codes, np.full(self._longest, _END, codes.dtype))
        row = 0
        for start in range(0, len(codes) - self._longest, _BLOCK):
            block = codes[start : start + _BLOCK + self._longest]
            size = len(block) - self._longest
            end_offsets = np.flatnonzero(block[:size] == _END) + 1
            row_starts = np.append(0, end_offsets[end_offsets < size])
            hashes = np.zeros(size, np.uint64)
            crosses_boundary = np.zeros(size, bool)
            for offset in range(self._longest):
                hashes = (hashes ^ block[offset : offset + size]) * _HASH_MULTIPLIER
                crosses_boundary |= block[offset : offset + size] == _END
                columns = (hashes >> self._shift).view(np.int64)
                columns[crosses_boundary] = self.unused
                yield slice(row, row + len(row_starts)), row_starts, columns
            row += len(end_offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: each language's log prior and n-gram bucket log likelihoods."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest: int
    bucket_bits: int


def train_language_model(
    docs: DataFrame, max_ngram: int = 4, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on n-grams of 1 to ``max_ngram`` characters from rows with a ``text`` and a ``lang``.

    Counts are pre-aggregated per task, so a dominant language shuffles no more data than a rare
    one. Rows are not deduplicated. If there are no labelled rows, the model has no languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    docs_per_language = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit; lower bucket_bits."
        )
    languages = tuple(docs_per_language)
    shape = len(languages), 2**bucket_bits + 1

    def count_ngrams(batches):
        vectorizer = _NgramVectorizer(max_ngram, bucket_bits)
        counts = np.zeros(shape, np.int64)
        for batch in split_text_batches(batches, 4 * _BLOCK):
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                codes = vectorizer.fold(batch["text"].filter(labels == label))
                for _, _, columns in vectorizer.blocks(codes):
                    counts[label] += np.bincount(columns, minlength=shape[1])
        labels, buckets = np.nonzero(counts[:, : vectorizer.unused])
        yield pa.record_batch(
            {"label": labels, "bucket": buckets, "n": counts[labels, buckets]}
        )

    counts = np.zeros(shape)
    if languages:
        label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        cells = (
            labelled.select(label.alias("label"), text_as_bytes())
            .mapInArrow(count_ngrams, "label long, bucket long, n long")
            .groupBy("label", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[cells["label"].to_numpy(), cells["bucket"].to_numpy()] = cells[
            "n"
        ].to_numpy()

    # Buckets unseen in training get zero weight, so they do not favour any language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.zeros(shape, np.float32)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    doc_counts = np.array(list(docs_per_language.values()), float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(languages, log_priors, log_likelihoods, max_ngram, bucket_bits)


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    max_ngram = model.longest
    bucket_bits = model.bucket_bits

    def classify(
        vectorizer: _NgramVectorizer, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = vectorizer.fold(texts)
        log_likelihoods = np.zeros((len(log_priors), len(texts)))
        for rows, row_starts, columns in vectorizer.blocks(codes):
            for total, weights in zip(log_likelihoods, weights_bc.value):
                total[rows] += np.add.reduceat(
                    weights.take(columns), row_starts, dtype=float
                )
        # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
        log_joint = log_priors[:, None] + log_likelihoods / max_ngram
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = np.diff(np.flatnonzero(codes == _END), prepend=-1) > 2
        return (
            np.where(has_letter, log_joint.argmax(axis=0), -1),
            posterior * has_letter,
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectorizer = _NgramVectorizer(max_ngram, bucket_bits)
        for texts in batches:
            label_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            if len(log_priors):
                for rows in slice_by_size(byte_lengths(texts), 4 * _BLOCK):
                    label_ids[rows], scores[rows] = classify(vectorizer, texts[rows])
            fields = [pa.array(labels[label_ids], pa.string()), pa.array(scores)]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict_language(text_as_bytes())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its posterior ``score``.

    The prediction uses the full ``text`` and nothing else. Texts that are null or have no letters
    get ``und`` and a score of 0, as do all texts if the model has no languages. Ties resolve to the
    first language in sorted order. There is one output row per input row, regardless of its id,
    and other columns are ignored.
    """
    predicted = docs.select(
        "doc_id", _prediction_column(docs, model).alias("prediction")
    )
    return predicted.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved. ``languages`` defaults to all of the model's languages, so a model
    without languages returns no rows.
    """
    allowed = [name for name in languages or model.languages if name != UNDETERMINED]
    prediction = _prediction_column(docs, model)
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )
