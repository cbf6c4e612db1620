"""Text quality filters based on repetition counts and compression ratio bands.

The compression ratio of prose falls within a narrow range. Templates, logs and keyword spam fall
below it, while encoded data and noise fall above it. The ratio decreases as texts get longer, so
the thresholds depend on length.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.columns import text_as_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Whitespace and UTF-8 continuation bytes. Any other byte starts a code point within a word.
_NOT_WORD_STARTS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# (size in bytes, min ratio, max ratio) of compressed to original size, for zstandard level 3.
PROSE_BANDS = (
    (16, 0.60, 1.80),
    (64, 0.50, 1.25),
    (128, 0.42, 1.12),
    (256, 0.35, 1.00),
    (512, 0.29, 0.86),
    (1024, 0.25, 0.76),
    (2048, 0.22, 0.71),
    (4096, 0.19, 0.68),
    (16384, 0.15, 0.64),
    (65536, 0.12, 0.62),
)

_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "compression_ratio": pa.float64(),
        "odd_chunk_share": pa.float64(),
        "reason": pa.string(),
    }
)
_METRICS_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, compression_ratio double, odd_chunk_share double, "
    "reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet. Bands are interpolated over the log of the text length."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3


class _QualityEvaluator:
    """Evaluates individual texts against the quality rules."""

    def __init__(self, rules: QualityRules):
        self._rules = rules
        self._compress = zstandard.ZstdCompressor(rules.level).compress
        sizes, self._least, self._greatest = np.array(rules.bands).T
        self._log_sizes = np.log(sizes)
        self._chunk_band = self._band(rules.chunk_bytes)

    def _band(self, size: int) -> tuple[float, float]:
        log_size = np.log(size)
        return tuple(
            np.interp(log_size, self._log_sizes, bounds)
            for bounds in (self._least, self._greatest)
        )

    def _ratio(self, text: bytes) -> float:
        return len(self._compress(text)) / len(text)

    def _odd_chunk_share(self, text: bytes) -> float:
        """Return the fraction of bytes in chunks whose compression ratio is outside the band.

        The last chunk is extended backwards to full size when computing its ratio.
        """
        chunk_size, (min_ratio, max_ratio) = self._rules.chunk_bytes, self._chunk_band
        if len(text) <= chunk_size:
            return 0.0
        outlier_bytes = 0
        for start in range(0, len(text), chunk_size):
            end = min(start + chunk_size, len(text))
            if not min_ratio <= self._ratio(text[end - chunk_size : end]) <= max_ratio:
                outlier_bytes += end - start
        return outlier_bytes / len(text)

    def _band_fault(
        self, size: int, ratio: float, outlier_fraction: float
    ) -> str | None:
        min_ratio, max_ratio = self._band(size)
        if ratio < min_ratio:
            return "repetitive"
        if ratio > max_ratio:
            return "incompressible"
        return (
            "odd_chunks" if outlier_fraction > self._rules.max_odd_chunk_share else None
        )

    def measure(self, text: bytes) -> tuple:
        """Compute the quality metrics for a text, in ``_METRICS_TYPE`` field order."""
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_repeated = _count_repeated_words(words)
        ratio = self._ratio(text) if text else None
        outlier_fraction = self._odd_chunk_share(text)

        base_failure = None
        if len(words) < max(self._rules.min_words, 1):
            base_failure = "too_short"
        elif 100 * n_repeated > self._rules.max_repeat_percent * len(words):
            base_failure = "repeated_words"
        reason = base_failure or self._band_fault(len(text), ratio, outlier_fraction)
        return (
            len(words),
            len(text.translate(None, _NOT_WORD_STARTS)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            n_repeated,
            base_failure is not None,
            reason is None,
            ratio,
            outlier_fraction,
            reason,
        )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by sliding windows that occur more than once in the text.

    Sorting the window hashes rules out most windows, so only candidates are stored and compared.
    """

    def iter_windows():
        return zip(*(islice(words, shift, None) for shift in range(REPEAT_WINDOW)))

    hashes = np.fromiter(map(hash, iter_windows()), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    is_candidate = np.isin(hashes, duplicate_hashes).tolist()
    counts = Counter(compress(iter_windows(), is_candidate))
    is_repeated = (
        np.fromiter(map(counts.get, compress(iter_windows(), is_candidate)), np.int64)
        > 1
    )
    if not len(starts := np.flatnonzero(is_candidate)[is_repeated]):
        return 0
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _quality_metrics(rules: QualityRules) -> Column:
    @F.arrow_udf(_METRICS_DDL)
    def measure_quality(texts: pa.Array) -> pa.Array:
        evaluator = _QualityEvaluator(rules)
        return pa.array(
            [evaluator.measure(text.as_py()) for text in texts], _METRICS_TYPE
        )

    return measure_quality(text_as_bytes())


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and apply the rules to each full ``text``, without a shuffle.

    Words are split on ASCII whitespace. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in five-word windows that occur more than once;
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``compression_ratio`` of the full text, and ``odd_chunk_share``, the fraction of bytes in
      fixed-size chunks outside their band, which catches junk that the overall ratio hides;
    - ``kept``: whether the text passed, and if not, the first failure ``reason``.

    Returns one row per input row, so null and duplicate ids pass through. Null text is treated as
    empty: its counts are 0, its ratio is null and it fails as too short. Memory use is proportional
    to text length. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _quality_metrics(rules).alias("measures")).select(
        "doc_id", "measures.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that pass ``assess_quality``, preserving all input columns."""
    return docs.filter(_quality_metrics(rules)["kept"])
