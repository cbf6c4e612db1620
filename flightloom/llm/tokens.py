"""Load tokenizer files and tokenize whole documents within the task that reads them."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flightloom.llm.batches import flatten_bytes, sizes_to_offsets

MAX_REMEMBERED_WORDS = 400_000

_ENCODE_BATCH_SIZE = 1024

# Latin-1 letters never combine with each other, so they can be normalized one at a time.
LATIN_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256)))))
_PLAIN_WORD = re.compile(f" ?[{LATIN_LETTERS}]+")
_PUNCTUATION = '.,;:!?#$%&*)]"'
_PROBE_TEXT = "  The U.S. isn't\n\nONE word,or\tTwo?! Größe: 12ab, überall; tokenizations... end. "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition with truncation and padding disabled.

    Returns a JSON string, so executors do not need access to the file.
    """
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    return json.dumps(definition | {"truncation": None, "padding": None})


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with parallelism disabled, since each task has a single core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> Iterator[list[int]]:
    """Yield the token ids of each text, without adding special tokens."""
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = texts[start : start + _ENCODE_BATCH_SIZE]
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield encoding.ids


class WordEncoder:
    """Encodes single words, with a fast path for words made up only of ``LATIN_LETTERS``.

    The fast path calls the tokenizer's model directly, avoiding the per-word normalization and
    pre-tokenization that account for most of the cost.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {}
        for letter in f" {LATIN_LETTERS}":
            text = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            if pre_tokenizer := tokenizer.pre_tokenizer:
                text = "".join(
                    piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)
                )
            self._spelling[ord(letter)] = text

    def __call__(self, word: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return next(encode_texts(self._tokenizer, [word]))


class _WordIdCache:
    """The ids of words, as bytes. The first ``MAX_REMEMBERED_WORDS`` are encoded only once."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = WordEncoder(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def of(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        new_ids = (
            array("I", self._encode(w)).tobytes()
            for w in dict_array.dictionary[n_cached:].to_pylist()
        )
        ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.binary())])
        self._words, self._ids = (
            dict_array.dictionary[:MAX_REMEMBERED_WORDS],
            ids[:MAX_REMEMBERED_WORDS],
        )
        return ids.take(dict_array.indices[n_cached:])


class TextEncoder:
    """Encodes whole texts, matching the tokenizer's output without added special tokens.

    A case-insensitive tokenizer that discards whitespace encodes each word independently. If a
    probe text confirms this behavior, each task caches token ids per distinct word.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._stems, self._marks = _WordIdCache(self._tokenizer), _WordIdCache(
            self._tokenizer
        )
        probe_ids, _ = self._encode_words(pa.array([_PROBE_TEXT]))
        self._by_word = [probe_ids.tolist()] == list(
            encode_texts(self._tokenizer, [_PROBE_TEXT])
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        unique_words = dict_array.dictionary
        # Plain words that differ only in case or trailing punctuation share the same stem ids.
        trimmed = pc.ascii_rtrim(unique_words, _PUNCTUATION)
        is_plain = pc.match_substring_regex(trimmed, f"^[{LATIN_LETTERS}]+$")
        stems = pc.if_else(is_plain, pc.utf8_lower(trimmed), unique_words)
        punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(unique_words, LATIN_LETTERS), ""
        )
        ids = pc.binary_join_element_wise(
            self._stems.of(stems), self._marks.of(punctuation), b""
        )
        data, word_offsets = flatten_bytes(
            ids.cast(pa.large_binary()).take(dict_array.indices)
        )
        return (
            data.view(np.uint32),
            word_offsets[sizes_to_offsets(words.value_lengths().to_numpy())] // 4,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self._by_word:
            return self._encode_words(texts)
        ids = pa.array(
            encode_texts(self._tokenizer, texts.to_pylist()), pa.list_(pa.uint32())
        )
        return ids.flatten().to_numpy(), sizes_to_offsets(
            ids.value_lengths().to_numpy()
        )
