"""Tokenize a task's texts, encoding each distinct word only once."""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallybook.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets, ranges

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_CALL = 256


class CorpusTokenizer:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, padding or truncation.

    Special token strings are encoded as plain text, so documents cannot inject special tokens.

    A byte-level tokenizer always starts a new token at a space or line feed that precedes a
    non-whitespace character. Texts are split into *words* at those positions, and only the distinct
    words are tokenized. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._by_words = _can_split_on_whitespace(json.loads(tokenizer_json))

    @property
    def id_limit(self) -> int:
        """The exclusive upper bound on token ids."""
        return len(self._token_bytes)

    def encode(
        self, chunks: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flat token ids and per-text offsets for each chunk. Nulls are treated as empty."""
        if not self._by_words:
            for texts in chunks:
                id_lists = list(self._ids(texts.fill_null("").to_pylist()))
                yield np.fromiter(chain(*id_lists), np.uint32), lengths_to_offsets(
                    [len(ids) for ids in id_lists]
                )
            return
        distinct_words, encoded_chunks = _dictionary_encode_words(chunks)
        ids, token_offsets = self._encode_words(distinct_words)
        lengths = np.diff(token_offsets)
        for word_indices, text_offsets in encoded_chunks:
            counts = lengths[word_indices]
            yield ids[ranges(token_offsets[word_indices], counts)], lengths_to_offsets(
                counts
            )[text_offsets]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize concatenated words, then recover per-word offsets from the token byte lengths.

        A word from the start of a text could merge with the previous word, so it starts a new call.
        """
        data, offsets = flatten_bytes(words)
        is_call_start = ~_find_word_starts(data)[offsets]
        is_call_start[:-1] |= np.diff(offsets) == 1
        is_call_start[::_WORDS_PER_CALL] = True
        content = data.tobytes()
        call_ranges = pairwise(offsets[is_call_start].tolist())
        id_lists = self._ids(content[start:end].decode() for start, end in call_ranges)
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _ids(self, texts: Iterable[str]) -> Iterator[list[int]]:
        # Encode one text per call so that the tokenizer uses only the task's own core.
        for text in texts:
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def _dictionary_encode_words(
    chunks: Sequence[pa.Array],
) -> tuple[pa.Array, list[tuple[np.ndarray, ...]]]:
    """Return the distinct words and, per chunk, the word indices and per-text offsets into them."""
    words, text_offsets = zip(*map(_split_words, chunks), strict=True)
    encoded = [
        chunk
        for chunk in pa.chunked_array(words).dictionary_encode().chunks
        if len(chunk)
    ]
    distinct_words = encoded[-1].dictionary if encoded else words[0]
    word_indices = [
        encoded.pop(0).indices.to_numpy() if len(chunk_words) else np.empty(0, int)
        for chunk_words in words
    ]
    del words
    pa.default_memory_pool().release_unused()
    return distinct_words, list(zip(word_indices, text_offsets, strict=True))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark spaces and line feeds that precede non-whitespace. The mask includes the end offset."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (
        (data[:-1] == 0x20) | (data[:-1] == 0x0A)
    ) & ~_MAY_START_WHITESPACE[data[1:]]
    return is_word_start


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into a flat array of words and return it with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    is_word_start = _find_word_starts(data)
    is_word_start[offsets - 1] = False
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _can_split_on_whitespace(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer, with one character per byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(model.get(name) for name in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config.get("added_tokens", []))
    )
