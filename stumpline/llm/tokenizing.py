"""Batch tokenization that caches token ids per word when doing so cannot change the output."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stumpline.llm.arrays import sizes_to_offsets, release_memory

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_REMEMBERED_BYTES = 2**25
_WORDS_PER_CALL = 512
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_LETTERS, _BLANKS, _STOPS = (
    list(chars.encode()) for chars in (string.ascii_letters, " \n", ".,")
)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a JSON file, by default the byte-level one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file or set TOKENIZER_DIR.")
    return Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a word boundary produced by ``_split_into_words``."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer_config["type"] == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and not any(token.rstrip for token in added_tokens)
        and all(
            set(token.content.encode()).isdisjoint(_BLANKS + _STOPS)
            for token in added_tokens
        )
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array and return it with the index of each text's first word.

    Splits occur between a non-whitespace character and a space or newline, between a letter and a
    period or comma, and between a lone newline and a letter.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds - bounds[0]] = True
    pos = np.flatnonzero(data[2:-1] <= max(_BLANKS + _STOPS)) + 2
    curr, prev = data[pos], data[pos - 1]
    may_follow_space = (prev <= ord(" ")) | (
        (prev > 0x7F) & np.isin(data[pos - 2], _UNICODE_SPACE_BYTES)
    )
    is_boundary[pos[np.isin(curr, _BLANKS) & ~may_follow_space]] = True
    is_boundary[pos[np.isin(curr, _STOPS) & np.isin(prev, _LETTERS)]] = True
    line_starts = pos[(curr == ord("\n")) & ~may_follow_space] + 1
    is_boundary[line_starts[np.isin(data[line_starts], _LETTERS)]] = True
    splits = np.flatnonzero(is_boundary) + bounds[0]
    words = pa.Array.from_buffers(
        texts.type, len(splits) - 1, [None, pa.py_buffer(splits), data_buffer]
    )
    return words, np.searchsorted(splits, bounds)


class CachingEncoder:
    """Produces the same ids as the tokenizer, without special tokens, padding or truncation.

    Words repeat across a corpus, so with a byte-level tokenizer the ids of common words are cached
    and looked up with Arrow. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._by_word = _supports_word_splitting(tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _forget_rare_words(self) -> None:
        """Evict the newer half of the cache, since common words tend to be cached first."""
        n_retained = len(self._words) // 2
        self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]

    def _find(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. The words must be distinct."""
        # Arrow builds a hash table from the second argument, so pass the smaller array there.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        id_chunks = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = sizes_to_offsets(
                np.bincount(encoding.word_ids, minlength=len(batch))
            )
            id_chunks.append(
                pa.LargeListArray.from_arrays(
                    offsets, np.array(encoding.ids, np.uint32)
                )
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(id_chunks)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. ``texts`` must be non-empty and contain no nulls."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(t.as_py(), add_special_tokens=False)
                for t in texts
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget_rare_words()
        words, text_starts = _split_into_words(texts)
        if not len(words):
            return [np.empty(0, np.uint32)] * len(texts)
        dict_encoded = words.dictionary_encode()
        del words
        release_memory()
        cache_indices = self._find(dict_encoded.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        release_memory()
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_starts[1:-1]]
        )
