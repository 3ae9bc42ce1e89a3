"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fechadia.llm.batches import to_list_array, from_list_array
from fechadia.llm.hashing import counts_to_offsets

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_PROBE = "It's  a\tsmall,\n\nsmall probe: 12 34 Über - end. "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes full texts without adding special tokens. Nulls are treated as empty strings."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        encoded = [
            np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), counts_to_offsets([len(ids) for ids in encoded])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """A caching encoder for tokenizers that split on whitespace and discard it.

    Produces the same ids as ``TextEncoder`` several times faster. A text's ids are its words' ids
    concatenated, so each distinct word is tokenized once. The words seen first, which include the
    frequent ones, are cached across batches.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        if self._ids(_PROBE) != [
            token for word in _PROBE.split() for token in self._ids(word)
        ]:
            raise ValueError("this tokenizer's ids depend on the blanks between words")
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        n_cached = len(self._words)
        # Dictionary encoding uses first-seen order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        chunk_starts = range(n_cached, len(dict_encoded.dictionary), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(dict_encoded.dictionary.slice(start, _WORDS_PER_CALL))
            for start in chunk_starts
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])

        cache_bytes = dict_encoded.dictionary.nbytes + word_ids.nbytes
        n_to_cache = len(word_ids) if cache_bytes <= _REMEMBERED_BYTES else n_cached
        self._words, self._word_ids = (
            dict_encoded.dictionary[:n_to_cache],
            word_ids[:n_to_cache],
        )
        ids, word_offsets = from_list_array(
            word_ids.take(dict_encoded.indices[n_cached:])
        )
        return ids, word_offsets[counts_to_offsets(words.value_lengths().to_numpy())]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = self.tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = np.fromiter(chain.from_iterable(encoded.offsets), np.int64)[::2]
        word_starts = counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return to_list_array(
            np.array(encoded.ids, np.uint32), np.searchsorted(token_starts, word_starts)
        )
