"""Batch encoding of texts to token IDs using a ``tokenizers`` file."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skerry.llm.batches import sizes_to_offsets

WORD_CACHE_SIZE = 2**19
ENCODE_BATCH_SIZE = 256
# If whole-text and per-word encoding give the same IDs for this text, the tokenizer ignores case and whitespace.
PROBE_TEXT = " Don't  stop,\tWorld.\n\nIt's 3.14, e.g. ÉTÉ (x+y)... a.b,c "


class Encoder:
    """Tokenizer wrapper that encodes special token strings as ordinary text and adds no special tokens.

    If the tokenizer lowercases and drops whitespace, a text's IDs are the concatenated IDs of its words. In that case
    each distinct word is encoded once and the first ``WORD_CACHE_SIZE`` are cached, which is several times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = self._whole(self._words)
        probe = pa.array([PROBE_TEXT])
        self._wordwise = self._by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text as unsigned 32-bit integers."""
        return (
            self._by_word(texts.cast(pa.string()))
            if self._wordwise
            else self._whole(texts)
        )

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return (
            pc.list_value_length(self.encode(pa.array(texts, pa.string())))
            .to_numpy()
            .tolist()
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids, sizes = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = texts.slice(start, ENCODE_BATCH_SIZE).to_pylist()
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            sizes += map(len, batch_ids)
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), np.concatenate(ids))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        # Lowercase and split off periods and commas to reduce the number of distinct words. Texts with combining marks
        # keep their case, because an accent may compose with only one case of a letter.
        lowercased = pc.if_else(
            pc.match_substring_regex(texts, r"\pM"), texts, pc.ascii_lower(texts)
        )
        words = pc.ascii_split_whitespace(
            pc.replace_substring_regex(lowercased, r"([a-z])([.,])", r"\1 \2")
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words, encoding and caching any cache misses.

        Cached words are looked up in ``words``, rather than the reverse, to keep the hash table small.
        """
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_ids = pa.concat_arrays([self._word_ids, self._whole(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])[:WORD_CACHE_SIZE]
        self._word_ids = word_ids[:WORD_CACHE_SIZE]
        return word_ids.take(cache_indices)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a tokenizer file, cached across the tasks of a worker process.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
