"""Encode text with a ``tokenizers`` file, serializing the token ids as little-endian uint32."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from payroute.llm.text import Words

ID_BYTES = 4
# Per-worker cache limit, about a million words. The cache is reset once it is exceeded.
MAX_REMEMBERED_BYTES = 32 << 20

# Latin or Cyrillic letters with trailing punctuation. U+0130 is excluded: its lowercase ends in a combining mark.
PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ſА-я]+)(?P<marks>[.,;:!?)*#$%&]*)$"
PROBE_TEXT = (
    "It's  a\tsmall tokenizing Test,\n\nWITH 12 blanks?! Ölcafés. (Привет)".encode()
)


class TokenEncoder:
    """A tokenizer broadcast to the executors, so they need no access to its file.

    With ``by_word``, each worker tokenizes a word once and caches its ids, which is several times faster.
    This suits tokenizers that drop whitespace, ignore case and pass each run of letters to their model.
    A tokenizer is rejected if the two modes disagree on ``PROBE_TEXT``.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _CachedTokenizer(definition)
        if by_word and tokenizer.by_word([PROBE_TEXT]) != [tokenizer.whole(PROBE_TEXT)]:
            raise ValueError(
                f"{path} gives other ids word by word than for a whole text"
            )
        self._by_word = by_word
        # Workers reuse a broadcast value across tasks, so it also caches the tokenizer created there.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        cache = self._shared.value
        if "vocabulary" not in cache:
            cache["vocabulary"] = _CachedTokenizer(cache["definition"])
        return (
            cache["vocabulary"].by_word(texts)
            if self._by_word
            else list(map(cache["vocabulary"].whole, texts))
        )


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _CachedTokenizer:
    """A tokenizer that caches token ids per word in Arrow arrays, which take a fifth of a dict's memory."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._words = self._ids = pa.array([], pa.binary())

    def whole(self, text: bytes) -> bytes:
        return ids_to_bytes(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        words = Words(texts)
        distinct_words = words.spellings.cast(pa.binary())
        letters, punctuation = pc.extract_regex(
            distinct_words.view(pa.string()), PLAIN_WORD
        ).flatten()
        stems = pc.coalesce(pc.ascii_lower(letters).view(pa.binary()), distinct_words)
        parts = pa.concat_arrays(
            [stems, punctuation.fill_null("").view(pa.binary())]
        ).dictionary_encode()
        part_ids = self._ids_of(parts.dictionary).take(parts.indices)
        ordered_ids = pc.binary_join_element_wise(
            part_ids[: len(stems)], part_ids[len(stems) :], b""
        ).take(words.kinds)
        _, offsets, ids = ordered_ids.buffers()
        text_offsets = np.frombuffer(offsets, np.int32, len(ordered_ids) + 1)[
            words.bounds
        ]
        return [
            ids[start:end].to_pybytes()
            for start, end in pairwise(text_offsets.tolist())
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing and caching any misses.

        The hash table is built on the few requested words and probed with the much larger cache.
        """
        matches = pc.index_in(self._words, words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        new_ids = pa.array(map(self._tokenize, new_words.to_pylist()), pa.binary())
        ids = pa.concat_arrays([self._ids.filter(matches.is_valid()), new_ids])
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._words, self._ids = words, ids
        else:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return ids

    def _tokenize(self, word: bytes) -> bytes:
        """Tokenize one word, skipping normalization and pre-tokenization if it has only lowercase ASCII letters."""
        if word.isalpha() and word.islower():
            return ids_to_bytes(
                [token.id for token in self._model.tokenize(word.decode())]
            )
        return self.whole(word)
