"""The ids of a byte-level BPE tokenizer for many texts at once, with each distinct word encoded only once."""

import json
import os
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelrank.llm.buffers import (
    Ragged,
    as_byte_view,
    rebatch_array,
    is_space,
    lengths_to_offsets,
)

_SLICE_BYTES = 1 << 20
_MEMORY_BYTES = 1 << 25
_WORDS_PER_RUN = 128
_RUNS_PER_CALL = 8
# In UTF-8, every white space character beyond ASCII starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(path: str) -> str:
    """The definition in a `tokenizers` file, which travels with the tasks. It must be a plain byte-level BPE."""
    definition = Path(path).read_text(encoding="utf-8")
    parts = json.loads(definition)
    splitter = parts.get("pre_tokenizer") or {}
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    strips = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in parts["added_tokens"]
    )
    if (
        not plain
        or strips
        or any(parts.get(step) for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


class WordEncoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    The tokenizer always splits before the last white space character ahead of a word. So texts are cut there, and
    the distinct words, usually under a seventh of all, are encoded and copied back.
    """

    def __init__(self, definition: str):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            self._widths[number] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, strings: pa.Array) -> Ragged:
        """The ids of each text."""
        parts = [
            self._cut(as_byte_view(part))
            for part in rebatch_array(strings, _SLICE_BYTES)
        ]
        coded = (
            pa.chunked_array([words for words, _ in parts])
            .dictionary_encode()
            .combine_chunks()
        )
        ids = self._look_up(coded.dictionary).take(coded.indices)
        first_words = lengths_to_offsets(
            np.concatenate([n_words for _, n_words in parts])
        )
        return Ragged(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[first_words].astype(np.int64),
        )

    def _cut(self, text: Ragged) -> tuple[pa.Array, np.ndarray]:
        cut = self._before_word(text)
        cut[text.offsets] = True
        bounds = np.flatnonzero(cut)
        return Ragged(text.values, bounds).to_binary(), np.diff(
            np.searchsorted(bounds, text.offsets)
        )

    def _before_word(self, text: Ragged) -> np.ndarray:
        mask = np.zeros(len(text.values) + 1, bool)
        mask[:-2] = is_space(text.values[:-1]) & self._starts_word.take(text.values[1:])
        mask[text.offsets - 1] = False
        return mask

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Those of earlier calls are remembered until they take too much room."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        slot = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new = words.filter(slot < 0)
        slot[slot < 0] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(as_byte_view(new))])
        return self._ids.take(slot)

    def _encode_words(self, words: Ragged) -> pa.Array:
        """Words are encoded as running text wherever the tokenizer is sure to part them again."""
        apart = ~self._before_word(words)[words.offsets]
        apart[::_WORDS_PER_RUN] = True
        runs = (
            Ragged(words.values, words.offsets[apart])
            .to_binary()
            .cast(pa.string())
            .to_pylist()
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(map(encode, batched(runs, _RUNS_PER_CALL)))
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        # Tokens cover the bytes exactly, so a word's ids end where their widths add up to its end.
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), words.offsets)
        ).to_lists()
