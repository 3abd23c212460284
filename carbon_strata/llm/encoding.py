"""Encode batches of whole texts as token ids using the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from carbon_strata.llm.arrays import to_object_array, lengths_to_offsets, pack, unpack
from carbon_strata.llm.words import WordCache, split_at

ENCODING_CHUNK_BYTES = 8 << 20
_WORDS_PER_CALL = 64

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, and appends ``end_id``.

    The tokenizer file is read at construction and broadcast to executors. A byte-level tokenizer never
    merges across word boundaries, so each distinct word is encoded once and cached. Other tokenizers
    encode whole texts.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._by_word = _encodes_words_independently(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value containing its token ids as ``dtype``."""
        if self._by_word:
            words, word_offsets = split_at(texts, _word_ends)
            ids, offsets = unpack(self._memo(words))
            encoded = pack(ids, offsets[word_offsets])
        else:
            encoded = pack(*self._run(texts))
        return pc.binary_join_element_wise(
            encoded, np.array(self.end_id, self.dtype).tobytes(), b""
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since each Spark task gets a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens have one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, self.dtype)
            for text in to_object_array(texts)
        ]
        return np.concatenate([np.zeros(0, self.dtype), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching them into one tokenizer call wherever concatenation preserves the word boundary."""
        content, offsets = unpack(words)
        is_batch_boundary = ~np.append(_word_ends(content), False)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._run(pack(content, offsets[is_batch_boundary], pa.string()))
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def widen_to_uint32(encoded: pa.Array, dtype: np.dtype) -> pa.Array:
    """Convert binary-packed token ids from ``dtype`` to little-endian uint32."""
    ids, offsets = unpack(encoded, dtype)
    return pack(ids.astype("<u4"), offsets)


def _word_ends(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a character known not to be whitespace."""
    mask = (content == ord(" ")) | (content == ord("\n"))
    mask[:1] = False
    mask[1:] &= content[:-1] > ord(" ")
    multibyte_indices = np.flatnonzero(mask[2:] & (content[1:-1] >= 0x80))
    mask[multibyte_indices + 2] = ~np.isin(
        content[multibyte_indices], _WIDE_SPACE_BYTES
    )
    return mask


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token.get(option)
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and all(
            "!" <= char <= "~"
            for char in chain.from_iterable(token["content"] for token in added_tokens)
        )
    )
