"""Encode texts as token ids, with a cache to avoid re-encoding repeated words."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from labeltrail.llm.words import from_byte_buffer, to_byte_buffer, to_python_strings

ID_TYPE = np.dtype("<u4")

# The fragment cache is cleared once it exceeds this size.
MAX_CACHE_BYTES = 2**25

_FRAGMENTS_PER_CALL = 256
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Fragments that start with a space or newline and end with a visible character are safe to concatenate:
# the tokenizer splits them again at the same boundaries.
_SAFE_JOIN_PATTERN = r"(?s)\A[ \n].*[\pL!-~]\z"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets that no byte-level token crosses.

    These lie between a visible character and a space or newline, or between a letter and a period or comma.
    """
    whitespace = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_bytes = data[whitespace - 1]
    follows_visible = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~_MAY_BE_MULTIBYTE_SPACE[data[whitespace - 2]]
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return np.concatenate(
        [whitespace[follows_visible], punctuation[_IS_LETTER[data[punctuation - 1]]]]
    )


def _supports_fragment_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and set(ByteLevel.alphabet()) <= config["model"]["vocab"].keys()
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


class Encoder:
    """Produces exactly the same ids as the tokenizer defined by the given JSON, without adding special tokens.

    For a byte-level tokenizer, texts are split at pre-tokenization boundaries and each distinct
    fragment is encoded once. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _supports_fragment_encoding(config) else None
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids, offsets = to_byte_buffer(self._one_by_one(texts))
            return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_safe_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = (
            from_byte_buffer(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, offsets = to_byte_buffer(
            self._remembered(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _remembered(self, fragments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
        cache_indices = (
            pc.index_in(fragments, self._known).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        can_concat = pc.match_substring_regex(
            fragments.take(misses), _SAFE_JOIN_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[can_concat], self._joined),
            (misses[~can_concat], self._one_by_one),
        ):
            cache_indices[indices] = len(self._known) + np.arange(len(indices))
            self._known = pa.concat_arrays([self._known, fragments.take(indices)])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, encode(fragments.take(indices))]
            )
        return self._known_ids.take(cache_indices)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in to_python_strings(texts)
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    def _joined(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments in concatenated batches, then split the ids per fragment using token byte lengths."""
        data, offsets = to_byte_buffer(fragments)
        concatenated = from_byte_buffer(
            data, np.append(offsets[:-1:_FRAGMENTS_PER_CALL], len(data))
        )
        ids = to_byte_buffer(self._one_by_one(concatenated.view(pa.large_string())))[
            0
        ].view(ID_TYPE)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return from_byte_buffer(ids, ID_TYPE.itemsize * token_offsets)
