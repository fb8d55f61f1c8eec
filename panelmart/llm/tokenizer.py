"""Byte-level BPE tokenization of Arrow text columns."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from panelmart.llm.arrays import to_list_array
from panelmart.llm.texts import utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# GPT-2-style pre-tokenization regex, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary stored as merge ranks. It is serialized with tasks, so executors do not need the file."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` file, defaulting to the multilingual vocabulary in TOKENIZER_DIR."""
        if path is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise ValueError(
                    f"give the path of a .tiktoken file, or set {TOKENIZER_DIR_ENV_VAR}"
                )
            path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANKS_FILE)
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken `Encoding` for encoding and decoding individual texts."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def encode_column(texts: pa.Array, encode: Callable[[str], list[int]]) -> pa.ListArray:
    """Return the token ids of each text, identical to calling `encode` on it. Null texts yield no tokens.

    The last space before a word always starts a new token. Texts are split at these boundaries and each
    distinct segment is encoded only once, which avoids most of the BPE merge work.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (
        data[:-1] == ord(" ")
    ) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    distinct = segments.dictionary.to_numpy(zero_copy_only=False)
    tokens = pa.array(
        map(encode, distinct), pa.list_(pa.int32()), size=len(distinct)
    ).take(segments.indices)
    return to_list_array(
        tokens.values, tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    )
