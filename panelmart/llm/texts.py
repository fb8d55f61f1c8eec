"""Convert Arrow string arrays to ragged arrays of bytes, code points or words. Nulls are treated as empty strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmart.llm.arrays import lengths_to_offsets


class Words(NamedTuple):
    """Dictionary-encoded words: the `distinct` values, each word's index into them, and per-text offsets."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and per-text offsets."""
    data, _ = utf8_bytes(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_pos = np.flatnonzero(indices == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(indices, empty_pos),
        offsets - np.searchsorted(empty_pos, offsets),
    )
