"""Tokenize batches of text without allocating a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.arrays import counts_to_offsets, mix64, ranges, row_hashes

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_SPACE = 0x20
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Words(NamedTuple):
    """A batch of tokenized texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        uint64_view = np.ndarray(
            len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,)
        )

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bytes = np.maximum(starts + 8 - ends, 0).view(np.uint64)
            return uint64_view[starts] << (excess_bytes << 3)

        lengths = self.ends - self.starts
        hashes = mix64(read_blocks(self.starts, self.ends)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) >> 3
        starts = np.repeat(self.starts[long_words], tail_counts) + 8 * ranges(
            1, tail_counts
        )
        tail_blocks = read_blocks(starts, np.repeat(self.ends[long_words], tail_counts))
        hashes[long_words] = mix64(
            mix64(hashes[long_words])
            + row_hashes(tail_blocks, counts_to_offsets(tail_counts))
        )
        return hashes


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, ending with the total size."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalisation."""
    data, offsets = to_utf8_buffer(texts)
    return _split_at_boundaries(data, offsets, offsets)


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation. Each CJK character starts a word."""
    data, offsets = to_utf8_buffer(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )
    data = np.frombuffer(
        bytearray(data).translate(_PUNCTUATION_TO_SPACE), dtype=np.uint8
    )
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    first_byte = data[multibyte_starts]
    second_byte = data[multibyte_starts + 1]
    latin1_symbols = multibyte_starts[first_byte == 0xC2]
    general_punctuation = multibyte_starts[(first_byte == 0xE2) & (second_byte <= 0x81)]
    data[latin1_symbols[:, None] + np.arange(2)] = _SPACE
    data[general_punctuation[:, None] + np.arange(3)] = _SPACE
    cjk_starts = multibyte_starts[(first_byte >= 0xE3) & (first_byte <= 0xED)]
    return _split_at_boundaries(data, offsets, np.concatenate([offsets, cjk_starts]))


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> Words:
    in_word = (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[boundaries] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
