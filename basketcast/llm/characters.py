"""Code point arrays and Unicode property lookup tables."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketcast.llm.arrays import unflatten_bytes, flatten_bytes

N_CODE_POINTS = sys.maxunicode + 1


class CharacterArray(NamedTuple):
    """Concatenated texts. Character i has code point ``codes[i]`` and starts at ``data[byte_offsets[i]]``."""

    data: np.ndarray
    codes: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    def slices(self, offsets: np.ndarray) -> pa.Array:
        """Return the UTF-8 bytes between consecutive character offsets."""
        return unflatten_bytes(self.data, self.byte_offsets[offsets])


def decode_characters(texts: pa.Array) -> CharacterArray:
    """Decode texts into code points. The texts must be non-null, valid UTF-8."""
    data, offsets = flatten_bytes(texts)
    codes = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = _character_offsets(data)
    return CharacterArray(
        data, codes, byte_offsets, np.searchsorted(byte_offsets, offsets)
    )


def letter_table() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, for Unicode category L (letters)."""
    return pc.utf8_is_alpha(_all_characters()).to_numpy(zero_copy_only=False)


def number_table() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, for Unicode category N (numbers)."""
    return pc.utf8_is_numeric(_all_characters()).to_numpy(zero_copy_only=False)


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def _all_characters() -> pa.Array:
    text = str(np.arange(N_CODE_POINTS, dtype="<u4"), "utf-32-le", "replace")
    data = np.frombuffer(text.encode(), np.uint8)
    return unflatten_bytes(data, _character_offsets(data)).cast(pa.large_string())
