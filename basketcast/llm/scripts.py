"""Unicode script lookup by code point range, and word segmentation into runs of same-script letters."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketcast.llm.arrays import run_offsets
from basketcast.llm.characters import N_CODE_POINTS, decode_characters, letter_table

# Inclusive code point ranges of each script's main Unicode blocks.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Reserved ids; the scripts in ``SCRIPT_RANGES`` are numbered after them.
NO_SCRIPT, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2


class ScriptWords(NamedTuple):
    """Dictionary-encoded words.

    Word i is ``spellings[kinds[i]]`` and spans characters ``starts[i]:ends[i]`` of text ``owners[i]``.
    """

    spellings: pa.Array
    kinds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def script_table() -> np.ndarray:
    """Build a code point lookup table: the script id for letters and combining marks, ``NO_SCRIPT`` otherwise."""
    scripts = np.full(N_CODE_POINTS, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=OTHER_SCRIPT + 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    is_word_char = letter_table()
    mark_candidates = np.flatnonzero(~is_word_char & (scripts != OTHER_SCRIPT))
    is_word_char[mark_candidates] = [
        unicodedata.category(chr(code)).startswith("M") for code in mark_candidates
    ]
    return scripts * is_word_char


def split_words_by_script(texts: pa.Array, script_lookup: np.ndarray) -> ScriptWords:
    """Split texts into single-script words. ``texts`` must be valid UTF-8 and contain no nulls."""
    characters = decode_characters(texts)
    scripts = script_lookup.take(characters.codes)
    char_text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(characters.text_offsets)
    )
    runs = run_offsets(scripts, char_text_ids)
    word_runs = np.flatnonzero(scripts[runs[:-1]] != NO_SCRIPT)
    words = characters.slices(runs).take(word_runs).dictionary_encode()
    text_ids = char_text_ids[runs[word_runs]].astype(np.int64)
    text_starts = characters.text_offsets[text_ids]
    vocab = words.dictionary.cast(pa.string())
    return ScriptWords(
        vocab,
        words.indices.to_numpy(),
        text_ids,
        runs[word_runs] - text_starts,
        runs[word_runs + 1] - text_starts,
    )
