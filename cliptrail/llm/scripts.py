"""Unicode script ranges and tokenization of text into single-script words."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cliptrail.llm import blocks as B

# Unicode blocks as inclusive code point ranges. Letters outside them share one fallback script.
SCRIPTS = {
    "Latin": [
        (0x41, 0x36F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFD)],
}
SCRIPT_CODES = len(SCRIPTS) + 2
_MAX_CODE_POINT = 0x3FFFF


class ScriptWords(NamedTuple):
    """The words in a block. `starts` and `ends` are code point offsets within each word's text."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    spellings: pa.Array


class Alphabet:
    """Code point lookup tables for lowercase form and script code (0 unless a letter or mark)."""

    def __init__(self):
        characters = list(map(chr, range(_MAX_CODE_POINT + 1)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self.is_letter = categories == "L"
        self.lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self.script = np.ones(len(characters), np.uint8)
        for script_code, ranges in enumerate(SCRIPTS.values(), 2):
            for first, last in ranges:
                self.script[first : last + 1] = script_code
        self.script[~self.is_letter & (categories != "M")] = 0

    def words(self, texts: pa.Array) -> ScriptWords:
        """Tokenize texts into single-script runs that contain at least one letter.

        `spellings` holds the distinct words, lowercased and encoded as UTF-32.
        """
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        text_bounds = B.lengths_to_bounds(list(map(len, decoded)))
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        code_points = np.minimum(code_points, _MAX_CODE_POINT).astype(np.intp)
        split_points = B.distinct(
            np.concatenate([B.run_bounds(self.script[code_points]), text_bounds])
        )
        is_word = np.logical_or.reduceat(self.is_letter[code_points], split_points[:-1])
        starts = split_points[:-1][is_word]
        ends = split_points[1:][is_word]
        letters = self.lower[code_points][np.repeat(is_word, np.diff(split_points))]
        encoded_words = B.binary_column(
            letters, 4 * B.lengths_to_bounds(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        text_offsets = np.repeat(text_bounds[:-1], np.diff(bounds))
        codes = encoded_words.indices.to_numpy()
        return ScriptWords(
            bounds,
            starts - text_offsets,
            ends - text_offsets,
            codes,
            encoded_words.dictionary,
        )
