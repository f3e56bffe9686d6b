r"""Pre-tokenize texts into the words within which byte-level BPE merges are applied.

The word boundaries match those of the standard pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed for a whole batch by comparing the classes of adjacent characters, which is many
times faster than matching one word at a time.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from tokenizers import Regex, pre_tokenizers

from aislerank.llm.arrays import RaggedArray

OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
SURROGATES = slice(0xD800, 0xE000)

# English contraction suffixes that form one word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Regex engines differ in their Unicode version, so the classes come from the engine that the
    vocabulary files are written for.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[SURROGATES] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a character."""
    return (data & 0xC0) != 0x80


def find_word_boundaries(texts: RaggedArray, class_table: np.ndarray) -> np.ndarray:
    """Return a word boundary mask over all byte offsets of the UTF-8 `texts`, including the end."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_offsets = np.flatnonzero(np.append(is_character_start(texts.values), True))
    is_text_edge = np.zeros(len(byte_offsets), bool)
    is_text_edge[np.searchsorted(byte_offsets, texts.offsets)] = True
    classes = class_table.take(code_points)
    is_split = is_text_edge.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, it prefixes the word.
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & is_split[1:-1] & ~is_text_edge[1:-1]
    )
    is_split[last_spaces] = True
    is_split[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_edge[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True

    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[byte_offsets[is_split]] = True
    return is_boundary
