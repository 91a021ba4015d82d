"""Split text at safe token boundaries: long texts into segments, and batches into pre-tokens."""

import re
import sys
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

_UNSEEN, LETTER, NUMBER, SIGN, WHITE_SPACE = range(5)
_SAMPLE_CHAR_BY_CLASS = {LETTER: "a", NUMBER: "1", SIGN: "!"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Python's whitespace is a superset of Unicode's, so this is a word boundary for any tokenizer.
WORD_END_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")

# Maps the code points of concatenated texts and a mask of text starts to a mask of pre-token starts.
SplitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

_char_class_cache = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def iter_segments(text: str, boundary: re.Pattern, min_length: int) -> Iterator[str]:
    """Yield segments of `text`, splitting at the first boundary after each `min_length` characters."""
    start = 0
    while match := boundary.search(text, start + max(min_length, 1)):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def pretokenize(
    texts: Sequence[str], split_rule: SplitRule, whole: Collection[str] = ()
) -> pa.LargeListArray:
    """Split each text into UTF-8 encoded pre-tokens. Texts listed in `whole` are not split."""
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    # Pad so that the split rule can look ahead past the last character.
    codes = np.frombuffer(f"{joined}\n\n\n".encode("utf-32-le"), np.uint32)
    begins_text = np.zeros(len(codes), bool)
    begins_text[text_offsets] = True

    begins_piece = split_rule(codes, begins_text)
    for i, text in enumerate(texts):
        if text in whole:
            begins_piece[text_offsets[i] + 1 : text_offsets[i + 1]] = False
    starts = np.flatnonzero(begins_piece[: len(joined) + 1])

    encoded = f"{joined}\n".encode()
    is_first_byte = np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80
    buffers = [
        None,
        pa.py_buffer(np.flatnonzero(is_first_byte)[starts]),
        pa.py_buffer(encoded),
    ]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return pa.LargeListArray.from_arrays(starts.searchsorted(text_offsets), pieces)


def byte_level_pieces(codes: np.ndarray, begins_text: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts that matches the byte-level pre-tokenizer.

    A pre-token is a contraction such as `'ll`; a run of letters, numbers or other symbols, with its
    leading space; or a run of whitespace, excluding its last character if a word follows.
    """
    char_classes = classify_code_points(codes)
    is_whitespace = char_classes == WHITE_SPACE
    begins_piece = begins_text.copy()
    begins_piece[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        codes[:-1] != ord(" ")
    )
    begins_piece[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~begins_text[1:]

    apostrophes = np.flatnonzero(begins_piece & (codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (codes[matches + offset] == ord(letter))
                & ~begins_text[matches + offset]
            ]
        begins_piece[matches + 1], begins_piece[matches + 1 + len(suffix)] = False, True
    return begins_piece


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Classes differ between Unicode versions, so each one is looked up in `tokenizers` and cached.
    """
    char_classes = _char_class_cache.take(codes)
    is_uncached = char_classes == _UNSEEN
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.unique(codes[is_uncached]).tolist():
        matches = (
            char_class
            for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
            if len(split(sample + chr(code))) == 1
        )
        _char_class_cache[code] = next(matches, WHITE_SPACE)
    char_classes[is_uncached] = _char_class_cache.take(codes[is_uncached])
    return char_classes
