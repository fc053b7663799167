"""BPE pre-tokenization: split texts into pre-tokens that merges never cross.

The default pattern depends only on the character class at each position and its neighbours, so it
is vectorised over a whole batch, with letters, digits and whitespace defined by Arrow's Unicode
tables. Any other pattern is matched one text at a time, using the ``regex`` package's tables.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from arpent.llm.batches import to_flat_bytes, from_flat_bytes

# Matches contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Character classes. All other characters are treated as symbols (class 0).
_LETTER, _DIGIT, _SPACE = 1, 2, 3
_ASCII_CHAR_CLASSES = bytes(
    _LETTER * byte.isalpha() + _DIGIT * byte.isdigit() + _SPACE * byte.isspace()
    for byte in (bytes([value]) for value in range(256))
)


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.LargeListArray:
    """Return each text's ``pattern`` matches as UTF-8 bytes. Null text yields an empty list."""
    if pattern != SPLIT_PATTERN:
        matches = (regex.finditer(pattern, text or "") for text in texts.to_pylist())
        pretokens = [
            [match[0].encode() for match in text_matches] for text_matches in matches
        ]
        return pa.array(pretokens, pa.large_list(pa.large_binary()))
    data, offsets = to_flat_bytes(texts)
    is_boundary = _find_char_class_boundaries(data, offsets)
    _split_contractions(is_boundary, data, offsets)
    boundaries = np.flatnonzero(is_boundary)
    return pa.LargeListArray.from_arrays(
        boundaries.searchsorted(offsets), from_flat_bytes(data, boundaries)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data > 127)
    char_offsets = np.append(
        np.flatnonzero(~_is_continuation_byte(data[non_ascii])), len(non_ascii)
    )
    characters = from_flat_bytes(data[non_ascii], char_offsets).cast(pa.large_string())
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _DIGIT: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    non_ascii_classes = np.select(
        [np.asarray(predicate(characters)) for predicate in predicates.values()],
        list(predicates),
    )
    char_classes[non_ascii] = np.repeat(non_ascii_classes, np.diff(char_offsets))
    return char_classes


def _find_char_class_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each character class run and the end of the data.

    If more text follows a whitespace run, the run's last character is split off. A space becomes
    the prefix of the next run, and any other whitespace character becomes its own pre-token.
    """
    char_classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_class_change = (char_classes[:-1] != char_classes[1:]) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_class_change & (data[:-1] != ord(" "))
    last_whitespace = np.flatnonzero(is_class_change & (char_classes[:-1] == _SPACE))
    while (is_continuation := _is_continuation_byte(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True
    return is_boundary


def _split_contractions(
    is_boundary: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> None:
    """Update ``is_boundary`` in place so a contraction at a boundary is its own pre-token."""
    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    remaining_bytes = offsets[offsets.searchsorted(apostrophes, "right")] - apostrophes
    for contraction in _CONTRACTIONS:
        starts = apostrophes[remaining_bytes >= len(contraction)]
        for index, byte in enumerate(contraction):
            starts = starts[data[starts + index] == byte]
        is_boundary[starts + 1] = False
        is_boundary[starts + len(contraction)] = True


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
