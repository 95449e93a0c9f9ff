r"""Vectorized pre-tokenization for byte-level BPE.

Word boundaries match those of the regex
`'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`,
and are computed for a whole batch by comparing the character classes of adjacent bytes.
"""

import numpy as np
from tokenizers import pre_tokenizers

LETTER, NUMBER, SPACE, OTHER = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def word_starts(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word start offsets. `is_text_boundary` marks where texts begin or end."""
    classes = _byte_classes(data)
    starts = is_text_boundary.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run; if it is a space, it prefixes the next word.
    is_space = classes == SPACE
    last_whitespace = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    starts[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(3):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    starts[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_text_boundary[matches + offset]
            ]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of `data`, which must be valid UTF-8."""
    classes = np.resize(_classify_code_points(np.arange(128)), 256)[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = _classify_code_points(distinct)[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", SPACE: "\n", OTHER: "!"}

    def classify(code_point: int) -> int:
        return next(
            char_class
            for char_class, example in examples.items()
            if len(pre_tokenize(example + chr(code_point))) == 1
        )

    return np.array([classify(code_point) for code_point in code_points], np.uint8)
