"""Texts as sequences of recurring pieces.

Tokenizers split texts before they merge characters, and some of their
boundaries show in the bytes themselves.  Texts are cut there without decoding
them, equal pieces are found by a dictionary, and whatever a job computes for a
piece it computes once for all places where the piece stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a task holds as pieces at a time.
RUN_BYTES = 8_000_000

_ALNUM = np.zeros(256, bool)
_ALNUM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = ~_ALNUM[33:127]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end of
    the last.  Null texts are empty."""
    texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1] if ends and len(texts) else np.zeros(1, np.int32)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into runs of about ``size`` bytes, but never a text."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end


def _before_visible(data: np.ndarray) -> np.ndarray:
    """Places of spaces that a character other than white space follows."""
    places = np.flatnonzero(data[:-1] == 32)
    after = np.zeros(len(data) + 3, np.uint8)
    after[: len(data)] = data
    one, two, three = after[places + 1], after[places + 2], after[places + 3]
    blank = (
        (one <= 32)
        | ((one == 0xC2) & ((two == 0x85) | (two == 0xA0)))
        | ((one == 0xE1) & (two == 0x9A))
        | ((one == 0xE2) & (two == 0x80) & ((three <= 0x8A) | (three >= 0xA8) & (three <= 0xAF)))
        | ((one == 0xE2) & (two == 0x81) & (three == 0x9F))
        | ((one == 0xE3) & (two == 0x80) & (three == 0x80))
    )
    return places[~blank]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Boundaries of every byte-level split: a space before a visible
    character, and a punctuation mark behind a letter or digit."""
    marks = np.flatnonzero(_ALNUM[data[:-1]] & _MARK[data[1:]]) + 1
    # The same for full-width marks behind an ideograph, three bytes each.
    wide = np.flatnonzero((data[3:-2] == 0xEF) & (data[4:-1] == 0xBC) | (data[3:-2] == 0xE3) & (data[4:-1] == 0x80) & ((data[5:] | 3) == 0x83) & (data[5:] != 0x80)) + 3
    wide = wide[(data[wide - 3] >= 0xE5) & (data[wide - 3] <= 0xE8) & ((data[wide] == 0xE3) | np.isin(data[np.minimum(wide + 2, len(data) - 1)], [0x81, 0x8C, 0x9A, 0x9B, 0x9F]))]
    return np.concatenate([_before_visible(data), marks, wide])


def single_spaces(data: np.ndarray) -> np.ndarray:
    """Spaces between visible characters: boundaries of byte-level splits and
    of pieces that hold white space at their start only."""
    places = _before_visible(data)
    return places[(places > 0) & (data[places - 1] != 32)]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting beats a hash table here."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]]


def cut(texts: pa.Array, breaks) -> tuple[np.ndarray, pa.DictionaryArray]:
    """All pieces of ``texts`` in order, and where those of each text begin,
    with the end of the last.  ``breaks`` finds boundaries in bytes."""
    data, offsets = text_bytes(texts)
    starts = distinct(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], breaks(data) if len(data) > 5 else np.zeros(0, np.int64)])).astype(np.int32)
    ends = np.append(starts, np.int32(len(data)))
    found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return np.searchsorted(starts, offsets), found.dictionary_encode()


def take_lists(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Lists of a flat array joined in the order of ``picks``; ``sizes`` has
    the length of each list."""
    starts, chosen = np.cumsum(sizes) - sizes, sizes[picks]
    before = np.cumsum(chosen) - chosen
    return values[np.arange(int(chosen.sum())) + np.repeat(starts[picks] - before, chosen)]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between neighbouring ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
