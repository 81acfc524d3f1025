"""Cutting texts into words that a tokenizer may encode one by one.

Byte-level BPE first splits a text into words and merges within them only, and a
piece model without pieces that hold a space after other characters never merges
across one. So before a single space between two words, tokens always end. Texts
repeat most of their words, and each distinct one is then encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 0x20
#: The first two UTF-8 bytes of all white space beyond ASCII (and of some other characters, which is harmless).
WIDE_SPACES = np.array([0xC285, 0xC2A0, 0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380], np.uint16)
#: Texts are taken together up to about this many bytes.
TOGETHER = 1 << 24


@dataclass
class Words:
    """The words of some rows' texts: each distinct one, and where they stand."""

    rows: slice
    distinct: pa.Array
    #: For every word, one after another, its place in ``distinct``.
    index: np.ndarray
    #: Where each row's words begin, and the end of the last.
    starts: np.ndarray


def _cuts(data: np.ndarray, marks: bool) -> np.ndarray:
    """Whether a word begins at each byte but the first."""
    wide = data.astype(np.uint16) << 8 | np.append(data[1:], np.uint8(0))
    visible = (data > SPACE) & (data != 0x7F) & ~np.isin(wide, WIDE_SPACES)
    followed = np.append(visible[2:], False)[:len(data) - 1]
    before, here = data[:-1], data[1:]
    cut = (here == SPACE) & (before != SPACE) & followed
    if marks:
        # ASCII letters and digits end before other visible characters, and a line break alone is a word.
        kind = np.zeros(256, np.uint8)
        kind[SPACE + 1:0x7F] = 1
        kind[[i for i in range(128) if chr(i).isalnum()]] = 2
        cut |= (kind[before] == 2) & (kind[here] == 1)
        alone = (here == ord("\n")) & (kind[before] > 0) & followed
        cut |= alone
        cut[1:] |= alone[:-1]
    return cut


def words(texts: pa.Array, marks: bool = False) -> Iterator[Words]:
    """The words of ``texts``, which hold no null, for some rows at a time.

    With ``marks``, punctuation and single line breaks are words of their own, which
    only suits byte-level BPE and leaves fewer distinct words.
    """
    ends = np.frombuffer(texts.buffers()[1] or bytes(4), np.int32)[texts.offset:texts.offset + len(texts) + 1]
    splits = np.flatnonzero(np.diff(ends[1:] // TOGETHER)) + 1
    for first, last in zip([0, *splits], [*splits, len(texts)]):
        begins, stops = ends[first:last], ends[first + 1:last + 1]
        if first == last:
            continue
        low, high = begins[0], stops[-1]
        data, filled = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high], begins < stops
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = _cuts(data, marks)
        # The last space of a text and the first word of the next don't count.
        cut[stops[filled] - 1 - low] = False
        cut[begins[filled] - low] = cut[stops[filled] - low] = True
        cuts = np.flatnonzero(cut) + low
        coded = pa.StringArray.from_buffers(max(0, len(cuts) - 1), pa.py_buffer(cuts.astype(np.int32)),
                                            texts.buffers()[2]).dictionary_encode()
        yield Words(slice(int(first), int(last)), coded.dictionary, coded.indices.to_numpy(),
                    np.searchsorted(cuts, ends[first:last + 1]))


def gathered(values: np.ndarray, stops: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The values of the words at ``index``, one word after another.

    In ``values``, those of all distinct words follow each other; each word has ``sizes`` of them, up to ``stops``.
    """
    n = sizes[index]
    return values[np.arange(n.sum()) + np.repeat(stops[index] - np.cumsum(n), n)]
