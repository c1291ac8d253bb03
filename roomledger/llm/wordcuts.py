"""Words of many documents at once as flat arrays, and the text that is left when some of them go."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roomledger.llm.textbytes import BYTE_VALUES, span_hashes, word_spans


class Words(NamedTuple):
    """Words of a block of documents: byte spans, 64-bit hashes, and the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # one more entry than documents


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words, runs of bytes other than ASCII white space, of documents lying at `offsets` in `data`."""
    starts, ends, document = word_spans(data, offsets)
    hashes = span_hashes(BYTE_VALUES[data], starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(document, np.arange(len(offsets))))


def covered_words(words: Words, firsts: np.ndarray, afters: np.ndarray) -> np.ndarray:
    """For each word, whether one of the spans first..after-1 (word numbers in the block) holds it."""
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, firsts, 1)
    np.add.at(change, afters, -1)
    return np.cumsum(change[:-1]) > 0


def join_words(data: np.ndarray, offsets: np.ndarray, words: Words, kept: np.ndarray) -> list[bytes]:
    """Each document's words marked in `kept`, joined by one space."""
    starts, ends = words.starts[kept], words.ends[kept]
    document = np.searchsorted(words.bounds, np.flatnonzero(kept), side="right") - 1
    spaced = np.append(document[1:] == document[:-1], False) if len(document) else np.zeros(0, dtype=bool)
    change = np.zeros(len(data) + 2, dtype=np.int8)
    change[starts] += 1
    change[ends + spaced] -= 1  # a word keeps the byte after it where another word follows
    chosen = np.cumsum(change[: len(data)], dtype=np.int8) > 0
    text = data.copy()
    text[ends[spaced]] = 0x20
    sizes = np.concatenate([[0], np.cumsum(chosen)])[offsets]
    text = text[chosen].tobytes()
    return [text[a:b] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist())]
