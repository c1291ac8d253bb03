"""Token ids of whole texts with a public byte-level BPE vocabulary.

Every stretch of white space with the word after it is encoded once per block of text, and its
ids are copied to each place where it stands. The vocabulary's own split pattern always starts a
new token at white space that follows a printable ASCII character, so the ids equal those of
encoding the text as a whole. The vocabulary's added token is one id wherever its string stands, and
the text on either side is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from roomledger.llm.textbytes import (
    BYTE_VALUES,
    IS_SPACE,
    group_equal,
    span_hashes,
    spread,
    text_blocks,
)

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's published split pattern.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The string that the vocabulary adds to its ranks, and its id.
ADDED, ADDED_ID = b"<|endoftext|>", 50256
_BLOCK_BYTES = 3 << 20  # the encoder holds some 60 bytes for each of them
_PRINTABLE = np.zeros(256, dtype=bool)
_PRINTABLE[0x21:0x7F] = True


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's bytes; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.

    The caller reads the file once and ships its bytes with the tasks, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class Encoder:
    """Encodes Arrow arrays of texts block by block."""

    def __init__(self, vocabulary: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._bytes[rank] = len(token)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first, last, ids, offsets) for blocks of documents; a null text has no ids."""
        for first, last, data, offsets in text_blocks(texts, _BLOCK_BYTES):
            ids, ends = self._encode_block(data, offsets)
            yield first, last, ids, ends

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray):
        if len(data) == 0:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = IS_SPACE[data[1:]] & _PRINTABLE[data[:-1]]
        cut[offsets] = True
        added = np.array([m.start() for m in re.finditer(re.escape(ADDED), data)], dtype=np.int64)
        document = np.searchsorted(offsets, added, side="right")
        added = added[added + len(ADDED) <= offsets[document]]  # not where one text ends and the next begins
        cut[added] = cut[added + len(ADDED)] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        where, piece = group_equal(span_hashes(BYTE_VALUES[data], starts, ends))
        flat, sizes = self._encode_pieces(data, starts[where], ends[where])
        begins = np.cumsum(sizes) - sizes
        counts = sizes[piece]
        after = np.concatenate([[0], np.cumsum(counts)])
        return flat[spread(begins[piece], counts)], after[np.searchsorted(starts, offsets)]

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Ids of all pieces one after another, and how many each has.

        Pieces that start with white space and end with a printable character are encoded as one
        joined text; the bytes of its tokens tell the pieces apart. The few others go singly.
        """
        joined = IS_SPACE[data[starts]] & _PRINTABLE[data[ends - 1]]
        lengths = (ends - starts)[joined]
        text = data[spread(starts[joined], lengths)].tobytes().decode()
        ids = np.asarray(self._encoding.encode_to_numpy(text), dtype=np.uint32)
        reach = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(lengths), "left")
        sizes = np.zeros(len(starts), dtype=np.int64)
        sizes[joined] = np.diff(reach + 1, prepend=0)
        single = [
            [ADDED_ID] if raw == ADDED else self._encoding.encode_ordinary(raw.decode())
            for raw in (data[a:b].tobytes() for a, b in zip(starts[~joined].tolist(), ends[~joined].tolist()))
        ]
        sizes[~joined] = [len(x) for x in single]
        flat = np.empty(int(sizes.sum()), dtype=np.uint32)
        own = np.repeat(joined, sizes)
        flat[own] = ids
        flat[~own] = [i for x in single for i in x]
        return flat, sizes
