"""Fingerprints of documents that add up paragraph by paragraph.

A paragraph hashes to a wide vector, and a document's fingerprint is the sum of its paragraphs'
vectors modulo powers of two. The order of paragraphs does not matter, and a paragraph is added
or removed by adding or subtracting its vector. The vector has two parts: eight 64-bit numbers
from a cryptographic hash tell different multisets apart, and 256 counters of 24 bits, filled
from the paragraph's short byte strings, keep similar paragraphs close, so that the angle between
two fingerprints estimates how much text they share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.textbytes import mix
from roomledger.sources.tables import read_table

_EXACT, _LANES, _LANE_BYTES = 8, 256, 3
_PIECE = 16  # bytes of the short strings that fill the counters
_ODD = np.uint64(0xD6E8FEB86659FD93)
_NO_ID = -(1 << 63)


def paragraph_sums(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the vectors of a text's paragraphs (the parts between line feeds)."""
    paragraphs = text.split(b"\n")
    digests = np.frombuffer(
        b"".join(hashlib.blake2b(p, digest_size=8 * _EXACT).digest() for p in paragraphs), dtype="<u8"
    ).reshape(-1, _EXACT)
    exact = digests.sum(axis=0, dtype=np.uint64)
    slots = np.bincount((digests[:, 0] >> np.uint64(55)).astype(np.int64), minlength=2 * _LANES)
    count = len(text) - _PIECE + 1
    if count > 0:
        halves = np.ndarray((count + 8,), dtype="<u8", buffer=text, strides=(1,))
        hashes = (mix(halves[:count] * _ODD) + halves[8:]) * _ODD
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD
        place = (hashes >> np.uint64(55)).astype(np.int64)
        if len(paragraphs) > 1:  # short strings do not cross paragraphs
            feeds = np.concatenate([[0], np.cumsum(np.frombuffer(text, dtype=np.uint8) == 10)])
            place = place[feeds[_PIECE:] == feeds[:-_PIECE]]
        slots = slots + np.bincount(place, minlength=2 * _LANES)
    return exact, slots[:_LANES] - slots[_LANES:]


def encode_sums(exact: np.ndarray, lanes: np.ndarray) -> str:
    """A fingerprint as text: both parts in little-endian order, base64."""
    cells = lanes.astype("<i4").view(np.uint8).reshape(-1, 4)[:, :_LANE_BYTES]
    return base64.b64encode(exact.astype("<u8").tobytes() + cells.tobytes()).decode()


def decode_sums(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of encode_sums; counters come back as signed numbers."""
    raw = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8)
    cells = np.zeros((_LANES, 4), dtype=np.uint8)
    cells[:, 1:] = raw[8 * _EXACT :].reshape(_LANES, _LANE_BYTES)
    return raw[: 8 * _EXACT].view("<u8"), cells.view("<i4").ravel() >> 8


def fingerprint_text(text: str | None) -> str:
    """Fingerprint of one text; null counts as empty."""
    return encode_sums(*paragraph_sums((text or "").encode()))


def combine(left: str, right: str, sign: int = 1) -> str:
    """Fingerprint of the paragraphs of both (sign 1), or of `left` without those of `right` (-1)."""
    (exact, lanes), (other, moved) = decode_sums(left), decode_sums(right)
    return encode_sums(exact + other if sign > 0 else exact - other, lanes + sign * moved)


def likeness(left: tuple, right: tuple) -> float:
    """Estimated share of text in common, 0 to 1, from two sums; 1 for equal fingerprints."""
    if np.array_equal(left[0], right[0]):
        return 1.0
    a, b = left[1].astype(float), right[1].astype(float)
    size = float(a @ a) + float(b @ b)
    return min(1.0, max(0.0, 2 * float(a @ b) / size)) if size else 0.0


_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def _compare(doc_id, text: str, sums: tuple, following: str, following_sums: tuple) -> tuple:
    half = len(text) // 2
    edited = (text[: len(text) - half] + following[:half]).encode()
    edited_sums = paragraph_sums(edited)
    return (
        doc_id, len(text), hashlib.sha256(edited).hexdigest(), encode_sums(*sums),
        encode_sums(*edited_sums), likeness(sums, edited_sums), likeness(sums, following_sums),
    )


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk sorted (part, ahead, doc_id, text) rows; a row is done when its successor arrives."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ])
    open_row = None
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            rows = []
            for part, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(first, 1000).columns)):
                if ahead and (open_row is None or open_row[0] != part):
                    continue
                text = text or ""
                sums = paragraph_sums(text.encode())
                if open_row is not None and open_row[0] == part:
                    rows.append(_compare(*open_row[1:], text, sums))
                open_row = None if ahead else (part, doc_id, text, sums)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)


def compare_with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each text and the text whose second half comes from the next document.

    `docs` needs doc_id (long) and text; null texts are empty. Documents follow each other by doc_id,
    null first, and equal ids by text hash; the first follows the last (a single document follows
    itself). Ids identify documents: rows that share an id go to one task.

    The id range is cut at existing ids into `parts` parts. The document that opens a part is also
    sent to the part before it, so each text is moved once and no part waits for another.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce("doc_id", F.lit(_NO_ID))
    lowest, cuts = docs.select(order.alias("id")).agg(
        F.min("id"), F.percentile_approx("id", [i / parts for i in range(1, parts)], 20 * parts)
    ).first()
    starts = np.array(sorted({_NO_ID if lowest is None else lowest, *(cuts or [])}), dtype=np.int64)

    @F.pandas_udf("array<struct<part int, ahead int>>")
    def places(ids: pd.Series) -> pd.Series:
        part = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        opens = starts[part] == ids.to_numpy()
        return pd.Series([
            [{"part": p, "ahead": 0}] + ([{"part": (p - 1) % len(starts), "ahead": 1}] if o else [])
            for p, o in zip(part.tolist(), opens.tolist())
        ])

    placed = docs.select("doc_id", "text", F.inline(places(order))).repartition("part")
    return (
        placed.sortWithinPartitions("part", "ahead", "doc_id", F.xxhash64("text"))
        .select("part", "ahead", "doc_id", "text")
        .mapInArrow(_compare_runs, _COMPARED)
    )


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all `documents`, each compared with its edited text and its successor."""
    return compare_with_next(read_table(spark, folder, "documents"))
