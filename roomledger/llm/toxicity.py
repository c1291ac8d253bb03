"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the first letters of its words, which stand for the stems of
inflected languages. Besides a weight per term, the model has a short vector per term, and each pair
of terms adds the product of their vectors: an insult together with a group's name can weigh more than
the two alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.textbytes import LOWERED_VALUES, hash_spans, running_sums, text_blocks, word_spans
from roomledger.sources.tables import read_table

SAMPLE_ROWS = 10_000
FOLDS, HELD_OUT_FOLD = 5, 0
_HASH_BITS = 20
_STEMS = (4, 5, 6, 7)
_MOST_TERMS = 4096
_FACTORS = 8
_CHANCE = 6.6  # chi-square that one unrelated term in a hundred exceeds
_LEAST_STEPS = 1500

#: Bytes between terms: all of ASCII but letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def held_out(fold: int = HELD_OUT_FOLD, folds: int = FOLDS):
    """Whether a document's labels are kept from training: crc32 of its id picks the fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (document, hashed term) arrays: whole words, then word beginnings by length."""
    starts, ends, document = word_spans(data, offsets, _BETWEEN)
    sums = running_sums(LOWERED_VALUES[data])
    shift = np.uint64(64 - _HASH_BITS)
    yield document, (hash_spans(sums, starts, ends) >> shift).astype(np.int64)
    for length in _STEMS:
        longer = ends - starts > length
        starts, ends, document = starts[longer], ends[longer], document[longer]
        stems = hash_spans(sums, starts, starts + length) * np.uint64(3)
        yield document, (stems >> shift).astype(np.int64)


@dataclass
class FactorizationMachine:
    """Weights and factors of the terms in use; `slot` maps a hashed term to its row, or to -1."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, row, term, value, rows: int):
        """Per row, the sum of values times factors, and the score before the logistic function."""
        scaled = self.factors[term] * value[:, None]
        total = np.stack([np.bincount(row, c, rows) for c in scaled.T], axis=1)
        own = np.bincount(row, (scaled**2).sum(axis=1), rows)
        linear = np.bincount(row, self.weights[term] * value, rows)
        return total, self.bias + linear + 0.5 * ((total**2).sum(axis=1) - own)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document of a block."""
        found = []
        for document, term in text_terms(data, offsets):
            known = self.slot[term]
            used = known >= 0
            found.append(document[used] * len(self.weights) + known[used])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        row, term = np.divmod(keys, max(1, len(self.weights)))
        _, score = self.sums(row, term, np.log1p(counts), len(offsets) - 1)
        return _logistic(score)


def _logistic(score: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(score, -40, 40)))


def train(documents: list[np.ndarray], labels: np.ndarray, rounds: int = 30) -> FactorizationMachine:
    """Fit by AdaGrad in batches. `documents` holds (hashed term, count) rows for each text.

    Terms of fewer than three texts, terms whose link to the label may be chance, and all but the 4,096
    that tell most about it are left out. Without both labels, the score is the smoothed share of label 1.
    """
    random = np.random.default_rng(7)
    positive, total = int(labels.sum()), len(labels)
    bias = float(np.log((positive + 0.5) / (total - positive + 0.5)))
    slot = np.full(1 << _HASH_BITS, -1, dtype=np.int32)
    sizes = np.array([len(d) for d in documents], dtype=np.int64)
    if positive in (0, total) or sizes.sum() == 0:
        return FactorizationMachine(slot, bias, np.zeros(1), np.zeros((1, _FACTORS)))
    row = np.repeat(np.arange(total), sizes)
    term, count = np.concatenate(documents).T
    seen = np.bincount(term, minlength=1 << _HASH_BITS)
    toxic = np.bincount(term, labels[row], 1 << _HASH_BITS)
    share = positive / total
    telling = (toxic - seen * share) ** 2 / ((seen + 1.0) * share * (1 - share))
    telling[(seen < 3) | (telling < _CHANCE)] = 0
    chosen = np.argsort(-telling, kind="stable")[: min(_MOST_TERMS, int((telling > 0).sum()))]
    slot[chosen] = np.arange(len(chosen))
    use = slot[term] >= 0
    row, term, value = row[use], slot[term[use]], np.log1p(count[use])
    machine = FactorizationMachine(
        slot, bias, np.zeros(max(1, len(chosen))), random.normal(0, 0.01, (max(1, len(chosen)), _FACTORS))
    )
    begins = np.searchsorted(row, np.arange(total + 1))
    speed_w, speed_v = np.full(len(machine.weights), 1e-6), np.full(machine.factors.shape, 1e-6)
    batch, decay = 256, 1e-4
    for _ in range(max(rounds, _LEAST_STEPS * batch // total)):  # few texts need more rounds
        for group in np.array_split(random.permutation(total), -(-total // batch)):
            lengths = begins[group + 1] - begins[group]
            at = np.concatenate([np.arange(begins[g], begins[g + 1]) for g in group])
            local = np.repeat(np.arange(len(group)), lengths)
            t, v = term[at], value[at]
            sums, score = machine.sums(local, t, v, len(group))
            miss = (_logistic(score) - labels[group]) / len(group)
            machine.bias -= 0.5 * float(miss.sum())
            step = np.bincount(t, miss[local] * v, len(machine.weights)) + decay * machine.weights
            speed_w += step**2
            machine.weights -= 0.1 * step / np.sqrt(speed_w)
            pull = (miss[local] * v)[:, None] * (sums[local] - machine.factors[t] * v[:, None])
            step = np.stack([np.bincount(t, c, len(machine.weights)) for c in pull.T], axis=1)
            step += decay * machine.factors
            speed_v += step**2
            machine.factors -= 0.02 * step / np.sqrt(speed_v)
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Train on at most `sample_rows` labelled documents outside the held-out fold, chosen by hash.

    Rows without a 0/1 label are ignored. Tasks send the hashed terms of the sample, not its texts.
    """
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                keys = np.concatenate([d << _HASH_BITS | t for d, t in text_terms(data, offsets)])
                keys, counts = np.unique(keys, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(1, last - first) << _HASH_BITS)
                pairs = np.stack([keys & ((1 << _HASH_BITS) - 1), counts], axis=1).astype("<i4")
                packed = [part.tobytes() for part in np.split(pairs, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(packed, pa.binary())],
                    ["toxic", "terms"],
                )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # at most sample_rows ids
        .select("toxic", "text", "doc_id")
        .mapInArrow(terms, "toxic int, terms binary")
        .collect()
    )
    rows.sort(key=lambda r: (r["toxic"], r["terms"]))  # the same model whatever order tasks end in
    documents = [np.frombuffer(r["terms"], dtype="<i4").reshape(-1, 2).astype(np.int64) for r in rows]
    return train(documents, np.array([r["toxic"] for r in rows], dtype=float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """doc_id and score (0 to 1, higher: toxic likelier) of each text; null texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(machine.score(data, offsets))],
                    ["doc_id", "score"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double"
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all `documents`, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    machine = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
