"""Log probabilities of texts under a hierarchical Pitman-Yor model of their words.

Every word has a restaurant of its own, in which the words that follow it are seated, and so has the start of a
text. All of them order from one restaurant over the whole vocabulary. Word pairs and words are counted over
all tasks, in buckets by hash, so neither a frequent word nor a large vocabulary has to fit into one task.

A pair's customers are seated several times, and its tables are averaged. The draws depend on the pair and its
counts alone: whichever task meets the pair seats it alike, and equal texts get equal scores. Tables of the
vocabulary's restaurant are sampled by Gibbs sweeps for each number of customers that occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.exchange import ASKED, answer, ask, by_unit, from_layers
from roomledger.llm.textbytes import group_equal, mix, squeeze, text_blocks, unsqueeze, word_hashes
from roomledger.llm.toxicity import held_out
from roomledger.session import scratch_path
from roomledger.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 10, 0
_END = np.uint64(0x5EED0E4C)  # the token after a text's last word
_START = np.uint64(0x57A127E0)  # what stands before a text's first token
_PAIR = np.uint64(1)  # lowest bit of a pair's key; a word's is 0
_UNIT_BYTES, _HASHED_BYTES = 5 << 20, 1 << 20
_BUCKET_TOKENS = 4_000_000
_SWEEPS, _BURN_IN = 12, 4
_SEATINGS, _SINGLY = 4, 48
_STRENGTH, _CONTEXT_STRENGTH = 5.0, 0.5
_LOW = np.uint64(0xFFFFFFFF)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document number of every token: the lower-cased words and an end for each text."""
    found, first = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + _HASHED_BYTES, side="right")) - 1
        last = max(last, first + 1)
        words, document = word_hashes(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        texts = np.arange(last - first)
        at = np.searchsorted(document, texts, side="right")
        found.append((np.insert(words & ~_PAIR, at, _END), np.insert(document, at, texts) + first))
        first = last
    return tuple(np.concatenate(parts) for parts in zip(*found))


def sample_tables(random, customers: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """Tables that customers of one dish take, each opening a new one in proportion to `opening`.

    The first customers are seated one by one. Later ones open tables so seldom that their number is
    drawn at once.
    """
    tables = (customers > 0).astype(float)
    for seated in range(1, min(_SINGLY, int(customers.max(initial=0)))):
        arrives = customers > seated
        chance = opening / (opening + np.maximum(seated - discount * tables, 1e-9))
        tables += arrives & (random.random(len(customers)) < chance)
    later = customers > _SINGLY
    more = opening * np.log((opening + customers) / (opening + _SINGLY))
    tables[later] += random.poisson(more[later])
    return np.minimum(tables, customers)


def pair_tables(pairs: np.ndarray, customers: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """Tables that the customers of each pair take, summed over _SEATINGS seatings.

    As sample_tables, but with draws that follow from the pair's key.
    """
    total = np.where(customers > 0, _SEATINGS, 0)
    order = np.flatnonzero(customers > 1)
    order = order[np.argsort(-customers[order])]
    pairs, opening, most = pairs[order], opening[order], customers[order]
    draw = lambda size, step: (mix(pairs[:size] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
    for seating in range(_SEATINGS):
        tables = np.ones(len(order))
        for seated in range(1, min(_SINGLY, int(most.max(initial=0)))):
            size = int(np.searchsorted(-most, -seated))  # the largest come first
            chance = opening[:size] / (opening[:size] + seated - discount * tables[:size])
            tables[:size] += draw(size, 2 * (seating * _SINGLY + seated)) < chance
        size = int(np.searchsorted(-most, -_SINGLY))
        more = opening[:size] * np.log((opening[:size] + most[:size]) / (opening[:size] + _SINGLY))
        tables[:size] += np.floor(more + draw(size, 2 * seating * _SINGLY))
        total[order] += np.minimum(tables, most).astype(np.int64) - 1
    return total


def discount_of(once: float, twice: float) -> float:
    """Discount that suits so many dishes with one and with two customers."""
    return min(0.95, max(0.05, once / (once + 2 * twice) if once else 0.5))


def word_probabilities(sizes: np.ndarray, types: np.ndarray) -> np.ndarray:
    """Averaged probability of a word by its customers: first for none, then for each of `sizes`.

    `types` says how many words have each size. Here words are alike in all but their size, so a few
    hundred seatings per size stand for all its words. One further word stands for all unseen ones.
    """
    random = np.random.default_rng(13)
    once, twice = (float(types[sizes == n].sum()) for n in (1, 2))
    discount = discount_of(once, twice)
    words, customers = types.sum() + 1.0, float((sizes * types).sum())
    tables, mean = np.ones(len(sizes)), np.zeros(len(sizes) + 1)
    draws = np.minimum(types, 200)
    which = np.repeat(np.arange(len(sizes)), draws)
    for sweep in range(_SWEEPS):
        opening = (_STRENGTH + discount * (tables * types).sum()) / words
        drawn = sample_tables(random, sizes[which].astype(float), np.full(len(which), opening), discount)
        tables = np.bincount(which, drawn, len(sizes)) / np.maximum(draws, 1)
        if sweep >= _BURN_IN:
            opening = (_STRENGTH + discount * (tables * types).sum()) / words
            mean += np.concatenate([[0.0], sizes - discount * tables]) + opening
    return mean / ((customers + _STRENGTH) * (_SWEEPS - _BURN_IN))


@dataclass
class Counts:
    """Totals over all training tokens."""

    tokens: int
    vocabulary: int
    pairs: int
    discount: float
    growth: float  # a word with n tokens has about n ** growth different neighbours


class Unit:
    """Tokens of a few megabytes of texts, with their distinct words and pairs of neighbours."""

    def __init__(self, data: bytes, offsets: bytes, held: bytes):
        hashes, self.document = tokens(unsqueeze(data), unsqueeze(offsets, np.int64))
        self.train = ~np.frombuffer(held, dtype=bool)[self.document]
        starts = np.flatnonzero(np.diff(self.document, prepend=-1))
        hashes = np.append(hashes, _START)
        at, word = group_equal(hashes)
        self.words, self.word, self.start = hashes[at], word[:-1], word[-1]
        before = np.roll(self.word, 1)
        before[starts] = self.start
        linked = mix(mix(self.words[before]) + hashes[:-1]) | _PAIR
        at, self.pair = group_equal(linked)
        self.pairs, self.pair_word, self.pair_context = linked[at], self.word[at], before[at]
        self.order = np.argsort(np.concatenate([self.words, self.pairs]))

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Ascending keys of words and pairs, with their training tokens; a start counts its texts."""
        words = np.bincount(self.word[self.train], minlength=len(self.words))
        pairs = np.bincount(self.pair[self.train], minlength=len(self.pairs))
        words[self.start] = pairs[self.pair_context == self.start].sum()
        return np.concatenate([self.words, self.pairs])[self.order], np.concatenate([words, pairs])[self.order]

    def take_counts(self, answers: list, counts: Counts) -> None:
        """Set the corpus's counts of words and pairs, and the tables of each pair."""
        found = np.empty(len(self.order), dtype=np.int64)
        found[self.order] = _joined(answers)
        self.word_count, pairs = found[: len(self.words)] >> 1, found[len(self.words) :]
        self.pair_count, self.first = pairs >> 1, (pairs & 1).astype(bool)
        neighbours = np.where(self.word_count > 0, self.word_count.astype(float) ** counts.growth, 0.0)
        mass = _CONTEXT_STRENGTH + counts.discount * neighbours[self.pair_context]
        opening = np.maximum(mass * neighbours[self.pair_word] / max(counts.pairs, 1), 1e-12)
        self.tables = pair_tables(self.pairs, self.pair_count, opening, counts.discount)


def _joined(answers: list) -> np.ndarray:
    """A unit's 64-bit answers as one array, in the order of its ascending keys."""
    return np.concatenate([from_layers(a["answer"]) for a in answers])


def _pack(docs: DataFrame) -> DataFrame:
    """Documents in units of a few megabytes, with the number of tokens and of training tokens in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1), _UNIT_BYTES):
                part = batch.slice(first, last - first)
                held = part.column(2).to_numpy(zero_copy_only=False)
                _, document = tokens(data, offsets)
                ids = pa.array([part.column(0).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(3).slice(0, 1), pa.array([len(document)]),
                        pa.array([int((~held[document]).sum())]), ids,
                        pa.array([held.tobytes()], pa.binary()),
                        *(pa.array([squeeze(x)], pa.binary()) for x in (data, offsets)),
                    ],
                    ["unit", "tokens", "train", "ids", "held", "data", "offsets"],
                )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        held_out(HELD_OUT_FOLD, FOLDS).alias("held"),
        F.xxhash64("doc_id", "text", F.monotonically_increasing_id()).alias("unit"),
    ).mapInArrow(run, "unit long, tokens long, train long, ids array<long>, held binary, data binary, offsets binary")


def _sizes(values: np.ndarray) -> bytes:
    """Distinct positive values and how often each occurs."""
    return b"".join(x.astype(np.int64).tobytes() for x in np.unique(values[values > 0], return_counts=True))


def _merged_sizes(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Values and frequencies over all buckets, from _sizes."""
    pairs = [np.frombuffer(part, dtype=np.int64).reshape(2, -1) for part in parts]
    sizes, types = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
    sizes, group = np.unique(sizes, return_inverse=True)
    return sizes, np.bincount(group, types, len(sizes)).astype(np.int64)


def _count(units: DataFrame, buckets: int) -> DataFrame:
    """Training counts of each unit's words and pairs; each bucket adds how many have each count."""

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                yield ask(unit, *Unit(*packed).training_counts(), buckets)

    def summary(keys: np.ndarray, totals: np.ndarray) -> bytes:
        pair = (keys & _PAIR).astype(bool)
        words = _sizes(totals[~pair & (keys != _START)])
        seen = totals[pair]
        head = np.array([(seen > 0).sum(), (seen == 1).sum(), (seen == 2).sum()], dtype=np.int64)
        return head.tobytes() + words

    requests = units.select("unit", "data", "offsets", "held").mapInArrow(request, ASKED)
    return answer(requests, lambda keys, totals: totals, summary, mark_first=True)


def _totals(counted: DataFrame, train_tokens: int) -> Counts:
    """Totals over all buckets of _count."""
    found = [row["answer"] for row in counted.where("unit IS NULL").select("answer").toLocalIterator()]
    sizes, types = _merged_sizes([part[24:] for part in found])
    pairs, once, twice = np.sum([np.frombuffer(part[:24], np.int64) for part in found] or [[0, 0, 0]], axis=0)
    low, high = 0.0, 1.0
    for _ in range(50):  # neighbours of all words add up to the number of pairs
        growth = (low + high) / 2
        low, high = (growth, high) if (types * sizes.astype(float) ** growth).sum() < pairs else (low, growth)
    return Counts(train_tokens, int(types.sum()), int(pairs), discount_of(once, twice), growth)


def _seat(counted_units: DataFrame, counts: Counts, buckets: int) -> DataFrame:
    """Tables of each unit's words over all pairs: as the second word, and from bit 32 on as the first."""

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, answers, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                own = Unit(*packed)
                own.take_counts(answers, counts)
                tables = np.where(own.first, own.tables, 0)
                second, first = (
                    np.bincount(at, tables, len(own.words)).astype(np.int64) for at in (own.pair_word, own.pair_context)
                )
                yield ask(unit, own.words, second + (first << 32), buckets)

    requests = counted_units.select("unit", "answers", "data", "offsets", "held").mapInArrow(request, ASKED)
    return answer(requests, lambda keys, totals: totals, lambda keys, totals: _sizes(totals & int(_LOW)))


def score_texts(docs: DataFrame, scratch: str) -> DataFrame:
    """Learn from the training texts of `docs` and score all of them.

    `docs` needs doc_id and text; crc32 of the id picks the held-out tenth. Columns: doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability under smoothed
    single words) and score (under the model). A null text counts as empty and has its end token only. An
    empty table gives an empty one; without training texts every word is unseen. `scratch` is a new folder.
    """
    spark = docs.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    units = written(_pack(docs), "units")
    train_tokens, every_token = (n or 0 for n in units.agg(F.sum("train"), F.sum("tokens")).first())
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), every_token // _BUCKET_TOKENS)
    counted = written(_count(units, buckets), "counts")
    counts = _totals(counted, train_tokens)
    counted_units = units.join(by_unit(counted), "unit")
    seated = written(_seat(counted_units, counts, buckets), "tables")
    sizes, types = _merged_sizes(
        [row["answer"] for row in seated.where("unit IS NULL").select("answer").toLocalIterator()]
    )
    word_chance = word_probabilities(sizes / _SEATINGS, types)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, answers, tables, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                own = Unit(*packed)
                own.take_counts(answers, counts)
                tables = _joined(tables)
                parent = word_chance[np.searchsorted(sizes, tables & _LOW, side="right")]
                mass = _CONTEXT_STRENGTH + counts.discount * (tables >> np.uint64(32)) / _SEATINGS
                here = own.pair_count - counts.discount * own.tables / _SEATINGS
                chance = (here + mass[own.pair_context] * parent[own.pair_word]) / (
                    own.word_count[own.pair_context] + _CONTEXT_STRENGTH
                )
                base = np.log10((own.word_count + 0.1) / (counts.tokens + 0.1 * (counts.vocabulary + 1)))
                total = lambda values: np.bincount(own.document, values, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(np.frombuffer(packed[2], dtype=bool)),
                        pa.array(np.bincount(own.document, minlength=len(ids))),
                        pa.array(total(own.word_count[own.word] > 0).astype(np.int64)),
                        pa.array(np.full(len(ids), counts.tokens, dtype=np.int64)),
                        pa.array(total(base[own.word])),
                        pa.array(total(np.log10(chance)[own.pair])),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return (
        counted_units.join(by_unit(seated).withColumnRenamed("answers", "tables"), "unit")
        .select("ids", "answers", "tables", "data", "offsets", "held")
        .mapInArrow(
            score,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double",
        )
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all `documents`."""
    return score_texts(read_table(spark, folder, "documents"), scratch_path(spark, "language"))
