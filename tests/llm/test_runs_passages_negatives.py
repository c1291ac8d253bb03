"""Periodic runs, repeated passages and hard negatives against brute force, on made-up rows with odd ones."""

from __future__ import annotations

import random
import re

from roomledger.llm import negatives, passages, periodicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, runs string, unit string"  # two columns clash with names used inside


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run (start, length, period), by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_trying_all_periods(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "no no no no no", "no no no no no no", "Ünï Ünï 語 " * 9]
    for _ in range(400):
        few = rng.choices("abcdefgh", k=rng.randint(1, 5))
        loop = rng.choices(few, k=rng.randint(1, 7)) * rng.randint(2, 8)
        texts.append(rng.choice(["  ", "\t"]).join(rng.choices(few, k=rng.randint(0, 20)) + loop + rng.choices(few, k=9)))
    texts += texts[-3:]
    rows = [(None if i == 20 else i, text, "clash", "clash") for i, text in enumerate(texts)]
    got = periodicity.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for (doc_id, text, _, _), row in zip(sorted(rows, key=repr), sorted(got, key=lambda r: repr(tuple(r)[:1]))):
        words = WORD.findall(text or "")
        runs = _runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row["doc_id"], row["n_words"]) == (doc_id, len(words))
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_long_texts_and_none(spark):
    long = "start " + "again and " * 150_000 + "end"
    frame = spark.createDataFrame([(1, long)], "doc_id long, text string")
    row = periodicity.collapse_runs(frame).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 300_000, 2)] and row["collapsed"] == "start again and end"
    best = periodicity.summarize_runs(frame).first()
    assert (best["n_runs"], best["start"], best["length"], best["exponent_milli"]) == (1, 1, 300_000, 150_000_000)
    assert periodicity.summarize_runs(frame.limit(0)).count() == 0


def _first_kept(rows: list[tuple], window: int) -> list[tuple]:
    """What stays of each text when words in windows of a smaller id go."""
    last = float("inf")
    texts = [(last if doc_id is None else doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(doc_id, first.get(key, last))
    result = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        result.append((None if doc_id == last else doc_id, len(words), len(gone), kept))
    return sorted(result, key=repr)


def test_passages_equal_comparing_all_windows(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcXYZé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(n) for n in (11, 12, 13, 20, 45)]
    texts = [None, "", "one", "ab " * 40, "ab " * 60, prose(3000)]
    for _ in range(250):  # shared parts meet in ever new surroundings
        parts = [rng.choice([prose(rng.randint(0, 15)), *rng.choices(shared, k=2)]) for _ in range(rng.randint(1, 9))]
        texts.append(rng.choice(" \n\t").join(parts))
    rows = list(enumerate(texts)) + [(7, texts[9]), (7, texts[9]), (None, texts[9]), (None, texts[9]), (400, texts[5])]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(5)
    for window, seed in ((12, 4), (50, 10)):
        got = passages.keep_first_passages(frame, f"{scratch}/{window}", window, seed).collect()
        want = _first_kept(rows, window)
        assert sorted(map(tuple, got), key=repr) == want
        assert sum(row[2] > 0 for row in want) > 4
    assert passages.keep_first_passages(frame.limit(0), f"{scratch}/none").count() == 0


def _negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    """Hard negatives by sorting all scores."""
    whole = [(i, [int((256 * x) // 1) for x in v], label) for i, v, label in rows]
    found = []
    for anchor, vector, label in (row for row in whole if row[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, v, l in whole if i != anchor)
        for positive in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 50 * -positive[0] <= 100 * -s[0] <= 95 * -positive[0]]
            found += [
                (anchor, positive[1], n + 1, s[1], -positive[0], -s[0]) for n, s in enumerate(close[:3])
            ]
    return sorted(found)


def test_negatives_equal_sorting_all_scores(spark, scratch, monkeypatch):
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", 200)
    monkeypatch.setattr(negatives, "LEAF_SAMPLE", 12)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 40)  # leaves of several blocks
    rng = random.Random(6)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(12)]
    near = lambda: [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]
    made = [(i, near(), rng.randint(0, 3)) for i in range(700)]
    made += [(700 + i, made[0][1], i % 2) for i in range(120)]  # ties
    made += [(900 + i, [0.0] * 6, 1) for i in range(3)] + [(950, [1.0] * 6, 9)]  # no direction, no positive
    schema = "vec_id long, embedding array<float>, label int, leaf string"
    odd = [(960, None, 1), (961, [None] * 6, 1), (962, [float("nan")] * 6, 1), (None, [0.5] * 6, 1), (1000, [0.5] * 6, None)]
    frame = spark.createDataFrame([(*row, "clash") for row in made + odd], schema)
    exact = [tuple(r)[:3] for r in frame.where("vec_id < 960").collect()]
    got = negatives.hard_negatives(frame, frame.where("vec_id % 50 = 0"), f"{scratch}/a").collect()
    want = _negatives(exact, {i for i, _, _ in exact if i % 50 == 0})
    assert sorted(map(tuple, got)) == want and len(want) > 100
    assert negatives.hard_negatives(frame.limit(0), frame.limit(0), f"{scratch}/b").count() == 0
