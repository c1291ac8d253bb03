"""Training-text operators against brute-force versions, on small made-up rows with odd ones."""

from __future__ import annotations

import collections
import functools
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roomledger.llm import (
    fingerprints,
    language,
    lengths,
    mixing,
    neardup,
    packing,
    quality,
    repeats,
    search,
    tokens,
    toxicity,
)
from roomledger.llm.components import connected_components
from roomledger.llm.textbytes import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def _texts() -> list[tuple]:
    """Made-up texts: random words, copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(60)
    rows = [prose(rng.randint(1, 250)) for _ in range(50)]
    rows += [rows[0], rows[1] + " end", rows[2].upper()]
    rows += [f"{prose(30)}\n{passage}\n{prose(20)}" for _ in range(4)]
    rows += ["", None, " \n ", "one", "Ünïcode 日本 語 🙂 text", "ab " * 3000, "x" * 900]
    rows += ["one<|endoftext|> two  <|endoftext|>\n<|endoftext|><|endof", "text|> é <|endoftext|>"]
    return [(i, text, [None, "a", "b", "c", "é"][i % 5], "clash") for i, text in enumerate(rows)]


ROWS = _texts()


def _encode(text: str) -> list[int]:
    """Ids by the vocabulary's own tokenizer."""
    return _tokenizer().encode(text, add_special_tokens=False).ids


@functools.cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_add_up():
    whole = fingerprints.fingerprint_text("a\nb\nc")
    assert whole == fingerprints.fingerprint_text("c\na\nb")
    assert fingerprints.combine(whole, fingerprints.fingerprint_text("b"), -1) == (
        fingerprints.fingerprint_text("a\nc")
    )
    assert fingerprints.fingerprint_text(None) == fingerprints.fingerprint_text("")


def test_fingerprints_of_edited_texts(docs, none):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    texts = [text or "" for _, text, *_ in ROWS]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["edited_fingerprint"] == fingerprints.fingerprint_text(edited)
    assert fingerprints.compare_with_next(none).count() == 0


def test_mix_meets_its_targets(docs, none, scratch):
    rows = mixing.mix_sources(docs, f"{scratch}/a").collect()
    taken, targets = collections.Counter(), {}
    for row in rows:
        assert row["size"] == len(WORD.findall(row["text"] or ""))
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mix_sources(none, f"{scratch}/b").count() == 0


def test_repeated_documents_have_the_taken_words(docs, scratch):
    mixed = mixing.mix_sources(docs.drop("size"), scratch)
    want = {r["doc_id"]: r["taken"] for r in mixed.collect() if r["taken"]}
    got = collections.Counter()
    for row in mixing.repeat_documents(mixed).collect():
        got[row["doc_id"]] += len(WORD.findall(row["text"]))
    assert got == want


def test_packing_places_every_token_once(docs, none, scratch):
    vocabulary = tokens.read_vocabulary()
    ids = {i: [*_encode(text or ""), 0] for i, text, *_ in ROWS}
    placed, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in packing.pack_documents(docs, f"{scratch}/a", vocabulary).collect():
        piece = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        raw = b"".join(i.to_bytes(4, "little") for i in piece)
        assert (row["ids_crc32"], row["doc_tokens"]) == (zlib.crc32(raw), len(ids[row["doc_id"]]))
        placed[row["doc_id"]].append((row["start"], row["length"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for runs, want in [(placed[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(runs):
            assert start == end
            end += length
        assert end == want if want else end <= 1024 and end.bit_count() == 1
    assert packing.pack_documents(none, f"{scratch}/b", vocabulary).count() == 0


def test_repeated_strings_are_cut(docs, none, scratch):
    data = {i: (text or "").encode() for i, text, *_ in ROWS}
    seen = collections.Counter(b[s : s + 200] for b in data.values() for s in range(len(b) - 199))
    keyed = repeats.with_keys(docs)
    key_of = {r["doc_id"]: r["key"] for r in keyed.select("doc_id", "key").collect()}
    got = {r["key"]: r for r in repeats.remove_repeats(keyed, f"{scratch}/a").collect()}
    for i, text in data.items():
        covered = set()
        for s in range(len(text) - 199):
            if seen[text[s : s + 200]] > 1:
                covered.update(range(s, s + 200))
        kept = bytes(b for at, b in enumerate(text) if at not in covered)
        row = got.get(key_of[i])
        assert (bytes(row["kept"]) if row else text) == kept
    assert repeats.remove_repeats(repeats.with_keys(none), f"{scratch}/b").count() == 0


def test_many_texts_take_little_memory_at_once(spark, scratch):
    """12 MB of made-up texts in one batch, and 6 MB that share a passage in one partition."""
    rng = random.Random(9)
    letters = "".join(rng.choices("abcdefgh ", k=6000))
    texts = pa.array([letters[i:] + letters[:i] for i in range(2000)])
    tracemalloc.start()
    try:
        for _, _, data, offsets in text_blocks(texts):
            repeats.find_runs(data, offsets, 200)
            neardup.shingles(data, offsets, 5)
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()
    rows = [(i, letters[:300] + "".join(rng.choices("abcdefgh ", k=5700))) for i in range(1000)]
    docs = repeats.with_keys(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    cut = repeats.remove_repeats(docs, f"{scratch}/cut")
    assert {r["n_removed"] for r in cut.select("n_removed").collect()} <= set(range(300, 320))
    units = spark.read.parquet(f"{scratch}/cut/units").select("offsets").collect()
    assert max(repeats.unsqueeze(u["offsets"], np.int64)[-1] for u in units) <= 1 << 20


def test_token_lengths(docs, none):
    vocabulary = tokens.read_vocabulary()
    sizes = [len(_encode(text or "")) for _, text, *_ in ROWS]
    for row in lengths.context_limits(lengths.length_histogram(docs, vocabulary)).collect():
        limit = row["tokens"]
        assert row["documents"] == sizes.count(limit)
        assert row["documents_longer"] == sum(n > limit for n in sizes)
        assert row["tokens_kept"] == sum(min(n, limit) for n in sizes)
    assert lengths.context_limits(lengths.length_histogram(none, vocabulary)).count() == 0


def test_language_counts_and_total_probability(docs, none, scratch):
    rows = {r["doc_id"]: r for r in language.score_texts(docs, f"{scratch}/a").collect()}
    words = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, *_ in ROWS}
    train = collections.Counter()
    for i, own in words.items():
        if zlib.crc32(str(i).encode()) % 10:
            train.update(own)
    for i, own in words.items():
        assert rows[i]["n_tokens"] == len(own) and rows[i]["train_tokens"] == train.total()
        assert rows[i]["n_known"] == sum(train[w] > 0 for w in own)
        assert rows[i]["score"] < 0
    assert language.score_texts(none, f"{scratch}/b").count() == 0


def test_rare_words_foretell_their_successors(spark, scratch):
    """Made-up phrases of words that are all rare: a known order must score far above a shuffled one."""
    rng = random.Random(5)
    phrases = [" ".join(f"w{3 * i + j}" for j in range(3)) for i in range(1000)]
    rows = [(i, " ".join(rng.choices(phrases, k=40))) for i in range(300)]
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 10 == 0]
    shuffled = {i: " ".join(rng.sample(rows[i][1].split(), 120)) for i in held[::2]}
    docs = spark.createDataFrame([(i, shuffled.get(i, text)) for i, text in rows], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.score_texts(docs.repartition(3), scratch).collect()}
    train = collections.Counter(w for i, text in rows if i not in held for w in [*text.split(), None])
    for i in held:
        own = [*shuffled.get(i, rows[i][1]).split(), None]
        base = sum(math.log10((train[w] + 0.1) / (train.total() + 0.1 * (len(train) + 1))) for w in own)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["score"] > base / 2) == (i not in shuffled)


def _groups(texts: dict) -> dict:
    """(set size, smallest linked id) of each text, by comparing all pairs of two-word shingle sets."""
    sets = {}
    for i, text in texts.items():
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(own, own[1:])) or ({tuple(own)} if own else set())
    near = {
        i: [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
        for i in sets
    }
    group = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += near[j]
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_groups(docs, none, scratch):
    found = neardup.near_duplicates(docs, f"{scratch}/a", neardup.Likeness(words=2)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(
        {i: text for i, text, *_ in ROWS}
    )
    assert neardup.near_duplicates(none, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("list_rows, hubs", [(neardup.LIST_ROWS, neardup._RANDOM_HUBS), (4, 0)])
def test_copies_of_copies_keep_their_links(spark, scratch, monkeypatch, list_rows, hubs):
    monkeypatch.setattr(neardup, "LIST_ROWS", list_rows)
    monkeypatch.setattr(neardup, "_RANDOM_HUBS", hubs)
    # Made-up texts, each an earlier one with some words replaced: many are far from any common ancestor.
    rng = random.Random(3)
    texts = [[f"w{i}" for i in range(150)]]
    while len(texts) < 500:
        own = list(rng.choice(texts))
        for place in rng.sample(range(150), rng.choice((3, 7, 9))):
            own[place] = f"x{rng.randrange(10**6)}"
        texts.append(own)
    rows = {i: " ".join(own) for i, own in enumerate(rng.sample(texts, len(texts)))}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = neardup.near_duplicates(docs, scratch, neardup.Likeness(words=2)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows)
    # With few hubs, some of these links are found only by the last look at long lists.
    assert hubs or not spark.read.parquet(f"{scratch}/third").isEmpty()


def test_versions_below_the_threshold_are_hardly_compared(spark, scratch):
    # Made-up versions of one text: each two share about 70 % of their shingles.
    rng = random.Random(4)
    rows = []
    for i in range(200):
        own = [f"w{n}" for n in range(150)]
        for place in rng.sample(range(150), 7):
            own[place] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = neardup.near_duplicates(docs, scratch, neardup.Likeness(words=2)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(dict(rows))
    assert sum(spark.read.parquet(f"{scratch}/{name}").count() for name in ("pairs", "apart")) < 200


def test_components_take_rounds_only_where_links_are_open(spark, scratch):
    chain = [(i, i + 1) for i in range(10, 40)]
    links = spark.createDataFrame([*chain, (3, 5), (3, 4), (7, 7)], "a long, b long")
    found = connected_components(links, f"{scratch}/a")
    want = {i: 10 for i in range(10, 41)} | {3: 3, 4: 3, 5: 3}
    assert sorted(map(tuple, found.collect())) == sorted(want.items())
    again = connected_components(found.toDF("a", "b"), f"{scratch}/b")
    assert sorted(map(tuple, again.collect())) == sorted(want.items())
    assert os.listdir(f"{scratch}/b") == ["0"]


def test_texts_without_a_partner_are_not_shuffled(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = neardup._texts(docs, spark.createDataFrame([(1,), (1,)], "rep long"))
        plan = texts._jdf.queryExecution().executedPlan().toString()
        assert [r["rep"] for r in texts.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_classifiers_on_made_up_labels(spark, none, scratch):
    # Made-up texts: "vile" marks toxic ones, stuttering marks poor ones.
    rng = random.Random(5)
    texts = []
    for i in range(600):
        own = ["".join(rng.choices("klmnop", k=4)) for _ in range(30)]
        if i % 4 == 0:
            own.insert(7, "vile")
        texts.append((i, " ".join(w for w in own for _ in range(4 if i % 3 == 0 else 1))))
    docs = spark.createDataFrame([*texts, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(600)] + [(None, 1, None), (600, None, None)],
        "doc_id long, quality int, toxic int",
    )
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    rated = quality.score_quality(docs, quality.fit_quality(docs, labels, f"{scratch}/a")).collect()
    for rows, step, above in ((toxic, 4, True), (rated, 3, False)):
        assert len(rows) == 602 and all(0 <= r["score"] <= 1 for r in rows)
        right = sum((r["score"] >= 0.5) == ((r["doc_id"] % step == 0) == above) for r in rows)
        assert right >= 590
    machine = toxicity.fit_toxicity(none, labels)
    assert toxicity.score_toxicity(none, machine).count() == 0
    rules = quality.fit_quality(none, labels.limit(0), f"{scratch}/b")
    assert quality.score_quality(none, rules).count() == 0


def test_search_equals_sorting_all_scores(spark):
    rng = random.Random(9)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(20)]  # ties
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [0.5] * 8)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = {
        r["vec_id"]: [int((256 * x) // 1) for x in r["embedding"]]
        for r in frame.where("vec_id < 900").collect()
    }
    got = search.nearest_vectors(frame, frame.where("vec_id % 50 = 0")).collect()
    want = []
    for q in range(0, 320, 50):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(scored[:5])]
    assert sorted(map(tuple, got)) == want
    assert search.nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0
