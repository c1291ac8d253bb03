"""Near duplicates by bottom-k sketches of word shingles, confirmed on the full sets.

One hash function orders all shingles, and a document keeps the smallest k of its own. Documents that
keep the same three values in a row meet in a list. Single values of everyday words stand in ever more
documents as a corpus grows; three together hardly do, while two sets that share four fifths of their
shingles miss all such runs about once in 100,000 pairs. Sets smaller than a sketch have too few runs, so
they meet by single values. The k smallest values of two sketches together estimate the similarity of a
pair. A document also keeps the parities of its shingles dealt into `PARITIES` bins: no more of them can differ
between two sets than shingles do, which rules out most pairs below the threshold and none above it. What is
left is compared shingle by shingle.

Documents with equal sets are one class from the start. Lists of up to `LIST_ROWS` classes give all
their pairs. In a longer list, each class meets a few hubs: the member with the most common values,
which in a group of near copies is the text they derive from, and some chosen by hash, others in each
list. What the hubs leave apart is looked at afterwards, for the classes of long lists that hold several
components: two sets above the threshold share one of their rarest shingles (all but the threshold's share of
the set, and one more), so classes meet again in lists of those, taken from their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.components import connected_components
from roomledger.llm.textbytes import mix, text_blocks, word_hashes
from roomledger.operators.joins import bounded_broadcast
from roomledger.session import scratch_path
from roomledger.sources.tables import read_table

SKETCH = 32
LISTED = 16
LIST_ROWS = 32
PARITIES = 512
_RANDOM_HUBS = 3
_BLOCK_ROWS = 500
_KEY_BITS = 44


@dataclass(frozen=True)
class Likeness:
    """Documents are linked when they share at least `percent` % of their `words`-word shingles."""

    words: int = 5
    percent: int = 80


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document: (document, hash), ordered by both.

    A document of fewer words is one shingle of all its words; one without words has none.
    """
    hashes, document = word_hashes(data, offsets)
    counts = np.bincount(document, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    joined = np.zeros(len(hashes), dtype=np.uint64)
    place = np.arange(len(hashes)) - first[document]
    for step in range(words):
        have = len(hashes) - step
        if have <= 0:
            break
        same = document[step:] == document[:have]
        joined[:have] = np.where(same, mix(joined[:have] * np.uint64(3) + hashes[step:]), joined[:have])
    full = (place <= (counts[document] - words)) | (place == 0)
    document, joined = document[full], joined[full]
    # Sorting one number per shingle is much faster than sorting by two; long documents, where the
    # shortened hashes might meet, are sorted by their full hashes.
    keys = np.argsort(document.astype(np.uint64) << np.uint64(_KEY_BITS) | joined >> np.uint64(64 - _KEY_BITS))
    document, joined = document[keys], joined[keys]
    new = np.ones(len(joined), dtype=bool)
    new[1:] = (joined[1:] != joined[:-1]) | (document[1:] != document[:-1])
    return document[new], joined[new]


def _parities(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """For each document, whether an odd number of its shingles falls into each of PARITIES bins, as 64-bit words."""
    bins = values % np.uint64(PARITIES)
    bit = np.uint64(1) << (bins & np.uint64(63))
    words = []
    for word in range(PARITIES // 64):
        own = np.where(bins >> np.uint64(6) == word, bit, np.uint64(0))
        so_far = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(own)])
        words.append(so_far[ends[1:]] ^ so_far[ends[:-1]])
    places = np.arange(len(ends), dtype=np.int32) * len(words)
    return pa.ListArray.from_arrays(pa.array(places), pa.array(np.stack(words, axis=1).ravel().view(np.int64)))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, its parities, and the smallest SKETCH values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                document, values = shingles(data, offsets, words)
                ends = np.searchsorted(document, np.arange(last - first + 1))
                sums = [
                    np.concatenate([[0], np.cumsum(mix(values * np.uint64(odd)))]).astype(np.uint64)
                    for odd in (5, 7)
                ]
                kept = np.arange(len(values)) - ends[document] < SKETCH
                bounds = np.concatenate([[0], np.cumsum(np.minimum(np.diff(ends), SKETCH))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(ends)),
                        *(pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums),
                        _parities(values, ends),
                        pa.ListArray.from_arrays(
                            pa.array(bounds, pa.int32()), pa.array((values[kept] >> np.uint64(1)).view(np.int64))
                        ),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bits", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, sketch array<long>"
    )


def _least_estimate(percent: int, values: int) -> float:
    """Four standard deviations below the threshold, so that a pair above it is hardly ever lost."""
    return percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / values) ** 0.5


def _near(percent: int) -> str:
    """Condition on n_a, n_b, bits_a and bits_b that every pair of sets above the threshold meets."""
    differ = " + ".join(f"bit_count(bits_a[{i}] ^ bits_b[{i}])" for i in range(PARITIES // 64))
    return f"{100 + percent} * ({differ}) <= {100 - percent} * (n_a + n_b)"


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parities and sketches allow the threshold, with the estimate."""
    columns = {"rep": "", "n_shingles": "n_", "bits": "bits_", "sketch": "s_"}
    sketch = lambda name: classes.selectExpr(*(f"{column} AS {short}{name}" for column, short in columns.items()))
    together = f"slice(array_sort(array_union(s_a, s_b)), 1, {SKETCH})"
    return (
        pairs.join(sketch("a"), "a")
        .join(sketch("b"), "b")
        .where(_near(percent))
        .withColumn("_union", F.expr(together))
        .withColumn("estimate", F.expr("size(array_intersect(array_intersect(_union, s_a), s_b)) / size(_union)"))
        .where(F.col("estimate") >= _least_estimate(percent, SKETCH))
        .select("a", "b", "estimate")
    )


def _listed(classes: DataFrame, percent: int) -> DataFrame:
    """(rep, n_shingles, value): the lists that each class stands in.

    A set smaller than a sketch and any set that may be linked to it both list single values.
    """
    runs = f"transform(sequence(0, {SKETCH - 3}), i -> xxhash64(sketch[i], sketch[i + 1], sketch[i + 2]))"
    runs = f"if(n_shingles >= {SKETCH}, {runs}, array())"
    single = f"if({percent} * n_shingles < 100 * {SKETCH}, slice(sketch, 1, {LISTED}), array())"
    return classes.select("rep", "n_shingles", F.explode(F.expr(f"concat({runs}, {single})")).alias("value"))


def _candidates(classes: DataFrame, scratch: str, percent: int) -> DataFrame:
    """Pairs a < b of classes that meet in a list and whose sketches allow the threshold."""
    spark = classes.sparkSession
    listed = _listed(classes, percent)
    sizes = listed.groupBy("value").agg(F.count("rep").alias("rows")).where("rows > 1")
    listed.join(sizes, "value").write.parquet(f"{scratch}/lists")
    lists = spark.read.parquet(f"{scratch}/lists")
    alike = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"

    short = lists.where(F.col("rows") <= LIST_ROWS)
    left = short.selectExpr("value", "rep AS a", "n_shingles AS n_a")
    right = short.selectExpr("value", "rep AS b", "n_shingles AS n_b")
    pairs = left.join(right, "value").where(f"a < b AND {alike}").select("a", "b")

    long = lists.where(F.col("rows") > LIST_ROWS).drop("rows")
    popular = long.groupBy("rep").agg(F.count("value").alias("common"))
    member = F.struct("rep", "n_shingles")
    hubs = long.join(popular, "rep").groupBy("value").agg(
        F.max_by(member, F.struct("common", "rep")).alias("h0"),
        *(
            F.min_by(member, F.struct(F.xxhash64("value", "rep", F.lit(i)), "rep")).alias(f"h{i}")
            for i in range(1, _RANDOM_HUBS + 1)
        ),
    )
    hubs = hubs.select("value", F.array(*(f"h{i}" for i in range(_RANDOM_HUBS + 1))).alias("hubs"))
    stars = (
        long.join(hubs, "value")
        .select(F.col("rep"), F.col("n_shingles").alias("n_a"), F.explode("hubs").alias("hub"))
        .withColumn("n_b", F.col("hub.n_shingles"))
        .where(f"rep != hub.rep AND {alike}")
        .select(F.least("rep", "hub.rep").alias("a"), F.greatest("rep", "hub.rep").alias("b"))
    )
    return _estimated(pairs.unionByName(stars).distinct(), classes, percent)


def _crowded(lists: DataFrame, found: DataFrame) -> DataFrame:
    """(rep, n_shingles, component) of the classes in long lists that hold several components."""
    rows = (
        lists.where(F.col("rows") > LIST_ROWS)
        .join(found.withColumnRenamed("node", "rep"), "rep", "left")
        .withColumn("component", F.coalesce("component", "rep"))
    )
    return rows.join(_mixed(rows), "value").select("rep", "n_shingles", "component").distinct()


def _mixed(rows: DataFrame) -> DataFrame:
    """The values that classes of several components hold, and the blocks to deal each one's rows in."""
    blocks = F.ceil(F.count("rep") / _BLOCK_ROWS).alias("blocks")
    ends = F.min("component").alias("low"), F.max("component").alias("high")
    return rows.groupBy("value").agg(blocks, *ends).where("low < high").select("value", "blocks")


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(rep, text) of the documents named in `ids`; others are left out before any text is shuffled."""
    own = docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
    return own.join(bounded_broadcast(ids), "rep", "left_semi")


def _apart(crowded: DataFrame, classes: DataFrame, docs: DataFrame, scratch: str, likeness: Likeness) -> DataFrame:
    """Pairs a < b of `crowded` classes of different components that share one of their rarest shingles.

    The first shingle that two sets share, from the rarest on, must leave enough others behind it in both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                document, values = shingles(data, offsets, likeness.words)
                ends = np.searchsorted(document, np.arange(last - first + 1))
                own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), own], ["rep", "own"])

    spark = crowded.sparkSession
    _texts(docs, crowded.select("rep")).mapInArrow(run, "rep long, own array<long>").dropDuplicates(["rep"]).select(
        "rep", F.explode("own").alias("value")
    ).write.parquet(f"{scratch}/shingles")
    own = spark.read.parquet(f"{scratch}/shingles")
    holders = own.groupBy("value").agg(F.count("rep").alias("holders")).where("holders > 1")
    # Shingles of one holder come first and link nothing: they only use up places.
    place = F.row_number().over(Window.partitionBy("rep").orderBy("holders", "value"))
    spare = F.expr(f"n_shingles - ceil({likeness.percent} * n_shingles / 100) + 1")
    shared = own.join(holders, "value").join(crowded, "rep")
    alone = F.col("n_shingles") - F.count("value").over(Window.partitionBy("rep"))
    rarest = shared.withColumn("place", place + alone).where(F.col("place") <= spare)
    rarest.join(classes.select("rep", "bits"), "rep").select(
        "rep", F.col("n_shingles").alias("n"), (F.col("n_shingles") - F.col("place") + 1).alias("left"),
        "component", "bits", "value",
    ).write.parquet(f"{scratch}/rarest")
    rows = spark.read.parquet(f"{scratch}/rarest")
    rows = rows.join(_mixed(rows), "value")
    # One side of a list is dealt out in blocks, the other meets every block.
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("rep", "n", "left", "component", "bits")]
    left = rows.select("value", F.expr("pmod(xxhash64(rep), blocks)").alias("block"), *side("a"))
    right = rows.select("value", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), *side("b"))
    enough = f"{100 + likeness.percent} * least(left_a, left_b) >= {likeness.percent} * (n_a + n_b)"
    on = (left["value"] == right["value"]) & (left["block"] == right["block"])
    met = left.join(right, on & F.expr(f"rep_a < rep_b AND component_a != component_b AND {enough} AND {_near(likeness.percent)}"))
    return met.selectExpr("rep_a AS a", "rep_b AS b").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                count = part.num_rows
                both = pa.concat_arrays([part.column(2), part.column(3)])
                keys = []
                for start, _, data, offsets in text_blocks(both):
                    document, values = shingles(data, offsets, likeness.words)
                    keys.append(((document + start).astype(np.int64), values))
                document, values = map(np.concatenate, zip(*keys))
                sizes = np.bincount(document, minlength=2 * count)
                order = np.lexsort((values, document % count))
                pair, values = (document % count)[order], values[order]
                same = (pair[1:] == pair[:-1]) & (values[1:] == values[:-1])
                shared = np.bincount(pair[1:][same], minlength=count)
                union = sizes[:count] + sizes[count:] - shared
                linked = pa.array((100 * shared >= likeness.percent * union) & (shared > 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).filter(linked), part.column(1).filter(linked)], ["a", "b"]
                )

    text = lambda name: texts.selectExpr(f"rep AS {name}", f"text AS t_{name}")
    rows = pairs.select("a", "b").join(text("a"), "a").join(text("b"), "b")
    return rows.select("a", "b", "t_a", "t_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, scratch: str, likeness: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each document.

    `docs` needs doc_id (long, one row each) and text. `component_id` is the smallest doc_id that links
    reach, and the document with that id is the one kept. Documents without words are linked with
    nothing; rows that repeat an id and its text are all kept or all dropped. Rows without an id count as
    linked to their copies, but name no component. An empty table gives an empty one. `scratch` is a new
    folder.

    Links are confirmed on full texts in three steps: each class first with its likeliest partner; then each two
    components that pairs would still join, by the likeliest of these; then all pairs that are still apart, those of
    long lists included. So a group of copies is not compared pair by pair.
    """
    spark = docs.sparkSession
    _sketches(docs, likeness.words).write.parquet(f"{scratch}/sketches")
    sketched = spark.read.parquet(f"{scratch}/sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*sets).agg(
        F.min("doc_id").alias("rep"), F.first("bits").alias("bits"), F.first("sketch").alias("sketch")
    ).write.parquet(f"{scratch}/classes")
    classes = spark.read.parquet(f"{scratch}/classes")
    _candidates(classes, scratch, likeness.percent).write.parquet(f"{scratch}/pairs")
    pairs = spark.read.parquet(f"{scratch}/pairs")

    def texts_of(pairs: DataFrame) -> DataFrame:
        return _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("rep"))).dropDuplicates(["rep"])

    directed = pairs.unionByName(pairs.selectExpr("b AS a", "a AS b", "estimate"))
    best = directed.groupBy("a").agg(F.max_by("b", F.struct("estimate", -F.col("b"))).alias("b"))
    best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{scratch}/best")
    best = spark.read.parquet(f"{scratch}/best")
    _confirmed(best, texts_of(best), likeness).write.parquet(f"{scratch}/first")
    found = connected_components(spark.read.parquet(f"{scratch}/first"), f"{scratch}/trees")

    def joined(found: DataFrame, step: str, trees: str) -> DataFrame:
        known = found.selectExpr("node AS a", "component AS b")
        return connected_components(known.unionByName(spark.read.parquet(f"{scratch}/{step}")), f"{scratch}/{trees}")

    def still_open(pairs: DataFrame, found: DataFrame) -> DataFrame:
        side = lambda name: found.selectExpr(f"node AS {name}", f"component AS c_{name}")
        rows = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
        return rows.withColumns({"c_a": F.coalesce("c_a", "a"), "c_b": F.coalesce("c_b", "b")}).where("c_a != c_b")

    still_open(pairs, found).join(best, ["a", "b"], "left_anti").write.parquet(f"{scratch}/open")
    open_pairs = spark.read.parquet(f"{scratch}/open")
    likeliest = F.max_by(F.struct("a", "b"), F.struct("estimate", -F.col("a"), -F.col("b"))).alias("pair")
    open_pairs.groupBy(F.least("c_a", "c_b"), F.greatest("c_a", "c_b")).agg(likeliest).select("pair.*").write.parquet(
        f"{scratch}/likeliest"
    )
    likeliest = spark.read.parquet(f"{scratch}/likeliest")
    _confirmed(likeliest, texts_of(likeliest), likeness).write.parquet(f"{scratch}/second")
    found = joined(found, "second", "joined")

    rest = still_open(open_pairs.select("a", "b"), found).join(likeliest, ["a", "b"], "left_anti").select("a", "b")
    lists = spark.read.parquet(f"{scratch}/lists")
    _crowded(lists, found).write.parquet(f"{scratch}/crowded")
    crowded = spark.read.parquet(f"{scratch}/crowded")
    if not crowded.isEmpty():
        apart = _apart(crowded, classes, docs, scratch, likeness).join(pairs, ["a", "b"], "left_anti")
        rest = rest.unionByName(_estimated(apart, classes, likeness.percent).select("a", "b"))
    rest.write.parquet(f"{scratch}/apart")
    apart = spark.read.parquet(f"{scratch}/apart")
    if not apart.isEmpty():
        _confirmed(apart, texts_of(apart), likeness).write.parquet(f"{scratch}/third")
        found = joined(found, "third", "components")

    named = classes.join(found, F.col("rep") == F.col("node"), "left").select(
        *sets, F.coalesce("component", "rep").alias("component_id")
    )
    return sketched.join(named, sets, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all `documents`: two-word shingles, at least 80 % shared."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs, scratch_path(spark, "neardup"), Likeness(words=2))
