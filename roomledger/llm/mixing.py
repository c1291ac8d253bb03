"""Mix sources to target weights, taking each source's words up to its exact budget.

Every document gets a hash-random key. In key order, a source is taken as often in full as its
budget allows, and then up to the document where the rest of the budget ends. Word counts are
summed over slices of the key range first, so only the slice that holds the cut is sorted.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roomledger.operators.numbering import number_rows
from roomledger.session import scratch_path
from roomledger.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3
SEED = 17
_SLICE_BITS = 12
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def mix_key(seed: int = SEED) -> Column:
    """Hash-random key of a document, from its id and text."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_targets(sources: DataFrame, weights=WEIGHTS, most=MOST_EPOCHS) -> DataFrame:
    """Add `target` to (source, source_size): shares of the total by weight, at most `most` sizes.

    Weights repeat along the sources by code point, null last. What a source cannot take is shared
    among the others by weight, until none is above its limit. The shares follow from one level:
    a source gets level x weight, or its limit if that is less. Each pass sets the level from two
    sums over the sources, and ends when no further source reaches its limit.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranked = number_rows(sources, order, "_rank").withColumn(
        "_weight",
        F.element_at(F.array(*map(F.lit, weights)), (F.expr(f"(_rank - 1) % {len(weights)} + 1")).cast("int")),
    )
    limit, level, full = F.lit(float(most)) * F.col("source_size"), 0.0, -1
    while True:
        over = limit < F.col("_weight") * F.lit(level)
        total, taken, free, count = ranked.agg(
            F.sum("source_size"),
            F.sum(F.when(over, limit).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("_weight"))),
            F.count_if(over),
        ).first()
        if not total or not free or count == full:
            break
        level, full = (total - taken) / free, count
    return ranked.withColumn("target", F.least(limit, F.col("_weight") * F.lit(level))).drop(
        "_rank", "_weight"
    )


def mixing_plan(sized: DataFrame, weights=WEIGHTS, most=MOST_EPOCHS) -> DataFrame:
    """One row per source: how much the mix takes of it.

    `sized` has source, size and key for each document and is read several times. Result: source,
    source_size, target, epochs (times the whole source is taken), cut_key and cut_words: in the
    last epoch, documents with a smaller key are taken in full, and of those with the key itself
    cut_words words each (repeated rows share a key and share the rest evenly).
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).selectExpr(
        "*",
        "if(source_size > 0, floor(target / source_size), 0) AS epochs",
        "if(source_size > 0, floor(target) - floor(target / source_size) * source_size, 0) AS _rest",
    )
    sliced = sized.withColumn("_slice", F.shiftright("key", 64 - _SLICE_BITS))
    running = Window.partitionBy("source").orderBy("_slice")
    slices = (
        sliced.groupBy("source", "_slice")
        .agg(F.sum("size").alias("_size"))
        .withColumn("_before", F.sum("_size").over(running) - F.col("_size"))
    )
    rests = targets.select(F.col("source").alias("_of"), "_rest")
    cut = (
        slices.join(rests, F.expr("source <=> _of"))
        .where("_before <= _rest AND _rest < _before + _size")
        .selectExpr("_of", "_slice AS _cut_slice", "_before", "_rest")
    )
    keys = sliced.join(cut, F.expr("source <=> _of AND _slice = _cut_slice"))
    keys = keys.groupBy("source", "key", "_before", "_rest").agg(
        F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_rows")
    )
    reached = F.col("_before") + F.sum("_size").over(Window.partitionBy("source").orderBy("key"))
    cuts = (
        keys.withColumn("_reached", reached)
        .where("_reached - _size <= _rest AND _rest < _reached")
        .selectExpr("source AS _source", "key AS cut_key", "(_rest - _reached + _size) div _rows AS cut_words")
    )
    return targets.join(cuts, F.expr("source <=> _source"), "left").drop(
        "_source", "_rest"
    )


def mix_sources(
    docs: DataFrame, scratch: str, weights=WEIGHTS, most=MOST_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Add size, source_size, target and taken (words the mix takes, repeats counted) to documents.

    `docs` needs doc_id, text and source. `scratch` is a new folder for the word counts. A null
    text has no words and a null source is a source of its own. Equal rows are treated alike,
    and a second run takes the same words. An empty table gives an empty one.
    """
    key = mix_key(seed)
    docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key")).write.parquet(
        f"{scratch}/sizes"
    )
    mixing_plan(docs.sparkSession.read.parquet(f"{scratch}/sizes"), weights, most).write.parquet(
        f"{scratch}/plan"
    )
    plan = docs.sparkSession.read.parquet(f"{scratch}/plan").withColumnRenamed("source", "_source")
    columns = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    return (
        docs.select(*columns, word_count(F.col("text")).alias("size"), key.alias("_key"))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn(
            "taken",
            F.expr(
                "epochs * size + CASE WHEN _key < cut_key THEN size WHEN _key = cut_key"
                " THEN least(cut_words, size) ELSE 0 END"
            ),
        )
        .drop("_source", "_key", "epochs", "cut_key", "cut_words")
    )


@F.pandas_udf(StringType())
def first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    """The text up to the end of its given number of words."""

    def head(whole: str, count: int) -> str:
        for number, word in enumerate(re.finditer(_WORD, whole), start=1):
            if number == count:
                return whole[: word.end()]
        return whole

    return pd.Series([head(t, n) for t, n in zip(text, words)], dtype="object")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time up to its last word."""
    copies = F.expr("transform(sequence(1L, ceil(taken / size)), i -> least(size, taken - (i - 1) * size))")
    rows = mixed.where("taken > 0").withColumn("_words", F.explode(copies))
    whole = rows.where("_words = size")
    cut = rows.where("_words < size").withColumn("text", first_words("text", "_words"))
    if "n_chars" in mixed.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(mixed.schema["n_chars"].dataType))
    return whole.unionByName(cut).drop("size", "source_size", "target", "taken", "_words")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all `documents` takes of each."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, scratch_path(spark, "mixing")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
