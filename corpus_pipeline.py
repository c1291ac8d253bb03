"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents, the last one pieces of
token sequences. Between stages the rows are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.mixing import mix_sources, repeat_documents
from roomledger.llm.neardup import near_duplicates
from roomledger.llm.packing import pack_documents
from roomledger.llm.quality import fit_quality, score_quality
from roomledger.llm.repeats import remove_repeats, with_keys
from roomledger.llm.tokens import read_vocabulary
from roomledger.session import scratch_path
from roomledger.sources.tables import read_table


#: Columns of the documents that stages work with. Any others are handed on as they are.
OWN_COLUMNS = ("doc_id", "text", "source", "n_chars")


def with_other_columns_aside(stage: Callable) -> Callable:
    """`stage` on documents whose other columns have neutral names meanwhile, so that none can clash."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {f"_column_{i}": name for i, name in enumerate(docs.columns) if name not in OWN_COLUMNS}
        inner = {name: key for key, name in aside.items()}
        found = stage(spark, docs.toDF(*[inner.get(name, name) for name in docs.columns]), sf_dir)
        names = [aside.get(name, name) for name in found.columns]
        while len(set(names)) < len(names):  # a column added by the stage, always its last
            names[-1] += "_"
        return found.toDF(*names)

    return run_stage


@with_other_columns_aside
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rule ensemble, learnt from `labels`, rates 0.5 or higher.

    Each gets an id of its own in a last column, `row_id`, because doc_id may be missing or repeated. The ids
    hold once the rows are written.
    """
    rules = fit_quality(docs, read_table(spark, sf_dir, "labels"), scratch_path(spark, "quality"))
    good = score_quality(docs, rules).where("score >= 0.5").select(docs.columns)
    return good.withColumn("row_id", F.monotonically_increasing_id())


@with_other_columns_aside
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest doc_id; the last column numbers the rows.

    A second copy left here would make the next stage cut the text from both.
    """
    docs = docs.withColumnRenamed(docs.columns[-1], "row_id")
    scratch = scratch_path(spark, "neardup")
    rows = docs.select(F.col("row_id").alias("doc_id"), "text")
    near_duplicates(rows, scratch).selectExpr("doc_id AS row_id", "component_id").write.parquet(f"{scratch}/groups")
    groups = spark.read.parquet(f"{scratch}/groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    first = groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(F.min(order).alias("first"))
    surplus = groups.select("row_id").join(first.select("first.row_id"), "row_id", "left_anti")
    return docs.join(surplus, "row_id", "left_anti").drop("row_id")


@with_other_columns_aside
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without their repeated passages of 200 bytes or more.

    Where a cut falls inside a character, the rest of that character goes too.
    """
    keyed = with_keys(docs)
    cut = remove_repeats(keyed, scratch_path(spark, "repeats")).where("n_removed > 0")
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = cut.select("key", whole.alias("_rest")).dropDuplicates(["key"])
    return (
        keyed.join(cut, "key", "left")
        .withColumn("text", F.coalesce("_rest", "text"))
        .withColumn(
            "n_chars",
            F.when(F.col("_rest").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")),
        )
        .select(docs.columns)
    )


@with_other_columns_aside
def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares: documents repeat, or stop where a source's budget ends."""
    return repeat_documents(mix_sources(docs, scratch_path(spark, "mixing"))).select(docs.columns)


@with_other_columns_aside
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 1,024 tokens."""
    return pack_documents(docs, scratch_path(spark, "packing"), read_vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the last one's rows."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
