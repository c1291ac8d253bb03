"""Exact histogram of encoded document lengths, and what it answers for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.tokens import Encoder, read_vocabulary
from roomledger.sources.tables import read_table

_SPAN = 4096


def length_histogram(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Documents by encoded length: `tokens`, `documents`. A null text has length 0.

    Each task sends one row per length it met, so no length gathers more rows than tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, totals = Encoder(vocabulary), {}
        for batch in batches:
            for _, _, _, offsets in encoder.encode(batch.column(0)):
                for length, n in zip(*np.unique(np.diff(offsets), return_counts=True)):
                    totals[int(length)] = totals.get(int(length), 0) + int(n)
        yield pa.RecordBatch.from_pydict(
            {"tokens": pa.array(totals.keys(), pa.int64()), "documents": pa.array(totals.values(), pa.int64())}
        )

    counts = docs.select("text").mapInArrow(count, "tokens long, documents long")
    return counts.groupBy("tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length L that occurs, what a context limit of L tokens keeps.

    Columns: `tokens` (L), `documents` of that length, `documents_longer` than L, `share_within`
    (the quantile that L is), `tokens_within` (tokens of documents no longer than L) and
    `tokens_kept` (tokens left when every document is cut to L). Between two lengths that occur,
    `tokens_kept` grows by `documents_longer` for each further token of the limit, so the table
    answers every limit. An empty table gives no rows.

    Sums run over spans of lengths first and then inside each span, so no task needs all rows.
    """
    spanned = histogram.withColumn("_span", F.expr(f"tokens div {_SPAN}"))
    size = F.col("tokens") * F.col("documents")
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spanned.groupBy("_span").agg(
        F.sum("documents").alias("_docs"), F.sum(size).alias("_tokens")
    )
    everything = Window.partitionBy()
    spans = spans.select(
        "_span",
        F.coalesce(F.sum("_docs").over(before), F.lit(0)).alias("_docs_before"),
        F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_tokens_before"),
        F.sum("_docs").over(everything).alias("_all"),
    )
    inside = Window.partitionBy("_span").orderBy("tokens")
    within = F.col("_docs_before") + F.sum("documents").over(inside)
    return (
        spanned.join(spans, "_span")
        .select(
            "tokens",
            "documents",
            (F.col("_all") - within).alias("documents_longer"),
            (within / F.col("_all")).alias("share_within"),
            (F.col("_tokens_before") + F.sum(size).over(inside)).alias("tokens_within"),
        )
        .withColumn("tokens_kept", F.expr("tokens_within + tokens * documents_longer"))
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Context-limit table of all `documents`."""
    docs = read_table(spark, folder, "documents")
    return context_limits(length_histogram(docs, read_vocabulary()))
