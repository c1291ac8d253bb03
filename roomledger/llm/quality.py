"""Quality scores from a sparse ensemble of readable rules over text statistics.

Shallow trees propose rules (conjunctions of bounds on the statistics), a lasso logistic regression
keeps the few that matter, and the result is a plain Spark expression over the statistics.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roomledger.llm.textbytes import (
    BYTE_VALUES,
    group_equal,
    hash_spans,
    mix,
    running_sums,
    text_blocks,
    word_hashes,
)
from roomledger.llm.toxicity import held_out
from roomledger.session import scratch_path
from roomledger.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 3, 1


def _marked(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(characters.encode())] = 1
    return table


_CAPITALS, _DIGITS = _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marked("0123456789")
_MARKS, _SYMBOLS = _marked("!?.,;:"), _marked("#$%&*|<>{}[]=~^_@\\/+")
_FEED = ord("\n")


def statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """What the rules compare, for each text of a block: lengths, and shares that ignore length."""
    texts = len(offsets) - 1

    def count(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets]).astype(float)

    words, document = word_hashes(data, offsets)
    echo = (words[1:] == words[:-1]) & (document[1:] == document[:-1])
    many = np.bincount(document, minlength=texts).astype(float)
    feeds = np.flatnonzero(data == _FEED)
    starts, ends = np.sort(np.concatenate([offsets[:-1], feeds + 1])), np.sort(np.concatenate([feeds, offsets[1:]]))
    line_of = np.searchsorted(offsets[1:], ends, side="left")
    lines = np.bincount(line_of, minlength=texts).astype(float)
    hashes = hash_spans(running_sums(BYTE_VALUES[data]), starts, np.maximum(starts, ends))
    first, _ = group_equal(mix(hashes + line_of.astype(np.uint64)))
    chars = count((data & 0xC0) != 0x80)
    return {
        "words": many,
        "word_length": chars / (many + 1),
        "echo_share": np.bincount(document[1:][echo], minlength=texts) / (many + 1),
        "capital_share": count(_CAPITALS[data]) / (chars + 1),
        "digit_share": count(_DIGITS[data]) / (chars + 1),
        "mark_share": count(_MARKS[data]) / (many + 1),
        "symbol_share": count(_SYMBOLS[data]) / (many + 1),
        "repeated_lines": 1 - np.bincount(line_of[first], minlength=texts) / np.maximum(lines, 1),
        "words_per_line": many / np.maximum(lines, 1),
    }


STATISTICS = tuple("_stat_" + name for name in statistics(np.zeros(1, np.uint8), np.array([0, 1])))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add one column per entry of STATISTICS; a null text counts as empty."""
    docs = docs.select(*(c for c in docs.columns if c not in STATISTICS))
    place = docs.columns.index("text")
    fields = [StructField(name, DoubleType()) for name in STATISTICS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(place)):
                columns = batch.slice(first, last - first).columns
                columns += [pa.array(x) for x in statistics(data, offsets).values()]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *STATISTICS])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *fields]))


@dataclass
class RuleEnsemble:
    """Weighted rules; a rule is an SQL condition over the STATISTICS columns."""

    intercept: float
    rules: list[tuple[str, float]]

    def score(self) -> Column:
        """Probability of label 1 as a column expression."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.expr(rule).cast("double") * F.lit(weight)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[str]:
    """Conditions that lead to each node of the trees in a model's debug text."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [step for step in path if step[0] < depth]
        path.append((depth, f"{names[int(found[2])]} {found[3]} {float(found[4])!r}D"))
        rules.append(" AND ".join(sorted({condition for _, condition in path})))
    return list(dict.fromkeys(rules))


def fit_quality(docs: DataFrame, labels: DataFrame, scratch: str) -> RuleEnsemble:
    """Learn from every labelled document outside the held-out fold.

    `docs` needs doc_id and text, `labels` doc_id and quality; rows without a 0/1 label are ignored.
    Without both labels there is no rule and the score is the smoothed share of label 1. `scratch` is
    a new folder for the training statistics.
    """
    names = list(STATISTICS)
    known = labels.where(
        F.col("quality").isin(0, 1) & ~held_out(HELD_OUT_FOLD, FOLDS)
    ).select("doc_id", F.col("quality").cast("double").alias("label"))
    measured = with_statistics(docs.select("doc_id", "text")).select("doc_id", *names)
    measured.join(known, "doc_id").select("label", *names).write.parquet(f"{scratch}/training")
    rows = docs.sparkSession.read.parquet(f"{scratch}/training")
    total, good = rows.agg(F.count("label"), F.sum("label")).first()
    good = good or 0.0
    if good in (0, total):
        share = (good + 0.5) / (total + 1)
        return RuleEnsemble(math.log(share / (1 - share)), [])
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=3, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=5
    ).fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = tree_rules(forest.toDebugString, names)
    held = F.array(*(F.expr(rule).cast("double") for rule in rules)).alias("held")
    # Texts that keep and break the same rules are one weighted row, so the lasso's passes are short.
    rows.select("label", held).groupBy("label", "held").agg(
        F.count("label").cast("double").alias("texts")
    ).write.parquet(f"{scratch}/held")
    held = docs.sparkSession.read.parquet(f"{scratch}/held")
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=0.001, standardization=False, maxIter=60, weightCol="texts"
    ).fit(held.select("label", "texts", array_to_vector("held").alias("features")))
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(
        float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6]
    )


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add `score` (0 to 1, higher: good likelier) to documents; null texts are empty."""
    columns = [c for c in docs.columns if c != "score"]
    return with_statistics(docs.select(*columns)).select(*columns, ensemble.score().alias("score"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all `documents`, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    scored = score_quality(docs, fit_quality(docs, labels, scratch_path(spark, "quality")))
    return scored.select(
        "doc_id",
        held_out(HELD_OUT_FOLD, FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
