"""Exact top-k inner products with a bit-sliced index.

Vectors become integers, and each component of a block of vectors is stored as bit slices: one bitmap
per binary digit. A query's scores for a whole block are added up as bitmaps with full adders, and the
best rows are read off from the most significant slice down. Only rows that tie at the boundary are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.sources.tables import read_table

SCALE = 256
BLOCK_ROWS = 16_384
QUERY_ROWS = 64


def slice_components(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps [component, digit, word] of vectors + 2^(bits-1); row r is bit r % 64 of word r // 64."""
    rows, width = vectors.shape
    shifted = (vectors + (1 << (bits - 1))).T.astype(np.uint32)
    words = -(-rows // 64)
    slices = np.zeros((width, bits, words * 8), dtype=np.uint8)
    for digit in range(bits):
        packed = np.packbits((shifted >> digit & 1).astype(np.uint8), axis=1, bitorder="little")
        slices[:, digit, : packed.shape[1]] = packed
    return slices.view("<u8")


def score_slices(slices: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bit slices of all rows' inner products with `query`, least digit first, and what to add.

    A component counts |q| times; where q is negative its complement is taken, which shifts all scores
    by the same number.
    """
    width, bits, words = slices.shape
    size, negative = np.abs(query), query < 0
    shift = -int(size[negative].sum()) * ((1 << bits) - 1) - int(query.sum()) * (1 << (bits - 1))
    flip = np.where(negative, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    digits = int(size.max()).bit_length() if width else 0
    chosen = [np.flatnonzero(size >> j & 1) for j in range(digits)]
    result, carried, place = [], np.zeros((0, words), dtype=np.uint64), 0
    while place < digits + bits - 1 or len(carried):
        terms = [carried]
        for j in range(max(0, place - bits + 1), min(digits, place + 1)):
            terms.append(slices[chosen[j], place - j] ^ flip[chosen[j], None])
        stack, carries = np.concatenate(terms), []
        while len(stack) > 1:
            if len(stack) == 2:
                carries.append((stack[0] & stack[1])[None])
                stack = (stack[0] ^ stack[1])[None]
                break
            third = len(stack) // 3
            a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
            either = a ^ b
            carries.append((a & b) | (either & c))
            stack = np.concatenate([either ^ c, stack[3 * third :]])
        result.append(stack[0] if len(stack) else np.zeros(words, dtype=np.uint64))
        carried = np.concatenate(carries) if carries else np.zeros((0, words), dtype=np.uint64)
        place += 1
    return result, shift


def best_rows(scores: list[np.ndarray], candidates: np.ndarray, k: int) -> np.ndarray:
    """The k highest rows among the candidate bitmap; of equal scores, the lowest row numbers."""
    sure, tied = np.zeros_like(candidates), candidates
    for digit in reversed(scores):
        ones = tied & digit
        count = int(np.bitwise_count(sure | ones).sum())
        if count <= k:
            sure, tied = sure | ones, tied & ~digit
        else:
            tied = ones
    rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    first = rows(sure)
    return np.concatenate([first, rows(tied)[: max(0, k - len(first))]])


def search_block(ids: np.ndarray, slices: np.ndarray, query_ids, queries, k: int) -> Iterator[tuple]:
    """Yield (query id, row ids, scores) of the best rows of one block for each query."""
    everyone = np.packbits(np.ones(len(ids), dtype=np.uint8), bitorder="little")
    present = np.zeros(slices.shape[2] * 8, dtype=np.uint8)
    present[: len(everyone)] = everyone
    for query_id, query in zip(query_ids, queries):
        candidates = present.copy()
        own = np.arange(*np.searchsorted(ids, [query_id, query_id + 1]))  # ids ascend
        np.bitwise_and.at(candidates, own // 8, ~(np.uint8(1) << (own % 8).astype(np.uint8)))
        scores, shift = score_slices(slices, query)
        rows = best_rows(scores, candidates.view("<u8"), k)
        total = np.full(len(rows), shift, dtype=np.int64)
        for place, digit in enumerate(scores):
            total += (digit[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << place
        yield query_id, ids[rows], total


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of one array; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of `vectors` with the highest integer inner product for each query row.

    Both frames have vec_id (long) and embedding. Components count as floor(256 x). A row whose vector or
    id is null, or that holds a null or non-finite component, takes no part. Rows with the query's own
    vec_id are no candidates; shorter vectors count as ending in zeros. Ties go to the smaller vec_id.
    Columns: query_id, rank (from 1), vec_id, score. Queries are the given rows, each met with every
    block of the index.
    """
    shuffles = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def usable(rows: DataFrame) -> DataFrame:
        whole = "transform(embedding, x -> cast(floor({} * cast(x AS double)) AS bigint))".format(SCALE)
        finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
        return rows.where(f"vec_id IS NOT NULL AND embedding IS NOT NULL AND {finite}").selectExpr(
            "cast(vec_id AS bigint) AS vec_id", f"{whole} AS parts"
        )

    rows, asked = usable(vectors), usable(queries)
    count, width, least, most = rows.agg(
        F.count("vec_id"), F.max(F.size("parts")), F.min(F.array_min("parts")), F.max(F.array_max("parts"))
    ).first()
    width = max(width or 0, 1)
    bits = max(-(least or 0), (most or 0) + 1, 1).bit_length() + 1
    blocks = max(1, -(-count // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids = table.column("vec_id").to_numpy()
        slices = slice_components(_matrix(table.column("parts"), width), bits)
        return pa.table({"ids": pa.array([ids.tobytes()], pa.binary()), "slices": pa.array([slices.tobytes()], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        return pa.table({
            "part": table.column("part").slice(0, 1),
            "query_ids": pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
            "queries": pa.array([_matrix(table.column("parts"), width).tobytes()], pa.binary()),
        })

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, slices, query_ids, asked_parts in zip(*(c.to_pylist() for c in batch.columns)):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                slices = np.frombuffer(slices, "<u8").reshape(width, bits, -1)
                wanted = np.frombuffer(asked_parts, np.int64).reshape(-1, width)
                found = list(search_block(ids, slices, query_ids.tolist(), wanted, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, [len(f[1]) for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])),
                        pa.array(np.concatenate([f[2] for f in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    part = lambda n: F.pmod(F.xxhash64("vec_id", "parts"), F.lit(n))
    index = rows.withColumn("part", part(blocks)).groupBy("part").applyInArrow(
        build, "ids binary, slices binary"
    )
    packs = asked.withColumn("part", part(query_blocks)).groupBy("part").applyInArrow(
        gather, "part long, query_ids binary, queries binary"
    )
    pairs = index.withColumn("part", F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)"))).join(
        packs, "part"
    )
    found = (
        pairs.select("ids", "slices", "query_ids", "queries")
        .repartition(min(shuffles, blocks * query_blocks))
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in `embeddings` of every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
