"""Mine hard negatives: rows of another label that score close below an anchor's own positives.

The rows lie in a tree of split points (a geometric near-neighbour access tree). At each node every row goes
to its nearest split point, and each point keeps the range of its distances to the rows of every branch.
What an anchor looks for is a window of inner products, so of distances: a ring around it. A branch whose
range from some split point can't meet that ring holds nothing of interest and is never visited. Leaves are
compared exactly.

The split points come from a bounded sample of rows; every row is indexed. The scores an anchor reaches within
the sample bound what the whole table must beat, which narrows its ring before any leaf is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
SAMPLE_ROWS = 4096
FAN_OUT = 8
LEAF_SAMPLE = 64  # a node whose share of the sample is smaller than this is a leaf
BLOCK_ROWS = 32_768  # rows of a leaf that are compared at once; larger leaves have several blocks

_ANY = 1 << 62
_CHUNK = 64
_EXACT = ((np.float32, 1 << 24), (np.float64, 1 << 53))  # types that hold all integers up to a bound


class SplitTree:
    """Split points by node, their distance ranges to each branch, and the sample they come from.

    `nodes[i]` is (points, children): a child is the number of a node, or -1 - n for leaf n.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.nodes, self.leaves, self.ranges, self.norms = [], 0, {}, (0.0, 0.0)
        self.root = self._split(vectors.astype(np.float64))

    def _split(self, rows: np.ndarray) -> int:
        points = rows[:1]
        while LEAF_SAMPLE < len(rows) and len(points) < FAN_OUT:  # next, the row farthest from all points
            gaps = distances(rows, points).min(axis=1)
            if not gaps.any():
                break
            points = np.concatenate([points, rows[gaps.argmax()][None]])
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        number = len(self.nodes)
        self.nodes.append(None)
        nearest = distances(rows, points).argmin(axis=1)
        self.nodes[number] = (points, [self._split(rows[nearest == i]) for i in range(len(points))])
        return number

    def descend(self, rows: np.ndarray) -> Iterator[tuple]:
        """Yield (node, distances to its points, nearest point, row numbers), and None for both at a leaf."""
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, chosen = waiting.pop()
            if node < 0:
                yield node, None, None, chosen
                continue
            points, children = self.nodes[node]
            gaps = distances(rows[chosen], points)
            nearest = gaps.argmin(axis=1)
            yield node, gaps, nearest, chosen
            waiting += [(child, chosen[nearest == i]) for i, child in enumerate(children) if (nearest == i).any()]

    def reached(self, rows: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, row numbers) where the leaf may hold something between `inner` and `outer` from the row."""
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, chosen = waiting.pop()
            if node < 0 or not len(chosen):
                if len(chosen):
                    yield -node - 1, chosen
                continue
            points, children = self.nodes[node]
            gaps, (near, far) = distances(rows[chosen], points), self.ranges[node]
            slack = 1e-7 * (1 + gaps.max() + np.where(np.isfinite(far), far, 0).max())
            low = np.maximum(gaps - outer[chosen, None], inner[chosen, None] - gaps) - slack
            high = gaps + outer[chosen, None] + slack
            for i, child in enumerate(children):
                meets = ((low <= far[:, i]) & (near[:, i] <= high)).all(axis=1)
                waiting.append((child, chosen[meets]))


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row to each point."""
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_windows(
    ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, query: dict, same_label: bool, k: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (query number, window, rows, scores) of the k best rows in each query's score windows."""
    fits = (labels == query["label"][:, None]) == same_label
    fits &= ids != query["id"][:, None]
    for window in range(query["low"].shape[1]):
        inside = fits & (scores >= query["low"][:, window, None]) & (scores <= query["high"][:, window, None])
        asked, rows = np.nonzero(inside)
        values = scores[asked, rows].astype(np.int64)
        order = np.lexsort((ids[rows], -values, asked))
        asked, rows, values = asked[order], rows[order], values[order]
        edges = np.flatnonzero(np.diff(asked, prepend=-1))
        for first, after in zip(edges.tolist(), [*edges[1:].tolist(), len(asked)]):
            chosen = slice(first, min(after, first + k))
            yield int(asked[first]), window, rows[chosen], values[chosen]


def _stack(column: pa.Array) -> np.ndarray:
    """Packed vectors of one width as one array."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype="<i8").reshape(len(values), len(values[0]) // 8 if values else 0)


def _usable(rows: DataFrame) -> DataFrame:
    """Rows that take part, with integer components `parts`."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    whole = f"transform(embedding, x -> cast(floor({SCALE} * cast(x AS double)) AS bigint))"
    return rows.where(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND {finite}"
    ).selectExpr("cast(vec_id AS bigint) AS id", "cast(label AS bigint) AS label", f"{whole} AS parts")


def _packed(rows: DataFrame, width: int) -> DataFrame:
    """Rows (id, label, parts) with `parts` as `width` packed 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = lists.value_lengths().to_numpy()
            parts = np.zeros((len(lists), width), dtype="<i8")
            parts[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in parts], pa.binary())],
                ["id", "label", "vector"],
            )

    return rows.select("id", "label", "parts").mapInArrow(run, "id long, label long, vector binary")


def _index(rows: DataFrame, width: int, scratch: str) -> tuple[DataFrame, SplitTree]:
    """All rows with their leaf, written below `scratch`, and the tree with the distance ranges of all rows."""
    sample = rows.orderBy(F.xxhash64("id", "vector"), "id").limit(SAMPLE_ROWS).toArrow()
    tree = SplitTree(
        sample.column("id").to_numpy(), sample.column("label").to_numpy(), _stack(sample.column("vector"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = np.zeros(len(batch), dtype=np.int64)
            for node, _, _, chosen in tree.descend(_stack(batch.column(2)).astype(np.float64)):
                if node < 0:
                    leaves[chosen] = -node - 1
            yield pa.RecordBatch.from_arrays([pa.array(leaves), *batch.columns], ["leaf", "id", "label", "vector"])

    rows.mapInArrow(place, "leaf long, id long, label long, vector binary").write.parquet(f"{scratch}/index")
    index = rows.sparkSession.read.parquet(f"{scratch}/index")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            vectors = _stack(batch.column(0)).astype(np.float64)
            norms = (vectors**2).sum(axis=1)
            if len(norms):
                found.append((-1, 0, 0, norms.min(), norms.max()))
            for node, gaps, nearest, _ in tree.descend(vectors):
                if node >= 0:
                    for branch in np.unique(nearest).tolist():
                        own = gaps[nearest == branch]
                        ends = zip(own.min(axis=0).tolist(), own.max(axis=0).tolist())
                        found += [(node, point, branch, low, high) for point, (low, high) in enumerate(ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], pa.float64() if i > 2 else pa.int64()) for i in range(5)],
            ["node", "point", "branch", "low", "high"],
        )

    measured = index.select("vector").mapInArrow(
        measure, "node long, point long, branch long, low double, high double"
    )
    for node, (points, _) in enumerate(tree.nodes):
        tree.ranges[node] = tuple(np.full((len(points), len(points)), end) for end in (np.inf, -np.inf))
    # As many rows as the tree has pairs of sibling branches, however many vectors there are.
    for node, point, branch, low, high in (
        measured.groupBy("node", "point", "branch").agg(F.min("low"), F.max("high")).collect()
    ):
        if node < 0:
            tree.norms = (low, high)
        else:
            tree.ranges[node][0][point, branch], tree.ranges[node][1][point, branch] = low, high
    return index, tree


def _search(
    index: DataFrame, tree: SplitTree, blocks: dict[int, int], queries: DataFrame, same_label: bool, k: int
) -> DataFrame:
    """The k best rows of each window: (query_id, window, vec_id, score, rank).

    `queries` has id, label, vector and equally long lists `low` and `high`, the ends of its windows of
    scores. Each leaf's rows stay in their partition and come first there; the queries that reach it follow.
    """
    norms = tree.norms
    kind = next((t for t, bound in _EXACT if norms[1] < bound), np.int64)
    fields = ["id", "label", "vector", "low", "high"]

    def read(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(batch.schema.names, batch.columns))
        found = {name: columns[name].to_numpy() for name in ("id", "label")}
        ends = {name: columns[name].flatten().to_numpy().reshape(len(batch), -1) for name in ("low", "high")}
        return found | ends | {"vector": _stack(columns["vector"])}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 16 * _CHUNK):
                part = batch.slice(at, 16 * _CHUNK)
                query = read(part)
                low = query["low"].copy()
                scores = query["vector"].astype(kind) @ tree.vectors.astype(kind).T
                sampled = best_in_windows(tree.ids, tree.labels, scores, query, same_label, k)
                for asked, window, _, values in sampled:
                    if len(values) == k:  # so many rows of the sample do as well, so the answer does too
                        low[asked, window] = max(low[asked, window], values[-1])
                own = (query["vector"].astype(np.float64) ** 2).sum(axis=1)
                far = np.sqrt(np.maximum(own + norms[1] - 2.0 * low.min(axis=1), 0))
                near = np.sqrt(np.maximum(own + norms[0] - 2.0 * query["high"].max(axis=1), 0))
                edges = np.arange(len(low) + 1, dtype=np.int32) * low.shape[1]
                lows = pa.ListArray.from_arrays(edges, low.ravel())
                for leaf, chosen in tree.reached(query["vector"].astype(np.float64), near, far):
                    for block in range(blocks.get(leaf, 0)):
                        rows = pa.array(chosen)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(chosen), leaf)), pa.array(np.full(len(chosen), block)),
                                part.column(0).take(rows), part.column(1).take(rows), part.column(2).take(rows),
                                lows.take(rows), part.column(4).take(rows),
                            ],
                            ["leaf", "block", *fields],
                        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, block = None, [], None
        for batch in batches:
            leaf, number, *_ = batch.columns
            asks = batch.column(5).is_valid()
            places = list(zip(leaf.to_pylist(), number.to_pylist(), asks.to_pylist()))
            edges = [i for i in range(len(places)) if i == 0 or places[i] != places[i - 1]]
            for first, after in zip(edges, [*edges[1:], len(places)]):
                part = batch.slice(first, after - first).select(fields)
                if places[first][:2] != place:
                    place, held, block = places[first][:2], [], None
                if not places[first][2]:  # rows of the index
                    ids, labels, vectors, *_ = part.columns
                    held.append((ids.to_numpy(), labels.to_numpy(), _stack(vectors).astype(kind)))
                    continue
                if block is None and held:
                    block, held = [np.concatenate(x) for x in zip(*held)], []
                for at in range(0, len(part) if block else 0, _CHUNK):
                    query = read(part.slice(at, _CHUNK))
                    scores = query["vector"].astype(kind) @ block[2].T
                    found = [
                        (np.full(len(chosen), query["id"][asked]), np.full(len(chosen), window), block[0][chosen], best)
                        for asked, window, chosen, best in best_in_windows(*block[:2], scores, query, same_label, k)
                    ]
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.concatenate(column)) for column in zip(*found)],
                            ["query_id", "window", "vec_id", "score"],
                        )

    parts = F.array(*[F.lit(blocks.get(leaf, 1)) for leaf in range(tree.leaves)])
    rows = index.select(
        "leaf", F.pmod(F.xxhash64("id", "vector"), F.get(parts, F.col("leaf").cast("int"))).alias("block"),
        "id", "label", "vector", *[F.lit(None).cast("array<long>").alias(end) for end in ("low", "high")],
    )
    asked = queries.select(*fields).mapInArrow(
        route, "leaf long, block long, id long, label long, vector binary, low array<long>, high array<long>"
    )
    found = (
        rows.unionByName(asked)
        .repartition("leaf", "block")
        .sortWithinPartitions("leaf", "block", F.col("low").isNotNull())
        .mapInArrow(compare, "query_id long, window long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    scratch: str,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the closest rows of other labels.

    Both frames have vec_id, embedding and label; `anchors` are some of the rows. Components count as
    floor(256 x), scores are integer inner products, and ties go to the smaller vec_id. An anchor's positives
    are its `positives` best rows of its label. The negatives of a positive are the `negatives` best rows of
    another label that score from `least_percent` to `most_percent` percent of the positive. Rows with a null
    in id, label, vector or component, or a non-finite component, take no part. Rows that share the anchor's id
    are never matched with it; shorter vectors count as ending in zeros. `scratch` is a new folder.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    spark = rows.sparkSession
    usable = _usable(rows)
    width = max(usable.agg(F.max(F.size("parts"))).first()[0] or 0, 1)
    index, tree = _index(_packed(usable, width), width, scratch)
    # One row per leaf of the tree.
    blocks = {leaf: -(-n // BLOCK_ROWS) for leaf, n in index.groupBy("leaf").count().collect()}
    asked = _packed(_usable(anchors).dropDuplicates(["id"]), width)

    everything = asked.selectExpr("*", f"array({-_ANY}L) AS low", f"array({_ANY}L) AS high")
    _search(index, tree, blocks, everything, True, positives).write.parquet(f"{scratch}/positives")
    near = spark.read.parquet(f"{scratch}/positives").selectExpr(
        "query_id AS anchor_id", "vec_id AS positive_id", "score AS positive_score", "rank"
    )
    # Percentages of whole scores, rounded into the window. Unused windows of an anchor stay empty.
    hundredth = "({0} - pmod({0}, 100L)) div 100"
    low = "-" + hundredth.format(f"(-{least_percent} * positive_score)")
    high = hundredth.format(f"({most_percent} * positive_score)")
    end = lambda place, value, none: F.coalesce(F.max(F.when(F.col("rank") == place, F.expr(value))), F.lit(none))
    places = range(1, positives + 1)
    ends = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array(*[end(i, low, _ANY) for i in places]).alias("low"),
        F.array(*[end(i, high, -_ANY) for i in places]).alias("high"),
    )
    rings = asked.join(ends, "id")
    found = _search(index, tree, blocks, rings, False, negatives)
    return (
        found.withColumnRenamed("rank", "place")
        .join(near, (F.col("query_id") == F.col("anchor_id")) & (F.col("window") + 1 == F.col("rank")))
        .selectExpr(
            "anchor_id", "positive_id", "place AS rank", "vec_id AS negative_id", "positive_score",
            "score AS negative_score",
        )
    )
