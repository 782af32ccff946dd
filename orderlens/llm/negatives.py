"""Hard negatives for contrastive training: for each anchor, rows of other labels that score almost as
high as its positives.

Scores are inner products of whole numbers, so ties and limits are exact. The anchors of a group form
a minimum spanning tree by distance. For an edge from parent p to child c and any candidate x,
``score(c, x)`` lies within ``|c - p| * |x|`` of ``score(p, x)``. Bounds are passed down the tree, and
a child is scored only with candidates whose bounds overlap the window that it still looks for.

Anchors are dealt into groups and candidates into blocks. Each group meets each block in one task,
which holds the group and streams the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import stage

SCALE = 256
GROUP_ANCHORS = 1_024
BLOCK_ROWS = 8_192      # candidates that a group meets in one task at least
MOST_BLOCKS = 1_000     # more candidates make longer blocks, which bounds the partial results
CHUNK_VALUES = 1 << 18  # components of the candidates that are scored at once
LONGEST = float(1 << 56)  # squared length up to which scores and limits fit into 64 bits


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``.

    Rows with a null id, label, vector or component, or one that is not finite, are left out, as are
    vectors too long for 64-bit scores (beyond a million before scaling).
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2)))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~unusable
                          & (length < LONGEST)).select("vec_id", "label", whole.alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the rows of its label that score highest with it. For each, the highest
    scoring rows of other labels are returned whose score is from ``low`` to ``high`` percent of the
    positive's. Of equal scores the smaller ``vec_id`` comes first. ``vectors`` has ``vec_id``,
    ``label`` and ``embedding``; see ``whole_vectors`` for rows left out. Missing components of shorter
    vectors count as 0. A row is never its anchor's positive, nor is another row of the same id; of
    anchors with the same id the smallest row (by label, then components) is one.
    """
    rows = stage(whole_vectors(vectors), "vectors")
    anchors = stage(rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
                    .select("vec_id", "a.*"), "anchors")
    whole = F.array(F.struct(F.lit(0).alias("goal"), F.lit(None).cast("long").alias("low"),
                             F.lit(None).cast("long").alias("high")))
    same = stage(_best(anchors.withColumn("goals", whole), rows, True, positives).select(
        "vec_id", F.col("rank").alias("goal"), F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    goal = F.struct("goal", F.expr(f"(positive_score * {low} + 99) div 100").alias("low"),
                    F.expr(f"positive_score * {high} div 100").alias("high"))
    # A negative positive score has no window: its lower limit is above its upper one.
    sought = same.filter(score >= 0).groupBy("vec_id").agg(F.collect_list(goal).alias("goals"))
    found = _best(anchors.join(sought, "vec_id"), rows, False, negatives)
    return found.join(same, ["vec_id", "goal"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def _best(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``vec_id, goal, rank, found_id, score``: the ``most`` best rows for each of an anchor's goals."""
    groups = -(-anchors.count() // GROUP_ANCHORS) or 1
    blocks = min(MOST_BLOCKS, -(-rows.count() // BLOCK_ROWS)) or 1
    spread = F.xxhash64("vec_id")
    asking = anchors.select(
        F.pmod(spread, F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "vec_id", "label", "vector", "goals")
    asked = rows.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.pmod(spread, F.lit(blocks)).alias("block"),
        "vec_id", "label", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, group = None, [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            is_row = batch.column("goals").is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(is_row.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)], strict=True):
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    if group:
                        yield group.found()
                    cell, waiting, group = cells[start], [], None
                if not is_row[start]:
                    waiting.append(part)
                elif waiting or group:
                    if not group:
                        group, waiting = _Group(pa.Table.from_batches(waiting), same_label, most), []
                    group.meet(part)
        if group:
            yield group.found()

    together = asking.unionByName(asked, allowMissingColumns=True).select(
        (F.col("group") * blocks + F.col("block")).cast("int").alias("cell"), "vec_id", "label", "vector", "goals")
    found = (together.repartitionById(groups * blocks, F.col("cell"))
             .sortWithinPartitions("cell", F.col("goals").isNull())
             .mapInArrow(search, "vec_id long, goal int, found_id long, score long"))
    order = Window.partitionBy("vec_id", "goal").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors as a matrix; shorter ones are filled up with 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy().astype(np.float64)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; those beyond 2^53 are summed as integers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 1 << 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class _Group:
    """Anchors in a spanning tree, and the best candidates so far for each of their goals."""

    def __init__(self, anchors: pa.Table, same_label: bool, most: int):
        anchors = anchors.combine_chunks()
        self.same_label, self.most = same_label, most
        self.ids, self.labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
        self.vectors = _matrix(anchors["vector"].combine_chunks())
        self.goals = [[[g["goal"], g["low"], g["high"], np.zeros(0, np.int64), np.zeros(0, np.int64)]
                       for g in goals] for goals in anchors["goals"].to_pylist()]
        least, most_ = -(1 << 62), 1 << 62
        for goal in (g for goals in self.goals for g in goals):
            goal[1:3] = (least if goal[1] is None else goal[1]), (most_ if goal[2] is None else goal[2])
        self.low = np.array([min(g[1] for g in goals) for goals in self.goals])
        self.high = np.array([max(g[2] for g in goals) for goals in self.goals])
        self.children, self.edges = _spanning_tree(self.vectors)

    def meet(self, rows: pa.RecordBatch) -> None:
        """Look for the goals among more candidates."""
        step = max(1, CHUNK_VALUES // max(1, self.vectors.shape[1]))
        for start in range(0, rows.num_rows, step):
            part = rows.slice(start, step)
            ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = _matrix(part.column("vector"))
            lengths = np.linalg.norm(vectors, axis=1)
            unknown = np.full(len(ids), np.inf)
            branches = [([0], -unknown, unknown)]
            while branches:
                nodes, low, high = branches.pop()
                low, high = self._score(np.array(nodes), low, high, ids, labels, vectors, lengths)
                branches += [(self.children[node], low[i], high[i])
                             for i, node in enumerate(nodes) if self.children[node]]

    def _score(self, nodes, low, high, ids, labels, vectors, lengths):
        """Bounds of the scores of sibling nodes, from their parent's; where a score may lie in a
        node's window it is computed, and both bounds become the score."""
        # One more than the distance allows covers rounding.
        reach = self.edges[nodes][:, None] * lengths * (1 + 1e-9) + 1
        low, high = low - reach, high + reach
        asked = (self.labels[nodes][:, None] == labels) == self.same_label
        if self.same_label:
            asked &= self.ids[nodes][:, None] != ids
        asked &= (high >= self.low[nodes][:, None]) & (low <= self.high[nodes][:, None])
        columns = np.flatnonzero(asked.any(axis=0))
        if len(columns):
            whole = len(columns) == len(ids)
            scores = _products(self.vectors[nodes], vectors if whole else vectors[columns])
            low[:, columns] = high[:, columns] = scores
            for i, node in enumerate(nodes):
                mine = asked[i, columns] & (scores[i] >= self.low[node]) & (scores[i] <= self.high[node])
                if mine.any():
                    self._keep(node, scores[i, mine], ids[columns[mine]])
        return low, high

    def _keep(self, node: int, scores: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        for goal in self.goals[node]:
            first = np.searchsorted(-scores, -goal[2])
            new = slice(first, min(first + self.most, np.searchsorted(-scores, -goal[1], "right")))
            s, i = np.concatenate([goal[3], scores[new]]), np.concatenate([goal[4], ids[new]])
            best = np.lexsort((i, -s))[:self.most]
            goal[3], goal[4] = s[best], i[best]
            if len(best) == self.most:
                goal[1] = max(goal[1], goal[3][-1])
        self.low[node] = min(g[1] for g in self.goals[node])

    def found(self) -> pa.RecordBatch:
        best = [(anchor, g) for anchor, goals in zip(self.ids, self.goals, strict=True) for g in goals]
        sizes = [len(g[3]) for _, g in best]
        return pa.RecordBatch.from_pydict({
            "vec_id": np.repeat(np.array([a for a, _ in best], np.int64), sizes),
            "goal": np.repeat(np.array([g[0] for _, g in best], np.int32), sizes),
            "found_id": np.concatenate([g[4] for _, g in best]),
            "score": np.concatenate([g[3] for _, g in best])})


def _spanning_tree(vectors: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Children of each node in a minimum spanning tree rooted in node 0, and the distance of each
    node from its parent."""
    n = len(vectors)
    children: list[list[int]] = [[] for _ in range(n)]
    parent, edges = np.zeros(n, np.int64), np.zeros(n)
    distance = np.linalg.norm(vectors - vectors[0], axis=1)
    distance[0] = np.inf
    outside = np.ones(n, bool)
    outside[0] = False
    for _ in range(n - 1):
        node = int(np.where(outside, distance, np.inf).argmin())
        outside[node] = False
        edges[node] = distance[node]
        children[parent[node]].append(node)
        new = np.linalg.norm(vectors - vectors[node], axis=1)
        nearer = outside & (new < distance)
        distance[nearer], parent[nearer] = new[nearer], node
    return children, edges
