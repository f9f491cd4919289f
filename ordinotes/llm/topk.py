"""Exact top-k inner products by dual-tree search over cover trees.

Queries and rows are each indexed by a cover tree: a node covers its vectors
within a radius around one of them, and its children cover parts of them within smaller ones.  Two
nodes are visited together.  No inner product between them can exceed

    <q, x> + |q| * rx + |x| * rq + rq * rx

for centres ``q, x`` and radii ``rq, rx``.  If that is below the worst k-th score among
the node's queries, the pair is dropped unseen; else its children are visited.

Rows and queries are dealt into blocks of bounded size.  Each pair of a row block
and a query block is searched by a task of its own, and the best scores of a query
over all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordinotes.llm.store import stage

#: Vectors of a block of rows or queries, of a leaf of rows or of queries, and compared first.
BLOCK, LEAF, QUERY_LEAF, TOGETHER = 8_192, 48, 8, 512
#: Most children of a node.
CHILDREN = 16


def _distances(vectors: np.ndarray, centre: int) -> np.ndarray:
    return np.sqrt(((vectors - vectors[centre]) ** 2).sum(axis=1))


class CoverTree:
    """A cover tree as arrays: node ``i`` covers ``members(i)`` within ``radius[i]`` around a centre.

    Every node of more than ``leaf`` vectors is split, unless they are all equal.
    """

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF) -> None:
        self.order = np.arange(len(vectors))
        nodes, radius, children = [(0, len(vectors))], [], []
        for start, stop in nodes:
            members = self.order[start:stop]
            from_centre = _distances(vectors[members], 0)
            radius.append(float(from_centre.max()))
            parts = self._split(vectors[members], members, from_centre) if len(members) > leaf and radius[-1] else []
            children.append((len(nodes), len(nodes) + len(parts)))
            if parts:
                self.order[start:stop] = np.concatenate(parts)
                edges = start + np.concatenate(([0], np.cumsum([len(p) for p in parts])))
                nodes += zip(edges[:-1].tolist(), edges[1:].tolist())
        self.spans, self.children, self.radius = np.array(nodes), np.array(children), np.array(radius)
        self.centres = vectors[self.order[self.spans[:, 0]]]
        # Reordering keeps each node's centre first, as its first part begins with it.
        self.norms = np.linalg.norm(self.centres, axis=1)

    @staticmethod
    def _split(vectors: np.ndarray, members: np.ndarray, nearest: np.ndarray) -> list[np.ndarray]:
        """Parts of a node around centres that lie far apart, each centre first in its part.

        The vector farthest from all centres becomes the next, until all lie within half
        the node's radius of one or there are ``CHILDREN`` centres.
        """
        centres, part, half = [0], np.zeros(len(members), dtype=np.int64), nearest.max() / 2
        while len(centres) < CHILDREN and nearest.max() > half:
            centres.append(int(nearest.argmax()))
            distance = _distances(vectors, centres[-1])
            closer = distance < nearest
            part[closer], nearest = len(centres) - 1, np.minimum(nearest, distance)
        inside = [np.flatnonzero(part == i) for i in range(len(centres))]
        return [members[np.concatenate(([c], some[some != c]))] for c, some in zip(centres, inside)]

    def members(self, node: int) -> np.ndarray:
        return self.order[slice(*self.spans[node])]

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """The children of some nodes."""
        return np.concatenate([np.arange(a, b) for a, b in self.children[nodes]] or [np.zeros(0, dtype=int)])


class Search:
    """The k best rows of each query within a block: higher scores first, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> None:
        self.query_ids, self.row_ids, self.k = query_ids, row_ids, k
        self.queries, self.rows = queries, rows
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        # Rows that share an id count once, so so many more may be needed to find k.
        self.depth = k * int(np.unique(row_ids, return_counts=True)[1].max())
        self.compared = 0

    def run(self) -> None:
        self.query_tree, self.row_tree = CoverTree(self.queries.astype(float), QUERY_LEAF), CoverTree(self.rows.astype(float))
        self.visit(0, np.array([0]))

    def promising(self, query: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row nodes that may hold one of the k best for a query below ``query``, and their bounds, highest first."""
        q, x = self.query_tree, self.row_tree
        bound = x.centres[nodes] @ q.centres[query] + q.norms[query] * x.radius[nodes] + (x.norms[nodes] + x.radius[nodes]) * q.radius[query]
        # The bound is a rounded number, so rows that could tie are kept.
        bound += 1e-6 * np.abs(bound) + 1
        some = np.flatnonzero(bound >= float(self.scores[q.members(query), -1].min()))
        some = some[np.argsort(-bound[some], kind="stable")]
        return nodes[some], bound[some]

    def visit(self, query: int, nodes: np.ndarray) -> None:
        """Search the row nodes for all queries below ``query``."""
        q, x = self.query_tree, self.row_tree
        nodes, bound = self.promising(query, nodes)
        inner = x.children[nodes, 0] < x.children[nodes, 1]
        first, last = q.children[query]
        if first < last:
            # Open the row nodes that are wider than the query node, then pass all on to its children.
            wide = inner & (x.radius[nodes] >= q.radius[query])
            passed = np.concatenate((nodes[~wide], x.below(nodes[wide])))
            for child in range(first, last):
                self.visit(child, passed)
            return
        while inner.any():
            nodes, bound = self.promising(query, np.concatenate((nodes[~inner], x.below(nodes[inner]))))
            inner = x.children[nodes, 0] < x.children[nodes, 1]
        members = q.members(query)
        # The first rows set a worst score to beat; the further ones come in parts of twice the size each.
        sizes = np.log2(1 + np.cumsum(x.spans[nodes, 1] - x.spans[nodes, 0]) / TOGETHER).astype(int)
        for part in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(sizes)) + 1) if len(nodes) else ():
            if bound[part[0]] < float(self.scores[members, -1].min()):
                break
            rows = np.concatenate([x.members(n) for n in nodes[part]])
            for at in range(0, len(members), 256):
                self.compare(members[at:at + 256], rows)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        # Whole numbers below 2 ** 53 stay exact in floating point, which multiplies faster.
        self.compared += len(queries) * len(rows)
        scores = (self.queries[queries] @ self.rows[rows].T).astype(np.int64)
        scores[self.row_ids[rows] == self.query_ids[queries][:, None]] = np.iinfo(np.int64).min
        least = self.scores[queries, -1]
        if len(rows) > self.depth:
            least = np.maximum(least, np.partition(scores, -self.depth, axis=1)[:, -self.depth])
        hit = (scores >= least[:, None]) & (scores > np.iinfo(np.int64).min)
        for i in np.flatnonzero(hit.any(axis=1)):
            query = queries[i]
            value = np.concatenate((self.scores[query], scores[i, hit[i]]))
            ids = np.concatenate((self.found[query], self.row_ids[rows[hit[i]]]))
            order = np.lexsort((ids, ~value))
            best = order[np.sort(np.unique(ids[order], return_index=True)[1])][:self.k]
            self.scores[query, :len(best)], self.found[query, :len(best)] = value[best], ids[best]
            self.scores[query, len(best):], self.found[query, len(best):] = np.iinfo(np.int64).min, np.iinfo(np.int64).max

    def result(self) -> pd.DataFrame:
        some = self.found != np.iinfo(np.int64).max
        return pd.DataFrame({"query_id": np.repeat(self.query_ids, self.k)[some.ravel()], "vec_id": self.found[some], "score": self.scores[some]})


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows: floating point while every product is exact, else whole numbers."""
    whole = np.array(vectors.tolist(), dtype=np.int64).reshape(len(vectors), -1)
    size = float(np.abs(whole.astype(float)).max(initial=0))
    return whole.astype(float) if size * size * max(1, whole.shape[1]) < 2**52 else whole


def _search_block(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        a, b = _matrix(queries["vector"]), _matrix(rows["vector"])
        if a.dtype != b.dtype:
            a, b = a.astype(np.int64), b.astype(np.int64)
        found = Search(queries["vec_id"].to_numpy(), a, rows["vec_id"].to_numpy(), b, k)
        found.run()
        return found.result()

    return search


def top_inner_products(vectors: DataFrame, is_query, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` is a condition on its
    columns.  A query is compared with every row but those of its own id and those of
    another length.  Ranks start at 1; ties go to the smaller id, and a query with
    fewer rows to compare gets them all.  Null ids, null vectors and vectors with a
    null take no part; a repeated row counts once.  Scores must fit in 63 bits.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"), is_query.alias("asks"))
    rows = stage(rows.distinct().withColumn("width", F.size("vector")), "top-k-rows")
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-n_rows // block) or 1, -(-n_queries // block) or 1
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rows.select("vec_id", "vector", "width", deal(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    right = rows.where("asks").select("vec_id", "vector", "width", deal(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    keys = ["width", "row_block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_search_block(k), "query_id long, vec_id long, score long")
    # Vectors with the same id give the best of their scores.
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
