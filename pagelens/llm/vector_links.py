"""Near-duplicate vectors, found with one navigable small-world graph per shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.llm.common import stored
from pagelens.llm.components import connected_components, forest

#: Links of a graph node per level, and queries searched side by side.
_DEGREE, _BATCH = 16, 512
#: Vectors a shard holds at most, and shards at least.
SHARD_ROWS, SHARDS = 250_000, 6


class Graph:
    """Hierarchical navigable small-world graph over unit vectors.

    Each level holds a sixteenth of the one below. Nodes join in batches that
    double: a beam search in the graph so far gives each its neighbours, of
    which those are linked that no linked one is closer to.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors.astype(np.float32)
        rng = np.random.default_rng(seed)
        self.order = rng.permutation(len(vectors))
        self.levels: list[tuple[int, np.ndarray]] = []
        size = len(vectors)
        sizes = [size]
        while size > 256:
            size //= 16
            sizes.append(size)
        for size in reversed(sizes):
            links = np.full((len(vectors), 2 * _DEGREE), -1, np.int32)
            self.levels.append((size, links))
            done = min(size, 32)
            self._link(self.order[:done], np.tile(self.order[:done], (done, 1)), links)
            while done < size:
                new = self.order[done : min(size, 2 * done, done + 4096)]
                near = np.concatenate([self.search(self.vectors[new[i : i + _BATCH]], 2 * _DEGREE)[0] for i in range(0, len(new), _BATCH)])
                self._link(new, near, links)
                done += len(new)

    def _link(self, new: np.ndarray, near: np.ndarray, links: np.ndarray) -> None:
        near = np.where(near == new[:, None], -1, near)
        links[new, :_DEGREE] = self._spread(new, near, _DEGREE)
        ends, owners = links[new, :_DEGREE].ravel(), np.repeat(new, _DEGREE)
        ends, owners = ends[ends >= 0], owners[ends >= 0]
        by = np.argsort(ends, kind="stable")
        ends, owners = ends[by], owners[by]
        first = np.flatnonzero(np.diff(ends, prepend=-1))
        place = np.arange(len(ends)) - np.repeat(first, np.diff(first, append=len(ends)))
        few = place < 2 * _DEGREE  # links back to a node that very many chose; those have other ways in
        back = np.full((len(first), 2 * _DEGREE), -1, np.int64)
        row = np.cumsum(np.diff(ends, prepend=-1) != 0) - 1
        back[row[few], place[few]] = owners[few]
        nodes = ends[first]
        for i in range(0, len(nodes), 2048):
            part = nodes[i : i + 2048]
            links[part] = self._spread(part, np.concatenate([links[part], back[i : i + 2048]], axis=1), 2 * _DEGREE)

    def _spread(self, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Of each node's candidates, the nearest ones that lie in different directions, then the nearest others."""
        close = np.where(near >= 0, np.einsum("nd,nkd->nk", self.vectors[nodes], self.vectors[near]), -9)
        by = np.argsort(-close, axis=1, kind="stable")
        near, close = np.take_along_axis(near, by, 1), np.take_along_axis(close, by, 1)
        between = np.einsum("nkd,njd->nkj", self.vectors[near], self.vectors[near])
        kept = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = (between[:, k] * kept > close[:, k, None]).any(axis=1)
            again = ((near == near[:, k, None]) & (np.arange(near.shape[1]) < k)).any(axis=1)
            close[again, k] = -9
            kept[:, k] = ~hidden & (close[:, k] > -9)
        by = np.argsort(np.where(close > -9, ~kept * 1, 2), axis=1, kind="stable")[:, :most]
        return np.where(np.take_along_axis(close, by, 1) > -9, np.take_along_axis(near, by, 1), -1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes each query's beam ends with, nearest first, and their cosines; -1 fills up."""
        n = len(queries)
        rows = np.arange(n)[:, None]
        found = np.tile(self.order[: min(32, self.levels[0][0])], (n, 1)).astype(np.int64)
        close = np.einsum("nd,nkd->nk", queries, self.vectors[found])
        for level, (_, links) in enumerate(self.levels):
            width = beam if level == len(self.levels) - 1 else 8
            seen = np.zeros((n, len(self.vectors) + 1), bool)
            by = np.argsort(-close, axis=1)[:, :width]
            found, close = np.take_along_axis(found, by, 1), np.take_along_axis(close, by, 1)
            seen[rows, found] = True
            open_ = found >= 0
            while open_.any():
                best = np.argsort(np.where(open_, -close, 9), axis=1)[:, :3]
                used = np.take_along_axis(open_, best, 1)
                open_[rows, best] = False
                nodes = np.where(used, np.take_along_axis(found, best, 1), -1)
                new = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(n, -1)
                new.sort(axis=1)
                new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
                new[seen[rows, new]] = -1
                seen[rows, new] = True
                seen[:, -1] = False
                q, k = np.nonzero(new >= 0)
                value = np.full(new.shape, -9, np.float32)
                value[q, k] = np.einsum("nd,nd->n", queries[q], self.vectors[new[q, k]])
                found, close = np.concatenate([found, new], 1), np.concatenate([close, value], 1)
                open_ = np.concatenate([open_, new >= 0], 1)
                by = np.argsort(-close, axis=1)[:, :width]
                found, close, open_ = (np.take_along_axis(x, by, 1) for x in (found, close, open_))
        return found, close


def links_in_shard(graph: Graph, exact: np.ndarray, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of query and shard row with cosine ``least`` or more, in double precision.

    A beam that ends inside the wanted range may have missed links; its query
    is compared with the whole shard instead.
    """
    for i in range(0, len(queries), _BATCH):
        part = queries[i : i + _BATCH]
        found, close = graph.search(part.astype(np.float32), beam)
        full = (close[:, -1] >= least - 1e-5) & (found.shape[1] < len(exact))
        q, k = np.nonzero((close >= least - 1e-5) & ~full[:, None])
        rows = found[q, k]
        good = np.einsum("nd,nd->n", part[q], exact[rows]) >= least
        yield q[good] + i, rows[good]
        for block in np.array_split(np.flatnonzero(full), max(1, full.sum() * len(exact) // 20_000_000)):
            if len(block):
                a, b = np.nonzero(part[block] @ exact.T >= least)
                yield block[a] + i, b


def audited_beam(graph: Graph, exact: np.ndarray, least: float, recall: float, beam: int = 24, sample: int = 256) -> int:
    """A beam width that finds a share ``recall`` of the links of sampled rows, doubled until it does.

    Rows are drawn until ``sample`` of them have links to other rows, or none is left.
    """
    order = np.random.default_rng(3).permutation(len(exact))
    rows, truth, step = np.empty(0, np.int64), 0, max(1, min(_BATCH, 20_000_000 // len(exact)))
    for i in range(0, len(order), step):
        part = order[i : i + step]
        part = part[(graph.vectors[part] @ graph.vectors.T >= least - 1e-5).sum(axis=1) > 1]
        linked = exact[part] @ exact.T >= least
        linked[np.arange(len(part)), part] = False
        rows, truth = np.append(rows, part[linked.any(axis=1)]), truth + int(linked.sum())
        if len(rows) >= sample:
            break
    while beam < len(exact):
        if sum(int((rows[q] != other).sum()) for q, other in links_in_shard(graph, exact, exact[rows], least, beam)) >= recall * truth:
            break
        beam *= 2
    return beam


def link_vectors(vectors: DataFrame, embedding: str = "embedding", vec_id: str = "vec_id", least: float = 0.9, recall: float = 0.99) -> DataFrame:
    """Links between vectors with a cosine of ``least`` or more, and the groups they join.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    reachable) and ``kept`` for every row. Null, empty and zero vectors and
    those with null or non-finite values link with nothing; neither do vectors
    of another length. Equal vectors are searched once and count one by one.

    Vectors are dealt to shards, each with its own graph, and every vector is
    looked up in every shard. Beams widen until an audit against brute force
    in the shard finds a share ``recall`` of all links.
    """
    ship_package()
    value = F.col(embedding).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(usable & F.col(vec_id).isNotNull(), value).alias("v"))
    one = stored(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    shards = max(SHARDS, -(-one.count() // SHARD_ROWS))
    own = one.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "copies", "v")
    asked = one.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"), "id", "copies", "v")

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members: list[pd.DataFrame] = []
        shard, ready = None, []
        for frame in frames:
            for (number, asks), part in frame.groupby(["shard", "asks"]):
                if number != shard:
                    members, ready, shard = [], [], number
                if not asks:
                    members.append(part)
                    continue
                if not ready and members:
                    whole = pd.concat(members)
                    ready = [_indexed(x, least, recall) for _, x in whole.groupby(whole["v"].str.len())]
                yield from (x for index in ready for x in _answers(index, part, least))

    both = own.union(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks")
    found = stored(both.mapInPandas(search, "id long, n long, other long"), "vector_links")
    counts = found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("other is not null").select(F.col("id").alias("u"), F.col("other").alias("v")))
    classes = one.join(counts, "id", "left").join(groups, "id", "left")
    each = classes.select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = rows.join(each, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _unit(rows: pd.DataFrame) -> np.ndarray:
    v = np.array(rows["v"].tolist(), np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _indexed(rows: pd.DataFrame, least: float, recall: float) -> tuple:
    exact = _unit(rows)
    graph = Graph(exact)
    return graph, exact, rows["id"].to_numpy(), rows["copies"].to_numpy(), audited_beam(graph, exact, least, recall)


def _answers(index: tuple, asked: pd.DataFrame, least: float) -> Iterator[pd.DataFrame]:
    """Numbers of links per query, and a forest of links that joins the same groups."""
    graph, exact, ids, copies, beam = index
    asked = asked[asked["v"].str.len() == exact.shape[1]]
    if not len(asked):
        return
    own = asked["id"].to_numpy()
    total, u, v = np.zeros(len(asked)), np.empty(0, np.int64), np.empty(0, np.int64)
    for q, row in links_in_shard(graph, exact, _unit(asked), least, beam):
        other = own[q] != ids[row]
        q, row = q[other], row[other]
        total += np.bincount(q, copies[row], len(asked))
        u, v = forest(np.concatenate([u, own[q]]), np.concatenate([v, ids[row]]))
    yield pd.DataFrame({"id": own, "n": total.astype(np.int64), "other": pd.array([None] * len(own), "Int64")})
    yield pd.DataFrame({"id": u, "n": 0, "other": pd.array(v, "Int64")})
