"""Approximate nearest neighbours with a navigable small-world graph per shard.

Each shard of a few thousand vectors gets its own hierarchical graph, kept as flat arrays:
one row of neighbour numbers per vector and level. Upper levels hold ever fewer vectors and
lead a search to the right region of the level below. Every query searches every shard, and
the shards' results are merged by exact score. The search for many vectors at once runs in
step, so that each step is a few array operations.

Largest inner product becomes nearest neighbour by one more component that gives all
vectors the same length. Equal vectors form one node of the graph, so copies can't crowd
out a node's links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.vectors import blocks, matrix, search_all, usable_vectors
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

SHARD_ROWS = 8192
LINKS = 32  # per vector on the lowest level, half as many above
BUILD_WIDTH, SEARCH_WIDTH = 96, 192
EXPAND = 4
BATCH = 1024


def beam(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best rows of ``x`` for each query, found along ``links`` (-1: none) from its ``entry`` rows.

    Returns numbers (-1: none) and similarities, best first, ``width`` of them.
    """
    m = len(queries)
    row = np.arange(m)[:, None]
    seen = np.zeros((m, len(x) + 1), dtype=bool)
    seen[:, -1] = True
    ids = np.full((m, width), -1)
    ids[:, : entry.shape[1]] = entry
    seen[row, entry] = True
    sims = np.full((m, width), -np.inf, dtype=np.float32)
    sims[:, : entry.shape[1]] = np.einsum("qd,qcd->qc", queries, x[entry])
    sims[ids < 0] = -np.inf
    done = ids < 0
    active = np.arange(m)
    while len(active):
        open_sims = np.where(done[active], -np.inf, sims[active])
        pick = np.argpartition(-open_sims, EXPAND, axis=1)[:, :EXPAND]
        fresh = np.take_along_axis(open_sims, pick, 1) > -np.inf
        going = fresh.any(1)
        active, pick, fresh = active[going], pick[going], fresh[going]
        if not len(active):
            break
        a = active[:, None]
        done[a, pick] = True
        near = np.where(fresh[:, :, None], links[ids[a, pick]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[a, near]] = -1
        seen[a, near] = True
        most = int((near >= 0).sum(1).max())
        if not most:
            continue
        near = -np.partition(-near, most - 1, axis=1)[:, :most]
        new = np.einsum("qd,qcd->qc", queries[active], x[near])
        new[near < 0] = -np.inf
        all_sims, all_ids = np.hstack([sims[active], new]), np.hstack([ids[active], near])
        all_done = np.hstack([done[active], near < 0])
        best = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
        sims[active], ids[active], done[active] = (np.take_along_axis(v, best, 1) for v in (all_sims, all_ids, all_done))
    order = np.argsort(-sims, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)


def spread_links(x: np.ndarray, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
    """Pick up to ``most`` of each row's candidates (best first) that are closer to the row than to a picked one.

    Room that is left goes to the best of the others.
    """
    among = np.einsum("qad,qbd->qab", x[ids], x[ids])
    picked = np.zeros(ids.shape, dtype=bool)
    for c in range(ids.shape[1]):
        rival = np.where(picked, among[:, c], -np.inf).max(1)
        picked[:, c] = (ids[:, c] >= 0) & (rival < sims[:, c]) & (picked.sum(1) < most)
    order = np.argsort(np.where(ids < 0, 2, np.where(picked, 0, 1)), axis=1, kind="stable")[:, :most]
    out = np.full((len(ids), most), -1)
    out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def level_graph(x: np.ndarray, members: np.ndarray, entries, most: int) -> np.ndarray:
    """The links of one level: its ``members`` join in batches, each linked to its best earlier and fellow members.

    ``entries`` gives the members' starting points from the level above, or None on the highest level.
    """
    links = np.full((len(x) + 1, most), -1)
    at = 0
    while at < len(members):
        new = members[at : at + max(256, min(BATCH, at))]
        fellow = x[new] @ x[new].T
        np.fill_diagonal(fellow, -np.inf)
        k = min(BUILD_WIDTH, len(new))
        ids = np.argpartition(-fellow, k - 1, axis=1)[:, :k]
        sims, ids = np.take_along_axis(fellow, ids, 1), new[ids]
        if at:
            start = entries(new) if entries is not None else np.repeat(members[:1][None], len(new), 0)
            start = np.where(np.isin(start, members[:at]), start, members[0])
            old, old_sims = beam(x, links, x[new], start, BUILD_WIDTH)
            ids, sims = np.hstack([ids, old]), np.hstack([sims, old_sims])
        order = np.argsort(-sims, axis=1)[:, :BUILD_WIDTH]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        ids[sims == -np.inf] = -1
        links[new] = spread_links(x, ids, sims, most)
        back(x, links, new, most)
        at += len(new)
    return links[:-1]


def back(x: np.ndarray, links: np.ndarray, new: np.ndarray, most: int) -> None:
    """Link the chosen neighbours of ``new`` back; a row that gets too many keeps a well-spread choice."""
    to = links[new].ravel()
    source = np.repeat(new, most)[to >= 0]
    to = to[to >= 0]
    order = np.lexsort((-np.einsum("ed,ed->e", x[to], x[source]), to))
    to, source = to[order], source[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    rows = np.unique(to)
    some = place < most
    wanted = np.full((len(rows), 2 * most), -1)
    wanted[:, :most] = links[rows]
    wanted[np.searchsorted(rows, to[some]), most + place[some]] = source[some]
    wanted[:, most:][(wanted[:, most:, None] == wanted[:, None, :most]).any(2)] = -1
    for at in range(0, len(rows), BATCH):
        part, ids = rows[at : at + BATCH], wanted[at : at + BATCH]
        sims = np.where(ids >= 0, np.einsum("qd,qcd->qc", x[part], x[ids]), -np.inf)
        by = np.argsort(-sims, axis=1)
        links[part] = spread_links(x, np.take_along_axis(ids, by, 1), np.take_along_axis(sims, by, 1), most)


def build_graph(x: np.ndarray) -> list[np.ndarray]:
    """Neighbour numbers by level, the highest first. Level members come from a fixed random order."""
    order = np.random.default_rng(7).permutation(len(x))
    levels, graph = [order], []
    while len(levels[-1]) > 4 * LINKS:
        levels.append(levels[-1][: len(levels[-1]) // (LINKS // 2)])
    for depth in range(len(levels) - 1, -1, -1):
        above = list(graph)
        entries = (lambda new, above=above: descend(x, above, x[new], order[0])) if above else None
        graph.append(level_graph(x, levels[depth], entries, LINKS if depth == 0 else LINKS // 2))
    return graph


def descend(x: np.ndarray, upper: list[np.ndarray], queries: np.ndarray, start: int) -> np.ndarray:
    """Entry points for the next level, from greedy searches on all levels above it."""
    entry = np.full((len(queries), 1), start)
    for links in upper:
        found, _ = beam(x, links, queries, entry, 2 * EXPAND)
        entry = np.where(found[:, :EXPAND] < 0, start, found[:, :EXPAND])
    return entry


def small_world_index(vectors: DataFrame, shards: int, width: int, copies: int) -> DataFrame:
    """One row per shard: distinct vectors, up to ``copies`` smallest ids of each, and the flat neighbour arrays."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = vectors.withColumn("copy", rank).where(F.col("copy") <= copies).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    kind = pa.schema([("shard", pa.int32()), ("vec_ids", pa.binary()), ("counts", pa.binary()), ("vectors", pa.binary()), ("links", pa.list_(pa.binary()))])

    def build(table: pa.Table) -> pa.Table:
        x = matrix(table["vector"], width)
        ids = table["ids"].combine_chunks()
        graph = build_graph(level_length(x).astype(np.float32))
        return pa.table({"shard": table["shard"][:1], "vec_ids": [np.asarray(ids.flatten()).tobytes()], "counts": [np.asarray(ids.value_lengths(), dtype=np.int64).tobytes()],
                         "vectors": [x.tobytes()], "links": [[g.astype(np.int32).tobytes() for g in graph]]}, kind)

    return nodes.groupBy("shard").applyInArrow(build, "shard int, vec_ids binary, counts binary, vectors binary, links array<binary>")


def level_length(x: np.ndarray) -> np.ndarray:
    """``x`` with one more component that gives all rows the same length, scaled to 1."""
    squares = (x * x).sum(1)
    longest = squares.max() if len(x) else 1.0
    return np.hstack([x, np.sqrt(np.maximum(longest - squares, 0))[:, None]]) / np.sqrt(longest or 1.0)


def near_neighbours(vectors: DataFrame, queries: DataFrame, k: int, search_width: int = SEARCH_WIDTH) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product found for each query.

    Both tables have vec_id, unique and not null, and vector, an array of finite doubles. A query's own id is
    no candidate, equal scores go to the smaller vec_id, and with fewer candidates all are
    returned. The score is the inner product of the original vectors in double precision.
    """
    schema = "query_id long, vec_id long, score double"
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    if not size["rows"]:
        return vectors.sparkSession.createDataFrame([], schema + ", rank int")
    shards, width = blocks(size["rows"], SHARD_ROWS), size["width"]
    index = reliable_checkpoint(small_world_index(vectors, shards, width, k + 1), "small-world-index")

    def search(query_ids: np.ndarray, q: np.ndarray, row: dict) -> Iterator[pa.RecordBatch]:
        counts, ids = (np.frombuffer(row[n], dtype=np.int64) for n in ("counts", "vec_ids"))
        x = np.frombuffer(row["vectors"]).reshape(len(counts), width)
        graph = [np.frombuffer(g, dtype=np.int32).reshape(len(x), -1) for g in row["links"]]
        flat = level_length(x).astype(np.float32)
        first = np.cumsum(counts) - counts
        start = int(np.random.default_rng(7).permutation(len(x))[0])
        for at in range(0, len(q), 256):
            part, own = q[at : at + 256], query_ids[at : at + 256]
            wide = np.hstack([part, np.zeros((len(part), 1))]).astype(np.float32)
            found, _ = beam(flat, graph[-1], wide, descend(flat, graph[:-1], wide, start), max(search_width, k + 1))
            of, node = np.repeat(np.arange(len(part)), found.shape[1])[found.ravel() >= 0], found[found >= 0]
            score = (part[of] * x[node]).sum(1)
            of, score, node = (np.repeat(v, counts[node]) for v in (of, score, node))
            vec = ids[first[node] + np.arange(len(node)) - _starts(of, node)]
            keep = vec != own[of]
            of, score, vec = of[keep], score[keep], vec[keep]
            order = np.lexsort((vec, -score, of))
            order = order[np.arange(len(order)) - np.searchsorted(of[order], of[order]) < k]
            yield pa.RecordBatch.from_arrays([pa.array(own[of[order]]), pa.array(vec[order]), pa.array(score[order])], ["query_id", "vec_id", "score"])

    return search_all(queries, index, shards, width, k, search, schema)


def _starts(of: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For rows in runs of equal (of, node): where each row's run starts."""
    new = np.concatenate([[True], (of[1:] != of[:-1]) | (node[1:] != node[:-1])]) if len(of) else np.zeros(0, dtype=bool)
    return np.maximum.accumulate(np.where(new, np.arange(len(of)), 0)) if len(of) else np.zeros(0, dtype=np.int64)


def embedding_neighbours(spark: SparkSession, tables: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest of ``embeddings`` found for every ``every``-th id."""
    vectors = reliable_checkpoint(usable_vectors(read_table(spark, tables, "embeddings")).where(
        F.exists("vector", lambda x: x != 0)), "vectors")
    return near_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0), k).select("query_id", "rank", "vec_id", "score")
