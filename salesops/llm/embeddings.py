"""Near-duplicate vectors by range search on a robust-pruned flat graph.

Vectors of equal content form one class, and classes are linked at a cosine of ``min_cosine``
or more. Every class is filed in the shards of its ``overlap`` nearest cluster centres. A
shard links each member to near neighbours, leaving out those that a chosen neighbour already
leads to (robust pruning). The neighbour lists that a class gets in its shards are united into
one flat graph. Every class is then looked for in its nearest shard: a greedy walk from the
shard's medoid finds the closest members, and from those in range the search spreads along
the graph for as long as it meets further members in range. Each hit is checked in double
precision. Finally the links of a sample of classes are compared with an exact count over all
vectors; if too few were found, everything is searched again with more overlap. If links are too
rare for the sample to tell, more overlap is tried until it adds hardly any links.

Shards above ``SHARD_ROWS`` are cut in pieces and searched piece by piece, so tasks stay small
however many vectors lie close together.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm.components import unite
from salesops.operators.links import components
from salesops.session import checkpoint_dir

log = logging.getLogger(__name__)

MIN_COSINE = 0.9
SAMPLE_ROWS = 20_000  # vectors to place cluster centres by
SHARD_ROWS = 4096
CLUSTER_ROWS = 1500
OVERLAP = 4
NEAREST = 64  # candidates for a node's neighbours
DEGREE = 24
BACK_LINKS = 8  # a node's first neighbours also link back to it, so that no small group is cut off
PRUNING = 1.2  # a neighbour is left out if a chosen one is this much closer to it than the node is
BEAM = 32
SLACK = 0.05  # the search also spreads from members that miss the range by this much
RECALL = 0.98
AUDITED = 256  # linked classes that an audit must see to judge
AUDIT_ROWS = 16_384  # classes it looks through for them at most
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 1 << 20


def classes(vectors: DataFrame) -> DataFrame:
    """(class, vector, rows, least_id) of the distinct vectors that can link: finite and not zero."""
    return vectors.where(F.col("unit").isNotNull()).groupBy("class").agg(
        F.first("unit").alias("vector"), F.count("*").alias("rows"), F.min("vec_id").alias("least_id"))


def normalised(embeddings: DataFrame) -> DataFrame:
    """(vec_id, class, unit): vectors of length one in double precision; null where a vector links with nothing."""
    def scale(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            lists = batch.column(2)
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # null components become NaN
            starts, units = np.cumsum(lengths) - lengths, np.full(len(lists), None, object)
            for length in np.unique(lengths[lengths > 0]):
                rows = np.flatnonzero(lengths == length)
                x = values[starts[rows][:, None] + np.arange(length)]
                largest = np.abs(x).max(axis=1)
                usable = np.isfinite(largest) & (largest > 0)
                x = x[usable] / largest[usable, None]
                units[rows[usable]] = list(x / np.linalg.norm(x, axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(units, pa.list_(pa.float64()))],
                                             names=["vec_id", "class", "unit"])

    slim = embeddings.select("vec_id", F.xxhash64("embedding").alias("class"), F.col("embedding").cast("array<double>"))
    return slim.mapInArrow(scale, f"vec_id {slim.schema['vec_id'].dataType.simpleString()}, class bigint, unit array<double>")


def cluster_centres(found: DataFrame, count: int, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """k-means centres of a bounded sample, one for about every ``CLUSTER_ROWS`` of all classes."""
    rows = found.select("class", "vector").orderBy(F.xxhash64("class"), "class").limit(sample_rows).toPandas()
    x = np.array(rows["vector"].tolist())
    k = max(1, min(count // CLUSTER_ROWS, len(x) // 10))
    centres = x[:k]
    for _ in range(8):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def filed(found: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """(class, vector, rows, shard, home, piece, pieces) for each of a class's nearest shards."""
    shared = found.sparkSession.sparkContext.broadcast(centres)

    def nearest(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            if batch.num_rows:
                order = np.argsort(-(_matrix(batch.column(1)) @ shared.value.T), axis=1)[:, :overlap]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order.tolist(), pa.list_(pa.int32()))],
                                                 names=["class", "vector", "rows", "shards"])

    rows = found.select("class", "vector", "rows").mapInArrow(nearest, "class bigint, vector array<double>, rows bigint, shards array<int>")
    rows = rows.select("class", "vector", "rows", F.posexplode("shards").alias("rank", "shard")).checkpoint()
    sizes = rows.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("pieces"))
    return rows.join(sizes, "shard").select("class", "vector", "rows", "shard", (F.col("rank") == 0).alias("home"), "pieces",
                                            F.pmod(F.xxhash64("class"), F.col("pieces")).cast("int").alias("piece"))


def pruned_neighbours(x: np.ndarray) -> np.ndarray:
    """Places of each row's neighbours after robust pruning, filled up with -1."""
    n = len(x)
    width = min(NEAREST, n - 1)
    out = np.full((n, DEGREE), -1, np.int32)
    if width < 1:
        return out
    for start in range(0, n, 512):
        rows = np.arange(start, min(n, start + 512))
        cosines = x[rows] @ x.T
        cosines[np.arange(len(rows)), rows] = -np.inf
        near = np.argpartition(-cosines, width - 1, axis=1)[:, :width]
        order = np.argsort(-np.take_along_axis(cosines, near, 1), axis=1)
        near = np.take_along_axis(near, order, 1)
        away = np.arccos(np.clip(np.take_along_axis(cosines, near, 1), -1, 1))
        open_ = np.ones(near.shape, bool)
        every = np.arange(len(rows))
        for step in range(DEGREE):
            first = open_.argmax(axis=1)
            some = open_[every, first]
            chosen = near[every, first]
            out[rows[some], step] = chosen[some]
            between = np.arccos(np.clip(np.einsum("nd,nkd->nk", x[chosen], x[near]), -1, 1))
            open_ &= PRUNING * between > away
            open_[every, first] = False
            if not open_.any():
                break
    return out


def flat_graph(members: DataFrame) -> DataFrame:
    """(class, neighbours): the neighbour lists of all shards, united."""
    def link(shard: pa.Table) -> pa.Table:
        names = shard.column("class").to_numpy()
        lists = pruned_neighbours(_matrix(shard.column("vector")))
        back = lists[:, :BACK_LINKS]
        heads = np.concatenate((np.repeat(np.arange(len(names)), DEGREE), back.ravel()))
        tails = np.concatenate((lists.ravel(), np.repeat(np.arange(len(names)), back.shape[1])))
        order = np.flatnonzero((heads >= 0) & (tails >= 0))
        order = order[np.argsort(heads[order], kind="stable")]
        cuts = np.searchsorted(heads[order], np.arange(1, len(names)))
        return pa.table({"class": names, "neighbours": pa.array(np.split(names[tails[order]], cuts), pa.list_(pa.int64()))})

    lists = members.select("shard", "piece", "class", "vector").groupBy("shard", "piece").applyInArrow(
        link, "class bigint, neighbours array<bigint>")
    return lists.groupBy("class").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))


def search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, member) places of all pairs found in range; ``graph`` holds neighbour places or -1."""
    medoid = int((x @ x.mean(axis=0)).argmax())
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        q = queries[start:start + QUERIES_AT_ONCE]
        every = np.arange(len(q))
        seen = np.zeros((len(q), len(x) + 1), bool)
        seen[:, -1] = True  # place -1: no neighbour
        seen[:, medoid] = True
        beam = np.full((len(q), BEAM), -1)
        beam[:, 0] = medoid
        cosine = np.full((len(q), BEAM), -np.inf)
        cosine[:, 0] = q @ x[medoid]
        done = beam < 0
        while not done.all():
            best = np.where(done, -np.inf, cosine).argmax(axis=1)
            active = ~done[every, best]
            done[every, best] = True
            met = np.where(active[:, None], graph[beam[every, best]], -1)
            met[seen[every[:, None], met]] = -1
            seen[every[:, None], met] = True
            new = np.where(met >= 0, np.einsum("nd,nkd->nk", q, x[met]), -np.inf)
            beam, cosine = np.hstack((beam, met)), np.hstack((cosine, new))
            done = np.hstack((done, met < 0))
            top = np.argsort(-cosine, axis=1)[:, :BEAM]
            beam, cosine, done = (np.take_along_axis(a, top, 1) for a in (beam, cosine, done))
        # what the walk met besides its beam may be met again
        seen[:, :-1] = False
        near = cosine >= min_cosine - SLACK
        at, member, value = np.nonzero(near)[0], beam[near], cosine[near]
        seen[at, member] = True
        waiting = [(at, member, value)]
        while waiting:
            at, member, value = waiting.pop()
            inside = value >= min_cosine
            yield start + at[inside], member[inside]
            step = max(1, PAIRS_AT_ONCE // graph.shape[1])
            for i in range(0, len(at), step):
                next_at = np.repeat(at[i:i + step], graph.shape[1])
                met = graph[member[i:i + step]].ravel()
                fresh = ~seen[next_at, met]
                pairs = np.unique(next_at[fresh] * len(x) + met[fresh])
                next_at, met = pairs // len(x), pairs % len(x)
                seen[next_at, met] = True
                value_met = np.einsum("nd,nd->n", q[next_at], x[met])
                close = value_met >= min_cosine - SLACK
                if close.any():
                    waiting.append((next_at[close], met[close], value_met[close]))


def links(members: DataFrame, graph: DataFrame, min_cosine: float) -> DataFrame:
    """(class, linked, met, other): other classes' rows and other classes found by each class, and edges that span the linked sets."""
    everyone = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    sought = members.where("home").select("shard", F.col("piece").alias("queries"), everyone.alias("piece"), "class", "vector",
                                          "rows", F.lit(None).cast("array<bigint>").alias("neighbours"))
    there = members.join(graph, "class").select("shard", everyone.alias("queries"), "piece", "class", "vector", "rows", "neighbours")

    def find(group: pa.Table) -> pa.Table:
        is_query = group.column("neighbours").is_null().to_numpy(zero_copy_only=False)
        names, x, rows = group.column("class").to_numpy(), _matrix(group.column("vector")), group.column("rows").to_numpy()
        asked, members = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        counts, met, parent = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64), np.arange(len(names))
        if len(asked) and len(members):
            lists = group.column("neighbours").combine_chunks().filter(pa.array(~is_query))
            sizes = lists.value_lengths().to_numpy()
            order = np.argsort(names[members])
            flat = lists.flatten().to_numpy()
            place = np.minimum(np.searchsorted(names[members][order], flat), len(members) - 1)
            place = np.where(names[members][order][place] == flat, order[place], -1)
            table = np.full((len(members), max(1, sizes.max())), -1)
            table[np.repeat(np.arange(len(members)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = place
            for query, member in search(x[members], table, x[asked], min_cosine):
                a, b = asked[query], members[member]
                other = names[a] != names[b]
                np.add.at(counts, a[other], rows[b[other]])
                np.add.at(met, a[other], 1)
                unite(parent, a, b)
        keep = is_query | (parent != np.arange(len(names)))
        return pa.table({"class": names[keep], "linked": counts[keep], "met": met[keep], "other": names[parent[keep]]})

    return sought.union(there).groupBy("shard", "queries", "piece").applyInArrow(find, "class bigint, linked bigint, met bigint, other bigint")


def recall(found: DataFrame, counted: DataFrame, min_cosine: float, audited: int = AUDITED, most: int = AUDIT_ROWS) -> float | None:
    """Mean share of a linked class's links to other classes that were found, against an exact count over all vectors.

    Looks through a growing sample until it holds ``audited`` linked classes. None if ``most`` classes hold fewer.
    """
    sample = (found.join(counted, "class").select("class", "vector", "met")
              .orderBy(F.xxhash64("class", F.lit("audit")), "class").limit(most).toPandas())
    names, x, exact = sample["class"].to_numpy(), np.array(sample["vector"].tolist()), np.zeros(len(sample), np.int64)
    start, end = 0, 2 * audited
    while start < len(names) and np.count_nonzero(exact) < audited:
        shared = found.sparkSession.sparkContext.broadcast((names[start:end], x[start:end]))

        def count(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, vectors = shared.value
            total = np.zeros(len(asked), np.int64)
            for batch in stream:
                if not batch.num_rows:
                    continue
                own, rows = batch.column(0).to_numpy()[:, None], _matrix(batch.column(1))
                for i in range(0, len(asked), QUERIES_AT_ONCE):
                    part = slice(i, i + QUERIES_AT_ONCE)
                    total[part] += ((rows @ vectors[part].T >= min_cosine) & (own != asked[part])).sum(axis=0)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "links"])

        links_of = found.select("class", "vector").mapInArrow(count, "place bigint, links bigint").groupBy("place").agg(F.sum("links").alias("links"))
        for row in links_of.collect():
            exact[start + row["place"]] = row["links"]
        start, end = end, 4 * end
    linked = exact > 0
    if linked.sum() < audited and len(names) == most:
        return None
    return float(np.minimum(1, sample["met"].to_numpy()[linked] / exact[linked]).mean()) if linked.any() else 1.0


def searched(found: DataFrame, count: int, min_cosine: float, overlap: int) -> DataFrame:
    """``links`` of ``count`` classes of one length, with as much overlap as it takes to find them."""
    centres = cluster_centres(found, count)
    before = None
    while True:
        members = filed(found, centres, overlap).checkpoint()
        pairs = links(members, flat_graph(members), min_cosine).checkpoint()
        counted = pairs.groupBy("class").agg(F.sum("linked").alias("linked"), F.sum("met").alias("met"))
        if overlap >= len(centres):
            return pairs
        share = recall(found, counted, min_cosine)
        if share is None:  # links are rare: compare with the search before
            met = counted.agg(F.sum("met")).first()[0]
            share = 0.0 if before is None else before / met if met else 1.0
            before = met
        log.info("overlap %d finds %.3f of the audited links", overlap, share)
        if share >= RECALL:
            return pairs
        overlap *= 2


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE, overlap: int = OVERLAP) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    ``n_links`` counts the other rows linked directly, rows of equal content included; ``component_id``
    is the smallest vec_id reachable over links. Only vectors of the same length link. Vectors
    that are null, zero or not finite link with nothing and are kept, whatever their copies.
    """
    checkpoint_dir(embeddings.sparkSession)
    vectors = normalised(embeddings).checkpoint()
    found = classes(vectors).checkpoint()
    lengths = found.groupBy(F.size("vector").alias("length")).count().where("count > 1").orderBy("length").collect()
    pairs = found.select("class", F.lit(0).cast("bigint").alias("linked"), F.lit(0).cast("bigint").alias("met"), F.col("class").alias("other"))
    for length, count in lengths:
        pairs = pairs.union(searched(found.where(F.size("vector") == length), count, min_cosine, overlap))
    counted = pairs.groupBy("class").agg(F.sum("linked").alias("linked"))
    roots = components(pairs.select(F.col("class").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "class")
    rooted = (found.join(counted, "class").join(roots, "class", "left")
              .select("class", "rows", "least_id", "linked", F.coalesce("root", "class").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    answer = rooted.join(smallest, "root").select("class", (F.col("linked") + F.col("rows") - 1).alias("links"), "component_id")
    # the key is null for vectors that link with nothing, so that these meet no class
    keyed = vectors.select("vec_id", F.when(F.col("unit").isNotNull(), F.col("class")).alias("class"))
    component = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (keyed.join(answer, "class", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors over all embeddings."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
