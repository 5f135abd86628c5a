"""Near-duplicate vectors by range search on a robust-pruned flat graph.

Vectors are dealt to shards around cluster centres, each to its ``overlap`` nearest, so that
shards overlap. In every shard a graph is built by robust pruning (Subramanya et al., "DiskANN",
2019): a vector keeps the links that no shorter one makes needless. The lists that a vector has
in several shards are united. A search walks greedily from the shard's medoid to the vector, then
expands its range: it follows the links of everything near enough and checks each vector it meets.

A link is left out only where a kept neighbour is closer to its end, so the walk always arrives.
For the same reason each vector within distance r is reached over vectors within 2r, and these
are the ones expanded. So a search misses nothing in its shard, and only pairs without a common
shard can be missed. An audit measures these against brute force, and shards overlap more until
it passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxfit.llm.frames import settle
from proxfit.llm.groups import components
from proxfit.llm.neighbours import usable

SHARD = 500  # vectors for each cluster centre
BLOCK = 512  # a shard of more than two blocks is searched as pairs of blocks
CENTRES = 4096  # at most, which bounds what is sent to every task
SAMPLE = 20_000  # vectors that the centres are fitted to
AUDITED = 2_000  # vectors that the audit compares with all others


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors scaled to length 1, in double precision, with zeros added up to ``width``."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(1, keepdims=True)  # so that no square is lost or overflows
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def cluster_centres(units: np.ndarray, count: int, steps: int = 4) -> np.ndarray:
    """Spherical k-means: unit vectors that stand in the middle of those nearest to them."""
    centres = units[np.random.default_rng(0).choice(len(units), min(count, len(units)), replace=False)]
    for _ in range(steps):
        sums = np.zeros_like(centres)
        np.add.at(sums, (units @ centres.T).argmax(1), units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def pruned_graph(units: np.ndarray) -> list[np.ndarray]:
    """Each vector's links: its nearest, then the nearest that is not closer to a link than to it, and so on."""
    near = units @ units.T
    waiting = near.copy()
    np.fill_diagonal(waiting, -np.inf)
    rows, links = np.arange(len(units)), [[] for _ in units]
    while len(rows):
        best = waiting.argmax(1)
        left = waiting[np.arange(len(rows)), best] > -np.inf
        rows, best, waiting = rows[left], best[left], waiting[left]
        for row, link in zip(rows, best):
            links[row].append(link)
        waiting[near[best] > near[rows]] = -np.inf
        waiting[np.arange(len(rows)), best] = -np.inf
    return [np.array(x, np.int64) for x in links]


def range_search(units: np.ndarray, links: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places (a, b), both ways round, whose cosine is at least ``similarity``."""
    n, degree = len(units), max(map(len, links), default=0)
    table = np.repeat(np.arange(n)[:, None], max(degree, 1), 1)  # short lists are filled up with the vector itself
    for row, own in zip(table, links):
        row[: len(own)] = own
    at = np.full(n, (units @ units.mean(0)).argmax())  # the medoid
    score, moving = units @ units[at[0]], np.arange(n)
    while len(moving):
        around = table[at[moving]]
        found = np.einsum("qd,qkd->qk", units[moving], units[around])
        best = found.argmax(1)
        value = found[np.arange(len(moving)), best]
        better = value > score[moving]
        moving = moving[better]
        at[moving], score[moving] = around[better, best[better]], value[better]
    # The walk of a vector ends at itself, or at an equal one.
    seen = np.zeros((n, n), bool)
    seen[np.arange(n), at] = seen[np.arange(n), np.arange(n)] = True
    who, where = np.nonzero(seen)
    found = [(who[who != where], where[who != where])]
    while len(who):
        new = np.zeros((n, n), bool)
        for column in table.T:
            new[who, column[where]] = True
        new &= ~seen
        seen |= new
        who, where = np.nonzero(new)
        near = np.concatenate([np.einsum("pd,pd->p", units[who[i : i + 65536]], units[where[i : i + 65536]])
                               for i in range(0, max(len(who), 1), 65536)])
        found.append((who[near >= similarity], where[near >= similarity]))
        wide = near >= 4 * similarity - 3 - 1e-9  # the cosine at twice the distance
        who, where = who[wide], where[wide]
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place the smallest id that the links (a, b), given both ways round, lead to."""
    least = ids.copy()
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        if (new == least).all():
            return least
        least = new


def _search(rows: DataFrame, centres: np.ndarray, width: int, overlap: int, similarity: float) -> DataFrame:
    """(id, links, least) of ``rows`` (id, vector, copies), once or more for each id.

    The ``links`` of an id sum up to the number of rows linked with it, and the pairs of ``id`` and
    ``least`` connect the same vectors as all links do.
    """
    kind = rows.schema["vector"].dataType.simpleString()

    def home(batches):
        for batch in batches:
            order = np.argsort(-(unit_rows(batch["vector"], width) @ centres.T), axis=1, kind="stable")[:, :overlap]
            yield batch.assign(homes=list(order.astype(np.int32)))

    placed = rows.mapInPandas(home, f"id long, vector {kind}, copies long, homes array<int>")
    placed = settle(placed.withColumn("shard", F.explode("homes")))
    # One row for each centre at most.
    sizes = F.broadcast(settle(placed.groupBy("shard").agg(F.when(F.count(F.lit(1)) > 2 * BLOCK, F.ceil(
        F.count(F.lit(1)) / BLOCK)).otherwise(1).cast("int").alias("blocks"))))
    placed = placed.join(sizes, "shard").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("block")) | (F.col("blocks") == 1))
    dealt = placed.withColumn("other", F.explode(others)).select(
        "shard", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "vector", "copies",
        "homes", "block", (F.col("other") == (F.col("block") + 1) % F.col("blocks")).alias("own"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["id"].to_numpy()
        return part.assign(near=[ids[x] for x in pruned_graph(unit_rows(part["vector"], width))])

    columns = f"shard int, i int, j int, id long, vector {kind}, copies long, homes array<int>, block int, own boolean, near array<bigint>"
    built = settle(dealt.groupBy("shard", "i", "j").applyInPandas(build, columns))
    united = built.where("own").groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("united"))
    graph = built.join(united, "id").withColumn("near", F.array_union("near", "united")).drop("united")

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id", ignore_index=True)
        ids, units = part["id"].to_numpy(), unit_rows(part["vector"], width)
        links = []
        for near in part["near"]:
            place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            links.append(place[ids[place] == near])
        a, b = range_search(units, links, similarity)
        dims = part["vector"].map(len).to_numpy()
        a, b = a[dims[a] == dims[b]], b[dims[a] == dims[b]]
        # A pair with several common shards counts in the first of them, one within a block only once there.
        homes, shard = np.stack(part["homes"].to_numpy()), part["shard"].iloc[0]
        common = (homes[a][:, :, None] == homes[b][:, None, :]).any(2)
        first = np.where(common, homes[a], np.iinfo(np.int32).max).min(1) == shard
        block, own = part["block"].to_numpy(), part["own"].to_numpy()
        counts = first & ((block[a] != block[b]) | own[a])
        links = np.bincount(a, part["copies"].to_numpy()[b] * counts, len(ids))
        return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "least": smallest_reached(ids, a, b)})

    return settle(graph.groupBy("shard", "i", "j").applyInPandas(search, "id long, links long, least long"))


def _recall(rows: DataFrame, found: DataFrame, total: int, width: int, similarity: float) -> float:
    """The share of links found, over a sample of the vectors that is compared with all of them."""
    # A sample by hash holds AUDITED vectors or a few more or less, however many there are.
    share = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, AUDITED / total))
    asked = rows.where(share).toPandas()
    if asked.empty:
        return 1.0
    ids, units, dims = asked["id"].to_numpy(), unit_rows(asked["vector"], width), asked["vector"].map(len).to_numpy()

    def count(batches):
        links = np.zeros(len(ids), np.int64)
        for batch in batches:
            near = units @ unit_rows(batch["vector"], width).T >= similarity
            near &= (dims[:, None] == batch["vector"].map(len).to_numpy()) & (ids[:, None] != batch["id"].to_numpy())
            links += near @ batch["copies"].to_numpy()
        yield pd.DataFrame({"id": ids, "links": links})[links > 0]

    true = rows.mapInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("true"))
    both = true.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id")
    return both.agg(F.avg(F.col("links") / F.col("true"))).first()[0] or 1.0


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", similarity: float = 0.9,
                 overlap: int = 3, recall: float = 0.99) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Two vectors are linked when their cosine is at least ``similarity`` (0.75 or more, in double
    precision). ``n_links`` counts the others linked directly, ``component_id`` is the smallest id
    that links lead to, and the vector with that id is ``kept``. Equal vectors are searched once.

    Vectors that are null, empty, zero or not finite have no links, nor do vectors of unlike length
    among each other. Rows without an id are left out, and rows that repeat an id are one vector.
    """
    source = vectors.select(vectors[f"`{vec_id}`"].cast("long").alias("id"), vectors[f"`{vector}`"].alias("vector"))
    source = settle(source.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")))
    good = source.where(usable(F.col("vector")))
    rows = settle(good.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "vector", "copies"))
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    members = source.select("id", F.col("id").alias("first"), F.lit(1).cast("long").alias("copies"))
    if facts["n"]:
        members = good.join(rows.withColumnRenamed("id", "first"), ["vector"]).select("id", "first", "copies").unionByName(
            members.join(good.select("id"), "id", "left_anti"))
        share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / facts["n"]))
        sample = rows.where(share).select("vector").toPandas()["vector"]
        centres = cluster_centres(unit_rows(sample, facts["width"]), min(CENTRES, -(-facts["n"] // SHARD)))
        while True:
            found = _search(rows, centres, facts["width"], overlap, similarity)
            if overlap >= len(centres) or _recall(rows, found, facts["n"], facts["width"], similarity) >= recall:
                break
            overlap *= 2
        groups = components(found.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")))
        links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
        members = settle(members).join(settle(links.withColumnRenamed("id", "first")), ["first"], "left")
    else:
        members = members.select("*", F.lit(0).alias("links"), F.lit(None).alias("component"))
    component = F.coalesce("component", "first").cast("long")
    return members.select(F.col("id").alias("vec_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
                          component.alias("component_id"), (F.col("id") == component).alias("kept"))
