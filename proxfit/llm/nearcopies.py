"""Near-duplicate documents by order min-hash, verified by banded alignment.

A document's shingles of five words are labelled with their occurrence number, so that repeats
count. For each of ``sketches`` hash functions the ``kept`` shingles with the smallest hashes are
taken and left in text order (Marçais et al., "Locality-sensitive hashing for the edit distance",
2019). Two documents become candidates when one such sketch is equal, which needs the same
shingles in the same order, and when their marks, which count words, allow it. Documents that
candidates connect are brought together once and aligned word by word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import ne

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxfit.llm.chunks import worker_value
from proxfit.llm.frames import stored
from proxfit.llm.groups import components

WORD = re.compile(r"\w+")
SHINGLE = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1024  # texts of one sketch that are compared with as many others in one step
TEXTS = 256  # whole texts that are aligned with as many others in one step
MARK_BITS = 512
FINE = 3  # how often the bins of a mark are doubled where whole texts are at hand


def words(text: str) -> list[str]:
    """The lower-cased words of ``text``, one for each match of ``WORD`` in it."""
    low = text.lower()
    return WORD.findall(low) if len(low) == len(text) else [w.lower() for w in WORD.findall(text)]


def word_hashes(text: str) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The hash of every run of ``size`` words; of all words together where there are fewer."""
    n = len(hashes)
    size = min(size, n)
    out = np.zeros(n - size + 1 if n else 0, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : n - size + 1 + i]) * MIX
        out ^= out >> np.uint64(29)
    return out


def numbered(found: np.ndarray) -> np.ndarray:
    """``found`` with repeats told apart by their occurrence number; the first occurrence keeps its hash."""
    by = np.argsort(found, kind="stable")
    same = np.concatenate([[False], found[by][1:] == found[by][:-1]])
    if not same.any():
        return found
    at = np.arange(len(by))
    occurrence = np.empty(len(by), np.uint64)
    occurrence[by] = at - np.maximum.accumulate(np.where(same, 0, at))
    return found ^ occurrence * MIX


def order_sketch(found: np.ndarray, sketches: int, kept: int) -> np.ndarray:
    """The sketch of a document's shingles for each hash function, as one number each."""
    found = numbered(found)
    short = (found ^ found >> np.uint64(32)).astype(np.uint32)
    seeds = worker_value(f"sketch seeds {sketches}", lambda: np.random.default_rng(5).integers(
        1, 1 << 32, (2, sketches, 1), dtype=np.uint32) | np.uint32(1))
    kept = min(kept, len(found))
    least = np.empty((sketches, kept), np.int64)
    step = max(1, (1 << 14) // len(found))  # hash functions at a time, so that the ranks stay in the cache
    for i in range(0, sketches, step):
        ranked = short * seeds[0, i : i + step]
        ranked ^= ranked >> np.uint32(15)
        ranked *= seeds[1, i : i + step]
        for k in range(kept):
            least[i : i + step, k] = lowest = ranked.argmin(1)
            ranked[np.arange(len(ranked)), lowest] = np.iinfo(np.uint32).max
    least.sort(axis=1)
    out = np.arange(1, sketches + 1, dtype=np.uint64) * MIX
    for i in range(kept):
        out = (out ^ found[least[:, i]]) * MIX
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def levels(size: int, similarity: float) -> range:
    """The length classes in which a text of ``size`` words meets all that can be near and are not shorter."""
    return range(size.bit_length(), int(size / similarity + 1e-9).bit_length() + 1)


def halvings(level: np.ndarray | int, fine: int = 0) -> np.ndarray:
    """How often the words of a length class are halved for their mark, which leaves at most half as many as there are bins."""
    return np.maximum(level - 8 - fine, 0)


def mark(named: np.ndarray, level: int, fine: int = 0) -> bytes:
    """Which of the 512 bins, doubled ``fine`` times, hold an odd number of the text's ``named`` words; long texts use a share of them."""
    mixed = (named ^ named >> np.uint64(29)) * MIX
    mixed = mixed[mixed >> np.uint64(9) & np.uint64((1 << int(halvings(level, fine))) - 1) == 0] >> np.uint64(55 - fine)
    return np.packbits(np.bincount(mixed.astype(np.int64), minlength=MARK_BITS << fine) & 1).tobytes()


def most_apart(sizes: np.ndarray, level: np.ndarray, similarity: float, fine: int = 0) -> np.ndarray:
    """The most bits by which the marks of two near texts differ; ``sizes`` are those of the longer ones.

    An edit changes two bits at most. Where only a share of the words is used, chance has a part in
    it, and the bound is four standard deviations above what the largest number of edits gives.
    """
    share = 0.5 ** halvings(level, fine)
    bits = 2 * np.floor((1 - similarity) * sizes + 1e-9) * share
    return bits + np.where(share < 1, 2 * np.sqrt(bits), 0)


def edit_distance(a: list[str], b: list[str], limit: int) -> int:
    """The number of words to insert, delete or replace to turn ``a`` into ``b``; ``limit + 1`` if more.

    Only cells at most ``limit`` off the diagonal are computed, one bit each (Hyyrö, "A bit-vector
    algorithm for computing Levenshtein and Damerau edit distances", 2003).
    """
    if len(a) < len(b):
        a, b = b, a
    n, m = len(a), len(b)
    if n - m > limit or n - sum((Counter(a) & Counter(b)).values()) > limit:
        return limit + 1
    band = min(limit, n)
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    # Bit r of a column's vectors stands for row j - band + r, so they move down a row each column.
    top = 1 << 2 * band
    full = 2 * top - 1
    up, down, distance = full ^ ((1 << band) - 1), 0, band
    edge = top >> 1
    for j, word in enumerate(b):
        match = (places.get(word, 0) << band >> j) & full
        diagonal = (((match & up) + up) ^ up | match | down) & full
        right, left = down | full & ~(diagonal | up), diagonal & up
        if j < n - band:  # follow the band's lower edge down to the last row
            distance += not diagonal & top
        else:  # then go along the last row
            distance += bool(right & edge) - bool(left & edge)
            edge >>= 1
        up, down = left | full & ~(diagonal >> 1 | right), diagonal >> 1 & right
    return min(distance, limit + 1)


def shifted_once(a: list[str], b: list[str]) -> int:
    """The changes in the best alignment that moves the shorter text once: never less than the edit distance."""
    if len(a) < len(b):
        a, b = b, a
    longer = len(a) - len(b)
    before = np.cumsum([0, *map(ne, a, b)])
    after = np.cumsum([0, *map(ne, a[longer:], b)])
    return longer + int((before + after[-1] - after).min())


def sketch_table(docs: DataFrame, sketches: int, kept: int, similarity: float) -> DataFrame:
    """(id, print, size, keys, marks) of ``docs`` (id, text): a hash of the word sequence, its length, sketches and marks."""
    marks_type = pa.list_(pa.struct([("level", pa.int32()), ("bits", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, sizes, keys, marks = [], [], [], []
            for text in batch.column("text"):
                hashes = word_hashes(text.as_py())
                prints.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                sizes.append(len(hashes))
                keys.append(order_sketch(shingles(hashes), sketches, kept) if len(hashes) else [])
                named = numbered(hashes) if len(hashes) else hashes
                marks.append([{"level": i, "bits": mark(named, i)} for i in levels(len(hashes), similarity)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(marks, marks_type)], names=["id", "print", "size", "keys", "marks"])

    return docs.mapInArrow(run, "id bigint, print binary, size bigint, keys array<bigint>, marks array<struct<level: int, bits: binary>>")


def meeting_texts(texts: DataFrame) -> DataFrame:
    """(cell, inner, block, id, size, level, bits): the ``texts`` (id, size, keys, marks) that share a sketch and a length class.

    The texts of a sketch are dealt into blocks. A cell holds one block (``inner``) or two, so any
    two texts of a sketch meet in one cell, and no cell is larger than two blocks.
    """
    keyed = texts.select("id", F.explode("marks.level").alias("level"), F.array_distinct("keys").alias("keys"))
    keyed = keyed.select("id", "level", F.explode("keys").alias("key"))
    same = Window.partitionBy("key", "level")
    held = keyed.withColumns({"place": F.row_number().over(same.orderBy("id")), "n": F.count(F.lit(1)).over(same)}).where("n > 1")
    held = held.withColumn("block", F.expr(f"int((place - 1) div {BLOCK})"))
    held = held.withColumn("other", F.explode(F.expr(f"sequence(0, int((n - 1) div {BLOCK}))")))
    cells = held.select("id", "level", "block", (F.col("block") == F.col("other")).alias("inner"), F.xxhash64(
        "key", "level", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    marks = texts.select("id", "size", F.explode("marks").alias("m")).select("id", "size", "m.*")
    return cells.join(marks, ["id", "level"])


def can_be_near(a: np.ndarray, b: np.ndarray, apart: np.ndarray, level: np.ndarray | int, similarity: float, fine: int = 0) -> np.ndarray:
    """Whether texts of ``a`` and ``b`` words whose marks differ by ``apart`` bits can be near."""
    longer = np.maximum(a, b)
    return (apart <= most_apart(longer, level, similarity, fine)) & (np.minimum(a, b) >= similarity * longer - 1e-9)


def fewest_edits(a: np.ndarray, b: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The least number of edits between texts of ``a`` and ``b`` words whose marks, made of all words, differ by ``apart`` bits.

    An edit either replaces a word, which changes two bits at most, or changes the length by one and one bit at most.
    """
    return (apart + np.abs(a - b)) / 2


def bits_apart(bits: np.ndarray) -> np.ndarray:
    """By how many bits each two rows of ``bits`` differ."""
    signs = np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    return (signs.shape[1] - signs @ signs.T) / 2


def connected(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` pairs that connect the numbers below ``n`` as the pairs ``i`` and ``j`` do: each with the least it leads to."""
    part = np.arange(n)
    while (part[i] != part[j]).any():
        ends = part[i], part[j]
        np.minimum.at(part, np.maximum(*ends), np.minimum(*ends))
        while (part[part] != part).any():
            part = part[part]
    own = np.nonzero(part != np.arange(n))[0]
    return own, part[own]


def alike(cell: np.ndarray, size: np.ndarray, level: np.ndarray, bits: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows of one ``cell`` (sorted) that can be near."""
    starts = np.nonzero(np.diff(cell, prepend=cell[0] - 1))[0]
    ends = np.append(starts[1:], len(cell))
    small = ends - starts <= 32
    end = np.repeat(np.where(small, ends, 0), ends - starts)
    left, step = np.arange(len(cell)), 1
    while len(left := left[left + step < end[left]]):  # every row with the one ``step`` places on
        right = left + step
        apart = np.bitwise_count(bits[left] ^ bits[right]).sum(1, dtype=np.int64)
        near = can_be_near(size[left], size[right], apart, level[left], similarity)
        yield left[near], right[near]
        step += 1
    for lo, hi in zip(starts[~small], ends[~small]):
        own = size[lo:hi]
        i, j = np.nonzero(np.triu(can_be_near(own[:, None], own, bits_apart(bits[lo:hi]), level[lo], similarity), 1))
        yield lo + i, lo + j


def closest_pairs(met: DataFrame, most: int, similarity: float) -> DataFrame:
    """(a, b): the texts of a cell that can be near, as pairs.

    Where these are more than ``most`` for each text, fewer pairs stand for them, which connect the same texts.
    """
    def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            cell = batch.column("cell").to_numpy()
            cut = int(np.argmax(cell == cell[-1]))
            if cut or held and held[0].column("cell")[0].as_py() != cell[0]:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            if not len(table):
                continue
            cell, ids, block, inner, size, level = (table.column(c).to_numpy() for c in ("cell", "id", "block", "inner", "size", "level"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
            found = [(ids[:0], ids[:0])]
            for i, j in alike(cell, size, level, bits, similarity):
                ok = inner[i] | (block[i] != block[j])
                i, j = i[ok], j[ok]
                found.append((i, j) if len(i) <= most * len(ids) else connected(i, j, len(ids)))
            i, j = map(np.concatenate, zip(*found))
            if len(i) > most * len(ids):
                i, j = connected(i, j, len(ids))
            pairs = np.unique(np.stack([np.maximum(ids[i], ids[j]), np.minimum(ids[i], ids[j])]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    cells = met.select("cell", "id", "block", "inner", "size", "level", "bits").repartition("cell").sortWithinPartitions("cell", "id")
    return cells.mapInArrow(run, "a bigint, b bigint")


def gathered(source: DataFrame, groups: DataFrame) -> DataFrame:
    """(component, lo, hi, id, block, text): the texts of each group of ``groups`` (id, component) in cells of one or two blocks.

    Any two texts of a group meet in one cell. Only groups of more than ``TEXTS`` texts have more than one.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TEXTS)
    dealt = groups.join(F.broadcast(sizes), "component", "left").withColumn("blocks", F.expr(f"coalesce(int(ceil(n / {TEXTS})), 1)"))
    dealt = dealt.select("id", "component", "blocks", F.expr("int(pmod(xxhash64(id), blocks))").alias("block"))
    # An id that repeats has its smallest text.
    held = dealt.join(source, "id").groupBy("id", "component", "blocks", "block").agg(F.min("text").alias("text"))
    held = held.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return held.select("component", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "id", "block", "text")


def near_links(cells: DataFrame, similarity: float) -> DataFrame:
    """(a, b): near texts of the ``cells`` of :func:`gathered`, as links that connect all that are near.

    The texts whose marks are closest are aligned first, and those that links join already are not aligned.
    Where many alignments fail, the distances of all texts to one of them rule out others: two texts
    differ by no less than their distances to a third do.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, block = table.column("id").to_pylist(), table.column("block").to_numpy()
        inner = table.column("lo")[0] == table.column("hi")[0]
        texts = [words(t) for t in table.column("text").to_pylist()]
        size, part, links = np.array([len(t) for t in texts]), list(range(len(ids))), []
        members, failed, pivots = {i: [i] for i in part}, 0, []
        reach = int(3 * (1 - similarity) * size.max()) + 1  # distances to pivots are cut there, which keeps the bound valid
        ranges = [levels(int(n), similarity) for n in size]
        marked = [numbered(np.fromiter(map(xxhash.xxh64_intdigest, t), np.uint64, len(t))) for t in texts]
        for level in sorted({i for r in ranges for i in r}):
            own = np.array([i for i, r in enumerate(ranges) if level in r])
            bits = np.frombuffer(b"".join(mark(marked[i], level, FINE) for i in own), np.uint64).reshape(len(own), -1)
            apart, n = bits_apart(bits), size[own]
            near = can_be_near(n[:, None], n, apart, level, similarity, FINE)
            if not halvings(level, FINE):
                near &= fewest_edits(n[:, None], n, apart) <= (1 - similarity) * np.maximum(n[:, None], n) + 1e-9
            if not inner:
                near &= block[own][:, None] != block[own]
            i, j = np.nonzero(np.triu(near, 1))
            order = np.argsort(apart[i, j], kind="stable")
            for x, y in zip(own[i[order]].tolist(), own[j[order]].tolist()):
                if part[x] == part[y]:
                    continue
                limit = int((1 - similarity) * max(size[x], size[y]) + 1e-9)
                if any(abs(far[x] - far[y]) > limit for far in pivots):
                    continue
                # The first is far quicker, and where it is small enough the distance is as well.
                if shifted_once(texts[x], texts[y]) <= limit or edit_distance(texts[x], texts[y], limit) <= limit:
                    links.append((ids[x], ids[y]))
                    less, more = sorted((part[x], part[y]), key=lambda p: len(members[p]))
                    for z in members[less]:
                        part[z] = more
                    members[more] += members.pop(less)
                    continue
                failed += 1
                if failed % (2 * len(ids)) == 0:
                    pivot = texts[max(x, y, key=lambda z: len(members[part[z]]))]
                    pivots.append([edit_distance(t, pivot, reach) for t in texts])
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # The number of partitions is fixed, as comparing texts takes far longer than their size suggests.
    parts, cell = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["component", "lo", "hi"]
    return cells.repartition(parts, *cell).groupBy(*cell).applyInArrow(run, "a bigint, b bigint")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                sketches: int = 128, kept: int = 2) -> DataFrame:
    """(doc_id, group_id, kept) for every document: its group of near copies and whether it is the one that stays.

    Two documents are near copies when at most ``1 - similarity`` of the longer one's words must be
    inserted, deleted or replaced to make them equal; case and punctuation do not count. Groups are
    the connected components of these links, named by their smallest ``doc_id``, which stays.

    Copies are found by equal sketches, which is a matter of chance: with the default ``sketches``
    and ``kept``, texts of 400 words with 19 % of them replaced in scattered places share a sketch in
    more than 95 of 100 cases, and those with fewer edits more often.

    Documents with equal words are one text from the start. Texts that share a sketch and can be near
    by their marks are connected, and all texts so connected are compared with each other, also
    those without a common sketch.

    Rows without an id are left out. Rows that repeat an id are one document, by their first text.
    Null and empty texts, and those without a word, are copies of each other.
    """
    source = docs.select(docs[f"`{doc_id}`"].cast("long").alias("id"), F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    source = source.where(F.col("id").isNotNull())
    sketched = stored(sketch_table(source, sketches, kept, similarity))
    first = sketched.groupBy("print").agg(F.min("id").alias("text_id"))
    member = stored(sketched.select("id", "print").join(first, ["print"]).groupBy("id").agg(F.min("text_id").alias("text_id")))
    own = member.where(F.col("id") == F.col("text_id")).select("id")
    met = meeting_texts(sketched.join(own, "id", "left_semi"))
    candidates = components(closest_pairs(met, 1, similarity))
    joined = components(near_links(gathered(source, candidates), similarity)).withColumnRenamed("id", "text_id")
    grouped = member.join(joined, ["text_id"], "left").withColumn("group_id", F.coalesce("component", "text_id"))
    return grouped.select(F.col("id").alias("doc_id"), "group_id", (F.col("id") == F.col("group_id")).alias("kept"))
