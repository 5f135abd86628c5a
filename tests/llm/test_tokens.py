"""Token operators against the tokenizer libraries and brute force, on small made-up texts with odd white space and marks."""

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import proxfit
from proxfit.llm import alignment, chunks, urls, wordpieces
from proxfit.llm.chunks import library_encoder
from proxfit.llm.negatives import NONE, first_in_windows, first_of_each, hard_negatives

PARTS = [*"abcXYZ .,12\n\t'", "  ", "word", "end.", "é", "ß", "İ.", "Σ", " ", "　", "▁", "﷐", "﷑", "\x1c", "য়.", "́", "東", "🙂",
         "<|endoftext|>", "</w>", "<s>"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", autouse=True)
def _code_on_workers():
    proxfit.ship_to_executors()


@pytest.fixture(scope="module")
def texts():
    mix = random.Random(4)
    made = ["".join(mix.choices(PARTS, k=mix.randrange(14))) for _ in range(1500)]
    long = " ".join(mix.choices([t for t in made if "▁" not in t], k=20_000))
    return [*made, None, "", " ", "x" * 3000, long, long]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_distinct_chunks_give_the_ids_of_the_library(texts, name):
    from tokenizers import Tokenizer

    held = [t or "" for t in texts]
    model, encoder, got = Tokenizer.from_file(tokenizer(name)), library_encoder(tokenizer(name)), []
    model.no_truncation()
    model.no_padding()
    limit, encoder.limit = encoder.limit, 500  # so that chunks are forgotten and met again
    for at in range(0, len(held), 100):
        for _, ids, counts in encoder(pa.array(held[at : at + 100])):
            got += np.split(ids, np.cumsum(counts)[:-1])
    encoder.limit = limit
    assert [x.tolist() for x in got] == [e.ids for e in model.encode_batch(held, add_special_tokens=False)]


def test_marked_words_give_the_ids_of_the_library(spark, texts):
    path = tokenizer("piece_bpe_32k.model")
    model = wordpieces.load_model(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r["row"]["doc_id"]: r for r in wordpieces.encode_and_decode(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = [model.bos_id(), *model.encode(text or ""), model.eos_id()]
        assert bytes(got[i]["ids"]) == np.array(ids, "<u4").tobytes() and got[i]["n_tokens"] == len(ids)
        assert got[i]["decoded"] == model.decode(ids)
    assert wordpieces.encode_and_decode(docs.limit(0), path).count() == 0


def groups_of(text, a_model, b_model):
    """Groups of A and B ids between common ends; none where the tokens do not spell the text."""
    if not text:
        return []
    byte = {c: i for i, c in enumerate(alignment.byte_characters())}
    sides = [(i, bytes(byte[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids], [
        (i, bytes([int(b_model.id_to_piece(i)[1:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
        for i in b_model.encode(text)]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return []
    ends = [{int(end): n + 1 for n, end in enumerate(np.cumsum([len(x) for _, x in side]))} for side in sides]
    found, at = [], [0, 0]
    for end in sorted(ends[0].keys() & ends[1].keys()):
        to = [e[end] for e in ends]
        found.append(tuple([i for i, _ in side[i:j]] for side, i, j in zip(sides, at, to)))
        at = to
    return found


@pytest.mark.parametrize("most_pairs", [10**6, 5])  # with counts as a broadcast, and joined
def test_alignment_equals_brute_force(spark, texts, most_pairs):
    from tokenizers import Tokenizer

    a, b = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    a_model, b_model = Tokenizer.from_file(a), wordpieces.load_model(b)
    a_model.encode_special_tokens = True
    groups = [groups_of(t, a_model, b_model) for t in texts]
    links = [[(x, y) for xs, ys in g for x in xs for y in ys] for g in groups]
    docs_with = Counter(pair for own in links for pair in set(own))
    most = Counter()
    for (x, _), n in docs_with.items():
        most[x] = max(most[x], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(3)
    got = {r["row"]["doc_id"]: r for r in alignment.align_tokens(docs, a, b, most_pairs=most_pairs).collect()}
    for i, (g, own) in enumerate(zip(groups, links)):
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        want = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own),
                sum(docs_with[p] == most[p[0]] for p in own), sum(docs_with[p] for p in own), listed)
        assert tuple(got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) == want


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(6)
    for _ in range(200):
        ends = [np.unique(np.append(rng.integers(1, 40, rng.integers(1, 20)), 40)) for _ in range(2)]
        ids = [rng.integers(0, 99, len(e)).astype(np.uint32) for e in ends]
        whole, _ = alignment.aligned(ids[0], ends[0], ids[1], ends[1])
        parts = []
        for low, high in zip(cuts := [0, *np.sort(rng.integers(0, 41, 4)), 40], cuts[1:]):
            (a, at_a), (b, at_b) = ((i[(e > low) & (e <= high)], e[(e > low) & (e <= high)]) for i, e in zip(ids, ends))
            common = np.intersect1d(at_a, at_b)
            if not len(common):
                parts.append(alignment.Fragment(a, b, None, alignment.NOTHING, alignment.NOTHING))
                continue
            first, last = common[0], common[-1]
            closed, _ = alignment.aligned(a[at_a > first], at_a[at_a > first], b[at_b > first], at_b[at_b > first])
            parts.append(alignment.Fragment(a[at_a <= first], b[at_b <= first], closed, a[at_a > last], b[at_b > last]))
        while len(parts) > 1:
            i = int(rng.integers(0, len(parts) - 1))
            parts[i : i + 2] = [alignment.joined(parts[i], parts[i + 1])]
        assert alignment.whole(parts[0]).tolist() == whole.tolist()


def test_first_scores_of_windows_equal_brute_force():
    """Also with many equal scores, scores that do not count, windows without a score and rows with fewer windows."""
    rng = np.random.default_rng(11)
    for n, spread, k in ((1, 3, 4), (40, 3, 4), (40, 8, 1), (200, 500, 10)):
        scores = np.where(rng.random((30, n)) < 0.2, NONE, rng.integers(-spread, spread, (30, n)))
        scores[0], scores[1] = NONE, NONE + 1
        windows = [[tuple(rng.integers(-spread, spread, 2).tolist()) for _ in range(rng.integers(1, 5))] for _ in scores]
        windows[1] = [(NONE + 1, 2**63 - 1)]

        def first(row, least, most):
            return sorted((c for c in range(n) if row[c] != NONE and least <= row[c] <= most), key=lambda c: (-int(row[c]), c))[:k]

        found, best = first_in_windows(scores, windows, k), first_of_each(scores, k)
        for row, own, marked, top in zip(scores, windows, found, best):
            assert set(np.nonzero(marked)[0].tolist()) == {c for window in own for c in first(row, *window)}
            assert np.nonzero(top)[0].tolist() == sorted(first(row, NONE, 2**63 - 1))


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in np.round(rng.normal(size=4), 1)]) for i in range(120)]
    rows += [(i, 1, [0.5, 0.5, 0.5, 0.5]) for i in range(200, 230)]  # equal rows
    rows += [(300, None, [1.0] * 4), (301, 1, None), (302, 1, [1.0, None, 1.0, 1.0]), (303, 1, [float("nan")] * 4), (305, 2, [1.0]), (310, 2, [1e300, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    got = {tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()}
    whole = [(i, label, [int(x * 256 // 1) for x in v]) for i, label, v in rows
             if label is not None and v is not None and None not in v and all(np.isfinite(v))]
    want = set()
    for anchor, own, v in whole:
        if anchor % 10:
            continue
        scored = sorted((-max(min(sum(x * y for x, y in zip(v, w)), 2**63 - 1), 1 - 2**63), i, label) for i, label, w in whole if i != anchor and len(w) == len(v))
        for s, i, _ in [x for x in scored if x[2] == own][:5]:
            found = [(t, j) for t, j, label in scored if label != own and 30 * -s <= 100 * -t <= 90 * -s][:10]
            want |= {(anchor, i, n + 1, j, -s, -t) for n, (t, j) in enumerate(found)}
    assert got == want
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("good", [[None] * 4, [1, None, None, None], [1, 0, None, 1], [0] * 4])
def test_few_labels_do_not_stop_url_verdicts(spark, good):
    pages = spark.createDataFrame([(i, f"http://h{i}.org/a", g) for i, g in enumerate(good)], "page_id long, url string, good int")
    found = {r["verdict"] for r in urls.judge_urls(pages, [urls.Rule("block", "net/es/")]).collect()}
    assert found <= {"allow", "block"} and (any(g is not None for g in good) or found == {"allow"})


def test_known_chunks_take_little_memory_and_keep_their_ids():
    encoder = chunks.ChunkEncoder(lambda new: chunks.on_end([[zlib.crc32(chunks.spelled(c).encode())] for c in new]), limit=60_000)
    texts = [pa.array([" ".join(f"w{n}x" for n in range(start, start + 50_000))]) for start in (0, 40_000, 80_000, 0)]
    tracemalloc.start()
    try:
        for text in texts:
            [(_, ids, _)] = encoder(text)
            first, *rest = text[0].as_py().split(" ")
            assert ids.tolist() == [zlib.crc32(w.encode()) for w in [first, *(" " + w for w in rest)]]
            del ids, first, rest
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 40 * (len(encoder.young.known) + len(encoder.old.known))


def test_aligned_tokens_are_counted_in_small_runs():
    batch = pa.RecordBatch.from_pydict({"stream": [np.zeros(100_000, "<u4").tobytes()] * 10})
    runs = list(alignment._runs(iter([batch])))
    assert sum(len(rows) for rows, _, _ in runs) == 10
    assert max(len(stream) for _, stream, _ in runs) <= 300_000
