"""Corpus operators against brute force, the tokenizers library and exact round trips, on small made-up rows."""

import inspect
import os
import zlib

import numpy as np
import pytest

import proxfit
from proxfit.llm import automaton, language, lines, nearcopies, neighbours, packing, passages, tokenfile, urls, vectorgraph
from proxfit.llm.groups import components

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefghijklmnop"), 6)) for _ in range(3000)]


@pytest.fixture(scope="module", autouse=True)
def _code_on_workers():
    proxfit.ship_to_executors()


def prose(n: int) -> list[str]:
    return list(RNG.choice(WORDS, n))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    """Odd texts: null, empty, blank, repeated, very long, accents, marks of added tokens; columns with clashing names."""
    held = [None, "", " \n\t ", "same text", "same text", "naïve café 東京 🙂", "a <unk> b</s>", " ".join(prose(30_000)),
            "x" * 5000, "Mixed CASE, and punctuation... ok?\n\nnew  line", " odd spaces\r\n"]
    rows = [(i, t, "left", 1) for i, t in enumerate(held)]
    return held, spark.createDataFrame(rows, "doc_id long, text string, row string, id int")


def library_ids(name: str, held: list) -> list[np.ndarray]:
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer(name))
    model.no_truncation()
    model.no_padding()
    return [np.array(e.ids, "<u4") for e in model.encode_batch([t or "" for t in held], add_special_tokens=False)]


def test_automaton_encodes_and_decodes_as_the_library(texts):
    from tokenizers import Tokenizer

    held, docs = texts
    name = "word_bpe_49k.json"
    got = {r["row"]["doc_id"]: r for r in automaton.encode_and_decode(docs, tokenizer(name)).collect()}
    model = Tokenizer.from_file(tokenizer(name))
    for i, ids in enumerate(library_ids(name, held)):
        assert bytes(got[i]["ids"]) == ids.tobytes() and got[i]["n_tokens"] == len(ids)
        assert got[i]["decoded"] == model.decode(ids.tolist(), skip_special_tokens=False)
    assert automaton.encode_and_decode(docs.limit(0), tokenizer(name)).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [5] * 1000, [0, 2**32 - 1] * 300, list(range(700)) + [4_000_000_000]])
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (tokenfile.unpack(tokenfile.pack(ids)) == ids).all()


def test_token_file_holds_every_document_in_order(spark, texts, tmp_path):
    held, docs = texts
    tokenfile.write_tokens(docs, tokenizer("word_bpe_49k.json"), str(tmp_path / "ids"))
    got, start = {r["doc_id"]: r for r in tokenfile.read_tokens(spark, str(tmp_path / "ids")).collect()}, 0
    for i, ids in enumerate(library_ids("word_bpe_49k.json", held)):
        ids = np.append(ids, 1).astype("<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_sequences_hold_each_token_once_without_gaps(texts):
    held, docs = texts
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), length=256).select(
        "row.doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset").toPandas()
    for i, ids in enumerate(library_ids("byte_bpe_50k.json", held)):
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        assert b"".join(map(bytes, own["ids"])) == np.append(ids, 1).astype("<u4").tobytes()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        ends = own["length"].cumsum().to_numpy()
        assert (own["offset"].to_numpy()[1:] == ends[:-1]).all() and own["offset"].iloc[0] == 0
        assert ends[-1] == 256 or ends[-1] & (ends[-1] - 1) == 0


def test_hilbert_neighbours_touch():
    points = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    order = points[np.argsort(packing.hilbert_key(points, bits=3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("batches", [1, 5])
def test_common_lines_go_and_others_stay(spark, batches):
    held = [f"own {i}\n  Shared LINE\t\nshared line\n\nend {i % 6}" for i in range(12)] + [None, "", "Shared line"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(held)], "doc_id long, text string, row string")
    got = {r["row"]["doc_id"]: r for r in lines.drop_common_lines(docs, min_docs=10, batches=batches).collect()}
    for i in range(12):
        assert (got[i]["kept_text"], got[i]["n_lines"], got[i]["n_dropped"]) == (f"own {i}\n\nend {i % 6}", 5, 2)
    assert [(got[i]["kept_text"], got[i]["n_lines"], got[i]["n_dropped"]) for i in (12, 13, 14)] == [("", 1, 0), ("", 1, 0), ("", 1, 1)]


def test_edit_distance_equals_the_full_table():
    for _ in range(300):
        a, b = (list(RNG.choice(list("abc"), RNG.integers(0, 14))) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        table[:, 0], table[0] = range(len(a) + 1), range(len(b) + 1)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = min(table[i, j] + (a[i] != b[j]), table[i, j + 1] + 1, table[i + 1, j] + 1)
        limit = int(RNG.integers(0, 15))
        assert nearcopies.edit_distance(a, b, limit) == min(table[-1, -1], limit + 1)
        assert nearcopies.shifted_once(a, b) >= table[-1, -1]
    a = prose(50)
    assert nearcopies.shifted_once(a, ["new", *a[1:20], *a[23:]]) == 4


def test_near_copies_are_grouped_and_others_left_alone(spark):
    base, other = prose(200), prose(200)
    edited = base.copy()
    edited[50] = edited[120] = "changed"
    shuffled = [w for i in range(0, 200, 4) for w in base[196 - i : 200 - i]]  # same words in another order
    held = [" ".join(base), " ".join(base).upper() + "!", " ".join(edited), " ".join(other), " ".join(shuffled), None, "", "..."]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(held)] + [(3, held[3]), (None, "x")], "doc_id long, text string")
    got = {r["doc_id"]: (r["group_id"], r["kept"]) for r in nearcopies.near_copies(docs).collect()}
    assert got == {0: (0, True), 1: (0, False), 2: (0, False), 3: (3, True), 4: (4, True), 5: (5, True), 6: (5, False), 7: (5, False)}
    assert nearcopies.near_copies(docs.limit(0)).count() == 0


def test_shared_passages_are_found_and_cut_once(spark):
    passage = prose(60)
    held = [" ".join(prose(80) + passage + prose(80)), " ".join(prose(30) + passage + prose(10)), " ".join(prose(300)),
            " ".join(prose(40) + passage[:30] + prose(40)), None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(held)], "doc_id long, text string, spans int")
    found = passages.repeated_passages(docs)
    assert [(r["doc_id"], r["first_doc_id"], held[1][r["start"] : r["end"]]) for r in found.collect()] == [(1, 0, " ".join(passage))]
    kept = {r["row"]["doc_id"]: r["kept_text"] for r in passages.cut_passages(docs, found).collect()}
    assert kept == dict(enumerate(held)) | {1: held[1].replace(" ".join(passage), "")}


@pytest.mark.parametrize("share", [0.1, 0.15, 0.19])
def test_copies_share_a_sketch_up_to_the_edit_limit(share):
    defaults = inspect.signature(nearcopies.near_copies).parameters
    met = 0
    for _ in range(100):
        base = prose(400)
        edited = base.copy()
        for i in RNG.choice(400, int(400 * share), replace=False):
            edited[i] = str(RNG.integers(1 << 40))
        a, b = (nearcopies.order_sketch(nearcopies.shingles(nearcopies.word_hashes(" ".join(x))), defaults["sketches"].default,
                                        defaults["kept"].default) for x in (base, edited))
        met += bool(np.isin(a, b).any())
    assert met >= 95


@pytest.mark.parametrize("words", [40, 200, 300, 3000])
def test_marks_of_near_texts_stay_within_the_bound(words):
    for share in (0.05, 0.2):
        for _ in range(100):
            base = list(RNG.choice(WORDS[:500], words))
            edited = base.copy()
            for i in RNG.choice(words, int(words * share), replace=False):
                edited[i] = str(RNG.integers(1 << 40))
            level = nearcopies.levels(words, 0.8)[-1]
            a, b = (np.frombuffer(nearcopies.mark(nearcopies.numbered(nearcopies.word_hashes(" ".join(x))), level), np.uint64) for x in (base, edited))
            assert np.bitwise_count(a ^ b).sum() <= nearcopies.most_apart(np.array([words]), np.array([level]), 0.8)[0]


def test_texts_of_a_sketch_meet_across_blocks(spark, monkeypatch):
    """The closest pairs are those of a brute-force comparison, also where a sketch has more texts than a block."""
    monkeypatch.setattr(nearcopies, "BLOCK", 40)
    base = prose(120)
    held = [base[:40] + prose(80) for _ in range(130)]  # one common opening, no copies
    near = {(i + 60, i) for i in range(0, 50, 5)}
    for a, b in near:
        held[a] = held[b][:100] + prose(20)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(held)], "id long, text string")
    met = nearcopies.meeting_texts(nearcopies.sketch_table(docs, 128, 2, 0.8)).selectExpr("*", "id AS part")
    got = {(r["a"], r["b"]) for r in nearcopies.closest_pairs(met, 1000, 0.8).collect()}
    assert near <= got and all(a > b for a, b in got)
    docs = docs.selectExpr("id AS doc_id", "text", "1 AS part", "'x' AS keys")  # names that the operator uses itself
    groups = {r["doc_id"]: r["group_id"] for r in nearcopies.near_copies(docs).collect()}
    assert groups == {i: i for i in range(130)} | dict(near)


@pytest.mark.parametrize("block", [25, 256])
def test_links_of_a_crowded_group_equal_brute_force(spark, monkeypatch, block):
    """Near texts are connected by few links, not by all pairs, also where a group has more texts than a block."""
    monkeypatch.setattr(nearcopies, "TEXTS", block)
    base = prose(120)
    held = [base[:70] + prose(50) for _ in range(60)] + [[w if RNG.random() > 0.03 else "new" for w in base] for _ in range(60)]
    source = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(held)], "id long, text string")
    links = [tuple(r) for r in nearcopies.near_links(nearcopies.gathered(source, source.selectExpr("id", "0L AS component")), 0.8).collect()]
    assert all(nearcopies.edit_distance(held[a], held[b], 24) <= 24 for a, b in links)
    near = np.array([(i, j) for i in range(120) for j in range(i) if nearcopies.edit_distance(held[i], held[j], 24) <= 24]).T
    want, got = (nearcopies.connected(*ends, 120) for ends in (near, np.array(links).T))
    assert np.array_equal(want, got) and len(links) < (120 if block > 120 else len(near[0]))


def test_texts_of_unlike_length_are_ruled_out_by_their_marks(spark):
    """Marks allow texts that are too many edits apart; with the lengths they rule those out, and never a near text."""
    base = prose(120)
    insert = lambda n: [w for i, x in enumerate(base) for w in [x, *[str(RNG.integers(1 << 40)) for _ in range(n * (i + 1) // 120 - n * i // 120)]]]
    held = [insert(n) for n in (0, 5, 12, 20, 26, 29, 29, 32, 40, 55)] + [[], ["one"], ["one", "two"]]
    size, level = np.array([len(t) for t in held]), 7
    marks = [nearcopies.mark(nearcopies.numbered(nearcopies.word_hashes(" ".join(t))), level, nearcopies.FINE) for t in held]
    apart = nearcopies.bits_apart(np.frombuffer(b"".join(marks), np.uint64).reshape(len(held), -1))
    fewest = nearcopies.fewest_edits(size[:, None], size, apart)
    edits = np.array([[nearcopies.edit_distance(a, b, 200) for b in held] for a in held])
    limit = (0.2 * np.maximum(size[:, None], size) + 1e-9).astype(int)
    assert (fewest <= edits).all()
    allowed = nearcopies.can_be_near(size[:, None], size, apart, level, 0.8, nearcopies.FINE)
    assert (allowed & (edits > limit) & (fewest > limit)).any()
    source = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(held[:10])], "id long, text string")
    links = nearcopies.near_links(nearcopies.gathered(source, source.selectExpr("id", "0L AS component")), 0.8).collect()
    want, got = (nearcopies.connected(*ends, 10) for ends in (np.nonzero((edits <= limit)[:10, :10]), np.array([tuple(r) for r in links]).T))
    assert np.array_equal(want, got)


def test_copies_of_one_original_are_one_group(spark):
    base = prose(300)
    held = [[w if RNG.random() > 0.12 else str(RNG.integers(1 << 40)) for w in base] for _ in range(40)]
    held.insert(20, base)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(held)], "doc_id long, text string")
    sketches = [set(nearcopies.order_sketch(nearcopies.shingles(nearcopies.word_hashes(" ".join(t))), 24, 3)) for t in held]
    near = [nearcopies.edit_distance(t, base, 60) <= 60 and bool(s & sketches[20]) for t, s in zip(held, sketches)]
    got = {r["doc_id"]: r["group_id"] for r in nearcopies.near_copies(docs, sketches=24, kept=3).collect()}
    assert sum(near) > 15 and {got[i] for i, n in enumerate(near) if n} == {got[20]}


def test_passages_are_found_where_the_first_document_has_only_a_part(spark):
    rows, want = [], set()
    for i in range(0, 90, 3):
        passage = prose(50)
        rows += [(i, " ".join(prose(60) + passage[:45] + prose(60)))] + [(i + j, " ".join(prose(60) + passage + prose(60))) for j in (1, 2)]
        want.add((i + 2, i + 1, " ".join(passage)))
    texts = dict(rows)
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["first_doc_id"], texts[r["doc_id"]][r["start"] : r["end"]]) for r in found.collect()} == want


@pytest.mark.parametrize("edit", ["none", "insert", "delete", "replace"])
def test_passages_with_one_edited_word_are_found(spark, edit):
    rows = []
    for i in range(0, 400, 2):
        passage, at = prose(54), int(RNG.integers(5, 49))
        new = {"none": passage[at : at + 1], "insert": ["new", passage[at]], "delete": [], "replace": ["new"]}[edit]
        rows += [(i, " ".join(prose(60) + passage + prose(60))), (i + 1, " ".join(prose(30) + passage[:at] + new + passage[at + 1 :] + prose(90)))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {(r["doc_id"], r["first_doc_id"]) for r in found.collect()}
    assert got <= {(i + 1, i) for i in range(0, 400, 2)} and len(got) >= (200 if edit == "none" else 196)


def test_equal_words_are_found_beside_edited_ones():
    words = prose(95)
    edited = [w if i < 57 or i % 8 else "changed" for i, w in enumerate(words)]
    found, other = (nearcopies.shingles(nearcopies.word_hashes(" ".join(x))) for x in (words, edited))
    (first, last), = passages.shared_runs(found, other, 50, 0.8)
    assert first == 0 and last >= 55 and np.isin(found[: last - 3], other).mean() >= 0.8


def test_longest_stretches_equal_brute_force():
    for _ in range(200):
        at = np.nonzero(RNG.random(40) < 0.75)[0]
        reach = [(j - i, i, j) for n, i in enumerate(at) for m, j in enumerate(at[n:], 1) if j - i >= 9 and m >= 0.8 * (j - i + 1) - 1e-9]
        got = list(passages.longest_stretches(at, 10, 0.8))
        assert (got[0][1] - got[0][0] if got else None) == (max(reach)[0] if reach else None)
        assert all((j - i, i, j) in reach for i, j in got)


def odd_vectors(spark):
    rows = RNG.normal(size=(1500, 12))
    rows[100:160] = rows[100] + 0.05 * RNG.normal(size=(60, 12))
    rows[200:210] = rows[200]
    held = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, []), (2005, [1.0, 2.0])]
    return rows, spark.createDataFrame(held + odd + held[:3], "vec_id long, embedding array<double>")


def test_range_search_finds_every_linked_vector(spark):
    rows, frame = odd_vectors(spark)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    np.fill_diagonal(links, False)
    got = {r["vec_id"]: r for r in vectorgraph.near_vectors(frame).collect()}
    assert len(got) == 1506 and all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(2000, 2006))
    found, true = np.array([got[i]["n_links"] for i in range(1500)]), links.sum(1)
    assert (found <= true).all() and found.sum() >= 0.99 * true.sum()
    assert {got[i]["component_id"] for i in range(200, 210)} == {got[200]["component_id"]}
    assert vectorgraph.near_vectors(frame.limit(0)).count() == 0


def test_graph_search_in_one_shard_is_exact():
    units = RNG.normal(size=(400, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    a, b = vectorgraph.range_search(units, vectorgraph.pruned_graph(units), 0.8)
    near = units @ units.T >= 0.8
    np.fill_diagonal(near, False)
    assert len(a) == near.sum() and near[a, b].all()


def test_nearest_neighbours_reach_the_wanted_recall(spark):
    rows, frame = odd_vectors(spark)
    got = neighbours.nearest_neighbours(frame.where("vec_id % 50 = 0"), frame, k=10).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        far = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(len(rows)), far))[:10]
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own["score"], far[own["vec_id"]], rtol=1e-12)
        hits += len(set(best) & set(own["vec_id"]))
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * 300


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_rules_come_before_reputation(spark):
    # Made-up hosts: one with mostly bad pages, one with mostly good ones.
    rows = [(i, f"http://bad.org/{i}", int(i % 20 == 0)) for i in range(200)] + [(i, f"https://good.org/{i}", 1) for i in range(200, 400)]
    rows += [(900, "http://BAD.org/ok/x?y", None), (901, None, None), (902, "no scheme", None), (903, "http://x.bad.org", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good int")
    got = {r["row"]["page_id"]: r for r in urls.judge_urls(pages, [urls.Rule("allow", "bad.org/ok/")]).collect()}
    assert len(got) == 404 and got[1]["verdict"] == "block" and got[300]["verdict"] == "allow"
    assert (got[900]["host"], got[900]["path"], got[900]["rule"], got[900]["verdict"]) == ("bad.org", "/ok/x", "bad.org/ok/", "allow")
    assert (got[901]["host"], got[902]["path"], got[903]["path"]) == ("", "", "")


def test_gradients_of_the_network_equal_finite_differences():
    net = language.new_network(["a", "b"], hidden=3)
    for p in net.parameters():
        p *= 1.5
    data, there, counts = language.stretches([b"some text", b"other words here"])
    truth = np.array([0, 1])
    _, slopes = language.gradients(net, data[:, :20], there[:, :20], truth)
    for p, g in zip(net.parameters(), slopes):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, values = p[at], []
        for step in (0.01, -0.01):
            p[at] = kept + step
            values.append(language.gradients(net, data[:, :20], there[:, :20], truth)[0])
        p[at] = kept
        assert (values[0] - values[1]) / 0.02 == pytest.approx(g[at], rel=0.03, abs=1e-4)


def test_languages_of_unseen_texts_are_told_apart(spark):
    # Two made-up languages with letters of their own and some in common.
    def made(letters):
        return " ".join("".join(RNG.choice(list(letters), 5)) for _ in range(40))

    rows = [(i, made("abcdeé") if i % 2 else made("defghü"), "xx" if i % 2 else "yy") for i in range(120)]
    rows += [(500, None, "xx"), (501, "12 34 !", "yy"), (502, made("abcdeé"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    done = language.identify_languages(docs.select("doc_id", "text"), language.fit_languages(docs.where("doc_id < 80")))
    got = {r["row"]["doc_id"]: r["lang_pred"] for r in done.collect()}
    assert all(got[i] == ("xx" if i % 2 else "yy") for i in range(80, 120))
    assert (got[500], got[501], got[502]) == ("und", "und", "xx")
    assert language.fit_languages(docs.limit(0)) is None


def test_common_lines_query_equals_sql(spark, small):
    import duckdb

    from proxfit.llm import jobs

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small}/documents.parquet')")
    want = sorted(con.execute(jobs.COMMON_LINES_SQL).fetchall())
    assert sorted(map(tuple, jobs.common_lines(spark, small).collect())) == want


def test_documents_whose_passages_are_known_leave_the_search(spark, monkeypatch):
    searched, partners = [], passages._partners
    monkeypatch.setattr(passages, "_partners", lambda held, count: searched.append(held.count()) or partners(held, count))
    shared = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(i, shared) for i in range(1, 5)], "doc_id long, text string")
    assert {r.doc_id for r in passages.repeated_passages(docs).collect()} == {2, 3, 4}
    assert searched == [0]


def test_passages_of_the_first_holder_need_no_table_of_pairs(spark, monkeypatch):
    searched, partners = [], passages._partners
    monkeypatch.setattr(passages, "_partners", lambda held, count: searched.append(held.count()) or partners(held, count))
    shared = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(i, f"{shared} {' '.join(f'own{i}x{j}' for j in range(60))}") for i in range(1, 6)], "doc_id long, text string")
    assert {(r.doc_id, r.first_doc_id) for r in passages.repeated_passages(docs).collect()} == {(i, 1) for i in range(2, 6)}
    assert searched == [0]
