"""Corpus operators against brute force, on small invented rows with nulls, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordinotes.llm import alignment, decontaminate, language, mixing, quality, repeats, shards, simhash, topk, warc
from ordinotes.llm.suffixes import suffix_array

DOCS = "doc_id long, text string, source string, size string"


def words(seed: int, n: int) -> str:
    random.seed(seed)
    return " ".join(random.choice("abcdefghij") + str(random.randint(0, 999)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = words(1, 400)
    texts = [None, "", " \n", "one", long, long, long + " more", long[:900] + "X" + long[900:], words(2, 30), "né " * 200, "a" * 500]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[8], (None, "no id", None, None)], DOCS)


def test_suffix_array_equals_sorting():
    random.seed(5)
    for _ in range(2000):
        text = [random.randint(0, random.choice((0, 1, 3))) for _ in range(random.randint(0, 20))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def without_repeated_strings(rows: list[tuple]) -> list[tuple[str, int, str]]:
    """Id, size and digest of the rest of each text, with every string of 200 bytes counted."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    out = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        out.append((str(doc_id), len(t), hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out)


def test_repeats_equal_brute_force(docs):
    got = [(str(r.doc_id), r.n_bytes, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == without_repeated_strings([(r.doc_id, r.text) for r in docs.collect()])


def test_repeats_around_a_common_line_and_in_long_texts(spark):
    random.seed(4)
    common = words(5, 60)[:175]
    # Thousands of different surroundings of one line; some share just enough of them to repeat 200 bytes.
    around = lambda: (words(random.randint(0, 10**9), 12)[:60], words(random.randint(0, 10**9), 12)[:60])
    rows = []
    for i in range(3000):
        before, after = around()
        rows.append((i, before + common + after))
        if i % 50 == 0:
            cut = random.randint(0, 26)
            rows.append((10_000 + i, around()[0] + before[len(before) - cut:] + common + after[:25 - cut] + around()[1]))
    # A text of several segments that repeats a passage across their borders.
    long, shared = words(6, 40_000), words(7, 100)
    rows += [(20_000, long[:65_400] + shared + long[65_400:]), (20_001, "x" + shared[50:]), (20_002, long[130_000:131_500])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.kept_sha256) for r in got) == without_repeated_strings(rows)
    assert sum(bool(r.spans) for r in got) > 60


def test_near_duplicates_equal_all_pairs(spark, docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r["print"] & (2**64 - 1) for r in got}
    assert len(got) == docs.count()
    component = {d: d for d in prints if d is not None}
    for _ in component:
        for a in component:
            for b in component:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    component[a] = min(component[a], component[b])
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == component
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == set(component.values())


def test_blocks_of_earlier_documents_go(spark):
    block = "\n".join(words(i, 8) for i in range(5))
    rows = [(1, "start\n" + block), (2, block + "\nend"), (3, "own line"), (4, None), (5, "")]
    got = {r.doc_id: r for r in alignment.delete_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_deleted == 0 and got[1].kept == rows[0][1]
    assert (got[2].n_deleted, got[2].kept) == (5, "end")
    assert [got[i].kept for i in (3, 4, 5)] == ["own line", None, ""]


def test_every_passage_meets_its_first_holder(spark):
    common, short = words(7, 12), ["short line one", "short line two", "short line three", "short line four"]
    rows = [(i, f"{common}\nown {i}") for i in range(30)] + [(30 + i, f"{line}\nother {i}") for i, line in enumerate(short)]
    # A rarer line beside the common one has a first holder without it; the short lines' first holders lack their passage.
    rows += [(40, f"rare\n{words(8, 12)}"), (41, f"rare\n{common}\nleft"), (42, "\n".join(["before", *short])), (43, "\n".join([*short, "after"]))]
    got = {r.doc_id: r.kept for r in alignment.delete_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in (0, 29, 40, 41, 42, 43)} == {0: rows[0][1], 29: "own 29", 40: rows[34][1], 41: "rare\nleft", 42: rows[36][1], 43: "after"}


def test_shared_blocks_equal_brute_force(spark):
    random.seed(11)
    texts = [[random.choice(["", "a", "bb", "ccc", "dddd", "e" * 7]) for _ in range(random.randint(1, 12))] for _ in range(60)]
    # A passage that the later document repeats, and two in another order.
    texts += [["x" * 9, "y" * 9], ["x" * 9, "own", "x" * 9], ["y" * 9, "x" * 9]]
    expected, seen = {}, set()
    for i, lines in enumerate(texts):
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len("".join(lines[a:b])) >= 8]
        gone = {k for a, b in runs if tuple(lines[a:b]) in seen for k in range(a, b)}
        seen |= {tuple(lines[a:b]) for a, b in runs}
        expected[i] = (len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone))
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(texts)]
    got = alignment.delete_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string"), shortest=8).collect()
    assert {r.doc_id: (r.n_deleted, r.kept) for r in got} == expected


def test_contamination_marks_words_of_windows(spark):
    item = words(3, 30)
    w = item.split()
    rows = [(1, "x y " + " ".join(w[5:18]) + " z"), (2, " ".join(w[5:17])), (3, None), (4, "say SHORT item now"), (5, "short")]
    items = spark.createDataFrame([("a", item), ("b", "short item"), ("c", None), ("d", "")], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in decontaminate.contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert got == {1: (16, 13, ["a"], True), 2: (12, 0, [], False), 3: (0, 0, [], False), 4: (4, 2, ["b"], True), 5: (1, 0, [], False)}


def test_mix_reaches_targets(spark):
    rows = [(i, words(i, 5 + i % 40), "abc"[i % 3 if i % 7 else 0]) for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "abc":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 5
        assert max(r.copies for r in own) <= 3


def test_shards_are_balanced_and_numbered(docs, spark):
    many = spark.createDataFrame([(i, words(i, i % 50) if i % 3 else "hot copy") for i in range(2000)], "doc_id long, text string")
    for table in (docs, many, many.limit(0)):
        got = shards.assign_shards(table).toPandas()
        assert len(got) == table.count()
        for _, own in got.groupby("shard"):
            assert sorted(own["slot"]) == list(range(len(own)))
    sizes = shards.assign_shards(many).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()["n"]
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean()


def test_every_group_goes_where_it_fits_best(spark, monkeypatch):
    # The longest texts are placed first, the others in a task; of equal shares the lower hash goes first.
    rows = [(i, " ".join(["x" * (1 + i % 7)] * (1 + i))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    placed = {r.doc_id: r for r in shards.assign_shards(table, shards=4, heavy=200).collect()}
    totals = np.array([sum(r["size"] for r in placed.values()), sum(r.tokens for r in placed.values()), len(rows)])
    share = {i: np.array([r["size"], r.tokens, 1]) / totals for i, r in placed.items()}
    hashed = dict(table.select("doc_id", F.xxhash64("text")).collect())
    residual = np.full((4, 3), 0.25)
    for i in sorted(share, key=lambda i: (max(share[i]) <= 1 / 200, -max(share[i]), hashed[i])):
        fit = residual @ (share[i] * shards.WEIGHTS)
        assert fit[placed[i].shard] >= fit.max() - 1e-9
        residual[placed[i].shard] -= share[i]
    # Many parts, each placed by itself, stay balanced together, and equal texts stay together.
    monkeypatch.setattr(shards, "PART_GROUPS", 50)
    got = shards.assign_shards(table.union(table.selectExpr("doc_id + 1000", "text")), shards=4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 600 and len(sizes) == 4 and sizes.max() < 1.02 * sizes.mean()
    shard = dict(zip(got["doc_id"], got["shard"]))
    assert all(shard[i] == shard[i + 1000] for i in range(300))


def test_cover_trees_skip_far_clusters():
    random = np.random.default_rng(3)
    centres = random.integers(-1000, 1000, (40, 16))
    rows = (centres[random.integers(0, 40, 4000)] + random.integers(-20, 20, (4000, 16))).astype(float)
    tree = topk.CoverTree(rows)
    leaves = tree.spans[tree.children[:, 0] == tree.children[:, 1]]
    assert (np.diff(leaves) <= topk.LEAF).all() and np.diff(leaves).sum() == len(rows)
    for node in range(len(tree.spans)):
        assert np.linalg.norm(rows[tree.members(node)] - tree.centres[node], axis=1).max() <= tree.radius[node] + 1e-6
    ids = np.arange(4000)
    search = topk.Search(ids[:400], rows[:400], ids, rows, 5)
    search.run()
    assert search.compared < 0.4 * 400 * 4000
    scores = (rows[:400] @ rows.T).astype(int)
    for q in range(400):
        best = sorted((-s, i) for i, s in enumerate(scores[q].tolist()) if i != q)[:5]
        assert list(zip((-search.scores[q]).tolist(), search.found[q].tolist())) == best


def test_top_k_equals_brute_force(spark):
    random.seed(9)
    vectors = [[random.randint(-9, 9) for _ in range(3)] for _ in range(300)]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)] + [(300, None), (301, [1, None, 2])], "vec_id long, vector array<long>")
    got = topk.top_inner_products(table, F.col("vec_id") % 50 == 0, k=5, block=100)
    score = lambda a, b: int(np.dot(vectors[a], vectors[b]))
    expected = [(q, k + 1, b, score(q, b)) for q in range(0, 300, 50) for k, b in enumerate(sorted((b for b in range(300) if b != q), key=lambda b: (-score(q, b), b))[:5])]
    assert sorted(map(tuple, got.collect())) == expected


def test_archives_round_trip(spark, scratch_dir):
    page = "<p>" + "é\r\n\r\nWARC/1.1 " * 200
    rows = [(1, "u1", page), (2, "u2", page), (3, None, None), (4, "u\n4", "small"), (5, "u5", "small")]
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archives")
    records = warc.read_archives(spark, f"{scratch_dir}/archives")
    got = {r.record_id: (r.record_type, bytes(r.payload), r.refers_to) for r in records.collect()}
    name = "<urn:page:{}>".format
    assert got[name(1)] == ("revisit", b"", name(2))
    assert {i: got[name(i)][1].decode() for i in (2, 3, 4, 5)} == {2: page, 3: "", 4: "small", 5: "small"}
    assert records.where("record_type = 'revisit'").count() == 1


def test_quality_and_language_learn(spark, monkeypatch):
    good, bad = "the house and the garden were quiet", "click $$$ win ### now !!!"
    rows = [(i, (good if i % 2 else bad) + f" {i}", 40, "en" if i % 2 else None) for i in range(200)] + [(200, None, None, None), (201, "", 0, "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int")
    scored = quality.score_quality(table, quality.fit(table, labels)).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scored if 100 <= r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in scored)
    german = spark.createDataFrame([(i, "der Garten und das Haus waren ruhig", 40, "de") for i in range(300, 400)], table.schema)
    model = language.fit(table.where("lang = 'en'").union(german), pieces=sorted(set("▁abcdefghijklmnopqrstuvwxyz") | {"▁the", "▁der", "▁und", "▁and"}))
    got = {r.text: r.lang_pred for r in language.identify(spark.createDataFrame([("the garden",), ("und der Garten",), ("12 3",), (None,)], "text string"), model).collect()}
    assert got == {"the garden": "en", "und der Garten": "de", "12 3": "und", None: "und"}


def test_language_sample_counts_copies_once(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda counts, pieces: counts)
    texts = spark.range(50).select(F.lit("de").alias("lang"), F.concat(F.lit("haus "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    copies = spark.range(20_000).select(F.lit("de").alias("lang"), F.lit("haus garten").alias("text"))
    counts = language.fit(texts.union(copies), pieces=[], sample=100)
    assert counts[("de", "▁haus")] == 51 and counts[("de", "▁garten")] == 1 and len(counts) == 52


def test_language_learns_from_all_words_of_each(spark, monkeypatch):
    learn = language.train
    monkeypatch.setattr(language, "train", lambda counts, pieces: counts)
    letters = "abcdefghijklmno"
    texts = {lang: " ".join(first + a + b for a in letters for b in letters[:10]) for lang, first in (("aa", "x"), ("bb", "y"))}
    texts["cc"] = "p" * 19 + "q" * 20 + "r"
    counts = language.fit(spark.createDataFrame(list(texts.items()), "lang string, text string"), pieces=[], sample=1)
    assert {lang: sum(name == lang for name, _ in counts) for lang in texts} == {"aa": 150, "bb": 150, "cc": 3}
    assert {w for lang, w in counts if lang == "cc"} == {"▁" + "p" * 19, "q" * 20, "r"}
    # Words given whole are learned from to their end as well.
    model = learn({("cc", "▁" + texts["cc"]): 1}, ["p", "q", "r", "▁"])
    assert model.probabilities[model.pieces["q"], 0] > 0.4
