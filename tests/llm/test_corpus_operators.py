"""Each corpus operator against a plain restatement, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from examflow.llm import (exact_dedup, line_dedup, mixing, near_dedup, packing, quality, secrets, sharding,
                          site_style, toxicity)

WORD = re.compile("[^\x20\x09-\x0D]+")
LINE = "This line stands in many of the documents and is long enough. "
PROSE = " ".join(f"word{i % 97} follows{i % 13}" for i in range(120))
#: Invented rows: copies, near copies, shared lines, nulls, empty, blank and very long texts.
ROWS = [
    (1, PROSE, "a"), (2, PROSE, "a"), (3, PROSE.replace("word50", "other"), "b"), (4, None, "b"), (5, "", None),
    (6, " \t\n ", "c"), (7, "x", "c"), (8, "X", None), (9, ("long " * 40_000).strip(), "a"),
    (10, "é　ü  a\n\n b  c", "d"), (11, "A" * 50_000, "d"),
    *[(20 + i, f"unique start {i}\n {LINE.upper() if i % 2 else LINE}\t\nend {i}", "e") for i in range(6)],
    *[(40 + i, " ".join(f"w{i}x{j}" for j in range(60 + i)), "f") for i in range(8)],
]
SCHEMA = "doc_id long, text string, source string, lang string, size string, label int, n_words int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "en", "own", 0, 7) for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: tuple(r[1:]) for r in rows}


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[text or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert by_id(exact_dedup.exact_duplicates(docs), "keep_id", "group_size", "kept", "text_sha256") == want
    assert exact_dedup.exact_duplicates(docs.union(docs)).count() == len(ROWS)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates(docs, empty):
    sets = {i: shingles(t) for i, t, _ in ROWS}
    smallest = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    want = {i: (len(s), smallest[i]) for i, s in sets.items()}
    assert by_id(near_dedup.near_duplicates(docs), "n_shingles", "component_id") == want
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i in sets if smallest[i] == i}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_copies_without_an_id_neither_name_nor_join_groups(spark):
    other = " ".join(f"else{i}" for i in range(40))
    rows = [(5, PROSE), (None, PROSE), (9, PROSE), (None, other), (7, other), (None, "alone here"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(df).filter("n_shingles > 1").collect()}
    assert got == {(5, 5), (None, 5), (9, 5), (None, 7), (7, 7)}
    kept = sorted((r.doc_id or 0) for r in near_dedup.drop_near_duplicates(df).collect())
    assert kept == [0, 0, 0, 0, 5, 7]


def test_large_cluster_is_split_into_blocks_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TOKENS", 2_000)
    base = [f"t{i}" for i in range(150)]
    texts = [" ".join([*base[:i], "edit", *base[i + 1:]]) for i in range(0, 150, 2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(df).collect()} == {0}


@pytest.mark.parametrize("hot_share", [0.001, 1.0])
def test_common_lines(docs, empty, monkeypatch, hot_share):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot_share)  # every line in cells, or hardly any

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text, _ in ROWS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text, _ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = line_dedup.drop_common_lines(docs.withColumnRenamed("label", "dropped"))
    assert by_id(got, "n_lines", "n_dropped", "text") == want
    assert sum(w[1] for w in want.values()) == 5
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_mix_reaches_each_target(docs, empty):
    plan = mixing.mix_plan(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    source = {i: s for i, _, s in ROWS}
    for r in plan:
        s = source[r.doc_id]
        sizes[s], taken[s], target[s] = sizes[s] + r["size"], taken[s] + r.taken, r.target
        assert 0 <= r.taken <= 2 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, held = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set()
    while True:
        free = [s for s in order if s not in held]
        level = (1.5 * sizes.total() - sum(2 * sizes[s] for s in held)) / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not above:
            break
        held |= above
    for s in order:
        assert target[s] == pytest.approx(2 * sizes[s] if s in held else weight[s] * level)
        assert abs(taken[s] - target[s]) <= 1
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == taken.total()
    assert mixing.mix_plan(empty).count() == 0


def test_secrets(spark, empty):
    # Credentials below are made up for this test.
    token = "Zk3" + "aB9/" * 9
    texts = ["password = abc", "é passwd: 'hunter22' and token=token: abcdefgh", f"AKIA{'X7' * 10}\n{token}", token,
             "hex " + "0a" * 12 + " ab", None, "", "mail me@example.com"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans or []] for r in secrets.find_secrets(df).collect()}
    assert found == {0: [], 1: [("assign", 2, 19)], 2: [("access", 0, 24), ("key", 25, 64)], 3: [],
                     4: [("hex", 4, 28)], 5: [], 6: [], 7: []}
    assert secrets.find_secrets(empty).count() == 0


@pytest.mark.parametrize("length", [60, 363, 5_000])
@pytest.mark.parametrize("gap,linked", [(1, True), (300, True), (301, False)])
def test_a_long_key_is_linked_by_the_gap_beside_it(spark, length, gap, linked):
    # The key and the address are made up for this test.
    key, address = ("Zk3/" * length)[:length], "me@example.com"
    texts = [key + " " * gap + address, address + " " * gap + key]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans or []] for r in secrets.find_secrets(df).collect()}
    assert found == ({0: ["key", "account"], 1: ["account", "key"]} if linked else {0: [], 1: []})


def test_shards_fit_and_cover_every_hash(docs, empty):
    rows = sharding.document_shards(docs, 3_000).collect()
    assert len(rows) == len(ROWS)
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r.bytes)
    assert all(sum(b) <= 3_000 or len(b) == 1 for b in held.values())
    assert not any(a != b and b.startswith(a) for a in held for b in held)
    assert sharding.document_shards(empty).count() == 0


def test_page_text_keeps_the_article_only(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div id='cookie-notice'>Cookies</div>"
            "<article><h1>Head &amp; more</h1><p>One<br>two <b>three</b><p>a &lt; b<div class='share'>Share</div>"
            "<section class=comments><p>Comment {0}</p></section></article><aside>Side</aside><script>'</p>'</script>")
    plain = "<body><div class=top>Same on all</div><div class=text>Story {0}</div></body>"
    rows = [(1, "http://h.example/1", page), (2, None, None), (3, "x", ""), (4, "http://h.example/2", "<p>open")]
    rows += [(10 + i, f"http://p.example/{i}", plain.format(i)) for i in range(6)]
    got = {r.page_id: r.text for r in site_style.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & more\nOne two three\na < b", 2: "", 3: "", 4: "open",
                   **{10 + i: f"Story {i}" for i in range(6)}}


@pytest.mark.parametrize("page,text", [  # invented pages
    ("<article><p>One<svg/> two</p><p>Three</p></article>", "One two\nThree"),
    ("<article><p>One<svg viewBox='0'> two</p></article>", "One two"),
    ("<article><p>One<svg><text>x</text></svg> two</p></article>", "One two"),
    ("<article><p class=\"a\"\">Hello</p><p title='a > b'>there</p></article>", "Hello\nthere"),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "So x=2 holds."),
    ("<article><h2 id='related-work'>Work</h2><section id=search-methods><p>Text</p></section></article>", "Work\nText"),
    ("<article class='post has-sidebar'><p>Story</p><div class=notice>Mind</div></article>", "Story"),
    ("<article class=related><p>Other</p></article><div class=post><p>The story itself</p></div>", "The story itself"),
    ("<div class=post><p>" + "The story itself. " * 9 + "</p></div><article class=card>Other</article>",
     ("The story itself. " * 9).strip() + "\nOther"),
    ("<a " + "b=\"\" " * 5_000, "<a " + ("b=\"\" " * 5_000).strip()),
])
def test_page_text_loses_no_part_of_the_story(spark, page, text):
    df = spark.createDataFrame([(1, "http://h.example/1", page)], "page_id long, url string, html string")
    assert site_style.main_text(df).first().text == text


def test_varied_text_outweighs_a_doubtful_name(spark):
    page = "<article><p>Story {0}</p><p class=notice>Found in case {0}</p><p class=related>See also</p></article>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(8)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in site_style.main_text(df).collect()} == {f"Story {i}\nFound in case {i}" for i in range(8)}
    assert site_style.main_text(df.limit(0)).count() == 0


def test_plain_quality_counts(docs, empty):
    got = by_id(quality.quality_verdicts(docs, [0.0] * 64), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "kept")
    for i, text, _ in ROWS:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if count[w] > 1 for k in range(j, j + 5)}
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                          len(lines) - len(set(lines)), len(repeated),
                          len(words) >= 10 and 100 * len(repeated) <= 20 * len(words)), i
    assert quality.quality_verdicts(empty, [0.0] * 64).count() == 0


def test_trusted_words_score_higher(spark):
    rows = [(i, "good clean words " * 5 if i % 2 else "junk!! spam!! noise!! " * 5) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    weights = quality.bucket_weights(df, quality.trusted_ids(labels), 256)
    scores = by_id(quality.quality_verdicts(df, weights), "score")
    assert min(s for i, (s,) in scores.items() if i % 2) > 0 > max(s for i, (s,) in scores.items() if not i % 2)


def test_unrelated_documents_leave_the_buckets_alone(spark):
    few = spark.createDataFrame([(1, "good clean words"), (2, "other words")], "doc_id long, text string")
    many = few.union(spark.range(10, 50_000).selectExpr("id", "concat('filler ', id)"))
    trusted = spark.createDataFrame([(1,)], "doc_id long")
    assert len(quality.bucket_weights(few, trusted)) == len(quality.bucket_weights(many, trusted)) == quality.BUCKETS


def test_bad_documents_are_dropped_and_good_ones_kept(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("held", quality.held_out(quality.F.col("doc_id")))
    labels = labels.filter(quality.kept_aside(quality.F.col("doc_id")))  # the threshold is not set on these
    label = {r.doc_id: r.quality for r in labels.collect() if r.held or r.quality == 0}
    found = Counter((label[r.doc_id], r.kept) for r in quality.document_quality(spark, folder).select(
        "doc_id", "base_failed", "kept").collect() if r.doc_id in label and not r.base_failed)
    assert found[0, True] <= 0.05 * (found[0, True] + found[0, False])
    assert found[1, False] <= 0.05 * (found[1, True] + found[1, False])


def test_toxicity_sees_through_obfuscation(spark, empty):
    # Invented texts; every third one holds a mild insult, some of them in disguise.
    disguises = ["moron", "m0r0n", "m o r o n", "morooon"]
    rows = [(i, f"{PROSE[i:i + 200]} {disguises[i // 3 % 4] if i % 3 == 0 else 'person'} said so {i}") for i in range(240)]
    df = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 1) for i in range(240)], "doc_id long, toxic int, quality int")
    scores = by_id(toxicity.toxicity_scores(df, labels), "toxicity")
    held = [i for i in range(240) if zlib.crc32(str(i).encode()) % 5 == 0]
    right = sum((scores[i][0] >= 0.5) == (i % 3 == 0) for i in held)
    assert right >= 0.95 * len(held)
    assert scores[900] == scores[901] == (0.0,)
    assert toxicity.toxicity_scores(empty, labels).count() == 0


def test_toxicity_knows_words_of_three_letters(spark):
    # Invented texts; "zub" stands for an insult.
    rows = [(i, f"{PROSE[i:i + 200]} you {'zub' if i % 3 == 0 else 'are'} said {i}") for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    scores = by_id(toxicity.toxicity_scores(df, labels), "toxicity")
    assert all((scores[i][0] >= 0.5) == (i % 3 == 0) for i in range(240))


def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in ROWS}
    pieces = packing.pack_documents(docs, folder).collect()
    ends, windows = Counter(), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
        ends[p.doc_id] += p.length
        windows[p.sequence_id].append((p.offset, p.length))
    assert ends == {i: len(x) for i, x in ids.items()}
    for parts in windows.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 2048 and filled & (filled - 1) == 0
    assert packing.pack_documents(empty, folder).count() == 0


def test_related_documents_share_a_window_wherever_they_are_stored(spark):
    # Invented texts: 40 subjects with two documents each, stored far apart.
    texts = [" ".join(f"s{i % 40}w{(7 * j + i // 40) % 90}" for j in range(80)) for i in range(80)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 4), "doc_id long, text string")
    size = sum(map(len, texts))
    windows = defaultdict(set)
    for p in packing.pack_documents(df, os.environ["TOKENIZER_DIR"], shard_chars=size // 4).collect():
        windows[p.doc_id].add(p.sequence_id)
    assert sum(bool(windows[i] & windows[i + 40]) for i in range(40)) >= 32


def test_words_are_counted_over_all_texts_in_few_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANGE_CHARS", 2_000)
    texts = [" ".join(f"W{(i * j) % 61}" for j in range(1, 40)) for i in range(90)] + [None, "", " \n"]
    df = spark.createDataFrame(spark.sparkContext.parallelize([(t,) for t in texts], 3), "text string")
    known = packing.word_frequencies(df, len(texts), sum(len(t or "") for t in texts) / len(texts))
    holding = Counter(w for t in texts for w in set((t or "").split()))
    words = sorted(w for w, n in holding.items() if n > 1)
    hashes, _ = packing.word_hashes(pa.array(words, pa.large_string()))
    assert known.of(hashes.view("int64")).tolist() == [holding[w] for w in words] and len(known.words) == len(words)


def test_index_encodes_each_word_once_and_drops_used_texts():
    texts = pa.array([" ".join(f"s{i % 9}w{(5 * j + i) % 40}" for j in range(30)) for i in range(90)], pa.large_string())
    cut = packing.CutTexts.of(texts)
    assert len(cut.words) == len(set(cut.words.to_pylist())) < len(cut.codes) == 90 * 30
    words, text, word, _ = cut.held()
    known = packing.Frequencies(words, np.bincount(word), 1, 900, 100)
    index, used = packing.Bm25Index(cut, known), np.zeros(90, bool)
    before, size = list(index.neighbours(4, used)), len(index.texts)
    used[::2] = True
    assert list(index.neighbours(4, used)) == [t for t in before if t % 2] != []
    assert len(index.texts) < 0.6 * size


def test_quality_learns_from_every_trusted_label(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "1 as quality")
    learned = labels.filter(~quality.held_out(labels["doc_id"])).count()
    assert quality.trusted_ids(labels).count() == learned > 20_000


def test_texts_are_not_shuffled_to_meet_their_labels(spark):
    texts = spark.range(1_000).selectExpr("id doc_id", "repeat('word ', 50) text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = texts.join(quality.sent(spark.range(9).selectExpr("id doc_id")), "doc_id", "left")._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
