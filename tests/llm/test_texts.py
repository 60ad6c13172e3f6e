"""Text operators against plain versions of their rules, on small made-up rows."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm import bpe, licences, mixing, page_text, repeats, simhash, toxicity, url_filter
from lodestar.llm.queries import URL_RULES, vocabulary_path

DOCS = "doc_id bigint, text string, source string"


def test_a_worker_encodes_each_word_of_a_large_text_once(monkeypatch):
    with open(vocabulary_path(), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    texts = [" ".join(f"{a:c}{b:c}{i:c}" for a in range(97, 123) for b in range(97, 123)) for i in range(0x4E00, 0x4E00 + 400)]
    encoded, encode_words = [], vocabulary.encode_words
    monkeypatch.setattr(vocabulary, "encode_words", lambda words: encoded.append(len(words)) or encode_words(words))
    first = list(vocabulary.encode(texts))
    assert sum(encoded) >= 26 * 26 * 400
    encoded.clear()
    assert list(vocabulary.encode(texts)) == first and sum(encoded) == 0


def test_bpe_equals_the_tokenizers_library(spark):
    texts = ["", None, "Hello  world\n\n it's 42…", "a" * 300, " " * 50 + "x", "<|endoftext|>é漢字\t1.5", "x\0 y", "the the The", "long  text\n" * 200_000]
    reference = Tokenizer.from_file(vocabulary_path())
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, tokens string")
    coded = bpe.encode_text(docs, vocabulary_path())
    rows = coded.withColumn("back", bpe.decode_text(coded, vocabulary_path())).collect()
    for row in rows:
        assert np.frombuffer(row.tokens, "<u4").tolist() == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    both = {r.doc_id: r.text for r in bpe.encode_text(docs, vocabulary_path(), decoded="text").collect()}
    assert both == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.encode_text(docs.limit(0), vocabulary_path(), decoded="text").count() == 0


def _without_repeats(rows, length=50):
    out = {}
    for i, text in rows:
        own = (text or "").encode()
        gone = set()
        for p in range(len(own) - length + 1):
            if any(j is not None and (i is None or j < i) and own[p : p + length] in (t or "").encode() for j, t in rows):
                gone.update(range(p, p + length))
        out[i] = bytes(b for p, b in enumerate(own) if p not in gone)
    return out


def test_repeated_strings_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    word = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = [word(n) for n in (49, 50, 51, 80, 400)]
    rows = [(i, word(40) + shared[i % 5] + word(int(rng.integers(0, 90))) + shared[(i * 3) % 5]) for i in range(25)]
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, None), (103, ""), (104, "z" * 200), (105, "z" * 60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: bytes(r.text) for r in repeats.remove_repeats(df).collect()}
    assert got == _without_repeats(rows)
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_strings_are_sorted_a_share_at_a_time(spark, monkeypatch):
    sizes, mark_repeats = [], repeats.mark_repeats

    def measured(dealt, *args, **options):
        sizes.append(dealt.agg(F.sum(F.octet_length("hashes"))).first()[0])
        return mark_repeats(dealt, *args, **options)

    monkeypatch.setattr(repeats, "mark_repeats", measured)
    rng = np.random.default_rng(3)
    text = lambda: "".join(rng.choice(list("abcdefgh "), 3000))
    shared = text()
    repeats.remove_repeats(spark.createDataFrame([(i, text() + shared) for i in range(20)], "doc_id bigint, text string")).count()
    samples = 4 * 20 * len(repeats.sample_places(6000, 30))
    assert max(sizes[: repeats.TURNS]) < 0.5 * samples and sum(sizes[: repeats.TURNS]) == samples


def test_marks_of_many_documents_return_to_their_strings():
    rng = np.random.default_rng(4)
    texts = [rng.bytes(n) for n in (0, 5, 29, 30, 400, 3000, 700)]
    at = repeats.all_sample_places([len(t) for t in texts], 30)
    hashes = repeats.all_hashes(texts, at, 30)
    for text, places, own in zip(texts, at, hashes):
        assert places.tolist() == repeats.sample_places(len(text), 30).tolist()
        assert own.tolist() == repeats.string_hashes(text, places, 30).tolist()
    expected = [rng.random(len(own)) < 0.3 for own in hashes]
    expected[5][:] = False
    marked_in, marks = [], []
    for own, marked in zip(hashes, expected):
        bucket = repeats.bucket_of(own, 40)
        sent = rng.permutation(np.unique(bucket[marked]))
        marked_in.append(sent if len(sent) else None)
        marks.append([np.packbits(marked[bucket == b]).tobytes() for b in sent] if len(sent) else None)
    assert [m.tolist() for m in repeats.marked(hashes, 40, marked_in, marks)] == [m.tolist() for m in expected]


def test_ranges_of_many_documents_are_read_at_once():
    pack = lambda *numbers: np.array(numbers, "<i8").tobytes()
    # A text shorter than the strings has a range that ends before it starts.
    at = repeats.places_in([b"", pack(1, 10), pack(0), pack(4)], [b"", pack(3, 12), pack(-9), pack(6)])
    assert [own.tolist() for own in at] == [[], [1, 2, 10, 11], [], [4, 5]]


def test_equal_fingerprints_are_neighbours():
    rng = np.random.default_rng(6)
    few = rng.integers(0, 1 << 62, 300).astype(np.uint64)
    # These differ in their first bits alone.
    alike = few[:20, None] ^ (np.arange(8, dtype=np.uint64) << np.uint64(61))
    for hashes in (few, rng.choice(few, 5000), rng.choice(alike.ravel(), 5000), rng.choice(few, 5000).astype("<u4"), few[:1], few[:0]):
        order = repeats.equal_together(hashes)
        assert sorted(order) == list(range(len(hashes)))
        ranked = hashes[order]
        assert np.count_nonzero(ranked[1:] != ranked[:-1]) == max(len(np.unique(hashes)) - 1, 0)


def test_pages_send_more_runs_than_keys():
    rng = np.random.default_rng(3)
    runs = [rng.integers(0, 1 << 63, 400).astype(np.uint64) * np.uint64(2) for _ in range(50)]
    dealt = repeats.deal_out(runs, range(50), range(50), page_text.LEAST_BUCKETS, "<u8")
    size = lambda name: dealt[name].map(len).sum()
    assert size("keys") + size("ids") + size("counts") < size("hashes")


def test_each_share_of_the_runs_is_small():
    runs = [np.random.default_rng(3).integers(0, 1 << 63, 20_000).astype(np.uint64) * np.uint64(2)]
    dealt = [repeats.deal_out(runs, [1], [1], page_text.LEAST_BUCKETS, "<u8", turn, page_text.TURNS) for turn in range(page_text.TURNS)]
    sizes = [share["hashes"].map(len).sum() for share in dealt]
    assert sum(sizes) == 8 * 20_000 and max(sizes) < 0.15 * sum(sizes)


def test_simhash_components_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(["red", "blue", "green", "gold", "grey"], 200)) for _ in range(6)]
    rows = [(i, base[i % 6] + " tail" * (i // 6)) for i in range(24)] + [(50, None), (51, ""), (52, base[0])]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    prints = {i: simhash.simhash(t, 4) & (1 << 64) - 1 for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert got == root


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "w " * 10, s) for i, s in enumerate(["a"] * 600 + ["b"] * 300 + ["c"] * 20 + [None] * 80)] + [(9999, None, "a")]
    plan = mixing.plan_mix(spark.createDataFrame(rows, DOCS)).collect()
    targets = {r.source: r.target for r in plan}
    assert targets["c"] <= 600 and abs(sum(targets.values()) - 10_000) < 1e-6
    assert all(r.copies * r["size"] <= 3 * r["size"] for r in plan)
    taken = sum(r["size"] * r.copies for r in plan if r.source == "a")
    assert abs(taken / targets["a"] - 1) < 0.1
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("https://WWW.Example.com/en/1?x", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        ("http://m.example.com/en/", ("m.example.com", "/en/", "example.com/en/", "block")),
        ("http://a.net/es/2#t", ("a.net", "/es/2", "net/es/", "block")),
        ("http://xcom/", ("xcom", "/", None, "allow")),
        ("no scheme", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_urls_take_the_longest_rule(spark, url, expected):
    row = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id bigint, url string"), URL_RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected


def test_a_cascade_is_exact_over_its_universe(spark):
    keys = [f"k{i}" for i in range(5000)]
    listed = set(keys[::50])
    cascade = url_filter.Cascade(listed, spark.createDataFrame([(k,) for k in keys], "key string"), len(keys))
    assert {k for k in keys if k in cascade} == listed


def test_pages_lose_all_but_the_article(spark):
    page = "<nav>Menu</nav><article><h1>A &amp; b</h1><p>One <b>tw</b>o<br>three</p><div class='comments'>Nice!</div></article><footer>f</footer>"
    plain = "<p>site line of more than eight words that all pages hold</p><p>{}</p>"
    rows = [(1, "http://h/1", page), (2, "http://h/2", None), (3, "http://g/1", plain.format("own")), (4, "http://g/2", plain.format("other"))]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "A & b One two three", 2: "", 3: "own", 4: "other"}


def _page_texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return {r.page_id: r.text for r in page_text.main_text(pages).collect()}


def test_shared_runs_go_on_pages_with_an_article_too(spark):
    page = "<div>all pages of this site hold this one long line</div><div>{0} leads.</div><article>Text {0}</article>"
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(3)]
    assert _page_texts(spark, rows) == {i: f"{i} leads. Text {i}" for i in range(3)}


def test_names_never_hide_the_article(spark):
    pages = [
        "<article class='post comments-open'>a</article>",
        "<div class='sidebar'><article>a</article></div>",
        "<form><main class='related'>a</main></form>",
        "<article>a<p class='related-work'>b</p><figure>c<figcaption>d</figcaption></figure><math><mi>x</mi></math></article>",
        "<article>a<p class='related'>b</p></article>",
    ]
    got = _page_texts(spark, [(i, f"http://h{i}/", page) for i, page in enumerate(pages)])
    assert got == {0: "a", 1: "a", 2: "a", 3: "a b c d x", 4: "a"}


def test_runs_of_many_pages_are_found_at_once():
    words = [f"w{i % 7}" for i in range(30)]
    texts = [" ".join(words), "", "too short", " ".join(words[7:]), " ".join(words), " ".join(words), "a b c d e f g h"]
    hosts = ["h", "h", "h", "h", "g", None, "h"]
    runs = page_text.token_runs(hosts, [text.encode() for text in texts])
    assert [len(own) for own in runs] == [23, 0, 0, 16, 23, 0, 1]
    assert runs[0][7:].tolist() == runs[3].tolist() and len(set(runs[0])) == 7
    assert not set(runs[0]) & {*runs[4], *runs[6]}


def test_copies_of_a_page_keep_their_text(spark):
    text = "this page is stored under two addresses of one host"
    rows = [(1, "http://h/1", f"<p>{text}</p>"), (2, "http://h/2", f"<p>{text}</p><nav>x</nav>"), (3, None, text), (4, None, f"{text} too")]
    assert _page_texts(spark, rows) == {1: text, 2: text, 3: text, 4: f"{text} too"}


def test_licences_are_named(spark):
    rows = [(i, f"Some plain words about thing number {i} here.\nAnother line {i}.") for i in range(200)]
    rows += [(900, "Intro\nReleased under the MIT License."), (901, None), (902, "")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.position, r.family) for r in found] == [(900, 1, "mit")]


def test_licences_are_learnt_from_every_paragraph(spark, monkeypatch):
    learnt, fit = [], licences.LogisticRegression.fit
    monkeypatch.setattr(licences.LogisticRegression, "fit", lambda self, rows: learnt.append(rows.where("label = 0").count()) or fit(self, rows))
    docs = spark.range(6_000).selectExpr("id AS doc_id", "concat('Plain words about thing ', id, '.\\nAnother line ', id, '.\\nLast of ', id) AS text")
    notice = spark.createDataFrame([(-1, "Released under the MIT License.")], docs.schema)
    assert [(r.doc_id, r.family) for r in licences.scan_licences(docs.unionAll(notice)).collect()] == [(-1, "mit")]
    assert learnt == [18_000]


def test_relatives_of_a_licence_and_odd_rows(spark):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    rows = [(i, f"Some plain words about thing number {i} here.\nAnother line {i}.") for i in range(200)]
    rows += [(900, notice.format("")), (901, notice.format("Lesser ")), (902, notice.format("Affero ")), (900, notice.format(""))]
    docs = spark.createDataFrame([(i, t, "kept apart") for i, t in rows], "doc_id bigint, text string, words string")
    found = sorted((r.doc_id, r.family) for r in licences.scan_licences(docs).collect())
    assert found == [(900, "gpl"), (900, "gpl"), (901, "lgpl"), (902, "agpl")]
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_full_notices_on_one_line_are_named(spark):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    )
    mpl = (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    )
    rows = [(i, f"Some plain words about thing number {i} here.\nAnother line {i}.") for i in range(200)] + [(900, mit), (901, mpl)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(900, "mit"), (901, "mpl")]


def test_toxic_texts_are_found_and_neighbours_are_exact(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}ing" for a in "bcdfghjk" for b in "aeiou"]
    # Made-up insults stand for toxic words.
    text = lambda bad: " ".join([*rng.choice(words, 30), *(rng.choice(["grumblefink", "snorkwit", "blatherskite"], 2) if bad else [])])
    docs = spark.createDataFrame([(i, text(i % 4 == 0), None) for i in range(400)] + [(999, None, None)], DOCS)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.score_texts(docs, labels).collect()}
    assert all(got[i] == (i % 4 == 0) for i in range(400)) and got[999] == 0
    unlabelled = toxicity.score_texts(docs, labels.limit(0)).collect()
    assert len(unlabelled) == 401 and all((r.score, r.predicted, r.evidence) == (0.0, 0, []) for r in unlabelled)
    assert toxicity.score_texts(docs.limit(0), labels).count() == 0


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(3)
    # Frequent and rare words, texts without words and repeated texts.
    words = [f"w{i}" for i in range(300)]
    texts = [Counter(rng.choice(words, rng.integers(0, 40), p=np.arange(300, 0, -1) / 45150)) for _ in range(700)]
    texts[20:30] = [texts[20]] * 10
    number, weights = {word: i for i, word in enumerate(words)}, rng.uniform(0.1, 9, 300) ** 2
    index = toxicity.ExampleIndex(texts, [0, 1] * 350, range(700), number, weights)

    def plain(own):
        vector = np.array([(1 + np.log(own[w])) * weights[number[w]] if own[w] else 0.0 for w in words])
        return vector / (np.linalg.norm(vector) or 1)

    vectors = np.stack([plain(own) for own in texts])
    queries = [*texts[:60], Counter(["w1", "never-seen"]), Counter(["never-seen"])]
    for query, (places, cosines) in zip(queries, index.nearest(queries, 15), strict=True):
        every = vectors @ plain(query)
        assert np.allclose(cosines, np.sort(every[every > 0])[::-1][:15])
        assert np.allclose(every[index.ids[places]], cosines) and len(set(places)) == len(places)


def test_vocabulary_comes_from_the_environment():
    assert vocabulary_path().startswith(os.environ["TOKENIZER_DIR"])
