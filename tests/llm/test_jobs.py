"""Corpus operators against brute-force versions, round trips and held-out labels."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import chat, credentials, decontamination, jobs, langid, nearest, packing, pages, simhash, substrings, toxicity
from clickpulse.llm.components import connected_components
from clickpulse.llm.packing import OpenSequences, TokenIds

DOCS = "doc_id long, text string"


def test_components_follow_chains_and_ignore_self_links(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (7, 7), (None, 1)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(5, 2), (4, 2), (3, 2), (2, 2), (9, 8), (8, 8)}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(900001, None), (900002, ""), (900003, " \t"), (900004, "one"), (900004, "one"),
                                 (None, "one")], DOCS)
    rows = simhash.near_duplicates(docs.union(odd)).collect()
    prints = [(r["fp"] & (2**64 - 1), r["doc_id"]) for r in rows]
    for r in rows:
        reached, todo = set(), [r["fp"] & (2**64 - 1)]
        while todo:
            at = todo.pop()
            near = {p for p, _ in prints if (p ^ at).bit_count() <= 2} - reached
            reached |= near
            todo += near
        assert r["component_id"] == min(d for p, d in prints if p in reached and d is not None)
    assert len(rows) == docs.count() + 6


def test_dense_posting_lists_stay_connected():
    values = np.array([sum(1 << b for b in range(n)) for n in range(17)], np.uint64)
    a, b = simhash._verified_links(values, 1)
    assert len(a) == 16 and all((int(x) ^ int(y)).bit_count() == 1 for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("most", [1, 2, 4])
@pytest.mark.parametrize("longest_list", [3, 4096])
def test_links_join_all_close_fingerprints_also_from_long_lists(spark, most, longest_list):
    rng = random.Random(most)
    roots = [rng.getrandbits(64) for _ in range(4)]
    values = list({r ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for r in roots for _ in range(40)})
    frame = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fp long")
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.similar_fingerprints(frame, most, longest_list).collect()]
    assert all((a ^ b).bit_count() <= most for a, b in links)
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in links:
        group[root(a)] = root(b)
    assert all(root(a) == root(b) for a in values for b in values if (a ^ b).bit_count() <= most)


# Short passages copied between texts, so that most strings of eight bytes repeat.
def test_repeats_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 30))) for _ in range(12)]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 8)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "a" * 100), (62, "a" * 100), (None, rows[5][1])]
    seen, expected = set(), []
    for doc_id, data in sorted((-(2**63) if d is None else d, (t or "").encode()) for d, t in rows):
        gone = [False] * len(data)
        for s in range(len(data) - 7):
            if data[s:s + 8] in seen:
                gone[s:s + 8] = [True] * 8
            seen.add(data[s:s + 8])
        spans = [(i, next((j for j in range(i, len(data)) if not gone[j]), len(data)))
                 for i in range(len(data)) if gone[i] and not (i and gone[i - 1])]
        expected.append((doc_id, bytes(c for c, g in zip(data, gone, strict=True) if not g), spans))
    got = [(-(2**63) if r["doc_id"] is None else r["doc_id"], bytes(r["kept"]), [tuple(s) for s in r["spans"]])
           for r in substrings.remove_repeats(spark.createDataFrame(rows, DOCS), length=8, gram=4).collect()]
    assert sorted(got) == sorted(expected)


def test_merged_runs_are_sorted_with_their_common_prefixes():
    rng = random.Random(1)
    runs = []
    for _ in range(5):
        strings = sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(rng.randint(0, 30)))
        shared = [0, *(len(os.path.commonprefix([a, b])) for a, b in zip(strings, strings[1:]))][:len(strings)]
        runs.append((strings, shared))
    merged = [(runs[r][0][i], p) for r, i, p in substrings.merge_runs(runs)]
    strings = [s for s, _ in merged]
    assert strings == sorted(s for r in runs for s in r[0])
    assert [p for _, p in merged[1:]] == [len(os.path.commonprefix([a, b])) for a, b in zip(strings, strings[1:])]


@pytest.fixture(scope="module")
def token_ids():
    return TokenIds(jobs.tokenizer_file())


@pytest.mark.parametrize("text", [
    "", "Don't STOP--it's 12,5 x²!", "a<|endoftext|>b <|startoftext|>", "été Ångström ß İstanbul", "a\x1cb\x85c　d\x00e",
    "日本語 text 🙂 '' ''s", "̀ x", "naïve\tcafé\r\nÉCOLE", "a\x7fb \xadc"])
def test_token_ids_equal_the_tokenizer(token_ids, text):
    ids = token_ids.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(token_ids.encode(text), "<u4").tolist() == ids


def test_open_sequences_fit_tightly_and_close_the_fullest():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (9, 5, 6, 1, 4)] == [(2, 0), (3, 0), (4, 0), (4, 6), (3, 5)]


def test_packed_pieces_lie_gaplessly(spark):
    docs = spark.createDataFrame([(1, "word " * 25), (2, None), (3, ""), (4, "a b c"), (4, "a b c")], DOCS)
    rows = packing.pack(packing.token_pieces(docs, jobs.tokenizer_file(), capacity=10), capacity=10).collect()
    assert sorted(r["length"] for r in rows if r["doc_id"] == 1) == [6, 10, 10]
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == by_sequence.get(r["sequence_id"], 0)
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= 10 and sum(by_sequence.values()) == 26 + 1 + 1 + 4 + 4
    assert packing.pack(packing.token_pieces(docs.limit(0), jobs.tokenizer_file())).count() == 0


# Invented chat turns, some of which imitate the template's markers.
def test_conversations_survive_the_round_trip(spark):
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "\\<|x\\|<\\|"),
             (2, 1, "assistant", None), (2, 0, None, "hi\nthere"), (3, 0, "system", ""), (3, 1, "user", "é"),
             (3, 2, "assistant", "done"), (None, None, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = {r["conv_id"]: r for r in chat.format_conversations(frame).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        assert [tuple(t) for t in out[conv]["turns"]] == [t[1:] for t in own]
    assert [(out[c]["complete"], out[c]["misplaced"]) for c in (1, 2, 3, None)] == [
        (True, None), (False, 0), (True, None), (False, None)]
    digest = chat.conversation_digests(frame.where("conv_id = 1")).first()
    assert digest["loss_sha256"] == hashlib.sha256(b"\\<|x\\|<\\|").hexdigest()


def test_best_matches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(0, 0.1, (150, 6))
    base[20:60] = base[20]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    odd = [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [1.0] * 6), (204, [])]
    odd += [rows[30]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.best_matches(frame, F.col("vec_id") % 10 == 0, pivots=8, cell_rows=30).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * np.array(v)) if v else np.zeros(6) for i, v in [*rows, (204, [])]}
    for q in range(0, 150, 10):
        ranked = sorted((-int(whole[q] @ whole[i]), i) for i in [*whole, 30] if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in ranked]
    assert len(got) == 15 and nearest.best_matches(frame.limit(0), F.lit(True)).count() == 0


def test_rows_with_the_id_of_a_query_do_not_bound_its_matches(spark):
    rows = [(0, [1.0, 0.0])] * 6 + [(i, [0.5 - i / 100, 0.1 * i]) for i in range(1, 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.best_matches(frame, F.col("vec_id") == 0, pivots=13).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


PAGE = """<html><head><title>t</title></head><body><nav><a href="/x">Menu</a></nav><div class="cookie-notice">Accept</div>
<div class="post {i}"><h1>Head &amp; tail</h1><p>First <b>bold</b>ly<br>next<p>Second &eacute;<script>no("</p>")</script>
<div class="comments">nice</div></div><footer>foot</footer></body></html>"""


def test_pages_of_a_host_share_their_container(spark):
    rows = [(i, "https://a.example/" + str(i), PAGE.replace("{i}", "")) for i in range(4)]
    # Here an advert without a telling name is longer than the article.
    rows += [(9, "https://a.example/9", PAGE.replace("{i}", "").replace("<footer>", "<section>" + "buy now " * 60 + "</section><footer>"))]
    rows += [(10, None, None), (11, "x", ""), (12, "https://b.example", "plain <i>text</i> only <")]
    out = {r["page_id"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Head & tail First boldly next Second é"
    assert [out[i] for i in (0, 1, 2, 3, 9)] == [article] * 5
    assert (out[10], out[11], out[12]) == ("", "", "plain text only <")


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div class="elementor-widget-container"',
                                     'div class="widget"', 'form id="page"'])
def test_names_of_wrappers_do_not_hide_the_text(wrapper):
    page = (f'<body><div class="top-menu">Menu</div><{wrapper}><h1>Head</h1><p>The text of the page.</p>'
            f'<div class="ad-slot">Buy</div></{wrapper.split()[0]}><div class="post-comments">{"nice " * 50}</div></body>')
    assert pages.extract(page, None) == "Head The text of the page."


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class='body'>{}</div></article>",
    "<main><h1>Title</h1><div>Lead</div><article><div>{}</div></article></main>",
    "<div class='top'><a href='/'>Home</a> <a href='/b'>Blog</a></div><div><h1><a href='/1'>Title</a></h1><div>Lead</div><div>{}</div></div>"])
def test_titles_and_leads_beside_the_long_text_stay(spark, page):
    text = " ".join(["long text"] * 30)
    rows = [(i, f"https://a.example/{i}", f"<body><nav>Menu</nav>{page.format(text)}<footer>foot</footer></body>") for i in range(3)]
    out = pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in out] == [f"Title Lead {text}"] * 3


def test_long_adverts_beside_a_short_article_are_left_out():
    assert pages.extract(f'<div class="ad">{"buy now " * 50}</div><article>Short.</article>', None) == "Short."


def test_languages_of_held_out_documents(spark, data_root):
    out = jobs.document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right, n = out.join(truth, "doc_id").where("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_texts_without_letters_have_no_language(spark):
    model = langid.fit(spark.createDataFrame([(1, "hello there", "en"), (2, None, "de"), (3, "x", None)],
                                             "doc_id long, text string, lang string"))
    rows = langid.identify(spark.createDataFrame([(1, None), (2, "12 !?"), (3, "hi")], DOCS), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "en"]


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic is not null")
    rows = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").groupBy("toxic").agg(
        F.avg("predicted").alias("rejected")).collect()
    rates = {r["toxic"]: r["rejected"] for r in rows}
    assert rates[1] > 0.85 and rates[0] < 0.03


# Made-up words stand for the insults and for everything else.
def test_edited_copies_do_not_hide_the_words_they_share(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(800)]
    insults = ["zzgrumpf", "wwschnorz", "vvklotzig"]

    def text(bad):
        return [*rng.choices(words, k=40), *(w for b in bad for w in (b, rng.choice(words)))]

    copied = text(insults)
    edited = [[rng.choice(words) if i < 40 and rng.random() < 0.04 else w for i, w in enumerate(copied)] for _ in range(500)]
    rows = edited + [text(rng.sample(insults, 2)) for _ in range(60)] + [text([]) for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], DOCS)
    model = toxicity.fit(docs, spark.createDataFrame([(i, int(i < 560)) for i in range(len(rows))], "doc_id long, toxic int"))
    assert set(insults) <= set(model.scores) and not set(words) & set(model.scores)


def test_maximal_segments():
    model = toxicity.ToxicityModel({"bad": 2.0, "awful": 5.0}, 1.0, 1.0, 0.01)
    words = "bad a a bad awful a a a a a a a bad".split()
    assert model.segments(words, {}) == [(0, 1, 1.0), (3, 5, 5.0), (12, 13, 1.0)]
    assert model.segments([], {}) == []


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], DOCS)
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r["s"]["toxicity"] < 0.3 and not r["s"]["passages"] for r in docs.select(toxicity.scorer(model)("text").alias("s")).collect())


# None of these credentials is real; they were typed or generated for the test.
def test_known_formats_and_random_strings(spark):
    rng = random.Random(8)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    texts = ['Password: "hunter22"', "token: token : abcdefg", "AKIA" + "Q7" * 8, "0123456789abcdef01234567", f"see {key} here",
             "abcdefghij1234567890abcdefghij1234567890abcdefghij", None, "", "password=short"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = credentials.find_credentials(docs)
    kinds = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert kinds[0] == [("assign", 0, 19)] and kinds[1] == [] and kinds[2] == [("access", 0, 20)]
    assert kinds[3] == [("hex", 0, 24)] and kinds[4] == [("random", 4, 44)]
    assert kinds[5] == kinds[6] == kinds[7] == kinds[8] == []
    clean = docs.join(found, "doc_id").where("doc_id in (0, 4)").orderBy("doc_id").select(credentials.redacted("text", "spans")).collect()
    assert [r[0] for r in clean] == ['[REDACTED]"', "see [REDACTED] here"]


# The key is made up for the test.
@pytest.mark.parametrize("before, after", [
    ("https://chat.example/api/webhooks/1122334455/", ""), ("https://a.example/my-first-path/of_many/", "/the-end-of-it"),
    ("see /0123456789abcdef01234567/", "")])
@pytest.mark.parametrize("key", ["AbC-dEf_9hIjK2lMnXq7RsT-uVw4YzB0cDe8", "q7Rs/TuVw4Yz+B0cDe8AbC5dEf9hIjK2lMnX"])
def test_keys_in_paths_are_found(before, after, key):
    text = before + key + after
    spans = [(s["start"], s["end"]) for s in credentials._find(text, 0.001) if s["kind"] == "random"]
    assert len(spans) == 1 and spans[0][0] <= len(before) and spans[0][1] >= len(before + key)


# The keys are generated for the test.
def test_keys_are_found_among_many_slugs(spark):
    rng = random.Random(5)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
    words = "how to make the best bread at home with seven simple recipes from our readers kitchen garden summer".split()
    slugs = ["-".join(rng.choices(words, k=8)) for _ in range(3000)]
    keys = ["".join(rng.choices(symbols, k=40)) for _ in range(300)]
    found = credentials.find_credentials(spark.createDataFrame(list(enumerate(keys + slugs)), DOCS)).where(F.size("spans") > 0)
    ids = [r["doc_id"] for r in found.collect()]
    assert sum(i < 300 for i in ids) >= 298 and sum(i >= 300 for i in ids) <= 3


# The keys are generated for the test.
def test_keys_of_every_alphabet_are_found_but_not_words_run_together():
    rng = random.Random(9)
    small, figures = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for letters in (small, small.upper(), small + small.upper()):
        for symbols in (letters, letters + figures):
            for length in (20, 32, 64):
                keys = ["".join(rng.choices(symbols, k=length)) for _ in range(200)]
                assert sum(bool(credentials._find(f"see {key} here")) for key in keys) >= 188
    words = "how to make the best bread at home with seven simple recipes from our readers kitchen garden summer".split()
    assert sum(bool(credentials._find("".join(rng.choices(words, k=8)))) for _ in range(1000)) <= 20


def test_edited_passages_are_found_and_clean_texts_left_alone(spark, small_dir):
    rng = random.Random(6)
    items = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).select("item_id", "text")
    passages = [(r["item_id"], r["text"]) for r in items.collect()]
    rows, expected = [(900, None), (901, ""), (902, "nothing of interest " * 30)], set()
    for n, (item, text) in enumerate(passages[:20]):
        changed = list(text)
        for _ in range(len(text) // 25):
            changed[rng.randrange(len(changed))] = rng.choice("xyz")
        rows.append((n, "Intro words. " * n + "".join(changed).upper() + " and more."))
        expected.add((n, item))
    found = decontamination.find_passages(spark.createDataFrame(rows, DOCS), items, block_chars=2000)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert decontamination.find_passages(spark.createDataFrame(rows, DOCS), items.limit(0)).count() == 0


def fewest_edits_of_any_part(item, text):
    """The full table of edits between an item and every part of a text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("letters", ["abc ", "abcdefgh "])
def test_passages_equal_the_full_table(monkeypatch, letters):
    """Random items, each with up to nine edits in a random text, counted in small stretches and aligned in small parts."""
    monkeypatch.setattr(decontamination, "COUNTED_ENTRIES", 200)
    monkeypatch.setattr(decontamination, "ALIGNED_CELLS", 64)
    for seed in range(60):
        rng = random.Random(seed)

        def some(least, most, rng=rng):
            return "".join(rng.choices(letters, k=rng.randint(least, most)))

        index = decontamination.PassageIndex([(i, some(20, 60)) for i in range(8)], 5, 0.15)
        text = some(0, 80)
        for _, passage in rng.sample(index.items, 3):
            for _ in range(rng.randint(0, 9)):
                at = rng.randrange(len(passage))
                passage = passage[:at] + some(0, 2) + passage[at + rng.randint(0, 1):]
            text += passage + some(0, 50)
        text = decontamination.normalize(text)
        edits = {i: fewest_edits_of_any_part(item, text) for i, item in index.items}
        expected = {i: edits[i] for (i, _), most in zip(index.items, index.edits, strict=True) if edits[i] <= most}
        assert {i: e for i, e, _ in index.find(text)} == expected


def test_a_phrase_shared_by_many_items_is_no_passage():
    rng = random.Random(8)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(2000)]

    def some(n):
        return " ".join(rng.choices(words, k=n))

    phrase = "which of the following statements best describes the"
    items = [(i, f"{some(5)} {phrase} {some(7)}") for i in range(3000)]
    index = decontamination.PassageIndex(items, 10, 0.08)
    text = f"{some(50)} {phrase} {some(50)} {phrase} {some(9)} "
    assert index.find(text) == []
    assert [i for i, _, _ in index.find(text + items[77][1] + some(40))] == [77]


def test_long_texts_hold_passages_anywhere():
    passage = "the seven lamps in the harbour were lit on that evening by an old sailor"
    index = decontamination.PassageIndex([(1, passage)], 10, 0.08)
    filler = "nothing to see here " * 100_000
    assert index.find(filler + passage.replace("old", "odd") + " " + filler)[0][:2] == (1, 1)
    assert index.find(filler) == []
