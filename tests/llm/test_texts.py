"""Text operators against brute-force versions on small tables that hold odd rows."""

import re
import time
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from shelftrack.llm import decontamination, html_extraction, personal_data, prefix_join, quality_crf, url_filter
from shelftrack.session import checkpoint_root

WORDS = "amber birch cedar delta ember frost grove heath inlet jetty knoll ledge marsh north ocean plain".split()


def some_text(rng, n):
    return " ".join(rng.choice(WORDS, n) + rng.choice(list("abcdefgh"), n).astype(object))


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", "  \n", "Two words", "two  WORDS", "one"]
    for n in (12, 40, 200):
        base = some_text(rng, n).split()
        for _ in range(25):
            copy = list(base)
            for at in rng.integers(0, n, size=rng.integers(0, 1 + n // 25)):
                copy[at] = "changed" + str(rng.integers(9))
            texts.append(" ".join(copy))
    texts += [some_text(rng, 60) for _ in range(20)] + [texts[10]] * 5
    rows = [(1000 - k, text, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in prefix_join.near_duplicates(docs).collect()}

    sets = {}
    for k, text, _ in rows:
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and component[a] < component[b] and \
                        100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    assert got == {k: (len(s), component[k]) for k, s in sets.items()}


def test_near_duplicates_keep_no_finished_steps(spark):
    rng = np.random.default_rng(12)
    texts = [some_text(rng, 300) for _ in range(20)]
    docs = spark.createDataFrame([(k, texts[k % 20] + " end" * (k // 20)) for k in range(60)], "doc_id long, text string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("stored-*"))
    found = prefix_join.near_duplicates(docs)
    left = [spark.read.parquet(str(path)).columns for path in set(folder.glob("stored-*")) - before]
    assert len(left) <= 4 and not any({"prefix", "token", "shingles"} & set(columns) for columns in left)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k % 20 for k in range(60)}


def test_parity_maps_bound_what_sets_share():
    rng = np.random.default_rng(13)
    for common, *own in ((0, 600, 500), (1500, 1500, 1500), (2900, 900, 700), (2900, 100, 150)):
        shared, *rest = (rng.integers(0, 2**63, k).astype(np.uint64) for k in (common, *own))
        sets = [np.concatenate((shared, x)) for x in rest]
        total = sum(map(len, sets))
        bound = prefix_join.most_shared(total, *(
            prefix_join._parity_map(x, 1 << (2 * len(x) - 1).bit_length()).tobytes() for x in sets))
        assert bound >= common
        assert (bound >= 0.75 * (total - bound)) == (common >= 0.75 * (total - common))


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert prefix_join.near_duplicates(docs).count() == 0


def test_benchmark_passages_match_brute_force(spark):
    rng = np.random.default_rng(2)
    items = [(k, some_text(rng, n)) for k, n in enumerate((30, 20, 13, 14, 5, 1))] + [(6, None), (7, "..."), (8, "a b a b a")]
    texts = [None, "", "a b a b a b a"]
    for _ in range(40):
        words = some_text(rng, rng.integers(0, 60)).split()
        source = (items[rng.integers(0, 6)][1] or "").split()
        start, length = rng.integers(0, len(source)), rng.integers(1, 31)
        at = rng.integers(0, len(words) + 1)
        texts.append(", ".join(words[:at] + [w.upper() for w in source[start:start + length]] + words[at:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    expected = {}
    for k, text in enumerate(texts):
        words, hit, ids = words_of(text), set(), set()
        for i, item in items:
            w = words_of(item)
            size = min(13, len(w))
            windows = {tuple(w[s:s + size]) for s in range(len(w) - size + 1)} if w else set()
            for s in range(len(words) - size + 1 if size else 0):
                if tuple(words[s:s + size]) in windows:
                    hit.update(range(s, s + size))
                    ids.add(str(i))
        expected[k] = (len(words), len(hit), sorted(ids), len(hit) > 0 and 20 * len(hit) >= len(words))
    for block_words in (1_000_000, 40):  # at once, and in several blocks
        found = decontamination.find_contamination(docs, benchmark, block_words=block_words).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == expected


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def base_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for k, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_personal_data_keeps_the_fixed_formats(spark):
    # Made up for the test: none of these belongs to anyone.
    texts = [None, "", "write to a.b@mail.example.com_c@d.example or x@y", "é😀 +1 (988) 555-2485 and 4041894974608795.",
             "10.0.0.1.2.3.4.5 300.1.1.1 1.2.3 0255.1.1.1", "+12 +123 +49 30 1234567 8", "4111 1111 1111 1111-4111111111111111",
             "7" * 30_000, "a" * 30_000 + "@", "call me at 030-555-1234, or bob (at) mail (dot) example", "++1 555 555 5555 5@a.b"]
    rng = np.random.default_rng(4)
    texts += ["".join(rng.choice(list("0123456789..@+- a()"), 80)) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in personal_data.find_personal_data(docs.drop("spans")).collect():
        base = [(s.start, s.kind, s.end) for s in r.base_spans]
        assert base == base_spans(texts[r.doc_id] or ""), texts[r.doc_id]
        assert set(base) <= {(s.start, s.kind, s.end) for s in r.spans}
        assert all(s.end <= b.start or s.start >= b.end or s in r.base_spans for s in r.spans for b in r.base_spans)


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Made up for the test: none of these belongs to anyone.
    texts = [None, "a@b.example, c@d.example, 4111111111111111", "+1 555 555 5555, from 10.0.0.1", "4111111111111111",
             "10.0.0.1 10.0.0.2 10.0.0.3 e@f.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone)
           for r in personal_data.run_personal_data(spark, scratch).collect()}
    assert got == {0: (0, 0, 0, 0), 1: (2, 0, 1, 0), 2: (0, 1, 0, 1), 3: (0, 0, 1, 0), 4: (1, 3, 0, 0)}


def test_masking_personal_data(spark):
    docs = spark.createDataFrame([(1, "é x@y.example, +1 555 555 5555!")], "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    masked = found.select(personal_data.mask_spans(found["text"], found["spans"])).first()[0]
    assert masked == "é <email>, <phone>!"


def test_url_rules_and_models(spark):
    hosts = ["www.casino-one.example.net"] * 12 + [f"{w}.example.net" for w in WORDS] * 4
    urls = [f"http://{h}/en/{k}" for k, h in enumerate(hosts)]
    urls += [None, "", "no scheme", "HTTP://A.Example.ORG/es/x?y", "x://example.org/en/1#t", "x://notexample.org/es/",
             "x://b.com", "x://b.com/de/1", "x://com/fr/://c.org/"]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.CRAWL_RULES).collect()}
    assert len(rows) == len(urls)
    assert [rows[k].verdict for k in range(len(hosts))] == ["block"] * 12 + ["allow"] * 64
    odd = [(r.host, r.path, r.rule, r.verdict) for k, r in sorted(rows.items()) if k >= len(hosts)]
    assert odd[:3] == [("", "", None, "allow")] * 3
    assert odd[3:6] == [("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/1", "example.org/en/1", "block"),
                        ("notexample.org", "/es/", "org/", "allow")]
    assert odd[6][:3] == ("b.com", "", None)
    assert odd[7:] == [("b.com", "/de/1", "com/de/", "block"), ("com", "/fr/://c.org/", "com/fr/", "allow")]


def test_url_models_read_the_whole_url(spark):
    hosts = ["www.casino-one.example.net"] * 12 + [f"{w}.example.net" for w in WORDS] * 4
    urls = [f"http://{h}/en/{k}" for k, h in enumerate(hosts)]
    urls += [f"https://{v}.example.net/go?to={w}.example.net" for v, w in zip(WORDS, WORDS[2:])]
    asked = {f"https://{WORDS[0]}.example.net/go?to=casino-one.example.net": "block",
             f"https://{WORDS[0]}.example.net/go?to={WORDS[1]}.example.net": "allow",
             "www.casino-one.example.net/en/5": "block", f"{WORDS[0]}.example.net/en/5": "allow"}
    pages = spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert [got[len(urls) + k] for k in range(len(asked))] == list(asked.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="ads">
<header><a href="/">Home of the site</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice">We use it.</div>
<!-- <p>hidden</p> --><article><h1>Title &amp; more</h1><p><b>The first   paragraph of the text<br>is
in two lines.<br><p>Short.</p><p>Fish &lt;3 chips &eacute;</p><div class="share">Share this</div></article>
<section id="comments"><p>This is the comment of a reader, and it is as long as it has to be for the rules to take it for a part of the text.</p></section>
<footer>&copy; the site</footer>"""


def test_pipeline_judges_rows_without_an_id(spark, scratch):
    rng = np.random.default_rng(12)
    first, second, alone, passage = (some_text(rng, 60) for _ in range(4))
    rows = [(None, first), (None, first + " more"), (None, first), (7, second), (3, second + " more"),
            (None, second + " other"), (None, alone), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect()]
    of_first = [r for r in kept if r in rows[:3]]
    assert len(of_first) == 1
    assert Counter(kept) == Counter([*of_first, rows[4], rows[6], rows[7]])

    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage), (1, passage), (None, alone), (2, alone)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated_documents(spark, docs, scratch).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, alone), (2, alone)])


def test_open_blocks_follow_their_neighbours():
    long = "it is the text of a page " * 9
    links = "<nav><a href=x>Home</a></nav>"
    cases = {
        "<p>Lyhyt teksti.</p><p>Toinen kappale.</p>": ["Lyhyt teksti.", "Toinen kappale."],
        f"<div><h1>Title</h1><p>{long}<p>Short.<p>{long}<p>End.</div><article><a href=x>Card</a></article>":
            ["Title", long.strip(), "Short.", long.strip(), "End."],
        f"<article><p>{long}</p>{links}<p>Between.</p>{links}<p>{long}</p></article><p>Imprint</p>":
            [long.strip(), "Between.", long.strip()],
    }
    for body, expected in cases.items():
        assert html_extraction.main_text(links + body + links).split("\n") == expected


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div class="post comments-open"',
                                     'div class="widget-area"', "form action=/"])
def test_text_within_a_named_wrapper_stays(wrapper):
    text = ("The story of the town is told in this long paragraph, and it is the text that a reader of the page "
            "came for, with all of its words in order.")
    for inner in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
        page = f"<nav>Home</nav><{wrapper}>{inner}<aside>More</aside></{wrapper.split()[0]}><footer>c</footer>"
        assert html_extraction.main_text(page) == text


@pytest.mark.parametrize("page", ["<a " * 350_000, '<a href="' * 110_000, "<b>" * 170_000 + "</i>" * 120_000])
def test_a_megabyte_of_unclosed_tags_takes_no_time(page):
    start = time.process_time()
    assert html_extraction.main_text(page) == ""
    assert time.process_time() - start < 5


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p>" + "it is the text of a page " * 9, "x")],
                                  "page_id long, url string, html string, text string")
    rows = {r.page_id: r.text for r in html_extraction.extract_main_text(pages).collect()}
    assert rows[1] == "Title & more\nThe first paragraph of the text is in two lines.\nShort.\nFish <3 chips é"
    assert (rows[2], rows[3], rows[4]) == ("", "", ("it is the text of a page " * 9).strip())


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(6)
    counts = np.array([3, 0, 5, 1])
    emissions, transitions = rng.normal(size=9), rng.normal(size=(2, 2))
    good, expected = quality_crf.chain_marginals(emissions, counts, transitions)
    at, pairs = 0, np.zeros((2, 2))
    for n in counts:
        weights = Counter()
        for code in range(2 ** n if n else 0):
            labels = [code >> k & 1 for k in range(n)]
            weights[tuple(labels)] = np.exp(emissions[at:at + n] @ labels + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
        total = sum(weights.values())
        for k in range(n):
            assert np.isclose(good[at + k], sum(w for labels, w in weights.items() if labels[k]) / total)
        for labels, w in weights.items():
            for a, b in zip(labels, labels[1:]):
                pairs[a, b] += w / total
        at += n
    assert np.allclose(expected, pairs)


def test_quality_on_held_out_labels(spark, data_root):
    rows = (quality_crf.run_document_quality(spark, f"{data_root}/sf0.1").where("held_out")
            .join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").collect())
    right = Counter((r.quality, r.predicted) for r in rows)
    assert right[1, 1] >= 0.98 * (right[1, 0] + right[1, 1])
    assert right[0, 0] >= 0.9 * (right[0, 0] + right[0, 1])


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "a b c\n\n\nd", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    field = quality_crf.train_quality_field(docs, labels)
    assert [r.score for r in quality_crf.score_quality(docs, field).collect()] == [0.5, 0.5, 0.5]
    assert quality_crf.score_quality(docs.limit(0), field).count() == 0


def test_quality_of_empty_texts_is_learned(spark):
    texts = [None, "", " \n"] * 4 + ["Some words here.", "zz zz zz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for good in (0, 1):
        labels = spark.createDataFrame([(i, good) for i in range(12)] + [(12, 1), (13, 0)], "doc_id long, quality int")
        field = quality_crf.train_quality_field(docs, labels)
        scores = {r.score for r in quality_crf.score_quality(docs, field).where("doc_id < 12").collect()}
        assert len(scores) == 1 and abs(scores.pop() - good) < 0.1


def test_one_long_chain_among_short_ones_takes_little_memory():
    counts = np.array([1] * 600 + [20_000])
    emissions = np.random.default_rng(3).normal(size=counts.sum())
    tracemalloc.start()
    good, _ = quality_crf.chain_marginals(emissions, counts, np.zeros((2, 2)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(good, 1 / (1 + np.exp(-emissions))) and most < 50 << 20
