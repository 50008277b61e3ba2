"""Corpus operators against brute force, on small tables with odd rows.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import io
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightdesk.llm import (
    byte_bpe,
    html_text,
    language_id,
    ngram_join,
    packing,
    quality_net,
    quality_rules,
    spot_signatures,
    url_filters,
    warc,
)

WORDS = "the cargo of a vessel and port fee is due to agent for box in yard on rail from depot with crane".split()
ODD = [(None, "the odd row without an id"), (1, None), (2, ""), (3, " \t\n "), (4, "a  b c\r\nd"), (4, "same id"),
       (5, "é ß 漢字 \U0001F600 the end"), (6, "word"), (7, "x" * 5000)]


def _texts(n: int, seed: int = 3) -> list[tuple]:
    """Random texts, with copies and lightly edited copies among them."""
    r, rows = random.Random(seed), []
    for i in range(n):
        if rows and r.random() < 0.5:
            words = r.choice(rows)[1].split()
            for _ in range(r.choice((0, 1, 2, 9))):
                words[r.randrange(len(words))] = f"w{r.randrange(50)}"
        else:
            words = [r.choice(WORDS) + str(r.randrange(9)) for _ in range(r.choice((2, 5, 12, 19, 21, 60, 150)))]
        rows.append((100 + i, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    """Texts and odd rows, with columns whose names operators also use."""
    rows = [(i, t, "en", "score", 7) for i, t in _texts(160) + ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label string, length int").repartition(3)


@pytest.mark.parametrize("width, percent, block", [(3, 90, 2_000_000), (5, 80, 2_000_000), (1, 75, 2_000_000),
                                                   (3, 90, 150), (1, 75, 400)])
def test_join_finds_every_link(docs, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (doc, _) in zip(group, rows, strict=True):
        least[g] += [doc] if doc is not None else []
    want = Counter((doc, len(s), min(least[g], default=None) if s else doc)
                   for g, (doc, _), s in zip(group, rows, sets, strict=True))
    assert Counter(map(tuple, ngram_join.similar_texts(docs, width, percent).collect())) == want


def test_large_groups_of_near_copies_are_found_quickly():
    r = np.random.default_rng(3)
    text, rule, start = r.integers(0, 2**62, 100), ngram_join.Threshold(90), time.monotonic()
    for changed, groups in ((3, 1), (12, 20_000)):
        copies = np.tile(text, (20_000, 1))
        copies[:, :changed] = r.integers(0, 2**62, (20_000, changed))
        label = ngram_join.link_sets([np.sort(c).astype(np.uint64) for c in copies], rule)
        assert len(set(label.tolist())) == groups
    assert time.monotonic() - start < 100


def test_long_texts_that_share_phrases_are_not_candidates():
    r, rule = np.random.default_rng(5), ngram_join.Threshold(90)
    phrases, seen = np.unique(r.integers(0, 2**64, 200_000, np.uint64)), Counter()
    common = 1 / np.arange(1, len(phrases) + 1) ** 0.7
    order = r.permutation(len(phrases))
    for _ in range(200):
        found = np.sort(phrases[order[r.choice(len(phrases), 2500, replace=False, p=common / common.sum())]])
        seen.update(set(ngram_join.candidate_keys(found, rule, rule.boundary()).tolist()))
    assert not [key for key, sets in seen.items() if sets > 1]


def test_linked_sets_have_a_key_in_common():
    r, rule = np.random.default_rng(6), ngram_join.Threshold(90)
    for n in [*range(20, 80), 333, 1000, 2600]:
        for more in (0, 1, 2):
            a = r.integers(0, 2**64, n, np.uint64)
            less = max(x for x in range(n) if rule.linked(n - x, n, n - x + more))
            b = np.concatenate((a[less:], r.integers(0, 2**64, more, np.uint64)))
            keys = [set(ngram_join.candidate_keys(np.sort(x), rule, rule.boundary()).tolist()) for x in (a, b)]
            assert keys[0] & keys[1] or not less + more


def test_drawn_keys_rarely_miss_a_link():
    minima, drawn = ngram_join.MINIMA, ngram_join.DRAWN
    missed = sum(math.comb(minima, n) * 0.8**n * 0.2**(minima - n)
                 * (1 - math.comb(n, drawn) / math.comb(minima, drawn))**ngram_join.DRAWS for n in range(minima + 1))
    assert missed == pytest.approx(1.2e-7, rel=0.05)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a, "x"), (1, b, "x"), (2, b, "y"), (3, a + " more", "y"), (None, c, "z"), (None, c, "z"),
            (None, a, "z"), (4, d, "x"), (4, d, "y"), (5, None, "x"), (5, " ", "x"), (None, "", "x")]
    kept = ngram_join.one_per_group(spark.createDataFrame(rows, "doc_id long, text string, row_key string"))
    assert kept.columns == ["doc_id", "text", "row_key"]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, a), (1, b), (None, c), (4, d), (5, None), (5, " "), (None, "")])


def test_join_of_no_rows(docs):
    assert ngram_join.similar_texts(docs.where("false")).count() == 0


def test_tokens_and_packing(spark, docs):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for _, t in rows]
    # Read from files, as encoding reads the table twice.
    from freightdesk.session import cut_lineage
    encoded = byte_bpe.encode_documents(cut_lineage(docs), f"{folder}/byte_bpe_50k.tiktoken").collect()
    raw = [b"".join(i.to_bytes(4, "little") for i in x) for x in ids]
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in encoded) == Counter(
        (doc, x, t.encode()) for (doc, t), x in zip(rows, raw, strict=True))
    pieces = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.json", 64).collect()
    want = Counter()
    for (doc, _), x in zip(rows, raw, strict=True):
        x += (1).to_bytes(4, "little")
        want.update((doc, s // 4, len(x[s:s + 256]) // 4, zlib.crc32(x[s:s + 256])) for s in range(0, len(x), 256))
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32) for p in pieces) == want
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(docs.where("false"), f"{folder}/byte_bpe_50k.json", 64).count() == 0


def test_words_of_texts_with_any_white_space():
    import pyarrow as pa
    encoding = byte_bpe._encoding(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    r = random.Random(6)
    parts = [*" \n\t\r\v\f\x1c\x85\xa0\u2003\u2028\u3000", "  ", "\n\n", " ", "\n", *WORDS[:9],
             "it's", "'s", "é漢", "12", "?!", "\u200b"]
    texts = ["".join(r.choices(parts, k=r.randrange(40))) for _ in range(3000)] + ["one two", "", " ", "a\n\nb  "]
    for _, _, words, numbers, bounds in byte_bpe._words(pa.array(texts, pa.large_string())):
        ids = [encoding.encode_ordinary(w.decode()) for w in words]
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert [i for n in numbers[a:b] for i in ids[n]] == encoding.encode_ordinary(text)
    # Only distinct words are kept, whatever stands between them.
    (_, _, words, _, _), = byte_bpe._words(pa.array(["the cargo\n\nof  the\tvessel \n" * 500], pa.large_string()))
    assert len(words) < 12


def test_packing_wastes_little():
    r = random.Random(1)
    counts = Counter(r.randint(1, 2048) for _ in range(20_000))
    packs = packing.pack_histogram(counts, 2048)
    placed = Counter()
    for number, lengths in packs:
        assert sum(lengths) <= 2048
        for n in lengths:
            placed[n] += number
    assert placed == counts
    assert sum(n * k for n, k in counts.items()) > 0.98 * 2048 * sum(number for number, _ in packs)


def test_measures(docs):
    for r in quality_rules.with_measures(docs).collect():
        text, m = r.text or "", r.measures
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))


def test_binomial_bound_and_cutoffs():
    assert quality_rules.binomial_upper(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-6)
    assert quality_rules.safe_cutoff({1: 500}, {40: 50}, 0.001) in range(1, 40)
    assert quality_rules.safe_cutoff({1: 20}, {40: 50}, 0.001) is None  # too few to promise anything
    assert quality_rules.safe_cutoff({50: 500}, {40: 50}, 0.001) is None  # would reject good texts


@pytest.mark.parametrize("n", [150, 400, 1000, 20_000])
def test_rules_together_reject_few_good_texts(n):
    r = random.Random(n)
    # Each rule alone would reject four good texts of a hundred, and a quarter of the bad ones.
    draw = lambda rate: {rule: 60 if r.random() < rate else 1 for rule in quality_rules.RULES}
    good, bad = [draw(0.04) for _ in range(n)], [draw(0.25) for _ in range(n)]
    plain = [{rule: 1 for rule in quality_rules.RULES} for _ in range(n)]
    count = lambda texts: {rule: Counter(t[rule] for t in texts) for rule in quality_rules.RULES}
    for texts in (good, plain):
        cutoffs = quality_rules.safe_rules(count(texts), count(bad), 0.05)
        rejected = sum(any(t[rule] > c for rule, c in cutoffs.items()) for t in texts)
        assert rejected <= 0.05 * n
    # So many rules can share 5 percent if the bound on none of n texts is 1 - (0.05 / 16) ** (1 / n).
    assert len(cutoffs) == {150: 1, 400: 3, 1000: 4, 20_000: 4}[n]


def test_each_language_has_its_own_cutoffs(spark):
    r = random.Random(4)
    text = lambda capitals: " ".join(w.upper() if i < capitals else w for i, w in enumerate(r.choices(WORDS, k=60)))
    # German texts and those without a language have more capitals than bad English ones.
    kinds = [("en", 1, 2, 400), ("en", 0, 30, 60), ("de", 1, 40, 3), ("de", None, 40, 20), (None, None, 40, 5)]
    rows = [(lang, quality, text(capitals)) for lang, quality, capitals, n in kinds for _ in range(n)]
    texts = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "doc_id long, lang string, quality int, text string")
    kept = quality_rules.rule_abiding(texts.drop("quality"), texts.select("doc_id", "quality")).collect()
    assert Counter(x.lang for x in kept) == {"en": 400, "de": 23, None: 5}


def test_classifiers_learn(spark):
    r = random.Random(2)
    clean = [" ".join(r.choices(WORDS, k=60)) for _ in range(80)]
    noisy = [" ".join(w + "###" for w in r.choices(WORDS, k=60)) for _ in range(80)]
    net = quality_net.fit([(1, t) for t in clean[:60]] + [(0, t) for t in noisy[:60]], steps=120)
    rows = spark.createDataFrame([(t,) for t in clean[60:] + noisy[60:] + [None, ""]], "text string")
    scored = quality_net.score_quality(rows, net).collect()
    assert [x.predicted for x in scored[:40]] == [1] * 20 + [0] * 20
    assert all(0 <= x.score <= 1 for x in scored)
    german = [" ".join(r.choices("der die das und schiff hafen fracht ist nicht von".split(), k=40)) for _ in range(40)]
    spanish = [" ".join(r.choices("el la los barco puerto carga es una para con".split(), k=40)) for _ in range(40)]
    model = language_id.fit([("en", t) for t in clean[:40]] + [("de", t) for t in german[:30]]
                            + [("es", t) for t in spanish[:30]])
    rows = spark.createDataFrame([(t,) for t in (clean[50], german[35], spanish[35], None, "12 - 3")], "text string")
    assert [x.lang_pred for x in language_id.identify_languages(rows, model).collect()] == [
        "en", "de", "es", "und", "und"]


@pytest.mark.parametrize("ranges", [1, 9, 1000])
def test_next_texts_and_fingerprints(spark, docs, ranges):
    # Ids beyond the exact range of floating-point numbers, and several rows without one.
    more = [(2**62 + i, f"the text {i}") for i in range(40)] + [(-(2**63), "least")] + [(None, f"no id {i}") for i in range(40)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    docs = docs.selectExpr("*", "xxhash64(coalesce(text, '')) hash")
    rows = sorted(((r.doc_id, r.text or "", r.hash) for r in docs.collect()), key=lambda r: (
        r[0] is None, -r[0] if r[0] is not None else (r[2] % 2**64) >> 1, r[1]))
    following = Counter((doc, text, rows[(k + 1) % len(rows)][1]) for k, (doc, text, _) in enumerate(rows))
    found = spot_signatures.signatures(F.col("text"))
    got = spot_signatures.with_next(docs, found, ranges)
    assert Counter((r.doc_id, r.text, r.next_text) for r in got.collect()) == following
    same = (F.col("found") == found) & (F.col("next_found") == spot_signatures.signatures(F.col("next_text")))
    assert got.where(~same | same.isNull()).count() == 0
    assert spot_signatures.with_next(docs.where("false"), found, ranges).count() == 0


@pytest.mark.parametrize("least", [0.8, 0.55])
def test_near_duplicates_and_their_copies(spark, least):
    r, texts = random.Random(5), []
    for i in range(150):
        chains = [f"the w{r.randrange(10**6)}" for _ in range(r.choice((1, 4, 5, 20, 31)))]
        if i % 5:
            chains = r.choice(texts).split(", ")
            for _ in range(r.choice((0, 0, 1, 2, 4))):
                chains[r.randrange(len(chains))] = f"the w{r.randrange(10**6)}"
            chains = chains[r.choice((0, 0, 1)):] or chains
        texts.append(", ".join(chains))
    rows = [*enumerate(texts), *((1000 + i, texts[7]) for i in range(300)), (None, texts[7]), (None, "no id"), (3, "x")]
    sets = [(doc, frozenset(text.split(", "))) for doc, text in rows]
    smallest = {s: min((doc for doc, t in sets if s == t and doc is not None), default=None) for _, s in sets}
    pairs, members = spot_signatures.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), least)
    assert Counter(map(tuple, members.collect())) == Counter((doc, smallest[s]) for doc, s in sets)
    named = [(doc, s) for s, doc in smallest.items() if doc is not None]
    want = {(a, b): len(s & t) / len(s | t) for a, s in named for b, t in named
            if a < b and len(s & t) / len(s | t) >= least}
    got = pairs.collect()
    assert {(x.doc_a, x.doc_b): x.likeness for x in got} == pytest.approx(want)
    assert len(got) == len(want) > 20


def test_urls(spark):
    urls = ["http://WWW.Example.com/en/x", "http://a.example.com/en/", "http://x.com", "http://essex.org/a",
            "https://sex.org/", "http://cheap-pills.org", "http://cheap.org", "no url", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    got = url_filters.judge_urls(rows, rules).collect()
    assert [(r.host, r.rule, r.verdict) for r in got] == [
        ("www.example.com", "www.example.com/en/", "allow"), ("a.example.com", "example.com/en/", "block"),
        ("x.com", None, "allow"), ("essex.org", None, "allow"), ("sex.org", None, "block"),
        ("cheap-pills.org", None, "block"), ("cheap.org", None, "allow"), ("", None, "allow"), ("", None, "allow")]


def test_main_text():
    page = ("<html><body><nav><a>Home</a> <a>News</a></nav><div class='ad'>Buy now, a long advert text.</div><article>"
            "<h1>Title &amp; more</h1><p>First   paragraph with a good deal of text in it.<p>Hm.</p>"
            "<p>Last <b>one</b>, also long enough to be text.</p></article><footer>(c)</footer></body></html>")
    assert html_text.main_text(page) == ("Title & more First paragraph with a good deal of text in it. Hm. "
                                         "Last one, also long enough to be text.")
    assert html_text.main_text(None) == html_text.main_text("<script>x</script>") == ""


@pytest.mark.parametrize("page", [
    "<article><h1>{0}</h1><section><p>{1}</p><p>{2}</p></section><section><p>{3}</p></section></article>",
    "<article><div><h1>{0}</h1></div><div><div><p>{1}</p></div><div><p>{2}</p></div></div><div>{3}</div></article>",
    "<div><h1>{0}</h1><div><p>{1}</p><p>{2}</p></div><div><p>{3}</p></div></div>",
    "<main><h1>{0}</h1><div>{1}</div><ul><li>{2}</li></ul><div><div>{3}</div></div></main>"])
def test_main_text_of_several_parts(page):
    parts = ["A title", "The first part is the longest. " * 20, "Then a short one.", "The last part ends it. " * 15]
    links = "<div><ul>" + "<li><a href='/'>Link</a></li>" * 9 + "</ul></div>"
    html = f"<html><body>{links}{page.format(*parts)}{links}</body></html>"
    assert html_text.main_text(html) == " ".join(" ".join(parts).split())


@pytest.mark.parametrize("page", [
    "<main class='content with-sidebar'>{0}{1}</main>",
    "<div class='page no-sidebar'>{0}{1}</div><div>(c) Example</div>",
    "<div id='header-fixed'><div class='no-ads'><article class='post comments-open'>{0}</article>{1}</div></div>",
    "<div class='post'><div class='has-banner'>{0}</div></div>{1}",
    "<div class='post'>{0}</div>{1}"])
def test_main_text_within_layout_classes(page):
    article = "<h1>A title</h1><p>" + "The first part of the text. " * 9 + "</p><p>And the last part of it.</p>"
    # A sidebar, and comments that are longer than the article.
    others = "<div class='sidebar'>Other news</div><div id='comments'><p>" + "I don't agree. " * 50 + "</p></div>"
    assert html_text.main_text(f"<html><body>{page.format(article, others)}</body></html>") == (
        "A title " + "The first part of the text. " * 9 + "And the last part of it.")


def test_main_text_within_a_form():
    parts = "<h1>A title</h1><p>" + "Some text of the article. " * 9 + "</p>"
    sign_up = "<form class='letters'>Your address <input name='a'> <label>Send me all news</label></form>"
    text = "A title " + ("Some text of the article. " * 9).strip()
    for page in (f"<form id='aspnet'><nav>Home</nav><div>{parts}{sign_up}</div></form>",
                 f"<form><article>{parts}{sign_up}</article></form>", f"<article>{parts}</article>{sign_up}"):
        assert html_text.main_text(f"<html><body>{page}</body></html>") == text


def test_words_that_describe_another_one_leave_running_text():
    running = "<p>" + "The price of a share went up. " * 5 + "</p>"
    kept = f"<div id='share-prices'>{running}</div><div class='notice-board'>{running}</div>"
    left = ("<div class='share-buttons'>Tell your friends about this article now</div><div class='ad-slot-2'>Buy this</div>"
            "<ul class='share-tools'><li><a href='/'>One</a></li><li><a href='/'>Two</a></li></ul>")
    assert html_text.main_text(f"<article>{running}{kept}{left}</article>") == (
        "The price of a share went up. " * 15).strip()


@pytest.mark.parametrize("part", ["<div>word ", "<div class='ad-x'><b>word </i></p>", "<form>word ", "<p><b>word "])
def test_main_text_of_unclosed_elements(part):
    start = time.monotonic()
    assert len(html_text.main_text(part * 100_000)) > 3
    assert time.monotonic() - start < 60


def test_main_text_leaves_out_adverts_longer_than_it():
    advert = "<div class='ad'>An advert that is a good deal longer than the text.</div>"
    assert html_text.main_text(f"{advert}<article><h1>Short</h1></article>") == "Short"
    assert html_text.main_text(f"{advert}<p>Short</p>") == "Short"


def test_archives_round_trip(spark, tmp_path):
    html = [(1, "u", "<p>é</p>"), (2, None, None), (3, "v", "<p>é</p>"), (4, "w", ""), (5, "x", "y" * 3_000_000)]
    pages = warc.with_first_copies(spark.createDataFrame(html, "page_id long, url string, html string"))
    files = warc.write_archives(pages.repartition(2), str(tmp_path / "warc"))
    back = {r.page_id: r for r in warc.read_archives(files, str(tmp_path / "warc")).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in back.items()} == {
        1: ("response", None, 9), 2: ("response", None, 0), 3: ("revisit", 1, 9), 4: ("revisit", 2, 0),
        5: ("response", None, 3_000_000)}
    assert bytes(back[1].payload).decode() == "<p>é</p>" and back[1].url == "u"
    # Rows that share an id, and rows without one.
    html = [(3, "a"), (7, "a"), (7, "b"), (7, "b"), (None, "a"), (None, "c"), (None, None)]
    pages = warc.with_first_copies(spark.createDataFrame(html, "page_id long, html string").selectExpr("*", "'u' url"))
    back = warc.read_archives(warc.write_archives(pages.select("page_id", "url", "html", "refers_to"),
                                                  str(tmp_path / "ids")), str(tmp_path / "ids")).collect()
    assert Counter((r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in back) == Counter(
        [(3, None, b"a"), (7, 3, None), (7, None, b"b"), (7, None, b"b"), (None, None, b"a"), (None, None, b"c"),
         (None, None, b"")])
    whole = open(files.first().path, "rb").read()
    with pytest.raises(warc.BadArchive):
        list(warc.read_archive(io.BytesIO(whole[:-9]), "cut"))
