"""Text operators against brute force and other libraries, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from claimsight.llm import (decontamination, fingerprints, language_model, languages, mixing, simhash, substrings,
                            tokens, urls, webpages)
from claimsight.llm.graph import connected_components

DOCS = "doc_id long, text string, lang string, source string, kept_text string"
WORDS = "amber brook cedar delta ember frost grove heath inlet jetty knoll larch maple north ocean pearl".split()


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the tests: copies, a shared passage, ties, nulls, blanks, repeated rows and a long text.

    The column kept_text clashes with a name that an operator returns.
    """
    shared = sentence(1, 12)
    rows = [(1, sentence(2, 30) + "\n" + shared + " " + sentence(3, 20), "xx", "b", "own"),
            (2, sentence(4, 9) + "\t" + shared.replace(" ", "  ") + "\n", "xx", "b", None),
            (3, sentence(5, 40), "xx", "a", None), (4, sentence(5, 40), None, None, None),
            (5, None, None, "a", None), (6, "", "xx", "a", None), (7, " \n\t ", None, "c", None),
            (8, "one", "yy", "c", None), (8, "one", "yy", "c", None), (None, "two words", "yy", None, None),
            (9, "same same " * 40, "yy", "b", None), (10, sentence(6, 3000) + " " + shared, "xx", "b", None)]
    return spark.createDataFrame(rows, DOCS)


def test_repeated_passages(docs):
    window = 10
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = Counter(tuple(w[k:k + window]) for _, w in rows for k in range(len(w) - window + 1))
    want = []
    for id, words in rows:
        gone = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k:k + window])] > 1:
                gone.update(range(k, k + window))
        want.append((str(id), len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    found = substrings.remove_repeated_passages(docs, window=window).collect()
    got = [(str(r.row.doc_id), r.n_words, r.n_removed, (r.kept_text or "").encode().split()) for r in found]
    assert sorted(got) == sorted(want)
    assert {r.row.kept_text for r in found} == {"own", None}
    assert [r.kept_text for r in found if r.row.doc_id == 5] == [None]
    assert all(sum(s.end_word - s.first_word for s in r.spans) == r.n_removed for r in found)


def test_near_duplicate_classes(spark, docs):
    found = simhash.near_duplicate_classes(docs, shingle=3, distance=3).collect()
    assert len(found) == docs.count()
    want = xxhash.xxh64_intdigest(b"one", 42)
    assert {r.fingerprint % 2**64 for r in found if r.row.doc_id == 8} == {want}
    by_id = {r.row.doc_id: r.component_id for r in found}
    assert by_id[3] == by_id[4] == 3 and by_id[5] == by_id[6] == by_id[7] == 5
    assert by_id[None] is None and by_id[8] == 8


def test_fingerprint_links_are_exact(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    draw = random.Random(3)
    values = {0, 2**64 - 1}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 12)):  # chains whose ends are far apart
            values.add(value)
            for bit in draw.sample(range(64), draw.randrange(1, 5)):
                value ^= 1 << bit
    values = sorted(values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    frame = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    named = {r.node % 2**64: r.component % 2**64
             for r in connected_components(simhash.fingerprint_links(frame, 3)).collect()}
    classes = Counter((find(v), named.get(v, v)) for v in values)
    assert len(classes) == len({a for a, _ in classes}) == len({b for _, b in classes})


def test_url_verdicts(spark):
    link = '<a href="https://{}/x">x</a>'
    rows = [(1, "http://WWW.Good.org/a?b=1", link.format("friend.net")), (2, "https://bad.com", link.format("bad.com")),
            (3, "https://friend.net/p#q", "<a href='/home'>home</a>"), (4, "https://shady.net/p", link.format("BAD.com")),
            (5, None, None), (6, "no scheme", ""), (7, "http://lone.net/", None), (8, "http://bad.com/ok/1", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = {"good.org/": "allow", "bad.com": "block", "bad.com/ok/": "allow"}
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("bad.com", "", "bad.com", "block"),
                   3: ("friend.net", "/p", None, "allow"), 4: ("shady.net", "/p", None, "block"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("lone.net", "/", None, "allow"),
                   8: ("bad.com", "/ok/1", "bad.com/ok/", "allow")}


def test_small_seeds_reach_distant_hosts(spark):
    links = {"far.net": ["mid.net"], "mid.net": ["small.com"], "kind.org": ["near.net"], "near.net": ["clean.net"],
             "clean.net": ["small.com"], "a.net": ["small.com", "b.net"], "b.net": ["a.net", "small.com"], "c.net": ["small.com"]}
    rows = [(f"https://{host}/", "".join(f'<a href="https://{to}/">x</a>' for to in found)) for host, found in links.items()]
    rows += [("https://small.com/", "")] + [(f"https://{host}/{k}", "") for host in ("large.com", "large.org") for k in range(300)]
    pages = spark.createDataFrame(rows, "url string, html string")
    rules = {"large.com": "block", "small.com": "block", "large.org": "allow", "kind.org": "allow"}
    got = {r.host: r.verdict for r in urls.judge_urls(pages, rules).collect()}
    assert {host for host in links if got[host] == "block"} == {"far.net", "mid.net", "a.net", "b.net", "c.net"}


def test_source_mix(spark):
    sizes = {"a": 40, "b": 4000, "c": 900, None: 2500, "z": 0}
    rows = [(k, source, 1 + k % 7) for source, n in sizes.items() for k in range(n)] + [(9_999, "z", 0)]
    docs = spark.createDataFrame([(10_000 * n + r[0], r[1], r[2]) for n, r in enumerate(rows)], "doc_id long, source string, n long")
    found = mixing.mix_sources(docs, F.col("n"), weights=(5, 2, 1), limit=3).collect()
    assert len(found) == len(rows)
    held = {r.source: r.source_size for r in found}
    targets = {r.source: r.target for r in found}
    # Pour the total by weight; what a full source cannot take is poured again.
    weight = dict(zip(["a", "b", "c", "z", None], [5, 2, 1, 5, 2]))
    want, open_, left = {}, set(held), sum(held.values())
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 3 * held[s] < level * weight[s]}
        if not full:
            break
        want |= {s: 3 * held[s] for s in full}
        open_, left = open_ - full, left - sum(3 * held[s] for s in full)
    want |= {s: level * weight[s] for s in open_}
    assert all(math.isclose(targets[s], want[s], rel_tol=1e-9, abs_tol=1e-9) for s in held)
    taken = Counter()
    for r in found:
        taken[r.source] += r.copies * r.size + r.part
        assert 0 <= r.copies * r.size + r.part <= 3 * r.size
    assert all(taken[s] == int(want[s] + 1e-6) for s in held)
    again = mixing.mix_sources(docs.repartition(5), F.col("n"), weights=(5, 2, 1), limit=3)
    assert {r.row.doc_id: r.copies for r in again.collect()} == {r.row.doc_id: r.copies for r in found}


# A page made up for the test, with an unclosed paragraph and a script that holds a tag.
PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><div class="cookie-notice">We use
cookies.</div><nav><a href=/>Home</a></nav><main><h1>Storm &amp; hail</h1><p>The roof <b>was</b>
 lost.<p>See <a href="/r">the report</a>.<br>Thanks<aside>Related</aside><section id="comments"><p>I like it</p></section>
</main><form>Name <input></form><footer>&copy; us</footer>"""


def test_page_text(spark):
    plain = "<div>Menu</div><div>" + "the claim was paid and it is closed " * 5 + "</div><div>Short end</div>"
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<nav>a</nav>"), (5, plain), (6, "just text"), (7, "a < b &lt; c <!-- x")]
    pages = spark.createDataFrame(rows, "text long, html string")
    got = {r.row.text: r.text for r in webpages.extract_main_text(pages).collect()}
    assert got[1] == "Storm & hail\n\nThe roof was lost.\n\nSee the report. Thanks"
    assert got[2] == got[3] == got[4] == ""
    assert got[5].endswith("closed\n\nShort end") and got[6] == "just text" and got[7] == "a < b < c"


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><p>{}</p></body>', '<body class="sidebar"><p>{}</p></body>',
    '<article class="has-comments"><p>{}</p></article>', '<main id="search"><p>{}</p></main>',
    '<div class="with-banner wide"><p>{}</p><div class="site-footer">Us</div><p class="wide comments">Hi</p></div>'])
def test_layout_names_do_not_hide_the_article(page):
    text = "the claim was paid and it is closed " * 5
    assert webpages.main_text(page.format(text)) == text.strip()


@pytest.mark.parametrize("part", [
    '<div class="post-comments"><p>{}</p></div>', '<div class="comment-body">{}</div>', '<div class="ad-slot">{}</div>',
    '<div class="adContainer"><p>{}</p></div>', '<div id="main-sidebar"><p>{}</p></div>', '<p class="site-footer">{}</p>',
    '<button>{}</button>', '<svg viewBox="0 0 1 1"><text>{}</text></svg>'])
def test_parts_that_are_no_article(part):
    text, other = "the claim was paid and it is closed " * 5, "and I have read it in the news too " * 5
    page = f"<article><p>{text}</p>{part.format(other)}<p>{text}</p></article>"
    assert webpages.main_text(page) == f"{text.strip()}\n\n{text.strip()}"


def test_headlines_and_icons_keep_the_article():
    page = ('<header><h1>Site</h1></header><article><header><nav>Home</nav><h1>Storm</h1></header>'
            '<p>Roof <svg class="i"/>lost<button type="button"> today.</p><p>Rain</p></article>')
    assert webpages.main_text(page) == "Storm\n\nRoof lost today.\n\nRain"


def test_density_decides_where_tags_do_not_help():
    long, links = "the claim was paid and it is closed " * 5, "".join(f'<a href="/{k}">the page of it {k}</a> ' for k in range(9))
    page = (f"<div>{links}</div><div>Menu</div><div>More</div><div>Storm</div><div>{long}</div><div>Why</div>"
            f"<div>{long}</div><div>Zurich Paris Rome Madrid Lisbon Vienna Prague Warsaw Athens Dublin Oslo</div>"
            f"<div>Top</div><div>{links}</div><div>Imprint</div>")
    # Short blocks follow the nearest decided one, and text if two are equally near.
    assert webpages.main_text(page).split("\n\n") == [
        "More", "Storm", long.strip(), "Why", long.strip(),
        "Zurich Paris Rome Madrid Lisbon Vienna Prague Warsaw Athens Dublin Oslo"]


# Claim notices made up for the test.
@pytest.mark.parametrize("text", [
    "Wniosek o odszkodowanie został rozpatrzony przez zakład ubezpieczeń, dlatego klient otrzymał pełną kwotę. " * 3,
    "Wniosek klienta został rozpatrzony przez zakład ubezpieczeń, dlatego wypłacono pełną kwotę.",
    "Страховая компания рассмотрела заявление клиента, поэтому выплата была произведена полностью. " * 4,
    "保险公司已经审核了客户的理赔申请，因此全部赔款已在本周支付给客户。" * 3])
def test_page_text_in_other_languages(text):
    page = f"<nav><a href='/'>Menu</a></nav><div><p>{text}</p></div><footer>Firma</footer>"
    assert webpages.main_text(page) == text.strip()


def test_language_model(spark, docs):
    model, counts = language_model.train(docs)
    found = language_model.score_texts(docs, model, counts).collect()
    texts = [(r.text or "").encode().lower().split() + [None] for r in docs.collect()]
    known = Counter(word for text in texts for word in text)
    size = sum(known.values()) + len(known) + 1
    want = sorted(sum(math.log10((known[w] + 1) / size) for w in text) for text in texts)
    assert np.allclose(sorted(r.base_score for r in found), want)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found)
    unseen = spark.createDataFrame([("zebra zebra",), (None,)], "text string")
    r, null = language_model.score_texts(unseen, model, counts).orderBy(F.desc("n_tokens")).collect()
    assert (r.n_tokens, r.n_known, null.n_tokens) == (3, 1, 1)
    codes, pairs, _ = language_model._tokens([r.text.encode() for r in docs.collect() if r.text])
    code, n = np.unique(codes, return_counts=True)
    assert (np.abs(np.log(model.frequency(code) / n)) <= np.log(language_model.STEP)).mean() > 0.98


def test_next_words_add_up_to_one_at_most(spark):
    """Over the whole vocabulary and an unseen word, after each word that occurs."""
    texts = [" ".join(f"w{int(k ** 2)}" for k in np.random.default_rng(seed).exponential(6, 150)) for seed in range(12)]
    model, _ = language_model.train(spark.createDataFrame([(text,) for text in texts], "text string"))
    tokens = language_model._tokens([text.encode() for text in texts])[0]
    known, counts = np.unique(tokens, return_counts=True)
    word = model.levels(known)
    pairs = language_model.pair_codes(np.repeat(known, len(known)), np.tile(known, len(known)))
    seen = Counter(language_model.pair_codes(np.roll(tokens, 1), tokens).tolist())
    true = np.array([int(math.log(seen[pair]) / math.log(language_model.STEP) + 1e-9) + 1 if pair in seen else 0 for pair in pairs.tolist()])
    size = model.tokens + model.words + 1

    def totals(levels):
        chance = language_model.next_word_chance(np.tile(word, len(known)), levels, np.repeat(counts, len(known)), size, model.words)
        return chance.reshape(len(known), -1).sum(axis=1) + 1 / size

    assert len(known) > 200 and 0.7 < totals(true).mean() and totals(true).max() <= 1
    found = totals(model.levels(pairs))  # with pairs that only seem to have been seen
    assert found.mean() <= 1 and (found > 1).mean() < 0.05


def test_language_model_knows_rare_words_at_every_size(spark, monkeypatch):
    for name in ("SEGMENT_BYTES", "GROUP_BYTES"):  # many segments and groups, as with large tables
        monkeypatch.setattr(language_model, name, 2_000)
    rows = [(k, sentence(30 + k, 200) + f" rare{k} pair{k}") for k in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    model, counts = language_model.train(texts)
    codes, pairs, _ = language_model._tokens([text.encode() for _, text in rows])
    for ngrams in (codes, pairs):
        code, n = np.unique(ngrams, return_counts=True)
        assert (np.abs(np.log(model.frequency(code) / n)) <= np.log(language_model.STEP)).mean() > 0.98
    asked = spark.createDataFrame([(1, "rare1 pair1"), (2, "rare1 pair2"), (3, "none1 none2")], "doc_id long, text string")
    score = {r.row.doc_id: r.score for r in language_model.score_texts(asked, model, counts).collect()}
    assert score[1] > score[2] + 1 and score[2] > score[3]
    assert len(language_model.score_texts(texts, model, counts).collect()) == len(rows)


def test_benchmark_items(spark):
    item = sentence(11, 20)
    halves = " ".join(item.split()[10:]) + " and then " + " ".join(item.split()[:10])
    question = "下面哪一个城市是法国的首都？"  # made up for the test, and the other short items too
    rows = [(1, "before " + item.upper() + ", after"), (2, halves), (3, " ".join(item.split()[:12])), (4, None), (5, ""),
            (6, "this is too, short!"), (7, "too long or short"), (8, f"新闻。{question}答案是巴黎"), (9, "下面哪一个国家最大"),
            (9, "下面哪一个国家最大"), (10, "long words " * 30_000 + item)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, sentence(12, 9)), (11, question), (12, "?!")],
                                  "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "items long, text string"), bench).collect()
    got = {r.row.items: [(i.item_id, round(i.coverage, 3)) for i in r["items"]] for r in found}
    assert len(found) == len(rows)
    assert got == {1: [(7, 1.0)], 2: [(7, 1.0)], 3: [], 4: [], 5: [], 6: [(9, 1.0)], 7: [], 8: [(11, 1.0)], 9: [], 10: [(7, 1.0)]}


def plain_tiling(text: list[int], item: list[int], least: int) -> float:
    """Tiles by trying all places, longest first, as the textbook has it."""
    marked = [set(), set()]
    while True:
        best = []
        for b in range(len(item)):
            for a in range(len(text)):
                size = 0
                while (a + size < len(text) and b + size < len(item) and text[a + size] == item[b + size]
                       and a + size not in marked[0] and b + size not in marked[1]):
                    size += 1
                best.append((-size, b, a))
        longest = -min(best, default=(0,))[0]
        if longest < least:
            return len(marked[1]) / len(item)
        for size, b, a in sorted(best):
            if -size == longest and not marked[0] & {*range(a, a + longest)} and not marked[1] & {*range(b, b + longest)}:
                marked[0].update(range(a, a + longest))
                marked[1].update(range(b, b + longest))


def test_tiles_equal_a_search_of_all_places(spark):
    draw = random.Random(8)
    texts = [[draw.randrange(3) for _ in range(draw.randrange(1, 30))] for _ in range(25)]
    items = [[draw.randrange(3) for _ in range(draw.randrange(3, 14))] for _ in range(25)]
    say = lambda words: " ".join("uvw"[word] for word in words)
    docs = spark.createDataFrame([(k, say(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, say(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, bench, least=3, coverage=0.7).collect()
    got = {(r.row.doc_id, i.item_id): i.coverage for r in found for i in r["items"]}
    want = {(a, b): plain_tiling(text, item, 3) for a, text in enumerate(texts) for b, item in enumerate(items)}
    assert got == pytest.approx({pair: share for pair, share in want.items() if share >= 0.7})
    assert len(got) > 30


def test_a_common_opening_makes_no_pair():
    opening = "which of the following is "
    items = [(k, (opening + sentence(200 + k, 12)).encode()) for k in range(1000)]
    words = decontamination.Words([x for _, x in items])
    seeds = decontamination._Seeds(words, decontamination.RollingHash(words.hashes()), words.counts > 0, 5)
    texts = decontamination.Words([(sentence(5, 300) + " " + opening + sentence(6, 300)).encode(), items[3][1]])
    shared = seeds.shared(texts, decontamination.RollingHash(texts.hashes()))
    assert len(shared[0]) >= 2000
    assert decontamination.likely_pairs(*shared, 5, words.counts * 0.8) == [(1, 3)]


def test_token_counts_match_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *[(f"<0x{k:02X}>", 0.0) for k in range(256)], *vocabulary.items()]
    reference = Tokenizer(models.Unigram(pieces, 0, True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(replacement=tokens.BLANK, prepend_scheme="always", split=True)
    texts = [sentence(k, 50) for k in range(20)] + ["", " ", "  a  b ", "x\n\ny 日本語 \U0001f600\U0001f600 z", "\n", "aaaaaaa" * 50]
    texts += ["internationalization界" * 3000, "ab" * 19 + "a", "ab" * 20 + "a"]  # words too long to remember
    counter = tokens.TokenCounter(vocabulary)
    assert [counter.text(t) for t in texts] == [len(reference.encode(t, add_special_tokens=False).ids) for t in texts]


def test_fingerprints():
    a, b, c = (sentence(k, 60).encode() for k in (21, 22, 23))
    both, turned, first, second, third, empty, null = fingerprints.fingerprint_texts(
        [a + b"\n" + b, b + b"\n\n" + a, a, b, c, b" \n ", None])
    assert both == turned == fingerprints.add(first, second)
    assert fingerprints.remove(both, second) == first and empty == null == bytes(len(first))
    near, far, same, none = fingerprints.likeness_of([both, first, a and first, empty], [first, third, first, first])
    assert 0.4 < near < 0.9 and far < 0.3 and same == 1 and none == 0


def test_languages(spark, docs):
    draw = random.Random(5)
    kinds = {"aa": "tha ing er and ould".split(), "bb": "sch ung ein ber ä".split()}
    rows = [(lang, " ".join("".join(draw.choices(parts, k=3)) for _ in range(40))) for lang, parts in kinds.items() for _ in range(30)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    prototypes = languages.learn_prototypes(labelled.limit(50))
    assert all(r.row.lang == r.lang_pred and 0 < r.score <= 1
               for r in languages.identify_languages(labelled, prototypes).collect())
    found = languages.identify_languages(docs, prototypes).collect()
    assert {r.lang_pred for r in found if not (r.row.text or "").strip()} == {languages.UNKNOWN}
    assert {r.lang_pred for r in languages.identify_languages(docs, {}).collect()} == {languages.UNKNOWN}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    model, counts = language_model.train(none)
    frames = [substrings.remove_repeated_passages(none), simhash.near_duplicate_classes(none),
              mixing.mix_sources(none, F.length("text")), languages.identify_languages(none, languages.learn_prototypes(none)),
              language_model.score_texts(none, model, counts), tokens.count_tokens(none, {"a": -1.0}),
              urls.judge_urls(none, {"a.org/": "allow"}, url="text", html="text"), webpages.extract_main_text(none, "text"),
              decontamination.find_benchmark_items(none, none.select(F.col("doc_id").alias("item_id"), "text")),
              fingerprints.with_fingerprints(none, ["text"], ["doc_id"])]
    assert [frame.count() for frame in frames] == [0] * len(frames)
