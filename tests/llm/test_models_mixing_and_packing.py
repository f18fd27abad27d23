from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from transitlens.llm import html_text, language_model, mixing, packing, quality, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = "river stone light garden window paper morning table music forest".split()


def texts(n, seed, extra=()):
    rng = random.Random(seed)
    return [" ".join(rng.choice([*WORDS, *extra]) for _ in range(rng.randrange(20, 80))) for _ in range(n)]


def labelled(spark, good, bad, column):
    rows = [(k, t) for k, t in enumerate(good + bad)] + [(900, None), (901, ""), (None, "river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = [(k, int(k >= len(good))) for k in range(len(good + bad)) if k % 4] + [(None, 1), (900, None)]
    return docs, spark.createDataFrame(marks, f"doc_id long, {column} int"), len(good)


def test_toxicity_on_held_out_texts(spark):
    # "grubnix" is a made-up insult; "grubnix beetle" is harmless in these texts.
    good = texts(60, 1) + [t + " grubnix beetle" for t in texts(20, 2)]
    bad = [f"{t} you grubnix {form}" for t, form in zip(texts(40, 3), ["grubnixes", "GRUBN1X", "grubnіx", "grubnixo"] * 10, strict=True)]
    docs, labels, n = labelled(spark, good, bad, "toxic")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, model).collect()}
    assert len(scores) == len(good + bad) + 3 and all(0 <= s <= 1 for s in scores.values())
    held_out = [k for k in range(len(good + bad)) if k % 4 == 0]
    assert np.mean([(scores[k] >= 0.3) == (k >= n) for k in held_out]) > 0.9
    assert toxicity.train(docs, labels.limit(0)).entries == {}


def test_look_alikes_are_folded():
    assert toxicity.words_of("1D10T іdіоt id!ot i­diot") == ["idiot"] * 4
    assert toxicity.words_of("ｉｄｉｏｔ 𝐈𝐝𝐢𝐨𝐭 ĭḍīőť ⓘⓓⓘⓞⓣ i̲d̲i̲o̲t̲") == ["idiot"] * 5


def test_quality_grades_on_held_out_texts(spark):
    bad = [" ".join([w + "***" for w in t.split()]) for t in texts(60, 5)]
    docs, grades, n = labelled(spark, texts(120, 4), bad, "grade")
    grades = grades.selectExpr("doc_id", "1 - grade AS grade")
    found = {r.doc_id: r for r in quality.expected_grades(docs, quality.train(docs, grades)).collect()}
    held_out = [k for k in range(180) if k % 4 == 0]
    assert np.mean([found[k].kept == (k < n) for k in held_out]) > 0.9
    # One grade alone teaches nothing, and no rows give none.
    even = quality.train(docs, grades.where("grade = 1"))
    assert {r.chance for r in quality.expected_grades(docs, even).collect()} == {0.5}
    assert quality.expected_grades(docs.limit(0), quality.train(docs.limit(0), grades)).collect() == []


def test_features_tell_all_three_characters_of_a_triple():
    places = quality._Places()
    one, other = (set(quality.features(text, places)[0]) for text in (b"aaa aaa", b"Aaa aaa"))
    forms = {int(((a << 16) + (b << 8) + c) * 2654435761 & 0xFFFFFFFF) >> 16 for a, b, c in [(2, 1, 1)]}
    assert forms <= other and not forms & one


def test_thresholds_stay_in_order():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 3, 300)
    rows = [(np.array([g, 10]), np.array([1.0, 1.0])) for g in grades]
    model = quality.fit(rows, grades)
    assert (np.diff(model.thresholds) > 0).all() and model.weights[0] < model.weights[1] < model.weights[2]


def test_language_model_prefers_texts_like_the_corpus(spark):
    cycle = [" ".join(WORDS[(a + k) % 10] for k in range(200)) for a in range(10)] * 12
    rng = random.Random(9)
    shuffled = " ".join(rng.sample(WORDS * 20, 200))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*cycle, shuffled])] + [(998, None), (999, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.scores(docs, language_model.train(docs, rounds=3)).collect()}
    assert found[0].mean_log_likelihood > found[120].mean_log_likelihood + 1
    assert found[0].n_words == 200 and (found[998].n_words, found[999].log_likelihood, found[999].mean_log_likelihood) == (0, 0.0, None)


def test_every_word_has_a_probability_of_its_own(spark):
    # Made-up words, more than there are classes; each stands once, beside a few frequent ones.
    rare = [f"w{k}" for k in range(9_000)]
    rows = [(k, " ".join(w for r in rare[k::90] for w in (*WORDS, r))) for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.train(docs)
    assert model.learnt == sum(len(t.split()) for _, t in rows)
    codes = language_model._encode([" ".join([*WORDS, *rare, "unseen"]).encode()])[0][2:-2]
    classes = (codes >> language_model.SHIFT) % language_model.CLASSES
    logs = model.shares.log_shares(codes)
    beside = np.isin(classes[10:], classes[:10])
    assert beside.any() and logs[10:][beside].max() < np.log(1 / 900) < np.log(0.9) < logs[:10].min()
    sums = np.bincount(classes[:-1], np.exp(logs[:-1]))
    assert np.allclose(sums[sums > 0], 1, atol=1e-3)
    assert len(language_model.WindowNetwork.fresh(3_000_000).left) > 40_000


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(3_000)]
    rows += [(None, "w w", "a"), (5_000, None, "b"), (5_001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.repetitions(docs).collect()
    total = sum(r.size for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) / own[0].target - 1) < 0.02
    assert abs(sum({r.source: r.target for r in found}.values()) / total - 1.5) < 1e-9
    assert {(r.doc_id, r.copies) for r in found} == {(r.doc_id, r.copies) for r in mixing.repetitions(docs.repartition(5)).collect()}
    assert mixing.mix(docs).count() == sum(r.copies for r in found) and mixing.mix(docs.limit(0)).collect() == []


def test_packed_pieces_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(k, t) for k, t in enumerate(texts(80, 7))] + [
        (200, None), (201, ""), (202, "long text " * 400), (203, "é𝄞 <|endoftext|>\t\r\n\x0b x　 y"), (None, "river"), (204, "river"), (204, "river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=128, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in rows:
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [i for r in {r.start: r for r in own}.values() for i in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == len(r.ids) == 128 for r in own if r.piece > 0)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences: dict = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 128 and len(sequences) <= -(-sum(r.length for r in found) // 128) + 2


def test_fullest_combination_matches_all_subsets():
    rng = random.Random(8)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        sums = {0}
        for n in sorted(lengths)[:-1]:
            sums |= {s + n for s in sums}
        best = max(s for s in (s + max(lengths) for s in sums) if s <= 40)
        used = packing.fullest({n: lengths.count(n) for n in lengths}, 40)
        assert sum(used) == best and all(used.count(n) <= lengths.count(n) for n in used)


# Invented pages.
PAGES = [
    ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First <b>par</b>agraph,"
     "<br>with a line.<p>Second\n one.<footer>By X</footer></article><div class='cookie-notice'>We use cookies</div><footer>(c)</footer>",
     "Title & more First paragraph, with a line. Second one."),
    ("<body><div class=menu><ul><li><a>One</a><li><a>Two</a></ul></div><div id=content><h2>Head</h2><p>Some words of text that are long enough."
     "</p><p>More words of text that follow them.</p></div><div class=comments><p>Nice post, I liked reading it very much!</p></div></body>",
     "Head Some words of text that are long enough. More words of text that follow them."),
    ("<article><script>var a = '<p>no</p>';</script><form><input><p>mail</p></form>caf&eacute;&nbsp;&#x41;</article>", "café A"),
    ("just text", "just text"), ("", ""), (None, ""), ("<p></p><", "<"),
]


def test_page_texts(spark):
    pages = spark.createDataFrame([(k, f"u{k}", html, 1) for k, (html, _) in enumerate(PAGES)], "page_id long, url string, html string, text int")
    found = html_text.extract_text(pages).orderBy("page_id").collect()
    assert [r.text for r in found] == [text for _, text in PAGES]
    assert [r.n_chars for r in found] == [len(text) for _, text in PAGES]


def paragraphs(name, sizes):
    return "".join(f"<p>{f'{name}{k} '.ljust(n, 'x')}.</p>" for k, n in enumerate(sizes))


@pytest.mark.parametrize("page", ["<body><div>{}</div></body>", "<body>{}</body>", "<body><div><div>{}</div></div></body>"])
@pytest.mark.parametrize("tag", ["section", "div"])
def test_text_in_several_blocks_is_whole(page, tag):
    # Invented text; the third block is far thinner than the others.
    blocks = [paragraphs("a", [200] * 5), paragraphs("b", [200] * 5), paragraphs("c", [60] * 2), paragraphs("d", [150] * 4)]
    links = "<div><ul>" + "<li><a href=/>Another page</a></li>" * 9 + "</ul></div>"
    html = page.format("<h1>Title</h1>" + links + "".join(f"<{tag}>{b}</{tag}>" for b in blocks) + "<div>Imprint</div>")
    expected = ["Title", *"".join(blocks).replace("<p>", " ").replace("</p>", " ").split()]
    assert html_text.main_text(html).split() == expected


@pytest.mark.parametrize("start, end", [
    ("<div class='layout has-sidebar'>", "</div>"), ("<div class=no-comments>", "</div>"), ("<div id=with_related>", "</div>"),
    ("<div class='sidebar layout'>", "</div>"), ("<form><div class='page banner'>", "</div></form>"), ("<div style='display:none'>", "</div>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_do_not_hide_the_article(start, end, tag):
    # Invented page; its clutter stays out although the wrapper around all of it is kept.
    text = paragraphs("a", [200] * 3)
    html = (f"<body><nav><a href=/>Home</a></nav>{start}<div class=sidebar><p>Latest news</p></div><{tag}><h1>Title</h1>{text}</{tag}>"
            f"<div class=comments>{'<article class=comment><p>I liked reading this.</p></article>' * 60}</div>{end}<div>Imprint</div></body>")
    assert html_text.main_text(html).split() == ["Title", *text.replace("<p>", " ").replace("</p>", " ").split()]


def test_teasers_and_long_comments_stay_out():
    # Invented pages.
    text, more = paragraphs("a", [200] * 3), paragraphs("b", [200] * 5)
    for clutter in (f"<div class=comments>{more}</div>", "<div class=related><article><p>A short teaser.</p></article></div>"):
        assert html_text.main_text(f"<body><div>{text}</div>{clutter}</body>").split() == text.replace("<p>", " ").replace("</p>", " ").split()


def test_word_codes_follow_the_words():
    texts = [b"", b" \t ", b"Hello hello  World\n", b"\x0bx", "\u00e7ar\u015f\u0131 a A".encode(), b"z" * 70_000 + b" q", b"q"]
    codes, sizes = language_model._encode(texts)
    assert sizes.tolist() == [len(t.split()) for t in texts]
    words = [w.lower() for t in texts for w in t.split()]
    found = codes[codes != language_model.OUTSIDE].tolist()
    assert len(found) == len(words) and len(codes) == len(words) + 2 * (len(texts) + 1)
    assert len(set(zip(words, found))) == len(set(words))
    assert language_model._encode([])[1].tolist() == []


@pytest.mark.parametrize("html, text", [
    ("<p>a</p><![foo[x]]><p>b</p><![if gte mso 9]>c<![endif]>", "a b c"),
    ("<p>kept</p><!-- a <p>abc</p>", "kept"),
    ("<p>kept</p><a title='never closed <p>abc</p>", "kept"),
    ("<div>" * 20_000 + "deep" + "</div>" * 20_000, "deep"),
    ("<a " * 30_000, ""),
    ("<a x='" * 20_000 + ">", ""),
    ("<b>" * 20_000 + "bold", "bold"),
])
def test_odd_markup_is_read_at_once(html, text):
    started = time.process_time()
    assert html_text.main_text(html) == text
    assert time.process_time() - started < 5


def test_long_runs_of_white_space_are_packed(spark):
    texts = [" " * 1_000_000 + "a", "\n" * 1_000_000, "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.pieces(docs, RANKS).groupBy("doc_id").sum("length").collect()
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    assert {r[0]: r[1] for r in found} == {k: 1 + len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}
