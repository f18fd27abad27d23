"""Hard negatives, encoding and lexical search against plain single-machine versions on small, odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlens.llm import chunked_bpe, hard_negatives, lexical_search

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Hard negatives

def plain_negatives(rows, every, positives=5, negatives=3):
    kept = {}
    for vec_id, label, x in rows:
        if None not in (vec_id, label, x) and all(v is not None and math.isfinite(v) for v in x):
            row = label, [math.floor(256 * v) for v in x]
            kept[vec_id] = min(kept.get(vec_id, row), row)
    found = []
    for a, (label, x) in kept.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), b, other) for b, (other, y) in kept.items() if b != a)
        for p, b, _ in [r for r in scored if r[2] == label][:positives]:
            hard = [r for r in scored if r[2] != label and -50 * p <= -100 * r[0] <= -95 * p][:negatives]
            found += [(a, b, k + 1, c, -p, -n) for k, (n, c, _) in enumerate(hard)]
    return found


VECTORS = "vec_id long, label int, embedding array<float>, block int, rank int, vector string"


def vectors(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], VECTORS)


@pytest.mark.parametrize("block_rows, set_anchors", [(16_384, 4_096), (20, 3)])
def test_hard_negatives_match_all_scores(spark, block_rows, set_anchors):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), [float(v) for v in rng.normal(size=20)]) for i in range(150)]
    rows += [(200 + i, i % 2, rows[3][2]) for i in range(40)]  # ties
    rows += [(300, None, rows[0][2]), (301, 1, None), (None, 1, rows[0][2]), (302, 1, [0.1, None]), (303, 1, [0.1, float("nan")]),
             (304, 1, [float("inf")] * 20), (305, 1, []), (310, 0, rows[1][2][:7]), rows[10], (20, 0, rows[5][2]), (400, 9, rows[2][2])]
    got = hard_negatives.hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0, block_rows=block_rows, set_anchors=set_anchors)
    # Components are stored as 32-bit numbers.
    stored = [(i, label, x and [v if v is None else float(np.float32(v)) for v in x]) for i, label, x in rows]
    stored = [(i, label, x if x is None or None in x else x + [0.0] * (20 - len(x))) for i, label, x in stored]
    expected = plain_negatives(stored, 10)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives.hard_negatives(vectors(spark, []), F.col("vec_id") % 10 == 0).collect() == []


def test_vertical_scan_drops_rows_early_and_keeps_exact_scores():
    rng = np.random.default_rng(1)
    data, query = rng.integers(-9, 9, (32, 500)).astype(float), np.append(rng.integers(50, 99, 8), rng.integers(0, 3, 24)).astype(float)
    seen = []

    def matters(least, most):
        seen.append(len(least))
        return most >= np.partition(least, -5)[-5]

    at, scores = hard_negatives.vertical_scan(data, query, matters)
    exact = query @ data
    assert set(at) >= set(np.argsort(-exact)[:5]) and (scores == exact[at]).all()
    assert seen[0] == 500 and seen[-1] < 100


# Encoding

def odd_texts():
    rng = random.Random(2)
    passage = " ".join("".join(rng.choices("abcdeéñß'", k=rng.randrange(1, 9))) for _ in range(900))
    solid = "".join(rng.choices("xyz0é", k=9_000))  # no white space at all
    return [
        None, "", " ", "\n\n", "a", " a b ", passage, passage, "Before. " + passage, passage[:4_000] + "NEW" + passage[4_000:], solid, solid,
        "start " + solid + " end", solid + solid, "<|endoftext|>", "x<|startoftext|>y <|endoftext", "It's WE'LL they'd", "İstanbul ŞIŞLI ﬁ Σας",
        "e\u0301 n\u0303 \u0301x", "日本語のテキスト 한국어", "a\u00a0b\u2003c\x1cd\x85e\u200bf", "tab\tand\r\nreturn\x0b\x0c", "\x00 zero \x00x", "🙂🙂 👩‍👩‍👧", " " * 50_000,
        "w " * 30_000, "_under_score__ 12345 ½ ²", "<|end" + "of" * 3,
    ]


def test_chunked_encoding_matches_the_tokenizer(spark):
    texts = odd_texts()
    rows = [*enumerate(texts), (6, texts[6]), (None, "no id"), (None, "no id either")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, part int, chunk string").repartition(3)
    tokenizer = Tokenizer.from_file(TOKENIZER)

    def plain(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    for bits in (1 << 26, 64):  # with 64 bits nearly every chunk counts as shared
        got = chunked_bpe.encode(docs, TOKENIZER, average=300, bits=bits).collect()
        assert sorted(((r.doc_id, r.ids, r.decoded) for r in got), key=str) == sorted(((i, *plain(t)) for i, t in rows), key=str)
    assert chunked_bpe.encode(docs.limit(0), TOKENIZER).collect() == []


def test_words_merge_as_in_the_tokenizer():
    tokenizer, words = Tokenizer.from_file(TOKENIZER), chunked_bpe.WordIds(TOKENIZER)
    rng = random.Random(7)
    known = [t.removesuffix("</w>") for t in tokenizer.get_vocab() if re.fullmatch(r"[!-~]+", t)]
    made = known + ["".join(rng.choices(known, k=3)) for _ in range(20_000)]
    for word, encoded in zip(made, tokenizer.encode_batch(made, add_special_tokens=False), strict=True):
        assert np.frombuffer(words[word], words.kind).tolist() == encoded.ids, word


def test_equal_passages_have_equal_chunks():
    passage = " ".join(str(n * n) for n in range(5_000)).encode()
    cut = [{t[a:b] for a, b in zip([0, *ends], ends)} for t in (passage, b"Something else first. " + passage)
           for ends in chunked_bpe.chunk_ends([t], 1_024)]
    assert len(cut[0] & cut[1]) > 0.8 * len(cut[0]) > 10


# Search

def plain_search(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    words, holders = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scored = []
        for doc_id, counts in held:
            m = 10 + 90 * sum(counts.values()) * len(held) // words
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in wanted if t in counts)
            scored += [(-score, doc_id is None, doc_id)] if score > 0 else []
        found += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return found


def test_search_matches_scoring_every_pair(spark, monkeypatch):
    rng = random.Random(9)
    vocabulary = ["Bus", "STOP", "İzmir", "ärger", "a1", "x", "naïve", "日本", "route", "x-y", "the", "of"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(0, 60)))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "... !!"), (503, "rare " * 20_000), (3, docs[3][1]), (None, "rare rare"), (504, docs[7][1])]
    items = [(1, "bus stop"), (2, "rare"), (3, None), (4, "unknown words"), (5, "X y x THE"), (5, "izmir"), (None, "naïve 日本"), (6, "of of of")]
    docs_frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, item_id int, score int").repartition(3)
    items_frame = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    expected = sorted(plain_search(docs, items, 4), key=str)
    for cells, index_bytes in ((2_000_000, 32_000_000), (10, 20)):
        monkeypatch.setattr(lexical_search, "CELLS", cells)
        got = lexical_search.search(docs_frame, items_frame, 4, index_bytes)
        assert sorted(map(tuple, got.collect()), key=str) == expected


def test_search_in_and_for_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
