from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from transitlens.llm import exact_dedup, line_dedup, minhash, simhash

DOCS = "doc_id long, text string, source string, kept string, row string"


def frame(spark, rows):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "a", "x", "y")[:2] + ((r[2] if len(r) > 2 else "a"), "x", "y") for r in rows], DOCS)


ODD = [(1, "same text"), (2, "same text"), (7, "same text"), (3, None), (4, ""), (5, "same texts"), (None, "same text"),
       (6, "w " * 30_000), (8, "w " * 30_000), (9, "ünïcode 𝄞"), (9, "ünïcode 𝄞")]


@pytest.mark.parametrize("keep, pick", [("max", max), ("min", min)])
@pytest.mark.parametrize("trie_bytes", [1 << 27, 600])
def test_exact_duplicates_match_grouping_by_text(spark, keep, pick, trie_bytes):
    groups: dict[str, list] = {}
    for doc_id, text in ODD:
        groups.setdefault(text or "", []).append(doc_id)
    expected = []
    for doc_id, text in ODD:
        ids = groups[text or ""]
        owner = pick(i for i in ids if i is not None)
        expected.append((doc_id, owner, len(ids), doc_id == owner, hashlib.sha256((text or "").encode()).hexdigest()))
    got = exact_dedup.exact_duplicates(frame(spark, ODD).repartition(3), keep, trie_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert exact_dedup.exact_duplicates(frame(spark, ODD).limit(0)).collect() == []


def test_trie_spills_and_still_finds_every_key():
    rng = random.Random(5)
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(0, 12))) for _ in range(3_000)]
    trie = exact_dedup.PatriciaTrie("max", 4_000)
    for k, key in enumerate(keys):
        trie.insert(key, [k, 1, None])
    assert {key: tuple(value[:2]) for key, value in trie.items()} == {
        key: (max(i for i, other in enumerate(keys) if other == key), keys.count(key)) for key in set(keys)}


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    rows = list(ODD)
    for k in range(60):
        words = [rng.choice("one two three four five six seven eight".split()) for _ in range(400)]
        for copy in range(3):
            words[rng.randrange(400)] = "changed"
            rows.append((100 + 3 * k + copy, " ".join(words)))
    prints = {doc_id: plain_fingerprint(text or "") for doc_id, text in rows}
    group = {i: i for i in prints if i is not None}
    for _ in range(len(group)):
        smaller = {a: min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 4) for a in group}
        if smaller == group:
            break
        group = smaller
    got = {r.doc_id: (r.simhash % 2 ** 64, r.component_id) for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    assert {i: v for i, v in got.items() if i is not None} == {i: (prints[i], group[i]) for i in group}
    staying = simhash.without_near_duplicates(frame(spark, rows))
    assert staying.columns == ["doc_id", "text", "source", "kept", "row"]
    assert sorted(r.doc_id for r in staying.collect()) == sorted(set(group.values()))


def test_different_texts_without_an_id_of_their_own_stay(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("one two three four five six seven eight".split(), k=300)) for _ in range(6)]
    rows = [(None, t) for t in texts[:3]] * 2 + [(5, texts[3]), (5, texts[4]), (6, texts[4]), (None, texts[5]), (7, texts[5])]
    got = [(r.doc_id, r.text) for r in simhash.without_near_duplicates(frame(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([*rows[:3], (5, texts[3]), (5, texts[4]), (7, texts[5])], key=str)


def test_links_are_found_across_chunks(spark):
    rng = np.random.default_rng(1)
    base = 0x0123456789ABCDEF
    values = {base} | {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 30, (80, 2))}
    table = spark.createDataFrame([(v,) for v in values], "simhash long")
    pairs = [tuple(r) for r in simhash.links(table, chunk=10).collect()]
    reached, before = {base}, 0
    while len(reached) > before:
        before = len(reached)
        reached |= {x for p in pairs if set(p) & reached for x in p}
    assert reached == values and all((a ^ b).bit_count() <= 4 for a, b in pairs)


def test_shared_lines_stay_in_one_document(spark):
    shared, own = "all rights reserved here", "a line of its own"
    rows = [(k, f"{own} {k}\n{shared}", f"s{k}") for k in range(1, 5)] + [
        (5, "two sites have this\nok", "s1"), (6, "two sites have this\nok", "s2"), (7, None, None), (8, "", "s1"), (None, shared, "s9")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_boilerplate(frame(spark, rows)).collect()}
    assert got[1] == (f"{own} 1\n{shared}", 0)
    assert all(got[k] == (f"{own} {k}", 1) for k in (2, 3, 4))
    assert got[5] == got[6] == ("two sites have this\nok", 0)
    assert got[7] == (None, 0) and got[8] == ("", 0) and got[None] == ("", 1)


def test_short_shared_lines_go_with_their_neighbours(spark):
    shared, unspaced = "all rights reserved here", "版权所有保留一切权利"
    rows = [(k, f"Yes.\nown text {k}\nShare\n\nRead more\n{shared}\nYes.\n\nOk\nthe end of {k}\nYes.\n{unspaced}", f"s{k}") for k in range(1, 6)]
    rows += [(9, "Yes.\nRead more\nno shared line beside them", "s9")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_boilerplate(frame(spark, rows)).collect()}
    assert got[1] == (rows[0][1], 0) and got[9] == (rows[-1][1], 0)
    assert all(got[k] == (f"Yes.\nown text {k}\n\n\nthe end of {k}", 7) for k in range(2, 6))


def test_lines_match_whatever_their_line_end(spark):
    line = "the same line on four sites"
    rows = [(1, f"{line}\r\nfirst of its kind\r", "a"), (2, f"{line}\nsecond of its kind", "b"), (3, f"\t{line} \r\nthird of its kind", "c"), (4, line, "d")]
    found = line_dedup.without_boilerplate(frame(spark, rows)).orderBy("doc_id").collect()
    assert [r.removed_lines for r in found] == [0, 1, 1, 1] and found[0].text == rows[0][1]
    assert line_dedup.without_boilerplate(frame(spark, rows).limit(0)).collect() == []


def test_many_sites_are_counted_by_sketch(spark):
    rows = [(k, "far above the threshold", f"s{k}") for k in range(40)] + [(100 + k, "just below the threshold", f"s{k}") for k in range(9)]
    got = line_dedup.without_boilerplate(frame(spark, rows), least_sites=10).where("removed_lines > 0")
    assert sorted(r.doc_id for r in got.collect()) == list(range(1, 40))


def test_minhash_likeness_is_near_the_true_one(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(n)) for n in (0, 1, 4, 30, 300, 900, 900, 900)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(20, None), (21, "𝄞 clef " * 50)]
    got = {r.doc_id: r for r in minhash.with_borrowed_ending(frame(spark, rows)).collect()}
    order = sorted(dict(rows), reverse=True)

    def shingles(text):
        words = text.split() or [""]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    for at, doc_id in enumerate(order):
        text, following = dict(rows)[doc_id] or "", dict(rows)[order[(at + 1) % len(order)]] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert (got[doc_id].edited_text, got[doc_id].n_chars) == (edited, len(text))
        a, b = shingles(text), shingles(edited)
        assert abs(got[doc_id].near_edited - len(a & b) / len(a | b)) < 0.2
    assert got[0].fingerprint == got[20].fingerprint
    assert minhash.with_borrowed_ending(frame(spark, rows).limit(0)).collect() == []
