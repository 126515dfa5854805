"""Near copies, repeated passages and fingerprints against plain versions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import fingerprints, near_copies, repeats

WORD = r"[^\x20\x09-\x0D]+"


def corpus(seed=1):
    random.seed(seed)
    word = lambda: "".join(random.choices("abcdefgh", k=3))
    base = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 30, 90, 400)]
    texts = [None, "", " \n", *base, *base[-3:], base[3].upper()]
    for text in base[-3:]:
        for edits in (1, 1, 2, 3, 6):
            words = text.split()
            for i in random.sample(range(len(words)), edits):
                words[i] = word()
            texts.append("  ".join(words))
    shared = " ".join(word() for _ in range(30))
    texts += [f"{' '.join(word() for _ in range(20))}\n{shared} {word()}" for _ in range(45)]
    return list(enumerate(texts))


def plain_groups(rows, k, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("shingle", "percent", "rare", "single"), [(4, 85, 32, 256), (5, 80, 1, 8), (2, 60, 2, 20)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, shingle, percent, rare, single):
    """Small limits send the same rows through frequent classes, combined keys and several parts."""
    monkeypatch.setattr(near_copies, "PART_CHARS", 2000)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(docs, shingle, percent, rare, single, block=6).collect()}
    assert found == plain_groups(rows, shingle, percent)


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(2)
    for size in (10, 60, 300, 1500):
        for _ in range(20):
            a = rng.integers(0, 2**60, size)
            differ = rng.integers(1, max(2, int(size * 0.08)))
            b = np.append(a[differ:], rng.integers(0, 2**60, rng.integers(0, differ + 1)))
            if 100 * (size - differ) < 85 * len(np.union1d(a, b)):
                continue
            shared = np.intersect1d(a, b)
            mine = [near_copies.keys_of(len(x), shared[:0], shared, 85) for x in (a, b)]
            assert len(np.intersect1d(*mine)), (size, differ)


def test_near_copies_of_rows_without_or_with_repeated_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, "a b c d e f g h"), (3, None)], "doc_id long, text string")
    found = sorted(near_copies.near_copies(docs).collect(), key=str)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 7), (3, 3), (7, 7), (7, 7)]
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_repeats_equal_a_plain_scan(spark):
    rows = corpus(4) + [(900, "a b c d a b c d a b c d a b c d"), (901, "a " * 30)]
    window, seen, expected = 5, set(), {}
    for i, text in rows:
        words = re.findall(WORD, text or "")
        keep = [True] * len(words)
        for j in range(len(words) - window + 1):
            run = tuple(words[j : j + window])
            if run in seen:
                keep[j : j + window] = [False] * window
            seen.add(run)
        expected[i] = (len(words), " ".join(w for w, k in zip(words, keep) if k))
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: (r["n_words"], r["text"]) for r in repeats.remove_repeats(docs, window).collect()}
    assert found == expected


def test_repeats_keep_rows_alike_and_take_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e"), (2, None)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in repeats.remove_repeats(docs, 3).collect())
    assert found == [(0, "a b c d e"), (1, ""), (1, ""), (2, "")]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_fingerprints_of_texts_and_their_edits(spark):
    rows = [(i * 3, t) for i, t in corpus(9)]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert len(found) == len(rows)
    texts = [t or "" for _, t in rows]
    for (i, _), text, after in zip(rows, texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        own, new, following = (tree[0] for tree in fingerprints.trees([text, edited, after]))
        assert (found[i]["fingerprint"], found[i]["edited_fingerprint"]) == (own, new)
        assert found[i]["near_edited"] == pytest.approx(fingerprints.likeness(own, new))
        assert found[i]["near_next"] == pytest.approx(fingerprints.likeness(own, following))
    by_text = {}
    for text, (tree, _) in zip(texts, fingerprints.trees(texts)):
        assert by_text.setdefault(text, tree) == tree
    assert len(set(by_text.values())) == len(by_text)


def test_a_fingerprint_locates_an_edit(spark):
    text = "\n".join(f"Line {i} says {i * i} things." for i in range(200))
    one, other = (t for t, _ in fingerprints.trees([text, text.replace("Line 100 ", "Row 100 ")]))
    assert 1 <= len(fingerprints.differing_sections(one, other)) <= 2
    assert 0.97 < fingerprints.likeness(one, other) < 1
    single = fingerprints.fingerprint_edits(spark, spark.createDataFrame([(None, None)], "doc_id long, text string")).collect()
    assert len(single) == 1 and single[0]["n_chars"] == 0


def test_shingle_sets_hold_each_shingle_of_a_document_once():
    texts = ["a b a b a b", None, "a b a b", "c", "", "a b", "A b a B"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    tokens, first, sets = near_copies.shingle_sets(batch, 2)
    own = [tokens[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    assert [len(o) for o in own] == [2, 0, 2, 1, 0, 1, 2]
    assert all(o == sorted(set(o)) for o in own)
    assert own[0] == own[2] == own[6] and sets[0] == sets[2] == sets[6] != sets[5]
