"""What the corpus queries return for a small folder of tables, against plain versions."""

import hashlib
import random
import re
import zlib

import pytest

from farelake.llm import fingerprints, mixing, near_copies, private_data, quality, repeats, top_products, toxicity
from tests.llm.test_duplicates import WORD, corpus, plain_groups
from tests.llm.test_private_data import PLAIN, valid

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, a shared passage, and invented addresses and numbers."""
    found = [(i, text, ["b", "a", None, "c"][i % 4]) for i, text in corpus(7)]
    extra = ["é😀 " * 9, "mail a.b@x-y.org or +1 555 010 0001", "4111 1111 1111 1111 at 10.0.0.1, not 10.0.0.256", "x " * 60]
    return found + [(200 + i, text, "a") for i, text in enumerate(extra)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    marks = [(i, int(i % 3 > 0), int(i % 7 == 0)) for i, _, _ in rows]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_near_copy_groups(spark, folder, rows):
    found = near_copies.near_copy_groups(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert {r[0]: (r[1], r[2]) for r in found} == plain_groups([(i, t) for i, t, _ in rows], 4, 85)


def test_document_fingerprints(spark, folder, rows):
    found = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, folder).collect()}
    prints = {}
    assert found.keys() == {i for i, _, _ in rows}
    for n, (i, text, _) in enumerate(rows):
        text, following = text or "", rows[(n + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), sha(edited))
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
        for value, own in ((text, "fingerprint"), (edited, "edited_fingerprint")):
            assert prints.setdefault(value, found[i][own]) == found[i][own]
    assert len(set(prints.values())) == len(prints)


def test_repeated_passages(spark, folder, rows):
    seen, want = set(), {}
    for i, text, _ in rows:
        words = re.findall(WORD, text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), sha(" ".join(w for at, w in enumerate(words) if at not in gone)))
    found = repeats.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want and any(w[1] for w in want.values())


def test_source_mix(spark, folder, rows):
    sizes = {i: len(re.findall(WORD, text or "")) for i, text, _ in rows}
    source = {i: s for i, _, s in rows}
    total = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in source.values()}
    goal, taken = mixing.targets(total), dict.fromkeys(total, 0)
    found = mixing.source_mix(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        own = source[r["doc_id"]]
        assert (r["size"], r["source_size"], r["target"]) == (sizes[r["doc_id"]], total[own], pytest.approx(goal[own]))
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[own] += r["taken"]
    assert taken == {s: int(target) for s, target in goal.items()}


def test_personal_data(spark, folder, rows):
    texts = {i: text or "" for i, text, _ in rows}
    kinds = ("n_email", "n_ip", "n_card", "n_phone")
    for r in private_data.personal_data(spark, folder).collect():
        found = [(k, m) for k, p in PLAIN.items() for m in re.finditer(p, texts[r["doc_id"]]) if valid(k, m[0])]
        written = ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in found)
        assert [r[k] for k in kinds] == [sum(f"n_{k}" == kind for k, _ in found) for kind in kinds]
        assert r["base_sha256"] == sha(written) and r["spans"].startswith(written)


def test_nearest_embeddings(spark, tmp_path):
    random.seed(3)
    vectors = [(i, [random.gauss(0, 1 + i % 3) for _ in range(6)]) for i in range(90)]
    vectors += [(100, vectors[20][1]), (120, None), (140, [float("nan")] * 6), (160, [None] + [1.0] * 5), (180, [0.0] * 6)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()}
    whole = {i: [int(64 * x // 1) for x in v] for i, v in stored.items() if v and all(x is not None and x == x for x in v)}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    found = top_products.nearest_embeddings(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize(("query", "least"), [(quality.quality_scores, 0.3), (toxicity.toxicity_scores, 0.5)])
def test_classifiers_mark_held_out_rows_and_apply_their_thresholds(spark, folder, rows, query, least):
    found = query(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == [i for i, _, _ in rows]
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least)
