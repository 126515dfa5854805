"""Filter audits against running every order on the documents."""

import re
from itertools import permutations

import numpy as np

from farelake.llm import filter_audit

NAMES = filter_audit.FILTERS

# Made up for the test: short, repetitive, shouting, marked-up, copied, empty and clean texts.
CLEAN = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (5, "a", CLEAN, 1, 0), (6, "a", CLEAN, 1, 0), (7, "b", CLEAN, None, 1), (8, None, None, 0, 1), (9, "a", "", 1, 1),
    (10, "a", "same " * 80, 0, 0), (11, "b", CLEAN.upper(), None, None), (12, "b", CLEAN + " é$", 1, 0),
    (13, "b", "A B " * 60 + "#", 0, 1), (14, "", "x | y", None, None), (15, "a", CLEAN + " more", 1, 0), (16, "a", "same " * 80, 1, 1),
]


def failed(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": copied,
    }
    return "".join(f for f, fails in checks.items() if fails)


def plain_audit(docs):
    """``docs``: part, failed filters, good, toxic."""
    rows = []
    for part in {d[0] for d in docs}:
        own, total, new = [d[1:] for d in docs if d[0] == part], dict.fromkeys(NAMES, 0), []
        for order in permutations(NAMES):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                total[f] += len(gone)
                fails, only = sum(f in d[0] for d in own), sum(f == d[0] for d in own)
                new.append((part, "".join(order), step, len(left), len(gone), fails - len(gone), only, sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        rows += [(*r, total[r[1][r[2] - 1]]) for r in new]
    return sorted(rows)


def tables(spark, tmp_path, rows):
    docs = [(i, s, t, "clash") for i, s, t, _, _ in rows]
    spark.createDataFrame(docs, "doc_id long, source string, text string, part string").write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, q, x) for i, _, _, q, x in rows if q is not None or x is not None] * 2  # labels repeat
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_query_equals_running_all_orders(spark, tmp_path):
    seen, docs = set(), []
    for _, source, text, good, toxic in TEXTS:
        docs.append((source or "", failed(text or "", (text or "") in seen), good, toxic))
        seen.add(text or "")
    found = filter_audit.filter_interactions(spark, tables(spark, tmp_path, TEXTS)).collect()
    assert sorted(map(tuple, found)) == plain_audit(docs)


def test_repeated_and_missing_ids(spark):
    """Rows with the smallest id of a text pass the filter for copies, as do rows without an id."""
    rows = [(None, "x"), (3, "x"), (3, "x"), (4, "x"), (4, "x"), (5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' as source")
    copied = [(r["doc_id"], bool(r["failed"] & 16)) for r in filter_audit.judged(docs).collect()]
    assert sorted(copied, key=str) == [(3, False), (3, False), (4, True), (4, True), (5, False), (None, False)]
    assert filter_audit.judged(docs.limit(0)).count() == 0


def test_audit_of_an_empty_table(spark):
    marked = spark.createDataFrame([], "part string, failed int, good boolean, toxic boolean")
    assert filter_audit.audit(marked).collect() == []


def test_orders_through_the_lattice():
    reach, leave = filter_audit.order_counts(4)
    assert reach[-1] == leave[0] == 24
    for size in range(5):  # every order passes one state of each size
        assert sum(reach[s] * leave[s] for s in range(16) if bin(s).count("1") == size) == 24


def test_distinct_words_of_many_documents():
    rng = np.random.default_rng(3)
    words = [rng.integers(0, 9, n).astype(np.uint64) << np.uint64(50) for n in (0, 5, 40, 0, 3)]
    first = np.append(0, np.cumsum([len(w) for w in words]))
    assert filter_audit.distinct_words(np.concatenate(words), first).tolist() == [len(set(w.tolist())) for w in words]
