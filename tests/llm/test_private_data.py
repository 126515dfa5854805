"""Personal data in invented texts; no value here belongs to anyone."""

import random
import re

from pyspark.sql import functions as F

from farelake.llm import private_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return {"email": True, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_values_equal_plain_patterns(spark):
    random.seed(8)
    parts = ["a@b.c", "x%", "@", ".", "..", " ", "-", "+", "1", "25", "256", "4111111111111111", "é", "😀", "(", "+1 (555) 010-0001", "10.0.0.1", "a.b@c-d.e.f", "0000"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 12))) for _ in range(600)]
    texts += [None, "", "9" * 30_000, "1 " * 20_000, "a" * 30_000 + "@b.cc", "1.2.3.4.5.6.7.8", "a@b.c%d@e.f", "+" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", pd_.written(pd_.values_in(F.coalesce("text", F.lit("")))).alias("spans")).collect()
    for r in found:
        text = texts[r["doc_id"]] or ""
        expected = [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert r["spans"] == ",".join(expected), text[:200]


def test_terms_that_reveal_a_value_are_found(spark):
    random.seed(3)
    filler = lambda: " ".join(random.choices(["lorem", "ipsum", "dolor", "amet", "elit", "sed"], k=12))
    rows = [(i, f"{filler()} Zebulon writes from zeb@example.com {filler()}") for i in range(5)]
    rows += [(10 + i, f"{filler()} writes {filler()}") for i in range(60)]
    rows += [(90, f"{filler()} Quillon at q@example.com {filler()}")] * 4  # copies prove nothing
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: r for r in pd_.private_spans(docs).collect()}
    assert {s["value"] for i in range(5) for s in spans[i]["terms"]} == {"Zebulon", "from"}
    assert not spans[90]["terms"] and len(spans[90]["found"]) == 1
    for s in spans[2]["terms"]:
        assert rows[2][1][s["start"] : s["end"]] == s["value"]


def test_revealing_terms_are_removed_wherever_they_stand(spark):
    random.seed(4)
    filler = lambda n=12: " ".join(random.choices(["lorem", "ipsum", "dolor", "amet", "élan", "😀"], k=n))
    rows = [(i, f"{filler()} Zebulon: zebulon@example.com {filler()}") for i in range(30)]
    rows += [(40, f"{filler(900)} ZEBULON {filler(900)} zebulon"), (41, "Zebulon"), (42, f"{filler()} Zebulons")]
    rows += [(100 + i, filler()) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["terms"]] for r in pd_.private_spans(docs).collect()}
    for i, text in rows:
        assert spans[i] == [m.span() for m in re.finditer(r"\bzebulon\b", text, re.I)], text[:200]
    out = {r["doc_id"]: r["text"] for r in pd_.sanitise(docs).collect()}
    assert out[41] == "" and "zebulon" not in out[40].lower() and out[42] == rows[32][1]
    assert all(" : <EMAIL> " in out[i] for i in range(30))


def test_copies_and_signatures_count_by_text(spark):
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "rstvz"]
    filler = lambda i: " ".join(random.Random(i).choices(words, k=20))
    # Invented people: Quillon's texts have many copies, Yorrick's signature never changes.
    copied = [f"{filler(i)} Quillon q@example.com {filler(-i)}" for i in range(1, 11)] * 20
    signature = "-- with kind regards from all of us in the office, Yorrick y@example.com, thank you for reading this message to the end"
    signed = [f"{filler(100 + i)} {signature}" for i in range(12)]
    once = [f"{filler(200)} Umbriel u@example.com {filler(201)}"] * 50
    texts = copied + signed + once + [filler(1000 + i) for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {r["doc_id"]: {s["value"] for s in r["terms"]} for r in pd_.private_spans(docs).collect()}
    assert all("Quillon" in terms[i] for i in range(200))
    assert all("Yorrick" in terms[200 + i] for i in range(12))
    assert not any("Umbriel" in found for found in terms.values())


def test_sanitised_rows_keep_their_columns(spark):
    rows = [(1, "Mail a@b.cc, call +1 (555) 010-0001 now", 5), (1, "clean", 5), (None, None, 5), (2, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms int")
    out = pd_.sanitise(docs)
    assert out.columns == docs.columns
    assert sorted("-" if r["text"] is None else r["text"] for r in out.collect()) == ["", "-", "Mail <EMAIL>, call <PHONE> now", "clean"]
    assert pd_.sanitise(docs.limit(0)).count() == 0


def test_terms_reveal_what_rare_values_share(spark):
    """Invented people at one firm: no address occurs twice, but the firm's name only stands near them."""
    filler = lambda i: " ".join(random.Random(i).choices([f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "rstvz"], k=20))
    texts = [f"{filler(i)} Ombrant p{i}@ombrant.example {filler(-i)}" for i in range(1, 7)] + [f"{filler(50)} the firm ombrant {filler(51)}"]
    texts += [f"{filler(100 + i)} p{i}@mail.example {filler(900 + i)}" for i in range(40)] + [filler(2000 + i) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: {s["value"] for s in r["terms"]} for r in pd_.private_spans(docs).collect()}
    assert all("Ombrant" in found[i] for i in range(6)) and "ombrant" in found[6]
    assert not any(terms for i, terms in found.items() if i > 6)
