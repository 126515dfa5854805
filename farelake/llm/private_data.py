"""Information-theoretic removal of personal data, in DataFrame functions only.

Four patterns find protected values: email and IP addresses, card and phone numbers. Terms near
a value may reveal it as well. The corpus tells how strongly: with n(t) texts that hold term t,
and n(t, v) texts in which t stands near value v, the pointwise mutual information of t and v is
compared with the information that v itself carries,

    disclosure(t, v) = log(n(t, v) * N / (n(t) * n(v))) / log(N / n(v)),

where N counts all texts and n(v) those with v. Copies of a text count as one text everywhere. It
is 1 if t never occurs without v. Most values stand in one text only and tell nothing, so v may also
be what values share: the domain of addresses, the network of IP addresses, the first digits of
numbers. A term near v in at least ``SUPPORT`` texts whose disclosure reaches ``THRESHOLD`` is
treated like the value it reveals, wherever it stands: away from the value it gives away most.
Values become the name of their kind, revealing terms are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved

AROUND = 48  # characters on either side of a value in which terms count as near
SUPPORT = 3
THRESHOLD = 0.9
PIECE = 200  # characters of a text whose terms are located together
FEW = 500_000  # up to so many terms are sent to every task
KINDS = ("email", "ip", "card", "phone", "term")

# A match begins where a run of its characters does, or right after the match before it (\G).
# Quantifiers are possessive, so that long runs take neither time nor stack.
_MAIL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without a match of these can't have one of the patterns.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_TERM = r"[\p{L}][\p{L}\p{N}]{2,}+"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def located(text: Column, pattern: str, kind: str, offset: Column | None = None) -> Column:
    """All matches of a pattern as ``kind, start, end, value``; positions in code points."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(pieces, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    begin = F.struct((F.lit(0) if offset is None else offset).cast("int").alias("at"), F.array().cast(_SPANS).alias("out"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.cast("int").alias("start"), end.cast("int").alias("end"), step["hit"].alias("value"))
        return F.struct(end.cast("int").alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    return F.aggregate(F.filter(steps, lambda s: s["hit"].isNotNull()), begin, add, lambda done: done["out"])


def pieces_of(text: Column) -> Column:
    """A text as ``at, piece``: parts of about ``PIECE`` characters that cut no word, so that the
    work of locating terms grows with the length of a text and not with its square."""
    parts = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}+[\p{{L}}\p{{N}}]*+"), F.lit(0))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,piece:string>>").alias("out"))

    def add(done: Column, part: Column) -> Column:
        piece = F.struct(done["at"].alias("at"), part.alias("piece"))
        return F.struct((done["at"] + F.length(part)).alias("at"), F.concat(done["out"], F.array(piece)).alias("out"))

    return F.aggregate(parts, begin, add, lambda done: done["out"])


def term_key(term: Column) -> Column:
    """A number for a term in any case."""
    return F.xxhash64(F.lower(term))


def small(terms: DataFrame) -> DataFrame:
    """``terms``, sent to every task if they are few, so that the texts they are looked up in stay
    where they are."""
    terms = saved(terms)
    return F.broadcast(terms) if terms.count() <= FEW else terms


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit at the end of a string of digits is right."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    # Compared as text, as a part may be longer than any number type.
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: p.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & passes_luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _only_valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: VALID[kind](s["value"]))


def values_in(text: Column) -> Column:
    """Protected values of a text, by kind, then start."""
    found = []
    for kind, pattern in PATTERNS.items():
        valid = _only_valid(located(text, pattern, kind), kind)
        hint = text.contains("@") if kind == "email" else text.rlike(HINTS[kind])
        found.append(F.when(hint, valid).otherwise(F.array().cast(_SPANS)))
    return F.concat(*found)


def entities(span: Column) -> Column:
    """A value and what it shares with others, as hashes: domain, network, or first six digits."""
    value = F.lower(span["value"])
    shared = F.when(span["kind"] == "email", F.substring_index(value, "@", -1)).when(span["kind"] == "ip", F.substring_index(value, ".", 3))
    shared = F.coalesce(shared, F.left(_digits(value), F.lit(6)))
    return F.array(F.xxhash64(value), F.xxhash64(F.lit("shared"), span["kind"], shared))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``tie, text``: every different text once, with a hash as its name; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64(text).alias("tie"), text.alias("text")).dropDuplicates(["tie"])


def find_values(texts: DataFrame) -> DataFrame:
    """``tie, found, near``: each text's values, and for each value its entities and the terms near
    it."""
    docs = texts.withColumn("found", values_in(F.col("text")))

    def near(span: Column) -> Column:
        start = F.greatest(F.lit(0), span["start"] - AROUND)
        before = F.substring(F.col("text"), start + 1, span["start"] - start)
        after = F.substring(F.col("text"), span["end"] + 1, F.lit(AROUND))
        # Words that the edge may have cut don't count.
        before = F.when(start > 0, F.regexp_replace(before, r"^[\p{L}\p{N}]+", blank_start(before))).otherwise(before)
        after = F.when(F.length(after) == AROUND, F.regexp_replace(after, r"[\p{L}\p{N}]+$", "")).otherwise(after)
        terms = F.concat(located(before, _TERM, "term", start), located(after, _TERM, "term", span["end"]))
        return F.struct(entities(span).alias("entities"), terms.alias("terms"))

    return docs.select("tie", "found", F.transform("found", near).alias("near"))


def blank_start(text: Column) -> Column:
    """As many spaces as the letters and digits that ``text`` begins with."""
    return F.repeat(F.lit(" "), F.length(F.regexp_extract(text, r"^[\p{L}\p{N}]+", 0)))


def terms_of(text: Column) -> Column:
    """The different terms of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)), term_key))


def revealing_terms(texts: DataFrame, found: DataFrame, support: int = SUPPORT, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of ``term`` and ``value`` (an entity), as hashes, whose disclosure reaches the threshold.

    Terms are counted before they meet the pairs, so frequent ones never multiply.
    """
    near = found.select("tie", F.explode("near").alias("near")).select("tie", F.explode("near.entities").alias("value"), "near.terms.value")
    near = near.toDF("tie", "value", "terms").select("tie", "value", F.explode("terms").alias("term"))
    pairs = near.select("tie", "value", term_key(F.col("term")).alias("term")).distinct()
    pairs = saved(pairs.groupBy("term", "value").agg(F.count("*").alias("both")).where(F.col("both") >= support))
    if pairs.isEmpty():
        return pairs.select("term", "value")
    uses = texts.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("uses"))
    values = found.select("tie", F.explode(F.flatten("near.entities")).alias("value")).distinct().groupBy("value").agg(F.count("*").alias("holders"))
    total = found.count()
    shared = F.log(F.least("both", "uses") * total / (F.col("uses") * F.col("holders")))
    own = F.log(total / F.col("holders"))
    scored = pairs.join(uses, "term").join(values, "value")
    return scored.where((own > 0) & (shared >= threshold * own)).select("term", "value")


def term_spans(texts: DataFrame, found: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place where one of ``terms`` stands in any text: ``tie, span``.

    Terms are only located in texts that hold one.
    """
    terms = small(terms)
    holders = texts.select("tie", F.explode(terms_of(F.col("text"))).alias("term")).join(terms, "term").select("tie").distinct()
    pieces = texts.join(holders, "tie").select("tie", F.explode(pieces_of(F.col("text"))).alias("part"))
    spans = pieces.select("tie", F.explode(located(F.col("part.piece"), _TERM, "term", F.col("part.at"))).alias("span"))
    # A value may touch a term without a space; only its surroundings have that term by itself.
    beside = found.select("tie", F.explode(F.flatten("near.terms")).alias("span"))
    return spans.unionByName(beside).withColumn("term", term_key(F.col("span.value"))).join(terms, "term").drop("term")


def spans_by_text(docs: DataFrame, support: int = SUPPORT, threshold: float = THRESHOLD) -> DataFrame:
    """``tie, found, terms`` of every different text: its values and all its revealing terms."""
    texts = saved(distinct_texts(docs))
    found = saved(find_values(texts))
    none = F.array().cast(_SPANS)
    terms = saved(revealing_terms(texts, found, support, threshold).select("term").distinct())
    if terms.isEmpty():
        return found.select("tie", "found", none.alias("terms"))
    spans = term_spans(texts, found, terms).groupBy("tie").agg(F.array_sort(F.collect_set("span")).alias("terms"))
    return found.drop("near").join(spans, "tie", "left").select("tie", "found", F.coalesce("terms", none).alias("terms"))


def private_spans(docs: DataFrame, support: int = SUPPORT, threshold: float = THRESHOLD) -> DataFrame:
    """Everything to protect in each document: ``doc_id, tie, found, terms``.

    ``found`` has the values, ``terms`` all revealing terms, both as arrays of
    ``kind, start, end, value``; ``tie`` is a hash of the text. Null texts count as empty. Rows with
    one text get the same spans, whatever their ids. Other columns aren't read.
    """
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"))
    return rows.join(spans_by_text(docs, support, threshold), "tie").select("doc_id", "tie", "found", "terms")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with values replaced by their kind in angle brackets and terms removed.

    Of overlapping spans the first decides, values before terms that start with them, and what
    they cover together is replaced once.
    """
    fields = lambda s: F.struct(s["start"].alias("start"), (s["kind"] == "term").alias("is_term"), s["end"].alias("end"), s["kind"].alias("kind"))
    ordered = F.array_sort(F.transform(spans, fields))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def add(done: Column, span: Column) -> Column:
        inside = span["start"] < done["at"]
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        more = F.concat(done["out"], F.array(kept, label))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(inside, done["out"]).otherwise(more).alias("out"))

    whole = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, add, whole)).otherwise(text)


def sanitise(docs: DataFrame, support: int = SUPPORT, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with personal data taken out of ``text``; all columns and rows stay."""
    columns = docs.columns
    spans = spans_by_text(docs, support, threshold).where((F.size("found") > 0) | (F.size("terms") > 0))
    spans = spans.select(F.col("tie").alias("_tie"), F.concat("found", "terms").alias("_spans"))
    own = F.xxhash64(F.coalesce("text", F.lit("")))
    joined = docs.withColumn("_own", own).join(spans, F.col("_own") == F.col("_tie"), "left")
    text = F.when(F.col("_spans").isNotNull(), redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*columns)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    spans = private_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *[count(k) for k in PATTERNS],
        F.sha2(written(F.col("found")).cast("binary"), 256).alias("base_sha256"),
        written(F.concat("found", "terms")).alias("spans"),
    )
