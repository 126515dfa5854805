"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. As often as a source fits into its budget as a whole, all
its documents are taken (complete epochs). For the rest, each document draws an exponential
key, divided by its quality weight; documents are taken in the order of their keys until the
budget is used up, and of the last one only as many words count as fit. This is Efraimidis and
Spirakis' sampling: better documents tend to come first.

Spark cuts the sorted keys into ranges of even size, whatever the weights, so that the running sums of
a large source are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import saved

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of letters and spaces among a text's characters."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - other / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_EPOCHS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, have the repeating ``weights`` and share the total
    of all sizes by them. No source gives more than ``most`` times its size; what is left over
    goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def mix(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_EPOCHS, seed: int = 11) -> DataFrame:
    """Decide how many words the mix takes from each document.

    ``docs`` has ``doc_id, source, size`` (words) and ``weight`` (above 0; null or less counts as
    the least weight). Returns ``doc_id, source, size, source_size, target, taken``. A source's
    taken words add up to its target, rounded down. Keys come from a hash of the id, so a rerun
    takes the same; rows that repeat an id are drawn together. Documents without words take none.
    """
    size = F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long")
    docs = saved(docs.select("doc_id", "source", size.alias("size"), "weight"))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size")).collect()  # a row for each source
    goal = targets({r["source"]: r["source_size"] for r in sources}, weights, most)
    plan = spark.createDataFrame(
        [(r["source"], r["source_size"], goal[r["source"]]) for r in sources],
        "source string, source_size long, target double",
    )
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(1e-3))
    keyed = (
        docs.join(F.broadcast(plan.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("key", -F.log(even) / weight)
    )
    keyed = saved(keyed.repartitionByRange("source", "key", "doc_id", "size").withColumn("range", F.spark_partition_id()))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.groupBy("source", "range").agg(F.sum("size").alias("sum")).withColumn("before", F.coalesce(F.sum("sum").over(by_range), F.lit(0)))
    before = before.select(F.col("source").alias("name"), F.col("range").alias("nth"), "before")
    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target")) - epochs * F.col("source_size")
    ahead = F.col("before") + F.col("running") - F.col("size")
    return (
        keyed.withColumn("running", F.sum("size").over(in_range))
        .join(before, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("nth")))
        .withColumn("taken", (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - ahead))).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document taken several times is several rows. Texts stay whole: the last document drawn from a
    source, of which the mix takes a part, is taken or left out, whichever is nearer to the target.
    Rows that repeat an id and a size are taken alike.
    """
    columns, text = docs.columns, F.col("text")
    sized = docs.select("doc_id", "source", word_count(text).alias("size"), prose_weight(text).alias("weight"))
    copies = F.round(F.max("taken") / F.col("size")).cast("int")
    taken = mix(spark, sized).where("size > 0").groupBy("doc_id", "size").agg(copies.alias("_copies")).where("_copies > 0")
    taken = taken.select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), "_copies")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_size"))
    rows = docs.withColumn("_own", word_count(text)).join(taken, same)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents by source."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.col("text")
    return mix(spark, docs.select("doc_id", "source", word_count(text).alias("size"), prose_weight(text).alias("weight"))).drop("source")
