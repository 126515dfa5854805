"""From raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents.parquet`` and ``labels.parquet`` in ``folder``. Each
stage's result is written as Parquet under the cluster's shared checkpoint folder and read
again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import quality
from farelake.llm.labelled import fitting_sample
from farelake.llm.mixing import mixed_documents, word_count
from farelake.llm.near_copies import near_copies
from farelake.llm.packing import pack, text_cluster
from farelake.llm.private_data import sanitise
from farelake.llm.storage import saved, shared_folder


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit(fitting_sample(docs, "quality", labels))
    return quality.add_scores(spark, docs, model, "_score").where(F.col("_score") >= quality.KEEP).drop("_score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows are judged by id and text: of two documents that share an id, a copy goes and a unique one
    stays. Rows alike in both count as one. Rows without an id stay unless they copy one with an id.
    """
    key, text = ["doc_id", "_tie"], F.coalesce("text", F.lit(""))
    groups = near_copies(docs, shingle=5, percent=80).withColumnRenamed("tie", "_tie")
    copied = ~F.col("component_id").eqNullSafe(F.col("doc_id"))
    marks = groups.groupBy(*key).agg(F.max(copied).alias("copied"), F.count("*").alias("rows")).where("copied or rows > 1")
    marks = saved(marks.toDF("_id", "_own", "_copied", "_rows"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_tie") == F.col("_own"))
    named = docs.withColumn("_tie", F.xxhash64(text))
    kept = named.join(marks, same, "left_anti")
    repeated = marks.where("not _copied")
    if not repeated.isEmpty():
        kept = kept.unionByName(named.join(repeated, same, "left_semi").dropDuplicates(key))
    return kept.select(*docs.columns)


def remove_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take personal data out of the texts."""
    return _measured(sanitise(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents, so that sources reach their target shares."""
    return _measured(mixed_documents(spark, docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign pieces of documents to training sequences."""
    text = F.col("text")
    return pack(docs.select("doc_id", "source", text_cluster(text).alias("cluster"), word_count(text).alias("size")))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_each),
    ("personal data", remove_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
