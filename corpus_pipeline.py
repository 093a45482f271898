"""From raw documents to training sequences.

Each stage takes what the one before it kept: poor documents go, toxic documents go,
one document of each near-duplicate group stays, passages that an earlier document
holds too are cut out, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.jobs import GOOD_FROM, TOXIC_FROM, word_vocabulary
from pricelens.llm.packing import pack_documents
from pricelens.llm.quality import fit_quality, quality
from pricelens.llm.simhash import simhash_groups
from pricelens.llm.storage import Scratch
from pricelens.llm.suffixes import remove_repeats
from pricelens.llm.toxicity import fit_toxicity, toxicity

# A column name of the pipeline's own.
PLACE = "_place_in_table"


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(docs, _labels(spark, folder))
    return docs.filter(quality(model)["quality"] >= GOOD_FROM)


def civil_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not count as toxic."""
    model = fit_toxicity(docs, _labels(spark, folder))
    return docs.filter(toxicity(model) < TOXIC_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near-duplicates. Rows are told apart by their place in the
    stored table, so repeated and missing ids do no harm."""
    placed = docs.withColumn(PLACE, F.monotonically_increasing_id())
    groups = simhash_groups(placed.select(F.col(PLACE).alias("doc_id"), "text"), words=4, radius=4)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(PLACE))
    return placed.join(first, PLACE, "left_semi").select(docs.columns)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that also start earlier. One that loses everything
    stays, with an empty text. Further columns pass through, whatever their names."""
    others = {f"{PLACE}{i}": c for i, c in enumerate(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))}
    renamed = docs.select("doc_id", "text", *[F.col(c).alias(own) for own, c in others.items()])
    kept = remove_repeats(renamed, length=100, whole_characters=True, carried=list(others))
    text = F.decode("kept", "UTF-8")
    back = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("bigint")}
    back |= {c: F.col(own) for own, c in others.items()}
    return kept.select(*[back[c].alias(c) for c in docs.columns])


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in a training sequence."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", civil_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", documents_without_repeats),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing out what each returns."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
