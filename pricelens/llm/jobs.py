"""Ready-to-run jobs: each reads tables of a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.bitsliced import top_inner_products
from pricelens.llm.minhash import minhash_groups
from pricelens.llm.neighbours import nearest_vectors
from pricelens.llm.packing import pack_documents
from pricelens.llm.pieces import Pieces, encode_documents
from pricelens.llm.quality import fit_quality, quality
from pricelens.llm.resampling import resample
from pricelens.llm.simhash import simhash_groups
from pricelens.llm.site_style import main_text
from pricelens.llm.spelling import spelling_variants
from pricelens.llm.suffixes import remove_repeats
from pricelens.llm.toxicity import fit_toxicity, toxicity
from pricelens.llm.url_templates import Rule, judge_urls

# Scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.7, 0.5
# Standing decisions on hosts and parts of them.
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary(tokenizers: str | None = None) -> str:
    """The JSON text of the word-level tokenizer, read on the driver and sent with the tasks."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of 4-word shingles at most 4 bits apart."""
    return simhash_groups(_table(spark, folder, "documents"), words=4, radius=4)


def inner_product_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding against all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens. ``tokenizers`` is the folder of
    the vocabulary files, by default that of the environment variable TOKENIZER_DIR."""
    return pack_documents(_table(spark, folder, "documents"), word_vocabulary(tokenizers))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL: by a written rule, else by its path template."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier too."""
    kept = remove_repeats(_table(spark, folder, "documents"), length=100)
    return kept.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    return main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. Labels are learned from two thirds of the ids; the other
    third is held out, to measure the scores on."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its metadata, and the score of either view."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality(model).alias("scores")).select("doc_id", "scores.*")
    return scored.withColumn("predicted", (F.col("quality") >= GOOD_FROM).cast("int"))


def piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives back its text.
    ``tokenizers`` is the folder of the vocabulary files, by default TOKENIZER_DIR."""
    pieces = Pieces.load(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_documents(_table(spark, folder, "documents"), pieces)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "round_trip")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by greedy search of a neighbour graph."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents drawn towards the words of the benchmark texts, ranked; the
    others without a rank."""
    drawn = resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), longest=1, percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their 3-word shingles, and the one to keep of each."""
    return minhash_groups(_table(spark, folder, "documents"), words=3, percent=85)


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with its more common spelling one edit away."""
    return spelling_variants(_table(spark, folder, "documents"), least_letters=6, least_count=5, times=5)
