"""The corpus operators over a folder of tables, each with its production settings.

Every function takes the session and the folder and returns one row per document,
page or piece, with texts and ids as digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm import clustering, exact, licenses, middle, overlap, packing, quality, sharding, simhash, text_rules, token_files, toxicity, url_rules
from stowline.llm.tokens import read_tokenizer
from stowline.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4,096 tokens."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), word_tokenizer())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays in its place."""
    found = exact.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = overlap.overlap(docs, _table(spark, folder, "benchmark")).select("document.doc_id", "shared.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.coalesce("longest.length", F.lit(0)).alias("longest_passage"), F.col("longest.start").alias("longest_start"), F.col("longest.item").alias("longest_item"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to packed files and reads them back."""
    path = work_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, word_tokenizer())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licences(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and the rule that allows or blocks it."""
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, start string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def _fold(parts: int) -> Column:
    """The part of the documents that a row belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _rated(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    rated = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").withColumn("label", F.col("toxic"))
    machine = toxicity.train(docs, labels.where(_fold(5) != 0))
    return _rated(docs, _fold(5) == 0, toxicity.toxicity(machine))


def quality_field(spark: SparkSession, folder: str, docs: DataFrame) -> quality.LineField:
    """The quality model, learned from two thirds of the labelled documents."""
    labels = _table(spark, folder, "labels").withColumn("label", F.col("quality"))
    return quality.train(docs, labels.where(_fold(3) != 1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality."""
    docs = _table(spark, folder, "documents")
    return _rated(docs, _fold(3) == 1, quality.quality(quality_field(spark, folder, docs)))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal count, clustered by language, source, size and id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, 40, by=("lang", "source", "size", "doc_id"), ties=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def kept_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the text rules, and the counts behind it."""
    docs = _table(spark, folder, "documents")
    judged = docs.select("doc_id", text_rules.judge_texts(quality_field(spark, folder, docs)).alias("j"))
    return judged.select("doc_id", *(f"j.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster of forty, how far it lies from the centroid, and how tight the clusters are."""
    rows, centroids = clustering.cluster_vectors(_table(spark, folder, "embeddings"))
    sums = {r["cluster"]: int(r["s"]) for r in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(i, sums.get(i, 0), sum(sums.values()), d) for i, d in enumerate(digests)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in the middle and put together again."""
    rows = _table(spark, folder, "documents").select("doc_id", middle.fill_in_middle().alias("m"))
    return rows.select("doc_id", "m.n", "m.form", "m.prefix_chars", "m.middle_chars", F.sha2("m.output", 256).alias("output_sha256"),
                       F.sha2(middle.restore(F.col("m.output"), F.col("m.form")), 256).alias("restored_sha256"))
