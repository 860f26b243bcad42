"""The package's queries: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import chat_repair, decontamination, licenses, main_text, merkle_manifest, mixing, near_duplicates, quality_rules
from gridiron.llm import sharding, token_alignment, toxicity, vector_search, warc_index
from gridiron.session import delete_made, state_path, stored
from gridiron.sources.tables import read_table

TOXIC_FROM = GOOD_FROM = 0.3


def warc_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record and return the archives' capture index."""
    path = state_path(spark, "archives", uuid.uuid4().hex)
    warc_index.write_warc(read_table(spark, tables_dir, "pages"), path)
    index = stored(warc_index.read_warc_index(spark, path))
    delete_made(spark, path)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "range", "position", "file", "offset")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    text = main_text.main_text(F.col("html"), main_text.default_model())
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))


def chat_formatting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, in rendered pieces."""
    return chat_repair.repair_chats(read_table(spark, tables_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of word pairs are at least 80% alike."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), width=2, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    documents = read_table(spark, tables_dir, "documents")
    pieces, placed, sources = mixing.mix_sources(documents, block_tokens=256)
    taken = pieces.groupBy(F.col("source").alias("_source"), F.col("start").alias("_start")).agg(F.sum("tokens").alias("taken"))
    targets = sources.select(F.col("source").alias("_of"), "source_size", "target")
    return (placed.select("doc_id", "source", "size", "start")
            .join(taken, F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0), "left")
            .join(targets, F.col("source").eqNullSafe(F.col("_of")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector id, on components in 64ths."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"),
        F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))).alias("_odd")).where("not coalesce(_odd, false)")
    found = vector_search.top_k(vectors.drop("_odd"), F.col("id") % 20 == 0, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible shuffle of all documents into 24 shards of equal row counts."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    placed = sharding.shard_rows(rows, 24, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out quarter."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked after every seventh or so had its length changed."""
    documents = read_table(spark, tables_dir, "documents")
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    tampered = F.when(F.col("n_chars").isNotNull() & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0),
                      merkle_manifest.row_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]))
    leaves = documents.select(F.col("doc_id").alias("id"), F.col("lang").alias("part"),
                              merkle_manifest.row_digest([F.col(c) for c in columns]).alias("leaf"), tampered.alias("changed"))
    return merkle_manifest.prove_rows(leaves).withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fifth."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = quality_rules.fit_quality(documents, labels.where(~held_out))
    scored = quality_rules.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level tokens and pieces of every document, aligned; ``tokenizers`` is the folder of both vocabularies."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                        os.path.join(folder, "piece_bpe_32k.model"))
