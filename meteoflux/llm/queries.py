"""Each operator over the tables of one folder, with the columns that reports need."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm import decontamination, encoding, mixing, near_duplicates, neighbours, personal_data, quality, search, sharding, substring_dedup, suffix_dedup, toxicity


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of plain identifiers, their digest, and all spans as text."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents"))
    plain = F.filter("spans", lambda span: ~span["disguised"])
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(plain, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    disguised = F.size(F.filter("spans", lambda span: span["disguised"])).cast("long")
    return found.select("doc_id", *counts, F.sha2(as_text(plain), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"), disguised.alias("n_disguised"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 training shards: where each document goes."""
    text = F.coalesce("text", F.lit(""))
    sized = _read(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = sharding.interleave_by_source(sized, 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with ten-word passages of benchmark items."""
    found = decontamination.find_benchmark_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without word sequences of 35 or more that occur elsewhere."""
    kept = substring_dedup.remove_repeated_passages(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without byte strings of 200 or more that occur elsewhere."""
    kept = suffix_dedup.remove_repeated_strings(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    documents, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    third = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3))
    scored = toxicity.score_toxicity(documents, toxicity.train(documents, labels.where(third != 1)))
    return scored.select("doc_id", (third == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from heuristic labellers alone; good ones score 0.5 or more."""
    documents = _read(spark, folder, "documents")
    scored = quality.score_quality(documents, quality.train(documents))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("keep"), "bad_votes")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Class of nearly equal texts of every document."""
    return near_duplicates.near_duplicate_classes(_read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages get their target shares of all words."""
    documents = _read(spark, folder, "documents")
    labelled = documents.join(_read(spark, folder, "labels").select("doc_id"), "doc_id", "left_semi")
    judged, domains = mixing.with_domain_chances(documents, labelled, "lang")
    rated = mixing.with_rates(judged.select("doc_id", "words", "chances").checkpoint(), domains, LANGUAGE_SHARES)
    chances = [F.round(F.col("chances")[number], 6).alias(f"chance_{name}") for number, name in enumerate(domains)]
    return rated.select("doc_id", F.col("words").cast("long").alias("n_words"), *chances, "rate", mixing.copies(F.col("doc_id")).alias("copies"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they stand for."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = encoding.decode_documents(encoding.encode_documents(_read(spark, folder, "documents"), tokenizer_file), tokenizer_file)
    tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return texts.select("doc_id", tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
