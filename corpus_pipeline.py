"""From raw documents to training shards: clean, de-duplicate, decontaminate, mix and deal."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm import decontamination, mixing, near_duplicates, sharding, toxicity

LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
SHARDS = 24


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten-word passages of benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the languages get their target shares; every document stays at least once."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id")
    packed = docs.select("text", F.struct(*docs.columns).alias("document"))
    judged, domains = mixing.with_domain_chances(packed, docs.join(labels, "doc_id", "left_semi"), "lang")
    rated = mixing.with_rates(judged.drop("text").checkpoint(), domains, LANGUAGE_SHARES, least=1.0)
    times = F.sequence(F.lit(1), mixing.copies(F.col("document.doc_id")))
    return rated.select("document", F.explode(times)).select("document.*")


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal documents to shards that all hold the same mixture of sources."""
    return sharding.interleave_by_source(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; each is stored below the shared checkpoint folder."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
