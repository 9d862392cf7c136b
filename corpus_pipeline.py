"""A training corpus from raw documents, in five stages.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables. All but the last return documents with their columns unchanged.
Empty tables give empty results. Ids must not be null or repeated.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, jobs, packing, secrets, set_join
from tidemark.sources.tables import work_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters, null texts included, and those surely in none of the known languages."""
    found = jobs.name_languages(docs, jobs.read(spark, sf_dir, "documents"))
    rejected = found.where("language is null or language = 'und' and probability > 0.99").select("doc_id").checkpoint()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; texts without words are in none and stay."""
    groups = set_join.similar_documents(docs, width=5, similarity="0.8")
    repeats = groups.where("component_id != doc_id").select("doc_id").checkpoint()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null texts contain none."""
    leaks = decontamination.contained_items(docs, jobs.read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take secrets out of the texts; every document stays, and null texts stay null."""
    return secrets.redact(docs, secrets.find_secrets(docs, path_col="source"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; a null text counts as empty."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), jobs.END_ID, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
