"""Ready-to-run corpus jobs over a folder of `<table>.parquet` tables.

Each function takes the session and the folder, and returns a DataFrame. Token jobs
read the tokenizer from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, language, licences, main_text, packing, repetition, secrets, set_join,
                          tokens, vector_links, whitening)

LANGUAGES = ["de", "en", "es", "fr"]
SEQUENCE_TOKENS = 1024
#: Token id that ends each packed document.
END_ID = 2


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in a document, with coverage and place."""
    return licences.find_licences(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text, declared language and source."""
    documents = read(spark, tables_dir, "documents")
    return name_languages(documents, documents)


def name_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    model = language.train_triples(labelled, LANGUAGES, "doc_id", "text", "lang")
    return language.identify_languages(documents, model, LANGUAGES, declared_col="lang", host_col="source")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its main text, markup and address."""
    pages, documents = read(spark, tables_dir, "pages"), read(spark, tables_dir, "documents")
    model = language.train_triples(documents, LANGUAGES, "doc_id", "text", "lang")
    evidence = language.page_evidence(pages, main_text.extract_main_text(pages))
    return language.identify_languages(evidence, model, LANGUAGES, "page_id", declared_col="declared", host_col="host")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of at least 0.98."""
    return vector_links.similar_vectors(read(spark, tables_dir, "embeddings"), 0.98)


def ngram_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return set_join.similar_documents(read(spark, tables_dir, "documents"), width=4, similarity="0.85")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least 80 % of a benchmark item's five-word shingles."""
    return decontamination.contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of bounded length, as few as possible."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path(), END_ID, SEQUENCE_TOKENS)


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in documents, with their places."""
    return secrets.find_secrets(read(spark, tables_dir, "documents"), path_col="source")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows one sequence."""
    return tokens.count_tokens(read(spark, tables_dir, "documents"), tokenizer_path(), SEQUENCE_TOKENS)


def judge_repetition(documents: DataFrame) -> DataFrame:
    """Keep documents that have ten words or more and don't repeat themselves.

    `base_failed` is true for texts of under ten words, and where repeated runs of five
    words hold over a fifth of the words. `kept` also asks for flag_repetitive's verdict.
    """
    measures = repetition.flag_repetitive(documents).withColumn("n_repeat_words", F.col("run_words")[0])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"),
                           "dup_line_chars", "run_chars")


def quality_by_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether it is kept."""
    return judge_repetition(read(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"), most=32)
