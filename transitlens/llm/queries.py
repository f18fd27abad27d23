"""One function per job over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (
    chunked_bpe, exact_dedup, html_text, language_model, lexical_search, line_dedup, minhash, mixing, packing, quality, simhash, toxicity,
)
from transitlens.llm.documents import read


def held_out() -> Column:
    """True for the quarter of ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest doc_id."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled rows outside the held-out quarter of ids."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(~held_out()))
    return toxicity.toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at 150 % of the corpus."""
    return mixing.repetitions(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 4-word shingles are at most 4 bits apart."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read(spark, tables_dir, "documents"), ranks_file, capacity=1024, end_id=2)


def shared_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that three or more sources share; one document keeps each line."""
    cleaned = line_dedup.without_boilerplate(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", "removed_lines", "text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of a copy with a borrowed ending, and how alike they are."""
    found = minhash.with_borrowed_ending(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_text(read(spark, tables_dir, "pages"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's words are, given their neighbours, under a network trained on all documents."""
    docs = read(spark, tables_dir, "documents")
    return language_model.scores(docs, language_model.train(docs))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 for poor text, 1 for good but toxic text, 2 for good and clean text.

    Documents that likely reach grade 1 are kept; toxicity has a filter of its own. Documents whose quality, or
    toxicity if they are good, wasn't rated teach nothing.
    """
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    grades = labels.where(~held_out()).select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.col("toxic")).alias("grade"))
    return quality.expected_grades(docs, quality.train(docs, grades)).withColumn("held_out", held_out())


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and digests of its token ids and of the text they decode to."""
    found = chunked_bpe.encode(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
