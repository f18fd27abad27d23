"""From raw documents to packed training sequences: filter, clean, thin out, mix, pack.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it kept. `run` writes
each stage's rows as Parquet under the session's checkpoint folder and reads them back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import line_dedup, mixing, packing, simhash, toxicity
from transitlens.llm.documents import read, text_of
from transitlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3, by a lexicon learnt from the labelled ones among them."""
    model = toxicity.train(docs, read(spark, tables_dir, "labels"))
    return docs.where(toxicity.score_column(model)(text_of()) < 0.3)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that three or more sources share; one document keeps each line."""
    cleaned = line_dedup.without_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of SimHash neighbours."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its share of 150 % of all words."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens: one row for each piece of a document, with its ids and its place."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, ranks_file, capacity=1024, end_id=2, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
