"""From raw documents to packed training sequences, one stage after another.

Every stage takes the documents that the one before it kept and returns the
columns of ``documents``; the last returns the places of their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import chunk_recipes, packing, quality, repeated_lines, simhash
from playerpulse.llm.encoding import tokenizer_json
from playerpulse.llm.queries import WORD_BPE, quality_model
from playerpulse.llm.storing import stored
from playerpulse.sources.tables import table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for each row in ``row``, so that rows which
    share an id can be told apart."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("row").alias("doc_id"), "text")


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the rows whose numbers are in ``dropped``."""
    return numbered.join(dropped.select(F.col("doc_id").alias("row")), "row", "left_anti").drop("row")


def drop_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier finds at least as likely good as bad."""
    return docs.where(quality.quality_score("text", quality_model(spark, sf_dir)) >= 0.5)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of equal texts."""
    rows = _numbered(docs)
    return _without(rows, chunk_recipes.exact_duplicates(_texts(rows)).where("not kept"))


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate component."""
    rows = _numbered(docs)
    found = simhash.near_duplicates(_texts(rows), shingle_words=3, max_bits=3)
    return _without(rows, found.where("doc_id != component_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of all documents but the first that has them."""
    left = repeated_lines.remove_repeated_lines(docs).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_json(WORD_BPE), capacity=2048)


STAGES = [
    ("quality", drop_bad_text),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_similar_texts),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored before
    the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
