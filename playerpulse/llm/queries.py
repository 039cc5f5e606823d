"""The operators applied to the tables of one folder, with their usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import (
    chunk_recipes,
    hard_negatives,
    main_text,
    packing,
    pieces,
    quality,
    repeated_bytes,
    repeated_lines,
    shuffling,
    simhash,
    token_shards,
    vector_links,
    whitening,
)
from playerpulse.llm.encoding import tokenizer_json
from playerpulse.session import run_dir
from playerpulse.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Learned from the labels of two thirds of the documents."""
    labels = read(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.train(read(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether its label was kept from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_documents(docs, quality_model(spark, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return chunk_recipes.exact_duplicates(read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=3)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_json(WORD_BPE), capacity=2048)


def documents_as_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as grammar-compressed files and read back."""
    path = run_dir(spark, "token-shards")
    token_shards.write_token_shards(read(spark, folder, "documents"), tokenizer_json(BYTE_BPE), path)
    return token_shards.read_token_shards(spark, path)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    text = main_text.main_text_column("html", main_text.learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def documents_as_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and the checksum of the
    text they decode to."""
    model = pieces.piece_model(PIECES)
    decoded = pieces.decode_pieces(pieces.encode_pieces(read(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", "n_pieces", "ids_crc32", F.crc32("text").alias("text_crc32"))


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document after a global shuffle, from its files."""
    path = run_dir(spark, "shuffled")
    shuffling.write_shuffled(read(spark, folder, "documents"), path, shards=16)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector at a cosine of 0.95 or more."""
    return vector_links.near_duplicate_vectors(read(spark, folder, "embeddings"), similarity=0.95)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 principal components of every vector, scaled to variance one."""
    vectors = read(spark, folder, "embeddings").select("vec_id", whitening.quantised("embedding", 64, 1_000_000).alias("vector"))
    return whitening.whiten(vectors, components=16).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes found elsewhere."""
    left = repeated_bytes.remove_repeated_bytes(read(spark, folder, "documents"), length=400)
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector.  A seventh of the labels is moved
    on by one, so that near vectors of another label exist."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = whitening.quantised("embedding", 256).alias("vector")
    rows = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), vector)
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)
