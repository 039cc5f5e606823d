"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own content says so.  Each chunk gets an identifier and
a text becomes the ordered list of its chunks' identifiers, its recipe.  Equal
recipes mean equal texts, so only identifiers are moved and compared, however
long the documents are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.storing import stored

# Chunks end after a punctuation mark once they have 512 characters, and at
# 4096 at the latest; the end of a text may leave a shorter one.
CHUNK = r"(?s).{512,4096}?(?:(?<=[.,;:!?])|\z)|.{1,4096}"


def single_spaced(text: Column) -> Column:
    """Each run of blanks, tabs and line ends as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_id: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal when they agree after ``single_spaced``; null counts as
    empty.  The smallest id of equal texts stays, and every row carrying it.
    Rows without an id stay only if no row with an equal text has one.

    Identifiers are short digests of the chunks.  They are verified: where one
    digest stands for chunks of different SHA-256, documents holding it are told
    apart by those as well.
    """
    text = single_spaced(F.col(text_col))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    described = F.transform(chunks, lambda c: F.struct(chunk_id(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("sha")))
    cut = stored(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id", F.sha2("text", 256).alias("text_sha256"), described.alias("chunks")
        ),
        "chunks",
    )
    recipes = cut.select("doc_id", "text_sha256", F.col("chunks.id").alias("recipe"), F.lit(None).cast("array<binary>").alias("told_apart"))
    clashing = cut.select(F.explode("chunks").alias("c")).select("c.id", "c.sha").distinct().groupBy("id").count().where("count > 1")
    if not clashing.isEmpty():
        recipes = _told_apart(cut, clashing)
    equal = recipes.groupBy("recipe", "told_apart").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    repeated = equal.where("group_size > 1").withColumnsRenamed({"recipe": "r", "told_apart": "t"})
    joined = recipes.join(repeated, F.col("recipe").eqNullSafe(F.col("r")) & F.col("told_apart").eqNullSafe(F.col("t")), "left")
    return joined.select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def _told_apart(cut: DataFrame, clashing: DataFrame) -> DataFrame:
    """Recipes in which clashing identifiers are followed by their chunks' SHA-256."""
    rows = cut.withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "chunks")
    unclear = (
        rows.select("row", F.posexplode("chunks").alias("at", "c"))
        .join(clashing, F.col("c.id") == F.col("id"), "left_semi")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("at", "c.sha"))).getField("sha").alias("told_apart"))
    )
    return rows.join(unclear, "row", "left").select("doc_id", "text_sha256", F.col("chunks.id").alias("recipe"), "told_apart")
