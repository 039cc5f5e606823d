"""Hard negatives for anchor vectors, by lists that near anchors share.

Anchors are put into clusters of similar direction.  For a cluster, candidates are
sorted by an upper bound of their inner product with any member, from their
angle to the cluster's centre.  Every member walks that list from the top and
stops once nothing below can be among its best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.llm.storing import stored

# Anchors and candidates that one task compares at a time.
ANCHORS_AT_ONCE = 16_384
ROWS_AT_ONCE = 32_768
CLUSTER = 128
STEP = 512


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as doubles, in which whole numbers multiply and add up exactly."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype(float)


def clusters(vectors: np.ndarray, size: int = CLUSTER, rounds: int = 4) -> np.ndarray:
    """A cluster number for every vector, by their directions.  How good clusters
    are changes the length of walks, never their result."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = unit[np.random.default_rng(3).permutation(len(unit))[: max(1, len(unit) // size)]]
    for _ in range(rounds):
        near = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, unit)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300), centres)
    return np.argmax(unit @ centres.T, axis=1)


class _Best:
    """The highest scores of each wish so far, ties by lower id."""

    def __init__(self, wishes: int, most: int):
        self.most, self.least = most, np.full(wishes, -np.inf)
        self.wish, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, wish: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        wish, score, ids = np.r_[self.wish, wish], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, -score, wish))
        wish, score, ids = wish[order], score[order], ids[order]
        rank = np.arange(len(wish)) - np.searchsorted(wish, wish)
        keep = rank < self.most
        self.wish, self.score, self.id = wish[keep], score[keep], ids[keep]
        last = rank == self.most - 1
        self.least[wish[last]] = score[last]


def walk(
    anchors: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, rows: np.ndarray, ids: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best rows for every wish of a cluster of anchors, as wish,
    row id and score.

    An anchor has a wish for each column of ``low`` and ``high``, the least and
    highest score that it takes; nan wishes nothing.  ``allowed(members, rows)``
    tells which rows an anchor may have.
    """
    norm, size = np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1)
    unit = anchors / np.maximum(norm, 1e-300)[:, None]
    centre = unit.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    spread = np.arccos(np.clip((unit @ centre).min(), -1, 1)) if np.linalg.norm(centre) else np.pi
    angle = np.arccos(np.clip(rows @ centre / np.maximum(size, 1e-300), -1, 1))
    # A little more than the bound, so that rounding never stops a walk early.
    bound = size * (np.cos(np.clip(angle - spread, 0, np.pi)) + 1e-7)
    order = np.argsort(-bound)
    wishes = low.shape[1]
    best, active = _Best(low.size, most), np.flatnonzero(~np.isnan(low).all(axis=1))
    start, step = 0, STEP
    while len(active) and start < len(order):
        reach = norm[active] * bound[order[start]]
        needed = np.fmax(low[active], best.least.reshape(-1, wishes)[active])
        active = active[((needed <= reach[:, None]) & ~np.isnan(low[active])).any(axis=1)]
        at = order[start : start + step]
        scores = anchors[active] @ rows[at].T
        may = allowed(active, at)
        for k in range(wishes):
            wish = active * wishes + k
            least = np.fmax(low[active, k], best.least[wish])
            who, what = np.nonzero(may & (scores >= least[:, None]) & (scores <= high[active, k][:, None]))
            if len(who):
                best.add(wish[who], scores[who, what], ids[at[what]])
        start, step = start + step, min(2 * step, 8 * STEP)
    return best.wish, best.id, best.score


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``(anchor_id, wish, found_id, score)``: the best rows for each wish.

    Every anchor meets every row once.  Both are dealt into parts, each part of
    anchors meets each part of rows in a task, and what the parts found is ranked.
    """
    spark, anchors = anchors.sparkSession, stored(anchors, "anchors")
    across = max(-(-rows.count() // ROWS_AT_ONCE), int(spark.conf.get("spark.sql.shuffle.partitions")))
    down = -(-anchors.count() // ANCHORS_AT_ONCE) or 1

    def dealt(df: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        part = F.pmod(F.xxhash64(F.lit(own), F.col("id")), F.lit(own)).cast("int")
        return df.withColumn(names[0], part).withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            vectors, candidates = _vectors(left["vector"]), _vectors(right["vector"])
            own, ids = left["id"].to_numpy(), right["id"].to_numpy()
            labels, others = left["label"].to_numpy(), right["label"].to_numpy()
            low, high = (np.array(left[c].to_pylist(), float).reshape(len(left), -1) for c in ("low", "high"))
            near = clusters(vectors)
            for cluster in np.unique(near):
                members = np.flatnonzero(near == cluster)

                def allowed(who: np.ndarray, what: np.ndarray) -> np.ndarray:
                    who = members[who]
                    alike = labels[who][:, None] == others[what]
                    return alike & (own[who][:, None] != ids[what]) if same_label else ~alike

                wish, ids_found, score = walk(vectors[members], low[members], high[members], allowed, candidates, ids, most)
                found.append((own[members[wish // low.shape[1]]], wish % low.shape[1], ids_found, score.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["anchor_id", "wish", "found_id", "score"])

    left = dealt(anchors, down, across, ("down", "across")).groupBy("down", "across")
    right = dealt(rows, across, down, ("across", "down")).groupBy("down", "across")
    found = left.cogroup(right).applyInArrow(compare, "anchor_id long, wish long, found_id long, score long")
    place = Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: int = 80
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has ``(id, label, vector)`` with whole numbers in vectors; a score is
    an inner product, which has to stay below 2^53.  The positives of an anchor
    are the rows of its label with the highest scores.  For each of them, the
    negatives are the highest-scoring rows of other labels that score no more
    than the positive and at least ``least_share`` percent of it.  Ties go to the
    lower id.

    Rows with a null id, label or vector, or with null entries, take no part.  Of
    rows that share an id the one with the lowest label and vector counts.
    Vectors of a length other than the longest are filled up with zeros.  An
    anchor without positives and a positive without negatives give no rows.
    """
    filled = rows.where("id is not null and label is not null and not exists(vector, x -> x is null)")
    once = stored(filled.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "candidates")
    sizes = once.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1]:
        zeros = F.array_repeat(F.lit(0).cast("long"), sizes[1] - F.size("vector"))
        once = once.withColumn("vector", F.concat("vector", zeros))
    anchors = once.where(is_anchor)
    any_score = anchors.withColumn("low", F.array(F.lit(-float("inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    found = stored(_search(any_score, once, True, positives), "positives")
    # A negative's score is at least the given share of the positive's, rounded up.
    limits = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("ranked"))
    wishes = anchors.join(limits, anchors["id"] == limits["anchor_id"]).select(
        *anchors.columns,
        F.transform("ranked", lambda p: F.ceil(p["score"] * least_share / 100).cast("double")).alias("low"),
        F.transform("ranked", lambda p: p["score"].cast("double")).alias("high"),
    )
    wishes = wishes.select(*anchors.columns, *(_padded(c, positives) for c in ("low", "high")))
    negative = _search(wishes, once, False, negatives)
    return negative.join(found.select("anchor_id", (F.col("rank") - 1).alias("wish"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "wish"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _padded(column: str, size: int) -> Column:
    """An array of ``size`` entries, the missing ones not a number."""
    return F.concat(column, F.array_repeat(F.lit(float("nan")), F.lit(size) - F.size(column))).alias(column)
