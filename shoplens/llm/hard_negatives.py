"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of whole-number vectors. Two vectors' angles to a common reference
direction bound the angle between them by the triangle inequality, and so, with their norms,
their score. All vectors are stored once in groups of similar ones, with the range of a group's
angles to every reference direction. An anchor is scored only against groups whose bounds
overlap the scores that it looks for; bounds are widened by more than rounding can move them.

Anchors go to the tasks in portions of bounded size. Each portion is a pass over the stored
groups for its positives and one for its negatives. A task returns the best few rows for each
anchor only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import fixed_point, matrices
from shoplens.sinks.locations import fresh_location

GROUP_ROWS = 256
PORTION_ROWS = 8192
REFERENCES = 16
# References are chosen among so many rows; the choice changes only how much is scored.
REFERENCE_CANDIDATES = 1024
# Share of the groups that is searched first, so that tasks don't return rows which can't be among the best.
TRIAL_SHARE = 0.01
ANGLE_SLACK = 1e-6
SCORE_SLACK = 1e-9
# Scores beyond this are cut to it.
LARGEST_SCORE = 1 << 56
NOTHING = -(1 << 62)
NO_ID = (1 << 63) - 1

_GROUPS = "ids binary, labels binary, x binary, nearest binary, farthest binary, norms binary"


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``, cut to ``LARGEST_SCORE``."""
    if np.linalg.norm(a.astype(float), axis=1).max(initial=0) * np.linalg.norm(b.astype(float), axis=1).max(initial=0) < 1 << 52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


def reference_angles(x: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles of the rows of ``x`` to the unit vectors ``references``, and the rows' norms."""
    x = x.astype(float)
    norms = np.linalg.norm(x, axis=1)
    return np.arccos(np.clip(x @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1)), norms


def score_bounds(angles: np.ndarray, norms: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, group_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with a row of a group."""
    least = np.maximum(angles - farthest, nearest - angles).max(axis=1, initial=0) - ANGLE_SLACK
    most = np.minimum(angles + farthest, 2 * np.pi - angles - nearest).min(axis=1, initial=np.pi) + ANGLE_SLACK
    high, low = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
    slack = SCORE_SLACK * norms * group_norms[1] + 1
    return norms * np.where(low > 0, low * group_norms[0], low * group_norms[1]) - slack, norms * np.where(high > 0, high * group_norms[1], high * group_norms[0]) + slack


def choose_references(x: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors of up to ``count`` rows of ``x``, each as far from the ones before it as possible."""
    x = x[x.any(axis=1)].astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    chosen, closest = x[:1], np.full(len(x), -1.0)
    while 0 < len(chosen) < min(count, len(x)):
        closest = np.maximum(closest, x @ chosen[-1])
        chosen = np.vstack((chosen, x[np.argmin(closest)]))
    return chosen


def _padded(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


def _group(references: np.ndarray, width: int):
    """Packs rows into groups of rows that are close to the same reference."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            for places, x in matrices(batch.column(2), 1 << 14):
                x = _padded(x, width)
                angles, norms = reference_angles(x, references)
                order = np.lexsort((angles.min(axis=1, initial=np.pi), angles.argmin(axis=1))) if len(references) else np.arange(len(x))
                rows = []
                for at in range(0, len(x), GROUP_ROWS):
                    part = order[at : at + GROUP_ROWS]
                    part = part[np.argsort(ids[places[part]], kind="stable")]  # among equal scores the first is the smallest id
                    extremes = angles[part].min(axis=0), angles[part].max(axis=0), np.array([norms[part].min(), norms[part].max()])
                    rows.append([y.tobytes() for y in (ids[places[part]], labels[places[part]], x[part], *extremes)])
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.binary()) for column in zip(*rows, strict=True)], ["ids", "labels", "x", "nearest", "farthest", "norms"])

    return group


class BestRows:
    """The best ``count`` rows of each of several searches: the highest scores, and among equal ones the smallest ids."""

    def __init__(self, floor: np.ndarray, count: int):
        self.scores = np.repeat(floor[:, None], count, axis=1)
        self.ids = np.full(self.scores.shape, NO_ID)

    def add(self, searches: np.ndarray, scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores``, a row for each of ``searches`` and a column for each of ``ids``, where they are ``wanted``."""
        last, last_id = self.scores[searches, -1:], self.ids[searches, -1:]
        better = wanted & ((scores > last) | ((scores == last) & (ids < last_id)))
        some = np.flatnonzero(better.any(axis=1))
        if len(some):
            searches = searches[some]
            all_scores = np.hstack((self.scores[searches], np.where(better[some], scores[some], NOTHING)))
            all_ids = np.hstack((self.ids[searches], np.where(better[some], ids, NO_ID)))
            first = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.scores.shape[1]]
            self.scores[searches] = np.take_along_axis(all_scores, first, axis=1)
            self.ids[searches] = np.take_along_axis(all_ids, first, axis=1)

    def found(self) -> pa.RecordBatch:
        search, place = np.nonzero(self.ids != NO_ID)
        return pa.RecordBatch.from_pydict({"search": search, "id": self.ids[search, place], "score": self.scores[search, place]})


def _search(anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, floor: np.ndarray, count: int, same_label: bool):
    """Task function: the best rows with a score from ``low`` to ``high``; these have a column for each search of an anchor."""
    width, searches = anchors["x"].shape[1], low.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(floor.ravel(), count)
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                ids, labels, x, nearest, farthest, norms = (np.frombuffer(y.as_buffer(), kind) for y, kind in zip(row, ("i8", "i8", "i8", "f8", "f8", "f8"), strict=True))
                least, most = score_bounds(anchors["angles"], anchors["norms"], nearest, farthest, norms)
                last = best.scores[:, -1].reshape(low.shape)
                overlap = ((most[:, None] >= np.maximum(low, last)) & (least[:, None] <= high)).any(axis=1)
                live = np.flatnonzero(overlap)
                if not len(live):
                    continue
                scores = inner_products(anchors["x"][live], x.reshape(-1, width))
                wanted = (anchors["labels"][live, None] == labels) == same_label
                wanted &= anchors["ids"][live, None] != ids
                for i in range(searches):
                    best.add(live * searches + i, scores, wanted & (scores >= low[live, i, None]) & (scores <= high[live, i, None]), ids)
        yield best.found()

    return search


def _best(groups: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """The best rows for each search, as (search, rank, id, score)."""
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")

    def ranked(part: DataFrame, floor: np.ndarray) -> DataFrame:
        found = part.mapInArrow(_search(anchors, low, high, floor, count, same_label), "search bigint, id bigint, score bigint")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    floor = np.full(low.shape, NOTHING)
    for row in ranked(groups.sample(TRIAL_SHARE, seed=0), floor).where(F.col("rank") == count).toLocalIterator():
        floor.flat[row.search] = row.score
    return ranked(groups, floor)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of other labels.

    A negative scores at most as high as the positive and at least ``percent`` hundredths of that.
    Higher scores come first, then smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; nothing for a positive without such rows,
    and so for one with a negative score.

    Ids and labels are whole numbers, and ``vector_col`` holds arrays of ``bigint`` (see
    :func:`shoplens.llm.vectors.fixed_point`). Rows with a NULL in any of the three take no part.
    A shorter vector counts as filled up with zeros. Rows with an anchor's id are no positives or
    negatives of it; otherwise repeated rows count as often as they come, but equal anchors
    once. Other columns are not read, whatever their names.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].cast("bigint").alias("id"), vectors[label_col].cast("bigint").alias("label"), vectors[vector_col].alias("x"), is_anchor.alias("is_anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL")
    chosen = rows.where("is_anchor").select("id", "label", "x").distinct()
    width, count = rows.agg(F.max(F.size("x")), F.count_if("is_anchor")).first()
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not width or not count:
        return spark.createDataFrame([], schema)

    some = rows.select("x").limit(REFERENCE_CANDIDATES).toArrow().column(0).combine_chunks()
    references = choose_references(np.vstack([_padded(x, width) for _, x in matrices(some)]))
    location = fresh_location(spark, "vector-groups")
    rows.select("id", "label", "x").mapInArrow(_group(references, width), _GROUPS).write.parquet(location)
    groups = spark.read.parquet(location)

    location = fresh_location(spark, "hard-negatives")
    portions = -(-count // PORTION_ROWS)
    for portion in range(portions):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).toArrow().combine_chunks()
        _mine_portion(groups, part, references, width, positives, negatives, percent).write.parquet(f"{location}/portion={portion}")
    return spark.read.schema(schema).parquet(*(f"{location}/portion={portion}" for portion in range(portions)))


def _mine_portion(groups: DataFrame, part: pa.Table, references: np.ndarray, width: int, positives: int, negatives: int, percent: int) -> DataFrame:
    x = np.zeros((len(part), width), np.int64)
    if len(part):
        for places, rows in matrices(part["x"].combine_chunks()):
            x[places] = _padded(rows, width)
    angles, norms = reference_angles(x, references)
    anchors = {"ids": part["id"].to_numpy(), "labels": part["label"].to_numpy(), "x": x, "angles": angles, "norms": norms}

    everything = np.full((len(part), 1), NOTHING + 1)
    nearest = _best(groups, anchors, everything, -everything, positives, same_label=True).toArrow()
    place = nearest["search"].to_numpy(), nearest["rank"].to_numpy() - 1
    scores, ids = np.full((len(part), positives), -1), np.full((len(part), positives), NO_ID)
    scores[place], ids[place] = nearest["score"].to_numpy(), nearest["id"].to_numpy()
    lowest = np.where(scores >= 0, -(-percent * scores // 100), 1)  # a missing positive gets an empty window, from 1 to -1
    found = _best(groups, anchors, lowest, scores, negatives, same_label=False)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search, rank, negative, score = (batch.column(i) for i in range(4))
            at = search.to_numpy()
            columns = [pa.array(anchors["ids"][at // positives]), pa.array(ids.ravel()[at]), rank, negative, pa.array(scores.ravel()[at]), score]
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return found.select("search", "rank", "id", "score").mapInArrow(name, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")


def embedding_negatives(vectors: DataFrame, scale: int = 256, every: int = 100) -> DataFrame:
    """Hard negatives of each embedding whose ``vec_id`` is divisible by ``every``."""
    coded = vectors.select("vec_id", "label", fixed_point(F.col("embedding"), scale).alias("embedding"))
    return mine_hard_negatives(coded, F.col("vec_id") % every == 0)
