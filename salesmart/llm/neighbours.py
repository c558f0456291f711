"""Approximate nearest neighbours over a few stable random projections and a kd-tree.

Gaussian projections keep distances in a known way: a pair's squared distance in the
projected space, divided by its true squared distance, follows the chi-square distribution.
A search therefore takes candidates in the order of their projected distance, verifies
them on the original vectors, and stops once a closer neighbour would have shown up
already with the wanted confidence.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import Staging

PROJECTIONS = 8
CELL_ROWS = 64  # points in a leaf of a region's own tree
SAMPLE_ROWS = 20_000  # that the regions' borders are chosen from; all rows are indexed
ROUNDING = 1e-9  # equal vectors can differ by this much once projected


def chi_square_limit(confidence: float, freedom: int = PROJECTIONS) -> float:
    """The chi-square quantile for an even number of degrees of freedom."""

    def below(x: float) -> float:
        term, total = 1.0, 1.0
        for i in range(1, freedom // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 1e3
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


def projected(vectors: np.ndarray) -> np.ndarray:
    """The same Gaussian projections of vectors of one length, in every process."""
    return vectors @ np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], PROJECTIONS))


def kd_split(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of the kd-tree's leaves: halves along the widest side until ``most`` rows are left."""
    leaves, pending = [], [np.arange(len(points))]
    while pending:
        rows = pending.pop()
        own = points[rows]
        if len(rows) <= most:
            leaves.append(rows)
            continue
        order = np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")
        pending += [rows[order[len(rows) // 2 :]], rows[order[: len(rows) // 2]]]
    return leaves


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)


class Region:
    """The kd-tree over the vectors of one task."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        points = projected(self.vectors)
        self.cells = kd_split(points, CELL_ROWS)
        self.low = np.array([points[cell].min(axis=0) for cell in self.cells])
        self.high = np.array([points[cell].max(axis=0) for cell in self.cells])

    def nearest(self, query_id: int, vector: np.ndarray, k: int, limit: float, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest other rows that are not beyond ``bound``."""
        point = projected(vector[None])[0]
        reach = box_distances(point, self.low, self.high)
        slack = ROUNDING * (1 + (point**2).sum())
        best_ids, best = np.empty(0, dtype=np.int64), np.empty(0)
        for cell in np.argsort(reach, kind="stable"):
            kth = min(bound, best[k - 1] if len(best) >= k else np.inf)
            if reach[cell] > limit * kth**2 + slack:
                break
            rows = self.cells[cell]
            rows = rows[self.ids[rows] != query_id]
            distances = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))
            ids, distances = np.concatenate([best_ids, self.ids[rows]]), np.concatenate([best, distances])
            order = np.lexsort((ids, distances))[:k]
            best_ids, best = ids[order], distances[order]
        return best_ids, best


def _search(k: int, limit: float):
    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            region = Region(rows["id"].to_numpy(), np.stack(rows["vector"]).astype(float))
            for query, vector, bound in zip(asked["query_id"], asked["vector"], asked["bound"], strict=True):
                ids, distances = region.nearest(query, np.asarray(vector, dtype=float), k, limit, bound)
                found.append(pd.DataFrame({"query_id": query, "id": ids, "distance": distances}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "distance": []})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 10,
    confidence: float = 0.98,
    region_rows: int = 10_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Rows (query_id, rank from 1, id, distance): the ``k`` nearest other rows of every query row.

    Queries are the rows that the condition ``is_query`` selects.  Distances are Euclidean, in
    double precision, on the original vectors; ties go to the smaller id.  Each true
    neighbour is found with a probability of about ``confidence``.

    A kd-tree over a sample of at most ``SAMPLE_ROWS`` rows cuts the projected space into
    regions of about ``region_rows`` rows; a region that holds more, as with many equal
    vectors, is dealt to several tasks.  A query first searches its own region, which bounds
    its distances, and then only regions that can still hold a neighbour.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    rows without an id; vectors are only compared with others of their length.  A repeated
    id is a candidate each time, but never a neighbour of itself.
    """
    staging = Staging(vectors.sparkSession, "neighbours")
    plain = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    unfit = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = plain.where(F.col("id").isNotNull() & ~unfit & F.exists("vector", lambda x: x != 0))
    rows = staging.write(fit.withColumn("length", F.size("vector")))

    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("length", "vector").toPandas()
    total = rows.count()
    borders = {}
    for length, group in sample.groupby("length"):
        points = projected(np.stack(group["vector"]))
        share = max(1, round(region_rows * len(sample) / max(total, 1)))
        centres = np.array([points[cell].mean(axis=0) for cell in kd_split(points, share)])
        borders[int(length)] = centres

    def place(batches):
        for batch in batches:
            region = np.zeros(len(batch), dtype=np.int64)
            corner = np.zeros((len(batch), PROJECTIONS))
            for length, at in batch.groupby("length").indices.items():
                points = projected(np.stack(batch["vector"].iloc[at]))
                corner[at] = points
                if length in borders:
                    centres = borders[length]
                    region[at] = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            yield batch.assign(region=region, point=list(corner))

    schema = "id bigint, vector array<double>, asks boolean, length int, region bigint, point array<double>"
    placed = staging.write(rows.mapInPandas(place, schema))
    sides = [F.min(F.col("point")[i]).alias(f"low{i}") for i in range(PROJECTIONS)]
    sides += [F.max(F.col("point")[i]).alias(f"high{i}") for i in range(PROJECTIONS)]
    regions = placed.groupBy("length", "region").agg(F.count("*").alias("n"), *sides)
    regions = staging.write(regions.withColumn("parts", F.ceil(F.col("n") / (2 * region_rows)).cast("int")))

    parts = regions.select("length", "region", "parts")
    stored = placed.join(F.broadcast(parts), ["length", "region"])
    stored = stored.select("length", "region", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "vector")
    queries = placed.where("asks").select("length", "region", F.col("id").alias("query_id"), "vector", "point")
    queries = staging.write(queries.dropDuplicates(["query_id", "length"]))
    limit = chi_square_limit(confidence)
    key = ["length", "region", "part"]
    result = "query_id bigint, id bigint, distance double"

    def ask(asked: DataFrame) -> DataFrame:
        return stored.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(_search(k, limit), result)

    at_home = queries.withColumns({"part": F.lit(0).cast("bigint"), "bound": F.lit(float("inf"))})
    first = ask(at_home.select(*key, "query_id", "vector", "bound"))
    bounds = first.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("kth"))
    bounds = staging.write(bounds.select("query_id", F.when(F.col("n") >= k, F.col("kth")).alias("bound")))
    gap = sum(
        F.pow(F.greatest(F.lit(0.0), F.col(f"low{i}") - F.col("point")[i], F.col("point")[i] - F.col(f"high{i}")), 2)
        for i in range(PROJECTIONS)
    )
    bounded = queries.drop("region").join(bounds, "query_id", "left").fillna(float("inf"), ["bound"])
    reached = bounded.join(F.broadcast(regions), "length").where(gap <= limit * F.pow("bound", 2) + ROUNDING)
    reached = reached.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts").cast("bigint") - 1)))
    nearest = ask(reached.select(*key, "query_id", "vector", "bound"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
