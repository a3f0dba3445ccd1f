"""Embedding whitening: uncorrelated components of equal variance.

Vectors are put on a grid, so that copies which differ by rounding alone are one vector. Only
distinct vectors are multiplied: each one counts in the covariance with a weight, the number
of its rows or one, and is whitened once. The rows get the result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.skew import join_groups
from blotter.session import cut_lineage

COMPONENTS = 32
STEPS = 64  # of the grid, in each unit
FARTHEST = float(1 << 40)  # grid coordinates stop here, so that their sums stay exact
CELLS_AT_ONCE = 1 << 20
NO_VARIANCE = 1e-12  # of the total: components below it can't be scaled
LONGEST = np.iinfo(np.int64).max


@dataclass
class Whitening:
    """What the fit list gives: its size, sums of each dimension, and scaled components."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray  # a column for each component: its unit vector over its deviation
    explained: np.ndarray


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """(x, n) of each distinct grid vector and its number of rows."""
    return rows.groupBy("x").agg(F.count("*").alias("n"))


def grid_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """(vec_id, x): vectors as whole numbers of grid steps, rounded down.

    Vectors that are null or empty, or hold a null or non-finite entry, are left out.
    """
    entry = F.col("embedding").cast("array<double>")
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    on_grid = F.transform(entry, lambda c: F.floor(F.greatest(F.least(c * steps, F.lit(FARTHEST)), F.lit(-FARTHEST))))
    return vectors.where((F.size("embedding") > 0) & finite).select("vec_id", on_grid.alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of batches with their vectors as a matrix, of a bounded number of cells."""
    for batch in batches:
        wide = len(batch["x"][0]) if batch.num_rows else 1
        step = max(1, CELLS_AT_ONCE // wide)
        for k in range(0, batch.num_rows, step):
            part = batch.slice(k, step)
            yield part, part["x"].flatten().to_numpy().reshape(-1, wide)


def _weights(part: pa.RecordBatch, counted: bool) -> np.ndarray:
    return part["n"].to_numpy() if counted else np.ones(part.num_rows, np.int64)


def _covariance(distinct: DataFrame, counted: bool, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance around ``mean``: a matrix product in each task, added up by rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for part, x in _blocks(batches):
            centred = x - mean
            total += (centred * _weights(part, counted)[:, None]).T @ centred
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(mean) + 1) * len(mean), pa.int32()), pa.array(total.reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean), dtype=np.int32)), lists], ["row", "cells"])

    def added(table: pa.Table) -> pa.Table:
        cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(-1, len(mean))
        return pa.table({"row": table["row"][:1], "cells": pa.array([cells.sum(axis=0)], pa.list_(pa.float64()))})

    rows = distinct.select("x", "n").mapInArrow(products, "row int, cells array<double>")
    rows = rows.groupBy("row").applyInArrow(added, "row int, cells array<double>").orderBy("row").toArrow()
    return rows["cells"].combine_chunks().flatten().to_numpy().reshape(-1, len(mean)) / n


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS, counted: bool = True) -> Whitening:
    """Fit on distinct vectors (x, n), all of one length, weighted by ``n`` or, if not ``counted``, by one.

    The driver gets sums and products of dimensions alone, whose size the vectors' length
    bounds. Components without variance are left out, and so there may be none.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for part, x in _blocks(batches):
            weights = _weights(part, counted)
            n, sums = n + int(weights.sum()), sums + (x * weights[:, None]).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array([n] * len(sums)), pa.array(sums)], ["at", "n", "x"])

    found = distinct.select("x", "n").mapInArrow(totals, "at int, n long, x long").groupBy("at").agg(F.sum("n"), F.sum("x")).orderBy("at").collect()
    n, sums = (found[0][1] if found else 0), np.array([r[2] for r in found], np.int64)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    covariance = _covariance(distinct, counted, sums / n, n)
    total = np.trace(covariance)
    values, vectors = (a[..., ::-1][..., :components] for a in np.linalg.eigh(covariance))
    used = values > NO_VARIANCE * total
    return Whitening(n, sums, (vectors / np.sqrt(np.where(used, values, 1)))[:, used], values[used] / (total or 1))


def _whitened(distinct: DataFrame, fit: Whitening) -> DataFrame:
    """Add ``deviation`` and ``whitened`` to distinct vectors (x, n)."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            # n times x minus the sums is exact; squares that a long can't hold are added as Python integers.
            scaled = x * fit.n - fit.sums
            if (scaled.astype(float) ** 2).sum(axis=1).max(initial=0) < LONGEST / 2:
                squares = (scaled * scaled).sum(axis=1).tolist()
            else:
                squares = [s if s <= LONGEST else None for s in (scaled.astype(object) ** 2).sum(axis=1).tolist()]
            white = (x - fit.sums / fit.n) @ fit.scaled
            ends = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(white.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part["x"], part["n"], pa.array(squares, pa.int64()), lists], ["x", "n", "deviation", "whitened"])

    return distinct.mapInArrow(whiten, "x array<long>, n long, deviation long, whitened array<double>")


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, counted: bool = True) -> DataFrame:
    """Whiten ``vectors`` (vec_id, embedding); one row for each vector and component.

    Returns vec_id, component (from 1, by falling variance), n (weight of the fit list),
    deviation (sum over dimensions of (n * x - sum of x) squared, null beyond a long), whitened
    (the centred vector along the component, over the component's deviation), explained (the
    component's share of the variance) and identity_error, the largest absolute entry of the
    whitened vectors' covariance minus the identity.

    Vectors that are null or empty, or hold a null or non-finite entry, take no part; of the
    others, those of the commonest length do (the longer one if two are as common). Rows with
    equal vectors or ids stay rows of their own. Components without variance are left out, so
    a table of equal vectors gives no rows, as an empty one does. Other columns are ignored.
    """
    spark, size = vectors.sparkSession, F.size("x")
    rows = cut_lineage(grid_vectors(vectors), "grid")
    common = rows.groupBy(size.alias("wide")).count().orderBy(F.desc("count"), F.desc("wide")).first()
    if common is None:
        common = (0, 0)
    rows = rows.where(size == common[0])
    distinct = cut_lineage(distinct_vectors(rows), "distinct")
    fit = fit_whitening(distinct, components, counted)
    if not len(fit.explained):
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    white = cut_lineage(_whitened(distinct, fit), "whitened")
    wide = len(fit.explained)
    identity = _covariance(white.select(F.col("whitened").alias("x"), "n"), counted, np.zeros(wide), fit.n)
    error = float(np.abs(identity - np.eye(wide)).max())
    out = join_groups(rows, white, "x", "vec_id", common[1]).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return out.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, fit.explained.tolist())), F.col("k")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings, every one counted in the covariance."""
    return whiten_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
