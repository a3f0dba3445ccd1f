"""Boxes of a k-d tree, so that a search visits only the parts of a table near its query.

The tree is cut on a bounded sample and only says which box a row belongs to. How far a box
reaches is then measured on all rows in it, so nothing depends on how good the sample is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most boxes, and the rows of the sample that the tree is cut on, about. Beyond, boxes grow.
MAX_BOXES = 1 << 14
SAMPLE_ROWS = 1 << 17
# Queries routed at once. Few enough to lie close together where queries come box by box.
ROUTED_ROWS = 256


@dataclass
class BoxTree:
    """Inner node i sends a row to 2i + 1 if its feature is at most the cut, else to 2i + 2."""

    features: list[str]
    cuts: dict[int, tuple[int, float]]

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Box of each row."""
        box = np.zeros(len(rows), np.int64)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node in self.cuts and len(at):
                feature, cut = self.cuts[node]
                low = rows[at, feature] <= cut
                todo += [(2 * node + 1, at[low]), (2 * node + 2, at[~low])]
            else:
                box[at] = node
        return box

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the column ``box``."""

        def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(box=self.leaves(batch[self.features].to_numpy(dtype=float)))

        return rows.mapInPandas(assigned, T.StructType([*rows.schema, T.StructField("box", T.LongType())]))

    def measure(self, rows: DataFrame) -> DataFrame:
        """(box, rows, low, high): size and corners of every box that has rows."""
        corner = lambda pick: F.array(*[pick(c) for c in self.features])
        return rows.groupBy("box").agg(F.count("*").alias("rows"), corner(F.min).alias("low"), corner(F.max).alias("high"))


def cut_boxes(rows: DataFrame, features: list[str], key: str, box_rows: int) -> BoxTree:
    """Cut ``rows`` into boxes of about ``box_rows`` rows, at medians of the feature that spreads most.

    The sample is drawn by a hash of ``key``. Equal rows can't be parted, so a box may hold more.
    """
    n = rows.count()
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    drawn = rows.where(F.xxhash64(key) <= int((1 << 64) * share) - (1 << 63) - 1) if share < 1 else rows
    sample = drawn.select(*features).toPandas().to_numpy(dtype=float)
    most = max(len(sample) * max(box_rows / max(n, 1), 1 / MAX_BOXES), 1)
    tree, todo = BoxTree(features, {}), [(0, sample)]
    while todo:
        node, part = todo.pop()
        # Heap numbers of nodes stay within a long.
        if len(part) <= most or node >= 1 << 60:
            continue
        feature = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        values = part[:, feature]
        cut = float(np.median(values))
        if cut >= values.max():
            cut = float(values[values < values.max()].max(initial=-np.inf))
        low = values <= cut
        if low.any() and not low.all():
            tree.cuts[node] = feature, cut
            todo += [(2 * node + 1, part[low]), (2 * node + 2, part[~low])]
    return tree


def _gaps(low: np.ndarray, high: np.ndarray, at: np.ndarray, metric: str, farthest: bool = False) -> np.ndarray:
    """Distance from each query to the nearest (or farthest) point of each box.

    Summed feature by feature like the distances of rows, so rounding can't put a row nearer
    than its box.
    """
    total = np.zeros((len(at), len(low)))
    for k in range(at.shape[1]):
        below, above = low[None, :, k] - at[:, None, k], at[:, None, k] - high[None, :, k]
        gap = np.maximum(np.abs(below), np.abs(above)) if farthest else np.maximum(np.maximum(below, above), 0)
        total += gap * gap if metric == "euclidean" else gap
    return np.sqrt(total) if metric == "euclidean" else total


def _close_boxes(low: np.ndarray, high: np.ndarray, at: np.ndarray, reach: np.ndarray, metric: str) -> np.ndarray:
    """Boxes that come within the farthest ``reach`` of the box around all queries; no other can
    be near any of them."""
    total = np.zeros(len(low))
    for k in range(at.shape[1]):
        gap = np.maximum(np.maximum(low[:, k] - np.fmax.reduce(at[:, k]), np.fmin.reduce(at[:, k]) - high[:, k]), 0)
        total += gap * gap if metric == "euclidean" else gap
    return np.flatnonzero((np.sqrt(total) if metric == "euclidean" else total) <= np.fmax.reduce(reach))


def box_distances(
    queries: DataFrame, boxes: DataFrame, features: list[str], metric: str, k: int, stretch: float = 1.0, margin: float = 0.0
) -> DataFrame:
    """Each query with a ``radius`` once for every ``box`` that comes within it.

    Queries that follow each other should lie close together: boxes far from a whole run of
    queries are then ruled out once for all of them.

    The radius counts ``stretch`` times plus ``margin``. An infinite one, of a query whose own
    box has too few rows, becomes the distance within which whole boxes hold ``k`` rows.
    """
    # At most one row for each leaf of the tree.
    table = boxes.toPandas()
    wide = len(features)
    low, high = (np.array(table[c].tolist(), float).reshape(-1, wide) for c in ("low", "high"))
    names, sizes = table["box"].to_numpy(), table["rows"].to_numpy()
    step = max(1, min(ROUTED_ROWS, (1 << 22) // max(len(names), 1)))

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in range(0, len(batch), step):
                part = batch.iloc[row : row + step].reset_index(drop=True)
                at, radius = part[features].to_numpy(dtype=float), part["radius"].to_numpy(dtype=float).copy()
                open_ = np.flatnonzero(np.isinf(radius))
                if len(open_) and len(names):
                    reach = _gaps(low, high, at[open_], metric, farthest=True)
                    order = np.argsort(reach, axis=1)
                    held = np.cumsum(sizes[order], axis=1) >= k
                    found = np.take_along_axis(np.take_along_axis(reach, order, axis=1), held.argmax(axis=1)[:, None], axis=1)[:, 0]
                    # A hair more, since the corners' distance is rounded apart from the rows'.
                    radius[open_] = np.where(held.any(axis=1), found * (1 + 1e-12), np.inf)
                reach = radius * stretch + margin
                close = _close_boxes(low, high, at, reach, metric)
                near, box = np.nonzero(_gaps(low[close], high[close], at, metric) <= reach[:, None])
                yield part.assign(radius=radius).iloc[near].assign(box=names[close[box]])

    return queries.mapInPandas(routed, T.StructType([*queries.schema, T.StructField("box", T.LongType())]))
