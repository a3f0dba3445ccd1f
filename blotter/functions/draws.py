"""Seeded, partition-independent pseudo-random draws.

``rand`` depends on how rows are partitioned, so a re-run or a retried task could draw
differently. These draws depend only on a seed and the row's own key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_draw(seed, *parts) -> Column:
    """First 8 hex digits of MD5 of ``seed:part1:part2...`` read as an unsigned integer.

    Null parts are written as empty text.
    """
    pieces = [F.lit(str(seed))]
    for p in parts:
        col = F.col(p) if isinstance(p, str) else p
        pieces += [F.lit(":"), F.coalesce(col.cast("string"), F.lit(""))]
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_draw(seed, *parts) -> Column:
    """A draw in [0, 1) from :func:`md5_draw`."""
    return md5_draw(seed, *parts) / F.lit(float(2**32))
