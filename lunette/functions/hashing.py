"""Seeded, repeatable draws from a hash of the row's own values.

``draw(seed, salt, *cols)`` is the first 32 bits of the MD5 of the delimited
arguments, as a non-negative integer. The same inputs always give the same
draw, on any partitioning and after any retry, unlike ``rand()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = 1 << 32


def draw(seed: int, salt: str, *cols: Column) -> Column:
    """An integer in [0, 2**32) fixed by the seed, a salt naming the draw, and the columns."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform(seed: int, salt: str, *cols: Column) -> Column:
    """A repeatable draw in [0, 1)."""
    return draw(seed, salt, *cols) / F.lit(float(SPAN))
