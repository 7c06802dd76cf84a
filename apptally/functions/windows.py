"""Time windows: epoch-aligned, start inclusive, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The live jobs count in 2-second windows.
DEFAULT_WINDOW_SECONDS = 2.0


def duration(seconds: float) -> str:
    """A Spark interval string for a length given in seconds."""
    ms = int(round(float(seconds) * 1000))
    if ms <= 0:
        raise ValueError("window length must be positive")
    return f"{ms} milliseconds"


def window_of(ts: str | Column, size: float = DEFAULT_WINDOW_SECONDS,
              slide: float | None = None) -> Column:
    """Window struct for ``ts``; windows tumble unless ``slide`` is shorter than ``size``."""
    if slide is None or float(slide) == float(size):
        return F.window(ts, duration(size))
    return F.window(ts, duration(size), duration(slide))


def flatten_window(df: DataFrame, col: str = "window") -> DataFrame:
    """Replace a window struct column by ``window_start`` and ``window_end``."""
    others = [c for c in df.columns if c != col]
    return df.select(F.col(f"{col}.start").alias("window_start"),
                     F.col(f"{col}.end").alias("window_end"), *others)
