"""Top-k of windowed counts, across all apps or per app.

Ranking uses ``row_number`` with a literal bound, which Catalyst turns into a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps at most
k rows per window before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GEO_TOP_K = 100      # (app, country) counts the geo store keeps per window
DEVICE_TOP_K = 5     # (app, device) counts the device store keeps per window


def top_k(counts: DataFrame, k: int, partition: list[str], order_keys: list[str],
          value: str = "n", rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``partition`` by ``value`` descending, then ``order_keys``.

    Ties are broken by the keys (binary order, i.e. by Unicode code point), so
    the result is deterministic and never holds more than k rows per group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*partition).orderBy(F.desc(value), *[F.asc(c) for c in order_keys])
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_top(counts: DataFrame, dim: str, k: int) -> DataFrame:
    """The window's k largest (app, dim) counts across all apps together."""
    ranked = top_k(counts, k, ["window_start"], ["appId", dim])
    return ranked.select("window_start", "window_end", "rank", "appId", dim, "n")


def per_app_top(counts: DataFrame, dim: str, k: int) -> DataFrame:
    """Each app's own k largest dim counts per window."""
    ranked = top_k(counts, k, ["window_start", "appId"], [dim])
    return ranked.select("window_start", "window_end", "appId", "rank", dim, "n")
