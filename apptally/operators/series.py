"""Chart-ready data of the dashboard panels: map bubbles, device pie, install counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally.functions.maps import total_of
from apptally.operators.dimensions import country_lookup


def geo_points(current: DataFrame) -> DataFrame:
    """Each app's geo document unnested into (code, z) points; null or empty maps give none."""
    return (current.where(F.col("store") == "geo_stats")
            .select("appId", F.explode("stats").alias("code", "z")))


def device_points(current: DataFrame) -> DataFrame:
    """Each app's device document unnested into (name, y) points."""
    return (current.where(F.col("store") == "device_stats")
            .select("appId", F.explode("stats").alias("name", "y")))


def install_counter(current: DataFrame) -> DataFrame:
    """Each app's 'installs' entry of its totals document, null when missing."""
    return (current.where(F.col("store") == "total_stats")
            .select("appId", F.try_element_at("stats", F.lit("installs")).alias("installs")))


def geo_enrich(points: DataFrame, countries: DataFrame) -> DataFrame:
    """Map points with country name and continent by exact code; unknown codes keep their point."""
    dim = country_lookup(countries)
    return (points.join(dim, points["code"] == dim["code"], "left")
            .select(points["appId"], points["code"], points["z"], dim["name"], dim["continent"]))


def device_pie_series(current: DataFrame) -> DataFrame:
    """Device pie slices: y and its percentage of the app's stored device counts.

    The base is the document's own sum, computed inside the row before
    unnesting, so no shuffle is needed; a zero sum gives share 0.
    """
    docs = current.where(F.col("store") == "device_stats").select(
        "appId", "stats", total_of("stats").alias("base"))
    pts = docs.select("appId", "base", F.explode("stats").alias("name", "y"))
    share = F.when(F.col("base") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("y") / F.col("base"))
    return pts.select("appId", "name", "y", share.alias("share"))


def panel_series(current: DataFrame, countries: DataFrame) -> DataFrame:
    """Every app's dashboard data: appId, panel (map, pie or counter), label, value,
    name and share. Each part is computed inside its document's row (plus a
    broadcast country lookup), so no shuffle of documents is needed."""
    geo = geo_enrich(geo_points(current), countries).select(
        "appId", F.lit("map").alias("panel"), F.col("code").alias("label"),
        F.col("z").alias("value"), "name", F.lit(None).cast(T.DoubleType()).alias("share"))
    pie = device_pie_series(current).select(
        "appId", F.lit("pie").alias("panel"), F.col("name").alias("label"),
        F.col("y").alias("value"), F.lit(None).cast(T.StringType()).alias("name"), "share")
    counter = install_counter(current).select(
        "appId", F.lit("counter").alias("panel"), F.lit("installs").alias("label"),
        F.col("installs").alias("value"), F.lit(None).cast(T.StringType()).alias("name"),
        F.lit(None).cast(T.DoubleType()).alias("share"))
    return geo.unionByName(pie).unionByName(counter)


def app_panel_data(current: DataFrame, countries: DataFrame, app: str | Column) -> DataFrame:
    """Everything one app's dashboard draws: map, pie and counter rows."""
    a = F.lit(app) if isinstance(app, str) else app
    mine = current.where(F.col("appId") == a)
    geo = geo_enrich(geo_points(mine), countries).select(
        F.lit("map").alias("panel"), F.col("code").alias("label"), F.col("z").alias("value"),
        "name", F.lit(None).cast(T.DoubleType()).alias("share"))
    pie = device_pie_series(mine).select(
        F.lit("pie").alias("panel"), F.col("name").alias("label"), F.col("y").alias("value"),
        F.lit(None).cast(T.StringType()).alias("name"), "share")
    counter = install_counter(mine).select(
        F.lit("counter").alias("panel"), F.lit("installs").alias("label"),
        F.col("installs").alias("value"), F.lit(None).cast(T.StringType()).alias("name"),
        F.lit(None).cast(T.DoubleType()).alias("share"))
    return geo.unionByName(pie).unionByName(counter)
