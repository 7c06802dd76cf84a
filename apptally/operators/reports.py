"""Reports over all apps and the whole table of install events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally.functions.windows import window_of
from apptally.operators.events import counted_events
from apptally.operators.ordered import running_sum
from apptally.session import checkpoint_root


def app_report(events: DataFrame) -> DataFrame:
    """One row per app: installs, rank, share, leading country and device, addresses, busiest minute.

    Every event is counted under each of its values in one aggregation, which
    shrinks a busy app on every map task; a second one folds the values of an
    app. Apps are ranked in ranges, so no task sorts all of them.
    """
    e = counted_events(events, "country", "deviceType", "ip")
    minute = F.unix_micros(window_of("ts", 60.0).start)
    values = F.array(F.struct(F.lit("minute").alias("of"), F.lit(None).cast("string").alias("value"), minute.alias("minute")),
                     *[F.struct(F.lit(c).alias("of"), F.col(c).alias("value"), F.lit(None).cast("bigint").alias("minute"))
                       for c in ("country", "deviceType", "ip")])
    v = e.select("appId", F.inline(values)).where(F.col("value").isNotNull() | F.col("minute").isNotNull())
    v = v.groupBy("appId", "of", "value", "minute").agg(F.count(F.lit(1)).alias("n"))

    def leading(of: str, value: str):
        """The most frequent value and its count; of equals the smallest."""
        return F.min(F.when(F.col("of") == of, F.struct((-F.col("n")).alias("less"), F.col(value).alias("value"))))

    apps = v.groupBy("appId").agg(
        F.sum(F.when(F.col("of") == "minute", F.col("n"))).alias("installs"),
        leading("country", "value").alias("c"), leading("deviceType", "value").alias("d"),
        F.count_if(F.col("of") == "ip").alias("addresses"), leading("minute", "minute").alias("m"))
    # the ranges must not be drawn anew when the plan reads them twice
    checkpoint_root(events.sparkSession)
    apps = (apps.withColumn("less", -F.col("installs")).repartitionByRange("less", "appId")
            .withColumns({"range": F.spark_partition_id(), "one": F.lit(1)}).checkpoint())
    total = apps.agg(F.sum("installs").alias("all")).scalar()
    ranked = running_sum(apps, [], ["less", "appId"], F.col("range"), "one", "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "appId", "installs", (F.lit(100.0) * F.col("installs") / total).alias("share"),
        F.col("c.value").alias("top_country"), (-F.col("c.less")).alias("top_country_installs"),
        F.col("d.value").alias("top_device"), (-F.col("d.less")).alias("top_device_installs"),
        "addresses", F.timestamp_micros("m.value").alias("peak_minute"))


def install_cube(events: DataFrame) -> DataFrame:
    """Installs and distinct addresses for every combination of app, country and device type, with all subtotals.

    ``by_app``, ``by_country`` and ``by_device`` tell a subtotal from a group of
    events without a country or device type. Installs are counted per address
    before they are spread over the eight groupings.
    """
    keys = {"appId": "by_app", "country": "by_country", "deviceType": "by_device"}
    per_address = counted_events(events, "country", "deviceType", "ip").groupBy(*keys, "ip").agg(F.count(F.lit(1)).alias("n"))
    cube = per_address.cube(*keys).agg(*[(F.grouping(k) == 0).alias(by) for k, by in keys.items()],
                                       F.sum("n").alias("installs"), F.count_distinct("ip").alias("addresses"))
    return cube.select(*keys.values(), *keys, "installs", "addresses")
