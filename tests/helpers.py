import datetime as dt

from apptally.sources.tables import SCHEMAS

EPOCH = dt.datetime(2024, 1, 1)


def at(ms: int) -> dt.datetime:
    """A UTC wall-clock time ``ms`` milliseconds after 2024-01-01 00:00:00."""
    return EPOCH + dt.timedelta(milliseconds=ms)


def events_df(spark, rows):
    """install_events rows from (ms, appId, country, deviceType) tuples; ids are positions."""
    data = [(i + 1, at(ms), app, "192.0.2.1", dev, ctry, "c") for i, (ms, app, ctry, dev) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["install_events"])


def as_dict(rows, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, (list, tuple)) else r[key]: r[value]
            for r in rows}
