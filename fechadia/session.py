"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def get_session(
    app_name: str = "fechadia", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``settings``.

    Master, memory and shuffle partitions are configured at submit time, so the same code runs
    locally and on a managed cluster. Jobs run unattended, so the Spark UI is disabled unless
    ``settings`` enables it.
    """
    conf = {"spark.ui.enabled": "false", **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set ``key`` to ``value``, restoring the previous setting on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def use_default_conf(
    spark: SparkSession, key: str, value: str
) -> AbstractContextManager[None]:
    """Temporarily set ``key`` to ``value`` unless it is already set on the session."""
    return session_setting(spark, key, spark.conf.get(key, value))
