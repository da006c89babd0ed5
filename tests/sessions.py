"""Spark sessions configured to force large-table query plans on small test data."""

from pyspark.sql import SparkSession

from propensity.models.vocabulary import EMBEDDED_LEVELS_SETTING


def session_with_embed_limit(spark: SparkSession, max_levels: int) -> SparkSession:
    session = spark.newSession()
    session.conf.set(EMBEDDED_LEVELS_SETTING, max_levels)
    return session
