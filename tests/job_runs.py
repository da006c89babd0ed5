"""Test helper that runs a job and exposes its result and published tables."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession

from propensity.sources.tables import read_table


@dataclass(frozen=True)
class JobRun:
    result: DataFrame
    rows: list[Row]
    output_dir: str

    @classmethod
    def of(
        cls,
        job: Callable,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        options: dict,
    ) -> "JobRun":
        if "output_dir" in inspect.signature(job).parameters:
            options = {"output_dir": output_dir, **options}
        result_df = job(spark, data_dir, **options)
        return cls(result_df, result_df.collect(), output_dir)

    def as_pandas(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=self.result.columns)

    def published(self, table_name: str) -> DataFrame:
        return read_table(self.result.sparkSession, self.output_dir, table_name)
