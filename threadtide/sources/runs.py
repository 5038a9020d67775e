"""A single job run: its output directory, metrics and run log entry."""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadtide import storage

log = logging.getLogger("threadtide")


def read_saved_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table saved by an earlier run. Raise `ValueError` if its `_SUCCESS` marker is missing."""
    if not storage.is_file(spark, f"{path}/_SUCCESS"):
        raise ValueError(f"{path} is not a completely written table")
    return spark.read.parquet(str(path))


class Run:
    """A job run that writes to `<output_dir>/<run time>/`, so earlier results are never overwritten."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.output_dir = storage.resolve_output_dir(spark, output_dir)
        self.time = datetime.now(UTC).strftime("%Y-%m-%dT%H-%M-%S.%f")

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{self.time}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        df.write.options(**storage.SUCCESS_MARKER_OPTIONS).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, **metrics: object) -> None:
        """Log the run's metrics and write them to `<output_dir>/reports/<run time>.json`."""
        report_json = json.dumps({"job": self.job, "run_time": self.time, **metrics})
        log.info("%s in %s", report_json, self.output_dir)
        storage.write_text(
            self.spark,
            f"{self.output_dir}/reports/{self.time}.json",
            report_json + "\n",
        )

    def publish(self) -> None:
        """Overwrite the single-row run log with this run. Readers use it to locate results, so call this last."""
        entry_df = self.spark.range(1, numPartitions=1).select(
            lit(self.job).alias("table_type"), lit(self.time).alias("run_time")
        )
        entry_df.write.csv(f"{self.output_dir}/run_log", mode="overwrite", header=True)
