"""Named input tables in a folder of Parquet files.

A data folder holds ``behavior_log``, ``behavior_cells``,
``behavior_landing``, ``uid_hour_prior``, ``aid_hour_prior`` and
``uid_hour_export``, each as ``<name>.parquet``, and each is read with its
fixed schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from behaviorhour.sources.tables import (
    read_cells,
    read_export_lines,
    read_landing,
    read_raw,
    read_result_table,
    table_path,
)


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def raw(self) -> DataFrame:
        """``behavior_log``: the raw behavior table."""
        return read_raw(self.spark, self.path("behavior_log"))

    def cells(self) -> DataFrame:
        """``behavior_cells``: a cell export of the store."""
        return read_cells(self.spark, self.path("behavior_cells"))

    def landing(self) -> DataFrame:
        """``behavior_landing``: newly landed deliveries."""
        return read_landing(self.spark, self.path("behavior_landing"))

    def prior_users(self) -> DataFrame:
        """``uid_hour_prior``: the current per-user hourly table."""
        return read_result_table(self.spark, self.path("uid_hour_prior"), "uid")

    def prior_articles(self) -> DataFrame:
        """``aid_hour_prior``: the current per-article hourly table."""
        return read_result_table(self.spark, self.path("aid_hour_prior"), "aid")

    def export_lines(self) -> DataFrame:
        """``uid_hour_export``: lines of an earlier per-user text export."""
        return read_export_lines(self.spark, self.path("uid_hour_export"))
