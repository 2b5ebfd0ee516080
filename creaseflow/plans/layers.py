"""Lazy access to every layer of one data folder.

``Layers(spark, root)`` reads the raw tables under ``root`` with their declared
schemas and exposes the clean layer and the five summaries as DataFrames.
Apart from counting delivery rows, to divide them into parts, nothing runs until an
action: each property only extends the logical plan, and each plan is built once per ``Layers`` object so that jobs composing several
layers share the same plan objects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creaseflow.operators import cleaning, summaries
from creaseflow.session import ensure_checkpoint_dir, run_dir
from creaseflow.sources.tables import read_table


class Layers:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # raw inputs
    @cached_property
    def raw_matches(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_matches")

    @cached_property
    def raw_deliveries(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_deliveries")

    @cached_property
    def ball_feed(self) -> DataFrame:
        return read_table(self.spark, self.root, "ball_feed")

    @cached_property
    def label_aliases(self) -> DataFrame:
        return read_table(self.spark, self.root, "label_aliases")

    @cached_property
    def city_fills(self) -> DataFrame:
        return read_table(self.spark, self.root, "city_fills")

    # clean layer
    @cached_property
    def clean_matches(self) -> DataFrame:
        return cleaning.clean_matches(self.raw_matches, self.label_aliases, self.city_fills)

    @cached_property
    def clean_deliveries(self) -> DataFrame:
        return cleaning.clean_deliveries(self.raw_deliveries, self.label_aliases)

    def balls(self, columns: list[str], whole: bool = False) -> DataFrame:
        """Clean deliveries with these columns and the key; shuffles no others unless the clean layer is stored."""
        if "clean_deliveries" in self.__dict__:
            return self.clean_deliveries
        return cleaning.clean_deliveries(self.raw_deliveries, self.label_aliases, columns, whole)

    # summaries
    @cached_property
    def innings_summary(self) -> DataFrame:
        return summaries.innings_summary(self.clean_matches, self.balls(summaries.INNINGS_INPUT))

    @cached_property
    def match_summary(self) -> DataFrame:
        return summaries.match_summary(self.clean_matches, self.innings_summary)

    @cached_property
    def team_season_summary(self) -> DataFrame:
        return summaries.team_season_summary(self.clean_matches, self.innings_summary)

    @cached_property
    def batting_summary(self) -> DataFrame:
        return summaries.batting_summary(self.clean_matches, self.balls(summaries.BATTING_INPUT))

    @cached_property
    def bowling_summary(self) -> DataFrame:
        return summaries.bowling_summary(self.clean_matches, self.balls(summaries.BOWLING_INPUT))

    def stored_clean(self) -> "Layers":
        """The same layers with the clean layer stored, for checks that never read a summary."""
        ensure_checkpoint_dir(self.spark)
        out = Layers(self.spark, self.root)
        out._store(self, ["clean_matches", "clean_deliveries"])
        return out

    def stored(self) -> "Layers":
        """The same layers with the clean layer and the summaries stored.

        Each table is written once to the session's checkpoint folder (shared
        by the cluster) and read back, so a suite of many checks scans the columns
        it needs of small stored tables instead of re-deriving them from the raw feeds,
        and a lost executor reads them again rather than recomputing from the raw data.
        """
        out = self.stored_clean()
        out._store(out, ["innings_summary"])
        out._store(out, ["match_summary", "team_season_summary", "batting_summary", "bowling_summary"])
        return out

    def _store(self, source: "Layers", names: list[str]) -> None:
        """Write these tables of ``source`` as Parquet files and take them from there."""
        folder = run_dir(self.spark, "layers")
        for name in names:
            table = getattr(source, name)
            table.write.parquet(f"{folder}/{name}")
            self.__dict__[name] = self.spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def summaries(self) -> dict[str, DataFrame]:
        return {
            "match_summary": self.match_summary,
            "innings_summary": self.innings_summary,
            "team_season_summary": self.team_season_summary,
            "batting_summary": self.batting_summary,
            "bowling_summary": self.bowling_summary,
        }


class PublishedLayers(Layers):
    """Layers whose five summaries are read from a published folder instead of rebuilt."""

    def __init__(self, spark: SparkSession, root: str, summaries_root: str):
        super().__init__(spark, root)
        self.summaries_root = summaries_root

    def _read(self, name: str) -> DataFrame:
        from creaseflow import schemas

        return self.spark.read.schema(schemas.SUMMARY_SCHEMAS[name]).parquet(f"{self.summaries_root}/{name}")

    @cached_property
    def innings_summary(self) -> DataFrame:
        return self._read("innings_summary")

    @cached_property
    def match_summary(self) -> DataFrame:
        return self._read("match_summary")

    @cached_property
    def team_season_summary(self) -> DataFrame:
        return self._read("team_season_summary")

    @cached_property
    def batting_summary(self) -> DataFrame:
        return self._read("batting_summary")

    @cached_property
    def bowling_summary(self) -> DataFrame:
        return self._read("bowling_summary")
