"""Unmaterialized star schema views over a folder of feed tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from goalmouth.sources.tables import read_feed_table
from goalmouth.star.dimensions import dim_players, dim_teams
from goalmouth.star.goals import explode_goals
from goalmouth.star.matches import get_current_matches


@dataclass(frozen=True)
class Feed:
    """Lazy views of the tables in ``data_dir``. A report reads only the columns that it uses."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw feed table, including all record versions and duplicates."""
        return read_feed_table(self.spark, self.data_dir, name)

    @cached_property
    def matches(self) -> DataFrame:
        """The current record of each match."""
        return get_current_matches(self.table("match_docs"))

    @cached_property
    def goals(self) -> DataFrame:
        """One row per goal in the current matches, including the match columns."""
        return explode_goals(self.matches)

    @cached_property
    def teams(self) -> DataFrame:
        """The teams dimension."""
        return dim_teams(self.table("team_docs"))

    @cached_property
    def players(self) -> DataFrame:
        """The players dimension."""
        return dim_players(self.table("player_seasons"))
