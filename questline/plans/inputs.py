"""Opening the five input tables of a data folder and building the star from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from questline import schemas
from questline.operators import experiment, star
from questline.plans.concurrent import run_all
from questline.session import roomy_session
from questline.sources import tables
from questline.sources.responses import parse_game_metadata, parse_store_stats


@dataclass
class Inputs:
    """The raw inputs of one data folder, each read with its declared schema."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return tables.table_path(self.data_dir, name)

    @cached_property
    def events(self) -> DataFrame:
        """The log, in a session with shuffle partitions enough for its length."""
        events = tables.read_events(self.spark, self.path("player_events"))
        roomy = roomy_session(self.spark, events.count())
        return events if roomy is self.spark else tables.read_events(roomy, self.path("player_events"))

    def responses(self, name: str) -> DataFrame:
        try:
            return tables.read_responses(self.spark, self.path(name))
        except AnalysisException as error:
            if not tables.is_missing(error):
                raise
            return self.spark.createDataFrame([], schemas.RESPONSES)  # none landed

    @cached_property
    def metadata(self) -> DataFrame:
        """The flat catalog; when it is missing or empty, the catalog parsed from the fetch responses."""
        fallback = parse_game_metadata(self.responses("metadata_responses"))
        return tables.read_game_metadata(self.spark, self.path("game_metadata"), fallback)

    @cached_property
    def stats(self) -> DataFrame:
        """The flat store table; when it is missing or empty, the one parsed from the fetch responses."""
        fallback = parse_store_stats(self.responses("store_responses"))
        return tables.read_store_stats(self.spark, self.path("store_stats"), fallback)


@dataclass
class Star:
    """The star schema built from ``Inputs``; each table is built once on first use."""

    inputs: Inputs

    @cached_property
    def dim_games(self) -> DataFrame:
        return star.dim_games(self.inputs.metadata, self.inputs.stats)

    @cached_property
    def dim_players(self) -> DataFrame:
        return star.dim_players(self.inputs.events)

    @cached_property
    def player_keys(self) -> DataFrame:
        return star.player_keys(self.inputs.events)

    @cached_property
    def fact_sessions(self) -> DataFrame:
        # Both lookups start with small eager jobs that leave most executors
        # idle; submitted from two threads, Spark runs them side by side.
        built = run_all({"games": lambda: self.dim_games, "players": lambda: self.player_keys})
        return star.fact_sessions(self.inputs.events, built["players"], built["games"])

    @cached_property
    def game_sessions(self) -> DataFrame:
        """Sessions with their game_key, straight from the log; players keep their id."""
        return star.fact_sessions(self.inputs.events, None, self.dim_games, with_session_key=False)

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions straight from the log, for aggregates over players and time.

        They need no dimension, so they neither wait for one nor fail on one.
        """
        return star.session_rows(self.inputs.events)

    @cached_property
    def player_arms(self) -> DataFrame:
        """Experiment arms by player, drawn from the player keys; small beside the log, which they join once."""
        return experiment.player_arms(self.player_keys)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date_from_events(self.inputs.events)


def open_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(Inputs(spark, data_dir))
