"""Games played by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.operators.keys import with_dense_key
from questline.operators.star import sessions_of
from questline.operators.util import small_lookup

# A player of more games than this is split over several tasks.
GAMES_PER_PART = 64


def related_games(events: DataFrame, metadata: DataFrame, top_n: int = 10) -> DataFrame:
    """For each catalog game, the ``top_n`` games whose players overlap most with its own.

    Similarity is the share of players of either game who played both.  Players
    with the same games are counted together before any pair is formed, and the
    pairs of a player with very many games are formed by several tasks.  Ties go
    to the lower name; games without a common player have no row.
    """
    names = metadata.select("name").filter("name IS NOT NULL").distinct()
    games = small_lookup(with_dense_key(names, [F.col("name").asc()], "number").select("name", F.col("number").cast("int").alias("number")))
    played = sessions_of(events).filter("player_id IS NOT NULL").select("player_id", F.col("game").alias("name")).distinct()
    # A player's list is no longer than the catalog.
    tastes = played.join(games, "name").groupBy("player_id").agg(F.sort_array(F.collect_list("number")).alias("games"))
    tastes = tastes.groupBy("games").agg(F.count("*").alias("players"))

    parts = tastes.select("*", F.explode(F.sequence(F.lit(1), F.size("games"), F.lit(GAMES_PER_PART))).alias("start"))
    firsts = parts.repartition("games", "start").select(
        "games", "players", "start", F.posexplode(F.slice("games", F.col("start"), F.lit(GAMES_PER_PART))).alias("place", "a")
    )
    # A game is paired with itself too, which counts its players.
    rest = F.slice("games", F.col("start") + F.col("place"), F.size("games"))
    pairs = firsts.select("a", "players", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.sum("players").alias("common"))

    both_ways = pairs.select("a", "b", "common").unionByName(pairs.filter("a < b").select(F.col("b").alias("a"), F.col("a").alias("b"), "common"))
    of_a = Window.partitionBy("a")  # no more rows than the catalog has games
    of_b = Window.partitionBy("b")

    def own(side: Window) -> F.Column:
        return F.max(F.when(F.col("a") == F.col("b"), F.col("common"))).over(side)

    scored = both_ways.select("*", own(of_a).alias("players_a"), own(of_b).alias("players_b")).filter("a != b")
    scored = scored.withColumn("similarity", F.col("common") / (F.col("players_a") + F.col("players_b") - F.col("common")))
    best = scored.withColumn("place", F.row_number().over(of_a.orderBy(F.desc("similarity"), F.asc("b")))).filter(F.col("place") <= top_n)
    return (
        best.join(games.select(F.col("number").alias("a"), F.col("name").alias("game_name")), "a")
        .join(games.select(F.col("number").alias("b"), F.col("name").alias("related_game")), "b")
        .select("game_name", "place", "related_game", F.col("common").alias("common_players"), "similarity")
        .orderBy("game_name", "place")
    )
