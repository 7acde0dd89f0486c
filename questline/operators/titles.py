"""Repair of misspelt game titles: the catalog game closest to an unknown title, with the edits between them to judge it by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.functions.text import nfc_fold
from questline.operators.star import orphan_games
from questline.session import reliable_checkpoint

# A name may differ from a title in one letter for each four it has.
LETTERS_PER_EDIT = 4


def _allowed(length: Column, max_edits: int) -> Column:
    return F.least(F.lit(max_edits), F.floor(length / LETTERS_PER_EDIT)).cast("int")


def _with_groups(names: DataFrame, max_edits: int) -> DataFrame:
    """Rows with a name's ``length`` and ``edits``, once for each letter group: its ``part``, ``at`` and ``size``."""
    counted = names.withColumn("edits", _allowed(F.col("length"), max_edits))
    parts = counted.select("*", F.explode(F.sequence(F.lit(0), "edits")).alias("part"))

    def border(number: Column) -> Column:
        return F.floor(number * F.col("length") / (F.col("edits") + 1)).cast("int")

    return parts.withColumn("at", border(F.col("part"))).withColumn("size", border(F.col("part") + 1) - F.col("at"))


def nearest_titles(events: DataFrame, games: DataFrame, max_edits: int = 3) -> DataFrame:
    """The titles of ``orphan_games``, each with the catalog game of smallest edit distance.

    Case, edge white space and Unicode form don't count.  A game qualifies up
    to ``max_edits`` edits, and one for each four letters of its name; ties go
    to the lower name.  Titles without such a game, NULL among them, have NULL
    in ``game_name`` and ``edits``.

    A name is cut into one letter group more than it may have edits, so one
    group stands unchanged in the title, at most that many places off.  Titles
    and names are joined on these groups; only pairs that share one are compared.
    """
    orphans = reliable_checkpoint(orphan_games(events, games).select("game", "sessions", "players"))  # read twice, the log once
    titles = orphans.select("game").distinct().withColumn("title", nfc_fold("game")).filter("title IS NOT NULL")
    names = games.select("game_name").filter("game_name IS NOT NULL").distinct().withColumn("name", nfc_fold("game_name"))

    group = F.substring(F.col("name"), F.col("at") + 1, F.col("size"))
    of_names = _with_groups(names.withColumn("length", F.length("name")), max_edits).select("game_name", "name", "edits", "length", "part", group.alias("letters"))

    long = F.length("title")
    lengths = F.explode(F.sequence(F.greatest(F.lit(0), long - max_edits), long + max_edits))  # of names that may be meant
    wanted = _with_groups(titles.select("game", "title", lengths.alias("length")), max_edits).filter(F.abs(long - F.col("length")) <= F.col("edits"))
    first, last = F.greatest(F.lit(0), F.col("at") - F.col("edits")), F.least(F.col("at") + F.col("edits"), long - F.col("size"))
    places = wanted.select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias("place"))
    of_titles = places.select("game", "title", "length", "part", F.substring(F.col("title"), F.col("place") + 1, F.col("size")).alias("letters")).distinct()

    distance = F.levenshtein("title", "name", max_edits)  # -1 beyond it
    near = of_titles.join(of_names, ["length", "part", "letters"]).withColumn("distance", distance).filter("distance BETWEEN 0 AND edits")
    best = near.groupBy("game").agg(F.min(F.struct("distance", "game_name")).alias("best"))
    return orphans.join(best, "game", "left").select(
        "game", "sessions", "players", F.col("best.game_name").alias("game_name"), F.col("best.distance").alias("edits")
    )
