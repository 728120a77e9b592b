"""The match reports: champion rankings, win rates, profiles, durations and bans.

"Star" rows are participants joined to their statistics row and to the
champion dimension. Reports group by champion *name* as stored, so ids that
share a name form one group and a NULL name is a group of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag_indicator, round_half_up, safe_ratio
from .relational import top_k


def distinct_by_key(df: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """One row per key, for feeds where repeated keys are identical copies.

    Planned as a hash aggregate with a map-side partial step, so repeated
    copies collapse before the shuffle.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def star(participants: DataFrame, stats: DataFrame, champs: DataFrame,
         stat_cols: Sequence[str], participant_cols: Sequence[str] = (),
         champion_filter: Column | None = None) -> DataFrame:
    """participants ⋈ distinct stats rows ⋈ champs, with the champion's name.

    Only the needed columns are read; the stats rows are de-duplicated on
    ``id`` after projection, and the join on ``id`` reuses that partitioning.
    The champion dimension is filtered before the join when asked.
    """
    s = distinct_by_key(stats.select("id", *stat_cols), "id")
    p = participants.select("id", "championid", *participant_cols)
    c = champs.select(F.col("id").alias("championid"), F.col("name").alias("champion"))
    if champion_filter is not None:
        c = c.filter(champion_filter)
    return p.join(s, "id", "inner").join(c, "championid", "inner")


def grouped_metrics(df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column],
                    min_count: int | None = None, count_name: str = "games") -> DataFrame:
    """Row count and aggregates by one or more keys, with an optional HAVING count > min."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                *[expr.alias(name) for name, expr in metrics.items()])
    if min_count is not None:
        out = out.filter(F.col(count_name) > F.lit(min_count))
    return out


def kda(on_zero: str) -> Column:
    """(kills + assists) / deaths; zero deaths give NULL or divide by one."""
    return safe_ratio(F.col("kills") + F.col("assists"), F.col("deaths"), on_zero)


def top_kda(participants: DataFrame, stats: DataFrame, champs: DataFrame,
            min_games: int = 100, limit: int = 10) -> DataFrame:
    """Champions by mean (kills+assists)/deaths; zero-death games count as games only."""
    rows = star(participants, stats, champs, ["kills", "deaths", "assists"])
    agg = grouped_metrics(rows, ["champion"], {"avg_kda": round_half_up(F.avg(kda("null")), 2)},
                          min_games)
    return top_k(agg.select("champion", "games", "avg_kda"), "avg_kda", ["champion"], limit)


def kda_deathless_as_one(participants: DataFrame, stats: DataFrame, champs: DataFrame,
                         min_games: int = 100) -> DataFrame:
    """Mean KDA per champion where zero deaths divide by one; every qualifying champion."""
    rows = star(participants, stats, champs, ["kills", "deaths", "assists"])
    agg = grouped_metrics(rows, ["champion"], {"avg_kda": round_half_up(F.avg(kda("one")), 2)},
                          min_games)
    return (agg.select("champion", "games", "avg_kda")
               .orderBy(F.col("avg_kda").desc_nulls_last(), F.col("champion").asc_nulls_last()))


def win_percent() -> Column:
    """Share of wins in percent; whole numbers are divided last, so that exact halves round up."""
    return round_half_up(F.sum(flag_indicator("win")) * 100.0 / F.count(flag_indicator("win")), 2)


def winrate_by_position(participants: DataFrame, stats: DataFrame, champs: DataFrame,
                        min_games: int = 50) -> DataFrame:
    """Win percentage per (champion, position) for groups with more than ``min_games``."""
    rows = star(participants, stats, champs, ["win"], ["position"])
    agg = grouped_metrics(rows, ["champion", "position"],
                          {"winrate": win_percent()},
                          min_games)
    return (agg.select("champion", "position", "games", "winrate")
               .orderBy(F.col("winrate").desc_nulls_last(), F.col("champion").asc_nulls_last(),
                        F.col("position").asc_nulls_last()))


def champion_profile(participants: DataFrame, stats: DataFrame, champs: DataFrame,
                     name: str) -> DataFrame:
    """One champion's figures by exact name; no row when the name is unknown.

    The name filter runs on the dimension before the join, so only that
    champion's participants survive the (broadcast) lookup.
    """
    rows = star(participants, stats, champs,
                ["win", "kills", "deaths", "assists", "goldearned", "totdmgtochamp"],
                champion_filter=F.col("name") == F.lit(name))
    agg = grouped_metrics(rows, ["champion"], {
        "winrate": win_percent(),
        "avg_kills": round_half_up(F.avg("kills"), 2),
        "avg_deaths": round_half_up(F.avg("deaths"), 2),
        "avg_assists": round_half_up(F.avg("assists"), 2),
        "avg_gold": round_half_up(F.avg("goldearned"), 0),
        "avg_damage": round_half_up(F.avg("totdmgtochamp"), 0),
    })
    return agg.select("champion", "games", "winrate", "avg_kills", "avg_deaths", "avg_assists",
                      "avg_gold", "avg_damage")


def total_participants(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Participants whose match exists; a semi-join, so repeated matches never multiply."""
    known = participants.select("matchid").join(
        matches.select(F.col("id").alias("matchid")), "matchid", "left_semi")
    return known.agg(F.count(F.lit(1)).alias("participants"))


def top_damage(participants: DataFrame, stats: DataFrame, champs: DataFrame,
               min_games: int = 100, limit: int = 10) -> DataFrame:
    """Champions by mean damage to champions, rounded to whole units."""
    rows = star(participants, stats, champs, ["totdmgtochamp"])
    agg = grouped_metrics(rows, ["champion"],
                          {"avg_damage": round_half_up(F.avg("totdmgtochamp"), 0)}, min_games)
    return top_k(agg.select("champion", "avg_damage", "games"), "avg_damage", ["champion"], limit)


def duration_by_version(matches: DataFrame) -> DataFrame:
    """Mean duration in minutes and distinct matches per client version."""
    m = distinct_by_key(matches.select("id", "version", "duration"), "id")
    agg = m.groupBy("version").agg(
        round_half_up(F.avg("duration") / 60.0, 2).alias("avg_duration_minutes"),
        F.count(F.lit(1)).alias("matches"))
    return agg.orderBy(F.col("avg_duration_minutes").desc_nulls_last(),
                       F.col("version").asc_nulls_last())


def top_bans(teambans: DataFrame, champs: DataFrame, limit: int = 10) -> DataFrame:
    """Most banned champions; each repeated ban row counts once, unknown ids drop."""
    bans = teambans.select("matchid", "teamid", "championid", "banturn").distinct()
    c = champs.select(F.col("id").alias("championid"), F.col("name").alias("champion"))
    agg = bans.join(c, "championid", "inner").groupBy("champion").agg(
        F.count(F.lit(1)).alias("bans"))
    return top_k(agg, "bans", ["champion"], limit)


def champion_features(participants: DataFrame, stats: DataFrame, champs: DataFrame,
                      min_games: int = 100) -> DataFrame:
    """Per-champion training table: unrounded means and the win fraction."""
    rows = star(participants, stats, champs,
                ["win", "kills", "deaths", "assists", "goldearned", "totdmgtochamp"])
    agg = grouped_metrics(rows, ["champion"], {
        "avg_kills": F.avg("kills").cast("double"),
        "avg_deaths": F.avg("deaths").cast("double"),
        "avg_assists": F.avg("assists").cast("double"),
        "avg_damage": F.avg("totdmgtochamp").cast("double"),
        "avg_gold": F.avg("goldearned").cast("double"),
        "winrate": F.avg(flag_indicator("win")).cast("double"),
    }, min_games)
    return agg.select("champion", "games", "avg_kills", "avg_deaths", "avg_assists",
                      "avg_damage", "avg_gold", "winrate")


def sql_report(spark, tables: Mapping[str, DataFrame], text: str, **params) -> DataFrame:
    """Run a report written as SQL against named tables, with named parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or None)
