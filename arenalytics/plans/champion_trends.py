"""How champions fare over game patches, against each other, and with the items they build.

Each job has a SQL statement of the same result (``*_SQL``) over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import models
from ..operators.reports import distinct_by_key
from ..sources.tables import read_table, read_tables
from .match_stats import merged_stats
from .win_model import WIN_FEATURES

ITEM_SLOTS = [f"item{i}" for i in range(1, 7)]
SCORE_RANGES = 1024  # ranges of the win probability that are ranked in separate tasks


def _champion_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "champs").select(F.col("id").alias("championid"), F.col("name").alias("champion"))


def _patches(spark: SparkSession, folder: str) -> DataFrame:
    """Each match once: matchid, seasonid and patch (the first two parts of the version)."""
    matches = distinct_by_key(read_table(spark, folder, "matches").select("id", "version", "seasonid"), "id")
    return matches.select(F.col("id").alias("matchid"), "seasonid", F.substring_index("version", ".", 2).alias("patch"))


def champion_meta_by_patch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pick, ban and win rate of every champion in every patch."""
    tables = read_tables(spark, folder, ["participants", "teambans"])
    names, patches = _champion_names(spark, folder), _patches(spark, folder).drop("seasonid")
    results = merged_stats(spark, folder).select("id", F.lit(1).alias("known"), F.when(F.col("win") == 1, 1).otherwise(0).alias("won"))
    picks = (tables["participants"].select("id", "matchid", "championid").join(results, "id", "left")
             .join(names, "championid").join(patches, "matchid").groupBy("patch", "champion", "matchid")
             .agg(F.count("known").alias("known"), F.sum("won").alias("won"))
             .select("patch", "champion", F.lit(1).alias("picked"), F.lit(0).alias("banned"), "known", "won"))
    bans = (tables["teambans"].select("matchid", "championid").join(names, "championid").join(patches, "matchid")
            .select("patch", "champion", "matchid").distinct()
            .select("patch", "champion", F.lit(0), F.lit(1), F.lit(0), F.lit(0)))
    sums = picks.union(bans).groupBy("patch", "champion").agg(*(F.sum(c).alias(c) for c in ("picked", "banned", "known", "won")))
    played = patches.groupBy(F.col("patch").alias("of_patch")).agg(F.count("*").alias("matches"))
    return sums.join(played, F.col("patch").eqNullSafe(F.col("of_patch"))).select(
        "patch", "champion", "picked", "banned", (100.0 * F.col("picked") / F.col("matches")).alias("pick_rate"),
        (100.0 * F.col("banned") / F.col("matches")).alias("ban_rate"),
        F.try_divide(100.0 * F.col("won"), "known").alias("winrate"))


def champion_matchups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Games and win rate of every champion against every opponent in the same position."""
    players = (read_table(spark, folder, "participants").where("position is not null")
               .select("id", "matchid", "championid", "position")
               .join(merged_stats(spark, folder).select("id", "win"), "id").join(_champion_names(spark, folder), "championid"))
    won = players.where("win = 1").select("matchid", "position", F.col("champion").alias("winner"))
    lost = players.where("win = 0").select("matchid", "position", F.col("champion").alias("loser"))
    pairs = won.join(lost, ["matchid", "position"]).groupBy("position", "winner", "loser").agg(F.count("*").alias("n"))
    sides = (pairs.select(F.col("winner").alias("champion"), F.col("loser").alias("opponent"), "position", "n", F.col("n").alias("wins"))
             .union(pairs.select("loser", "winner", "position", "n", F.lit(0))))
    return (sides.groupBy("champion", "opponent", "position").agg(F.sum("n").alias("games"), F.sum("wins").alias("wins"))
            .withColumn("winrate", 100.0 * F.col("wins") / F.col("games")))


def champion_builds_job(spark: SparkSession, folder: str, items: int = 6) -> DataFrame:
    """The items that each champion's players build most, with their win rate."""
    players = (read_table(spark, folder, "participants").select("id", "championid")
               .join(merged_stats(spark, folder).select("id", "win", *ITEM_SLOTS), "id").join(_champion_names(spark, folder), "championid"))
    built = F.filter(F.array_distinct(F.array(*ITEM_SLOTS)), lambda item: item > 0)
    # Item 0 stands for the player, so one aggregation counts players and builders.
    counts = (players.select("champion", "win", F.explode(F.array_append(built, F.lit(0))).alias("item")).groupBy("champion", "item")
              .agg(F.count("*").alias("players"), F.count_if(F.col("win") == 1).alias("wins")))
    order = Window.partitionBy("champion").orderBy(F.col("item") == 0, F.desc("players"), "item")
    everyone = F.max(F.when(F.col("item") == 0, F.col("players"))).over(Window.partitionBy("champion"))
    return (counts.withColumn("everyone", everyone).withColumn("rank", F.row_number().over(order))
            .where((F.col("rank") <= items) & (F.col("item") != 0))
            .select("champion", "rank", "item", "players", (100.0 * F.col("players") / F.col("everyone")).alias("build_rate"),
                    (100.0 * F.col("wins") / F.col("players")).alias("winrate")))


def backtest_win_model_job(spark: SparkSession, folder: str, fit_season: int = 8, test_season: int = 9) -> DataFrame:
    """Accuracy and ROC AUC, patch by patch, of a win model fitted on the season before."""
    rows = (merged_stats(spark, folder).select("id", "win", *WIN_FEATURES).dropna()
            .join(read_table(spark, folder, "participants").select("id", "matchid"), "id").join(_patches(spark, folder), "matchid"))
    model = models.logistic_regression(rows.where(F.col("seasonid") == fit_season), WIN_FEATURES, "win", C=1.0)
    scored = model.transform(models.assemble(rows.where(F.col("seasonid") == test_season), WIN_FEATURES)).select(
        "patch", F.col("win").cast("int").alias("win"), models.positive_probability("probability").alias("score"))
    return accuracy_and_auc(scored, "patch")


def accuracy_and_auc(scored: DataFrame, group: str) -> DataFrame:
    """Per group: test_rows, accuracy at 0.5 and the exact area under the ROC curve.

    ``scored`` has ``win`` (0 or 1) and ``score`` (0 to 1). Equal scores count half. Scores are
    ranked within ranges, so a large group is not sorted in one task.
    """
    counts = (scored.groupBy(group, "score").agg(F.count("*").alias("n"), F.sum("win").alias("won"))
              .withColumn("lost", F.col("n") - F.col("won")).withColumn("part", F.floor(F.col("score") * SCORE_RANGES)))
    below = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("lost").over(within), F.lit(0)) + F.col("lost") / 2
    parts = (counts.withColumn("pairs", F.col("won") * beaten)
             .withColumn("right", F.when(F.col("score") > 0.5, F.col("won")).otherwise(F.col("lost")))
             .groupBy(group, "part").agg(*(F.sum(c).alias(c) for c in ("n", "won", "lost", "pairs", "right"))))
    ranked = parts.withColumn("pairs", F.col("pairs") + F.col("won") * F.coalesce(F.sum("lost").over(below), F.lit(0)))
    return ranked.groupBy(group).agg(
        F.sum("n").alias("test_rows"), (F.sum("right") / F.sum("n")).alias("accuracy"),
        F.try_divide(F.sum("pairs"), (F.sum("won") * F.sum("lost")).cast("double")).alias("roc_auc"))


_PLAYERS_SQL = """WITH stats AS (
  SELECT DISTINCT * FROM (SELECT * FROM stats1 UNION ALL SELECT * FROM stats2 WHERE id NOT IN (SELECT id FROM stats1))),
games AS (SELECT DISTINCT id AS matchid, array_to_string(string_split(version, '.')[1:2], '.') AS patch FROM matches),
players AS (SELECT p.id, p.matchid, p.position, c.name AS champion, s.* EXCLUDE (id), s.id IS NOT NULL AS known
  FROM participants p JOIN champs c ON p.championid = c.id LEFT JOIN stats s ON p.id = s.id)"""

CHAMPION_META_BY_PATCH_SQL = _PLAYERS_SQL + """,
sides AS (
  SELECT patch, champion, matchid, NULL AS banned, known, win FROM players JOIN games USING (matchid)
  UNION ALL SELECT patch, name, matchid, matchid, false, NULL FROM teambans b JOIN champs c ON b.championid = c.id JOIN games USING (matchid)),
totals AS (SELECT patch, count(*) AS matches FROM games GROUP BY patch)
SELECT s.patch, champion, count(DISTINCT matchid) FILTER (banned IS NULL) AS picked, count(DISTINCT banned) AS banned,
  100.0 * count(DISTINCT matchid) FILTER (banned IS NULL) / any_value(matches) AS pick_rate,
  100.0 * count(DISTINCT banned) / any_value(matches) AS ban_rate,
  100.0 * count(*) FILTER (known AND win = 1) / nullif(count(*) FILTER (known), 0) AS winrate
FROM sides s JOIN totals t ON s.patch IS NOT DISTINCT FROM t.patch GROUP BY s.patch, champion"""

CHAMPION_MATCHUPS_SQL = _PLAYERS_SQL + """
SELECT a.champion, b.champion AS opponent, a.position, count(*) AS games, sum(a.win)::BIGINT AS wins,
  100.0 * sum(a.win) / count(*) AS winrate
FROM players a JOIN players b ON a.matchid = b.matchid AND a.position = b.position AND a.win + b.win = 1 GROUP BY ALL"""

CHAMPION_BUILDS_SQL = _PLAYERS_SQL + """,
built AS (SELECT DISTINCT id, champion, win, unnest([item1, item2, item3, item4, item5, item6]) AS item FROM players WHERE known),
counts AS (SELECT champion, item, count(*) AS players, count(*) FILTER (win = 1) AS wins FROM built WHERE item <> 0 GROUP BY ALL),
totals AS (SELECT champion, count(*) AS everyone FROM players WHERE known GROUP BY champion),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY champion ORDER BY players DESC, item))::INT AS rank FROM counts)
SELECT r.champion, rank, item, players, 100.0 * players / everyone AS build_rate, 100.0 * wins / players AS winrate
FROM ranked r JOIN totals t ON r.champion IS NOT DISTINCT FROM t.champion WHERE rank <= 6"""
