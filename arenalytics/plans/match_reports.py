"""The seven match reports and the champion training table, bound to tables.

Each report has a SQL statement of the same result (``*_SQL``) written for
DuckDB over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..sources.tables import read_tables

DEFAULT_CHAMPION = "Torvash"


def _star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, ["participants", "stats1", "champs"])


def top_kda_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _star_tables(spark, folder)
    return reports.top_kda(t["participants"], t["stats1"], t["champs"])


def kda_deathless_as_one_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _star_tables(spark, folder)
    return reports.kda_deathless_as_one(t["participants"], t["stats1"], t["champs"])


def winrate_by_position_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _star_tables(spark, folder)
    return reports.winrate_by_position(t["participants"], t["stats1"], t["champs"])


def champion_profile_report(spark: SparkSession, folder: str, name: str = DEFAULT_CHAMPION) -> DataFrame:
    t = _star_tables(spark, folder)
    return reports.champion_profile(t["participants"], t["stats1"], t["champs"], name)


def total_participants_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["participants", "matches"])
    return reports.total_participants(t["participants"], t["matches"])


def top_damage_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _star_tables(spark, folder)
    return reports.top_damage(t["participants"], t["stats1"], t["champs"])


def duration_by_version_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duration_by_version(read_tables(spark, folder, ["matches"])["matches"])


def top_bans_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["teambans", "champs"])
    return reports.top_bans(t["teambans"], t["champs"])


def champion_features_table(spark: SparkSession, folder: str) -> DataFrame:
    t = _star_tables(spark, folder)
    return reports.champion_features(t["participants"], t["stats1"], t["champs"])


_STAR_SQL = """
WITH s AS (SELECT DISTINCT * FROM stats1),
star AS (
  SELECT c.name AS champion, p.position, s.*
  FROM participants p JOIN s ON p.id = s.id JOIN champs c ON p.championid = c.id)
"""

TOP_KDA_SQL = _STAR_SQL + """
SELECT champion, count(*) AS games,
       round(avg(CASE WHEN deaths <> 0 THEN (kills + assists)::DOUBLE / deaths END), 2) AS avg_kda
FROM star GROUP BY champion HAVING count(*) > 100
ORDER BY avg_kda DESC NULLS LAST, champion ASC NULLS LAST LIMIT 10
"""

KDA_DEATHLESS_AS_ONE_SQL = _STAR_SQL + """
SELECT champion, count(*) AS games,
       round(avg((kills + assists)::DOUBLE / CASE WHEN deaths = 0 THEN 1 ELSE deaths END), 2) AS avg_kda
FROM star GROUP BY champion HAVING count(*) > 100
ORDER BY avg_kda DESC NULLS LAST, champion ASC NULLS LAST
"""

WINRATE_BY_POSITION_SQL = _STAR_SQL + """
SELECT champion, position, count(*) AS games,
       round(avg(CASE WHEN win = 1 THEN 1 ELSE 0 END) * 100.0, 2) AS winrate
FROM star GROUP BY champion, position HAVING count(*) > 50
ORDER BY winrate DESC NULLS LAST, champion ASC NULLS LAST, position ASC NULLS LAST
"""

CHAMPION_PROFILE_SQL = _STAR_SQL + """
SELECT champion, count(*) AS games,
       round(avg(CASE WHEN win = 1 THEN 1 ELSE 0 END) * 100.0, 2) AS winrate,
       round(avg(kills), 2) AS avg_kills, round(avg(deaths), 2) AS avg_deaths,
       round(avg(assists), 2) AS avg_assists, round(avg(goldearned), 0) AS avg_gold,
       round(avg(totdmgtochamp), 0) AS avg_damage
FROM star WHERE champion = 'Torvash' GROUP BY champion
"""

TOTAL_PARTICIPANTS_SQL = """
SELECT count(*) AS participants FROM participants p
WHERE EXISTS (SELECT 1 FROM matches m WHERE m.id = p.matchid)
"""

TOP_DAMAGE_SQL = _STAR_SQL + """
SELECT champion, round(avg(totdmgtochamp), 0) AS avg_damage, count(*) AS games
FROM star GROUP BY champion HAVING count(*) > 100
ORDER BY avg_damage DESC NULLS LAST, champion ASC NULLS LAST LIMIT 10
"""

DURATION_BY_VERSION_SQL = """
WITH m AS (SELECT DISTINCT * FROM matches)
SELECT version, round(avg(duration) / 60.0, 2) AS avg_duration_minutes, count(*) AS matches
FROM m GROUP BY version ORDER BY avg_duration_minutes DESC NULLS LAST, version ASC NULLS LAST
"""

TOP_BANS_SQL = """
WITH b AS (SELECT DISTINCT * FROM teambans)
SELECT c.name AS champion, count(*) AS bans FROM b JOIN champs c ON b.championid = c.id
GROUP BY c.name ORDER BY bans DESC, champion ASC NULLS LAST LIMIT 10
"""

CHAMPION_FEATURES_SQL = _STAR_SQL + """
SELECT champion, count(*) AS games, avg(kills) AS avg_kills, avg(deaths) AS avg_deaths,
       avg(assists) AS avg_assists, avg(totdmgtochamp) AS avg_damage,
       avg(goldearned) AS avg_gold, avg(CASE WHEN win = 1 THEN 1.0 ELSE 0.0 END) AS winrate
FROM star GROUP BY champion HAVING count(*) > 100
"""
