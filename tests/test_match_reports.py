import pytest

from arenalytics.plans import match_reports as mr

CASES = [
    (mr.top_kda_report, mr.TOP_KDA_SQL, True),
    (mr.kda_deathless_as_one_report, mr.KDA_DEATHLESS_AS_ONE_SQL, True),
    (mr.winrate_by_position_report, mr.WINRATE_BY_POSITION_SQL, True),
    (mr.champion_profile_report, mr.CHAMPION_PROFILE_SQL, True),
    (mr.total_participants_report, mr.TOTAL_PARTICIPANTS_SQL, True),
    (mr.top_damage_report, mr.TOP_DAMAGE_SQL, True),
    (mr.duration_by_version_report, mr.DURATION_BY_VERSION_SQL, True),
    (mr.top_bans_report, mr.TOP_BANS_SQL, True),
    (mr.champion_features_table, mr.CHAMPION_FEATURES_SQL, False),
]


def test_kda_small_case(spark):
    from arenalytics.operators import reports
    champs = spark.createDataFrame([("A", 1)], "name string, id int")
    parts = spark.createDataFrame([(1, 1, "TOP"), (2, 1, "MID")], "id long, championid int, position string")
    stats = spark.createDataFrame([(1, 4, 2, 2), (2, 5, 0, 5), (2, 5, 0, 5)],
                                  "id long, kills int, deaths int, assists int")
    a2 = reports.top_kda(parts, stats, champs, min_games=0).collect()
    a3 = reports.kda_deathless_as_one(parts, stats, champs, min_games=0).collect()
    assert (a2[0].games, a2[0].avg_kda) == (2, 3.0)
    assert (a3[0].games, a3[0].avg_kda) == (2, 6.5)


def test_threshold_is_strict(spark):
    from arenalytics.operators import reports
    champs = spark.createDataFrame([("A", 1), ("B", 2)], "name string, id int")
    rows = [(i, 1) for i in range(100)] + [(1000 + i, 2) for i in range(101)]
    parts = spark.createDataFrame(rows, "id long, championid int")
    stats = spark.createDataFrame([(i, 1, 1, 1) for i, _ in rows], "id long, kills int, deaths int, assists int")
    out = reports.top_kda(parts, stats, champs).collect()
    assert [r.champion for r in out] == ["B"]
