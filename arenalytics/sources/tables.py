"""Named input tables and the fixed schemas of the match feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MATCH_TABLES = ("champs", "matches", "participants", "stats1", "stats2", "teamstats", "teambans")

# Per-participant end-of-game statistics, in file order (both shards).
STATS_COLUMNS = (
    "id", "win", "item1", "item2", "item3", "item4", "item5", "item6", "trinket",
    "kills", "deaths", "assists", "largestkillingspree", "largestmultikill", "killingsprees",
    "longesttimespentliving", "doublekills", "triplekills", "quadrakills", "pentakills",
    "legendarykills", "totdmgdealt", "magicdmgdealt", "physicaldmgdealt", "truedmgdealt",
    "largestcrit", "totdmgtochamp", "magicdmgtochamp", "physdmgtochamp", "truedmgtochamp",
    "totheal", "totunitshealed", "dmgselfmit", "dmgtoobj", "dmgtoturrets", "visionscore",
    "timecc", "totdmgtaken", "magicdmgtaken", "physdmgtaken", "truedmgtaken", "goldearned",
    "goldspent", "turretkills", "inhibkills", "totminionskilled", "neutralminionskilled",
    "ownjunglekills", "enemyjunglekills", "totcctimedealt", "champlvl", "pinksbought",
    "wardsbought", "wardsplaced", "wardskilled", "firstblood",
)
STATS_FLAGS = ("win", "firstblood")
TEAMSTATS_FLAGS = ("firstblood", "firsttower", "firstinhib", "firstbaron", "firstdragon", "firstharry")


def _struct(fields: Iterable[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_I, _L, _S, _D, _TS = T.IntegerType(), T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()

# Schemas of the delivered feeds (flags arrive as int 0/1).
DELIVERED_SCHEMAS: dict[str, T.StructType] = {
    "champs": _struct([("name", _S), ("id", _I)]),
    "matches": _struct([("id", _L), ("gameid", _L), ("platformid", _S), ("queueid", _I),
                        ("seasonid", _I), ("duration", _I), ("creation", _L), ("version", _S)]),
    "participants": _struct([("id", _L), ("matchid", _L), ("player", _S), ("championid", _I),
                             ("ss1", _I), ("ss2", _I), ("role", _S), ("position", _S)]),
    "stats1": _struct([("id", _L)] + [(c, _I) for c in STATS_COLUMNS[1:]]),
    "stats2": _struct([("id", _L)] + [(c, _I) for c in STATS_COLUMNS[1:]]),
    "teamstats": _struct([("matchid", _L), ("teamid", _I)]
                         + [(c, _I) for c in TEAMSTATS_FLAGS]
                         + [(c, _I) for c in ("towerkills", "inhibkills", "baronkills",
                                              "dragonkills", "harrykills")]),
    "teambans": _struct([("matchid", _L), ("teamid", _I), ("championid", _I), ("banturn", _I)]),
    "ad_views": _struct([("line_no", _L), ("daily_time_spent_on_site", _D), ("age", _I),
                         ("area_income", _D), ("daily_internet_usage", _D),
                         ("ad_topic_line", _S), ("city", _S), ("male", _I), ("country", _S),
                         ("viewed_at", _TS), ("clicked_on_ad", _I)]),
}

# Flag columns stored as boolean in the typed match tables.
BOOLEAN_FLAGS: dict[str, tuple[str, ...]] = {
    "stats1": STATS_FLAGS,
    "stats2": STATS_FLAGS,
    "teamstats": TEAMSTATS_FLAGS,
}


def typed_schema(name: str) -> T.StructType:
    """The stored schema of a match table: the delivered one with 0/1 flags as boolean."""
    flags = BOOLEAN_FLAGS.get(name, ())
    return T.StructType([
        T.StructField(f.name, T.BooleanType() if f.name in flags else f.dataType, True)
        for f in DELIVERED_SCHEMAS[name].fields
    ])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
