"""Mix a corpus to target shares of sources, languages and topics.

Iterative proportional fitting scales the tokens of every (source, language, topic) cell until
each margin has its target share. Documents are then sampled with probabilities that follow
those weights. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import ensure_checkpoint_dir

# Targets flatten a margin: each value's share grows with this power of its tokens.
TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
PASSES = 10  # of scaling to every margin in turn
BUDGET = 0.6  # tokens to keep, as a share of the corpus
SMALL_CELLS = 100_000  # cells that one task may weigh and every executor may hold


def count_tokens(text: Column) -> Column:
    """About the number of words: one more than the spaces; 0 for a null or empty text."""
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(F.length(text) > 0, spaces + 1).otherwise(0).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic from the shape of a text, for corpora that name none."""
    return (F.when(text.isNull() | (text == ""), "empty").when(text.like("%|%|%|%"), "tables")
            .when(text.contains("###") | text.contains("$$$"), "symbols").when(text == F.upper(text), "headlines")
            .otherwise("prose"))


def fit_weights(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]], passes: int = PASSES) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``weight``: its tokens after raking.

    A target is a power, or a map from every wanted value to its relative weight.
    """
    everything = Window.partitionBy(F.lit(1))
    raked = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        own = F.sum("tokens").over(Window.partitionBy(margin))
        if isinstance(target, Mapping):
            wish = F.coalesce(*(F.when(F.col(margin) == k, F.lit(float(v))) for k, v in target.items()), F.lit(0.0))
        else:
            wish = F.pow(own.cast("double"), F.lit(float(target)))
        part = wish * F.col("tokens") / own  # so that a value's cells add up to its wish
        raked = raked.withColumn(f"to_{margin}", wish).withColumn(f"all_{margin}", F.sum(part).over(everything))
        raked = raked.withColumn(f"to_{margin}", F.col(f"to_{margin}") / F.col(f"all_{margin}") * F.sum("tokens").over(everything))
    for _ in range(passes):
        for margin in targets:
            raked = raked.withColumn("weight", F.try_divide(
                F.col("weight") * F.col(f"to_{margin}"), F.sum("weight").over(Window.partitionBy(margin))))
    return raked.select(*cells.columns, F.coalesce("weight", F.lit(0.0)).alias("weight"))


def sampling_odds(weighed: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Weighed cells with ``odds``, the probability of keeping a document.

    Odds are proportional to weight over tokens, at most 1, and keep ``budget`` of all tokens.
    """
    order = Window.orderBy(F.desc("ratio"), "source", "lang", "topic").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    before = lambda c: F.coalesce(F.sum(c).over(order), F.lit(0))
    scale = (budget * F.sum("tokens").over(everything) - before("tokens")) / (F.sum("weight").over(everything) - before("weight"))
    solved = (weighed.withColumn("ratio", F.col("weight") / F.col("tokens")).where("ratio > 0").withColumn("scale", scale)
              .withColumn("scale", F.max_by(F.when(F.col("scale") * F.col("ratio") <= 1, F.col("scale")),
                                             F.when(F.col("scale") * F.col("ratio") <= 1, F.col("ratio"))).over(everything)))
    return solved.withColumn("odds", F.least(F.lit(1.0), F.coalesce("scale", F.lit(1e300)) * F.col("ratio")))


def mix_sources(docs: DataFrame, topic: Column | None = None, targets: Mapping = TARGETS, budget: float = BUDGET,
                seed: int = 42) -> DataFrame:
    """The sampled documents: a struct ``doc`` of all columns, ``topic``, ``tokens`` and ``odds``.

    Null sources, languages and topics are values of their own. Texts without tokens weigh
    nothing and are not sampled. A document's fate depends on its id, the seed and its cell
    only, so a rerun keeps the same ones.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    marked = docs.select(F.struct("*").alias("doc"), (text_topic(text) if topic is None else topic).alias("topic"),
                         count_tokens(text).alias("tokens"))
    keys = [F.col("doc.source").alias("source"), F.col("doc.lang").alias("lang"), "topic"]
    cells = marked.where("tokens > 0").groupBy(*keys).agg(F.sum("tokens").alias("tokens")).checkpoint()
    small = cells.count() <= SMALL_CELLS
    odds = sampling_odds(fit_weights(cells.coalesce(1) if small else cells, targets), budget).select(
        F.struct("source", "lang", "topic").alias("cell"), "odds").checkpoint()
    chance = F.pmod(F.xxhash64("doc.doc_id", F.lit(seed)), F.lit(2 ** 53)) / float(2 ** 53)
    own = F.struct(F.col("doc.source").alias("source"), F.col("doc.lang").alias("lang"), F.col("topic").alias("topic"))
    return (marked.where("tokens > 0").join(F.broadcast(odds) if small else odds, own.eqNullSafe(F.col("cell")))
            .where(chance < F.col("odds")).drop("cell"))
