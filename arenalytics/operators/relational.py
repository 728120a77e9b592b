"""Projections, filters, joins, unions, sorting, sampling and splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import HASH_SPACE, row_hash

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
CATEGORY_TAG = "arenalytics.kind"


def select_features(df: DataFrame, target: str | None = None, keep: Sequence[str] | None = None,
                    drop: Sequence[str] | None = None) -> tuple[DataFrame, str | None]:
    """Keep or drop columns and set the target apart; returns (features, target)."""
    cols = list(keep) if keep is not None else [c for c in df.columns if c not in set(drop or ())]
    cols = [c for c in cols if c != target]
    return df.select(*[F.col(f"`{c}`") for c in cols] + ([F.col(f"`{target}`")] if target else [])), target


def column_kind(field: T.StructField) -> str:
    """'numeric' or 'categorical', honouring a category tag in column metadata."""
    tag = (field.metadata or {}).get(CATEGORY_TAG)
    if tag:
        return tag
    return "numeric" if isinstance(field.dataType, NUMERIC_TYPES) else "categorical"


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Only the numeric, or only the categorical, columns."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if column_kind(f) == kind])


def as_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tag columns as categorical so that profiles treat them as categories."""
    for c in cols:
        df = df.withMetadata(c, {CATEGORY_TAG: "categorical"})
    return df


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.filter(F.col(col) == F.lit(value))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN in a floating column) among ``subset``."""
    cols = list(subset) if subset else df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = F.col(f"`{c}`").isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(f"`{c}`"))
        cond = cond & ok
    return df.filter(cond)


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns."""
    types = dict(df.dtypes)
    cols = [c for c in (cols or df.columns) if types[c] in ("double", "float")]
    return df.withColumns({c: F.nanvl(F.col(f"`{c}`"), F.lit(None).cast(types[c])) for c in cols}) if cols else df


def align_columns(df: DataFrame, expected: Sequence[str], fill=0, keep: Sequence[str] = ()) -> DataFrame:
    """Put ``expected`` columns in order, adding absent ones and filling NULLs with ``fill``."""
    present = set(df.columns)
    cols = [F.col(f"`{c}`") for c in keep]
    for c in expected:
        base = F.col(f"`{c}`") if c in present else F.lit(None)
        cols.append(F.coalesce(base.cast("double"), F.lit(float(fill))).alias(c))
    return df.select(*cols)


def join_on_key(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of two fact tables on a shared key."""
    return left.join(right, key if isinstance(key, str) else list(key), "inner")


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str,
                   where: Column | None = None) -> DataFrame:
    """Inner N:1 lookup; orphans drop. The optimizer broadcasts the dimension
    when its estimated size is under the broadcast threshold."""
    if where is not None:
        dim = dim.filter(where)
    return fact.join(dim, fact[fk] == dim[pk], "inner")


def union_shards(dfs: Sequence[DataFrame], limit_each: int | None = None) -> DataFrame:
    """UNION ALL by column name; keeps duplicates."""
    out = None
    for df in dfs:
        part = df.limit(limit_each) if limit_each is not None else df
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def union_labeled(label_to_df: Mapping, label_col: str = "label") -> DataFrame:
    """UNION ALL that tags each source with its label."""
    return union_shards([df.withColumn(label_col, F.lit(label)) for label, df in label_to_df.items()])


def sort_by_metric(df: DataFrame, col: str, ties: Sequence[str] = ()) -> DataFrame:
    """Full descending sort, NULL last, then ties ascending with NULL last."""
    return df.orderBy(F.col(col).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])


def top_k(df: DataFrame, col: str, ties: Sequence[str] = (), k: int = 10) -> DataFrame:
    """The k largest rows; planned as a bounded top-k (TakeOrderedAndProject)."""
    return sort_by_metric(df, col, ties).limit(k)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly n rows without replacement, by (hash of key, key); all rows if fewer.

    The order depends only on the key, so the sample is the same for any row
    order or partitioning, and a larger n keeps a superset.
    """
    return (df.withColumn("_h", row_hash(F.col(key), seed))
              .orderBy("_h", key).limit(n).drop("_h"))


def split_random(df: DataFrame, key: str, test: float = 0.2, seed: int = 42,
                 side_col: str = "side") -> DataFrame:
    """Repeatable split: 'test' when hash(key) < test * 2^32, else 'train'. No shuffle."""
    threshold = int(test * HASH_SPACE)
    return df.withColumn(side_col, F.when(row_hash(F.col(key), seed) < F.lit(threshold),
                                          F.lit("test")).otherwise(F.lit("train")))


def split_stratified(df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = 42,
                     side_col: str = "side") -> DataFrame:
    """Per class, the first round(test * class rows) rows by (hash, key) go to 'test'.

    Ranks come from ``prefix_rank``: rows are range-bucketed on the hash, ranked
    inside each bucket, and offset by the bucket counts before them, so a large
    class is never sorted in one task.
    """
    hashed = df.withColumn("_h", row_hash(F.col(key), seed))
    ranked = prefix_rank(hashed, group=label, order=["_h", key])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    quota = F.floor(F.col("_n") * F.lit(test) + F.lit(0.5))
    return (ranked.join(sizes.withColumnRenamed(label, "_group"), F.col(label).eqNullSafe(F.col("_group")))
                  .withColumn(side_col, F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train")))
                  .drop("_h", "_rank", "_n", "_group"))


def prefix_rank(df: DataFrame, group: str, order: Sequence[str], buckets: int = 64,
                bucket_expr: Column | None = None) -> DataFrame:
    """1-based rank of each row within ``group`` by ``order``, without one-task windows.

    Rows are split into ``buckets`` ordered ranges of the first ordering column
    (``bucket_expr`` overrides it); a window ranks rows inside each
    (group, bucket) and the count of earlier buckets is added. Null groups count
    as one group.
    The first ordering column must be a 32-bit hash for the default bucketing.
    """
    if bucket_expr is None:
        bucket_expr = F.floor(F.col(order[0]) * F.lit(buckets) / F.lit(HASH_SPACE)).cast("int")
    from pyspark.sql import Window
    b = df.withColumn("_bucket", bucket_expr)
    counts = b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w_off = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w_off), F.lit(0))).select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_part"), "_off")
    w = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (b.withColumn("_local", F.row_number().over(w))
             .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & F.col("_bucket").eqNullSafe(F.col("_part")))
             .withColumn("_rank", F.col("_local") + F.col("_off"))
             .drop("_bucket", "_local", "_off", "_group", "_part"))
