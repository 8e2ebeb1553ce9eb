"""Set-based inserts and updates of keyed tables.

A database applies these row by row under a unique index; here they are
joins over whole tables, producing the new table and the rows that were
turned away, so nothing is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_if_absent(
    target: DataFrame, new: DataFrame, keys: list[str], order: list[Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append rows of ``new`` whose key is not in ``target``.

    Within ``new`` the first row per key (by ``order``, default the key
    itself) is the candidate; later rows of the key and rows whose key the
    target already holds come back as rejects with a reason
    ('duplicate_in_feed' or 'key_exists'). Null keys never match.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or [F.col(k) for k in keys]))
    ranked = new.withColumn("_k", F.row_number().over(w))
    existing = target.select(*keys).dropDuplicates().withColumn("_exists", F.lit(True))
    judged = ranked.join(existing, keys, "left")
    whole = F.lit(True)
    for key in keys:
        whole = whole & F.col(key).isNotNull()
    reason = F.when(whole & (F.col("_k") > 1), F.lit("duplicate_in_feed")).when(
        F.col("_exists").isNotNull(), F.lit("key_exists")
    )
    judged = judged.withColumn("reason", reason)
    inserted = judged.where(F.col("reason").isNull()).select(*target.columns)
    rejected = judged.where(F.col("reason").isNotNull()).drop("_k", "_exists")
    return target.unionByName(inserted), rejected


def upsert(target: DataFrame, feed: DataFrame, keys: list[str], insert: bool = True) -> DataFrame:
    """Replace target rows whose key appears in ``feed``; add new keys when ``insert``.

    The feed must hold one row per key. Columns missing from the feed keep
    the target's values.
    """
    cols = [c for c in target.columns if c not in keys]
    fed = feed.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols if c in feed.columns]).withColumn(
        "_fed", F.lit(True)
    )
    how = "full_outer" if insert else "left"
    j = target.join(fed, keys, how)
    out = []
    for c in cols:
        if c in feed.columns:
            out.append(F.when(F.col("_fed").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*keys, *out).select(*target.columns)
