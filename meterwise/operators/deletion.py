"""Deleting rows of any table together with what depends on them.

One list says what happens to the rows that refer to a deleted one: they go too,
they lose the reference, or they forbid the deletion. Each affected row carries the
chosen rows (roots) that it is reached from, so a row in use refuses only the
deletions that would reach it, and the effects of many deletions are worked out in
the same few joins.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.rules import PAID
from meterwise.schema import MONEY_SUM, PRIMARY_KEYS
from meterwise.sources.scratch import Scratch


class Reference(NamedTuple):
    """A column of ``child`` that refers to ``parent``, and what a deletion there does: delete, clear or refuse."""

    parent: str
    child: str
    column: str
    action: str


#: Parents of each table stand before it.
RULES = [
    Reference("power_grid", "distribution_area", "grid_id", "delete"),
    Reference("distribution_area", "area_monthly_supply", "area_id", "delete"),
    Reference("distribution_area", "service_connection", "area_id", "delete"),
    Reference("consumer", "service_connection", "consumer_id", "delete"),
    Reference("consumer", "support_ticket", "consumer_id", "delete"),
    Reference("service_connection", "meter_reading", "connection_id", "delete"),
    Reference("support_ticket", "ticket_reply", "ticket_id", "delete"),
    Reference("support_ticket", "ticket_status_change", "ticket_id", "delete"),
    Reference("consumer", "bill", "consumer_id", "clear"),
    Reference("service_connection", "bill", "connection_id", "clear"),
    Reference("tariff_slab", "bill", "slab_id", "refuse"),
]
#: Tables whose rows others depend on.
PARENTS = list(dict.fromkeys(rule.parent for rule in RULES))
TABLES = list(dict.fromkeys(name for rule in RULES for name in (rule.parent, rule.child)))


def reached_rows(t: dict[str, DataFrame], chosen: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Follow deletions of ``chosen`` rows (``table_name, row_id``) to all that depends on them.

    Returns for each parent table its rows that go with their roots (``row_id,
    root_table, root_id``), each pair once, and the chosen deletions that are
    refused (``root_table, root_id``). Unknown rows are ignored; null refers to nothing.
    """
    scratch = Scratch(chosen.sparkSession, "deletion")
    chosen = scratch.save(chosen.select("table_name", F.col("row_id").cast("bigint").alias("row_id")).distinct())
    reached, refused = {}, []
    for table in PARENTS:
        key = PRIMARY_KEYS[table]
        own = chosen.where(F.col("table_name") == table).join(t[table].select(F.col(key).alias("row_id")), "row_id", "left_semi")
        parts = [own.select("row_id", F.col("table_name").alias("root_table"), F.col("row_id").alias("root_id"))]
        parts += [dependants(t, rule, reached).drop("parent_id") for rule in RULES if rule.child == table]
        reached[table] = scratch.save(reduce(DataFrame.unionByName, parts).distinct())
    for rule in RULES:
        if rule.action == "refuse":
            # A parent in use is looked up, not each row that uses it.
            used = t[rule.child].select(F.col(rule.column).alias("row_id")).distinct()
            refused.append(reached[rule.parent].join(used, "row_id", "left_semi").select("root_table", "root_id"))
    return reached, scratch.save(reduce(DataFrame.unionByName, refused).distinct())


def dependants(t: dict[str, DataFrame], rule: Reference, reached: dict[str, DataFrame]) -> DataFrame:
    """Rows that refer to deleted ones by ``rule``: ``row_id, parent_id, root_table, root_id``."""
    rows = t[rule.child].select(F.col(PRIMARY_KEYS[rule.child]).alias("row_id"), F.col(rule.column).alias("parent_id"))
    return rows.join(reached[rule.parent].withColumnRenamed("row_id", "parent_id"), "parent_id")


def deletion_impact(t: dict[str, DataFrame]) -> DataFrame:
    """For every row that others depend on: what deleting it alone would do.

    Readings, replies and the like have no dependants. They are counted for each
    parent first, and only the counts are carried to the roots.
    """
    scratch = Scratch(t["bill"].sparkSession, "deletion-impact")
    every = [t[p].select(F.lit(p).alias("table_name"), F.col(PRIMARY_KEYS[p]).alias("row_id")) for p in PARENTS]
    reached, refused = reached_rows(t, reduce(DataFrame.unionByName, every))
    root = ["root_table", "root_id"]
    gone = [rows.where(~((F.col("root_table") == p) & (F.col("root_id") == F.col("row_id")))).groupBy(*root).agg(F.count("*").alias("rows")) for p, rows in reached.items()]
    for rule in RULES:
        if rule.action == "delete" and rule.child not in PARENTS:
            rows = t[rule.child].select(PRIMARY_KEYS[rule.child], F.col(rule.column).alias("row_id")).distinct()
            counts = rows.where("row_id is not null").groupBy("row_id").agg(F.count("*").alias("rows"))
            gone.append(reached[rule.parent].join(counts, "row_id").groupBy(*root).agg(F.sum("rows").alias("rows")))
    deleted = reduce(DataFrame.unionByName, gone).groupBy(*root).agg(F.sum("rows").alias("deleted_rows"))
    return _with_cleared_bills(t, scratch, reached, deleted, refused)


def _with_cleared_bills(t: dict[str, DataFrame], scratch: Scratch, reached: dict[str, DataFrame], deleted: DataFrame, refused: DataFrame) -> DataFrame:
    """Add the bills that lose a reference, each once for a root though it may lose two.

    Bills are summed by their pair of references before the roots are joined, so
    the many bills of one account are a few rows.
    """
    columns = [rule.column for rule in RULES if rule.action == "clear"]
    owed = F.when(F.col("payment_status") == PAID, 0).otherwise(F.col("amount"))
    sums = t["bill"].groupBy(*columns).agg(F.count("*").alias("bills"), F.sum(owed).alias("owed"))
    sums = scratch.save(sums.select(F.struct(*columns).alias("pair"), "bills", "owed"))
    root = ["root_table", "root_id"]
    parts = []
    for rule in RULES:
        if rule.action == "clear":
            parts.append(sums.withColumn("row_id", F.col(f"pair.{rule.column}")).join(reached[rule.parent], "row_id").drop("row_id"))
    once = reduce(DataFrame.unionByName, parts).dropDuplicates([*root, "pair"])
    cleared = once.groupBy(*root).agg(F.sum("bills").alias("cleared_bills"), F.sum("owed").alias("unpaid_amount"))
    parents = reduce(DataFrame.unionByName, [t[p].select(F.lit(p).alias("root_table"), F.col(PRIMARY_KEYS[p]).alias("root_id")) for p in PARENTS])
    found = parents.join(deleted, root, "left").join(cleared, root, "left").join(refused.withColumn("refused", F.lit(True)), root, "left")
    return found.select(
        F.col("root_table").alias("table_name"),
        F.col("root_id").alias("row_id"),
        F.coalesce("refused", F.lit(False)).alias("refused"),
        F.coalesce("deleted_rows", F.lit(0)).cast("bigint").alias("deleted_rows"),
        F.coalesce("cleared_bills", F.lit(0)).cast("bigint").alias("cleared_bills"),
        F.coalesce("unpaid_amount", F.lit(0)).cast(MONEY_SUM).alias("unpaid_amount"),
    )


def delete_rows(t: dict[str, DataFrame], chosen: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Carry out the deletions of ``chosen`` rows that nothing forbids; return (changed tables, log).

    The log has ``table_name, row_id, action``: 'delete', 'clear_<column>', or 'refuse'
    for a chosen row that stays with all that depends on it. What another deletion
    removes anyway goes.
    """
    scratch = Scratch(chosen.sparkSession, "deletion")
    reached, refused = reached_rows(t, chosen)
    reached = {table: rows.join(refused, ["root_table", "root_id"], "left_anti") for table, rows in reached.items()}
    gone = {table: [rows.select("row_id")] for table, rows in reached.items()}
    log = [refused.select(F.col("root_table").alias("table_name"), F.col("root_id").alias("row_id"), F.lit("refuse").alias("action"))]
    changed = {}
    for rule in RULES:
        if rule.action == "delete" and rule.child not in PARENTS:
            gone.setdefault(rule.child, []).append(dependants(t, rule, reached).select("row_id"))
        elif rule.action == "clear":
            lost = scratch.save(reached[rule.parent].select(F.col("row_id").alias("lost")).distinct())
            table = changed.get(rule.child, t[rule.child])
            changed[rule.child] = (
                table.join(lost, F.col(rule.column) == F.col("lost"), "left")
                .withColumn(rule.column, F.when(F.col("lost").isNull(), F.col(rule.column)))
                .select(*t[rule.child].columns)
            )
            hit = t[rule.child].join(lost, F.col(rule.column) == F.col("lost"), "left_semi").select(PRIMARY_KEYS[rule.child])
            log.append(hit.select(F.lit(rule.child).alias("table_name"), F.col(PRIMARY_KEYS[rule.child]).alias("row_id"), F.lit(f"clear_{rule.column}").alias("action")))
    for table, parts in gone.items():
        ids = scratch.save(reduce(DataFrame.unionByName, parts).distinct())
        changed[table] = t[table].join(ids, t[table][PRIMARY_KEYS[table]] == ids.row_id, "left_anti")
        log.append(ids.select(F.lit(table).alias("table_name"), "row_id", F.lit("delete").alias("action")))
    return changed, reduce(DataFrame.unionByName, log).distinct()
