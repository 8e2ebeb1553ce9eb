"""Deletions over all references between tables, against a plain walk from each row."""

import random

import pytest
from pyspark.sql import functions as F

from meterwise.operators import deletion
from meterwise.plans import integrity
from meterwise.schema import PRIMARY_KEYS, SCHEMAS
from meterwise.sources.tables import Tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_impact_equals_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(integrity.deletion_impact(spark, folder), duck(folder), integrity.DELETION_IMPACT_SQL)


def small_tables(rng):
    """Rows as ``{table: {id: {column: parent id}}}``, some with missing or unknown parents."""
    sizes = dict.fromkeys(deletion.TABLES, 12) | {"bill": 40, "meter_reading": 40}
    rows = {table: {i: {} for i in range(size)} for table, size in sizes.items()}
    for rule in deletion.RULES:
        for columns in rows[rule.child].values():
            columns[rule.column] = rng.choice([None, *range(14)]) if rule.action != "refuse" else rng.randrange(4)
    return rows


def plain_effect(rows, table, row_id):
    """Everything that goes with one row, or None if something forbids it."""
    gone, todo = set(), [(table, row_id)]
    while todo:
        here = todo.pop()
        if here in gone:
            continue
        gone.add(here)
        for rule in deletion.RULES:
            if rule.parent == here[0]:
                hit = [(rule.child, i) for i, columns in rows[rule.child].items() if columns[rule.column] == here[1]]
                if rule.action == "refuse" and hit:
                    return None
                todo += hit if rule.action == "delete" else []
    return gone


def test_chosen_deletions_of_any_table(spark):
    rng = random.Random(2)
    rows = small_tables(rng)
    frames = {}
    for table, own in rows.items():
        values = [{PRIMARY_KEYS[table]: i} | columns for i, columns in own.items()]
        frames[table] = spark.createDataFrame([{**dict.fromkeys(SCHEMAS[table].names), **v} for v in values], SCHEMAS[table])
    chosen = [("power_grid", 3), ("consumer", 1), ("consumer", 5), ("support_ticket", 2), ("tariff_slab", 1), ("tariff_slab", 9), ("service_connection", 4), ("bill", 1), ("consumer", 99)]
    gone, refused = set(), set()
    for table, row_id in chosen[:-2]:
        effect = plain_effect(rows, table, row_id)
        gone |= effect or set()
        refused |= set() if effect else {(table, row_id)}
    assert refused == {("tariff_slab", 1)}
    changed, log = deletion.delete_rows(frames, spark.createDataFrame(chosen, "table_name string, row_id long").repartition(3))
    for table, own in rows.items():
        left = {r[PRIMARY_KEYS[table]]: r for r in changed.get(table, frames[table]).collect()}
        assert left.keys() == {i for i in own if (table, i) not in gone}
        for rule in deletion.RULES:
            if rule.child == table and rule.action == "clear":
                for i, row in left.items():
                    kept = own[i][rule.column]
                    assert row[rule.column] == (None if (rule.parent, kept) in gone else kept)
    logged = {(r.table_name, r.row_id, r.action) for r in log.collect()}
    assert {(t, i) for t, i, action in logged if action == "delete"} == gone
    assert {(t, i) for t, i, action in logged if action == "refuse"} == refused


def test_published_deletion_leaves_no_new_orphans(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path)
    first = Tables(spark, folder)
    areas = first.distribution_area.orderBy("area_id").limit(3).select(F.lit("distribution_area").alias("table_name"), F.col("area_id").alias("row_id"))
    ids = {r.row_id for r in areas.collect()}
    impact = integrity.deletion_impact(spark, folder).where(F.col("table_name") == "distribution_area").where(F.col("row_id").isin(*ids))
    expected = impact.agg(F.sum("deleted_rows") + F.count("*")).first()[0]
    integrity.run_row_deletion(spark, folder, out, areas)
    after = Tables(spark, folder, out)
    gone = sum(first[t].distinct().count() - after[t].distinct().count() for t in deletion.TABLES)
    assert gone == expected
    assert after.service_connection.where(F.col("area_id").isin(*ids)).count() == 0
