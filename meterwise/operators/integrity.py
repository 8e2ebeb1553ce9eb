"""Integrity rules (keys, checks, references) and cascading deletes.

Rules that a database would enforce on every write are evaluated here in
bulk: duplicate keys by aggregation, value checks as column expressions in a
single pass, missing parents by anti joins. Cascading deletes collect doomed
keys level by level with semi joins and remove them with anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.rules import ACTIVE, INACTIVE, MONTH_OR_BASELINE_PATTERN
from meterwise.schema import PRIMARY_KEYS
from meterwise.sources.scratch import Scratch


def dup_keys(meter_reading: DataFrame) -> DataFrame:
    """(connection, month) pairs stored on more than one reading row."""
    return (
        meter_reading.groupBy("connection_id", "billing_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("reading_id").alias("id_count"),
        )
        .where(F.col("row_count") > 1)
        .select(
            "connection_id",
            "billing_month",
            F.col("row_count").cast("bigint"),
            F.col("id_count").cast("bigint"),
        )
    )


def violated_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition is true, in order (null passes)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )


def reading_rules() -> list[tuple[str, Column]]:
    prev, cur = F.col("previous_reading"), F.col("current_reading")
    return [
        ("negative_previous", prev < 0),
        ("current_below_previous", cur < prev),
        ("negative_units", F.col("units_consumed") < 0),
        ("bad_month", ~F.col("billing_month").rlike(MONTH_OR_BASELINE_PATTERN)),
    ]


def check_violations(meter_reading: DataFrame) -> DataFrame:
    """Distinct readings breaking value rules, with the rule names broken."""
    return (
        meter_reading.select("reading_id", violated_rules(reading_rules()).alias("violated"))
        .where(F.size("violated") > 0)
        .dropDuplicates(["reading_id"])
    )


def _collisions(df: DataFrame, table: str, key: Column, id_col: str) -> DataFrame:
    keyed = df.select(key.alias("key_text"), F.col(id_col).alias("_id")).where("key_text is not null")
    # Ids are gathered for colliding names only.
    repeated = keyed.groupBy("key_text").count().where("count > 1").select("key_text")
    ids = keyed.join(repeated, "key_text").groupBy("key_text").agg(F.array_sort(F.collect_list("_id")).alias("ids"))
    return ids.select(F.lit(table).alias("table_name"), "key_text", "ids")


def ci_dups(grid: DataFrame, area: DataFrame, connection: DataFrame) -> DataFrame:
    """Names that collide when case is ignored (blanks kept)."""
    return (
        _collisions(grid, "power_grid", F.lower("grid_name"), "grid_id")
        .unionByName(
            _collisions(
                area,
                "distribution_area",
                F.concat(F.lower("city"), F.lit("|"), F.lower("zone")),
                "area_id",
            )
        )
        .unionByName(
            _collisions(
                connection,
                "service_connection",
                F.concat(F.col("area_id").cast("string"), F.lit("|"), F.lower("address")),
                "connection_id",
            )
        )
    )


# (child table, column, parent table) of every reference between tables.
REFERENCES = [
    ("distribution_area", "grid_id", "power_grid"),
    ("service_connection", "consumer_id", "consumer"),
    ("service_connection", "area_id", "distribution_area"),
    ("area_monthly_supply", "area_id", "distribution_area"),
    ("meter_reading", "connection_id", "service_connection"),
    ("bill", "consumer_id", "consumer"),
    ("bill", "connection_id", "service_connection"),
    ("bill", "slab_id", "tariff_slab"),
    ("bill_event", "bill_id", "bill"),
    ("support_ticket", "consumer_id", "consumer"),
    ("ticket_reply", "ticket_id", "support_ticket"),
    ("ticket_status_change", "ticket_id", "support_ticket"),
]


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no parent ``pk``."""
    keys = parent.select(F.col(pk).alias(fk))
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def with_reference_flags(child: DataFrame, refs: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Add one boolean column per reference: True when a non-null key has no parent.

    ``refs`` holds (column, parent, parent key, flag name). All references of a
    table are checked in one pass over it: each is a left join against the
    parent's keys (broadcast by the planner when the parent is small).
    """
    out = child
    for col, parent, pk, flag in refs:
        # Parent keys are unique; if a parent key repeats anyway, the child
        # row repeats here and the callers' final distinct removes the copy.
        keys = parent.select(F.col(pk).alias(col)).where(F.col(col).isNotNull())
        keys = keys.withColumn(f"_found_{flag}", F.lit(True))
        out = out.join(keys, col, "left").withColumn(
            flag, F.col(col).isNotNull() & F.col(f"_found_{flag}").isNull()
        ).drop(f"_found_{flag}")
    return out


def fk_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (child table, column, row) whose reference points at nothing.

    Each child table is read once with all of its references flagged.
    """
    parts = []
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, col, parent in REFERENCES:
        if child in tables and parent in tables:
            by_child.setdefault(child, []).append((col, parent))
    for child, refs in by_child.items():
        row_id = PRIMARY_KEYS[child]
        flagged = with_reference_flags(
            tables[child].select(row_id, *[c for c, _ in refs]),
            [(c, tables[p], PRIMARY_KEYS[p], f"_orphan_{c}") for c, p in refs],
        )
        hits = F.filter(
            F.array(
                *[
                    F.when(F.col(f"_orphan_{c}"), F.struct(F.lit(c).alias("col"), F.col(c).alias("id")))
                    for c, _ in refs
                ]
            ),
            lambda x: x.isNotNull(),
        )
        parts.append(
            flagged.select(row_id, F.explode(hits).alias("_h")).select(
                F.lit(child).alias("child_table"),
                F.col("_h.col").alias("child_column"),
                F.col(row_id).alias("row_id"),
                F.col("_h.id").alias("missing_id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def restricted_parents(slab: DataFrame, bill: DataFrame) -> DataFrame:
    """Slabs still referenced by bills, with the number of referencing bills."""
    used = bill.groupBy("slab_id").agg(F.count(F.lit(1)).cast("bigint").alias("referencing_bills"))
    return slab.select("slab_id").join(used, "slab_id")


def with_duplicate_flag(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Flag rows whose (non-null) key appears on more than one row.

    Counting is an aggregate on the key columns only (combined map-side, so a
    hot key is one row after it). The repeated keys are written as a table, whose
    size tells the planner whether to broadcast them; usually they are few and
    the table itself is not shuffled. Every call counts anew, so an audit sees
    what other programs have written since the last one.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counts = df.where(present).groupBy(*keys).count()
    repeated = Scratch(df.sparkSession, "repeated-keys").save(counts.where("count > 1").select(*keys))
    return df.join(repeated.withColumn(flag, F.lit(True)), keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# Per audited table: value checks, duplicated key pairs and references.
def _audit_rules(t: dict[str, DataFrame]) -> dict[str, dict]:
    prev, cur = F.col("previous_reading"), F.col("current_reading")
    return {
        "power_grid": {},
        "distribution_area": {"refs": [("grid_id", "power_grid", "orphan_grid")]},
        "consumer": {"checks": [("age_under_18", F.col("age") < 18)]},
        "service_connection": {
            "refs": [("consumer_id", "consumer", "orphan_consumer"), ("area_id", "distribution_area", "orphan_area")]
        },
        "tariff_slab": {
            "checks": [
                ("bad_range", (F.col("unit_from") < 0) | (F.col("unit_to") < F.col("unit_from"))),
                ("negative_rate", (F.col("rate_per_unit") < 0) | (F.col("fixed_charge") < 0)),
            ]
        },
        "area_monthly_supply": {
            "refs": [("area_id", "distribution_area", "orphan_area")],
            "pairs": [(["area_id", "supply_month"], "dup_area_month")],
            "checks": [("negative_supply", F.col("units_supplied") < 0)],
        },
        "meter_reading": {
            "refs": [("connection_id", "service_connection", "orphan_connection")],
            "pairs": [(["connection_id", "billing_month"], "dup_connection_month")],
            "checks": [
                ("negative_previous", prev < 0),
                ("current_below_previous", cur < prev),
                ("negative_units", F.col("units_consumed") < 0),
            ],
        },
        "bill": {
            "refs": [
                ("consumer_id", "consumer", "orphan_consumer"),
                ("connection_id", "service_connection", "orphan_connection"),
                ("slab_id", "tariff_slab", "orphan_slab"),
            ],
            "pairs": [(["connection_id", "billing_month"], "dup_connection_month")],
            "checks": [
                ("negative_amount", F.col("amount") < 0),
                ("due_before_generated", F.col("due_date") < F.col("generated_on")),
            ],
        },
        "support_ticket": {
            "refs": [("consumer_id", "consumer", "orphan_consumer")],
            "checks": [("long_subject", F.length("subject") > 200)],
        },
        "ticket_reply": {
            "refs": [("ticket_id", "support_ticket", "orphan_ticket")],
            "checks": [("bad_role", ~F.col("sender_role").isin("consumer", "admin"))],
        },
    }


def integrity_audit(t: dict[str, DataFrame]) -> DataFrame:
    """Every violating row of every rule as (table_name, row_id, rule).

    Each table is read in one pass: duplicate keys and pairs are counted by
    aggregates on the key columns and joined back as flags, references are
    left joins against parent keys, value checks are column expressions, and
    all rule names of a row are collected in one array. A null value passes
    every rule; duplicate rules flag every row.
    """
    parts = []
    for table, spec in _audit_rules(t).items():
        pk = PRIMARY_KEYS[table]
        df = with_duplicate_flag(t[table], [pk], "_dup_key")
        rules: list[tuple[str, Column]] = [("dup_key", F.col("_dup_key"))]
        for i, (keys, rule) in enumerate(spec.get("pairs", [])):
            df = with_duplicate_flag(df, keys, f"_pair{i}")
            rules.append((rule, F.col(f"_pair{i}")))
        refs = [(c, t[p], PRIMARY_KEYS[p], f"_ref_{c}") for c, p, _ in spec.get("refs", [])]
        df = with_reference_flags(df, refs)
        rules += [(rule, F.col(f"_ref_{c}")) for c, _, rule in spec.get("refs", [])]
        rules += spec.get("checks", [])
        parts.append(
            df.select(F.col(pk).alias("row_id"), violated_rules(rules).alias("_v")).select(
                F.lit(table).alias("table_name"), "row_id", F.explode("_v").alias("rule")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def deactivate(connection: DataFrame, chosen: DataFrame) -> DataFrame:
    """Chosen connections (rows of ``chosen`` by connection_id) that are exactly
    'Active' become 'Inactive'; everything else is unchanged."""
    flag = chosen.select("connection_id").distinct().withColumn("_chosen", F.lit(True))
    hit = F.coalesce(F.col("_chosen"), F.lit(False)) & (F.col("status") == ACTIVE)
    return (
        connection.join(flag, "connection_id", "left")
        .withColumn("status", F.when(hit, F.lit(INACTIVE)).otherwise(F.col("status")))
        .drop("_chosen")
    )


def cascade_delete(
    t: dict[str, DataFrame], grid_ids: list[int], consumer_ids: list[int]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete grids and consumers with everything depending on them.

    Dependants: grid -> areas -> supply and connections; consumer ->
    connections and tickets; connection -> readings; ticket -> replies and
    status changes. Bills are kept with the reference to a deleted
    connection or consumer set to null. Returns (new tables, action log).
    """
    grids = t["power_grid"].where(F.col("grid_id").isin(*grid_ids)).select("grid_id")
    consumers = t["consumer"].where(F.col("consumer_id").isin(*consumer_ids)).select("consumer_id")
    areas = t["distribution_area"].join(grids, "grid_id", "left_semi").select("area_id")
    supply = t["area_monthly_supply"].join(areas, "area_id", "left_semi").select("supply_id")
    conns = (
        t["service_connection"]
        .join(areas, "area_id", "left_semi")
        .select("connection_id")
        .unionByName(t["service_connection"].join(consumers, "consumer_id", "left_semi").select("connection_id"))
        .distinct()
    )
    tickets = t["support_ticket"].join(consumers, "consumer_id", "left_semi").select("ticket_id")
    replies = t["ticket_reply"].join(tickets, "ticket_id", "left_semi").select("reply_id")
    changes = t["ticket_status_change"].join(tickets, "ticket_id", "left_semi").select("change_id")
    readings = t["meter_reading"].join(conns, "connection_id", "left_semi").select("reading_id").distinct()
    bills_conn = t["bill"].join(conns, "connection_id", "left_semi").select("bill_id")
    bills_cons = t["bill"].join(consumers, "consumer_id", "left_semi").select("bill_id")

    doomed = {
        "power_grid": grids.withColumnRenamed("grid_id", "row_id"),
        "distribution_area": areas.withColumnRenamed("area_id", "row_id"),
        "area_monthly_supply": supply.withColumnRenamed("supply_id", "row_id"),
        "consumer": consumers.withColumnRenamed("consumer_id", "row_id"),
        "service_connection": conns.withColumnRenamed("connection_id", "row_id"),
        "support_ticket": tickets.withColumnRenamed("ticket_id", "row_id"),
        "ticket_reply": replies.withColumnRenamed("reply_id", "row_id"),
        "ticket_status_change": changes.withColumnRenamed("change_id", "row_id"),
        "meter_reading": readings.withColumnRenamed("reading_id", "row_id"),
    }
    log = None
    for name, ids in doomed.items():
        part = ids.select(F.lit(name).alias("table_name"), "row_id", F.lit("delete").alias("action"))
        log = part if log is None else log.unionByName(part)
    log = log.unionByName(
        bills_conn.select(F.lit("bill").alias("table_name"), F.col("bill_id").alias("row_id"), F.lit("null_connection").alias("action"))
    ).unionByName(
        bills_cons.select(F.lit("bill").alias("table_name"), F.col("bill_id").alias("row_id"), F.lit("null_consumer").alias("action"))
    ).distinct()

    new = {}
    for name, ids in doomed.items():
        pk = PRIMARY_KEYS[name]
        new[name] = t[name].join(ids.withColumnRenamed("row_id", pk), pk, "left_anti")
    b = (
        t["bill"]
        .join(bills_conn.withColumn("_nc", F.lit(True)).distinct(), "bill_id", "left")
        .join(bills_cons.withColumn("_nu", F.lit(True)).distinct(), "bill_id", "left")
    )
    new["bill"] = (
        b.withColumn("connection_id", F.when(F.col("_nc"), F.lit(None).cast("bigint")).otherwise(F.col("connection_id")))
        .withColumn("consumer_id", F.when(F.col("_nu"), F.lit(None).cast("bigint")).otherwise(F.col("consumer_id")))
        .drop("_nc", "_nu")
        .select(*t["bill"].columns)
    )
    return new, log


#: Parents before children.
LOAD_ORDER = [
    "power_grid",
    "distribution_area",
    "consumer",
    "tariff_slab",
    "service_connection",
    "area_monthly_supply",
    "meter_reading",
    "bill",
    "support_ticket",
    "ticket_reply",
]
#: References that are set to null when their parent is not kept; a row with another lost parent is rejected.
CLEARED = {("bill", "consumer_id"): "clear_consumer", ("bill", "connection_id"): "clear_connection"}


def clean_load(t: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Keep the rows that satisfy every rule of ``integrity_audit``; return (tables, log).

    Tables are settled in order, each against the parents that were kept, so a
    rejected row takes along what depends on it, except that bills stay with the
    reference cleared. Of the valid rows of one (area, month) the newest record
    stays, of one (connection, month) the lowest id. Copies count once. The log
    has ``table_name, row_id, action`` and the broken ``rules``. Each table's
    decisions are written before its children are judged.
    """
    scratch = Scratch(t["bill"].sparkSession, "clean-load")
    every, kept, log = _audit_rules(t), {}, []
    for table in LOAD_ORDER:
        pk, spec, columns = PRIMARY_KEYS[table], every[table], t[table].columns
        refs = [(c, kept[p], PRIMARY_KEYS[p], f"_lost_{c}") for c, p, _ in spec.get("refs", [])]
        df = with_reference_flags(t[table].dropDuplicates([pk]), refs)
        cleared = {c: CLEARED[table, c] for c, _, _ in spec.get("refs", []) if (table, c) in CLEARED}
        rules = [(rule, F.col(f"_lost_{c}")) for c, _, rule in spec.get("refs", []) if c not in cleared]
        df = df.withColumn("_broken", violated_rules([*rules, *spec.get("checks", []), ("", F.lit(False))]))
        for c in cleared:
            df = df.withColumn(c, F.when(~F.col(f"_lost_{c}"), F.col(c)))
        valid = F.size("_broken") == 0
        for keys, rule in spec.get("pairs", []):
            stays = F.max_by(pk, F.struct("recorded_at", pk)) if "recorded_at" in columns else F.min(pk)
            df = df.join(df.where(valid).groupBy(*keys).agg(stays.alias("_stays")), keys, "left")
            repeated = valid & (F.col(pk) != F.col("_stays"))
            df = df.withColumn("_broken", F.when(repeated, F.array(F.lit(rule))).otherwise(F.col("_broken"))).drop("_stays")
        judged = scratch.save(df.select(*columns, "_broken", *(f"_lost_{c}" for c in cleared)))
        kept[table] = judged.where(valid).select(*columns)
        row = [F.lit(table).alias("table_name"), F.col(pk).alias("row_id")]
        log.append(judged.where(~valid).select(*row, F.lit("reject").alias("action"), F.col("_broken").alias("rules")))
        for c, action in cleared.items():
            log.append(judged.where(valid & F.col(f"_lost_{c}")).select(*row, F.lit(action).alias("action"), F.array(F.lit(f"lost_{c}")).alias("rules")))
    return kept, reduce(DataFrame.unionByName, log)
