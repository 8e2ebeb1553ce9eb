"""Declared schemas of the utility tables.

Every table is read with its declared schema, never inferred, so a file whose
columns drift fails at read time instead of producing silently different
results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()

UNITS = T.DecimalType(14, 3)
MONEY = T.DecimalType(14, 2)
RATE = T.DecimalType(10, 4)
FIXED = T.DecimalType(12, 2)

# Result types used by reports: wide enough that sums over a whole table do
# not overflow.
UNITS_SUM = T.DecimalType(18, 3)
MONEY_SUM = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "power_grid": _struct(("grid_id", _L), ("grid_name", _S), ("location", _S)),
    "distribution_area": _struct(
        ("area_id", _L), ("grid_id", _L), ("zone", _S), ("city", _S), ("poc", _S)
    ),
    "consumer": _struct(
        ("consumer_id", _L), ("full_name", _S), ("permanent_address", _S), ("age", _L)
    ),
    "service_connection": _struct(
        ("connection_id", _L),
        ("consumer_id", _L),
        ("area_id", _L),
        ("address", _S),
        ("connection_type", _S),
        ("load_assign", _S),
        ("installation_date", _D),
        ("status", _S),
    ),
    "tariff_slab": _struct(
        ("slab_id", _L),
        ("consumer_category", _S),
        ("unit_from", UNITS),
        ("unit_to", UNITS),
        ("rate_per_unit", RATE),
        ("fixed_charge", FIXED),
        ("effective_from", _D),
        ("effective_to", _D),
    ),
    "area_monthly_supply": _struct(
        ("supply_id", _L),
        ("area_id", _L),
        ("supply_month", _S),
        ("units_supplied", UNITS),
        ("recorded_at", _TS),
    ),
    "meter_reading": _struct(
        ("reading_id", _L),
        ("connection_id", _L),
        ("billing_month", _S),
        ("previous_reading", UNITS),
        ("current_reading", UNITS),
        ("units_consumed", UNITS),
        ("captured_at", _TS),
    ),
    "bill": _struct(
        ("bill_id", _L),
        ("consumer_id", _L),
        ("connection_id", _L),
        ("slab_id", _L),
        ("billing_month", _S),
        ("units_consumed", UNITS),
        ("amount", MONEY),
        ("payment_status", _S),
        ("generated_on", _D),
        ("due_date", _D),
        ("paid_on", _TS),
        ("payment_method", _S),
    ),
    "bill_event": _struct(
        ("event_id", _L),
        ("bill_id", _L),
        ("event_type", _S),
        ("payment_method", _S),
        ("event_at", _TS),
    ),
    "support_ticket": _struct(
        ("ticket_id", _L),
        ("consumer_id", _L),
        ("subject", _S),
        ("status", _S),
        ("is_satisfied", _B),
        ("created_at", _TS),
    ),
    "ticket_reply": _struct(
        ("reply_id", _L),
        ("ticket_id", _L),
        ("sender_role", _S),
        ("message", _S),
        ("sent_at", _TS),
    ),
    "ticket_status_change": _struct(
        ("change_id", _L),
        ("ticket_id", _L),
        ("new_status", _S),
        ("is_satisfied", _B),
        ("changed_by", _S),
        ("changed_at", _TS),
    ),
}

# Tables whose size does not grow with the business (a utility has a bounded
# number of grids, areas and tariff slabs). Joins against them are left to the
# planner, which broadcasts them from their measured file size.
FIXED_TABLES = ("power_grid", "distribution_area", "tariff_slab")

# Primary key (first column) of every table.
PRIMARY_KEYS: dict[str, str] = {name: s.fields[0].name for name, s in SCHEMAS.items()}
