"""Stream billing that closes old months keeps a bounded set of keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterwise.schema import SCHEMAS
from meterwise.streaming import streams


def test_closed_months_leave_the_state_and_late_readings_are_kept_apart(spark, tmp_path):
    connection = spark.createDataFrame([(c, "Domestic") for c in range(5)], "connection_id long, connection_type string")
    slab = spark.createDataFrame(
        [(1, "domestic", Decimal(0), Decimal(1000), Decimal(2), Decimal(5), dt.date(2020, 1, 1), None)], SCHEMAS["tariff_slab"]
    )
    source, out, sizes, billed = f"{tmp_path}/readings", f"{tmp_path}/out", [], set()
    months = [f"{2024 + m // 12}-{m % 12 + 1:02d}" for m in range(12)]
    for number, month in enumerate(months):
        captured = dt.datetime(2024, number + 1, 28)
        rows = [(100 * number + c, c, month, Decimal(0), Decimal(10), Decimal(10), captured) for c in range(5)]
        # The month before comes once more, and the first month too.
        rows += [(100 * number + 10 + i, 1, m, Decimal(0), Decimal(20), Decimal(20), captured) for i, m in enumerate((months[max(0, number - 1)], months[0], "2024/1"))]
        spark.createDataFrame(rows, SCHEMAS["meter_reading"]).write.mode("append").parquet(source)
        stream = streams.stream_table(spark, source, "meter_reading")
        streams.start_billing(stream, connection, slab, out, f"{tmp_path}/checkpoint", open_months=3, summary_every=4).awaitTermination()
        sizes.append(streams.recorded_keys(spark, f"{out}/keys", 10**6, F.lit(True)).count())
        billed |= {(c, month) for c in range(5)}
    bills = streams.read_bills(spark, out).collect()
    assert sorted((b.connection_id, b.billing_month) for b in bills) == sorted(billed)
    assert {b.amount for b in bills} == {Decimal("25.00")}
    # Four open months and up to three batches since the last summary, of five keys each.
    assert max(sizes) <= 5 * 8 < 5 * len(months)
    late = streams.read_batches(spark, f"{out}/late").collect()
    assert sum(r.billing_month == "2024/1" for r in late) == len(months)
    assert {r.billing_month for r in late} == {"2024/1", months[0]}
    assert sum(r.billing_month == months[0] for r in late) == len(months) - 5
