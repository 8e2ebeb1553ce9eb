"""Published bills share the folders of months that did not change."""

import os
from collections import Counter

from pyspark.sql import functions as F

from meterwise.plans import bills
from meterwise.sources.snapshots import read_snapshot, write_snapshot
from meterwise.sources.tables import Tables


def written_months(out):
    found = [os.path.join(folder, d) for folder, dirs, _ in os.walk(os.path.join(out, "bill")) for d in dirs if d.startswith("month=")]
    return {f: os.path.basename(f).removeprefix("month=") for f in found}


def rows(df):
    return Counter(map(repr, df.collect()))


def test_one_changed_bill_writes_one_month(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    bill = Tables(spark, tables).bill
    write_snapshot(spark, {"bill": bill}, out, "first")
    first = written_months(out)
    assert len(first) == bill.select("billing_month").distinct().count()
    assert rows(Tables(spark, tables, out).bill) == rows(bill)

    one = bill.where("billing_month = '2025-03'").agg(F.min("bill_id")).first()[0]
    paid = bill.withColumn("payment_method", F.when(F.col("bill_id") == one, "cash").otherwise(F.col("payment_method")))
    write_snapshot(spark, {"bill": paid}, out, "second")
    assert [m for f, m in written_months(out).items() if f not in first] == ["2025-03"]
    assert rows(Tables(spark, tables, out).bill) == rows(paid)


def test_months_can_vanish_and_a_table_can_be_empty(spark, data_root, tmp_path):
    out = str(tmp_path)
    bill = Tables(spark, f"{data_root}/sf0.001").bill
    odd = bill.limit(3).withColumn("billing_month", F.lit(None).cast("string")).unionByName(bill.limit(2).withColumn("billing_month", F.lit("2024/7")))
    for step, table in enumerate([bill.unionByName(odd), bill.where("billing_month < '2023-01'"), bill.where("false"), odd]):
        table = spark.createDataFrame(table.collect(), table.schema)
        write_snapshot(spark, {"bill": table}, out, f"step-{step}")
        assert rows(read_snapshot(spark, out, "bill").select(*table.columns)) == rows(table)


def test_a_repeated_sweep_writes_no_bills(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    bills.run_overdue_sweep(spark, tables, out)
    first, swept = written_months(out), rows(read_snapshot(spark, out, "bill"))
    bills.run_overdue_sweep(spark, tables, out)
    assert written_months(out) == first
    assert rows(read_snapshot(spark, out, "bill")) == swept
