import pytest

from meterwise.plans import streams as S
from tests.compare import assert_same, duck

CASES = [
    (S.stream_billing, S.STREAM_BILLING_SQL),
    (S.stream_continuity, S.STREAM_CONTINUITY_SQL),
    (S.stream_payments, S.STREAM_PAYMENTS_SQL),
    (S.stream_ticket_status, S.STREAM_TICKET_STATUS_SQL),
    (S.stream_area_usage, S.STREAM_AREA_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_equals_batch(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_stream_payment_rejects_equal_batch(spark, sf_dir):
    import tempfile

    from meterwise.operators import bills as B
    from meterwise.sources.tables import Tables
    from meterwise.streaming import streams as ST

    t = Tables(spark, sf_dir)
    run = tempfile.mkdtemp(prefix="pay-stream-")
    events = ST.stream_table(spark, S._table_glob(sf_dir, "bill_event"), "bill_event")
    ST.start_payments(events, run, f"{run}/ckpt").awaitTermination()
    got = ST.payment_rejects(spark, run, t.bill_event, t.bill).select("event_id", "reason")
    _, want = B.post_payments(t.bill, t.bill_event)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("event_id", "reason").collect()))


def test_rows_of_one_batch_are_read_by_several_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    from meterwise.streaming import streams as ST

    for _ in range(2):
        ST.write_batch(spark.range(1000, numPartitions=16), f"{tmp_path}/rows", 0)
    setting, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Stands for rows that are too many to send to every task.
    spark.conf.set(setting, "-1")
    try:
        rows = ST.read_batches(spark, f"{tmp_path}/rows").select("id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.id for r in rows) == list(range(1000))
    assert len({r.task for r in rows}) > 1
