import pytest

from meterwise.plans import bills as B
from meterwise.plans import directory as D
from tests.compare import assert_same, duck

CASES = [
    (D.grid_list, D.GRID_LIST_SQL),
    (D.area_grid, D.AREA_GRID_SQL),
    (D.active_connections, D.ACTIVE_CONNECTIONS_SQL),
    (D.age_between, D.AGE_BETWEEN_SQL),
    (D.consumer_directory, D.CONSUMER_DIRECTORY_SQL),
    (D.consumer_connections, D.CONSUMER_CONNECTIONS_SQL),
    (D.consumer_profile, D.CONSUMER_PROFILE_SQL),
    (D.active_without_reading, D.ACTIVE_WITHOUT_READING_SQL),
    (D.admin_stats, D.ADMIN_STATS_SQL),
    (D.consumers_with_open_bill, D.CONSUMERS_WITH_OPEN_BILL_SQL),
    (D.grids_in_both_cities, D.GRIDS_IN_BOTH_CITIES_SQL),
    (D.tariff_lookup, D.TARIFF_LOOKUP_SQL),
    (B.overdue_sweep, B.OVERDUE_SWEEP_SQL),
    (B.bill_list, B.BILL_LIST_SQL),
    (B.consumer_bills, B.CONSUMER_BILLS_SQL),
    (B.open_bills, B.OPEN_BILLS_SQL),
    (B.bill_search, B.BILL_SEARCH_SQL),
    (B.bill_tariff, B.BILL_TARIFF_SQL),
    (B.bills_above_average, B.BILLS_ABOVE_AVERAGE_SQL),
    (B.consumer_bill_totals, B.CONSUMER_BILL_TOTALS_SQL),
    (B.consumer_stats, B.CONSUMER_STATS_SQL),
    (B.consumer_arrears, B.CONSUMER_ARREARS_SQL),
    (B.recent_bills, B.RECENT_BILLS_SQL),
    (B.status_labels, B.STATUS_LABELS_SQL),
    (B.collection_by_month, B.COLLECTION_BY_MONTH_SQL),
    (B.bill_reading_mismatch, B.BILL_READING_MISMATCH_SQL),
    (B.due_date_backfill, B.DUE_DATE_BACKFILL_SQL),
    (B.bulk_mark_paid, B.BULK_MARK_PAID_SQL),
    (B.payment_posting, B.PAYMENT_POSTING_SQL),
    (B.admin_status_update, B.ADMIN_STATUS_UPDATE_SQL),
    (B.invoice_export, B.INVOICE_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_bill_list_order(spark, sf_dir):
    rows = B.bill_list(spark, sf_dir).select("due_date", "bill_id").collect()
    keys = [(r.due_date, r.bill_id) for r in rows]
    assert keys == sorted(keys, reverse=True)


EXTRA = [(B.arrears_aging, B.ARREARS_AGING_SQL), (B.slab_revenue, B.SLAB_REVENUE_SQL)]


@pytest.mark.parametrize("job,sql", EXTRA, ids=[c[0].__name__ for c in EXTRA])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_extra_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)
