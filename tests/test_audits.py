import pytest

from meterwise.plans import billing, bills, consumption, integrity, readings
from meterwise.sources.tables import Tables
from tests.compare import assert_same, duck

AUDITS = {
    "account_history": (bills.account_history, bills.ACCOUNT_HISTORY_SQL),
    "invoice_lines": (billing.invoice_lines, billing.INVOICE_LINES_SQL),
    "loss_restatement": (consumption.loss_restatement, consumption.LOSS_RESTATEMENT_SQL),
    "tamper_watchlist": (consumption.tamper_watchlist, consumption.TAMPER_WATCHLIST_SQL),
    "area_collection_gap": (bills.area_collection_gap, bills.AREA_COLLECTION_GAP_SQL),
    "connection_load_audit": (consumption.connection_load_audit, consumption.CONNECTION_LOAD_AUDIT_SQL),
    "bill_amount_audit": (billing.bill_amount_audit, billing.BILL_AMOUNT_AUDIT_SQL),
    "clean_load": (integrity.clean_load, integrity.CLEAN_LOAD_SQL),
    "month_close": (billing.month_close, billing.MONTH_CLOSE_SQL),
    "new_reading_intake": (readings.new_reading_intake, readings.NEW_READING_INTAKE_SQL),
}


@pytest.mark.parametrize("name", AUDITS)
def test_report_equals_its_sql(spark, sf_dir, odd_dir, name):
    job, sql = AUDITS[name]
    for tables in (sf_dir, odd_dir):
        assert_same(job(spark, tables), duck(tables), sql)


def test_loaded_tables_pass_the_audit_and_load_again(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    integrity.run_clean_load(spark, tables, out)
    loaded = integrity._all(spark, tables, out)
    assert integrity.I.integrity_audit(loaded).count() == 0
    assert integrity.I.clean_load(loaded)[1].count() == 0
    assert Tables(spark, tables, out).bill.count() > 0
