import pytest

from meterwise.plans import billing as G
from meterwise.plans import integrity as I
from meterwise.plans import readings as R
from meterwise.plans import tickets as T
from tests.compare import assert_same, duck

CASES = [
    (G.telescopic_bill, G.TELESCOPIC_BILL_SQL),
    (G.flat_bill, G.FLAT_BILL_SQL),
    (G.billing_run, G.BILLING_RUN_SQL),
    (R.continuity_accept, R.CONTINUITY_ACCEPT_SQL),
    (R.continuity_gaps, R.CONTINUITY_GAPS_SQL),
    (R.reading_admission, R.READING_ADMISSION_SQL),
    (R.reading_intake, R.READING_INTAKE_SQL),
    (R.connection_onboarding, R.CONNECTION_ONBOARDING_SQL),
    (R.reading_deletion, R.READING_DELETION_SQL),
    (T.ticket_thread, T.TICKET_THREAD_SQL),
    (T.ticket_list, T.TICKET_LIST_SQL),
    (T.ticket_queue, T.TICKET_QUEUE_SQL),
    (T.ticket_status_rebuild, T.TICKET_STATUS_REBUILD_SQL),
    (I.dup_keys, I.DUP_KEYS_SQL),
    (I.check_violations, I.CHECK_VIOLATIONS_SQL),
    (I.ci_dups, I.CI_DUPS_SQL),
    (I.fk_orphans, I.FK_ORPHANS_SQL),
    (I.restricted_parents, I.RESTRICTED_PARENTS_SQL),
    (I.cascade_delete, I.CASCADE_DELETE_SQL),
    (I.deactivate_connections, I.DEACTIVATE_CONNECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_integrity_audit_matches_sql(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(I.integrity_audit(spark, d), duck(d), I.INTEGRITY_AUDIT_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_ticket_response_times(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(T.ticket_response_times(spark, d), duck(d), T.TICKET_RESPONSE_TIMES_SQL, tol=1e-9)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tariff_revision_impact(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(G.tariff_revision_impact(spark, d), duck(d), G.TARIFF_REVISION_IMPACT_SQL)


def test_time_results_do_not_depend_on_session_zone(spark, sf_dir):
    con = duck(sf_dir)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same(T.ticket_queue(spark, sf_dir), con, T.TICKET_QUEUE_SQL)
        assert_same(T.ticket_response_times(spark, sf_dir), con, T.TICKET_RESPONSE_TIMES_SQL, tol=1e-9)
        assert_same(T.ticket_thread(spark, sf_dir), con, T.TICKET_THREAD_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
