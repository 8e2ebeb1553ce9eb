import pytest

from meterwise.plans import consumption as P
from tests.compare import assert_same, duck

CASES = [
    (P.area_usage, P.AREA_USAGE_SQL),
    (P.high_usage_areas, P.HIGH_USAGE_AREAS_SQL),
    (P.top_zones, P.TOP_ZONES_SQL),
    (P.power_loss_monthly, P.POWER_LOSS_MONTHLY_SQL),
    (P.power_loss_total, P.POWER_LOSS_TOTAL_SQL),
    (P.chart_series, P.CHART_SERIES_SQL),
    (P.area_month_scorecard, P.AREA_MONTH_SCORECARD_SQL),
    (P.consumption_rank, P.CONSUMPTION_RANK_SQL),
    (P.month_over_month, P.MONTH_OVER_MONTH_SQL),
    (P.latest_reading, P.LATEST_READING_SQL),
    (P.last_reading_or_default, P.LAST_READING_OR_DEFAULT_SQL),
    (P.reading_consumer, P.READING_CONSUMER_SQL),
    (P.supply_upsert, P.SUPPLY_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_area_loss_trend(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(P.area_loss_trend(spark, d), duck(d), P.AREA_LOSS_TREND_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_reading_capture_delay(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(P.reading_capture_delay(spark, d), duck(d), P.READING_CAPTURE_DELAY_SQL, tol=1e-9)
