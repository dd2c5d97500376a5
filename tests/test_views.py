"""The SQL statements over named views give the same reports as the
DataFrame jobs for the same span."""

from posttrends.plans import publish, views


def test_sql_views_equal_backfill(spark, sf001):
    via_sql = sorted(map(tuple, views.report_sql_views(spark, sf001).collect()), key=str)
    via_df = sorted(map(tuple, publish.backfill_hourly_reports(spark, sf001).collect()), key=str)
    assert via_sql and via_sql == via_df


def test_views_take_bound_parameters(spark, sf001):
    views.register_views(spark, sf001)
    one_hour = views.run_report_sql(spark, "hashtags", "2026-03-10T08:00:00+00:00", "2026-03-10T08:00:00+00:00", k=3)
    rows = one_hour.collect()
    assert 0 < len(rows) <= 3 and len({r.hour for r in rows}) == 1
