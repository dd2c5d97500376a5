"""Plan shape: no Python in the report plans, a partial group limit for
top-k, filters pushed to the Parquet scan, and pruned columns."""

from posttrends.plans import hourly


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_top_hashtags_plan(spark, sf001):
    plan = _plan(hourly.top_hashtags(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_keyword_plan_stays_in_jvm(spark, sf001):
    plan = _plan(hourly.top_keywords(spark, sf001))
    assert "Python" not in plan


def test_range_filter_reaches_scan(spark, sf001):
    df = hourly.time_range_filter(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_token_reports_read_two_columns(spark, sf001):
    plan = hourly.top_tokens(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ts:timestamp,token:string>" in plan
