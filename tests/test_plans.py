"""Physical plans: no Python in the hot path, pruning and pushdown reach the scans, top-k stays partial."""

import contextlib
import io

from hothouse.operators.diagnostics import LINE_CONTENT, duplicate_lines
from hothouse.operators.readings import daily_averages
from hothouse.operators.sensor_stats import coverage
from hothouse.plans import analytics, sensor_reports
from hothouse.sources.tables import landed_readings


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_averages_plan_is_jvm_only_and_pruned(spark, sf001):
    p = plan_of(daily_averages(landed_readings(spark, sf001)))
    assert "Python" not in p
    assert "file_path" not in p.split("ReadSchema")[1].split("\n")[0]
    assert "partial_sum" in p


def test_fact_metrics_have_no_python(spark, sf001):
    for fn in (analytics.metrics_by_device, analytics.daily_averages_by_location, analytics.monthly_state_summary):
        assert "Python" not in plan_of(fn(spark, sf001))


def test_fact_metrics_add_up_readings_before_the_join(spark, sf001):
    for fn in (analytics.metrics_by_device, analytics.metrics_by_customer_location, analytics.metrics_by_period,
               analytics.daily_averages_by_customer, analytics.daily_averages_by_location,
               analytics.hourly_profile_by_location, analytics.weekday_profile_by_customer, analytics.monthly_state_summary):
        plan = fn(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate [sensor_number" in plan[plan.index("Join"):]


def test_date_range_filter_reaches_the_readings_scan(spark, sf001):
    p = plan_of(analytics.customer_readings_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in p


def test_top_k_per_day_is_limited_before_the_shuffle(spark, sf001):
    p = plan_of(sensor_reports.top_hot_sensors_daily(spark, sf001))
    assert "WindowGroupLimit" in p


def test_expensive_columns_are_computed_once(spark, sf001):
    from hothouse.plans import feed_reports, quality_reports
    for fn in (feed_reports.rejected_feed_messages, feed_reports.probe_message_counts_daily):
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert not any("parseJson" in line for line in filters)
    plan = quality_reports.out_of_range_readings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_coverage_holds_each_line_once(spark):
    day = 86_400
    lines = spark.createDataFrame([(1, 0), (1, 0), (1, 3600), (1, day - 1), (1, -1), (2, day), (None, 5), (2, None)],
                                  "sensor_number long, timestamp long")
    found = coverage(lines)
    assert "Expand" not in plan_of(found)
    assert sorted((r.sensor_number, str(r.reading_date), *r[2:]) for r in found.collect()) == [
        (1, "1969-12-31", 1, 1, 1), (1, "1970-01-01", 3, 4, 3), (2, "1970-01-02", 1, 1, 1)]


def test_only_lines_with_a_repeated_hash_are_grouped_whole(spark):
    """Lines with the same values in other columns have one hash, but are no duplicates."""
    rows = [("a", 1, 5, "2", None, None, "f"), ("a", 1, 5, None, "2", None, "f"), ("b", None, 5, "2", None, None, "f"),
            ("b", None, 5, "2", None, None, "g"), ("b", None, 5, "2", None, None, "g"), ("c", 1, 5, "2", "3", "4", "f")]
    found = duplicate_lines(spark.createDataFrame(rows, schema=(
        "reading_id string, sensor_number long, timestamp long, ambient_temperature string, humidity string, photosensor string, "
        "file_path string")))
    assert "LeftSemi" in plan_of(found)
    assert [tuple(r) for r in found.select(*LINE_CONTENT, "copies", "file_count").collect()] == [("b", None, 5, "2", None, None, 3, 2)]
