"""Wall-clock reports give the same rows whatever the session time zone."""

from knockwise import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reports_ignore_session_time_zone(spark, data_dir):
    names = ["canvasser_daily", "success_rate_by_hour", "contact_type_mix", "check_late_arrivals", "walk_totals_daily"]
    before = {n: _rows(getattr(jobs, n)(spark, data_dir)) for n in names}
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = {n: _rows(getattr(jobs, n)(spark, data_dir)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert before == after
