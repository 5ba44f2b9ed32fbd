"""Estimates stay within their error bounds; samples keep group sizes."""

from pyspark.sql import functions as F

from knockwise import jobs
from knockwise.plans.crm import current_walks, walk_scope_daily, weighted_walks
from knockwise.functions.labels import month_start, week_start
from knockwise.sources.tables import Tables


def _within(estimates, exact, tight=0.10, loose=0.30, share=0.95):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] if exact[k] else abs(estimates[k]) for k in exact]
    assert all(e <= loose for e in errors)
    assert sum(e <= tight for e in errors) >= share * len(errors)


def test_doors_estimate(spark, data_dir):
    t = Tables(spark, data_dir)
    est = {r.pctnum: r.doors_estimate for r in jobs.approx_doors_by_precinct(spark, data_dir).collect()}
    scoped = walk_scope_daily(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes)
    exact = {r.pctnum: r.d for r in scoped.groupBy("pctnum").agg(F.count_distinct("household_id", "day").alias("d")).collect()}
    _within(est, exact)
    assert all(est[k] == 0 for k in exact if exact[k] == 0)


def test_people_reached_estimate(spark, data_dir):
    t = Tables(spark, data_dir)
    est = {r.week_start: r.people_estimate for r in jobs.approx_people_reached(spark, data_dir).collect()}
    walks = weighted_walks(t.contacts, t.crm_codes, after=None, require_canvasser=False).where(
        F.col("crm_id").isNotNull() & F.col("contacted_at").isNotNull() & (F.col("success_w") > 0)
    )
    exact = {
        r.w: r.n
        for r in walks.groupBy(week_start("contacted_at").alias("w")).agg(F.count_distinct("crm_id").alias("n")).collect()
    }
    _within(est, exact)


def test_review_sample_sizes_and_membership(spark, data_dir):
    t = Tables(spark, data_dir)
    sample = jobs.sample_contacts_for_review(spark, data_dir)
    rows = sample.collect()
    again = {r.contact_id for r in jobs.sample_contacts_for_review(spark, data_dir).collect()}
    assert {r.contact_id for r in rows} == again
    pool = current_walks(t.contacts, t.crm_codes).where("success").select(
        "contact_id", "canvassed_by", month_start("contacted_at").alias("month_start"), "crm_id", "contacted_at"
    )
    sizes = {(r.canvassed_by, r.month_start): r.n for r in pool.groupBy("canvassed_by", "month_start").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {}
    for r in rows:
        got[(r.canvassed_by, r.month_start)] = got.get((r.canvassed_by, r.month_start), 0) + 1
    assert got == {k: min(3, n) for k, n in sizes.items()}
    members = {tuple(r) for r in pool.collect()}
    assert all(tuple(r) in members for r in rows)
    assert len({r.contact_id for r in rows}) == len(rows)
