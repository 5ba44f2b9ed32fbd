"""Reports that promise an order return rows in that order."""

from knockwise import jobs
from knockwise.functions.labels import INCOME_ORDER


def _nulls_first_key(v):
    return (v is not None, v if v is not None else "")


def _is_sorted(rows, key):
    keys = [key(r) for r in rows]
    return keys == sorted(keys)


def test_demographic_orders(spark, data_dir):
    for name, col in [("outcomes_by_age", "age_bucket"), ("outcomes_by_gender", "gender"), ("outcomes_by_race", "race")]:
        rows = getattr(jobs, name)(spark, data_dir).collect()
        assert _is_sorted(rows, lambda r: (_nulls_first_key(r.canvass_result), _nulls_first_key(r[col]))), name


def test_survey_tally_order(spark, data_dir):
    rows = jobs.survey_tally(spark, data_dir).collect()
    assert _is_sorted(rows, lambda r: (_nulls_first_key(r.question), _nulls_first_key(r.response)))


def test_income_band_order(spark, data_dir):
    rows = jobs.outcomes_by_income(spark, data_dir).collect()

    def rank(r):
        band = r.income_bin
        if band in INCOME_ORDER:
            pos = INCOME_ORDER.index(band)
        else:
            pos = len(INCOME_ORDER) if band is None else len(INCOME_ORDER) + 1
        return (0 if r.canvass_result == "Canvassed" else 1, pos, band or "")

    assert _is_sorted(rows, rank)
    assert rows[0].canvass_result == "Canvassed"


def test_propensity_order_and_preview(spark, data_dir):
    rows = jobs.propensity_distribution(spark, data_dir).collect()
    assert _is_sorted(rows, lambda r: r.propensity)
    preview = jobs.preview_rows(spark, data_dir).collect()
    assert len(preview) == 5
    assert _is_sorted(preview, lambda r: (_nulls_first_key(r.contact_date), _nulls_first_key(r.person_id),
                                          _nulls_first_key(r.result)))
