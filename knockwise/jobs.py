"""Runnable reports: each job takes a session and a folder of tables.

A job reads the tables it needs from ``<folder>/<table>.parquet`` with their
declared schemas, runs the report with its default parameters and returns
the lazy result.  Dashboard layers are also published as replaceable
temporary views under the report's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knockwise.plans import (
    blocks,
    canvasser_checks,
    checks,
    crm,
    demographics,
    experiments,
    history,
    linkage,
    notes,
    precincts,
    survey_weights as weights,
    surveys,
    turfs,
)
from knockwise.sources.staging import publish
from knockwise.sources.tables import ALL_TABLES, Tables


# Voter-file map layers ------------------------------------------------------

def precinct_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    df = precincts.precinct_activity(t.canvass_results, t.registrations, t.precinct_xwalk, t.persons, t.precinct_geo)
    return publish(df, "precinct_activity")


def precinct_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return precincts.precinct_activity_daily(
        t.canvass_results, t.registrations, t.precinct_xwalk, t.persons, t.precinct_geo
    )


def precinct_funnel_all(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return precincts.precinct_funnel(t.canvass_results, t.registrations, t.precinct_xwalk, t.persons)


def district_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    df = precincts.district_activity(t.canvass_results, t.registrations, t.precinct_xwalk, t.precinct_geo)
    return publish(df, "district_activity")


def activity_all_districts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return precincts.activity_all_districts(t.canvass_results, t.registrations, t.precinct_xwalk, t.precinct_geo)


def phase_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return precincts.phase_comparison(t.canvass_results, t.registrations, t.precinct_xwalk)


def cumulative_precinct_attempts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return precincts.cumulative_precinct_attempts(t.canvass_results, t.registrations, t.precinct_xwalk)


# Demographic breakdowns -----------------------------------------------------

def outcomes_by_age(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish(demographics.outcomes_by_age(t.canvass_results, t.person_attributes), "outcomes_by_age")


def outcomes_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish(demographics.outcomes_by_gender(t.canvass_results, t.person_attributes), "outcomes_by_gender")


def outcomes_by_race(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish(demographics.outcomes_by_race(t.canvass_results, t.person_attributes), "outcomes_by_race")


def outcomes_by_income(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish(demographics.outcomes_by_income(t.canvass_results, t.person_attributes), "outcomes_by_income")


def propensity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    df = demographics.propensity_distribution(t.canvass_results, t.person_attributes)
    return publish(df, "propensity_distribution")


def outcomes_by_age_people(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return demographics.outcomes_by_age_people(t.canvass_results, t.person_attributes)


def outcome_demographic_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return demographics.outcome_demographic_cube(t.canvass_results, t.person_attributes)


def propensity_bands(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return demographics.propensity_bands(t.canvass_results, t.person_attributes)


def support_by_age(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return demographics.support_by_age(t.survey_responses, t.person_attributes)


# Surveys --------------------------------------------------------------------

def survey_tally(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish(surveys.survey_tally(t.survey_responses), "survey_tally")


def volunteer_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return surveys.volunteer_list(t.survey_responses, t.persons, t.phones)


def support_by_precinct(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return surveys.support_by_precinct(t.survey_responses, t.registrations, t.precinct_xwalk)


def volunteer_yield_by_precinct(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return surveys.volunteer_yield_by_precinct(t.survey_responses, t.registrations, t.precinct_xwalk)


def issue_ranking_by_county(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return surveys.issue_ranking_by_county(t.survey_responses, t.registrations, t.precinct_xwalk, t.precinct_geo)


# CRM feed -------------------------------------------------------------------

def walk_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    df = crm.walk_totals(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes, t.precinct_geo)
    return publish(df, "walk_totals")


def walk_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.walk_totals_all(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes, t.precinct_geo)


def walk_totals_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.walk_totals_daily(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes)


def approx_doors_by_precinct(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.approx_doors_by_precinct(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes)


def conversation_notes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    df = crm.conversation_notes(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes, t.notes)
    return publish(df, "conversation_notes")


def county_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.county_rollup(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes, t.precinct_geo)


def top_precincts_by_contacts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.top_precincts_by_contacts(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes)


def canvasser_productivity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.canvasser_productivity(t.contacts, t.voter_base, t.crm_codes)


def canvasser_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.canvasser_daily(t.contacts, t.crm_codes)


def success_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.success_rate_by_hour(t.contacts, t.crm_codes)


def contact_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.contact_type_mix(t.contacts, t.crm_codes)


def weekly_precinct_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.weekly_precinct_activity(t.contacts, t.voter_base, t.precinct_xwalk, t.crm_codes)


def household_door_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.household_door_history(t.contacts, t.voter_base, t.crm_codes)


def top_canvassers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.top_canvassers_monthly(t.contacts, t.crm_codes)


def approx_people_reached(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.approx_people_reached(t.contacts, t.crm_codes)


def canvasser_duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    return canvasser_checks.canvasser_duplicate_entries(Tables(spark, folder).contacts)


def canvasser_recontact_overlap(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return canvasser_checks.canvasser_recontact_overlap(t.contacts, t.crm_codes)


def knock_success_by_prior_contact(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return canvasser_checks.knock_success_by_prior_contact(t.contacts, t.crm_codes)


def cut_turfs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return turfs.cut_turfs(t.registrations, t.precinct_xwalk, t.person_attributes, t.canvass_results, t.persons)


def survey_weights(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return weights.survey_weights(t.registrations, t.person_attributes, t.survey_responses)


def assign_field_experiment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return experiments.assign_field_experiment(t.persons, t.phones, t.registrations, t.precinct_xwalk, seed=2025)


def link_crm_to_voter_file(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return linkage.link_crm_to_voter_file(t.voter_base, t.persons, t.registrations, t.precinct_xwalk)


def persuasion_by_canvasser(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return notes.persuasion_by_canvasser(t.notes, t.contacts, t.crm_codes)


def sample_contacts_for_review(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.sample_contacts_for_review(t.contacts, t.crm_codes)


def contacts_current(spark: SparkSession, folder: str) -> DataFrame:
    from knockwise.operators.versions import latest_versions

    return latest_versions(Tables(spark, folder).contacts)


def dedupe_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).contacts.distinct()


# Voter histories ------------------------------------------------------------

def person_contact_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.person_contact_history(Tables(spark, folder).canvass_results)


def repeat_visit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return history.repeat_visit_outcomes(Tables(spark, folder).canvass_results)


def attempts_to_first_success(spark: SparkSession, folder: str) -> DataFrame:
    return history.attempts_to_first_success(Tables(spark, folder).canvass_results)


def recontact_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.recontact_gaps(Tables(spark, folder).canvass_results)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.daily_trend(Tables(spark, folder).canvass_results)


def registered_universe_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.registered_universe_coverage(t.registrations, t.precinct_xwalk, t.canvass_results)


def uncontacted_targets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.uncontacted_targets(t.registrations, t.precinct_xwalk, t.person_attributes, t.canvass_results)


# Notes ----------------------------------------------------------------------

def latest_note_per_person(spark: SparkSession, folder: str) -> DataFrame:
    return notes.latest_note_per_person(Tables(spark, folder).notes)


def note_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    return notes.note_keyword_counts(Tables(spark, folder).notes)


def notes_search(spark: SparkSession, folder: str) -> DataFrame:
    return notes.notes_search(Tables(spark, folder).notes)


# Checks ---------------------------------------------------------------------

def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_required_columns(Tables(spark, folder).as_stored("canvass_results"))


def check_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.check_join_keys(t.canvass_results, t.persons, t.registrations)


def check_crosswalk_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.check_crosswalk_coverage(t.registrations, t.canvass_results, t.voter_base, t.contacts, t.precinct_xwalk)


def check_geometry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.check_geometry_coverage(t.precinct_xwalk, t.precinct_geo)


def check_result_values(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.check_result_values(t.canvass_results, t.crm_codes)


def check_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.check_code_coverage(t.contacts, t.crm_codes)


def check_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.check_duplicate_rows({name: t.as_stored(name) for name in ALL_TABLES})


def check_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_late_arrivals(Tables(spark, folder).contacts)


def check_multistate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_multistate_registrations(Tables(spark, folder).registrations)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.column_profile({name: t.as_stored(name) for name in ALL_TABLES})


def check_survey_without_conversation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.check_survey_without_conversation(t.survey_responses, t.canvass_results)


# Loading ----------------------------------------------------------------------

def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    from knockwise.sources.exports import preview_rows as first_rows

    return first_rows(Tables(spark, folder).canvass_results, ["contact_date", "person_id", "result"], 5)


def household_components(spark: SparkSession, folder: str) -> DataFrame:
    from knockwise.plans.households import household_components as components

    t = Tables(spark, folder)
    return components(t.persons, t.phones)


# Models -------------------------------------------------------------------------

def contact_success_model(spark: SparkSession, folder: str) -> DataFrame:
    from knockwise.plans import models
    from knockwise.session import shared_dir

    t = Tables(spark, folder)
    return models.contact_success_model(t.contacts, t.crm_codes, model_path=shared_dir(spark, "contact-model"))


def support_score_model(spark: SparkSession, folder: str) -> DataFrame:
    from knockwise.plans import models
    from knockwise.session import shared_dir

    t = Tables(spark, folder)
    return models.support_score_model(
        t.survey_responses, t.person_attributes, t.registrations, model_path=shared_dir(spark, "support-model")
    )


def approx_propensity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return demographics.propensity_quantiles(t.canvass_results, t.registrations, t.precinct_xwalk, t.person_attributes)


def county_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return precincts.county_activity_daily(
        t.canvass_results, t.registrations, t.precinct_xwalk, t.persons, t.precinct_geo
    )


# Building blocks, one step of the reports each, under their own names -----------


scan_table = blocks.scan_table
publish_view = blocks.publish_view
parameterized_report = blocks.parameterized_district_report
project_alias = blocks.project_alias
project_star = blocks.project_star
named_subquery = blocks.named_subquery
filter_equals = blocks.filter_equals
filter_not_null = blocks.filter_not_null
filter_after_date = blocks.filter_after_date
filter_any_prefix = blocks.filter_any_prefix
outcome_label = blocks.outcome_label_report
outcome_label_default = blocks.outcome_label_default_report
bucket_ranges = blocks.bucket_ranges
recode_allowlist = blocks.recode_allowlist
recode_map = blocks.recode_map
phase_tag = blocks.phase_tag_report
join_left_enrich = blocks.join_left_enrich
join_scoped = blocks.join_scoped
join_crosswalk_left = blocks.join_crosswalk_left
join_crosswalk_inner = blocks.join_crosswalk_inner
join_dictionary = blocks.join_dictionary
join_one_to_many = blocks.join_one_to_many
join_metrics_left = blocks.join_metrics_left
join_metrics_inner = blocks.join_metrics_inner
join_geometry = blocks.join_geometry
join_inline_rank = blocks.join_inline_rank
unnest_with_offset = blocks.unnest_with_offset
count_by = blocks.count_by
count_by_expression = blocks.count_by_expression
count_successes = blocks.count_successes
count_doors = blocks.count_doors
count_doors_reached = blocks.count_doors_reached
distinct_rows = blocks.distinct_rows
sort_keys = blocks.sort_keys
sort_by_category = blocks.sort_by_category
union_by_name = blocks.union_by_name
case_searched = blocks.case_searched
case_simple = blocks.case_simple
coalesce_fallback = blocks.coalesce_fallback
strip_quotes = blocks.strip_quotes_report
title_case = blocks.title_case_report
concat_key = blocks.concat_key
cast_date = blocks.cast_date
compare_date_literal = blocks.compare_date_literal


def target_coverage_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.target_coverage_by_phase(t.registrations, t.precinct_xwalk, t.person_attributes, t.canvass_results)


def turf_completion(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.turf_completion(t.registrations, t.precinct_xwalk, t.persons, t.canvass_results)
