"""The stored map layer equals a full count, whatever the order of batches."""

import pytest

from knockwise.plans import activity_updates, precincts
from knockwise.sources.tables import Tables
from tests.helpers import normalise


@pytest.mark.parametrize("fold_after", [16, 2])
def test_batches_in_any_order_and_again(spark, small_dir, tmp_path, monkeypatch, fold_after):
    monkeypatch.setattr(activity_updates, "FOLD_AFTER", fold_after)
    t, path = Tables(spark, small_dir), str(tmp_path)
    places = (t.registrations, t.precinct_xwalk, t.persons)
    applied = [
        activity_updates.update_precinct_activity(
            spark, path, t.canvass_results.where(f"coalesce(person_id % 4, 0) = {n}"), n, *places
        )
        for n in (2, 0, 3, 2, 1)
    ]
    assert applied == [True, True, True, False, True]
    found = activity_updates.read_precinct_activity(spark, path, t.precinct_geo)
    whole = precincts.precinct_activity_daily(t.canvass_results, *places, t.precinct_geo)
    assert normalise(map(tuple, found.collect())) == normalise(map(tuple, whole.collect()))


def test_a_halted_update_can_be_followed_by_another_batch(spark, small_dir, tmp_path, monkeypatch):
    t, path = Tables(spark, small_dir), str(tmp_path)
    places = (t.registrations, t.precinct_xwalk, t.persons)
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(activity_updates, "door_totals", lambda *a: (_ for _ in ()).throw(RuntimeError("made up for the test")))
        activity_updates.update_precinct_activity(spark, path, t.canvass_results, 1, *places)
    half = t.canvass_results.where("person_id % 2 = 0")
    activity_updates.update_precinct_activity(spark, path, half, 2, *places)
    found = activity_updates.read_precinct_activity(spark, path, t.precinct_geo)
    whole = precincts.precinct_activity_daily(half, *places, t.precinct_geo)
    assert normalise(map(tuple, found.collect())) == normalise(map(tuple, whole.collect()))
