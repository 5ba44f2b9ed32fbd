"""Latest-version resolution and keyed upserts."""

import os
import tempfile

from knockwise.operators.upsert import read_current, upsert_versions
from knockwise.operators.versions import latest_versions
from knockwise.sources.tables import SCHEMAS
from tests.frames import TS, frame

ROWS = [
    (1, 10, TS("2025-05-01 10:00:00"), 1, 1, 7, TS("2025-05-01 12:00:00")),
    (1, 10, TS("2025-05-01 10:00:00"), 1, 14, 7, TS("2025-05-03 12:00:00")),
    (1, 10, TS("2025-05-01 10:00:00"), 1, 14, 7, TS("2025-05-03 12:00:00")),
    (2, 11, None, None, None, None, TS("2025-05-02 09:00:00")),
    (2, 11, TS("2025-05-02 08:00:00"), 1, 2, 8, TS("2025-05-01 09:00:00")),
    (3, None, TS("2025-05-04 08:00:00"), 2, 1, None, TS("2025-05-04 09:00:00")),
]


def test_latest_versions_copies_whole_row(spark):
    got = {r.contact_id: r for r in latest_versions(frame(spark, "contacts", ROWS)).collect()}
    assert got[1].result_id == 14
    assert got[2].contacted_at is None and got[2].result_id is None
    assert len(got) == 3


def test_upsert_in_any_batches_equals_latest(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "current")
    contacts = frame(spark, "contacts", ROWS)
    upsert_versions(spark, frame(spark, "contacts", ROWS[3:]), path)
    upsert_versions(spark, frame(spark, "contacts", ROWS[:3]), path)
    upsert_versions(spark, frame(spark, "contacts", ROWS[:3]), path)
    got = read_current(spark, path)
    want = latest_versions(contacts)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
