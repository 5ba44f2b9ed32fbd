"""Every report with a DuckDB statement returns the same rows as the statement.

Runs on the regular tables and on the small copy with extra NULLs,
repeated rows and repeated keys.
"""

import os

import pytest

from knockwise import jobs
from knockwise.plans.sql import available, statement
from tests.conftest import data_root
from tests.helpers import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_report_matches_sql(spark, folder, name):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, path, statement(name))
