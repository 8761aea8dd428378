import datetime as dt
import tempfile

import pytest
from starforge.plans import staging_jobs as S
from tests.oracle import assert_matches, data_dir, duck


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranges_of_all_staging_tables(spark, scale):
    assert_matches(S.staging_range_ingest_many(spark, data_dir(scale)), duck(data_dir(scale)),
                   S.STAGING_RANGE_INGEST_MANY_SQL)
