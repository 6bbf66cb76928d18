"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from pingwise import jobs
from pingwise.sql import load_all
from tests.compare import assert_same_rows, duck

REFERENCE = load_all()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    con = duck(sf001)
    ref = con.execute(REFERENCE[name])
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert df.columns == ref_cols
    assert_same_rows(df.collect(), ref_rows)
