"""Every query with reference SQL returns exactly what the SQL returns, on clean and dirty tables."""

import os

import pytest

from compare import diff_rows, duck, rows_of_duck, rows_of_spark
from marketlens.operators import sql as reference_sql
from marketlens.plans import jobs

NAMES = reference_sql.names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    cols, expected = rows_of_duck(con, reference_sql.load(name))
    df = getattr(jobs, name)(spark, path)
    assert df.columns == cols
    problems = diff_rows(rows_of_spark(df), expected)
    assert not problems, problems
