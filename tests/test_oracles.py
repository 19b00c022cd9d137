"""Every query with a SQL statement equals that statement run in DuckDB, as a multiset."""

import pytest

from autovalue.plans import queries
from autovalue.plans.oracle_sql import ORACLES
from autovalue.streaming import listings as streams

from tests.helpers import assert_same_rows, duckdb_over

# Reading a request file needs the file to be written first; it is checked
# with its own tests.
NEEDS_INPUT_FILES = {"adhoc_requests_csv"}


def library_query(name):
    return getattr(queries, name, None) or getattr(streams, name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(set(ORACLES) - NEEDS_INPUT_FILES))
def test_query_matches_its_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = duckdb_over(data_dir)
    expected = con.execute(ORACLES[name]).fetchall()
    columns = [c[0] for c in con.description]
    assert_same_rows(library_query(name)(spark, data_dir), expected, columns)
