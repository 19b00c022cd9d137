from collections import Counter

import duckdb

TABLES = ["listings", "project_config", "fleet", "financials", "model_catalog", "adhoc_requests",
          "price_coefficients"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def assert_same_rows(df, expected: list[tuple], columns: list[str] | None = None):
    if columns is not None:
        assert df.columns == columns
    got = rows(df)
    exp = Counter(tuple(r) for r in expected)
    missing, extra = exp - got, got - exp
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
