"""Test helpers: DuckDB views over a data folder and exact result comparison."""

import glob
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def _cols(con, table, cols):
    types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {table})").fetchall())
    return ", ".join(f'round("{c}", 6) AS "{c}"' if types.get(c) in ("DOUBLE", "FLOAT") else f'"{c}"' for c in cols)


def differences(con, sql: str, df):
    """Rows only in the reference result and rows only in the Spark result (multiset difference)."""
    expected = con.sql(sql).to_arrow_table()
    got = df.toArrow()
    assert list(got.column_names) == list(expected.column_names), (got.column_names, expected.column_names)
    con.register("expected_rows", expected)
    con.register("got_rows", got)
    cols = expected.column_names
    e, g = _cols(con, "expected_rows", cols), _cols(con, "got_rows", cols)
    only_e = con.execute(f"SELECT {e} FROM expected_rows EXCEPT ALL SELECT {g} FROM got_rows").fetchall()
    only_g = con.execute(f"SELECT {g} FROM got_rows EXCEPT ALL SELECT {e} FROM expected_rows").fetchall()
    return only_e, only_g
