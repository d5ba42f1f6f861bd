"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

import os

import duckdb
import pandas as pd

TABLES = ["user_actions", "text_lines", "feed_records", "reading_lines", "shop_receipts",
          "account_txns", "metric_points", "member_profiles"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").astype("Int64")
            s = s.where(df[c].notna(), pd.NA)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            s = s.astype("Int64")
        else:
            s = s.astype(object).where(s.notna(), None)
        out[c] = s
    return out


def rows(df: pd.DataFrame) -> list:
    n = normalise(df)
    recs = [tuple(None if (v is pd.NA or (isinstance(v, float) and v != v)) else v for v in r)
            for r in n.itertuples(index=False)]
    return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_matches(spark_df, sql: str, base_dir: str, columns=None):
    got = spark_df.toPandas()
    want = duck(sql, base_dir)
    cols = list(columns or got.columns)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    g, w = rows(got[cols]), rows(want[cols])
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:5]
