import datetime
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "user_behavior", "access_log_lines", "app_marketing", "ad_click_log",
    "login_log", "order_log", "receipt_log",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("eventide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con.execute(sql).df()


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = pd.to_datetime(out[col]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[col].dtype == object:
            sample = out[col].dropna()
            if len(sample) and isinstance(sample.iloc[0], datetime.date):
                out[col] = pd.to_datetime(out[col]).astype("datetime64[us]")
    out = out.astype({c: "float64" for c in out.columns if pd.api.types.is_float_dtype(out[c])})
    key = list(out.columns)
    return out.sort_values(key, na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    for col in a.columns:
        if pd.api.types.is_float_dtype(a[col]):
            assert ((a[col] - e[col]).abs() <= float_tol * e[col].abs().clip(lower=1)).all(), col
        else:
            left = a[col].astype(object).where(a[col].notna(), None).tolist()
            right = e[col].astype(object).where(e[col].notna(), None).tolist()
            if left != right:
                bad = [(x, y) for x, y in zip(left, right) if x != y][:5]
                raise AssertionError(f"column {col} differs: {bad}")


def assert_matches_sql(df, sql: str, base: str):
    assert_same_rows(df.toPandas(), duckdb_result(sql, base))
