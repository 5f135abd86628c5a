import os
import sys
import tempfile

import duckdb
import numpy as np
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers start from the JVM's environment, so they need the package on their path too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)

PROJECT_TABLES = ("examples", "sparse_examples", "start_weights", "fit_settings", "feature_catalog")


def data_dir(name: str) -> str:
    """A folder of the standard tables under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="proxfit-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("proxfit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.proxfit.outputDir", os.path.join(scratch, "out"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str):
    """A DuckDB connection with the project tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """The non-float part of a row, which identifies it."""
    return repr(tuple(v for v in row if not isinstance(v, float)))


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if np.isnan(a) or np.isnan(b):
            return bool(np.isnan(a) and np.isnan(b))
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_as_sql(df, folder: str, sql: str, tol: float = 1e-9):
    """The rows of ``df`` equal those of ``sql`` run by DuckDB, floats within ``tol`` (relative)."""
    got = sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_plain(v) for v in r) for r in duck(folder).execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, bad[:3]
