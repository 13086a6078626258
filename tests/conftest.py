import math
import os
import tempfile
import time
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import numpy as np
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("submissions", "doc_store", "doc_chunks", "ingest_log", "attempt_failures", "questions",
          "search_hits", "legacy_docs", "vector_dump")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from chunkwise.session import build_session, ensure_checkpoint_dir

    session = build_session("local[4]", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="chunkwise-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return os.environ.get("CHUNKWISE_TEST_ROOT") or data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalize(value):
    """Comparable form of a result value from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, np.ndarray):
        return tuple(normalize(v) for v in value.tolist())
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def rows_of_spark(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((normalize(r) for r in con.sql(sql).fetchall()), key=repr)
