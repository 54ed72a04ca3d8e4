import os
import tempfile

import duckdb
import pytest

from panelcast.session import build_session, ensure_checkpoint_dir
from panelcast.sources.tables import LANDED_TABLES


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, "panelcast-tests", {"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="panelcast-ckpt-"))
    yield session
    session.stop()


def duck_for(root: str):
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture
def duck_sf001():
    return duck_for(data_root("sf0.01"))


@pytest.fixture
def duck_odd():
    return duck_for(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
