import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from shopflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="shopflow-test-")
    # Tests run without a cluster: the session gets its own checkpoint and
    # output folders, the checkpoint folder only where none is configured.
    conf = {"spark.sql.session.timeZone": "UTC"}
    session = build_session("local[4]", app_name="shopflow-tests", shuffle_partitions=4, extra_conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("shopflow.output.dir", os.path.join(scratch, "out"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shopflow-case-")
