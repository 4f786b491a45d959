import os
import tempfile

import pytest

from gamepulse.session import build_session


def data_dir(name: str) -> str:
    """Folder of one test-data scale (``sf0.001``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gamepulse-test-")
    extra = {"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
             "spark.driver.memory": "6g"}
    s = build_session("local[4]", "gamepulse-tests", shuffle_partitions=4, extra=extra)
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        # Only where the cluster names no shared checkpoint folder, as on a laptop.
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()

