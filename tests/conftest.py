import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(scale: str) -> str:
    """A scale folder of the shared test tables; TEST_DATA_DIR names their parent."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_session
    session = build_session("ledgerline-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
                                  "spark.executorEnv.PYTHONPATH": str(ROOT)})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        import tempfile
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session
