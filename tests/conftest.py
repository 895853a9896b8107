import os

import pytest

from roomreel.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session("local[4]", app_name="roomreel-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": str(checkpoints),
                                        "spark.sql.warehouse.dir": str(warehouse)})
    yield session
    session.stop()
