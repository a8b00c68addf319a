import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from tickboard.session import local_session

    s = local_session(8, 8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
