import gzip

import pytest

from skerry.session import get_session
from tests.support import LandingZone


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a half-hour offset and DST to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def landing(tmp_path):
    """Return an empty landing zone for the test's input rows."""
    return LandingZone(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def download(tmp_path):
    """Return a helper that writes a source file and returns the source directory. Text is gzipped for ``.gz`` names."""

    def write_source_file(name: str, content: str | bytes) -> str:
        path = tmp_path / "source" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, str):
            content = (
                gzip.compress(content.encode())
                if name.endswith(".gz")
                else content.encode()
            )
        path.write_bytes(content)
        return str(tmp_path / "source")

    return write_source_file
