import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tablelift import build_session, workspace
from tests.small_database import TABLES
from tests.support import write_test_export, get_scanned_files


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Codegen dominates the runtime on tiny tables, so cache compiled code across tests.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(tmp_path_factory):
    return write_test_export(tmp_path_factory.mktemp("small"), TABLES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def written_tables(monkeypatch):
    """Record the source DataFrame and row count of each intermediate table written in a test."""
    original_write = workspace.write_table
    recorded_writes = []

    def spy_write_table(rows, folder):
        written_df = original_write(rows, folder)
        recorded_writes.append((rows, written_df.count()))
        return written_df

    monkeypatch.setattr(workspace, "write_table", spy_write_table)
    return recorded_writes


@pytest.fixture
def scans(monkeypatch):
    """Record the input files of each scan in every plan written to Parquet during a test."""
    original_write = DataFrameWriter.parquet
    recorded_scans = []

    def spy_parquet(writer, *args, **kwargs):
        recorded_scans.extend(get_scanned_files(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return recorded_scans


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    previous = {}

    def apply_settings(settings):
        for key, value in settings.items():
            previous.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in previous.items():
        spark.conf.set(key, value)
