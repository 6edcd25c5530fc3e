import os
import tempfile

import pytest

from cohortlab.session import build_session

TABLE_NAMES = ["event_log", "mortality", "encounters", "encounter_dx", "med_orders", "lab_results",
               "patients", "admissions", "diagnoses_icd", "icu_mortality", "eeg_signals", "code_filters"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortlab-test-")
    session = build_session("local[8]", app_name="cohortlab-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": f"{scratch}/ckpt",
        "cohortlab.output.dir": f"{scratch}/out",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="cohortlab-run-")
