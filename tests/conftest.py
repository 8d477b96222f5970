from __future__ import annotations

import pytest

from sparksignal.runtime import create_spark_session


@pytest.fixture(scope="session")
def spark():
    """Create a shared SparkSession in a time zone with daylight saving, to expose any time zone dependence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_spark_session("sparksignal tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session
