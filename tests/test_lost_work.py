"""Test that jobs return the same result when shuffle outputs are lost mid-run, as happens on executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from lossbook.cli import all_jobs
from lossbook.scans import SLICE_ROWS_SETTING
from lossbook.sql import spec_sql
from tests.comparing import assert_matches_sql

# Number of simulated shuffle output losses. Spark aborts a stage after four failed attempts.
LOSSES = 3


@pytest.mark.parametrize(
    "name", ["rebooking_chain_roots", "linked_ticket_cases", "ticket_state_changes"]
)
def test_job_recovers_from_lost_shuffle_outputs(spark, data_root, configure, name):
    configure({SLICE_ROWS_SETTING: 20})
    data_dir = data_root / "sf0.01"
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(all_jobs()[name], spark, str(data_dir))
        for _ in range(LOSSES):
            wait([job_future], timeout=0.6)
            spark_env.mapOutputTracker().removeOutputsOnHost(
                spark_env.blockManager().blockManagerId().host()
            )
    assert assert_matches_sql(job_future.result(), spec_sql(name), data_dir) > 0
