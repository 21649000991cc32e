"""Label pipeline steps in the log and in Spark job descriptions."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@contextmanager
def step(spark: SparkSession, name: str) -> Iterator[None]:
    """Label a step's jobs and log its duration and outcome. A log handler can alert on failures."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(name)
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.error("%s: failed after %.1f s", name, time.monotonic() - start_time)
        raise
    finally:
        sc.setJobDescription(previous_description)
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)
