import glob
import os
import time

from pyspark.sql import functions as F

from riskline.session import DROP_SHUFFLES, checkpointed


def shuffle_files(spark) -> set[str]:
    local = os.path.dirname(os.path.dirname(spark.sparkContext._temp_dir))
    return set(glob.glob(f"{local}/blockmgr-*/*/shuffle_*.data"))


def test_checkpointed_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    counts.checkpoint()
    kept = shuffle_files(spark)
    assert kept - before  # what Spark does by itself
    rows = checkpointed(counts)
    deadline = time.monotonic() + 20  # files are deleted in the background
    while shuffle_files(spark) - kept and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - kept
    assert sorted(r["count"] for r in rows.collect()) == [142, 143, 143, 143, 143, 143, 143]
    assert spark.conf.get(DROP_SHUFFLES, None) is None
