import time
from pathlib import Path

from pyspark.sql import functions as F

from tidewatch.llm.store import stored


def test_shuffle_files_of_a_stored_table_are_deleted(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {path for folder in disk.localDirs() for path in Path(folder.getPath()).rglob("shuffle_*.data")}
    earlier = shuffled()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    until = time.monotonic() + 5
    while shuffled() - earlier and time.monotonic() < until:
        time.sleep(0.1)
    assert shuffled() <= earlier
    assert table.count() == 7
