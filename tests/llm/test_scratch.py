import time

from tillcast.llm.scratch import SHUFFLE_CLEANUP, written


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_written_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = written(spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count(), "test")
    end = time.time() + 20
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == 100 and spark.conf.get(SHUFFLE_CLEANUP, None) == setting
