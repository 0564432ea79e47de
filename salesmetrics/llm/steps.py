"""What long jobs do between their steps."""

from __future__ import annotations

from pyspark.sql import SparkSession


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints that no later step reads.

    Spark deletes them once its driver's JVM has collected the objects that refer
    to them. A driver with little to do may not collect for half an hour, while
    the files of every step so far fill the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()
