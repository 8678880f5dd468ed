"""Tables written between the steps of an operator."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from demandcast.session import work_dir


def saved(table: DataFrame) -> DataFrame:
    """``table``, written to the shared work folder and read back.

    Later steps read the files, so they don't repeat the work or depend on
    the executors that did it, and Spark knows the size of the table.
    """
    spark = table.sparkSession
    path = f"{work_dir(spark)}/corpus/{uuid4().hex}"
    table.write.parquet(path)
    return spark.read.parquet(path)
