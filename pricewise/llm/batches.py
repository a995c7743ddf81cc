"""How much text Spark hands to Python at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "4m"


def bound_text_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by size, not only by rows.

    Spark's default of 10,000 rows means tens of megabytes of text, and several
    copies of it in each Python worker; a longer single text is still passed whole.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
