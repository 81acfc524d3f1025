"""How much text Python workers get at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, with a bound on the bytes that its session hands to Python at once.

    Without it, memory would follow the length of 10,000 texts. The bound holds for the
    session from now on; a session that has set its own keeps it. A single longer row is
    still handed over whole.
    """
    conf = rows.sparkSession.conf
    if conf.get(SETTING, None) is None:
        conf.set(SETTING, BATCH_BYTES)
    return rows
