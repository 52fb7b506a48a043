"""Store intermediate tables in the cluster's shared storage, so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shoptide.session import default_settings
from shoptide.storage import temporary_folder, write_and_read

# Writes a DataFrame and returns a new one that reads the written table.
SaveFn = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its result is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[SaveFn]:
    """Yield a function that saves intermediate tables, which are deleted on exit.

    Use ``materialize`` for results that must outlive the context.
    """
    table_ids = count()
    with temporary_folder(spark, label) as folder, default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda df: write_and_read(df, f"{folder}/{next(table_ids)}")
