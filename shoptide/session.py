"""Spark sessions for the command line and the tests; the library itself accepts any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Default job settings, applied unless the session overrides them.
JOB_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This is also the minimum split size. Parsing 1 MB of compressed messages takes about a
    # second, so with Spark's 4 MB default a micro-batch leaves most cores idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Cached batches are mostly JSON text, where columnar compression costs time for no benefit.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

SESSION_SETTINGS = {
    **JOB_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site per column costs more than planning a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every stream runs in its own session. With artifact isolation, each would also get its own
    # class loader and Python workers, and recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Micro-batches reuse generated classes, but all jobs together exceed the default of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    app_name: str = "shoptide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
