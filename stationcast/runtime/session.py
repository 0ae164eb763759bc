"""SparkSession creation and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this bytecode size. This setting makes Spark use smaller methods.
HUGE_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")

# None of these settings affects results, so the jobs also run in an externally created session.
DEFAULT_CONF = {
    "spark.app.name": "stationcast",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    HUGE_METHOD_LIMIT[0]: HUGE_METHOD_LIMIT[1],
    # Feature plans contain hundreds of expressions; recording a call site for each is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs run the same stages many times and exceed the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Precedence is ``settings``, then spark-submit config, then the defaults."""
    # The spark-submit config is stored in the JVM, so the gateway must be initialized before reading it.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    submit_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_CONF.items()
        if not submit_conf.contains(key)
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


def set_huge_method_limit(spark: SparkSession) -> None:
    """Apply ``HUGE_METHOD_LIMIT`` unless already configured. It makes wide projections three times faster."""
    if spark.conf.get(HUGE_METHOD_LIMIT[0], None) is None:
        spark.conf.set(*HUGE_METHOD_LIMIT)


@contextmanager
def _default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a config value, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to a few tasks per core instead of one per subdirectory."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return _default_setting(spark, key, 4 * spark.sparkContext.defaultParallelism)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily have Spark delete shuffle files when an action ends instead of waiting for garbage collection."""
    return _default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def batching_large_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the cache and Arrow batch sizes to suit rows of about a megabyte."""
    with (
        _default_setting(spark, "spark.sql.inMemoryColumnarStorage.batchSize", 1),
        _default_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", 7 * 2**20
        ),
    ):
        yield
