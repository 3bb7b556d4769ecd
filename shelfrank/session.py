"""SparkSession setup and the configuration that the library reads from a session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
STORE_DIR_KEY = "spark.shelfrank.store.dir"
_POOL = "spark.scheduler.pool"
_OWN_POOLS = "shelfrank/"

# Settings applied only at session creation. The last two reduce planning overhead for many short jobs.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Optimize skewed joins even when that requires an extra shuffle.
_RUNTIME_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
# Streaming state tracks every result, so keep it on disk rather than on the heap.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


class _ConfigRefCounts(Counter[tuple[SparkSession, str]]):
    """Reference counts for each session's temporary settings. Pickles as an empty counter when sent to a task."""

    def __init__(self):
        super().__init__()
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple:
        return type(self), ()


_config_ref_counts = _ConfigRefCounts()


@dataclass(frozen=True)
class PlanThreshold:
    """A configurable size at which an operator switches execution plan. Thresholds never cause rows to be dropped."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


MAX_BROADCAST_BYTES = PlanThreshold("spark.shelfrank.broadcast.maxBytes", 128 << 20)
MAX_INLINE_WORDS = PlanThreshold("spark.shelfrank.inline.maxWords", 2_000)
MAX_GROUP_ROWS = PlanThreshold("spark.shelfrank.group.maxRows", 10_000)
MAX_SHARD_ENTRIES = PlanThreshold("spark.shelfrank.shard.maxEntries", 500_000)
MAX_SHUFFLED_SHARDS = PlanThreshold("spark.shelfrank.shard.maxShuffled", 8)
MAX_WAVE_SHARDS_PER_CORE = PlanThreshold("spark.shelfrank.wave.maxShardsPerCore", 4)
MAX_SHARD_ROWS = PlanThreshold("spark.shelfrank.shard.maxRows", 100_000)
MAX_BATCH_FILES = PlanThreshold("spark.shelfrank.batch.maxFiles", 1_000)
MAX_CONCURRENT_CHAINS = PlanThreshold("spark.shelfrank.concurrent.maxChains", 8)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("shelfrank").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_runtime_defaults(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> None:
    """Apply the runtime settings that the jobs rely on, without overriding values set by the user."""
    defaults = {
        **_RUNTIME_DEFAULTS,
        **({} if _is_local(spark) else _CLUSTER_DEFAULTS),
        **(extra_defaults or {}),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within a `with` block, without overriding values set by the user.

    If blocks overlap across threads, a setting stays in effect until the last one exits.
    """
    with _config_ref_counts.lock:
        managed_keys = [
            key
            for key in settings
            if _config_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _config_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _config_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _config_ref_counts.lock:
            for key in managed_keys:
                _config_ref_counts[spark, key] -= 1
                if not _config_ref_counts[spark, key]:
                    del _config_ref_counts[spark, key]
                    spark.conf.unset(key)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Local sessions fall back to the warehouse directory."""
    if (
        folder := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    row_count: int = 0,
) -> list[Result]:
    """Run independent chains of Spark jobs concurrently, one per item, to improve cluster utilization.

    Under fair scheduling each chain gets its own pool, so a chain of short jobs is not queued behind another's
    long-running tasks. If the caller has set a scheduler pool, all chains use it.

    row_count: number of rows each chain processes. If this is enough for one shard per core, a single chain nearly
        saturates the cluster, so chains run sequentially and only one keeps intermediate tables on disk at a time.
    """
    parent = spark.sparkContext.getLocalProperty(_POOL) or _OWN_POOLS

    def run_in_pool(index: int, item: Item) -> Result:
        spark.sparkContext.setLocalProperty(
            _POOL, f"{parent}{index}/" if parent.startswith(_OWN_POOLS) else parent
        )
        return func(item)

    saturates_cluster = row_count >= MAX_SHARD_ROWS.of(spark) * get_parallelism(spark)
    with ThreadPoolExecutor(
        1 if saturates_cluster else MAX_CONCURRENT_CHAINS.of(spark)
    ) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(run_in_pool), *args)
            for args in enumerate(items)
        ]
        return [future.result() for future in futures]
