"""Session helpers: settings the jobs expect and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are written for. Timestamps in the feeds carry no time
# zone; pinning the session to UTC keeps date and hour arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerforge") -> SparkSession:
    """Create a session with the recommended settings (tests and local runs)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh private folder; a cluster session without the
    setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="ledgerforge-ckpt-")
        sc.setCheckpointDir(local_dir)
        return sc.getCheckpointDir() or local_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a shared folder (HDFS, S3, ...)")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerforge/{purpose}-{uuid.uuid4().hex[:12]}"


def run_steps(spark: SparkSession, steps: Mapping[str, Callable[[], object]],
              after: Mapping[str, list[str]] | None = None, at_once: int = 4) -> dict[str, object]:
    """Run steps of a load, a few at once, and return what each one gives.

    One small write leaves most of a cluster idle, so the next ones start
    beside it. ``after`` names the steps that a step waits for; they come
    before it in ``steps``. If a step fails, no further one starts and the
    failure is raised.
    """
    begun: dict[str, Future] = {}

    def run(name: str) -> object:
        for earlier in (after or {}).get(name, []):
            if earlier in begun:
                begun[earlier].result()
        return steps[name]()

    with ThreadPoolExecutor(at_once) as pool:
        for name in steps:
            begun[name] = pool.submit(inheritable_thread_target(spark)(run), name)
        try:
            for future in as_completed(begun.values()):
                future.result()
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
    return {name: future.result() for name, future in begun.items()}
