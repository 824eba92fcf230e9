"""Session helpers: a tuned SparkSession, a shared work folder and checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.sources.paths import delete_path

# Dimension tables (books, scenarios, selection keys) are broadcast only when
# a row count proves them small; above this bound the planner keeps a
# shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "legwise") -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones. Time zone is pinned so that
    naive exchange-local timestamps are never shifted.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``. Only when a local session (a
    laptop or a test) has none is a fresh local folder created and registered
    as the checkpoint folder. On a cluster every executor would write to its
    own disk there, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = local_work_dir(sc.master)
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def local_work_dir(master: str) -> str:
    """A fresh local folder for a local master; an error for any other."""
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
    return tempfile.mkdtemp(prefix="legwise-")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused sub-folder of the work folder for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, small: bool | None = None) -> DataFrame:
    """Hint a broadcast only for a dimension table whose row count is proven small.

    ``small`` is the outcome of an earlier count of the table (or of the
    table it was derived from by projection, filter or distinct); when it
    is None the rows are counted here. A table above ``max_rows`` is
    returned unchanged and the planner (or adaptive execution, from runtime
    sizes) picks a shuffle join instead.
    """
    if small is None:
        small = df.count() <= max_rows
    return F.broadcast(df) if small else df


def rows_at_most(counts: dict[str, int], max_rows: int = BROADCAST_ROW_LIMIT) -> dict[str, bool]:
    return {k: v <= max_rows for k, v in counts.items()}


# Intermediate tables written by this process, for remove_intermediates().
_intermediates: list[str] = []
_written: ContextVar[list[str]] = ContextVar("written", default=_intermediates)


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder of the work folder and read it back.

    Used to cut lineage of a table that several later steps read, so they
    neither recompute it nor depend on lost executors' shuffle files. The files
    also give the planner the table's real size.
    """
    path = new_output_dir(spark, name)
    _written.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate that several branches reuse (see :func:`write_table`)."""
    return write_table(df.sparkSession, df, "step")


def remove_intermediates(spark: SparkSession) -> None:
    """Delete the intermediate tables written so far; results that still read them must be stored before."""
    while _intermediates:
        delete_path(spark, _intermediates.pop())


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it ends, as a job that runs for ever must."""
    own: list[str] = []
    before = _written.set(own)
    try:
        yield
    finally:
        _written.reset(before)
        for path in own:
            delete_path(spark, path)
