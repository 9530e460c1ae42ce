"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.runtime.files import ManagedFolder
from plumbline.runtime.limits import session_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default, Parquet first checks the page size after 100 rows. Megabyte-sized rows then produce
# huge pages, and the executor's pooled codecs retain off-heap buffers of that size indefinitely.
_SMALL_PAGE_OPTIONS = {"parquet.page.size.row.check.min": 1}

_SCOPE: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    root = ManagedFolder(spark, f"file:{tempfile.gettempdir()}", "plumbline")
    root.remove_at_exit()
    sc.setCheckpointDir(root.path)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so iterative ML estimators can truncate lineage."""
    root = get_checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder, deleted when its `scratch_scope` or the application exits."""
    return _create_folder(spark, prefix).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so they do not accumulate."""
    folders: list[ManagedFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage, freezes partition-dependent values and allows downstream column
    pruning. Pass `schema` to read the table back as different types with the same storage layout.
    """
    return _store(
        rows, _create_folder(rows.sparkSession, "table"), schema or rows.schema
    )


def materialize_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn`, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_fn())


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files on query completion instead of waiting for
    garbage collection. Useful for a sequence of large steps that each materialize their result.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP_SETTING, True)


class IteratedTable:
    """A scratch table rebuilt from its previous version each iteration; only the latest is kept."""

    def __init__(self):
        self._folder: ManagedFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _create_folder(
            rows.sparkSession, "table"
        )
        materialized_df = _store(rows, self._folder, rows.schema)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _create_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_checkpoint_root(spark), prefix)
    folder.remove_at_exit()
    if (scope := _SCOPE.get()) is not None:
        scope.append(folder)
    return folder


def _store(rows: DataFrame, folder: ManagedFolder, schema: StructType) -> DataFrame:
    rows.write.mode("append").options(**_SMALL_PAGE_OPTIONS).parquet(folder.path)
    return rows.sparkSession.read.schema(schema).parquet(folder.path)
