"""Scratch storage for intermediate results, kept in the cluster's shared folder so they survive executor loss.

An operator that returns a lazy DataFrame cannot delete the scratch tables it depends on. The caller that materializes
the result takes ownership of them with `releasing_scratch`. Tables with no owner are deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyvault.errors import JobError
from tallyvault.session import default_settings
from tallyvault.sources.files import Location, TemporaryFolder

# Shuffle files are no longer needed once the table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_owner: ContextVar[ExitStack | None] = ContextVar(
    "owner of new scratch folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise JobError("set spark.checkpoint.dir to a folder that all executors share")


class ScratchSpace(TemporaryFolder):
    """A private folder for the intermediate tables of one unit of work."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, shared_folder(spark), "tallyvault")
        if (owner := _scratch_owner.get()) is not None:
            owner.push(self)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and read it back, truncating its lineage."""
        path = f"{self}/{uuid4().hex}"
        with default_settings(self.spark, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete every `ScratchSpace` this thread created in the block, except those owned by a nested block."""
    with ExitStack() as cleanup_stack:
        token = _scratch_owner.set(cleanup_stack)
        try:
            yield
        finally:
            _scratch_owner.reset(token)


def run_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each result, and return the last one.

    A stage's intermediate tables and its input are deleted as soon as it writes its result or fails, so the shared
    folder never holds more than two results.
    """
    spark = df.sparkSession
    with ExitStack() as cleanup_stack:
        for stage in stages:
            with cleanup_stack.pop_all():
                result_scratch = cleanup_stack.enter_context(ScratchSpace(spark))
                with releasing_scratch():
                    df = result_scratch.store(stage(df))
        cleanup_stack.pop_all()
    return df


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output folder: `output_dir` if given, otherwise a scratch folder that outlives the job."""
    return ScratchSpace(spark) if output_dir is None else Location(spark, output_dir)
