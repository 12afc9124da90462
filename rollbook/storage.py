"""Shared storage utilities: listing, renaming, and scratch space for intermediate tables."""

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from rollbook.addresses import SETTING_PREFIXES, Address
from rollbook.concurrency import run_concurrently

Materializer = Callable[[DataFrame], DataFrame]

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("tidying", default=None)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a directory."""
    filesystem, path = _resolve(spark, location)
    return filesystem.isDirectory(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    filesystem, path = _resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, path = _resolve(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    filesystem, path = _resolve(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if `target` already exists."""
    filesystem, target_path = _resolve(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark uses."""
    return _resolve(spark, location)[1].toString()


def address(spark: SparkSession, location: str) -> Address:
    """Return an `Address` for use in tasks, with the session's config for that filesystem."""
    scheme, separator, rest = location.partition("://")
    if separator and scheme in SETTING_PREFIXES:
        uri = f"{scheme}://{quote(rest, safe='/:@')}"
    else:
        uri = _resolve(spark, location)[1].toUri().toASCIIString()
    prefix = SETTING_PREFIXES.get(uri.partition(":")[0])
    return Address(
        uri, dict(_hadoop_conf(spark).getPropsWithPrefix(prefix)) if prefix else {}
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may do without the setting. It gets a new temporary folder,
    which is removed when the process ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return posixpath.join(scratch_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory under `parent` and delete it on exit."""
    folder = posixpath.join(parent, f"_work-{uuid.uuid4().hex}")
    filesystem, path = _resolve(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def store(frame: DataFrame, location: str) -> DataFrame:
    """Write `frame` to a new Parquet table and read it back."""
    frame.write.parquet(location)
    return read_materialized(frame, location)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write new Parquet tables concurrently, each to `<folder>/<name>`."""
    writes = [
        partial(store, frame, posixpath.join(folder, name))
        for name, frame in tables.items()
    ]
    if writes:
        run_concurrently(next(iter(tables.values())).sparkSession, *writes)


def read_materialized(frame: DataFrame, location: str) -> DataFrame:
    """Read the Parquet table that `frame` was written to."""
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame under the scratch root so that it survives executor loss.

    A lazy result may read the files at any time, so they are only cleaned up if they were staged
    inside a `tidy` block.
    """
    if (cleanup := _cleanup_stack.get()) is not None:
        return cleanup.enter_context(staged(frame))
    return store(frame, scratch_folder(frame.sparkSession, "stage"))


@contextmanager
def tidy() -> Iterator[None]:
    """Delete all tables staged inside the block on exit.

    Intended for jobs that publish their results. Can also be used as a decorator.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def settled(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a plan to stage its result and delete the intermediate tables it staged.

    Useful for plans whose intermediate tables are larger than their result.
    """

    @wraps(plan)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as cleanup:
            plan_context = copy_context()
            plan_context.run(_cleanup_stack.set, cleanup)
            return stage(plan_context.run(plan, *args, **kwargs))

    return wrapper


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like `stage`, and delete its files on exit."""
    with workspace(frame.sparkSession) as materialize:
        yield materialize(frame)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames like `stage`, and delete the files on exit."""
    with temporary_folder(spark, scratch_root(spark)) as folder:
        yield lambda frame: store(frame, posixpath.join(folder, uuid.uuid4().hex))


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(_hadoop_conf(spark))
    return filesystem, filesystem.makeQualified(path)


def _hadoop_conf(spark: SparkSession):
    """Return the cluster's Hadoop config with session overrides, as used by Spark's readers."""
    return spark._jsparkSession.sessionState().newHadoopConf()
