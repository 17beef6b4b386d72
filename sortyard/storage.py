"""File and folder utilities for any file system that Spark supports.

PySpark has no file system API, so all calls to Hadoop's FileSystem API are isolated in this module.
"""

import tempfile
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_HIDDEN = ("_", ".")
_URIS_PER_TASK = 5_000

_scratch_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)

# Folders created by this process that may become obsolete while it runs.
_owned_folders: set[str] = set()


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.exists(location)


def is_file(
    spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
) -> bool:
    """Return whether ``path`` is a file, applying ``settings`` as Hadoop configuration overrides."""
    file_system, location = _resolve_hadoop_path(spark, path, settings)
    return file_system.isFile(location)


def absolute_path(
    spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    file_system, location = _resolve_hadoop_path(spark, path, settings)
    return file_system.makeQualified(location).toUri().getPath()


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, for readers unaware of Spark's default file system."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(location).toUri().toASCIIString()


def list_entries(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match ``pattern``, excluding hidden entries."""
    file_system, location = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(location):
        return []
    statuses = file_system.listStatus(
        location, _get_jvm_class(spark, "hadoop.fs.GlobFilter")(pattern)
    )
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(statuses)
    if len(paths) == 0:
        return []
    # Py4J round trips are slow, so fetch all paths as a single string: {path,path}.
    listing = _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    names = f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
    return sorted(name for name in names if not name.startswith(_HIDDEN))


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`list_entries` would find anything, without listing the whole folder."""
    file_system, location = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(location):
        return False
    statuses = file_system.listStatusIterator(location)
    while statuses.hasNext():
        if not statuses.next().getPath().getName().startswith(_HIDDEN):
            return True
    return False


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, even empty ones, keeping the list in the JVM."""
    spark = df.sparkSession
    encoder = _get_jvm_class(spark, "spark.sql.Encoders").STRING()
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_rdd = spark._jsc.sc().parallelize(
        uris, 1 + uris.size() // _URIS_PER_TASK, encoder.clsTag()
    )
    jdf = spark._jsparkSession.createDataset(uri_rdd, encoder).toDF()
    return DataFrame(jdf, spark).toDF("uri")


def n_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(location).getLength()


def age_seconds(spark: SparkSession, path: str) -> float:
    """Return the number of seconds since ``path`` was last modified."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return max(
        0.0,
        time.time() - file_system.getFileStatus(location).getModificationTime() / 1000,
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not exist."""
    file_system, location = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(location)


def register_owned_folder(folder: str) -> None:
    """Record that this process created ``folder``, so that :func:`remove_if_owned` may delete it."""
    _owned_folders.add(folder)


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` only if this process registered it with :func:`register_owned_folder`."""
    if folder in _owned_folders:
        file_system, location = _resolve_hadoop_path(spark, folder)
        file_system.delete(location, True)
        _owned_folders.discard(folder)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder that all executors can reach, under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out. The folder is removed at the end of the
    enclosing :func:`scratch_scope`, or else when the application ends.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = join_path(root, f"sortyard-{label}-{uuid.uuid4().hex}")
    file_system, location = _resolve_hadoop_path(spark, folder)
    if cleanup_stack := _scratch_cleanup_stack.get():
        cleanup_stack.callback(_remove_scratch_folder, file_system, location)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _scratch_cleanup_stack.reset, _scratch_cleanup_stack.set(cleanup_stack)
        )
        yield


def _remove_scratch_folder(file_system: JavaObject, location: JavaObject) -> None:
    file_system.delete(location, True)
    file_system.cancelDeleteOnExit(location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
) -> tuple[JavaObject, JavaObject]:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if settings:
        hadoop_conf = _get_jvm_class(spark, "hadoop.conf.Configuration")(hadoop_conf)
        for key, value in settings.items():
            hadoop_conf.set(key, value)
    location = _get_jvm_class(spark, "hadoop.fs.Path")(path)
    return location.getFileSystem(hadoop_conf), location


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.{name}")
