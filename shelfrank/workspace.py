"""Where intermediate tables live.

Jobs hand their results to later jobs as Parquet tables.  Those tables cut
the Spark lineage (a lost executor recomputes from the written files, not
from the raw scan) and let Parquet prune columns and push filters for the
readers.  They are written under the shared folder the cluster names in
``spark.checkpoint.dir``; the library never picks a machine-local folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``).  A single-machine
    session (master ``local``) without one gets a fresh folder of its own,
    since there every task already shares the one local disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: the jobs write their intermediate "
                "tables under that shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path`` through Spark's own Hadoop client, and ``path`` in its terms."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()), where


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When a table's file or folder last changed, in milliseconds; None if there is none."""
    files, where = _hadoop(spark, path)
    return files.getFileStatus(where).getModificationTime() if files.exists(where) else None


def claim_name(spark: SparkSession, source: str, target: str) -> bool:
    """Move the folder ``source`` to ``target`` unless that name is taken.

    Of several writers that want one name exactly one gets it, provided that
    the file system renames in one step, as HDFS does.
    """
    sc = spark.sparkContext
    files, where = _hadoop(spark, target)
    files.mkdirs(where.getParent())
    hadoop = sc._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(files.getUri(), sc._jsc.hadoopConfiguration())
    try:
        context.rename(hadoop.Path(source), where, sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError:
        if files.exists(where):
            return False
        raise
    return True


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the jobs run inside the block, then restore them.

    The settings are the session's, so jobs submitted meanwhile from other
    threads of the same session see them too.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_files_released(spark: SparkSession, every: float = 20.0) -> Iterator[None]:
    """Let Spark delete shuffle files that nothing refers to any more while the block runs.

    Spark deletes them when the driver's garbage collector finds their shuffle
    unused, which may take half an hour; an iterative fit would meanwhile keep
    the files of all its iterations on disk.
    """
    done = threading.Event()

    def collect() -> None:
        while not done.wait(every):
            spark.sparkContext._jvm.System.gc()

    collector = threading.Thread(target=collect, daemon=True)
    collector.start()
    try:
        yield
    finally:
        done.set()
        collector.join()


class Stages:
    """Named Parquet tables built at most once per session.

    ``table(name, build)`` runs ``build`` the first time, writes the result
    under a fresh folder of this run and from then on returns a scan of the
    written files.  Folders carry a random suffix, so nothing is ever
    overwritten.  Only ``replace`` and ``drop`` delete, and only folders that
    this object made.  Jobs may be submitted from several threads; a table
    missing when two of them ask for it is still built once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._paths: dict[str, str] = {}
        self._made: set[str] = set()
        self._outdated: set[str] = set()
        self._lock = threading.RLock()

    def names(self) -> list[str]:
        return list(self._paths)

    def path(self, name: str) -> str | None:
        return self._paths.get(name)

    def new_path(self, name: str) -> str:
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        self._made.add(path)
        return path

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        if name not in self._paths:
            with self._lock:
                if name not in self._paths:
                    target = self.new_path(name)
                    writer = build().write.mode("errorifexists").option("compression", "snappy")
                    if partition_by:
                        writer = writer.partitionBy(*partition_by)
                    writer.parquet(target)
                    self._paths[name] = target
        return self.spark.read.parquet(self._paths[name])

    def remember(self, name: str, path: str) -> None:
        """Register a table some job already wrote at ``path``."""
        self._paths[name] = path

    def replace(self, name: str, write: Callable[[str], None]) -> None:
        """Let ``write`` fill a new folder for ``name``, then delete the one that it replaces.

        If writing fails, the present folder stays in use.
        """
        with self._lock:
            target = self.new_path(name)
            self._outdated.add(target)
            write(target)
            self._outdated.remove(target)
            self._outdated.add(self._paths[name])
            self._paths[name] = target
            self._delete_outdated()

    def drop(self, name: str) -> None:
        """Forget ``name`` and delete its folder."""
        with self._lock:
            if name in self._paths:
                self._outdated.add(self._paths.pop(name))
            self._delete_outdated()

    def _delete_outdated(self) -> None:
        """Delete what is no longer in use, remains of failed writes included."""
        for path in self._outdated & self._made:
            files, where = _hadoop(self.spark, path)
            if files.exists(where) and not files.delete(where, True):
                raise OSError(f"could not delete {path}")
            self._outdated.remove(path)
