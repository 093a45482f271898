"""A versioned Parquet warehouse with all-or-nothing publishing.

Layout under the warehouse root::

    <root>/<table>/<version>-<attempt>/   Parquet files of one write attempt
    <root>/_commits/                      one small JSON record per commit

Every write goes to a fresh attempt folder, so nothing is overwritten, and nothing
is deleted unless :meth:`Warehouse.remove_superseded` is called. A commit record names the folders that become current, possibly
several tables at once, and is appended only after all of them are written;
readers take, for each table, the folder of the newest commit that lists it.
A run that stops before its commit record is therefore invisible, and a
restart simply writes new attempt folders. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.schema import DIMENSION_SCHEMAS

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField(
            "tables",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("path", T.StringType())]
                )
            ),
        ),
    ]
)


class SharedFolderRequiredError(RuntimeError):
    """A cluster session names no folder that all its machines share."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``, made the
    checkpoint folder of the session if it is not already.

    A local session that names none gets a fresh temporary folder. On a cluster
    that would be a folder of one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured:
            if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
                raise SharedFolderRequiredError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            configured = tempfile.mkdtemp(prefix="pricelens-")
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` in the shared folder."""
    return f"{shared_folder(spark)}/pricelens/{name}-{uuid.uuid4().hex[:12]}"


def _missing(e: AnalysisException) -> bool:
    text = str(e)
    return "PATH_NOT_FOUND" in text or "does not exist" in text


class Warehouse:
    """Versioned tables under ``root`` (see the module documentation)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None
        self._made: set[str] = set()

    @property
    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list:
        """All commit records, oldest first (a small list read on the driver).

        The list is read once per object and then kept current by this
        object's own commits; :meth:`reload` reads it again, for a reader
        that follows another writer.
        """
        if self._log is None:
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commit_path)
                self._log = sorted(
                    ((r["sequence"], r["committed_at"], [(t["name"], t["path"]) for t in r["tables"]])
                     for r in log.collect()),
                    key=lambda r: r[0],
                )
            except AnalysisException as e:
                if not _missing(e):
                    raise
                self._log = []
        return [{"sequence": q, "committed_at": at, "tables": [{"name": n, "path": p} for n, p in t]}
                for q, at, t in self._log]

    def reload(self) -> None:
        """Forget the cached commit list, so the next read sees other writers' commits."""
        self._log = None

    def current_paths(self) -> dict[str, str]:
        """Folder of every table's current version."""
        paths: dict[str, str] = {}
        for record in self.commits():
            for t in record["tables"]:
                paths[t["name"]] = t["path"]
        return paths

    def table(self, name: str) -> DataFrame | None:
        """Current version of a table, or None when it was never published."""
        path = self.current_paths().get(name)
        return None if path is None else self.spark.read.parquet(path)

    def tables(self, names) -> dict[str, DataFrame] | None:
        """Current versions of several tables, or None unless all are published."""
        paths = self.current_paths()
        if not all(n in paths for n in names):
            return None
        return {n: self.spark.read.parquet(paths[n]) for n in names}

    def new_path(self, name: str, version: str) -> str:
        """A fresh folder for one write attempt of ``name`` at ``version``."""
        path = f"{self.root}/{name}/{version}-{uuid.uuid4().hex[:12]}"
        self._made.add(path)
        return path

    def remove_superseded(self) -> list[str]:
        """Delete the folders that this object has written and that readers no longer see: replaced
        versions, and what stopped runs left behind. Returns them.

        Folders of other writers stay. The current tables are never touched, so stopping midway
        only leaves something to delete; a query that still reads a replaced version fails.
        """
        self.reload()
        superseded = sorted(self._made - set(self.current_paths().values()))
        for path in superseded:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._made.discard(path)
        return superseded

    def stored(self, name: str) -> DataFrame:
        """All data in storage for a table, whether readers see it or not."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/{name}")

    def write(self, df: DataFrame, name: str, version: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` to a fresh attempt folder (not yet visible) and return it."""
        path = self.new_path(name, version)
        if partition_by:
            # Rows of a partition meet before the write and adaptive execution sizes the
            # tasks, so the number of files follows the data and not the input tasks.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, written: dict[str, str], at: dt.datetime) -> None:
        """Make the written folders current together by appending one commit record."""
        sequence = len(self.commits()) + 1
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.timezone.utc)
        record = (sequence, at, [(n, p) for n, p in written.items()])
        (
            self.spark.createDataFrame([record], _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self._commit_path)
        )
        self._log.append(record)

    def publish(
        self,
        tables: dict[str, DataFrame],
        version: str,
        at: dt.datetime,
        partition_by: dict[str, tuple[str, ...]] | None = None,
        on_written=None,
    ) -> dict[str, DataFrame]:
        """Write every table, then commit them together; return them read back.

        ``on_written(name, path)`` is called after each table is written and
        before the commit, which lets a caller observe (or stop) a run midway.
        """
        written = {}
        for name, df in tables.items():
            written[name] = self.write(df, name, version, (partition_by or {}).get(name, ()))
            if on_written is not None:
                on_written(name, written[name])
        self.commit(written, at)
        return {n: self.spark.read.parquet(p) for n, p in written.items()}


def version_of(run_ts: dt.datetime) -> str:
    """Version label of a run: its UTC timestamp, sortable as text."""
    return "v" + run_ts.strftime("%Y%m%dT%H%M%S")


def save_dimension(dim: DataFrame, warehouse: str | Warehouse, name: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Store a dimension as a typed table (created on first save) and return the
    rows read back from storage. Readers see the old or the new version,
    never a partial one."""
    wh = warehouse if isinstance(warehouse, Warehouse) else Warehouse(dim.sparkSession, warehouse)
    schema = DIMENSION_SCHEMAS[name]
    typed = dim.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    at = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    return wh.publish({name: typed}, version_of(at), at)[name]


# Reference SQL (DuckDB): saving a dimension stores exactly its rows.
SAVE_DIMENSION_SQL = "SELECT * FROM dim_platform_prior"
