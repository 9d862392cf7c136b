"""Reading source tables and keeping writable table versions.

Parquet files cannot be changed in place, so every table the job rewrites
(a source after a purge, staging after a cleanup, the run log after a merge)
is kept as a sequence of immutable versions under one folder::

    <root>/<table>/_version=000001/               first committed version
    <root>/<table>/_version=000002/day=2024-05-01/   part of the next one
    <root>/<table>/_version=000002/_kept          folders it takes over from earlier ones

A version holds its own files and the folders of earlier ones that ``_kept``
lists, so that adding rows, or replacing single partitions, leaves all other
files as they are.  It counts once ``_SUCCESS`` is there; readers always see the
latest committed one, so a failed write never becomes visible.  A table may also
start from a read-only *base* location (for example a table owned by another
system); the first rewrite then lands in the store and the base is never touched.

Earlier versions stay readable for audits and retries, unless ``remove_superseded``
is called.  That deletes only folders which the same store wrote before.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SUCCESS, _KEPT, _PARTITIONED, _VERSION = "_SUCCESS", "_kept", "_partitioned", "_version"
#: Name of the partition folder that holds rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every "
                           "executor can reach")
    return root.rstrip("/")


def check_columns(schema: StructType, declared: StructType, required: list[str], what: str) -> None:
    """Fail unless each required column exists with its declared type."""
    have = {f.name: f.dataType for f in schema.fields}
    want = {f.name: f.dataType for f in declared.fields}
    for name in required:
        if name not in have:
            raise ValueError(f"{what}: column {name!r} is missing")
        if have[name] != want[name]:
            raise ValueError(f"{what}: column {name!r} is {have[name].simpleString()}, "
                             f"declared {want[name].simpleString()}")


def scan_table(spark: SparkSession, path: str, schema: StructType,
               key: str | None = None, time_col: str | None = None) -> DataFrame:
    """Read a table under its declared schema, checking key and time columns.

    The file schema is read from metadata only; the scan itself applies the
    declared schema, so columns come back in declared order and types.
    """
    required = [c for c in (key, time_col) if c]
    if required:
        check_columns(spark.read.parquet(path).schema, schema, required, path)
    return spark.read.schema(schema).parquet(path)


def rename_folder(spark: SparkSession, old: str, new: str) -> None:
    source, fs = _fs(spark, old)
    if not fs.rename(source, _fs(spark, new)[0]):
        raise OSError(f"{old} can't be renamed to {new}")


def _write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    target, fs = _fs(spark, path)
    out = fs.create(target, False)
    try:
        out.write(bytearray("".join(f"{x}\n" for x in lines).encode()))
    finally:
        out.close()


def _read_lines(spark: SparkSession, path: str) -> list[str]:
    source, fs = _fs(spark, path)
    stream = fs.open(source)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")[:-1]
    finally:
        stream.close()


class OwnFolders:
    """Folders that were made in this run, the only ones that may be removed."""

    def __init__(self, spark: SparkSession):
        self.spark, self._made = spark, set()

    def new(self, path: str) -> str:
        """Take note of ``path``, which is about to be made; it must not exist."""
        if path_exists(self.spark, path):
            raise FileExistsError(path)
        self._made.add(path)
        return path

    def __contains__(self, path: str) -> bool:
        return any(path == made or path.startswith(f"{made}/") for made in self._made)

    def rename(self, old: str, new: str) -> None:
        rename_folder(self.spark, old, new)
        if old in self._made:
            self._made.remove(old)
            self._made.add(new)

    def remove(self, path: str) -> bool:
        """Remove a folder if it was made in this run; returns whether it was."""
        if path not in self:
            return False
        target, fs = _fs(self.spark, path)
        fs.delete(target, True)
        return True


class TableStore:
    """A folder of versioned Parquet tables (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str, bases: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self.own = OwnFolders(spark)

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """The folders of all committed versions, oldest first."""
        return [d for d in list_dirs(self.spark, self._dir(name))
                if d.startswith(f"{_VERSION}=") and path_exists(self.spark, f"{self._dir(name)}/{d}/{_SUCCESS}")]

    def _written_in(self, name: str, version: str) -> list[str]:
        """The folders with rows that one version wrote: itself, or its partitions."""
        parts = [d for d in list_dirs(self.spark, f"{self._dir(name)}/{version}") if "=" in d]
        if parts or path_exists(self.spark, f"{self._dir(name)}/{version}/{_PARTITIONED}"):
            return [f"{version}/{d}" for d in parts]
        return [version]

    def folders(self, name: str) -> list[str]:
        """The folders, below the table's own, that hold the rows of its latest version."""
        versions = self.versions(name)
        if not versions:
            return []
        kept = f"{self._dir(name)}/{versions[-1]}/{_KEPT}"
        earlier = _read_lines(self.spark, kept) if path_exists(self.spark, kept) else []
        return earlier + self._written_in(name, versions[-1])

    def is_partitioned(self, name: str, column: str) -> bool:
        """Whether every folder of the table holds a single value of ``column``."""
        return bool(self.versions(name)) and all(partition_value(f, column)[0] for f in self.folders(name))

    def exists(self, name: str) -> bool:
        return bool(self.versions(name)) or (name in self.bases and path_exists(self.spark, self.bases[name]))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if not self.versions(name):
            if name not in self.bases:
                raise FileNotFoundError(f"table {name!r} has no location")
            rows = reader.parquet(self.bases[name])
        elif folders := self.folders(name):
            rows = reader.option("basePath", self._dir(name)).parquet(*[f"{self._dir(name)}/{f}" for f in folders])
        elif schema is None:
            raise ValueError(f"table {name!r} has no rows left; read it with a schema")
        else:
            return self.spark.createDataFrame([], schema)
        return rows.drop(_VERSION) if schema is None else rows.select(*schema.fieldNames())

    def columns(self, name: str) -> list[str]:
        """The stored columns, from one of the table's folders, as there may be thousands."""
        folders = self.folders(name)
        if not folders:
            return self.read(name).columns
        one = self.spark.read.option("basePath", self._dir(name)).parquet(f"{self._dir(name)}/{folders[0]}")
        return [c for c in one.columns if c != _VERSION]

    def _commit(self, name: str, rows: DataFrame | None, partition_by: list[str] | None, kept: list[str]) -> str:
        """Write the next version: ``rows``, if any, beside the ``kept`` folders of earlier ones."""
        taken = [int(d.split("=")[1]) for d in list_dirs(self.spark, self._dir(name)) if d.startswith(f"{_VERSION}=")]
        path = self.own.new(f"{self._dir(name)}/{_VERSION}={max(taken, default=0) + 1:06d}")
        if kept:
            _write_lines(self.spark, f"{path}/{_KEPT}", kept)
        if partition_by or rows is None:
            _write_lines(self.spark, f"{path}/{_PARTITIONED}", partition_by or [])
        if rows is None:
            _write_lines(self.spark, f"{path}/{_SUCCESS}", [])
            return path
        w = rows.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Commit ``df`` as the next version of ``name`` and return its path.

        Rows of a partition are brought together first, or each task would write a file to each partition.
        """
        return self._commit(name, df.hint("rebalance", *partition_by) if partition_by else df, partition_by, [])

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Commit a version that adds the rows of ``df`` to the latest one.

        A table that only has a read-only base gets a first version holding a
        copy of the base.
        """
        if not self.versions(name) and self.exists(name):
            self.write(name, self.read(name, df.schema), partition_by)
        return self._commit(name, df, partition_by, self.folders(name))

    def replace_partitions(self, name: str, column: str, values: Iterable, rows: DataFrame | None = None) -> str:
        """Commit a version in which ``rows`` take the place of the partitions with ``values`` of ``column``.

        Files of all other partitions stay as they are.  Without ``rows``, the partitions are dropped.
        """
        gone = {None if v is None else str(v) for v in values}
        kept = []
        for folder in self.folders(name):
            partitioned, value = partition_value(folder, column)
            if not partitioned:
                raise ValueError(f"table {name!r} is not partitioned by {column!r}")
            if value not in gone:
                kept.append(folder)
        return self._commit(name, rows, [column] if rows is not None else None, kept)

    def remove_superseded(self, name: str) -> list[str]:
        """Delete the folders that the latest version has replaced, as far as this store wrote them.

        Returns those left, which an earlier run wrote; their owner may remove them.
        """
        live, left = set(self.folders(name)), []
        for version in self.versions(name)[:-1]:
            old = [f for f in self._written_in(name, version) if f not in live]
            whole = not any(f.split("/")[0] == version for f in live)
            left += [f for f in ([version] if whole else old) if not self.own.remove(f"{self._dir(name)}/{f}")]
        return left


def partition_value(folder: str, column: str) -> tuple[bool, str | None]:
    """Whether a folder is a partition by ``column``, and its value as text."""
    name, _, value = folder.rsplit("/", 1)[-1].partition("=")
    return name == column, None if value == NO_VALUE else unquote(value)
