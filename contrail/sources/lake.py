"""A versioned lake of plain Parquet tables.

Layout, with no log or manifest beyond Spark's own commit marker:

* ``<root>/<table>/version=N/`` holds the complete state of a table after one
  write, optionally partitioned below that (``year=Y/month=M/``).
* A version counts only when its directory holds ``_SUCCESS``, which Spark's
  committer writes last; a directory without it is a failed write.
* The current state is the highest committed version. A new write always goes
  to one above the highest directory present, so a job never overwrites the
  version it is reading.
* A partitioned version may rewrite only some partitions. Its
  ``_partitions.json`` manifest then maps every partition directory
  (``year=Y/month=M``) to the version whose directory holds its files, so
  untouched partitions are shared with earlier versions instead of copied.
  The manifest is written before the data and the commit marker after it.
* A version may also add rows to partitions as a further layer over those of
  earlier versions. Its ``_layers.json`` then lists the versions that hold each
  such partition and the key whose rows a later layer replaces. Readers apply
  the replacement, so that adding a layer never rewrites the rows below it.

Paths go through the Hadoop FileSystem API, so any Hadoop-compatible store
(HDFS, object stores, local disk) works the same.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_DIR = re.compile(r"^version=(\d+)$")
SUCCESS_MARKER = "_SUCCESS"
MANIFEST = "_partitions.json"
LAYERS = "_layers.json"


@functools.lru_cache(maxsize=1)
def _path_class(jvm):
    """Finding a class by its package takes several calls to the JVM, so it is done once."""
    return jvm.org.apache.hadoop.fs.Path


class FileSystem:
    """Thin access to the Hadoop FileSystem of a path, through Spark's JVM."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return _path_class(self._jvm)(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))]

    def list_files(self, path: str, recursive: bool = True) -> list[tuple[str, int]]:
        """(path, size) of every file below ``path``."""
        if not self.exists(path):
            return []
        it = self._fs(path).listFiles(self._path(path), recursive)
        out = []
        while it.hasNext():
            status = it.next()
            out.append((status.getPath().toString(), int(status.getLen())))
        return out

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-directories of ``path``."""
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))
                if s.isDirectory()]

    def set_time(self, path: str, seconds: float) -> None:
        """Set the modification time, in seconds since 1970."""
        self._fs(path).setTimes(self._path(path), int(seconds * 1000), -1)

    def delete(self, path: str) -> bool:
        return bool(self._fs(path).delete(self._path(path), True))

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs(path).create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Write ``text`` to ``path`` so readers see the old text or the new, never a part.

        The text is written to a hidden sibling, which is then renamed over the
        target with overwrite: a single atomic rename on HDFS and local disks. A
        crash before the rename leaves the earlier record in place.
        """
        jvm = self._jvm
        fs = self._fs(path)
        target = fs.makeQualified(self._path(path))
        staged = jvm.org.apache.hadoop.fs.Path(
            target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
        self.write_text(staged.toString(), text)
        try:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(),
                                                                         self._conf)
            rename = jvm.org.apache.hadoop.fs.Options.Rename
            options = self.spark.sparkContext._gateway.new_array(rename, 1)
            options[0] = rename.OVERWRITE
            context.rename(staged, target, options)
        finally:
            if fs.exists(staged):
                fs.delete(staged, False)

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


@dataclass
class Layers:
    """How a version is put together from the rows of several ones."""

    partitions: dict[str, list[int]]  # every partition directory and the versions that hold rows of it
    order: list[int]  # all of these versions; rows of a later one replace those of an earlier one
    key: str | None = None  # ... that have the same non-null value here


@dataclass
class VersionedTable:
    """One table of the lake: a folder of ``version=N`` snapshots."""

    spark: SparkSession
    path: str

    @property
    def fs(self) -> FileSystem:
        return FileSystem(self.spark)

    def version_path(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def all_version_dirs(self) -> list[int]:
        """Every ``version=N`` directory, committed or not."""
        found = (VERSION_DIR.match(n) for n in self.fs.list_names(self.path))
        return sorted(int(m.group(1)) for m in found if m)

    def versions(self) -> list[int]:
        """Committed versions, in ascending order."""
        return [v for v in self.all_version_dirs() if self.is_committed(v)]

    def is_committed(self, version: int) -> bool:
        return self.fs.exists(f"{self.version_path(version)}/{SUCCESS_MARKER}")

    def latest_version(self) -> int | None:
        return next(filter(self.is_committed, reversed(self.all_version_dirs())), None)

    def exists(self) -> bool:
        return self.latest_version() is not None

    def next_version(self) -> int:
        dirs = self.all_version_dirs()
        return dirs[-1] + 1 if dirs else 0

    def write(self, df: DataFrame, partition_by: list[str] | None = None,
              max_records_per_file: int | None = None) -> int:
        """Write ``df`` as the next version and return its number.

        A partitioned write of no rows leaves no file to carry the schema, so
        an empty schema-only file is added at the version root in that case.
        """
        version = self.next_version()
        target = self.version_path(version)
        writer = df.write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer.partitionBy(*partition_by).parquet(target)
            if not any("=" in n for n in self.fs.list_names(target)):
                self.fs.delete(f"{target}/{SUCCESS_MARKER}")
                df.limit(0).write.mode("append").parquet(target)
        else:
            writer.parquet(target)
        _remember(target)
        return version

    def write_partitions(self, df: DataFrame, partition_by: list[str], base: int,
                         replaced: list[str], removed: Sequence[str] = ()) -> int:
        """Write the next version by replacing some partitions of version ``base``.

        ``replaced`` names the partition directories (``year=Y/month=M``) that
        ``df`` rewrites whole; every row of ``df`` must fall in one of them, and each
        must get a row. ``removed`` names those that the new version no longer has.
        The other partitions of ``base`` are shared, not copied: the new
        version's manifest points them at the directories already holding
        them. The manifest goes in first and Spark's commit marker last, so a
        stopped write leaves an uncommitted directory that readers ignore.
        """
        before = self.layers(base)
        held = {p: v for p, v in before.partitions.items() if p not in {*replaced, *removed}}
        if not held and not replaced:
            return self.write(df, partition_by=partition_by)
        version = self.next_version()
        target = self.version_path(version)
        held.update({p: [version] for p in replaced})
        fs = self.fs
        fs.mkdirs(target)
        _remember(target)
        self._write_manifest(version, Layers(held, [*before.order, version], before.key))
        df.write.mode("append").partitionBy(*partition_by).parquet(target)
        if not fs.exists(f"{target}/{SUCCESS_MARKER}"):
            fs.write_text(f"{target}/{SUCCESS_MARKER}", "")
        return version

    def _write_manifest(self, version: int, layers: Layers) -> None:
        fs, target = self.fs, self.version_path(version)
        newest = {p: max(held) for p, held in sorted(layers.partitions.items())}
        fs.write_text(f"{target}/{MANIFEST}", json.dumps(newest))
        several = {p: held for p, held in layers.partitions.items() if len(held) > 1}
        used = {v for held in layers.partitions.values() for v in held}
        order = [v for v in layers.order if v in used]
        if several or order != sorted(order):
            fs.write_text(f"{target}/{LAYERS}", json.dumps({"partitions": several, "order": order, "key": layers.key}))

    def write_layers(self, df: DataFrame, partition_by: list[str], count: int = 1) -> list[int]:
        """Store the rows of the next ``count`` versions in one job, without committing them.

        ``__layer`` (0, 1, ...) tells which of them a row belongs to; one layer needs no such column.
        """
        first = self.next_version()
        versions = list(range(first, first + count))
        numbered = df.withColumn("version", F.lit(first) + (F.col("__layer") if count > 1 else F.lit(0)))
        for version in versions:
            _remember(self.version_path(version))
        # Many small files: all cores write them, and tasks put them in place, where nobody reads them yet.
        (numbered.drop("__layer").repartition("version", *partition_by)
         .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .mode("append").partitionBy("version", *partition_by).parquet(self.path))
        return versions

    def commit_layer(self, version: int, below: Layers, key: str, newer: int | None = None) -> Layers:
        """Commit a version stored by ``write_layers`` as a layer over ``below``; returns what it is made of.

        With ``newer``, the layer goes below that one instead of on top.
        """
        partitions = dict(below.partitions)
        for p in _leaf_partitions(self.fs, self.version_path(version)):
            partitions[p] = [*partitions.get(p, []), version]
        at = len(below.order) if newer is None else below.order.index(newer)
        layers = Layers(partitions, [*below.order[:at], version, *below.order[at:]], key)
        self._write_manifest(version, layers)
        self.fs.write_text(f"{self.version_path(version)}/{SUCCESS_MARKER}", "")
        return layers

    def layers(self, version: int) -> Layers:
        """What a version is made of; without further layers, each partition has one version."""
        partitions = {p: [v] for p, v in self.partition_map(version).items()}
        text = self.fs.read_text(f"{self.version_path(version)}/{LAYERS}")
        if not text:
            return Layers(partitions, sorted({v for held in partitions.values() for v in held}))
        found = json.loads(text)
        return Layers({**partitions, **found["partitions"]}, found["order"], found["key"])

    def manifest(self, version: int) -> dict[str, int] | None:
        """The partitions of a version that shares some, each with the newest version holding it, else None."""
        text = self.fs.read_text(f"{self.version_path(version)}/{MANIFEST}")
        return {p: int(v) for p, v in json.loads(text).items()} if text else None

    def partition_map(self, version: int) -> dict[str, int]:
        """Every partition directory of a version and the version whose directory holds it."""
        found = self.manifest(version)
        if found is not None:
            return found
        return {p: version for p in _leaf_partitions(self.fs, self.version_path(version))}

    def data_dirs(self, version: int) -> list[str]:
        """Directories holding a version's files: its own, or its manifest's partitions."""
        found = self.manifest(version)
        if found is None:
            return [self.version_path(version)]
        return [f"{self.version_path(v)}/{p}" for p, held in sorted(self.layers(version).partitions.items()) for v in held]

    def shared_versions(self) -> dict[int, set[int]]:
        """For every committed version the other ones whose partitions it reads."""
        return {v: {*self.layers(v).order} - {v} if self.manifest(v) is not None else set() for v in self.versions()}

    def referenced_versions(self) -> set[int]:
        """Versions holding partitions that another committed version still reads."""
        return set().union(*self.shared_versions().values())

    def read(self, version: int | None = None, within: str = "") -> tuple[DataFrame, int]:
        """The rows of ``version`` (the latest committed when None) and its number.

        A filter on partitions whose directories lie ``within`` one (``year=Y``) can name it, so that
        the layers of others are not even planned.
        """
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"table {self.path} has no committed version")
        elif not self.is_committed(version):
            raise FileNotFoundError(f"table {self.path} has no committed version {version}")
        found = self.manifest(version)
        if found is None:
            target = self.version_path(version)
            return self.spark.read.option("basePath", target).parquet(target), version
        # Partition paths below the table root: ``version`` reads as one more
        # partition column, dropped here; filters on the others still prune.
        layers = self.layers(version)
        every = sorted(layers.partitions.items())
        chosen = [(p, held) for p, held in every if f"{p}/".startswith(f"{within}/")] if within else every
        single = [f"{self.version_path(held[0])}/{p}" for p, held in chosen or every if len(held) == 1]
        several = [f"{self.version_path(v)}/{p}" for p, held in chosen or every if len(held) > 1 for v in held]
        reader = self.spark.read.option("basePath", self.path)
        parts = [reader.parquet(*single).drop("version")] if single else []
        if several:
            parts.append(_top_rows(reader.parquet(*several), layers))
        return functools.reduce(DataFrame.unionByName, parts), version


def _top_rows(rows: DataFrame, layers: Layers) -> DataFrame:
    """For each key the rows of the last layer that holds it, and all rows without a key."""
    columns = [c for c in rows.columns if c != "version"]
    if layers.order == sorted(layers.order):
        placed = rows.withColumn("__place", F.col("version"))
    else:
        places = rows.sparkSession.createDataFrame(list(map(list, zip(layers.order, range(len(layers.order)), strict=True))), "version int, __place int")
        placed = rows.join(F.broadcast(places), "version")
    # A key lies in one partition, so filters on partitions reach the scan. Rows without one are spread.
    partition_columns = [part.split("=", 1)[0] for part in next(iter(layers.partitions)).split("/")]
    placed = placed.withColumn("__spread", F.when(F.col(layers.key).isNull(), F.xxhash64(*columns)))
    last = F.max("__place").over(Window.partitionBy(*partition_columns, layers.key, "__spread"))
    return (placed.withColumn("__last", last)
            .filter(F.col(layers.key).isNull() | (F.col("__place") == F.col("__last"))).select(*columns))


def _leaf_partitions(fs: FileSystem, root: str, prefix: str = "") -> list[str]:
    """Partition directories (``a=1/b=2``) below ``root``, deepest level only."""
    found = []
    for name in fs.list_dirs(f"{root}/{prefix}" if prefix else root):
        if "=" not in name or name.startswith(("_", ".")):
            continue
        rel = f"{prefix}{name}"
        deeper = _leaf_partitions(fs, root, f"{rel}/")
        found.extend(deeper or [rel])
    return found


class Lake:
    """A root folder holding named versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")


# Table names used by the flight jobs.
SILVER = "silver/flights"
GOLD_AGGREGATES = "gold/aggregates"
GOLD_FEATURES = "gold/features"
QUARANTINE = "quarantine/keyless_flights"
RUNS = "ml/runs"


# Version directories written by this process; only these may be vacuumed.
_CREATED_VERSION_DIRS: set[str] = set()


def _remember(path: str) -> None:
    _CREATED_VERSION_DIRS.add(path.rstrip("/"))


def created_here(path: str) -> bool:
    return path.rstrip("/") in _CREATED_VERSION_DIRS


LISTING_SCHEMA = ("file_path string, table_path string, version bigint, partition_dir string, "
                  "size_bytes bigint, row_count bigint, modified_at timestamp")


def listing(spark: SparkSession, table_paths: list[str]) -> DataFrame:
    """A file listing of versioned tables, in the shape the retention reports read.

    Listing goes through the Hadoop FileSystem API on the driver (file
    metadata only, no content); ``row_count`` is left null because counting
    would open every file.
    """
    import datetime as _dt

    fs = FileSystem(spark)
    rows = []
    for table in table_paths:
        table = table.rstrip("/")
        for name in fs.list_names(table):
            m = VERSION_DIR.match(name)
            if not m:
                continue
            version_dir = f"{table}/{name}"
            it = fs._fs(version_dir).listFiles(fs._path(version_dir), True)
            while it.hasNext():
                st = it.next()
                path = st.getPath().toString()
                rel = path.split(f"/{name}/", 1)[-1]
                parts = [p for p in rel.split("/")[:-1] if "=" in p]
                modified = _dt.datetime.fromtimestamp(st.getModificationTime() / 1000,
                                                      tz=_dt.timezone.utc)
                rows.append((path, table, int(m.group(1)), "/".join(parts) or None,
                             int(st.getLen()), None, modified))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def reserve_version_dir(table: VersionedTable, version: int) -> str:
    """Create an empty ``version=N`` directory for files written by other means.

    The directory counts as made by this process, so vacuum may remove it.
    """
    path = table.version_path(version)
    jfs = table.fs
    jfs._fs(path).mkdirs(jfs._path(path))
    _remember(path)
    return path


def delete_version_dirs(spark: SparkSession, version_dirs: list[str]) -> list[str]:
    """Delete version directories made by this process; returns those removed.

    What the versions of a table share is read once, not again for each directory.
    """
    fs = FileSystem(spark)
    removed, shared = [], {}
    for d in version_dirs:
        table_dir, name = d.rstrip("/").rsplit("/", 1)
        m = VERSION_DIR.match(name)
        if not (created_here(d) and m):
            continue
        # A directory still holding partitions of a newer version is kept whole.
        if table_dir not in shared:
            shared[table_dir] = VersionedTable(spark, table_dir).shared_versions()
        version = int(m.group(1))
        if any(version in read for read in shared[table_dir].values()):
            continue
        fs.delete(d)
        shared[table_dir].pop(version, None)
        removed.append(d)
    return removed
