"""The enriched-article store: an append-only log of write batches on shared storage.

Layout under the store root::

    claims/<id>                an empty file: the batch id is taken
    log/batch-<id>[-<tag>]/    one folder per write batch (Parquet, LOG_SCHEMA plus
                               any extra enrichment columns)
    snapshot/v-<id>/           a compacted view
    covered/v-<id>/            names of the batch folders that the snapshot holds

A folder counts only once its `_SUCCESS` marker exists, so readers never see a
half-written batch or snapshot. Each writer claims its batch id by creating a file
that must not exist yet, so two writers never share one. A batch may carry a
tag (for example a stream's epoch) so a replay of the same work is recognised
and skipped. Readers take the newest committed snapshot plus every committed
batch it does not list, however late that batch came, which gives the same view as the full log.

The current view holds, per _id and field, the latest value any write supplied
(writes ordered by written_at, then batch_id; null means "not supplied"). Each
field is resolved with `max_by(value, order)` where the order is null for rows
that did not supply the field, so the view is one grouped aggregation that
pre-aggregates map-side.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.schema import LOG_SCHEMA, STORE_FIELD_NAMES, STORE_FIELDS

_BATCH = re.compile(r"^batch-(\d{20})(?:-(.+))?$")
_SNAPSHOT = re.compile(r"^v-(\d{20})$")
VIEW_COLUMNS = ["_id", *STORE_FIELD_NAMES, "last_written_at"]


def _key(name: str) -> str:
    return f"order__{name}"


class Files:
    """Directory listing and markers through the Hadoop FileSystem of the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def is_file(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def create_new(self, path: str) -> bool:
        """Create an empty file; False when it exists already."""
        fs, p = self._path(path)
        return bool(fs.createNewFile(p))

    def names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def subdirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class Store:
    """An enriched-article store rooted at `root` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark)

    # --- listing ----------------------------------------------------------------
    def _committed(self, sub: str, pattern: re.Pattern) -> list[tuple[int, str | None, str]]:
        out = []
        base = f"{self.root}/{sub}"
        for name in self._files.subdirs(base):
            m = pattern.match(name)
            if m and self._files.exists(f"{base}/{name}/_SUCCESS"):
                tag = m.group(2) if m.re is _BATCH else None
                out.append((int(m.group(1)), tag, f"{base}/{name}"))
        return sorted(out, key=lambda b: (b[0], b[1] or ""))

    def batches(self) -> list[tuple[int, str | None, str]]:
        """Committed log batches as (batch_id, tag, path), oldest first."""
        return self._committed("log", _BATCH)

    def snapshots(self) -> list[tuple[int, str | None, str]]:
        return self._committed("snapshot", _SNAPSHOT)

    def claim_batch_id(self, least: int = 1) -> int:
        """Take the next free batch id, at least `least`, for this writer alone."""
        taken = [int(n) for n in self._files.names(f"{self.root}/claims") if n.isdigit()]
        taken += [b for b, _, _ in self.batches()] + [v for v, _, _ in self.snapshots()]
        bid = max([least - 1, *taken]) + 1
        while not self._files.create_new(f"{self.root}/claims/{bid:020d}"):
            bid += 1
        return bid

    def batch_for_tag(self, tag: str) -> tuple[int, str] | None:
        for b, t, path in self.batches():
            if t == tag:
                return b, path
        return None

    # --- reading ----------------------------------------------------------------
    def _read(self, paths: list[str], schema=LOG_SCHEMA) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def log(self, only: set[str] | None = None) -> DataFrame:
        """Committed log rows, of all batch folders or those named."""
        return self._read([p for _, _, p in self.batches() if only is None or p.rpartition("/")[2] in only])

    def _covered(self, version: int) -> frozenset[str]:
        return frozenset(r["name"] for r in self.spark.read.parquet(f"{self.root}/covered/v-{version:020d}").collect())

    def batch_rows(self, paths: list[str], columns: list[str]) -> DataFrame:
        """Rows of the given batch folders, with all the columns they were written with."""
        if not paths:
            raise ValueError("no batch folders given")
        return self.spark.read.parquet(*paths).select(*columns)

    def cells(self) -> DataFrame:
        return self.cells_of({p.rpartition("/")[2] for _, _, p in self.batches()})

    def cells_of(self, names: set[str]) -> DataFrame:
        """Every supplied field value with its order, from the snapshot and the batches it lacks."""
        snaps = self.snapshots()
        covered, snap_path = (self._covered(snaps[-1][0]), snaps[-1][2]) if snaps else (frozenset(), None)
        order = F.struct(F.col("written_at"), F.col("batch_id"))
        log_cells = self.log(only=names - covered).select(
            "_id",
            F.col("written_at").alias("last_written_at"),
            *[F.col(n) for n in STORE_FIELD_NAMES],
            *[F.when(F.col(n).isNotNull(), order).alias(_key(n)) for n in STORE_FIELD_NAMES],
        )
        if snap_path is None:
            return log_cells
        snap = self.spark.read.parquet(snap_path).select(*log_cells.columns)
        return snap.unionByName(log_cells)

    def view(self) -> DataFrame:
        """Current state per _id: latest supplied value per field, and last_written_at."""
        return current_view_of_cells(self.cells())

    def ids(self) -> DataFrame:
        """Distinct ids the store holds (snapshot and log)."""
        return self.cells().select("_id").distinct()

    # --- writing ----------------------------------------------------------------
    def append(
        self,
        rows: DataFrame,
        tag: str | None = None,
        written_at: _dt.datetime | None = None,
    ) -> tuple[int, str]:
        """Write `rows` as one new batch and return (batch_id, folder).

        `rows` must hold _id and may hold any of the store fields plus extra
        columns, which are kept in the batch files. When `tag` names a batch that
        is already committed, nothing is written and that batch is returned, so a
        replayed micro-batch or retried job writes nothing twice. Without a given
        `written_at` the batch is later than every write the store holds, whatever
        the clocks of their writers said.
        """
        if tag is not None:
            done = self.batch_for_tag(tag)
            if done is not None:
                return done
        bid = self.claim_batch_id()
        when = F.lit(written_at or _dt.datetime.now(_dt.timezone.utc))
        if written_at is None:
            newest = self.cells().agg(F.unix_micros(F.max("last_written_at")).alias("t")).first()["t"]
            if newest is not None:
                when = F.greatest(when, F.timestamp_micros(F.lit(newest + 1)))
        present = set(rows.columns)
        fields = [
            (F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in STORE_FIELDS
        ]
        extra = [c for c in rows.columns if c not in {"_id", "batch_id", "written_at", *STORE_FIELD_NAMES}]
        out = rows.select(
            F.col("_id"), F.lit(bid).cast("bigint").alias("batch_id"), when.alias("written_at"), *fields, *extra
        )
        name = f"batch-{bid:020d}" + (f"-{tag}" if tag else "")
        path = f"{self.root}/log/{name}"
        out.write.mode("overwrite").parquet(path)
        return bid, path

    def import_log(self, log_rows: DataFrame) -> tuple[int, str]:
        """Adopt an existing append log (LOG_SCHEMA rows with their own batch ids).

        The rows keep their batch_id and written_at; the folder's number is at least
        the largest batch id it holds, so later batches sort after it.
        """
        top = log_rows.agg(F.max("batch_id")).first()[0] or 0
        bid = self.claim_batch_id(int(top))
        path = f"{self.root}/log/batch-{bid:020d}-import"
        log_rows.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]).write.mode("overwrite").parquet(path)
        return bid, path

    def compact(self) -> int:
        """Write the current view as a new snapshot version; returns the version id.

        The snapshot keeps each field's order key, so batches appended later still
        merge exactly as they would with the full log. Readers switch to it only
        once its marker is committed; older versions and log folders stay readable.
        """
        names = {p.rpartition("/")[2] for _, _, p in self.batches()}
        snaps = self.snapshots()
        if snaps and names <= self._covered(snaps[-1][0]) or not names:
            return snaps[-1][0] if snaps else 0
        # what is read is fixed first, so a batch that commits meanwhile stays outside
        merged = merge_cells(self.cells_of(names))
        version = self.claim_batch_id()
        listed = self.spark.createDataFrame([(n,) for n in sorted(names)], "name string")
        listed.coalesce(1).write.parquet(f"{self.root}/covered/v-{version:020d}")
        merged.write.parquet(f"{self.root}/snapshot/v-{version:020d}")
        return version


def merge_cells(cells: DataFrame) -> DataFrame:
    """Per _id, each field's winning value and order key, and the last write time."""
    aggs = []
    for n in STORE_FIELD_NAMES:
        aggs.append(F.max_by(n, _key(n)).alias(n))
        aggs.append(F.max(_key(n)).alias(_key(n)))
    return cells.groupBy("_id").agg(F.max("last_written_at").alias("last_written_at"), *aggs)


def current_view_of_cells(cells: DataFrame) -> DataFrame:
    return merge_cells(cells).select(*VIEW_COLUMNS)


def current_view(log_rows: DataFrame) -> DataFrame:
    """The current view of a plain append log (rows in LOG_SCHEMA)."""
    order = F.struct(F.col("written_at"), F.col("batch_id"))
    cells = log_rows.select(
        "_id",
        F.col("written_at").alias("last_written_at"),
        *[F.col(n) for n in STORE_FIELD_NAMES],
        *[F.when(F.col(n).isNotNull(), order).alias(_key(n)) for n in STORE_FIELD_NAMES],
    )
    return current_view_of_cells(cells)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an append log at `path`; a path that does not exist gives an empty log.

    Only a missing path is treated as empty: any other failure (permissions, a
    corrupt file) propagates, since reading it as empty would reprocess everything.
    """
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def processed_ids(log_rows: DataFrame) -> DataFrame:
    """Distinct ids present in a log."""
    return log_rows.select("_id").distinct()
