"""A warehouse is a folder of Parquet tables, one sub-path `<name>.parquet` each.

A table may be a single Parquet file (as delivered snapshots are) or a folder
written by Spark, partitioned by date for the sales and summary tables. Any
Hadoop-compatible file system works, so the same code runs on a laptop and on
object storage.

A table that is replaced as a whole goes into a new folder, `<name>.versions/<number>`.
The file _SUCCESS, which Spark writes last, makes it the current one, so a run that
stops at any moment leaves a complete table: the old one or the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import schemas


# Bound on rows per written file, so a large day is split over several files.
MAX_RECORDS_PER_FILE = 5_000_000


def by_partition(df: DataFrame, column: str, spread_by: str | None = None) -> DataFrame:
    """Cluster rows by their storage partition before a partitioned write.

    Without `spread_by`, the rebalance hint lets adaptive execution size the
    tasks at run time: small days share a task, so a day is written as few
    files instead of one file per task and day, and a day larger than the
    advisory partition size is split over several tasks.

    With `spread_by` (a near-unique column), rows are range-partitioned by
    (partition column, spread_by) over the session's shuffle partitions: each
    task writes a contiguous run of days in parallel and a large day spans
    several tasks. The range bounds come from a sample of the input, so this
    suits inputs that are cheap to read twice, such as a stored table.
    """
    if spread_by is None:
        return df.hint("rebalance", column)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(column), F.col(spread_by))


class Warehouse:
    """Typed access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        """Where the table's current rows are: its newest complete version, or where it was delivered."""
        complete = [v for v in self._versions(name) if self._exists(f"{v}/_SUCCESS")]
        return complete[-1] if complete else f"{self.root}/{name}.parquet"

    def _at(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _fs_path(self, name: str):
        return self._at(self.path(name))

    def _exists(self, path: str) -> bool:
        p, fs = self._at(path)
        return bool(fs.exists(p))

    def _versions(self, name: str) -> list[str]:
        """The table's version folders, complete or not, oldest first."""
        root = f"{self.root}/{name}.versions"
        if not self._exists(root):
            return []
        p, fs = self._at(root)
        return [f"{root}/{n}" for n in sorted(f.getPath().getName() for f in fs.listStatus(p))]

    def table_for_dates(self, name: str, dates: list) -> DataFrame:
        """The rows of a date-partitioned table for the given dates only.

        The dates filter the partition column, so Spark reads only the folders
        of those dates; a table stored as a single file is filtered by its
        statistics.
        """
        return self.table(name).where(F.col(schemas.PARTITION_COLUMN[name]).isin(sorted(set(dates))))

    def exists(self, name: str) -> bool:
        p, fs = self._fs_path(name)
        return bool(fs.exists(p))

    def is_folder(self, name: str) -> bool:
        """True if the table is a folder of part files, not a single file."""
        p, fs = self._fs_path(name)
        return bool(fs.getFileStatus(p).isDirectory())

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with its fixed schema; columns come back in schema order."""
        schema = schema or schemas.TABLES[name]
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def write(
        self, name: str, df: DataFrame, mode: str = "append", dynamic: bool = False, spread_by: str | None = None, count_rows: bool = False
    ) -> int | None:
        """Write rows into a table, laid out by its partition column if it has one.

        `dynamic=True` with `mode="overwrite"` replaces only the partitions
        present in `df`; every other partition survives the write. With
        `count_rows`, the rows written are counted on the write itself (an
        observed metric, no second pass) and returned.

        A table that was delivered in another layout is first brought into this one.
        """
        self._bring_into_layout(name)
        return self._save(self.path(name), name, df, mode, dynamic, spread_by, count_rows)

    def _bring_into_layout(self, name: str) -> None:
        """A single file can't be added to, and of a folder with date folders Spark reads nothing else.
        So a table stored otherwise becomes a new version in the layout of this class."""
        path = self.path(name)
        if not self._exists(path):
            return
        p, fs = self._at(path)
        plain = [f for f in fs.listStatus(p) if f.isFile() and f.getLen() and not f.getPath().getName().startswith(("_", "."))]
        if fs.getFileStatus(p).isFile() or (plain and name in schemas.PARTITION_COLUMN):
            self.replace(name, Warehouse.table(self, name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Make `df`, which may be read from the table itself, the table's rows: all or nothing.

        Older versions stay where they are until `drop_replaced`."""
        before = self._versions(name)
        number = int(before[-1].rsplit("/", 1)[1]) + 1 if before else 1
        path = f"{self.root}/{name}.versions/{number:06d}"
        self._made.add(path)
        self._save(path, name, df, "errorifexists")

    def drop_replaced(self, name: str) -> list[str]:
        """Delete the replaced versions that this object wrote, and return the other places
        where older rows of the table remain. Those are their owner's to delete."""
        current = self.path(name)
        older = [v for v in [f"{self.root}/{name}.parquet", *self._versions(name)] if v != current and self._exists(v)]
        for path in [v for v in older if v in self._made]:
            p, fs = self._at(path)
            fs.delete(p, True)
            self._made.remove(path)
            older.remove(path)
        return older

    def replace_days(self, name: str, df: DataFrame, days: list) -> None:
        """Make `df` the table's rows of the given dates; other dates aren't touched.

        `df` may be read from the table itself. A date without rows in `df` becomes empty.
        The new rows are written aside first, so that a run that stops in the middle is
        completed by `finish_replacing`, which every later call does before anything else."""
        self._bring_into_layout(name)
        self.finish_replacing(name)
        aside = f"{self.root}/{name}.changes/{uuid.uuid4().hex}"
        part = schemas.PARTITION_COLUMN[name]
        self._made.add(aside)
        # Laid out by date only when they are put in place, so that they are shuffled for it once.
        df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{aside}/rows")
        self.spark.createDataFrame([(d,) for d in days], f"{part} date").coalesce(1).write.parquet(f"{aside}/days")
        self._apply(name, aside)
        p, fs = self._at(aside)
        fs.delete(p, True)
        self._made.remove(aside)

    def finish_replacing(self, name: str) -> None:
        """Complete replacements of dates that an earlier run had written aside when it stopped."""
        root = f"{self.root}/{name}.changes"
        if not self._exists(root):
            return
        p, fs = self._at(root)
        for aside in sorted(f"{root}/{f.getPath().getName()}" for f in fs.listStatus(p)):
            if self._exists(f"{aside}/days/_SUCCESS") and not self._exists(f"{aside}/applied"):
                self._apply(name, aside)
                done, _ = self._at(f"{aside}/applied")
                fs.createNewFile(done)

    def _apply(self, name: str, aside: str) -> None:
        part = schemas.PARTITION_COLUMN[name]
        rows = self.spark.read.schema(schemas.TABLES[name]).parquet(f"{aside}/rows").select(*schemas.TABLES[name].fieldNames())
        path = self.path(name)
        emptied = self.spark.read.parquet(f"{aside}/days").join(rows.select(part), part, "left_anti")
        for row in emptied.collect():
            if self._exists(f"{path}/{part}={row[0]}"):
                rows.limit(0).drop(part).write.mode("overwrite").parquet(f"{path}/{part}={row[0]}")
        self._save(path, name, rows, "overwrite", dynamic=True)

    def _save(
        self, path: str, name: str, df: DataFrame, mode: str, dynamic: bool = False, spread_by: str | None = None, count_rows: bool = False
    ) -> int | None:
        part = schemas.PARTITION_COLUMN.get(name)
        if part is not None and name in schemas.ONE_ROW_PER_PARTITION:
            # One row per day: hashing by the day spreads the files over all
            # tasks and no day can be large.
            df = df.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), F.col(part))
        elif part is not None:
            df = by_partition(df, part, spread_by)
        obs = None
        if count_rows:
            obs = Observation(f"written_{uuid.uuid4().hex}")
            df = df.observe(obs, F.count(F.lit(1)).alias("n"))
        writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if part is not None:
            writer = writer.partitionBy(part)
            if dynamic:
                writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)
        return int(obs.get["n"]) if obs is not None else None

    def create_if_absent(self, name: str) -> bool:
        """Create an empty table with the fixed schema if it does not exist.
        Returns True when it was created; an existing table is left alone."""
        if self.exists(name):
            return False
        schema = schemas.TABLES[name]
        empty = self.spark.createDataFrame([], schema)
        self.write(name, empty, mode="errorifexists")
        return True


class LayeredWarehouse(Warehouse):
    """A warehouse whose writes leave the tables of another one untouched.

    Reads give the other's rows and those written here; a table with one row
    per day gives the row written here where both have the day. So a run can
    be tried on stored tables of any size without copying them.
    """

    def __init__(self, base: Warehouse, root: str):
        super().__init__(base.spark, root)
        self.base = base
        self._replaced: dict[str, list | None] = {}  # dates, or None for all rows

    def exists(self, name: str) -> bool:
        return super().exists(name) or self.base.exists(name)

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        if not super().exists(name):
            return self.base.table(name, schema)
        own = super().table(name, schema)
        if not self.base.exists(name) or self._replaced.get(name, []) is None:
            return own
        stored = self.base.table(name, schema)
        if days := self._replaced.get(name):
            stored = stored.where(~F.col(schemas.PARTITION_COLUMN[name]).isin(days))
        if name in schemas.ONE_ROW_PER_PARTITION:
            day = schemas.PARTITION_COLUMN[name]
            stored = stored.join(own.select(day), day, "left_anti").select(*own.columns)
        return stored.union(own)

    def replace(self, name: str, df: DataFrame) -> None:
        super().replace(name, df)
        self._replaced[name] = None

    def replace_days(self, name: str, df: DataFrame, days: list) -> None:
        super().replace_days(name, df, days)
        if self._replaced.get(name, []) is not None:
            self._replaced[name] = sorted({*self._replaced.get(name, []), *days})


def distinct_dates(df: DataFrame, column: str) -> list:
    """The distinct non-NULL dates of a column, sorted.

    The result is bounded by the calendar days the rows cover (a few
    thousand at most), not by the number of rows, so it may reach the driver;
    jobs use it to prune date-partitioned tables to the days they touch.
    """
    rows = df.select(F.col(column).alias("d")).where(F.col("d").isNotNull()).distinct().collect()
    return sorted(r.d for r in rows)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Jobs that must materialise tables of their own write them below it, and
    `DataFrame.checkpoint()` writes there. In local mode, when nothing is
    configured, a fresh local folder is used.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse scratch space")
        import tempfile

        root = tempfile.mkdtemp(prefix="tillflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, never used folder name below the shared scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def fresh_warehouse(spark: SparkSession, prefix: str = "warehouse") -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, prefix))


def layered_warehouse(spark: SparkSession, folder: str) -> LayeredWarehouse:
    """The tables of `folder`, with a new folder below the scratch root for what is written."""
    return LayeredWarehouse(Warehouse(spark, folder), fresh_folder(spark, "warehouse"))
