"""Writing results: partitioned tables, guarded replacement, metric history and reports.

Writers take their destination as an argument and only ever replace or append
inside it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions import round_half_even, sanitize_column_name


def land(df: DataFrame, path: str, by: str = "season") -> DataFrame:
    """Write ``df`` to the new folder ``path`` as Parquet partitioned by ``by`` and read it back.

    Rows of a partition go to as many tasks as its size asks for, so files are neither tiny nor
    huge.  What reads the result starts from the files and can skip partitions.
    """
    df.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def land_partitions(df: DataFrame, path: str, by: str = "season") -> DataFrame:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for; returns the table.

    Partitions that ``df`` lacks stay as they are.  Each one is replaced at once by a version
    folder of its own, so readers see it whole, and older versions stay for those who still read
    them.
    """
    spark, new = df.sparkSession, f"{path.rstrip('/')}/writing-{uuid.uuid4().hex}"
    df.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(new)
    for part in children(spark, new):
        name = part.rsplit("/", 1)[1]
        if name.startswith(f"{by}="):
            while not move(spark, part, f"{path.rstrip('/')}/{name}/v={_newest(spark, f'{path}/{name}') + 1:012d}"):
                pass
    return landed(spark, path, df.schema, by)


def landed(spark: SparkSession, path: str, schema: StructType, by: str = "season") -> DataFrame:
    """The newest version of every partition of the table at ``path``."""
    parts = [x for x in children(spark, path) if x.rsplit("/", 1)[1].startswith(f"{by}=")]
    newest = [f"{x}/v={_newest(spark, x):012d}" for x in parts]
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*newest).select(*schema.names)


def _newest(spark: SparkSession, folder: str) -> int:
    return max((int(x.rsplit("/v=", 1)[1]) for x in children(spark, folder) if "/v=" in x), default=0)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target``; False if that is taken.

    File systems with atomic renames (HDFS, POSIX) let one of several writers have the name.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    new.getFileSystem(conf).mkdirs(new.getParent())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(old.getFileSystem(conf).getUri(), conf).rename(old, new, no_options)
    except Py4JJavaError:
        if path_exists(spark, target):
            return False
        raise
    return True


_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header to the new folder ``path``.

    Texts may hold commas, quotes, line breaks and outer white space.  NULL and empty text are
    both empty cells.
    """
    df.write.options(**_CSV, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What ``write_csv`` wrote, with the types of ``schema``; empty cells are NULL."""
    return spark.read.options(**_CSV, multiLine=True).schema(schema).csv(path)


def _status(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and what it says of it, or None where there is nothing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.getFileStatus(p) if fs.exists(p) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path)[1] is not None


def is_file(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)[1]
    return status is not None and status.isFile()


def children(spark: SparkSession, path: str) -> list[str]:
    """The files and folders in ``path``; none if there is no such folder."""
    fs, status = _status(spark, path)
    return [x.getPath().toString() for x in fs.listStatus(status.getPath())] if status else []


def versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Completed versions of the table at ``path``, oldest first."""
    return sorted((int(x.rsplit("/v=", 1)[1]), x) for x in children(spark, path)
                  if "/v=" in x and path_exists(spark, f"{x}/_SUCCESS"))


def current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None before the first."""
    done = versions(spark, path)
    return spark.read.parquet(done[-1][1]) if done else None


def add_version(df: DataFrame, path: str, number: int) -> bool:
    """Store ``df`` as version ``number`` of the table at ``path``; False if another writer was first.

    The rows are written beside the versions and renamed when complete, so a write that breaks off
    never becomes a version.
    """
    written = f"{path.rstrip('/')}/writing-{uuid.uuid4().hex}"
    df.write.parquet(written)
    return move(df.sparkSession, written, f"{path.rstrip('/')}/v={number:012d}")


def replace_if_nonempty(df: DataFrame, path: str) -> int:
    """Make ``df`` the newest version of the table at ``path``; returns the rows written.

    An input without rows leaves the table as it is.  Earlier versions stay for whoever still
    reads them.  Of two writers at once, the later one replaces the other's version.
    """
    if df.isEmpty():
        return 0
    obs = Observation("rows")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    while not add_version(observed, path, next_version(df.sparkSession, path)):
        observed = df
    return obs.get["n"]


def next_version(spark: SparkSession, path: str) -> int:
    done = versions(spark, path)
    return done[-1][0] + 1 if done else 1


def merge_rows(new: DataFrame, path: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Store ``merge(stored rows, new)`` as the next version of the table at ``path`` and return it.

    If another writer adds a version meanwhile, the merge is done again with that one's rows, so
    neither loses any.  Before the first version nothing is stored.
    """
    spark = new.sparkSession
    while True:
        number = next_version(spark, path)
        stored = current_version(spark, path)
        if add_version(merge(new.limit(0) if stored is None else stored, new), path, number):
            return spark.read.parquet(f"{path.rstrip('/')}/v={number:012d}")


def replaced_table(rows: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` after ``rows``, if there are any, have replaced it."""
    replace_if_nonempty(rows, path)
    table = current_version(rows.sparkSession, path)
    return rows if table is None else table


def sanitized(df: DataFrame) -> DataFrame:
    """Rename columns to warehouse-safe names; two columns mapping to one name is an error."""
    names = [sanitize_column_name(c) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both sanitise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


@dataclass
class LoadStatus:
    table_name: str
    rows: int
    status: str


def table_load(spark: SparkSession, sources: dict[str, str], warehouse: str) -> list[LoadStatus]:
    """Load each source Parquet path into ``warehouse/<table>`` under sanitised column names.

    A missing or empty source is skipped and the table already in the warehouse kept.
    """
    out = []
    for table, path in sources.items():
        try:
            df = spark.read.parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                out.append(LoadStatus(table, 0, "skipped"))
                continue
            raise
        n = replace_if_nonempty(sanitized(df), f"{warehouse.rstrip('/')}/{table}")
        out.append(LoadStatus(table, n, "loaded" if n > 0 else "skipped"))
    return out


def history_append(metrics: DataFrame, path: str) -> DataFrame:
    """Append rows (run_date, run_timestamp, metric, value) to the history at ``path`` and return it.

    A metric that the history already has for a run is left out, so a repeated append changes
    nothing.
    """
    spark = metrics.sparkSession
    if path_exists(spark, path):
        metrics = metrics.join(spark.read.parquet(path).select("run_timestamp", "metric"), ["run_timestamp", "metric"], "left_anti")
    metrics.select("run_date", "run_timestamp", "metric", "value").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def metrics_upsert(old: DataFrame, new: DataFrame, keys: list[str], value: str = "value",
                   digits: int = 4) -> DataFrame:
    """Merge metric rows by key: new rows replace old ones, values rounded to ``digits``."""
    kept = old.join(new.select(*keys), keys, "left_anti")
    merged = kept.unionByName(new)
    return merged.withColumn(value, round_half_even(value, digits))


def json_report(df: DataFrame, path: str) -> None:
    """Write a (possibly nested) report as JSON lines, replacing ``path``."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json_report(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)
