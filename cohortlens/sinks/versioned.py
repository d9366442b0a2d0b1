"""Versioned cohort tables.

A cohort lies under ``<root>/job=<job>/cohort_id=<id>/run_date=<date>/version=<n>``.
Each write takes the next free version, so a rerun adds version 2, 3, ... and
never touches an earlier one.  Rows are first written to a hidden folder beside
the jobs; a finished version is then moved to its place as a whole, so a stopped
run leaves no half version behind.  This is not a lock: one writer per job is
assumed.  Because the path is a Hive-style partition layout, reading ``<root>``
back yields ``job``, ``cohort_id``, ``run_date`` and ``version`` as columns and
prunes on them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOLDERS = ("job", "cohort_id", "run_date")
_NOTHING = "__HIVE_DEFAULT_PARTITION__"  # how partition folders spell an empty or missing value


class VersionExists(FileExistsError):
    """The target version folder already exists."""


class Written(NamedTuple):
    """One version that was written."""

    job: str
    cohort_id: str
    run_date: str
    version: int
    path: str


def safe_part(value) -> str:
    """A value as one path segment; different values give different segments."""
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return quote(str(value), safe="") if value not in (None, "") else _NOTHING


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def existing_versions(spark: SparkSession, folder: str) -> list[int]:
    """Versions already written under one job/cohort/run-date folder."""
    fs, hpath = file_system(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(int(n[8:]) for n in names if n.startswith("version=") and n[8:].isdigit())


def cohort_folder(root: str, job: str, cohort_id, run_date) -> str:
    """The folder holding every version of one job's cohort for one run date."""
    parts = zip(_FOLDERS, (job, cohort_id, run_date))
    return "/".join([root.rstrip("/"), *(f"{name}={safe_part(value)}" for name, value in parts)])


def _publish(spark: SparkSession, staged: str, folder: str, version: int | None = None) -> tuple[str, int]:
    """Move a written folder to its version, the next free one if none is given."""
    version = version or max(existing_versions(spark, folder), default=0) + 1
    fs, source = file_system(spark, staged)
    target = file_system(spark, f"{folder}/version={version}")[1]
    if fs.exists(target):
        raise VersionExists(f"{folder}/version={version}")
    fs.create(file_system(spark, f"{staged}/_SUCCESS")[1], True).close()
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {staged} to {folder}/version={version}")
    return f"{folder}/version={version}", version


def _staging(root: str) -> str:
    return f"{root.rstrip('/')}/_staged-{uuid.uuid4().hex}"


def _refuse(columns: Sequence[str]) -> None:
    clash = {*_FOLDERS, "version"} & set(columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} clash with the folder layout")


def _write_csv(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """One ordered file with a header; text is quoted, so that an empty one differs from null."""
    def cell(name: str, kind: T.DataType) -> Column:
        text = F.col(f"`{name}`").cast("string")
        if isinstance(kind, T.StringType):
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(text, F.lit(""))

    line = F.concat_ws(",", *(cell(f.name, f.dataType) for f in df.schema.fields))
    one = df.repartition(1)
    rows = (one.sortWithinPartitions(*order) if order else one).select(F.monotonically_increasing_id().alias("at"), line.alias("value"))
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    first = df.sparkSession.createDataFrame([(-1, header)], "at long, value string")
    first.union(rows).repartition(1).sortWithinPartitions("at").select("value").write.text(path)


def write_cohort_versioned(df: DataFrame, root: str, job: str, cohort_id, run_date, fmt: str = "parquet",
                           order: Sequence[Column] = (), version: int | None = None) -> tuple[str, int]:
    """Write ``df`` as the next version, or as ``version``; returns ``(path, version)``.

    A version that is already there is refused with ``VersionExists``.  ``order``
    sorts the rows, over several files by their names.  ``fmt`` ``csv`` writes one
    file of comma-separated text with a header, which spreadsheets open and
    ``read_cohort_versions`` reads back unchanged.  Columns named ``job``,
    ``cohort_id``, ``run_date`` or ``version`` are refused.
    """
    _refuse(df.columns)
    spark, folder, staged = df.sparkSession, cohort_folder(root, job, cohort_id, run_date), _staging(root)
    if version in existing_versions(spark, folder):
        raise VersionExists(f"{folder}/version={version}")
    if fmt == "csv":
        _write_csv(df, staged, order)
    else:
        (df.orderBy(*order) if order else df).write.format(fmt).save(staged)
    return _publish(spark, staged, folder, version)


def write_groups_versioned(df: DataFrame, root: str, job_col: str | None = None, job: str | None = None,
                           cohort_col: str = "cohort", run_date_col: str | None = None, run_date=None,
                           order: Sequence[Column] = ()) -> list[Written]:
    """Write each (job, cohort, run date) group of a tagged frame as its own next version, in one pass.

    Batches tag rows by ``job_col``; weekly backfills by a week column used as
    ``run_date_col``.  ``order`` sorts the rows of each group.  The tags are not
    repeated inside the files.  All groups are finished before the first one is
    moved to its place.
    """
    if (job_col is None) == (job is None):
        raise ValueError("give exactly one of job_col and job")
    if (run_date_col is None) == (run_date is None):
        raise ValueError("give exactly one of run_date_col and run_date")
    body = [c for c in df.columns if c not in (job_col, run_date_col)]
    _refuse(body)
    tags = [F.col(job_col) if job_col else F.lit(job), F.col(cohort_col),
            F.col(run_date_col) if run_date_col else F.lit(safe_part(run_date))]
    spark, staged = df.sparkSession, _staging(root)
    tagged = df.select("*", *(t.cast("string").alias(f"__{name}") for t, name in zip(tags, _FOLDERS)))
    (tagged.orderBy(*(f"__{name}" for name in _FOLDERS), *order)
     .select(*body, *(F.col(f"__{name}").alias(name) for name in _FOLDERS))
     .write.partitionBy(*_FOLDERS).parquet(staged))
    written = []
    fs, top = file_system(spark, staged)
    for status in fs.globStatus(file_system(spark, staged + "".join(f"/{name}=*" for name in _FOLDERS))[1]) or []:
        leaf = status.getPath()
        names = [leaf.getParent().getParent().getName(), leaf.getParent().getName(), leaf.getName()]
        values = [unquote(name.split("=", 1)[1]) for name in names]
        values = ["" if v == _NOTHING else v for v in values]
        path, version = _publish(spark, f"{staged}/{'/'.join(names)}", cohort_folder(root, *values))
        written.append(Written(*values, version, path))
    fs.delete(top, True)
    return sorted(written)


def read_written(spark: SparkSession, root: str, written: Sequence[Written], like: DataFrame,
                 job_col: str | None = None, run_date_col: str | None = None) -> DataFrame:
    """The rows of ``write_groups_versioned``, with the columns of ``like``, the frame that was written."""
    tags = {c: name for c, name in ((job_col, "job"), (run_date_col, "run_date")) if c}
    kinds = {f.name: f.dataType for f in like.schema.fields}
    if not written:
        return spark.createDataFrame([], like.schema)
    inside = T.StructType([f for f in like.schema.fields if f.name not in tags]
                          + [T.StructField(name, kinds[c]) for c, name in tags.items()])
    rows = spark.read.schema(inside).option("basePath", root).parquet(*(w.path for w in written))
    return rows.select(*(F.col(tags.get(c, c)).alias(c) for c in like.columns))


def complete_versions(spark: SparkSession, root: str, job: str) -> list[str]:
    """Folders of a job's versions whose write finished (they hold ``_SUCCESS``)."""
    folder = f"{root.rstrip('/')}/job={safe_part(job)}"
    fs, hpath = file_system(spark, folder)
    if not fs.exists(hpath):
        return []
    found = fs.globStatus(file_system(spark, f"{folder}/cohort_id=*/run_date=*/version=*")[1])
    paths = [s.getPath().toString() for s in found]
    return sorted(p for p in paths if fs.exists(file_system(spark, f"{p}/_SUCCESS")[1]))


def read_cohort_versions(spark: SparkSession, root: str, job: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Every completely written version of a job's cohorts, with ``cohort_id``, ``run_date`` and ``version`` columns.

    ``fmt`` is the format they were written in.  ``csv`` needs the ``schema`` and
    adds ``position``, the row's place in its file from 1.
    """
    folder = f"{root.rstrip('/')}/job={safe_part(job)}"
    paths = complete_versions(spark, root, job)
    if not paths:
        raise FileNotFoundError(f"no complete cohort versions under {folder}")
    if fmt != "csv":
        reader = spark.read.option("basePath", folder)
        return (reader.schema(schema) if schema is not None else reader).format(fmt).load(paths)
    if schema is None:
        raise ValueError("csv needs a schema")
    empty = uuid.uuid4().hex  # stands for quoted empty text while reading
    out = None
    for path in paths:
        rows = spark.read.schema(schema).csv(path, header=True, multiLine=True, lineSep="\n", escape='"', emptyValue=empty)
        rows = rows.select((F.monotonically_increasing_id() + 1).alias("position"), *(
            F.when(F.col(f"`{f.name}`") == empty, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in rows.schema.fields))
        tags = [unquote(part.split("=", 1)[1]) for part in path.split("/")[-3:]]
        rows = rows.withColumns(
            {"cohort_id": F.lit(tags[0]), "run_date": F.lit(tags[1]), "version": F.lit(int(tags[2]))})
        out = rows if out is None else out.unionByName(rows)
    return out
