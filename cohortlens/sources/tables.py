"""Source tables of the weekly cohort job and their declared schemas.

Each table is stored as Parquet under one base folder (``<base>/<name>.parquet``),
or registered in the catalog.  Reading checks the stored schema against the
declared one while the plan is built, so a wrong type or a missing column
fails before any task runs; only the declared columns are read, and the
parquet scan receives the pruned schema and any pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


_TYPES = {
    "string": T.StringType(), "date": T.DateType(), "double": T.DoubleType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "timestamp_ntz": T.TimestampNTZType(),
    "map<string,string>": T.MapType(T.StringType(), T.StringType()),
}


def _schema(columns: str) -> T.StructType:
    """``"name type, name type"`` with the simple types used by the source tables."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Declared schemas of the source tables (column names and Spark types).
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "metric_facts": _schema(
        "expert_id string, metric string, icp_client string, site string, date date, "
        "numerator double, denominator double"),
    "pay_calendar": _schema("event_date timestamp_ntz"),
    "call_segments": _schema(
        "reservation_id string, interaction_id string, answering_id string, "
        "interaction_routing_key string, direction string, disposition_action string, "
        "event_date_cst date, segstart timestamp_ntz, segstop timestamp_ntz, "
        "interaction_tm_sec bigint, wrap_tm_sec bigint"),
    "outbound_links": _schema(
        "inbound_reservation_id string, outbound_reservation_id string, "
        "inbound_interaction_routing_key string, originating_id string, disposition_action string, "
        "event_date_cst date, outbound_segment_start timestamp_ntz, interaction_time_outbound bigint, "
        "wrap_time_outbound bigint, abn_time_outbound bigint"),
    "routing_dim": _schema(
        "routingrulekey string, startdate date, enddate date, language string, business_unit string, "
        "client string, subclient string, type string, sales_enabled string"),
    "call_tags": _schema(
        "reservation_id string, expert_id string, client string, business_unit string, "
        "recording_link string, segstop timestamp_ntz"),
    "transfers": _schema(
        "reservation_id string, interaction_id string, event_date_cst date, "
        "outdial_segstart timestamp_ntz, outdial_type string, disposition string, dialed_number string"),
    "behavior_events": _schema("feed string, ingest_date string, payload map<string,string>"),
    "sales_funnel": _schema(
        "feed string, reservation_id string, opportunity_flg int, ai_offer_count int, enroll_count int, "
        "interaction_channel string, business_unit string, product_group string, event_date_cst date"),
    "override_lines": _schema(
        "interaction_id string, interaction_line_id string, created_by string, "
        "created_date timestamp_ntz, override int, fmip_flag int"),
    "override_staging": _schema(
        "interaction_line_id string, expert_id string, client string, business_unit string, segdate date"),
    "roster": _schema("expert_id string, win_auth string, hire_dt date, term_dt date"),
}


def _check(stored: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def scan_table(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """Read a Parquet table, check it against ``schema`` and keep those columns.

    Every stored row comes out once with its values unchanged.
    """
    df = spark.read.parquet(path)
    _check(df.schema, schema, name)
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``<base>/<name>.parquet`` with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    return scan_table(spark, f"{base.rstrip('/')}/{name}.parquet", TABLE_SCHEMAS[name], name)


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read source table ``name`` from a catalog database, checked against its declared schema.

    Catalog tables keep their file listing and statistics in the metastore, so
    reading a large partitioned table does not list its files on every read.
    """
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    df = spark.table(f"{database}.{name}")
    _check(df.schema, TABLE_SCHEMAS[name], name)
    return df.select(*[f.name for f in TABLE_SCHEMAS[name].fields])


class Tables:
    """Lazy accessor for the source tables of one folder (or one catalog database).

    Each table is read once per accessor; later accesses return the same
    frame, so branches of one plan share one scan definition.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, database: str | None = None):
        if (base is None) == (database is None):
            raise ValueError("give exactly one of base and database")
        self.spark = spark
        self.base = base
        self.database = database
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            if self.database is not None:
                self._frames[name] = read_catalog_table(self.spark, self.database, name)
            else:
                self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]
