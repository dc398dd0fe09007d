"""Readers and writers of the city tables."""

from __future__ import annotations

import re
import uuid
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.session import matching_paths

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

# Ticket columns as they arrive in the yearly files, with the declared types.
RAW_TICKET_BIGINT_COLUMNS = ["summons_number", "violation_code", "street_code1", "street_code2", "street_code3"]
RAW_TICKET_STRING_COLUMNS = [
    "plate_id", "registration_state", "plate_type", "issue_date", "vehicle_body_type", "vehicle_make",
    "issuing_agency", "vehicle_expiration_date", "violation_location", "violation_precinct", "issuer_precinct",
    "issuer_code", "issuer_command", "issuer_squad", "violation_time", "time_first_observed", "violation_county",
    "violation_in_front_of_or_opposite", "house_number", "street_name", "intersecting_street",
    "date_first_observed", "law_section", "sub_division", "violation_legal_code", "days_parking_in_effect",
    "from_hours_in_effect", "to_hours_in_effect", "vehicle_color", "unregistered_vehicle", "vehicle_year",
    "meter_number", "feet_from_curb", "violation_post_code", "violation_description",
    "no_standing_or_stopping_violation", "hydrant_violation", "double_parking_violation",
]

RAW_TICKET_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in RAW_TICKET_BIGINT_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in RAW_TICKET_STRING_COLUMNS]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (`<folder>/<name>.parquet`)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, hive_partitioning: bool = True) -> DataFrame:
    """A Parquet file, folder or glob; `key=value` folders become columns unless hive_partitioning is off."""
    if hive_partitioning:
        return spark.read.parquet(path)
    # Files found by a recursive lookup are read without the folders' values.
    return spark.read.option("recursiveFileLookup", True).parquet(path)


def normalized_header(name: str) -> str:
    """Header spelling used to bind columns: lower case, runs of spaces and
    punctuation as one underscore (`Street Name` binds to `street_name`)."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_typed_csv(spark: SparkSession, glob: str, schema: T.StructType | None = None, all_strings: bool = False):
    """CSV files with a header, columns bound by header name.

    Files are grouped by their header line first; each group is read with its
    own header and its columns are matched to the declared schema by
    normalised name, so files with reordered or differently spelled headers
    still land in the right columns. Columns a file lacks are null; values
    that do not fit the declared type are null. A `source_file` column names
    each row's file.
    """
    groups = header_groups(spark, glob).collect()
    parts = []
    for g in groups:
        df = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(list(g["files"]))
        df = df.select(*[F.col(f"`{c}`").alias(normalized_header(c)) for c in df.columns], F.col("_metadata.file_name").alias("source_file"))
        if schema is not None:
            cols = set(df.columns)
            typed = [
                (F.col(f.name) if all_strings else F.col(f.name).try_cast(f.dataType)).alias(f.name)
                if f.name in cols else F.lit(None).cast("string" if all_strings else f.dataType).alias(f.name)
                for f in schema.fields
            ]
            df = df.select(*typed, "source_file")
        parts.append(df)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_raw_ticket_csv(spark: SparkSession, glob: str) -> DataFrame:
    """Yearly raw ticket CSV files with the declared ticket schema and a
    `source_file` column naming each row's file."""
    return read_typed_csv(spark, glob, RAW_TICKET_SCHEMA)


def read_fixed_width(spark: SparkSession, path: str, colspecs: dict[str, tuple[int, int]], column: str = "value"):
    """Slice fixed-width text lines into trimmed columns.

    `colspecs` maps a name to a zero-based, end-excluded (start, end) range.
    """
    df = spark.read.text(path) if isinstance(path, str) else path
    return df.select(
        *[F.trim(F.substring(F.col(column), start + 1, end - start)).alias(name) for name, (start, end) in colspecs.items()]
    )


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", partition_by=None, mode: str = "errorifexists",
                  target_file_mb: int | None = None) -> str:
    """Write a table as compressed Parquet. An existing path is an error unless `mode` says otherwise.

    With `target_file_mb`, rows are rebalanced into partitions of about that
    size (an AQE advisory size), so files are neither tiny nor huge whatever
    the input partitioning.
    """
    out = df
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark = df.sparkSession
    previous = spark.conf.get(conf_key, None)
    if target_file_mb:
        spark.conf.set(conf_key, f"{target_file_mb}m")
        keys = list(partition_by) if partition_by else []
        out = out.hint("rebalance", *keys) if keys else out.hint("rebalance")
    writer = out.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    finally:
        if target_file_mb:
            if previous is None:
                spark.conf.unset(conf_key)
            else:
                spark.conf.set(conf_key, previous)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True) -> str:
    """Write CSV to a new folder, or as `mode` says (`append`, `overwrite`)."""
    df.write.mode(mode).option("header", header).csv(path)
    return path


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A value that changes when a file under these paths is added, removed or written again.

    Only the listing is read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return f"{files.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0] or 0:x}"


def materialize(spark: SparkSession, path: str, build, compression: str = "snappy", partition_by=None) -> DataFrame:
    """Read a stored table when a complete copy exists, otherwise build it,
    store it and read the stored copy back (which also cuts the lineage).

    Each copy has a folder of its own under `path`, so a copy that was cut short
    is passed over, and two jobs that build the same table do not disturb each other.
    """
    complete = matching_paths(spark, f"{path.rstrip('/')}/*/_SUCCESS")
    copy = min(complete).removesuffix("/_SUCCESS") if complete else f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    if not complete:
        df = build()
        # The JVM never compiles methods above this size, so Spark has to split the wide projections of the ticket tables.
        before = spark.conf.get(METHOD_LIMIT, None)
        spark.conf.set(METHOD_LIMIT, "8000")
        try:
            write_parquet(df, copy, compression=compression, partition_by=partition_by)
        finally:
            spark.conf.set(METHOD_LIMIT, before) if before else spark.conf.unset(METHOD_LIMIT)
    return spark.read.parquet(copy)


def header_groups(spark: SparkSession, glob: str) -> DataFrame:
    """Text files grouped by their exact first line, to expose schema drift.

    The files are listed without their contents, and each is read only up to its
    first line, so the work does not grow with their size. One row per distinct
    header with the files that carry it; an empty file has an empty header.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(glob).select("path").collect()]

    def first_line(file: str) -> tuple[str, str]:
        row = spark.read.text(_escaped(file)).head()
        return file, row.value if row else ""

    with ThreadPool(16) as pool:
        headers = pool.map(first_line, files)
    return spark.createDataFrame(headers, "file string, header string").groupBy("header").agg(
        F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("file")).alias("files")
    )


def _escaped(path: str) -> str:
    """A path as a pattern that matches only itself."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def csv_to_parquet(spark: SparkSession, glob: str, dst: str, target_file_mb: int = 100) -> str:
    """Convert yearly raw ticket CSV files into the typed ticket table, written
    as Snappy Parquet in files of about `target_file_mb`, partitioned by year."""
    from curbside.operators.cleaning import convert_raw_tickets

    converted = convert_raw_tickets(read_raw_ticket_csv(spark, glob))
    return write_parquet(converted, dst, partition_by=["data_year"], target_file_mb=target_file_mb)
