"""Read and write CSV files with headers, using the same Spark parsing rules regardless of file size."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from seismart.operators.joins import skew_join
from seismart.runtime import materialize
from seismart.sources import files
from seismart.sources.lines import SPLIT_COLUMNS, with_places

# A file with line breaks in quoted values must be read by a single task. By default, a parallel scan finds
# large files without multiline records so they can be read in splits. Set to true to read every file in
# multiline mode, or to false if no file has multiline records.
MULTI_LINE_SETTING = "spark.seismart.csv.multiLine"
# Maximum records per output file, so the output can be read in parallel even if its files are not splittable.
RECORDS_PER_FILE = 50_000

_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is overridden, so use Unicode noncharacters as a sentinel.
_SENTINEL_VALUE = chr(0xFFFF) + chr(0xFFFE)
_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
# Matches a line that parses identically in single-line and multiline mode: its quotes are closed and it is
# not whitespace-only, which single-line mode would drop.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20&&[^\r]]++\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return an RFC 4180 reader for any line ending. A quote only opens a quoted value at the start of a field."""
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true")
    return spark.read.options(
        **_DIALECT_OPTIONS,
        multiLine=multi_line,
        nullValue=_SENTINEL_VALUE,
        columnPruning=False,
    )


def _find_large_files(spark: SparkSession, path: str) -> list[str]:
    """Return the uncompressed files at ``path`` that exceed Spark's input split size."""
    conf = spark._jsparkSession.sessionState().conf()
    sizes = (
        spark.read.format("binaryFile").load(path).select("path", "length").collect()
    )
    open_cost = conf.filesOpenCostInBytes()
    bytes_per_core = (
        sum(size + open_cost for _, size in sizes)
        // spark.sparkContext.defaultParallelism
    )
    split_size = min(conf.filesMaxPartitionBytes(), max(open_cost, bytes_per_core))
    return [
        file
        for file, size in sizes
        if size > split_size and not file.lower().endswith(_COMPRESSED_EXTENSIONS)
    ]


def _find_splittable_files(spark: SparkSession, path: str) -> list[str]:
    """Return the ``_metadata.file_path`` of each large file in which every line is a complete record."""
    paths_by_line_ending, splittable = {}, []
    for file in _find_large_files(spark, path):
        paths_by_line_ending.setdefault(
            files.detect_line_ending(spark, file), []
        ).append(files.escape_glob(file))
    for line_ending, paths in paths_by_line_ending.items():
        # Single-line mode treats any CR as a line ending; multiline mode only uses the file's first line ending.
        lines_df = with_places(
            spark.read.text(paths, lineSep=None if line_ending == "\r" else "\n")
        )
        is_complete = F.col("value").rlike(
            _COMPLETE_RECORD_PATTERN + (r"\r?\z" if line_ending == "\r\n" else r"\z")
        )
        has_header = (F.col("_split") == 0) & ~F.col("value").isin("", "\r")
        file_checks_df = lines_df.groupBy("_file").agg(
            (F.every(is_complete) & F.some(has_header)).alias("proven")
        )
        splittable += [file for file, _ in file_checks_df.where("proven").collect()]
    return splittable


def _with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add sequential zero-based row IDs across files in name order. Materializes the input to parse it only once."""
    df = materialize(df)
    splits_df = df.groupBy(*SPLIT_COLUMNS).agg(
        F.count("*").alias("size"), F.min("_line").alias("first")
    )
    offset = (
        F.sum("size").over(Window.orderBy(*SPLIT_COLUMNS))
        - F.col("size")
        - F.col("first")
    )
    joined_df = skew_join(
        df,
        materialize(splits_df.select(*SPLIT_COLUMNS, offset.alias(id_col))),
        SPLIT_COLUMNS,
    )
    return joined_df.withColumn(id_col, F.col(id_col) + F.col("_line")).drop(
        *SPLIT_COLUMNS, "_line"
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the trimmed column names from the header without scanning the records."""
    return [name.strip() for name in csv_reader(spark).csv(path, header=True).columns]


def read_csv(
    spark: SparkSession,
    path: str,
    row_id_col: str | None = None,
    corrupt_col: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory as string columns named after the trimmed header fields.

    An empty field is read as null and ``""`` as an empty string. In a file with CRLF or CR line
    endings, that line ending is normalized to LF inside quoted values. Mismatched headers fail the
    read; use ``landing`` for directories whose files have different headers.

    A record with more or fewer fields than the header fails the read, unless ``corrupt_col`` names an
    extra column to hold its raw text. If ``row_id_col`` is given and is not in the header, it is
    appended with sequential zero-based IDs, assigned across files in name order.
    """
    reader = csv_reader(spark).options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    schema = reader.csv(path).schema
    if corrupt_col:
        reader = reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt_col
        )
        schema = schema.add(corrupt_col, "string")
    dfs = [reader.csv(path, schema)]
    if spark.conf.get(MULTI_LINE_SETTING, None) is None and (
        splittable := _find_splittable_files(spark, path)
    ):
        # Spark pushes this filter down to the file listing, so each reader only opens its own files.
        is_splittable = F.col("_metadata.file_path").isin(splittable)
        dfs = [
            dfs[0].where(~is_splittable),
            reader.csv(path, schema, multiLine=False).where(is_splittable),
        ]
    columns = [name.strip() for name in schema.names]
    if row_id_col is None or row_id_col in map(str.lower, columns):
        return reduce(DataFrame.unionAll, dfs).toDF(*columns)
    positioned_df = reduce(DataFrame.unionAll, map(with_places, dfs))
    positioned_df = positioned_df.toDF(
        *(f"_{i}" for i in range(len(columns))), *SPLIT_COLUMNS, "_line"
    )
    return _with_row_ids(positioned_df, row_id_col).toDF(*columns, row_id_col)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new directory of CSV files that round-trip through ``read_csv``."""
    writer = df.write.options(
        **_DIALECT_OPTIONS, header=True, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
    )
    writer.option("zlib.compress.level", "FOUR").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    writer.csv(path, compression=compression)


def read_csv_tables(spark: SparkSession, paths: Iterable[str]) -> dict[str, DataFrame]:
    """Read CSV files into DataFrames keyed by lowercase file stem."""
    tables = {}
    for path in paths:
        name = PurePosixPath(path).stem.lower()
        if name in tables:
            raise ValueError(f"two CSV files would both be the table {name!r}")
        tables[name] = read_csv(spark, path)
    return tables
