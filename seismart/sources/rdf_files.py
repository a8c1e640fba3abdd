"""Write graphs as N-Triples or Turtle files, and read back files written by this module.

A graph is a DataFrame of ``subject, predicate, object, object_kind, datatype, lang`` with unescaped
values. Files use full IRIs and no prefixes, so each is valid on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismart.functions import terms
from seismart.functions.iri import RDF_TYPE
from seismart.runtime import estimate_input_bytes
from seismart.sources import files
from seismart.sources.lines import read_lines, with_places, with_running_aggregate

NTRIPLES, TURTLE = "ntriples", "turtle"

# Codec for all graphs: "gzip" or "none". By default, N-Triples are compressed when the input is at least
# COMPRESS_FROM_BYTES, since the output can be up to 200 times the size of the input.
COMPRESSION_SETTING = "spark.seismart.rdf.compression"
COMPRESS_FROM_BYTES = 1 << 20
# Compressed files are not splittable, so limit the number of lines per N-Triples file.
LINES_PER_FILE = 250_000

_FORMAT_ALIASES = {
    "ntriples": NTRIPLES,
    "ntriple": NTRIPLES,
    "nt": NTRIPLES,
    "turtle": TURTLE,
    "ttl": TURTLE,
}
_INDENT = "    "


def rdf_format(name: str) -> str:
    """Normalize a format name or alias to ``NTRIPLES`` or ``TURTLE``."""
    try:
        return _FORMAT_ALIASES[name.lower().replace("-", "")]
    except KeyError:
        raise ValueError(
            f"unknown RDF format {name!r}; use {TURTLE} or {NTRIPLES}"
        ) from None


def _serialize_ntriples(
    written: DataFrame, folders: Sequence[str], is_distinct: bool
) -> DataFrame:
    line = F.concat_ws(" ", "subject_term", "predicate_term", "object_term", F.lit("."))
    lines = written.select(*folders, line.alias("value"))
    return lines if is_distinct else lines.distinct()


def _serialize_turtle(
    written: DataFrame, folders: Sequence[str], is_distinct: bool
) -> DataFrame:
    """Serialize one block per subject: the subject term, a line ending in ``;`` per triple, and a closing ``.``.

    Blocks are never assembled in memory. Deduplication is distributed across all tasks, and only the final
    shuffle co-locates a block's lines so they are written to the same file. Lines are sorted by subject only.
    """
    predicate = F.when(F.col("predicate_term") == f"<{RDF_TYPE}>", "a").otherwise(
        F.col("predicate_term")
    )
    statement = F.concat(
        F.lit(_INDENT), predicate, F.lit(" "), "object_term", F.lit(" ;")
    ).alias("text")
    statements = written.select(*folders, "subject_term", statement)
    subject_window = Window.partitionBy(*folders, "subject_term").orderBy(
        "subject_term"
    )
    header = F.when(F.row_number().over(subject_window) == 1, F.col("subject_term"))
    terminator = F.when(F.lead("text").over(subject_window).isNull(), f"{_INDENT}.")
    lines = F.concat_ws("\n", header, "text", terminator).alias("value")
    return (statements if is_distinct else statements.distinct()).select(
        *folders, lines
    )


def _get_write_options(
    triples: DataFrame, format: str, large: bool
) -> dict[str, str | int]:
    is_ntriples = rdf_format(format) == NTRIPLES
    codec = triples.sparkSession.conf.get(COMPRESSION_SETTING, None)
    if codec is None:
        codec = (
            "gzip"
            if is_ntriples
            and (large or estimate_input_bytes(triples) >= COMPRESS_FROM_BYTES)
            else "none"
        )
    limit = (
        {"maxRecordsPerFile": LINES_PER_FILE} if is_ntriples and codec != "none" else {}
    )
    return {"compression": codec, "zlib.compress.level": "FOUR", **limit}


def write_graph(
    triples: DataFrame,
    path: str,
    format: str,
    folders: Sequence[str] = (),
    clean: bool = False,
    large: bool = False,
) -> None:
    """Write the deduplicated triples, overwriting any graph at ``path``.

    ``folders`` are non-null string columns to partition by. Set ``clean`` only if the triples are distinct
    and have full, serializable IRIs; N-Triples then need no shuffle. ``large`` compresses N-Triples
    regardless of input size; see ``COMPRESSION_SETTING``.
    """
    serialize = (
        _serialize_turtle if rdf_format(format) == TURTLE else _serialize_ntriples
    )
    files.require_safe_to_overwrite(triples.sparkSession, path)
    format_iri = terms.bracketed if clean else terms.iri_term
    object_parts = map(F.col, ("object", "object_kind", "datatype", "lang"))
    terms_df = triples.select(
        # URL-encode partition values so the folder names are valid on every file system.
        *(F.url_encode(name).alias(name) for name in folders),
        terms.subject_term(F.col("subject"), format_iri).alias("subject_term"),
        format_iri(F.col("predicate")).alias("predicate_term"),
        terms.object_term(*object_parts, format_iri).alias("object_term"),
    )
    writer = serialize(terms_df, folders, clean).write.options(
        **_get_write_options(triples, format, large)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *folders
    ).text(path)


def _decode_partition_columns(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: F.coalesce(F.url_decode(name), F.lit("")) for name in folders}
    )


def read_graph_lines(
    spark: SparkSession, path: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read each serialized ``line`` with its partition columns."""
    return _decode_partition_columns(read_lines(spark, path, folders), folders).select(
        *folders, F.col("value").alias("line")
    )


def read_terms(
    spark: SparkSession, path: str, format: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read the serialized ``subject_term``, ``predicate_term`` and ``object_term`` of each triple."""
    lines = read_lines(spark, path, folders)
    text = F.col("value")
    if rdf_format(format) == TURTLE:
        header = F.when(~text.startswith(_INDENT), F.struct("_split", "_line", "value"))
        lines = with_running_aggregate(
            with_places(lines), "head", header, F.max, F.coalesce
        )
        lines = lines.where(text.startswith(_INDENT) & text.endswith(";"))
        parts = F.array_prepend(F.split(F.ltrim(text), " ", 2), F.col("head.value"))
        lines = lines.withColumn("parts", parts)
        subject, predicate, remainder = (F.get("parts", index) for index in range(3))
    else:
        subject, prefix = (F.substring_index(text, " ", count) for count in (1, 2))
        predicate = F.substring_index(prefix, " ", -1)
        remainder = F.substr(text.cast("binary"), F.octet_length(prefix) + 2)
    # Slicing bytes avoids scanning the characters, and is safe because the terminator is ASCII.
    object_bytes = F.substring(
        remainder.cast("binary"), 1, F.octet_length(remainder) - len(" .")
    )
    return _decode_partition_columns(lines, folders).select(
        *folders,
        subject.alias("subject_term"),
        predicate.alias("predicate_term"),
        object_bytes.cast("string").alias("object_term"),
    )


def read_graph(
    spark: SparkSession, path: str, format: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read a graph written by ``write_graph`` and unescape its values."""
    predicate = F.col("predicate_term")
    return read_terms(spark, path, format, folders).select(
        *folders,
        terms.resource_of(F.col("subject_term")).alias("subject"),
        F.when(predicate == "a", RDF_TYPE)
        .otherwise(terms.resource_of(predicate))
        .alias("predicate"),
        *(
            part.alias(name)
            for name, part in terms.object_of(F.col("object_term")).items()
        ),
    )
