"""Helpers for building and encoding IRIs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = RDF + "type"
STANDARD_PREFIXES = {"rdf": RDF, "xsd": XSD}
# Matches the scheme at the start of an absolute IRI.
SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"

# The code point ranges of ucschar in RFC 3987.
_UCSCHAR = [
    (0xA0, 0xD7FF),
    (0xF900, 0xFDCF),
    (0xFDF0, 0xFFEF),
    *((plane << 16, (plane << 16) + 0xFFFD) for plane in range(1, 14)),
    (0xE1000, 0xEFFFD),
]
_UNRESERVED = r"A-Za-z0-9\-._~"
_SAFE = _UNRESERVED + "".join(
    rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in _UCSCHAR
)
# The characters that N-Triples and Turtle do not allow between angle brackets.
_FORBIDDEN = r'\x00-\x20<>"{}|^`\\'

# Placeholder for a null path segment. A literal "!" is percent-encoded, so the two cannot collide.
NULL_SEGMENT = "!"


def _percent_encode(text: Column, safe_chars: str, unsafe_chars: str) -> Column:
    """Encode each run matching the character class ``unsafe_chars`` as UTF-8 bytes in ``%XX`` form."""

    def encode_run(run: Column) -> Column:
        return F.when(
            run.rlike(rf"\A{unsafe_chars}"), F.regexp_replace(F.hex(run), "..", "%$0")
        ).otherwise(run)

    runs = F.regexp_extract_all(text, F.lit(f"{safe_chars}++|{unsafe_chars}++"), 0)
    return F.array_join(F.transform(runs, encode_run), "")


def encode_iri_component(text: Column) -> Column:
    """Losslessly encode a string in R2RML's IRI-safe form: ``São X/1`` becomes ``São%20X%2F1``."""
    is_unreserved = text.rlike(rf"\A[{_UNRESERVED}]*+\z")
    return F.when(is_unreserved, text).otherwise(
        _percent_encode(text, f"[{_SAFE}]", f"[^{_SAFE}]")
    )


def escape_iri(iri: Column) -> Column:
    """Escape a full IRI, percent-encoding only the characters that RDF files do not allow."""
    encoded = _percent_encode(iri, f"[^{_FORBIDDEN}]", f"[{_FORBIDDEN}]")
    return F.when(iri.rlike(rf"\A[^{_FORBIDDEN}]*+\z"), iri).otherwise(encoded)


def build_path_iri(base: str, *segments: Column) -> Column:
    """Append IRI-encoded, slash-separated path segments to ``base``. Null segments become ``NULL_SEGMENT``."""
    encoded = (
        F.coalesce(encode_iri_component(segment.cast("string")), F.lit(NULL_SEGMENT))
        for segment in segments
    )
    return F.concat(F.lit(base), F.concat_ws("/", *encoded))


def expand_name(name: str, prefixes: Mapping[str, str]) -> str:
    """Expand a name's leading ``prefix:`` to its namespace, if the prefix is known."""
    prefix, colon, local_name = name.partition(":")
    return prefixes[prefix] + local_name if colon and prefix in prefixes else name


def expand_prefix(iri: Column) -> Column:
    """Expand a leading ``rdf:`` or ``xsd:`` in a column to the standard namespace."""
    expanded = [
        F.when(
            iri.startswith(f"{prefix}:"),
            F.overlay(iri, F.lit(namespace), 1, len(prefix) + 1),
        )
        for prefix, namespace in STANDARD_PREFIXES.items()
    ]
    return F.coalesce(*expanded, iri)


def is_type_predicate(predicate: Column) -> Column:
    """Check whether the predicate is ``rdf:type``, as a prefixed name or a full IRI."""
    return predicate.isin("rdf:type", RDF_TYPE)
