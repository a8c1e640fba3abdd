"""Generate RDF triples from DataFrame rows.

A graph is a DataFrame with the columns in ``TRIPLE_COLUMNS``. ``object_kind`` is ``iri``, ``bnode`` or
``literal``, blank nodes start with ``_:``, and values are only escaped when written to a file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIPLE_COLUMNS = ("subject", "predicate", "object", "object_kind", "datatype", "lang")
TRIPLE_SCHEMA = ", ".join(f"{name} string" for name in TRIPLE_COLUMNS)

# Expressions that generate one triple per row, in ``TRIPLE_COLUMNS`` order. Plain strings are constants.
TriplePattern = tuple[Column | str | None, ...]


def link(subject: Column, predicate: Column | str, obj: Column | str) -> TriplePattern:
    """Build a triple pattern whose object is an IRI."""
    return subject, predicate, obj, "iri", None, None


def literal(
    subject: Column,
    predicate: str,
    value: Column,
    datatype: str | None = None,
    lang: str | None = None,
) -> TriplePattern:
    """Build a triple pattern whose object is a literal."""
    return subject, predicate, value, "literal", datatype, lang


def generate_triples(df: DataFrame, patterns: Sequence[TriplePattern]) -> DataFrame:
    """Generate one triple per pattern for each row in a single scan.

    Triples with a null subject, predicate or object are dropped. Duplicates are kept.
    """
    parts = [part for pattern in patterns for part in pattern]
    # Project the terms first so shared ones are evaluated once and ``stack`` stays in whole-stage codegen.
    terms = {id(part): part for part in parts if isinstance(part, Column)}
    aliases = {term_id: f"_term_{i}" for i, term_id in enumerate(terms)}
    string_lit = cache(lambda text: F.lit(text).cast("string"))
    stack_args = (
        aliases[id(part)] if isinstance(part, Column) else string_lit(part)
        for part in parts
    )
    terms_df = df.select(
        *(term.alias(aliases[term_id]) for term_id, term in terms.items())
    )
    triples_df = terms_df.select(
        F.stack(F.lit(len(patterns)), *stack_args).alias(*TRIPLE_COLUMNS)
    )
    return triples_df.dropna(subset=["subject", "predicate", "object"])
