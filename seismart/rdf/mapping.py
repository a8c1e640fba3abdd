"""R2RML-style rule-based mapping of tables to RDF. Table and column names are case-insensitive."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from seismart.functions.iri import (
    SCHEME,
    STANDARD_PREFIXES,
    expand_name,
    encode_iri_component,
)
from seismart.functions.keys import sha256
from seismart.functions.lexical import to_natural_lexical
from seismart.operators.joins import skew_join, union_all
from seismart.rdf.triples import TRIPLE_SCHEMA, TriplePattern, generate_triples
from seismart.runtime import create_local_dataframe

PREFIXES = {**STANDARD_PREFIXES, "ex": "http://example.org/ont#"}
# Rules compile to expressions in a single query plan, so larger mapping tables are rejected by default.
MAX_RULES = 10_000

_TEMPLATE_PART_PATTERN = re.compile(r"\\([\\{}])|\{([^{}]*)\}|(.)", re.DOTALL)


@dataclass(frozen=True)
class TermMap:
    """Generates an RDF term from a row by interleaving ``texts`` with the values of ``columns``.

    ``base`` is prepended to relative IRIs.
    """

    texts: tuple[str, ...]
    columns: tuple[str, ...] = ()
    kind: str = "iri"
    datatype: str | None = None
    lang: str | None = None
    verbatim: bool = False
    base: str = ""

    @classmethod
    def constant(cls, text: str, **kwargs) -> TermMap:
        """Create a term map that generates the same term for every row."""
        return cls((text,), **kwargs)

    @classmethod
    def column(cls, name: str, **kwargs) -> TermMap:
        """Create a term map that uses a column's value verbatim, without IRI encoding."""
        return cls(("", ""), (name.lower(),), verbatim=True, **kwargs)

    @classmethod
    def template(cls, template: str, **kwargs) -> TermMap:
        """Create a term map from a template with ``{COLUMN}`` placeholders.

        Values are percent-encoded when the term is an IRI. A backslash escapes a brace.
        """
        texts, columns = [""], []
        for escaped, placeholder, char in (
            match.groups() for match in _TEMPLATE_PART_PATTERN.finditer(template)
        ):
            if placeholder is None:
                texts[-1] += escaped or char
            else:
                columns.append(placeholder.strip('"').lower())
                texts.append("")
        return cls(tuple(texts), tuple(columns), **kwargs)

    def may_be_relative(self) -> bool:
        """Return whether this map generates IRIs whose constant prefix has no scheme."""
        return self.kind == "iri" and not re.match(SCHEME, self.texts[0])

    def value(self) -> Column:
        """Build the term expression over columns prepared by ``_select_as_strings``. Nulls propagate."""
        parts = [F.lit(self.texts[0])]
        for name, text in zip(self.columns, self.texts[1:]):
            value = _quoted_col(name)
            parts += [
                (
                    encode_iri_component(value)
                    if self.kind == "iri" and not self.verbatim
                    else value
                ),
                F.lit(text),
            ]
        rendered = F.concat(*parts)
        if self.base and self.may_be_relative():
            return F.when(rendered.rlike(SCHEME), rendered).otherwise(
                F.concat(F.lit(self.base), rendered)
            )
        return (
            F.concat(F.lit("_:b"), sha256(rendered))
            if self.kind == "bnode"
            else rendered
        )


@dataclass(frozen=True)
class Rule:
    """A mapping rule that generates one triple per row of ``table``.

    If ``parent_table`` is set, one triple is generated per matching parent row, which supplies the
    object. ``on`` lists the join keys as (child, parent) column pairs.
    """

    name: str
    table: str
    subject: TermMap
    predicate: TermMap
    object: TermMap
    parent_table: str | None = None
    on: tuple[tuple[str, str], ...] = ()

    def uses(self) -> list[tuple[str, list[str]]]:
        """Return a lowercase (table, required columns) pair for each table the rule reads."""
        child_columns = [*self.subject.columns, *self.predicate.columns]
        if self.parent_table is None:
            return [(self.table.lower(), [*child_columns, *self.object.columns])]
        return [
            (
                self.table.lower(),
                [*(child.lower() for child, _ in self.on), *child_columns],
            ),
            (
                self.parent_table.lower(),
                [*(parent.lower() for _, parent in self.on), *self.object.columns],
            ),
        ]

    def pattern(self, subject: Column, predicate: Column, obj: Column) -> TriplePattern:
        """Build the rule's triple pattern from the given term expressions."""
        return (
            subject,
            predicate,
            obj,
            self.object.kind,
            self.object.datatype,
            self.object.lang,
        )


def _rule_from_row(row: Row, prefixes: Mapping[str, str]) -> Rule:
    def expand(name: str) -> str:
        return expand_name(name, prefixes)

    if row.parent_table is None:
        object_kwargs = {
            "kind": row.obj_kind,
            "datatype": row.datatype and expand(row.datatype),
            "lang": row.lang,
        }
    else:
        object_kwargs = {}
    join_columns = (row.child_column, row.parent_column)
    return Rule(
        name=str(row.rule_id),
        table=row.source_table,
        subject=TermMap.template(expand(row.subj_template)),
        predicate=TermMap.constant(expand(row.pred)),
        object=TermMap.template(expand(row.obj_template), **object_kwargs),
        parent_table=row.parent_table,
        on=() if None in join_columns else (join_columns,),
    )


def rules_from_table(
    mapping_df: DataFrame,
    prefixes: Mapping[str, str] = PREFIXES,
    max_rules: int = MAX_RULES,
) -> list[Rule]:
    """Load rules from a mapping table with one row per predicate."""
    rows = mapping_df.limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(f"the mapping has more than max_rules={max_rules} rules")
    return [
        _rule_from_row(row, prefixes)
        for row in sorted(rows, key=lambda row: row.rule_id)
    ]


def get_rule_error(
    rule: Rule, tables: Mapping[str, DataFrame], any_type: bool = False
) -> str | None:
    """Validate a rule against the tables and return an error message, or None if it is valid.

    Only string and integer columns are allowed unless ``any_type`` is set.
    """
    if rule.parent_table is not None and not rule.on:
        return "no join columns"
    for table, columns in rule.uses():
        if table not in tables:
            return f"unknown table {table}"
        column_types = {
            field.name.lower(): field.dataType for field in tables[table].schema
        }
        for column in columns:
            if column not in column_types:
                return f"unknown column {table}.{column}"
            if not any_type and not isinstance(
                column_types[column], (StringType, IntegralType)
            ):
                return f"column {table}.{column} is neither text nor integer"
    return None


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _select_as_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the columns as strings with lowercase names, converting empty strings to null."""
    fields = {field.name.lower(): field for field in df.schema}
    exprs = {
        name: to_natural_lexical(_quoted_col(fields[name].name), fields[name].dataType)
        for name in sorted(set(columns))
    }
    return df.select(
        *(F.nullif(expr, F.lit("")).alias(name) for name, expr in exprs.items())
    )


def _build_row_triples(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply all of a table's non-join rules in a single scan."""
    term_maps = [(rule.subject, rule.predicate, rule.object) for rule in rules]
    exprs = {term: term.value() for term in set(chain(*term_maps))}
    strings_df = _select_as_strings(
        df, (column for term in exprs for column in term.columns)
    )
    return generate_triples(
        strings_df,
        [rule.pattern(*map(exprs.get, terms)) for rule, terms in zip(rules, term_maps)],
    )


def _build_join_triples(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """Generate a rule's triples by joining its child and parent tables.

    Both sides are first projected to the required columns and deduplicated, so duplicate rows cannot
    cause join fan-out. Terms are rendered after the join because they are much longer than their inputs.
    """
    join_keys = [f"key_{i}" for i in range(len(rule.on))]

    def prepare_join_side(
        source: tuple[str, list[str]], side: str, *terms: TermMap
    ) -> tuple[DataFrame, list[Column]]:
        table, columns = source
        aliases = {column: f"{side}_{i}" for i, column in enumerate(columns)}
        projection = (
            _quoted_col(column).alias(name)
            for column, name in [*zip(columns, join_keys), *aliases.items()]
        )
        side_df = (
            _select_as_strings(tables[table], columns).distinct().select(*projection)
        )
        return side_df, [
            replace(term, columns=tuple(map(aliases.get, term.columns))).value()
            for term in terms
        ]

    child, parent = rule.uses()
    child_df, child_terms = prepare_join_side(
        child, "child", rule.subject, rule.predicate
    )
    parent_df, objects = prepare_join_side(parent, "parent", rule.object)
    return generate_triples(
        skew_join(child_df, parent_df, join_keys, "inner"),
        [rule.pattern(*child_terms, *objects)],
    )


def apply_rules(
    spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Generate triples for all rules, without deduplication.

    ``tables`` must be keyed by lowercase name. Raises ``ValueError`` if a rule is invalid.
    """
    rules_by_table, dfs = defaultdict(list), []
    for rule in rules:
        if error := get_rule_error(rule, tables, any_type=True):
            raise ValueError(f"rule {rule.name}: {error}")
        if rule.parent_table is None:
            rules_by_table[rule.table.lower()].append(rule)
        else:
            dfs.append(_build_join_triples(tables, rule))
    dfs += [
        _build_row_triples(tables[name], table_rules)
        for name, table_rules in rules_by_table.items()
    ]
    return union_all(dfs) if dfs else create_local_dataframe(spark, [], TRIPLE_SCHEMA)
