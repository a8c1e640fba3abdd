"""Parsers for the hand-written Turtle and ``.properties`` files that configure a mapping run.

Intended only for config files of a few kilobytes, not for datasets.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from dataclasses import dataclass
from urllib.parse import urljoin

from seismart.functions.iri import RDF_TYPE, XSD

_TOKEN_PATTERN = re.compile(
    r"""(?P<skip>\s+|\#[^\n]*)
    | (?P<iri><[^<>\x00-\x20]*>)
    | (?P<text>"{3}(?:\\.|[^\\])*?"{3}(?!")|'{3}(?:\\.|[^\\])*?'{3}(?!')|"(?:\\.|[^"\\\n])*"|'(?:\\.|[^'\\\n])*')
    | (?P<mark>\^\^|[\[\];,]|\.(?!\d))
    | (?P<word>[^\s<>"'\[\]();,^\#]*[^\s<>"'\[\]();,^\#.])
    | (?P<other>.)""",
    re.VERBOSE | re.DOTALL,
)
_ESCAPE_PATTERN = re.compile(
    r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))", re.DOTALL
)
_CONTROL_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}
# Patterns for unquoted Turtle literals, keyed by XSD datatype.
_BARE_LITERAL_PATTERNS = {
    "boolean": "true|false",
    "integer": r"[+-]?\d+",
    "decimal": r"[+-]?\d*\.\d+",
    "double": r"[+-]?[\d.]+[eE][+-]?\d+",
}


@dataclass(frozen=True)
class Term:
    """An RDF term: an IRI, blank node or literal."""

    text: str
    kind: str = "iri"
    datatype: str | None = None
    lang: str | None = None


# Maps subject -> predicate IRI -> objects.
Document = dict[Term, dict[str, list[Term]]]


def _unescape(text: str) -> str:
    def decode_escape(match: re.Match) -> str:
        hex_code = match[1] or match[2]
        return (
            chr(int(hex_code, 16))
            if hex_code
            else _CONTROL_ESCAPES.get(match[3], match[3])
        )

    return _ESCAPE_PATTERN.sub(decode_escape, text)


class _TurtleParser:
    def __init__(self, source: str) -> None:
        self.source = source
        self.base = ""
        self.prefixes = {}
        self.tokens = deque(
            token
            for token in _TOKEN_PATTERN.finditer(source)
            if token.lastgroup != "skip"
        )
        self.document: Document = defaultdict(lambda: defaultdict(list))

    def error(self, token: re.Match, message: str) -> ValueError:
        line_number = self.source.count("\n", 0, token.start()) + 1
        return ValueError(f"line {line_number}: {message} {token[0]!r}")

    def take(self) -> re.Match:
        if not self.tokens:
            raise ValueError("the document ends in the middle of a statement")
        return self.tokens.popleft()

    def next_is(self, *candidates: str) -> bool:
        return bool(self.tokens) and self.tokens[0][0].lower() in candidates

    def skip(self, *candidates: str) -> bool:
        return self.next_is(*candidates) and bool(self.take())

    def expect(self, expected: str) -> None:
        if (token := self.take())[0] != expected:
            raise self.error(token, f"expected {expected!r} but found")

    def statement(self) -> None:
        if self.skip("@prefix", "prefix"):
            prefix = self.take()[0].removesuffix(":")
            self.prefixes[prefix] = self.term().text
            self.skip(".")
        elif self.skip("@base", "base"):
            self.base = self.term().text
            self.skip(".")
        else:
            self.properties(self.term(), ".")

    def properties(self, subject: Term, terminator: str) -> None:
        while not self.skip(terminator):
            objects = self.document[subject][
                RDF_TYPE if self.skip("a") else self.term().text
            ]
            objects.append(self.term())
            while self.skip(","):
                objects.append(self.term())
            if not self.next_is(terminator):
                self.expect(";")

    def term(self) -> Term:
        token = self.take()
        text = token[0]
        if token.lastgroup == "iri":
            iri = _unescape(text[1:-1])
            return Term(
                iri if re.match(r"[A-Za-z][\w+.-]*:", iri) else urljoin(self.base, iri)
            )
        if token.lastgroup == "text":
            return self.literal(text)
        if text == "[":
            blank_node = Term(f"[{token.start()}]", "bnode")
            self.properties(blank_node, "]")
            return blank_node
        prefix, colon, local_name = text.partition(":")
        if colon and prefix == "_":
            return Term(text, "bnode")
        if colon and prefix in self.prefixes:
            return Term(self.prefixes[prefix] + local_name.replace("\\", ""))
        for datatype, pattern in _BARE_LITERAL_PATTERNS.items():
            if re.fullmatch(pattern, text):
                return Term(text, "literal", XSD + datatype)
        raise self.error(token, "undeclared prefix in" if colon else "unexpected")

    def literal(self, quoted_text: str) -> Term:
        quote_length = 3 if quoted_text[:3] in ('"""', "'''") else 1
        text = _unescape(quoted_text[quote_length:-quote_length])
        if self.skip("^^"):
            return Term(text, "literal", self.term().text)
        has_lang = bool(self.tokens) and self.tokens[0][0].startswith("@")
        return Term(text, "literal", lang=self.take()[0][1:] if has_lang else None)


def parse_turtle_with_base(source: str) -> tuple[Document, str]:
    """Parse Turtle into its triples and base IRI, if any. RDF collections are rejected, as mappings don't use them."""
    parser = _TurtleParser(source)
    while parser.tokens:
        parser.statement()
    return {
        subject: dict(properties) for subject, properties in parser.document.items()
    }, parser.base


def parse_turtle(source: str) -> Document:
    """Parse a Turtle document into triples grouped by subject and predicate."""
    return parse_turtle_with_base(source)[0]


def parse_properties(source: str) -> dict[str, str]:
    """Parse the ``key = value`` lines of a ``.properties`` file, lowercasing the keys."""
    settings = re.findall(r"^[ \t]*([^\s#!=:]+)[ \t]*[=:](.*)$", source, re.MULTILINE)
    return {key.lower(): value.strip() for key, value in settings}
