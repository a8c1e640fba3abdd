"""Detect secrets using regex patterns and a compression-based novelty score.

A candidate is a long token that contains a keyword such as "key" or "password", or closely follows a
keyword or another secret. Each candidate is scored by compressing its context with and without it,
using Zstandard with a dictionary trained on identifiers.
Identifiers and ordinary words add few bytes because their parts occur in the dictionary or the context.
A randomly generated secret adds most of its length and is reported.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.llm.arrays import (
    CHUNK_BYTES,
    mask_disallowed_bytes,
    split_words,
    rebatch_by_text_size,
)
from seismart.llm.frames import document_id, document_text

NOVEL = "novel"
# Formats reported regardless of novelty score, as (regex, capture group of the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*PATTERNS, NOVEL)

# Keywords that often precede a secret.
_SENSITIVE_WORD_PATTERN = r"(?i:auth|bearer|credential|key|pass(?:w|phrase|code)|private|pwd|salt|secret|session|signature|token)"
# A keyword used as a name within a token: either as a prefix, or with the rest of the name up to a separator.
_SENSITIVE_NAME_PATTERN = rf"{_SENSITIVE_WORD_PATTERN}(?:[a-z]*+(?:[A-Z][a-z]{{2,}}+)*+|[A-Z]*+)\d?[/_-]+|(?:^|[/_-]){_SENSITIVE_WORD_PATTERN}"
# In an ASCII-armored key, header lines separate the keyword "key" from the secret.
_KEY_HEADERS_PATTERN = re.compile(r"PRIVATE KEY(?: BLOCK)?-----(?:\s+[\w-]+: .*)+")
# Line break within a wrapped secret. If the newline is escaped, its "n" becomes the start of the next token.
_LINE_WRAP_PATTERN = re.compile(
    r"""(?:\\[rn]|[ \t"',\\])*+[\r\n][\s"']*+|(?:\\r)?\\(?=n)"""
)
# The last line may be too short to match as a token, so detect it by its padding or a trailing checksum or end marker.
_LAST_LINE_PATTERN = re.compile(
    r"""[\w+/-]++=++(?=["']?(?:\s|\\[rn]|\Z))|[\w+/]++=*+(?=(?:\\[rn]|[\s"'])++(?:-----END|=\S{4}\s))""",
    re.ASCII,
)
# Parts of identifiers and placeholders that are common in configuration files and code.
_CODE_WORDS = """
access account address admin api application argument authentication authorization bearer buffer builder cache
certificate change client config configuration connection constant context create credentials current database
default delete directory encrypted encryption endpoint environ environment error example exception expired
factory false file format from function generate get handler hash header here identifier index insert instance
invalid item key length load local login manager message method missing name none null number object options
parameter parse password path placeholder private production property provider public read redacted refresh
replace request required reset resource response result secret secure server service session set settings
signature storage store string system test timeout token true type undefined update url user validate value
variable verify with write your 0123456789 abcdefghijklmnopqrstuvwxyz
""".split()
_LEVEL, _DICTIONARY_BYTES = 19, 64 << 10
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
_RESULT_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, novelty: double>>, redacted string"


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for selecting and reporting candidate secrets.

    A token of at least ``min_length`` characters is a candidate if it starts within ``reach`` characters
    after a keyword or reported secret, continues a line-wrapped candidate, or contains a sensitive name
    plus at least ``min_length`` other characters. A candidate is reported if it adds at least ``min_ratio``
    bytes per character when compressed with ``context`` characters from either side.
    """

    min_length: int = 16
    reach: int = 48
    context: int = 256
    min_ratio: float = 0.75


def train_identifier_dictionary(identifiers: Sequence[str] = ()) -> bytes:
    """Train a Zstandard dictionary on code words and ``identifiers`` joined in common naming styles."""
    rng = random.Random(0)
    styles = (
        "_".join,
        "-".join,
        "/".join,
        " ".join,
        lambda parts: parts[0] + "".join(map(str.title, parts[1:])),
    )
    samples = [
        " ".join(rng.choice(styles)(rng.choices(words, k=3)) for _ in range(8)).encode()
        for words in [_CODE_WORDS, identifiers or _CODE_WORDS] * 600
    ]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=64, d=6, level=_LEVEL
    ).as_bytes()


class SecretScanner:
    """Per-task scanner that holds the compiled patterns and the dictionary-based compressor."""

    def __init__(
        self, dictionary: bytes, novelty: NoveltyConfig, whole_matches: bool = False
    ) -> None:
        self._novelty = novelty
        self._whole_matches = whole_matches
        self._patterns = {
            kind: (re.compile(pattern, re.ASCII), *rest)
            for kind, (pattern, *rest) in PATTERNS.items()
        }
        self._sensitive = re.compile(_SENSITIVE_WORD_PATTERN, re.ASCII)
        self._name = re.compile(_SENSITIVE_NAME_PATTERN, re.ASCII)
        self._token = re.compile(rf"[A-Za-z0-9+/_-]{{{novelty.min_length},}}=*")
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            level=_LEVEL, dict_data=zstd_dict, write_content_size=False
        )

    def _values(self, token: re.Match) -> list[tuple[int, int]]:
        """Return the token's spans outside its sensitive names, or an empty list if it has no such name."""
        bounds = [
            token.start() + bound
            for name in self._name.finditer(token[0])
            for bound in name.span()
        ]
        bounds = [token.start(), *bounds, token.end()] if bounds else []
        return list(zip(bounds[::2], bounds[1::2], strict=True))

    def _in_reach(
        self, text: str, secret_ends: Sequence[int]
    ) -> Iterator[tuple[re.Match, bool]]:
        """Yield each potential candidate token and whether it qualifies independently of earlier tokens."""
        keyword_ends = [
            match.end()
            for pattern in (self._sensitive, _KEY_HEADERS_PATTERN)
            for match in pattern.finditer(text)
        ]
        trigger_ends = sorted([*keyword_ends, *secret_ends])
        max_distance = self._novelty.reach
        window_end = -1
        for token in self._token.finditer(text) if trigger_ends else ():
            num_preceding = bisect_right(trigger_ends, token.start())
            has_named_value = (
                sum(end - start for start, end in self._values(token))
                >= self._novelty.min_length
            )
            is_direct_candidate = has_named_value or (
                num_preceding > 0
                and token.start() - trigger_ends[num_preceding - 1] <= max_distance
            )
            if is_direct_candidate or token.start() <= window_end:
                window_end = token.end() + max_distance
                yield token, is_direct_candidate

    def _measure(self, context: bytes, token: str) -> float:
        # Lowercase all-caps tokens, since their case carries no extra information.
        token_bytes = (token.lower() if token.isupper() else token).encode()
        added_size = len(self._compressor.compress(context + token_bytes)) - len(
            self._compressor.compress(context)
        )
        return round(added_size / len(token_bytes), 4)

    def _novelties(
        self, text: str, secret_ends: Sequence[int]
    ) -> dict[tuple[int, int], float]:
        """Map each candidate span to its novelty score (compressed bytes added per character).

        Candidates are excluded from the context so that a nearby duplicate cannot lower a secret's score.
        """
        tokens = list(self._in_reach(text, secret_ends))
        config = self._novelty
        bounds = [
            0,
            *(bound for token, _ in tokens for bound in token.span()),
            len(text),
        ]
        context_text = "".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        scores, removed_chars, window_end = {}, 0, -1
        for token, is_direct_candidate in tokens:
            position = token.start() - removed_chars
            removed_chars = removed_chars + len(token[0])
            if not is_direct_candidate and token.start() > window_end:
                continue
            context = context_text[
                max(position - config.context, 0) : position + config.context
            ].encode()
            token_scores = {token.span(): self._measure(context, token[0])}
            if token_scores[token.span()] < config.min_ratio:
                # Score the values separately, since a long, compressible name can mask an attached secret.
                value_spans = [
                    (start, end)
                    for start, end in self._values(token)
                    if end - start >= config.min_length
                ]
                token_scores |= {
                    (start, end): self._measure(context, text[start:end])
                    for start, end in value_spans
                }
            line_wrap = _LINE_WRAP_PATTERN.match(text, token.end())
            if max(token_scores.values()) >= config.min_ratio:
                window_end = token.end() + config.reach
                if (
                    line_wrap
                    and not self._token.match(text, line_wrap.end())
                    and (last_line := _LAST_LINE_PATTERN.match(text, line_wrap.end()))
                ):
                    token_scores[last_line.span()] = self._measure(
                        context, token[0] + last_line[0]
                    )
            elif line_wrap:
                window_end = max(window_end, line_wrap.end())
            scores |= token_scores
        return scores

    def spans(self, text: str) -> list[tuple[str, int, int, float | None]]:
        """Return (kind, start, end, novelty) for each detected secret, sorted by start and kind.

        Novel tokens fully covered by pattern matches are not reported again.
        """
        matches, match_mask = [], bytearray(len(text))
        for kind, (pattern, group, min_length) in self._patterns.items():
            for match in pattern.finditer(text):
                start, end = match.span(group)
                if end - start >= min_length:
                    matches.append(
                        (
                            kind,
                            match.start() if self._whole_matches else start,
                            start,
                            end,
                        )
                    )
                    match_mask[start:end] = b"\1" * (end - start)
        scores = self._novelties(text, [end for *_, end in matches])
        spans = [
            (kind, span_start, end, scores.get((start, end)))
            for kind, span_start, start, end in matches
        ]
        for (start, end), score in scores.items():
            if score >= self._novelty.min_ratio and 0 in match_mask[start:end]:
                spans.append((NOVEL, start, end, score))
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact(text: str, spans: Sequence[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan(
    dictionary: bytes,
    novelty: NoveltyConfig,
    mask: str,
    whole_matches: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    scanner = SecretScanner(dictionary, novelty, whole_matches)
    prefilter_pattern = "|".join(
        [_SENSITIVE_WORD_PATTERN, *(pattern for pattern, _, _ in PATTERNS.values())]
    )
    for batch in rebatch_by_text_size(batches):
        spans = [[]] * len(batch)
        redacted = [None] * len(batch)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], prefilter_pattern)
        ).to_pylist():
            text = batch["text"][row].as_py()
            if secret_spans := scanner.spans(text):
                spans[row], redacted[row] = secret_spans, _redact(
                    text, secret_spans, mask
                )
        columns = [
            batch["doc_id"],
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        yield pa.record_batch(columns, ["doc_id", "spans", "redacted"])


def _count_words(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 4 * CHUNK_BYTES):
        words, indexes, _ = split_words(
            mask_disallowed_bytes(batch["text"], string.ascii_letters.encode())
        )
        lengths = pc.binary_length(words).to_numpy()
        counts = pa.record_batch({"word": words, "uses": np.bincount(indexes)})
        yield counts.filter((lengths >= 4) & (lengths <= longest))


def common_identifiers(
    documents: DataFrame, size: int = 4000, longest: int = 12
) -> list[str]:
    """Return the ``size`` most frequent runs of 4 to ``longest`` ASCII letters, breaking ties in code point order.

    These are shorter than any candidate, so a widely duplicated secret never ends up in the dictionary.
    """
    counts = documents.select(document_text()).mapInArrow(
        partial(_count_words, longest), "word string, uses long"
    )
    totals = counts.groupBy("word").agg(F.sum("uses").alias("uses")).where("uses > 1")
    return [
        row.word for row in totals.orderBy(F.desc("uses"), "word").limit(size).collect()
    ]


def find_secrets(
    documents: DataFrame,
    identifiers: Sequence[str] = (),
    novelty: NoveltyConfig = NoveltyConfig(),
    mask: str = "[SECRET]",
    whole_matches: bool = False,
) -> DataFrame:
    """Detect and redact secrets, returning (doc_id, spans, redacted) for every input row.

    ``identifiers`` extend the compression dictionary. Each span has a kind, start and exclusive end offsets
    in code points, and a novelty score if it was a candidate. A span covers only the secret, unless
    ``whole_matches`` is set to include the name it is assigned to. Spans of different kinds may overlap,
    and spans with the same start are ordered by ``KINDS``.

    ``redacted`` is the text with its spans replaced by ``mask``, or null if there are no spans (including
    for null and empty texts). Texts are scanned in full regardless of length, duplicate rows are scanned
    independently, and empty input returns no rows.
    """
    texts = documents.select(document_id(), document_text())
    return texts.mapInArrow(
        partial(
            _scan,
            train_identifier_dictionary(identifiers),
            novelty,
            mask,
            whole_matches,
        ),
        _RESULT_SCHEMA,
    )
