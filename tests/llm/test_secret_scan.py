"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import base64
import random

import pytest

from seismart.llm.secret_scan import (
    NoveltyConfig,
    SecretScanner,
    common_identifiers,
    find_secrets,
    train_identifier_dictionary,
)
from tests.llm.support import make_corpus, edge_case_rows, random_text

SAMPLE_CODE = '''
def connect(settings, retries=3):
    """Open a connection to the reporting service and return the client that wraps it."""
    client = Client(settings.endpoint, timeout=settings.timeout, retries=retries)
    client.headers["Authorization"] = {}
    if not client.is_alive():
        raise ConnectionError("the reporting service does not answer")
    return client
'''
IDENTIFIERS = [
    "getAuthenticationProviderFactory",
    "reporting_service_retries",
    "/var/local/config",
]
HEX = "0123456789abcdef" * 2


def generated(seed: int, size: int = 24) -> str:
    return base64.urlsafe_b64encode(random.Random(seed).randbytes(size)).decode()


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(train_identifier_dictionary(), NoveltyConfig())


def found(scanner, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end, _ in scanner.spans(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂é API_Key\'  =  "abc.def=" x', [("assign", "abc.def=")]),
        ("passwd:1234567 secret\t=12345678 ſecret=12345678", []),
        ("token=a=password=12345678", [("assign", "a=password=12345678")]),
        ("token=secret: 12345678", []),
        (f"token = {HEX}", [("assign", HEX), ("hex", HEX)]),
        (f"x{HEX[1:]} G{HEX}aG", [("hex", HEX + "a")]),
        ("AKIA00000000000 xAKIA000000000000x", [("access", "AKIA000000000000")]),
    ],
)
def test_patterns(scanner, text, expected):
    assert found(scanner, text) == expected


@pytest.mark.parametrize("size", [12, 24, 48, 600])
def test_random_tokens_are_flagged_only_in_sensitive_context(scanner, size):
    for secret in (generated(seed, size) for seed in range(25)):
        assert found(scanner, SAMPLE_CODE.format(f'"Bearer {secret}"')) == [
            ("novel", secret)
        ]
        assert (
            found(scanner, SAMPLE_CODE.replace("Authorization", "ETag").format(secret))
            == []
        )


@pytest.mark.parametrize("name", [*IDENTIFIERS, "YOUR_API_KEY_GOES_HERE", "x" * 40])
def test_identifiers_and_placeholders_are_not_flagged(scanner, name):
    assert found(scanner, SAMPLE_CODE.format(name)) == []


def test_every_occurrence_of_a_repeated_secret_is_reported(scanner):
    assert (
        found(scanner, f"key {generated(1)}; key {generated(1)}")
        == [("novel", generated(1))] * 2
    )


def key_lines(size: int) -> list[str]:
    body = base64.b64encode(random.Random(size).randbytes(size)).decode()
    return [body[start : start + 64] for start in range(0, len(body), 64)]


@pytest.mark.parametrize(
    "line_break", ["\n", "\r\n", "\n    ", "\\n", "\\r\\n", '\\n"\n    "']
)
def test_every_line_of_a_pem_block_is_reported(scanner, line_break):
    for lines in map(key_lines, range(480, 528)):
        pem_block = line_break.join(
            ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
        )
        secrets = [secret for _, secret in found(scanner, pem_block)]
        assert [
            line for line in lines if not any(line in secret for secret in secrets)
        ] == []


def test_headers_and_low_entropy_lines_do_not_end_a_pem_block(scanner):
    lines = key_lines(200)
    headers = [
        "Proc-Type: 4,ENCRYPTED",
        "Comment: made up for the test, and of no use anywhere",
        "",
    ]
    pem_lines = [
        "-----BEGIN RSA PRIVATE KEY-----",
        *headers,
        lines[0],
        "A" * 64,
        *lines[1:],
    ]
    assert found(scanner, "\n".join(pem_lines)) == [("novel", line) for line in lines]


def test_sensitive_context_propagates_through_secrets_but_not_identifiers(scanner):
    secrets = [generated(seed, 48) for seed in range(4)]
    text = f"keys: {', '.join(secrets)} {random_text(1, 20)} {generated(9)}"
    assert found(scanner, text) == [("novel", secret) for secret in secrets]
    assert found(scanner, f"key {'x' * 60} {generated(9)}") == []


@pytest.mark.parametrize(
    "name",
    ["token_", "/auth/", "password-", "production_service_account_refresh_token_" * 2],
)
def test_detects_secret_with_keyword_prefix(scanner, name):
    for secret in map(generated, range(25)):
        ((kind, matched_text),) = found(scanner, f"see {name}{secret} here")
        assert kind == "novel" and matched_text.endswith(secret)
    assert found(scanner, f"see {name}default_configuration here") == []


def test_common_corpus_identifiers_suppress_false_positives(spark):
    rows = [
        (doc_id, f"zqvrk jxwpf gkyzb hwuqj {random_text(doc_id, 5)}")
        for doc_id in range(20)
    ]
    documents = make_corpus(
        spark, [*rows, (99, SAMPLE_CODE.format("zqvrk_jxwpf_gkyzb_hwuqj"))]
    )
    identifiers = common_identifiers(documents, size=4)
    assert identifiers == ["gkyzb", "hwuqj", "jxwpf", "zqvrk"]
    assert find_secrets(documents).where("size(spans) > 0").count() == 1
    assert find_secrets(documents, identifiers).where("size(spans) > 0").isEmpty()


def test_edge_case_rows_and_redaction(spark):
    long_text = "🙂 " + random_text(1, 50_000)
    rows = [
        (1, f"{long_text} token={HEX} and Bearer {generated(2)}."),
        (2, "AKIA" + "Z" * 12),
        (2, "AKIA" + "Z" * 12),
    ]
    results = find_secrets(
        make_corpus(spark, rows + edge_case_rows()), mask="*"
    ).collect()
    first_row, *other_rows = sorted(row for row in results if row.spans or row.redacted)
    assert len(results) == len(rows + edge_case_rows()) and [
        row.redacted for row in other_rows
    ] == ["*", "*"]
    assert [span.kind for span in first_row.spans] == [
        "assign",
        "hex",
        "novel",
    ] and first_row.spans[0].start == len(long_text) + 7
    assert first_row.redacted == f"{long_text} token=* and Bearer *."


def test_whole_match_includes_keyword_but_min_length_applies_to_secret(spark):
    documents = make_corpus(spark, [(1, f'🙂 token = "{HEX}" password=1234567')])
    (row,) = find_secrets(documents, whole_matches=True).collect()
    assert [span[:3] for span in row.spans] == [("assign", 2, 43), ("hex", 11, 43)]


def test_empty_table(spark):
    assert (
        common_identifiers(make_corpus(spark, []))
        == common_identifiers(make_corpus(spark, [(1, None)]))
        == []
    )
    assert find_secrets(make_corpus(spark, [])).isEmpty()
