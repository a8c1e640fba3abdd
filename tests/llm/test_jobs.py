"""Test the corpus jobs on the sample tables against reference SQL, brute-force results or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from seismart import cli
from seismart.llm import jobs, sql
from seismart.llm.jaccard_join import JaccardJoin
from seismart.sources.parquet import read_table
from tests.llm import test_jaccard_join, test_packing, test_substring_dedup
from tests.llm.support import collect_multiset
from tests.support import assert_tables_equal, run_sql


def read_column_pairs(
    sample_dir: str, table: str, key_column: str, value_column: str
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{sample_dir}/{table}.parquet", columns=[key_column, value_column]
            )
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_pairs(sample_dir, "documents", "doc_id", "text")


def test_exact_duplicate_groups(spark, sample_dir):
    assert_tables_equal(
        jobs.exact_duplicate_groups(spark, sample_dir),
        run_sql(sample_dir, sql.EXACT_DUPLICATE_GROUPS),
    )


def test_nearest_embeddings_via_cli(spark, tmp_path, sample_dir):
    assert (
        cli.main(
            ["nearest_embeddings", sample_dir, "--save", str(tmp_path), "--show", "0"],
            jobs.JOBS,
        )
        == 0
    )
    saved = read_table(spark, str(tmp_path), "nearest_embeddings_result")
    assert_tables_equal(saved, run_sql(sample_dir, sql.NEAREST_EMBEDDINGS))


def test_near_duplicate_groups(spark, sample_dir, texts):
    expected = test_jaccard_join.brute_force(texts, JaccardJoin(4, 0.85))
    assert collect_multiset(jobs.near_duplicate_groups(spark, sample_dir)) == expected


def test_repeated_passage_removal(spark, sample_dir, texts):
    rows = test_substring_dedup.brute_force(texts, 50)
    expected = Counter(
        (*fields, len(spans), sha256(remaining_bytes))
        for *fields, spans, remaining_bytes in rows
    )
    assert (
        collect_multiset(jobs.repeated_passage_removal(spark, sample_dir)) == expected
    )


def test_packed_sequences(spark, sample_dir, texts):
    expected = Counter(
        (doc_id, start, length, zlib.crc32(np.array(token_ids, "<u4")), doc_tokens, 0)
        for doc_id, doc_tokens, start, length, token_ids in test_packing.brute_force(
            texts, jobs.tokenizer_path(), 2, 4096
        )
    )
    assert (
        collect_multiset(
            jobs.packed_sequences(spark, sample_dir).drop("sequence_id", "batch")
        )
        == expected
    )


def test_language_predictions(spark, sample_dir):
    true_labels = dict(read_column_pairs(sample_dir, "documents", "doc_id", "lang"))
    held_out = jobs.language_predictions(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if assign_fold(doc_id, 5) == 0
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )


def test_toxicity_scores(spark, sample_dir):
    true_labels = dict(read_column_pairs(sample_dir, "labels", "doc_id", "toxic"))
    held_out = jobs.toxicity_scores(spark, sample_dir).where("held_out").collect()
    assert {assign_fold(row.doc_id, 3) for row in held_out} == {1}
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "falsified"),
    [
        (
            jobs.language_predictions,
            "documents",
            "lang",
            "if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)",
        ),
        (
            jobs.toxicity_scores,
            "labels",
            "toxic",
            "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)",
        ),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path, sample_dir, job, table, column, falsified
):
    for name in ("documents", "labels"):
        select_exprs = (
            [f"* EXCEPT ({column})", f"{falsified} AS {column}"]
            if name == table
            else ["*"]
        )
        df = read_table(spark, sample_dir, name).selectExpr(*select_exprs)
        df.repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_multiset(job(spark, str(tmp_path))) == collect_multiset(
        job(spark, sample_dir)
    )


def test_url_verdicts(spark, sample_dir):
    urls = dict(read_column_pairs(sample_dir, "pages", "page_id", "url"))
    results = jobs.url_verdicts(spark, sample_dir).collect()
    assert len(results) == len(urls)
    for row in results:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        matching_rules = [
            rule
            for rule in jobs.URL_RULES
            if re.match(rf"([^/]*\.)?{re.escape(rule)}", host.lower() + path)
        ]
        rule = max(matching_rules, key=len, default=None)
        verdict = jobs.URL_RULES.get(
            rule, "block" if row.bad_rate_bound > 0.5 else "allow"
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host.lower(),
            path,
            rule,
            verdict,
        )


def test_source_mixture(spark, sample_dir, texts):
    sources = dict(read_column_pairs(sample_dir, "documents", "doc_id", "source"))
    doc_sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts}
    source_sizes = Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[sources[doc_id]] += size
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(source_sizes))
    }
    targets = Counter()
    while (remaining_budget := 1.5 * source_sizes.total() - targets.total()) > 1e-6:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * source_sizes[source]
        }
        for source, weight in uncapped_weights.items():
            targets[source] = min(
                targets[source]
                + remaining_budget * weight / sum(uncapped_weights.values()),
                2 * source_sizes[source],
            )

    results = jobs.source_mixture(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in results} == doc_sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in results)
    for source, target in targets.items():
        source_rows = [row for row in results if sources[row.doc_id] == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_secret_findings(spark, sample_dir, texts):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    findings = {
        row.doc_id: row for row in jobs.secret_findings(spark, sample_dir).collect()
    }
    for doc_id, text in texts:
        matches = (
            (kind, match)
            for kind in rules
            for match in re.finditer(rules[kind][0], text)
        )
        spans = [
            (kind, *match.span())
            for kind, match in matches
            if len(match[1]) >= rules[kind][1]
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        assert findings[doc_id][1:5] == (*counts, sha256(serialized_spans.encode()))
        assert (
            ",".join(
                span
                for span in findings[doc_id].spans.split(",")
                if not span.startswith("novel")
            )
            == serialized_spans
        )
    assert any(row.spans for row in findings.values())
