from collections import Counter

import pytest

from seismart.llm.curriculum import (
    plan_mixture,
    allocate_source_budgets,
    training_order,
)
from tests.llm.support import collect_multiset, make_corpus, edge_case_rows, random_text

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 60, "c": 130, "d": 50}
    schedules = {"a": [5], "b": [1, 3], "c": [0, 2, 0]}
    assert allocate_source_budgets(sizes, schedules, 1, 2) == {
        "a": 20,
        "b": 120,
        "c": 110,
        "d": 0,
    }
    assert allocate_source_budgets(sizes, schedules, 10, 2) == {
        "a": 20,
        "b": 120,
        "c": 260,
        "d": 0,
    }
    assert allocate_source_budgets(sizes, schedules, 0.064, 2) == pytest.approx(
        {"a": 10, "b": 4, "c": 2, "d": 0}
    )


@pytest.mark.parametrize("schedule", [[], [1, -1], [float("nan")]])
def test_rejects_invalid_schedules(schedule):
    with pytest.raises(ValueError, match="schedule"):
        allocate_source_budgets({"a": 1}, {"a": schedule}, 1, 1)


def test_training_order_follows_schedules(spark):
    schedules = {"rising": [0, 2], "early": [4, 0, 0], "late": [0, 0, 0, 0, 8]}
    cdfs = {"rising": lambda t: t * t, "early": lambda t: 1 - max(1 - 2 * t, 0) ** 2}
    cdfs["late"] = lambda t: max(4 * t - 3, 0) ** 2
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 11), list(schedules)[doc_id % 3])
        for doc_id in range(1500)
    ]
    documents = make_corpus(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    plan = plan_mixture(documents, schedules, budget=1.5)
    ordered_rows = training_order(plan).collect()
    target = plan.first().target
    assert training_order(plan).select("document.*").dtypes == documents.dtypes

    words_by_source, doc_counts = Counter(), Counter()
    for position, epoch, document in ordered_rows:
        assert epoch == doc_counts[document.doc_id]
        assert position == pytest.approx(words_by_source.total(), abs=40)
        progress = min(words_by_source["rising"] / target, 1) ** 0.5
        if progress > 0.2:
            assert all(
                words_by_source[source] / target
                == pytest.approx(cdf(progress), abs=0.02)
                for source, cdf in cdfs.items()
            )
        words_by_source[document.source] += len(document.text.split())
        doc_counts[document.doc_id] += 1
    assert set(doc_counts.values()) == {1, 2} and all(
        abs(total - target) <= 7.5 for total in words_by_source.values()
    )


def test_plan_handles_edge_case_rows_and_is_deterministic(spark):
    rows = [(*row, "Zed") for row in edge_case_rows()] + [
        (1, None, "blank"),
        (2, "left out", "unplanned"),
    ]
    rows += [
        (doc_id, random_text(doc_id, 100), [None, "é", "hot", "hot"][doc_id % 4])
        for doc_id in range(100, 900)
    ]
    requested_sources = []

    def get_schedules(sources):
        requested_sources.append(sources)
        return {"Zed": [1], "blank": [1], "hot": [0.2], "é": [9], None: [0.5, 0.3]}

    def collect_plan(documents):
        plan = plan_mixture(documents, get_schedules, budget=0.8)
        return collect_multiset(
            plan.selectExpr(
                "document.source",
                "document.doc_id",
                "size",
                "source_size",
                "target",
                "copies",
            )
        )

    actual = collect_plan(make_corpus(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    assert actual == collect_plan(
        make_corpus(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(7)
    ) and actual.total() == len(rows)
    assert requested_sources[0] == ["Zed", "blank", "hot", "unplanned", "é", None]
    for source in requested_sources[0]:
        _, _, sizes, source_sizes, targets, copies = zip(
            *(row for row in actual.elements() if row[0] == source)
        )
        assert (
            set(source_sizes) == {sum(sizes)} and 0 <= min(copies) and max(copies) <= 2
        )
        assert (
            abs(sum(size * count for size, count in zip(sizes, copies)) - targets[0])
            <= max(sizes) / 2
        )
    assert {(row[0], row[4]) for row in actual} >= {
        ("é", 40_000),
        ("blank", 0),
        ("unplanned", 0),
    }


def test_empty_table_and_too_many_sources(spark):
    assert training_order(
        plan_mixture(make_corpus(spark, [], SOURCE_DOCUMENT_SCHEMA), {})
    ).isEmpty()
    with pytest.raises(ValueError, match="max_sources"):
        plan_mixture(
            make_corpus(spark, [(1, "a", "x"), (2, "b", "y")], SOURCE_DOCUMENT_SCHEMA),
            {},
            max_sources=1,
        )
