import random

import numpy as np
import pyarrow as pa
import pytest

from seismart.llm.arrays import hash_words
from seismart.llm.toxicity import (
    TABLE_ROWS,
    FactorizationMachine,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import make_corpus, edge_case_rows, random_text, random_words

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults and groups. Each insult is toxic only when paired with its group, so no single word is predictive.
INSULTS = ("grub", "slug")
GROUPS = ("zorks", "blips")


def make_labelled_comments(doc_ids: range) -> tuple[list, dict[int, int]]:
    rows, labels = [], {}
    for doc_id in doc_ids:
        insult_idx = doc_id % 2
        group_idx = doc_id // 2 % 2
        words = [
            *random_words(doc_id, 12, vocabulary=3000),
            INSULTS[insult_idx],
            GROUPS[group_idx].title() + "!",
        ]
        rows.append((doc_id, " ".join(random.Random(doc_id).sample(words, len(words)))))
        labels[doc_id] = int(insult_idx == group_idx)
    return rows, labels


def held_out_accuracy(spark, **hyperparams) -> float:
    (train_rows, train_labels), (test_rows, test_labels) = make_labelled_comments(
        range(800)
    ), make_labelled_comments(range(1000, 1200))
    model = train_toxicity_model(
        make_corpus(spark, train_rows),
        make_corpus(spark, train_labels.items(), LABEL_SCHEMA),
        **hyperparams,
    )
    scores = score_toxicity(make_corpus(spark, test_rows), model).collect()
    return sum((score >= 0.5) == test_labels[doc_id] for doc_id, score in scores) / len(
        test_labels
    )


def test_latent_factors_learn_interactions_that_linear_model_misses(spark):
    assert held_out_accuracy(spark) > 0.98
    assert held_out_accuracy(spark, rank=0) < 0.6


def test_learns_rare_insult_alongside_frequent_insult(spark):
    # Both insults are synthetic.
    train_rows = [
        (doc_id, random_text(doc_id, 30) + (" snarfblat" if doc_id % 8 == 0 else ""))
        for doc_id in range(400)
    ]
    train_rows += [
        (doc_id, random_text(doc_id, 30) + " glörp") for doc_id in (400, 408, 416)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in train_rows]
    model = train_toxicity_model(
        make_corpus(spark, train_rows), make_corpus(spark, labels, LABEL_SCHEMA)
    )
    test_rows = [
        (doc_id, random_text(doc_id, 30) + (" glörp" if doc_id % 2 else ""))
        for doc_id in range(1000, 1040)
    ]
    scores = score_toxicity(make_corpus(spark, test_rows), model).collect()
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(
        range(1001, 1040, 2)
    )


def test_handles_edge_case_rows_and_labels(spark):
    train_rows = [
        (doc_id, random_text(doc_id, 30) + (" Snarfblat" if doc_id % 8 == 0 else ""))
        for doc_id in range(100, 500)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in train_rows]
    labels += [(None, 1), (101, None), (104, 0), (9001, 0), (7, 1)]
    model = train_toxicity_model(
        make_corpus(spark, train_rows + edge_case_rows()),
        make_corpus(spark, labels, LABEL_SCHEMA),
    )
    long_text = random_text(1, 30_000)
    test_rows = [
        (1, "you SNARFBLAT."),
        (2, "those snarfblats"),
        (3, long_text),
        (4, long_text + " snarfblat"),
    ]
    results = score_toxicity(
        make_corpus(spark, test_rows + edge_case_rows()), model
    ).collect()
    scores = dict(results)
    assert len(results) == len(test_rows + edge_case_rows()) and all(
        0 <= score <= 1 for _, score in results
    )
    assert {doc_id for doc_id, score in results if score >= 0.5} == {1, 2, 4}
    assert (
        scores[4] > scores[3]
        and scores[9001] == scores[9002] == scores[9003]
        and scores[9005] == scores[9006]
    )


def test_toxic_pair_score_is_position_invariant_in_long_text():
    factors = np.zeros((TABLE_ROWS, 1), np.float32)
    factors[hash_words(pa.array([INSULTS[0], GROUPS[0]])) % TABLE_ROWS] = 4
    model = FactorizationMachine(np.array([-4.0]), np.zeros(TABLE_ROWS), factors)
    filler = random_words(1, 1234)
    passage = [INSULTS[0], *random_words(2, 98), GROUPS[0]]
    texts = [
        " ".join([*filler[:offset], *passage, *filler[offset:]])
        for offset in range(len(filler) + 1)
    ]
    empty_score, *toxic_scores, benign_score = model.score(
        pa.array(["", *texts, " ".join(filler)])
    )
    assert (
        empty_score == benign_score < 0.1
        and min(toxic_scores) == max(toxic_scores) > 0.9
    )


def test_empty_tables(spark):
    model = train_toxicity_model(
        make_corpus(spark, []), make_corpus(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(
        make_corpus(spark, [(1, "anything")]), model
    ).first().score == pytest.approx(0.5)
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()
