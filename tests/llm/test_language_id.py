import random
from itertools import combinations

import numpy as np
import pytest

from seismart.llm.language_id import (
    LanguageModel,
    build_codebook,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from seismart.llm.training import balanced_sample
from tests.llm.support import collect_multiset, make_corpus, edge_case_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for each synthetic language.
SYLLABLES = {
    lang: syllables.split()
    for lang, syllables in {
        "aa": "ka ki ku na no ma to",
        "bb": "sch ung ein ver ch na to",
        "cc": "eau oi ré que ç ma to",
        "dd": "ción os ll ñ ez ka no",
        "ee": "ст ов ни на ко",
        "ff": "的 是 不 了 人",
        "gg": "th ing wh ly ed ch os",
        "hh": "yy ää kk ll ss ki na",
    }.items()
}


def random_sentence(lang: str, seed: int, num_words: int = 20) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_sentence(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(300 if lang == "aa" else 30)
    ]
    rows += [(None, None, "aa"), (1, "123", "zz"), (2, "text", None)]
    return train_language_model(
        make_corpus(spark, rows, LABELLED_SCHEMA), sample_size=400
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_differ_in_over_a_quarter_of_their_bits(languages):
    assert all(
        (a != b).mean() > 0.25 for a, b in combinations(build_codebook(languages), 2)
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = build_codebook(4)
    uniform_model = LanguageModel(
        tuple("abcd"), codebook, np.full(codebook.shape, 1 / 7), np.zeros((2, 7)), 1
    )
    assert (
        uniform_model.distances(3.0 * codebook[2] * (1 - 2 * np.eye(7))).argmin(axis=1)
        == 2
    ).all()
    differing_bits = np.flatnonzero(codebook[0] != codebook[1])[:2]
    ambiguous_scores = 3.0 * codebook[[0]]
    reliability = uniform_model.reliability.copy()
    ambiguous_scores[0, differing_bits] *= -1.1
    reliability[0, differing_bits] /= 2
    assert uniform_model.distances(ambiguous_scores).argmin() == 1
    assert (
        LanguageModel(tuple("abcd"), codebook, reliability, np.zeros((2, 7)), 1)
        .distances(ambiguous_scores)
        .argmin()
        == 0
    )


def test_classifies_unseen_texts(spark, model):
    true_labels = dict(enumerate(list(SYLLABLES) * 10, 1000))
    predictions = identify_languages(
        make_corpus(
            spark, [(i, random_sentence(lang, i)) for i, lang in true_labels.items()]
        ),
        model,
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert {row.doc_id: row.lang_pred for row in predictions} == true_labels
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_prediction_uses_full_text(spark, model):
    documents = make_corpus(
        spark,
        [(1, random_sentence("bb", 1, 5000) + " " + random_sentence("cc", 1, 60_000))],
    )
    assert identify_languages(documents, model).first().lang_pred == "cc"


def test_mixed_language_text_is_ambiguous(spark, model):
    rows = [
        (
            num_words,
            random_sentence("bb", 1, num_words)
            + " "
            + random_sentence("cc", 1, 200 - num_words),
        )
        for num_words in range(201)
    ]
    ambiguous_ids = [
        row.doc_id
        for row in identify_languages(make_corpus(spark, rows), model)
        .where("ambiguous")
        .collect()
    ]
    assert ambiguous_ids and 50 < min(ambiguous_ids) and max(ambiguous_ids) < 150


def test_edge_case_rows(spark, model):
    predictions = identify_languages(
        make_corpus(spark, [*edge_case_rows(), (1, "12 ½ 🙂 _")]), model
    ).collect()
    assert len(predictions) == len(edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0, True)} == {
        1,
        9001,
        9002,
        9003,
        9004,
        None,
    }


def test_drop_unidentified_keeps_full_rows(spark, model):
    documents = make_corpus(
        spark,
        [
            (1, random_sentence("dd", 1)),
            (1, random_sentence("dd", 1)),
            (2, "???"),
            (3, None),
        ],
    )
    identified = drop_unidentified(documents, model)
    assert identified.dtypes == documents.dtypes and [
        row.doc_id for row in identified.collect()
    ] == [1, 1]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, True)), ([(1, "abc", "aa")], ("aa", 1, False))],
)
def test_training_on_zero_or_one_language(spark, rows, expected):
    model = train_language_model(make_corpus(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(make_corpus(spark, [(1, "xyz")]), model).first()[1:]
        == expected
    )
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 30, 'rare', 'common') AS label")
    sample = collect_multiset(balanced_sample(df, "id", df.id, 200))
    assert (
        100 < len(sample) <= 200
        and sum(label == "rare" for label, _, _ in sample) == 30
    )
    assert (
        collect_multiset(balanced_sample(df.repartition(5), "id", df.id, 200)) == sample
    )
