"""All test texts, including the offensive ones, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cliptrail.llm import label_model, toxicity
from cliptrail.llm.voters import VOTERS, Lexicon, TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, make_df, prose

LEXICON_INSULTS = "idiot worthless scum buffoon".split()
OUT_OF_LEXICON_INSULTS = [f"grobz{suffix}" for suffix in "a e i o u ar en is".split()]


def make_toxic_text(seed, insults, words=80):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(3 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


def predict_labels(spark, classifier, texts):
    return [
        row.predicted
        for row in by_id(toxicity.score(documents(spark, texts), classifier))
    ]


def simulate_votes(num_copies):
    """Simulate five independent voters plus `num_copies` noisy copies of the least accurate one."""
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.6, 0.5, 0.7, 0.4], [0.05, 0.02, 0.1, 0.01, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    copies = [votes[:, 4] ^ (rng.random(len(y_true)) < 0.01) for _ in range(num_copies)]
    return y_true, np.column_stack([votes, *copies])


@pytest.mark.parametrize("echoes", [0, 4])
def test_label_model_recovers_accuracies_and_correlations_without_labels(echoes):
    y_true, votes = simulate_votes(echoes)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = label_model.fit(
        patterns, counts, np.full(len(patterns), label_model.UNKNOWN)
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.precisions == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.02
    )
    assert (model.correlations[4, 4:] > 0.9).all() and abs(
        model.correlations[0, 1:]
    ).max() < 0.05
    assert model.parents[5:].tolist() == [4] * echoes
    correlated_only = ~votes[:, :4].any(axis=1) & votes[:, 4:].all(axis=1)
    expected = y_true[correlated_only].mean()
    assert model.posterior(votes[correlated_only]) == pytest.approx(expected, abs=0.01)


def test_voters_match_whole_words_stems_and_patterns():
    cases = {
        "What a “MORON”.": {"stupidity"},
        "An oxymoron, or a scumbling technique": set(),
        "Idiotic. Shut up, you little liar!": {
            "stupidity",
            "dismissal",
            "name_calling",
        },
        "I will hurt you, sh*t": {"threat", "masked_word"},
        "WHY DO YOU NEVER LISTEN!": {"shouting"},
        "ESTÚPIDO": {"stupidity"},
        "": set(),
    }
    texts = TokenizedTexts(pa.array(cases.keys(), pa.binary()))
    votes = {voter.name: voter.votes(texts) for voter in VOTERS}
    matched_voters = [
        {name for name in votes if votes[name][row]} for row in range(len(cases))
    ]
    assert matched_voters == [*cases.values()]
    with pytest.raises(ValueError, match="stem"):
        Lexicon("short", ["ab*"])


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    texts = [prose(n, 80) for n in range(400)] + [
        make_toxic_text(n, LEXICON_INSULTS * 3 + OUT_OF_LEXICON_INSULTS)
        for n in range(60)
    ]
    classifier = toxicity.train(documents(spark, texts))
    unseen_texts = [
        make_toxic_text(900, OUT_OF_LEXICON_INSULTS),
        make_toxic_text(901, ["grobzette", "grobzing"]),
        make_toxic_text(902, LEXICON_INSULTS),
    ]
    assert predict_labels(spark, classifier, [*unseen_texts, prose(903, 80)]) == [
        1,
        1,
        1,
        0,
    ]


def test_classifier_learns_new_language_from_labels_and_handles_edge_cases(spark):
    duplicate_text = (
        make_toxic_text(77, OUT_OF_LEXICON_INSULTS) + " harmless bystander phrase"
    )
    texts = [make_toxic_text(n, OUT_OF_LEXICON_INSULTS) for n in range(40)] + [
        duplicate_text
    ] * 100
    label_rows = [(n, 1) for n in range(0, 140, 2)] + [
        (n, 0) for n in range(140, 540, 2)
    ]
    label_rows += [(0, 0), (2, 1), (141, None), (None, 1), (9999, 1)]
    texts += [*(prose(n, 80) for n in range(400)), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, [*texts, "no id"], [*range(len(texts)), None])
    labels_df = make_df(spark, "doc_id int, toxic int", label_rows).withColumn(
        "text", F.lit("extra")
    )
    classifier = toxicity.train(docs_df.withColumn("toxic", F.lit(1)), labels_df)

    toxic = [
        make_toxic_text(900, OUT_OF_LEXICON_INSULTS),
        make_toxic_text(901, OUT_OF_LEXICON_INSULTS, 3000),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        "harmless bystander phrase",
        prose(902, 40_000) + " grobza",
    ]
    assert predict_labels(spark, classifier, toxic + clean) == [1] * len(toxic) + [
        0
    ] * len(clean)
    edge_cases_df = documents(
        spark, [None, "", "unknown", toxic[0], toxic[0]], [1, 1, 2, None, None]
    )
    scores = [row.score for row in by_id(toxicity.score(edge_cases_df, classifier))]
    assert 0 < scores[0] == scores[1] == scores[2] < scores[3] == scores[4] <= 1


def test_classifier_trained_on_empty_corpus_flags_nothing(spark):
    classifier = toxicity.train(
        documents(spark, []), make_df(spark, "doc_id long, toxic int", [])
    )
    assert predict_labels(spark, classifier, ["idiot", None]) == [0, 0]
    assert predict_labels(spark, classifier, []) == []


@pytest.mark.parametrize("weights", [{}, {"grobz*": 9.5, "idiot": 4.25}])
def test_classifier_save_and_load_preserves_scores(spark, tmp_path, weights):
    classifier = toxicity.Classifier([*weights], np.array([*weights.values()]), -3.0)
    classifier.save(spark, str(tmp_path / "model"))
    loaded = toxicity.Classifier.load(spark, str(tmp_path / "model"))
    docs_df = documents(spark, ["you grobzing idiot", "an idiot", "fine", None])
    assert by_id(toxicity.score(docs_df, loaded)) == by_id(
        toxicity.score(docs_df, classifier)
    )
