"""Classifiers on invented texts: held-out accuracy, odd rows, and no use of held-out labels."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from farelake.llm import labelled, language, quality, toxicity
from farelake.llm.words import text_of

random.seed(5)
SYLLABLES = "ba le mi no ru ta ke so vi du".split()


def prose(n=40):
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(n)) + "."


def test_quality_tells_prose_from_noise():
    noise = lambda: prose().upper().replace(" ", "!! ")
    sample = pd.DataFrame([(prose(), 1) for _ in range(80)] + [(noise(), 0) for _ in range(80)], columns=["text", "label"])
    model = quality.fit(sample)
    scores = quality.score(model, text_of(pa.array([prose() for _ in range(30)] + [noise() for _ in range(30)] + [None, ""])))
    assert (scores[:30] > 0.5).all() and (scores[30:60] < 0.3).all()
    assert 0 <= scores[60] == scores[61] <= 1


def test_toxicity_finds_one_insult_in_a_long_text_and_ignores_groups():
    # Invented sentences; "zorgwit" stands for an insult.
    insult = lambda: f"{prose(60)} {random.choice(['muslim', 'gay'])} zorgwit {prose(60)}"
    sample = pd.DataFrame([(prose(120), 0) for _ in range(120)] + [(insult(), 1) for _ in range(120)], columns=["text", "label"])
    fair, plain = toxicity.fit(sample), toxicity.fit(sample, penalty=0.0)
    odds = lambda model, *texts: toxicity.log_odds(model, text_of(pa.array(texts)))
    assert (odds(fair, *[f"{prose(400)} zorgwit {prose(400)}" for _ in range(10)]) > 0).all()
    assert (odds(fair, *[prose(400) for _ in range(10)], "", None) < 0).all()
    neutral = ["a muslim family", "a christian family"]
    gap = lambda model: abs(np.subtract(*odds(model, *neutral)))
    assert gap(fair) < 0.5 * gap(plain)
    assert (odds(fair, *neutral) < 0).all()


@pytest.fixture(scope="module")
def network():
    other = str.maketrans("aeiou", "äöüßy")
    sample = pd.DataFrame([(prose(), "one") for _ in range(60)] + [(prose().translate(other), "two") for _ in range(60)], columns=["text", "label"])
    return language.fit(sample, pieces=4000), other


def test_language_of_whole_texts(network):
    net, other = network
    found = language.probabilities(net, text_of(pa.array([prose(3), prose(500), prose(3).translate(other), prose(500).translate(other), ""])))
    assert found.argmax(1)[:4].tolist() == [0, 0, 1, 1]
    assert np.allclose(found[:4].sum(1), 1, atol=1e-3) and not found[4].any()


def test_language_doesn_t_depend_on_neighbours(network):
    net, other = network
    text = prose(2)
    alone = language.probabilities(net, text_of(pa.array([text])))
    between = language.probabilities(net, text_of(pa.array([prose(90).translate(other), text, prose(90).translate(other)])))
    assert np.allclose(alone[0], between[1], atol=1e-5)


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    new = lambda *s: rng.normal(0, 0.5, s)
    net = language.Network(["a", "b"], [new(256, 24), new(256, 24)], [new(8, 24), new(8, 24)], new(16, 2), np.zeros(2))
    pieces, target = rng.integers(97, 100, (4, 6)), np.array([0, 1, 1, 0])

    def loss():
        both = np.concatenate([language._states(net, np.ascontiguousarray(pieces.T), way) for way in (0, 1)], 2)
        chance = language._softmax(both @ net.output + net.bias)
        return -np.log(chance[:, np.arange(4), target]).mean()

    found = language._gradients(net, pieces, target)
    for array, gradient, at in ((net.tables[0], found[0], (98, 3)), (net.recurrent[1], found[3], (2, 19)), (net.output, found[4], (1, 1))):
        array[at] += 1e-2
        up = loss()
        array[at] -= 2e-2
        down = loss()
        array[at] += 1e-2
        assert gradient[at] == pytest.approx((up - down) / 2e-2, abs=2e-3)


def test_scores_keep_all_rows_and_replace_a_clashing_column(spark):
    docs = spark.createDataFrame([(1, "ba le", 9), (2, None, 9), (2, "", 9), (None, "BA", 9)], "doc_id long, text string, toxicity int")
    model = toxicity.fit(pd.DataFrame({"text": [], "label": []}))
    rows = toxicity.add_scores(spark, docs, model).collect()
    assert len(rows) == 4 and all(0 <= r["toxicity"] <= 1 for r in rows)
    assert toxicity.add_scores(spark, docs.limit(0), model).count() == 0
    net = language.fit(pd.DataFrame({"text": ["abc"], "label": ["xx"]}))
    found = {r["text"]: r["lang_pred"] for r in language.add_language(spark, docs, net).collect()}
    assert found == {"ba le": "xx", None: "und", "": "und", "BA": "xx"}


def test_held_out_labels_are_never_sampled(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "concat('t', id) as text", "1 as quality")
    held = {f"t{r[0]}" for r in docs.where(labelled.held_out(docs["doc_id"])).collect()}
    for labels in (None, docs.select("doc_id", "quality")):
        sample = labelled.fitting_sample(docs if labels is None else docs.drop("quality"), "quality", labels)
        assert len(sample) == 500 - len(held) and not held & set(sample["text"])
