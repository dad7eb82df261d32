"""The text classifiers on held-out texts, which are made up from small word lists."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from usagelens.llm import language_id, quality, toxicity
from usagelens.llm.text import text_chunks

WORDS = {"aa": ["onth", "ering", "shou", "thand"], "bb": ["pfung", "keits", "schul", "vertz"], "cc": ["llogo", "cione", "rezas", "ueque"]}


def prose(random_: random.Random, lang: str, count: int) -> str:
    return " ".join("".join(random_.sample(WORDS[lang], 2)) for _ in range(count)) + "."


def scores(model, texts: list[str]) -> np.ndarray:
    return np.concatenate([model.scores(data, offsets) for _, _, data, offsets in text_chunks(pa.array(texts))])


def test_languages_of_unseen_texts(spark):
    random_ = random.Random(1)
    rows = [(i, prose(random_, lang, 30), lang) for i, lang in enumerate(list(WORDS) * 20)]
    rows += [(90, None, "aa"), (91, prose(random_, "aa", 9), None)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    new = [(lang, prose(random_, lang, 20)) for lang in WORDS for _ in range(5)] + [("und", None), ("und", ""), ("und", "12 !?")]
    got = language_id.identify_languages(spark.createDataFrame(new, "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in got)
    none = language_id.identify_languages(spark.createDataFrame(new, "lang string, text string"), None)
    assert {r.lang_pred for r in none.collect()} == {"und"}


@pytest.mark.parametrize("tiny", ["", "o", "ok", "oké"])
def test_tables_of_one_tiny_text(spark, tiny):
    random_ = random.Random(8)
    rows = [(i, prose(random_, "aa", 9), "aa") for i in range(5)] + [(9, tiny, "bb")]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    one = spark.createDataFrame([(tiny,)], "text string")
    assert language_id.identify_languages(one, model).first().lang_pred in ("aa", "bb", "und")
    toxic = toxicity.train([tiny, prose(random_, "aa", 9)], np.array([1, 0]))
    assert 0 <= toxicity.score_toxicity(one, toxic).first().toxicity <= 1
    parts = [quality.shape_features(data, offsets) for _, _, data, offsets in text_chunks(pa.array([tiny] * 4))]
    judged = quality.train(np.concatenate(parts), np.concatenate(parts))
    assert 0 <= quality.score_quality(one, judged).first().quality_score <= 1


def test_codewords_stay_apart():
    for count in (3, 5, 12, 30):
        code = language_id.codewords(count)
        distances = (code[:, None] != code[None, :]).sum(axis=2) + 99 * np.eye(count)
        assert distances.min() >= 2


def test_toxic_words_are_found_in_long_texts_and_misspelt(spark):
    random_ = random.Random(4)
    bad = ["wretched", "horrible"]  # stand-ins for toxic words
    clean = [prose(random_, random_.choice(list(WORDS)), random_.randint(5, 200)) for _ in range(300)]
    toxic = [f"{text} {random_.choice(bad)} {prose(random_, 'aa', 20)}" for text in clean[:80]]
    model = toxicity.train(toxic[:60] + clean[80:], np.array([1] * 60 + [0] * 220))
    assert (scores(model, toxic[60:]) >= toxicity.THRESHOLD).all()
    assert (scores(model, clean[:80]) < toxicity.THRESHOLD).mean() > 0.95
    assert scores(model, [f"{clean[0]} wretchedd horible"])[0] > scores(model, [clean[0]])[0]
    assert toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int")) is None


def test_quality_from_positives_and_a_mixture():
    random_ = random.Random(6)

    def good():
        return prose(random_, random_.choice(list(WORDS)), random_.randint(20, 80)).capitalize()

    def junk():
        return good().upper().replace(" ", "!! ") if random_.random() < 0.5 else good().replace(" ", "$$$ ")

    def features(texts):
        return np.concatenate([quality.shape_features(data, offsets) for _, _, data, offsets in text_chunks(pa.array(texts))])

    model = quality.train(features([good() for _ in range(400)]), features([good() for _ in range(560)] + [junk() for _ in range(240)]))
    assert 0.55 < model.prior < 0.85
    assert (scores(model, [good() for _ in range(100)]) >= quality.THRESHOLD).all()
    assert (scores(model, [junk() for _ in range(100)]) < quality.THRESHOLD).all()


def test_scores_of_odd_rows(spark):
    """NULL, empty, repeated and very long texts, and columns with the names of the scores."""
    random_ = random.Random(9)
    good = [prose(random_, "aa", 60) for _ in range(300)]
    toxic = toxicity.train(good[80:] + [text + " vileword" for text in good[:80]], np.repeat([0, 1], [220, 80]))
    parts = [quality.shape_features(data, offsets) for _, _, data, offsets in text_chunks(pa.array(good))]
    judged = quality.train(np.concatenate(parts), np.concatenate(parts))
    texts = [None, "", good[0], good[0], good[0] + " VILEWORD", " ".join(good) * 200]
    documents = spark.createDataFrame([(i, text, 5.0, "x") for i, text in enumerate(texts)], "doc_id long, text string, toxicity double, quality_score string")
    scored = quality.score_quality(toxicity.score_toxicity(documents, toxic), judged).orderBy("doc_id").collect()
    assert [r.text for r in scored] == texts
    assert [r.toxicity >= toxicity.THRESHOLD for r in scored] == [False, False, False, False, True, False]
    assert [r.quality_score >= quality.THRESHOLD for r in scored] == [False, False, True, True, True, True]
    assert scored[2][2:] == scored[3][2:]
    assert toxicity.score_toxicity(documents.limit(0), toxic).count() == quality.score_quality(documents.limit(0), judged).count() == 0
