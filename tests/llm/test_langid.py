"""Language identification on made-up texts of three invented languages."""

import random

from pyspark.sql import functions as F

from apledger.llm.langid import N, ngrams, predict_language, train_language_filters

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "eng", "ort", "und"], "cc": ["привет", "мир", "да", "нет"]}


def text(lang, words, seed):
    rnd = random.Random(f"{lang}{seed}")
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words))


def labelled(spark):
    return spark.createDataFrame([(i, text(lang, 40, i), lang) for lang in SYLLABLES for i in range(40)] + [(99, "no label", None), (98, None, "aa")],
                                 "doc_id long, text string, lang string")


def test_held_out_accuracy_and_odd_texts(spark):
    filters = train_language_filters(labelled(spark), "doc_id", "text", "lang")
    assert filters.languages == ["aa", "bb", "cc"]
    rows = [(text(lang, 12, 1000 + i).upper(), lang) for lang in SYLLABLES for i in range(30)]
    rows += [(None, "und"), ("", "und"), ("12 34 !?", "und"), (text("bb", 60_000, 1), "bb"), ("x", "aa"), ("same", None), ("same", None)]
    data = spark.createDataFrame([(t, want, 5) for t, want in rows], "text string, want string, score int")
    got = predict_language(data, "text", filters)
    assert got.columns == ["text", "want", "lang_pred", "score"]
    assert got.where("want <> lang_pred").count() == 0
    assert got.where("score < 0 or score > 1 or score is null").count() == 0
    assert got.where("lang_pred = 'und' and score <> 0").count() == 0
    assert got.where("text = 'same'").distinct().count() == 1


def test_nothing_learned(spark):
    unlabelled = labelled(spark).withColumn("lang", F.lit(None).cast("string"))
    filters = train_language_filters(unlabelled, "doc_id", "text", "lang")
    got = predict_language(unlabelled.select("text"), "text", filters)
    assert {tuple(r) for r in got.select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert predict_language(unlabelled.limit(0), "text", train_language_filters(labelled(spark), "doc_id", "text", "lang")).count() == 0


def test_ngrams_stay_inside_their_text():
    grams, owner, has_letters = ngrams(["abc, abc", None, "ABC", "12"])
    assert has_letters.tolist() == [True, False, True, False]
    assert owner.tolist() == [0] * (len(" abc abc ") - N + 1) + [2] * (len(" abc ") - N + 1)
    assert set(grams[owner == 2]) < set(grams[owner == 0])
