import tracemalloc

import numpy as np

from curbside.llm.language import SLOTS, SWITCH, LanguageModel, document_languages, identify_languages, learn_languages, script, words_of


def test_held_out_documents(spark, sf001):
    rows = document_languages(spark, sf001).where("held_out").collect()
    true = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) > 200
    assert sum(r.lang_pred == true[r.doc_id] for r in rows) > 0.97 * len(rows)


def test_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    model = LanguageModel(["a", "b"], np.zeros((1, 2)), [set(), set()])
    for _ in range(300):
        scores = -rng.choice([0, 3, 6], (8, 2)).astype(float) * rng.choice([1, 3])
        cost = lambda path: sum(scores[i, s] for i, s in enumerate(path)) - SWITCH * np.count_nonzero(np.diff(path))
        best = max(cost([n >> i & 1 for i in range(8)]) for n in range(256))
        assert np.isclose(cost(model.path(scores).tolist()), best)


def test_spans_scripts_and_odd_texts(spark):
    english, russian = "the cat sat on the mat and the dog was there with them", "кошка сидела на ковре и собака была там вместе с ними"
    labelled = spark.createDataFrame([(english, "en"), (russian, "ru"), (None, "en"), ("x", None)], "text string, lang string")
    model = learn_languages(labelled)
    mixed = f"{english}. {russian}"
    frame = spark.createDataFrame([(1, mixed, 3), (2, None, 3), (3, " 12 !?", 3), (3, "кот", 3), (4, "", 3)], "doc_id long, text string, score long")
    rows = identify_languages(frame, model).collect()
    assert [r.lang_pred for r in rows] == ["ru", "und", "und", "ru", "und"]
    assert [(mixed[s.start : s.end], s.lang) for s in rows[0].spans] == [(english, "en"), (russian, "ru")]
    assert all(0 <= r.score <= 1 for r in rows)
    assert script("кот") == "cyrillic" and script("été") == "latin" and script("漢字") == "han"


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert learn_languages(empty) is None
    assert identify_languages(empty, None).count() == 0
    assert identify_languages(spark.createDataFrame([("some text",)], "text string"), None).first().lang_pred == "und"


def test_long_runs_of_letters_count_whole(spark):
    english, russian = "the cat sat on the mat and the dog was there with them", "кошка сидела на ковре и собака была там вместе с ними"
    model = learn_languages(spark.createDataFrame([(english, "en"), (russian, "ru")], "text string, lang string"))
    side, middle = "thecatsatonthemat" * 8, "кошкасиделанаковре" * 20
    text = f"1 {side}{middle}{side} 2"
    assert "".join(words_of(text)) == side + middle + side and max(map(len, words_of(text))) <= 40
    lang, _, spans = model.identify([text])[0]
    assert lang == "ru" and [(text[s["start"] : s["end"]], s["lang"]) for s in spans] == [(side, "en"), (middle, "ru"), (side, "en")]


def test_numbers_that_are_not_digits_are_no_letters():
    assert words_of("½ ² ① 7 x² año") == ["x²", "año"]


def test_many_new_words_take_little_memory():
    model = LanguageModel(list("abcdefgh"), np.zeros((SLOTS, 8)), [{"latin"}] * 8)
    words = [f"{a}{b}{c}{d}word" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop" for c in "abcdefghijklmnop" for d in "abcdefghij"]
    tracemalloc.start()
    scores = model.words(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.shape == (len(words), 8) and peak < 80e6
