from pyspark.sql import functions as F

from adpulse.llm.language_id import UNDETERMINED, fit, held_out, identify, in_known_language
from tests.llm.rows import ODD_TEXTS, documents

# Made-up short sentences in three languages.
WORDS = {
    "en": "the house and water of this morning with three little birds that sing about winter".split(),
    "de": "das haus und wasser von diesem morgen mit drei kleinen vögeln die über den winter singen".split(),
    "es": "la casa y agua de esta mañana con tres pequeños pájaros que cantan sobre el invierno".split(),
}


def sentence(lang, i):
    words = WORDS[lang]
    return " ".join(words[(i * k + k * k) % len(words)] for k in range(3, 12)).capitalize() + "."


def labelled(spark):
    return documents(spark, [sentence(lang, i) for i in range(60) for lang in WORDS], langs=list(WORDS))


def test_held_out_sentences_are_recognised(spark):
    docs = labelled(spark)
    found = identify(docs.where(held_out("doc_id")), fit(docs.where(~held_out("doc_id")))).collect()
    assert len(found) > 20
    assert sum(r["lang_pred"] == r["row"]["lang"] for r in found) >= 0.95 * len(found)
    assert all(0.4 < r["score"] <= 1 for r in found)


def test_unseen_words_are_told_by_their_parts(spark):
    found = identify(documents(spark, ["Wintermorgenwasser kleinenhaus", "mañanapequeños casasobre", "ÜBER DIE VÖGELN"]), fit(labelled(spark)))
    assert [r["lang_pred"] for r in found.orderBy("row.doc_id").collect()] == ["de", "es", "de"]


def test_odd_texts_have_no_language_and_keep_their_row(spark):
    docs = documents(spark, ODD_TEXTS + ["123 !? 。 \U0001f600", "字"], ids=[None] * 13)
    rows = identify(docs, fit(labelled(spark))).collect()
    assert len(rows) == 13
    for r in rows:
        assert (r["lang_pred"] == UNDETERMINED) == (not any(map(str.isalpha, r["row"]["text"] or "")))
        assert r["row"]["kept"] == "no"


def test_no_labels_and_empty_tables(spark):
    docs = labelled(spark)
    nothing = fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r["lang_pred"], r["score"]) for r in identify(docs, nothing).collect()} == {(UNDETERMINED, 0.0)}
    assert identify(docs.limit(0), fit(docs)).count() == 0


def test_filter_keeps_clean_texts_and_columns(spark):
    docs = labelled(spark).union(documents(spark, [None, "", "12 34"]))
    kept = in_known_language(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 180


def test_rare_and_letterless_labels_win_no_texts(spark):
    docs = labelled(spark)
    rare = documents(spark, ["qua zuv"], langs=["rare"]).union(documents(spark, ["12 34", "!?"], langs=["none"]))
    model = fit(docs.union(rare))
    assert model.languages == ["de", "en", "es", "rare"]
    found = identify(docs.union(rare), model).collect()
    assert all(r["lang_pred"] == ("und" if r["row"]["lang"] == "none" else r["row"]["lang"]) for r in found)


def test_a_language_of_copies_is_learned(spark):
    # Made-up texts: whichever hash the repeated one has, a sample by the number of rows leaves out some of these labels.
    copies = [documents(spark, [f"zuv{c} qua{c}"] * 60, langs=[f"copies {c}"]) for c in "abcdef"]
    docs = labelled(spark)
    for more in copies:
        docs = docs.union(more)
    assert len(fit(docs, texts=6).languages) == 9


def test_filter_keeps_texts_of_labels_that_are_alike(spark):
    labels = ["en-US", "en-GB", "en-AU", "en-CA"]
    docs = documents(spark, [sentence("en", i) for i in range(400)], langs=labels)
    assert in_known_language(docs).count() == 400


def test_filter_drops_scripts_that_no_label_teaches(spark):
    docs = labelled(spark).union(documents(spark, ["Это предложение на другом языке", "这是 另一种 语言", "The house и вода of this morning"], langs=[None]))
    assert in_known_language(docs).count() == 181
