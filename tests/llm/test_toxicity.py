import pytest
from pyspark.sql import functions as F

from sprocket.llm.toxicity import Lexicon, density, fit_lexicon, fold, score_toxicity


def test_disguised_words_match_and_exceptions_do_not():
    found = Lexicon({" trash ": 2.0, " idiot ": 3.0, " stup": 1.0}).automaton()
    assert density("You 1D10T!", found) == density("you idiot", found) > 0
    assert density("уоu іdіоt", found) == density("you idiot", found)  # Cyrillic look-alikes
    assert density("the trash can", found) == 0 < density("trash", found)
    assert density("stupidity", found) > 0 == density("a stamp", found)
    assert fold(None).strip() == "" and density(None, found) == density("", found) == 0


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up texts: every fifth one holds an insult.
    docs = [(i, "some plain words " * (8 + i % 7) + ("what a moron " if i % 5 == 0 else "")) for i in range(200)]
    docs += [(900, None), (901, "")]
    labels = [(i, int(i % 5 == 0)) for i in range(150)]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_learns_from_labels_and_scores_all_rows(tables):
    docs, labels = tables
    lexicon = fit_lexicon(docs, labels, F.lit(True))
    found = {r.doc_id: r.toxicity for r in score_toxicity(docs.withColumn("toxicity", F.lit("old")), lexicon).collect()}
    assert {i for i, score in found.items() if score >= 0.7} == set(range(0, 200, 5)) and len(found) == 202


def test_without_labels_nothing_is_toxic(tables):
    docs, labels = tables
    lexicon = fit_lexicon(docs, labels.limit(0), F.lit(True))
    assert score_toxicity(docs, lexicon).where("toxicity >= 0.7").count() == 0
    assert score_toxicity(docs.limit(0), lexicon).count() == 0


def test_learns_insults_of_a_rare_language(spark):
    # Made-up texts: 8 of 1,008 toxic ones are in another language.
    docs = [(i, "some plain words " * 5 + ("what a moron" if i < 1000 else "")) for i in range(4000)]
    docs += [(5000 + i, "nokkur venjuleg orð " * 5 + ("þvílíkur asni" if i < 8 else "")) for i in range(40)]
    labels = [(i, int(i < 1000 or 5000 <= i < 5008)) for i, _ in docs]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    lexicon = fit_lexicon(df, spark.createDataFrame(labels, "doc_id long, toxic int"), F.lit(True))
    found = {r.doc_id for r in score_toxicity(df, lexicon).where("toxicity >= 0.7").collect()}
    assert found == {i for i, toxic in labels if toxic}
