from sprocket.llm.language import fit_languages, identify


def test_tells_languages_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(docs.where("doc_id % 3 <> 0"))
    held_out = identify(docs.where("doc_id % 3 = 0"), model)
    assert held_out.where("language = lang").count() >= 0.98 * held_out.count()


def test_odd_texts(spark):
    known = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der hund und die katze"), (None, "x"), ("fr", None)], "lang string, text string")
    model = fit_languages(known)
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "12 ... 5"), (4, "the dog " * 100_000), (5, "漢字漢字" * 50)], "doc_id long, text string")
    found = {r.doc_id: r for r in identify(texts, model).collect()}
    assert [found[i].language for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert found[1].confidence == 0 and found[5].surprising and not found[4].surprising
    assert {r.language for r in identify(texts, fit_languages(known.limit(0))).collect()} == {"und"}
    assert identify(texts.limit(0), model).count() == 0


def test_a_result_does_not_depend_on_neighbouring_rows(spark):
    model = fit_languages(spark.createDataFrame([("en", "the cat and the dog"), ("de", "der hund und die katze")], "lang string, text string"))
    alone = identify(spark.createDataFrame([("dog",)], "text string"), model).first()
    after = identify(spark.createDataFrame([("katze",), ("dog",)], "text string").coalesce(1), model).collect()[1]
    assert alone == after
