"""The whole way from documents to a mixture.  All texts are made up."""

import random

import corpus_pipeline


def test_rows_without_or_with_repeated_ids(spark, table, scratch):
    """Clean rows stay once each, whatever their doc_id."""
    pick = random.Random(9)
    texts = [" ".join("".join(pick.choice("aeioubcd") for _ in range(pick.randint(2, 7))) for _ in range(60)) for _ in range(40)]
    ids = [*range(34), None, None, 50, 51, 51, 52]
    copies = [(50, texts[36]), (None, texts[34]), (51, texts[0])]
    rows = [(i, t, "one", "web") for i, t in [*zip(ids, texts), *copies]]
    table(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    table([(1, "none of the documents has these words")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "lang", "source", "size", "taken"]
    assert sorted((r["text"], r["doc_id"] or -1) for r in found.collect()) == sorted((t, i or -1) for i, t in zip(ids, texts))


def test_each_stage_drops_its_documents_and_keeps_other_columns(table, scratch, spark):
    """Of a near copy one stays, test items and unknown languages go; columns named like the stages' own pass through."""
    pick = random.Random(12)
    word = lambda letters: "".join(pick.choice(letters) for _ in range(pick.randint(2, 7)))
    text = lambda letters="aeioubcd": " ".join(word(letters) for _ in range(80))
    texts = {i: text() for i in range(30)}
    item = text()
    texts |= {40: texts[3] + " also", 41: f"{texts[4][:50]} {item} end", 42: text("жщюя"), 43: None, 44: texts[5].replace(" ", "  ")}
    rows = [(i, t, "one" if i < 40 else None, "web", i, -i, f"p{i}", 1.5 * i, f"c{i}") for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, _row long, size long, lang_pred string, lang_score double, contained string"
    table(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    table([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) - {3, 40, 5, 44} == set(range(30)) - {3, 5}
    assert len(set(found) & {3, 40}) == len(set(found) & {5, 44}) == 1
    assert all((r["_row"], r["lang_pred"], r["lang_score"], r["contained"]) == (i, f"p{i}", 1.5 * i, f"c{i}") for i, r in found.items())


def test_without_languages_or_documents(table, scratch, spark):
    schema = "doc_id long, text string, lang string, source string"
    table([(1, "some words here", None, None), (2, "other words there", None, None)], schema).write.parquet(f"{scratch}/a/documents.parquet")
    table([(1, "x", None, None)], schema).where("doc_id = 2").write.parquet(f"{scratch}/b/documents.parquet")
    for folder in "ab":
        table([(1, "nothing of the kind")], "item_id long, text string").write.parquet(f"{scratch}/{folder}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{scratch}/a").collect()} == {1, 2}
    assert corpus_pipeline.run(spark, f"{scratch}/b").collect() == []
