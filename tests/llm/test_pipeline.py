"""The whole corpus pipeline over a small folder made up for the test, with columns named like the pipeline's own."""

import corpus_pipeline

WORDS = "the quiet river runs past old mills where children used to fish for trout and eels every warm summer evening".split()
OWN = ("row", "counts", "spans", "finds", "removed", "term", "kept", "others", "first", "a.b")


def test_all_stages_keep_clean_documents_and_foreign_columns(spark, scratch):
    clean = {i: " ".join(f"{w}{i}" if n % 3 == i % 3 else w for n, w in enumerate(WORDS * 2)) for i in range(6)}
    clean = {i: " ".join(f"{w}{'abcdef'[i]}{n}" for n, w in enumerate(t.split())) for i, t in clean.items()}
    question = " ".join(f"ask{n}" for n in range(30))
    rows = [(i, t) for i, t in clean.items()]
    rows += [(10, clean[0]), (11, "too short"), (12, None), (13, "so " + question), (14, clean[1] + " mail jo@home.test now")]
    own = [f"`{c}` string" for c in OWN]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), *OWN) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(own))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns, name
        assert {tuple(r)[5:] for r in left.collect()} == {OWN}, name
    assert {r.doc_id: r.text for r in left.collect()} == clean

    encoded = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in encoded} == set(clean) and all(r.restored and r.n_tokens == len(r.token_ids) > 0 for r in encoded)
