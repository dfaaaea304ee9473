import corpus_pipeline
from paddock.llm.exact_dedup import find_copies


def test_stages_on_whole_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "token_ids"]
    rows = out.collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and 0.5 * docs.count() < len(ids) < docs.count()
    originals = {r.doc_id: r for r in docs.collect()}
    assert all(r[:5] == originals[r.doc_id][:5] and r.token_ids for r in rows)
    leaked = {r.doc_id for r in corpus_pipeline.decontamination.run_leaks(spark, sf001).collect()}
    assert leaked and not leaked & set(ids)
    assert find_copies(out).where("group_size > 1").count() == 0


def test_filters_on_odd_rows(spark, sf001):
    text = "A few words made up for this test, which say nothing much but are long enough to be a text of their own."
    rows = [(None, text, 1), (None, text, 2), (3, text, 3), (3, text, 4), (5, None, 5), (6, "", 6), (7, text + " More.", 7), (None, "alone", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms int")
    kept = {name: sorted((r.doc_id for r in stage(spark, docs, sf001).collect()), key=str) for name, stage in corpus_pipeline.STAGES[:4]}
    everything = sorted((r[0] for r in rows), key=str)
    assert kept["quality"] == kept["decontamination"] == everything
    assert kept["exact dedup"] == [3, 5, 7, None] and kept["near dedup"] == kept["exact dedup"]
    for _, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs.limit(0), sf001)
        assert out.columns == docs.columns and out.count() == 0


def test_rows_that_share_an_id_or_have_none(spark, sf001):
    a, b = "A text made up for this test about a mill by a river.", "Quite another one, invented too, on ships and far harbours."
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    low, high = -2 ** 63, 2 ** 63 - 1
    rows = [(5, a), (3, a), (5, b), (None, a), (None, item), (None, item), (7, item), (7, "Short."), (high, "Last."), (low, "Last."), (None, "Last.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = {(3, a), (5, b), (7, item), (7, "Short."), (low, "Last.")}
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = [tuple(r) for r in stage(spark, docs, sf001).collect()]
        assert len(kept) == len(once) and set(kept) == once
    kept = [tuple(r) for r in corpus_pipeline.drop_leaks(spark, docs, sf001).collect()]
    assert sorted(kept, key=str) == sorted((r for r in rows if r[1] != item), key=str)
