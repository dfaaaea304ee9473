from pyspark.sql import functions as F

from paddock.llm.quality import judge_quality, posterior_by_votes, run_quality, with_votes

FINE = "The cat sat on the mat and it was happy with that for a while, then the dog came by and all of them slept in the sun."


def test_rules_vote(spark):
    texts = {"fine": FINE, "short": "Hello there.", "loud": FINE.upper(), "signs": " | ".join(FINE.split()),
             "marks": FINE.replace(" ", "$$$ "), "again": "The the " + "dog " * 40}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = dict(map(tuple, with_votes(docs).select("name", "votes").collect()))
    assert "p" not in got["fine"] and set(got["short"]) == {"-"}
    assert [got[k][i] for i, k in enumerate(["loud", "marks", "signs"])] == ["p"] * 3 and got["again"][4] == "p"


def test_one_fault_is_enough():
    found = posterior_by_votes({"ggg": 900, "gpg": 30, "pgg": 30, "ppg": 20, "ggp": 20, "---": 5, "gg-": 50})
    assert {v for v, p in found.items() if p > 0.5} == {"ggg", "gg-", "---"}
    assert posterior_by_votes({}) == {} and posterior_by_votes({"--": 3}) == {"--": 1.0}


def test_odd_rows(spark):
    rows = [(1, None, 0.5), (2, "", 0.5), (None, FINE, 0.5), (3, FINE, None), (3, FINE, None), (4, "x " * 200_000, 0.5)]
    rows += [(i, FINE.upper() if i % 8 == 0 else " | ".join(FINE.split()) if i % 8 == 1 else FINE[i % 9:] * (i % 4 + 1), 0.1)
             for i in range(10, 210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    out = judge_quality(docs)
    assert sorted(out.columns) == ["doc_id", "good", "quality", "text"]
    got = out.collect()
    assert len(got) == len(rows) and all(0 <= r.quality <= 1 for r in got)
    assert all(r.good == (r.doc_id % 8 > 1) for r in got if r.doc_id and r.doc_id >= 10)
    alike = judge_quality(docs.where("doc_id IS NULL"))
    assert [(r.quality, r.good) for r in alike.collect()] == [(1.0, True)]
    assert judge_quality(docs.limit(0)).count() == 0


def test_agrees_with_hand_made_labels(spark, sf001):
    """The labels are never trained on."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = run_quality(spark, sf001).join(labels, "doc_id").groupBy("label").agg(F.avg(F.col("good").cast("int"))).collect()
    share_good = dict(map(tuple, found))
    assert share_good[1] > 0.985 and share_good[0] < 0.05
