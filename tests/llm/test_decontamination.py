import random

import numpy as np

from paddock.llm.decontamination import BenchmarkIndex, find_leaks, overlap, run_leaks, words_of


def test_block_maxima_lose_no_item():
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 12)))) for i in range(70)]
    index = BenchmarkIndex(items)
    weight = {}
    for term, number in index.terms.items():
        for at in range(index.exact.start[number], index.exact.start[number + 1]):
            weight[term, int(index.exact.places[at])] = index.exact.weights[at]
    for _ in range(300):
        passage = set(rng.choices(list(index.terms), k=rng.randint(0, 20)))
        threshold = rng.choice([0.2, 0.5, 0.8])
        want = {i: s for i in range(70) if (s := sum(weight.get((t, i), 0) for t in passage)) >= threshold}
        got = dict(index.search(np.array(sorted(index.terms[t] for t in passage), np.int64), threshold))
        assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-9 for i in got)


def test_odd_rows(spark):
    question = "Which made up town of this test lies on the river that runs past the old mill"
    answer = "it is Lower Example, which has stood there since the mill was built by hand"
    items = [(1, f"{question}? {answer}."), (2, f"{question}? {answer}."), (3, None), (4, "..."), (None, "one two three")]
    filler = "some other words that go on and on about nothing much "
    texts = [None, "", filler * 9000 + question.upper() + "\n" + answer + filler * 50, question, answer, f"{answer} {question}",
             " ".join(sorted(f"{question} {answer}".split())), f"x {question}, {answer}", "One, two: THREE."]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    found = sorted(((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()), key=repr)
    assert found == [(2, 1), (2, 2), (5, 1), (5, 2), (7, 1), (7, 1), (7, 2), (7, 2), (8, None)]
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0


def test_scores_do_not_depend_on_the_size_of_a_part(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
    items = [(i, " ".join(words[i % 7:i % 7 + 8 + i % 5])) for i in range(12)] + [(12, None)]
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame([(1, " ".join(words[:-2])), (2, " ".join(words[3:14]))], "doc_id long, text string")
    whole = sorted(map(tuple, find_leaks(docs, benchmark).collect()))
    parts = sorted(map(tuple, find_leaks(docs, benchmark, items_at_once=5).collect()))
    assert len(whole) > 12 and [(*r[:2], *(round(x, 9) for x in r[2:])) for r in parts] == [(*r[:2], *(round(x, 9) for x in r[2:])) for r in whole]


def test_copies_with_a_changed_word():
    question = "which made up town of this test lies on the river that runs past the old mill"  # 17 words
    answer = "it is lower example which has stood there since the mill was built by hand long ago"
    words = f"{question} {answer}".split()
    index = BenchmarkIndex([(1, " ".join(words)), (2, f"{question} " + "no " * 17), (3, "ten short words make up this item of the test")])
    for k in range(len(words)):
        assert 0 in index.leaks(" ".join([*words[:k], "changed", *words[k + 1:]]), 0.8), k
    assert 2 in index.leaks("Nine short words make up this item of the test", 0.8)
    assert not index.leaks(question, 0.5) and not index.leaks(answer, 0.5)


def test_whole_table_matches_comparing_all(spark, sf001):
    """Every item's runs of five words looked up in every whole document."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = [(i, words_of(t)) for i, t in map(tuple, spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect())]
    want = set()
    for doc_id, text in docs:
        own = words_of(text)
        near = {i for i, item in items if item[len(item) // 2] in own}
        want |= {(doc_id, i) for i, item in items if i in near and overlap(item, own) >= 0.8}
    assert want and {(r.doc_id, r.item_id) for r in run_leaks(spark, sf001).collect()} == want
