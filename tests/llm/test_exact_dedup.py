import hashlib
import re
from collections import defaultdict

import duckdb
import pyarrow as pa

from conftest import assert_same_rows, data_root
from paddock.llm import exact_dedup
from paddock.llm.exact_dedup import bucket_depths, chain_texts, find_copies


def test_overfull_buckets_are_split():
    depths = bucket_depths({0b0000: 5, 0b0001: 5, 0b0100: 1, 0b1000: 3, 0b1111: 4}, 7, bits=4)
    assert depths == {0b0000: 4, 0b0001: 4, 0b0100: 2, 0b1000: 1, 0b1111: 1}
    assert bucket_depths({}, 7) == {} and bucket_depths({3: 99}, 7, bits=4) == {3: 4}


def test_different_texts_with_one_hash_are_chained():
    rows = [(1, b"a", 7, 2), (1, b"b", 3, 1), (1, b"a", 5, 1), (1, b"b", None, 4), (2, b"a", None, 2)]
    names = ["hash", "content", "keep_id", "group_size"]
    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    for cut in range(len(rows) + 1):  # a chain may go on in the next batch
        batches = [pa.RecordBatch.from_arrays([pa.array([r[k] for r in part], types[k]) for k in range(4)], names)
                   for part in (rows[:cut], rows[cut:])]
        found = [tuple(row.values()) for batch in chain_texts(iter(batches)) for row in batch.to_pylist()]
        a, b = (hashlib.sha256(text).hexdigest() for text in (b"a", b"b"))
        assert found == [(1, a, 5, 3), (1, b, 3, 5), (2, a, None, 2)]


def test_odd_rows(spark):
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\nb", " a b", "a\xa0b", "A b", "é", *["same  text"] * 30, *["same text"] * 30,
             "long " * 400_000, "long  " * 400_000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(4, "a b", 0), (None, "a b", 0), (None, "alone", 0)]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int")
    for capacity, sent in ((1, 1000), (1000, 10)):  # with 10, only texts with more than a tenth of all rows are sent for
        assert sorted(map(tuple, find_copies(docs, capacity, sent).collect()), key=repr) == sorted(want, key=repr)
    assert find_copies(docs.limit(0)).count() == 0


def test_whole_table_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{data_root()}/sf0.01/documents.parquet'")
    assert_same_rows(exact_dedup.run_copies(spark, sf001), con.sql(exact_dedup.COPIES_SQL).df())
