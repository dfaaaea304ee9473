import re

import pytest

from conftest import data_root
from paddock.llm.license_scan import NAMES, run_licenses, scan_licenses

TEXTS = [
    None, "", " ", "MIT License", "mit\nLICENSE mit-license", "mit der License", "permit license", "mit licenses", "éMIT license",
    "GNU General Public License, version 3.0", "the gnu general public; license apache license", "CC BY-NC 4.0 and cc by", "cc bу",
    "MİT License", "mit licenſe", "ApacKe license", "general public license gnu", "mit license " * 3000, "x" * 2_000_000 + " Apache License",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "Redistribution and use in source and binary form, with or without modification, are permitted",
    "Redistribution and use in source and binary forms, with or without changes, are permitted provided that these conditions are met",
    "Licensed under the Apache License, Version 2.0 (the License)",
]
OWN = {9: {"gpl-3.0"}, 11: {"cc-by-nc"}, 19: {"mit"}, 21: {"bsd"}, 22: {"apache-2.0"}}


def by_reading_every_word(text):
    """(words, places, first, last, labels) of the plain names."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, n.label) for n in NAMES for i in range(len(words)) if words[i:i + len(n.wording.split())] == n.wording.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_odd_texts(spark):
    rows = [(i if i != 4 else None, t, "mine", 1) for i, t in enumerate(TEXTS)] + [(3, "MIT License", "mine", 1)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string, row int")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(((i, *by_reading_every_word(t)) for i, t, *_ in rows), key=repr)
    for r in got:
        base = set(filter(None, r.base_labels.split(",")))
        assert set(filter(None, r.labels.split(","))) == base | OWN.get(r.doc_id, set()), r
        assert r.score == pytest.approx(1) if base else (r.score >= 0.6 if r.doc_id in OWN else r.score == 0)


def test_no_texts(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = run_licenses(spark, f"{data_root()}/{folder}")
    assert not re.search("Python|Arrow", got._jdf.queryExecution().toString())
    got = got.collect()
    assert sum(r.n_base for r in got) > 0
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(((i, *by_reading_every_word(t)) for i, t in docs), key=repr)
