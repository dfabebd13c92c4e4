"""Each pipeline stage on made-up documents, then all of them together."""

import pytest

import corpus_pipeline
from test_text_operators import edited, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED = prose(900, 12)
TEXTS = {
    0: prose(0, 80),
    1: prose(0, 80),
    2: edited(prose(0, 80), [40]),
    3: f"{prose(3, 30)} {LEAKED} {prose(4, 30)}",
    4: f"{prose(5, 40)} write to ann.lee@example.org today",
    5: None,
    6: "",
    7: None,
    8: "",
    9: prose(9, 9000),
    10: " \n ½ 17",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, None, "made-up", None if text is None else len(text)) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([(1, LEAKED), (2, None), (3, "")], "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def kept(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and found.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), folder).count() == 0
    return {r["doc_id"]: r for r in found.collect()}


def test_the_first_of_each_group_of_copies_stays(spark, folder):
    assert set(kept(spark, folder, corpus_pipeline.one_of_each)) == set(TEXTS) - {1, 2}


def test_only_documents_with_benchmark_passages_go(spark, folder):
    assert set(kept(spark, folder, corpus_pipeline.no_benchmarks)) == set(TEXTS) - {3}


def test_personal_data_is_replaced_and_characters_counted_anew(spark, folder):
    found = kept(spark, folder, corpus_pipeline.no_personal_data)
    assert set(found) == set(TEXTS)
    assert "@" not in found[4]["text"] and found[4]["text"].startswith(prose(5, 40)) and found[4]["text"].endswith("today")
    for i, text in TEXTS.items():
        assert i == 4 or (found[i]["text"] or "") == (text or "")
        assert (found[i]["n_chars"] or 0) == len(found[i]["text"] or "")


def test_all_stages_pack_what_they_keep_without_gaps(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} == {0, 4, 9}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 4096
    total = sum(p["length"] for p in pieces)
    assert len(sequences) == -(-total // 4096)
