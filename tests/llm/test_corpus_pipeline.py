import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline as corpus

ITEM = "Which river runs through the old northern town of Aldermere? The winding Teal does."


def test_repeated_rows_and_null_ids(spark, tmp_path, monkeypatch):
    """All texts are made up."""
    pq.write_table(pa.table({"doc_id": [0], "quality": [1]}), tmp_path / "labels.parquet")
    pq.write_table(pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet")
    monkeypatch.setattr(corpus, "score_quality", lambda docs, labels: docs.selectExpr("doc_id", "int(text != 'poor') as predicted"))
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue"))
    rows = [(7, one), (7, one), (5, one), (5, two), (None, three), (None, three), (None, one), (None, ITEM), (None, "poor"), (5, "poor")]
    docs = spark.createDataFrame([(i, text, "web", 1) for i, text in rows], "doc_id long, text string, source string, id int")

    def ids(table):
        return sorted(((r.doc_id, r.text) for r in table.collect()), key=repr)

    good = corpus.keep_good_documents(spark, docs, str(tmp_path))
    assert ids(good) == sorted(rows[:-2], key=repr)
    assert good.schema == docs.schema
    distinct = corpus.keep_distinct_documents(spark, good, str(tmp_path))
    assert ids(distinct) == sorted([(5, one), (5, two), (None, three), (None, ITEM)], key=repr)
    clean = corpus.drop_benchmark_leaks(spark, distinct, str(tmp_path))
    assert ids(clean) == sorted([(5, one), (5, two), (None, three)], key=repr)
    assert set(ids(corpus.mix_to_weights(spark, clean, str(tmp_path)))) == set(ids(clean))
