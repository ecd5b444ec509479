"""Training-data operators on tables and folders as clusters have them."""

from __future__ import annotations

from pyarrow import fs

from matchsheet.llm import quality, warc


def test_texts_may_have_another_name_in_their_files(spark, tmp_path):
    rows = [(1, " ".join(f"word{i}" for i in range(80))), (2, "short"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, body string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs").withColumnRenamed("body", "text")
    assert {r["doc_id"]: r["kept"] for r in quality.judge(docs).collect()} == {1: True, 2: False, 3: False}


def test_archives_open_object_stores_by_the_names_spark_uses(monkeypatch):
    asked = []
    monkeypatch.setattr(warc.pafs, "FileSystem", type("Recorder", (), {"from_uri": staticmethod(lambda uri: asked.append(uri) or (None, uri))}))
    for name in ("s3a://bucket/a", "s3n://bucket/a", "s3://bucket/a", "file:///a"):
        warc._opened(name)
    assert asked == ["s3://bucket/a"] * 3 + ["file:///a"]
    assert isinstance(warc._opened("/a")[0], fs.LocalFileSystem)
