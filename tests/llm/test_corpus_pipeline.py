"""The pipeline over small tables: each stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import corpus_pipeline

from .rows import prose


def test_pipeline(spark, tmp_path):
    passage, benchmark = prose(901, 60), prose(900, 30, 0)
    texts = {i: prose(i, 80, 0) for i in range(60)}
    texts |= {100: texts[1], 101: f"{texts[2]}\n{passage}", 102: f"{texts[3][:300]}\n{passage}", 103: f"{texts[4]} {benchmark}"}
    # "grobian" stands in for an insult.
    texts |= {i: prose(i, 60, 0) + " grobian" for i in range(200, 230)}
    docs = [(i, t, "xx", f"s{i % 3}", len(t)) for i, t in texts.items()] + [(300, None, None, None, None)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i >= 200)) for i in texts if i != 229], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, benchmark)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == set(range(60)) | {101, 102, 300}
    assert kept[7]["text"] == texts[7] and passage in kept[101]["text"] and passage not in kept[102]["text"]
    assert kept[102]["n_chars"] == len(kept[102]["text"])
