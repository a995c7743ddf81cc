"""The corpus pipeline on small invented documents: every stage's decision takes effect and columns stay."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    draw = random.Random(1)
    words = [a + b + c for a in ("ba", "do", "ki") for b in ("lo", "mi", "nu", "ra") for c in ("s", "t", "n", "l", "m")]
    rows = []
    for i in range(400):
        text = " ".join(draw.choices(words, k=60))
        # "blurgh" stands in for an insult; the address is made up
        text += " blurgh" if i % 5 == 0 else " mail ann@mail.example.org" if i == 7 else ""
        rows.append((i, text, "en", f"s{i % 3}", len(text), "extra"))
    rows += [(1000 + i, rows[1][1], "en", "s1", 0, "extra") for i in range(5)] + [(2000, None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir)
        docs = docs.cache()
        kept.append([r.asDict() for r in docs.collect()])
        assert docs.columns == columns or name == "token ids"
    ids = [{r["doc_id"] for r in rows} for rows in kept]
    assert not any(i % 5 == 0 for i in ids[0] if i < 1000) and len(ids[0]) == 326
    assert 1 in ids[1] and not any(i in ids[1] for i in range(1000, 1005)) and len(ids[1]) == 321
    assert next(r for r in kept[2] if r["doc_id"] == 7)["text"].endswith("mail <EMAIL>")
    assert max(sum(r["doc_id"] == i for r in kept[3]) for i in ids[3]) > 1  # some source is repeated
    assert len(kept[4]) == len(kept[3]) and all(r["n_tokens"] > 0 for r in kept[4] if r["doc_id"] != 2000)
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(kept[4])
