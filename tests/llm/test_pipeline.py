"""The corpus pipeline as a whole, on tables that the tests build."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

#: Names that the stages' operators use for columns of their own.
CLASHING = ["size", "source_size", "target", "copies", "copy", "n_words", "n_hit", "items", "kept", "base_failed",
            "bucket", "part", "component", "node", "n_shingles", "start", "total", "__row", "__text", "__words", "a.b"]


def invented_text(number: int, words: int = 60) -> str:
    """Made-up prose in which no two numbers share five words in a row."""
    common = ["the", "and", "of", "to", "in", "is", "that"]
    return " ".join(common[k // 4 % 7] if k % 4 == 0 else f"w{number}q{k}" for k in range(words))


def write_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", invented_text(3))], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_all_columns_pass_through_all_stages(spark, tmp_path):
    texts = {n: invented_text(n) for n in range(40)}
    rows = [(n, text, "s" if n % 3 else None) for n, text in texts.items()]
    # a copy, a near copy, a null text, a text that is too short
    rows += [(100, texts[5], "s"), (101, texts[6] + " more", "s"), (102, None, "s"), (103, "short", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {name: F.concat(F.lit(f"{name}-"), F.col("doc_id").cast("string")) for name in CLASHING}).withColumn(
        "tags", F.create_map(F.lit("id"), F.col("doc_id")))
    write_tables(spark, tmp_path, docs)
    found = run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "shard", "slot"]
    kept = found.collect()
    assert {row.doc_id for row in kept} <= set(texts) - {3} and len({row.doc_id for row in kept}) > 25
    for row in kept:
        assert row.text == texts[row.doc_id] and row.tags == {"id": row.doc_id}
        assert all(row[name] == f"{name}-{row.doc_id}" for name in CLASHING)
    assert len({(row.shard, row.slot) for row in kept}) == len(kept)


def test_empty_tables_pass_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, spark.createDataFrame([], "doc_id long, text string, source string"))
    assert run(spark, str(tmp_path)).count() == 0


def test_filters_drop_what_they_should_and_no_more(spark, tmp_path):
    rows = [(n, invented_text(n), "s") for n in range(8)] + [(20, invented_text(2), "s"), (21, "too short", "s")]
    write_tables(spark, tmp_path, spark.createDataFrame(rows, "doc_id long, text string, source string"))
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, apply in STAGES[:3]:
        docs = apply(spark, docs, str(tmp_path))
        left.append(sorted(row.doc_id for row in docs.select("doc_id").collect()))
    assert left == [[*range(8), 20], [*range(8)], [0, 1, 2, 4, 5, 6, 7]]
