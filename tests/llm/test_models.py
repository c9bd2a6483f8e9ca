"""Learned text operators: held-out accuracy, exact token counts and kernel identities."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from ferry.llm.language import has_letter, language_report, sample_texts
from ferry.llm.quality_model import add_statistics, quality_report, tree_rules
from ferry.llm.tokens import count_tokens, stored_counts
from ferry.llm.toxicity import fit_toxicity, kernel, score_texts, toxicity_report, training_texts


def test_token_counts_equal_the_library_and_are_cached(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b", " lead and trail ", "tab\t x\n y", "it's 'tis 12 34", "naïve café 東京 🙂 ok",
             "x <|endoftext|> y<|endoftext|>", "no break   space", "a" * 3_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, n_tokens string")
    cache = str(tmp_path / "cache")
    tokenizer = Tokenizer.from_file(file)
    for _ in range(2):
        for row in count_tokens(docs, file, cache).collect():
            assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert stored_counts(spark, cache).count() == len({t or "" for t in texts})


def test_kernel_tolerates_inserted_characters():
    near, far = kernel(["numxskull", "gardening"], ["numskull"])[:, 0]
    assert np.isclose(kernel(["abcdef"], ["abcdef"])[0, 0], 1) and near > 0.5 > far


def test_disguised_insults_score_high():
    # "zorgbat" is an invented insult; the sentences are made up for the test
    import pyarrow as pa

    rng = np.random.default_rng(3)
    plain = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(300)]
    texts = [" ".join(rng.choice(plain, 20)) + (" zorgbat" if i % 4 == 0 else "") for i in range(400)]
    model = fit_toxicity(texts, [int(i % 4 == 0) for i in range(400)])
    clean = " ".join(rng.choice(plain, 20))
    probe = [clean + " zor.g.bat", clean + " zorrgbat", clean + " z o r g b a t", clean, None, ""]
    out = next(score_texts(model)(iter([pa.RecordBatch.from_arrays([pa.array(probe, pa.string())], ["text"])])))
    scores = out.column("score").to_pylist()
    assert min(scores[:3]) > 0.7 and max(scores[3:]) < 0.3


def test_long_texts_train_in_stretches(spark):
    # made-up texts, all longer than a stretch
    rows = [(n, f"{n} long invented text " * 50) for n in range(6)]
    labels = spark.createDataFrame([(n, n % 2) for n, _ in rows], "doc_id int, toxic int")
    found, marks = training_texts(spark.createDataFrame(rows, "doc_id int, text string"), labels, 10, 100)
    assert sorted(marks) == [0, 0, 0, 1, 1, 1] and {len(text) for text in found} == {100}
    assert all(any(text in whole for _, whole in rows) for text in found)


def test_copies_fill_no_training_sample(spark):
    # made-up texts; the copied one comes first by hash
    texts = [f"invented text number {n}" for n in range(30)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    first = table.orderBy(F.xxhash64("text")).first().text
    rows = [(n, text) for n, text in enumerate(texts + [first] * 50)]
    labels = spark.createDataFrame([(n, int(n % 10 == 0)) for n, _ in rows], "doc_id int, toxic int")
    found, marks = training_texts(spark.createDataFrame(rows, "doc_id int, text string"), labels, 20, 100)
    assert len(found) == len(set(found)) == len(marks) == 20 and marks[found.index(first)] == 0


def test_language_samples_are_different_texts_and_not_only_openings(spark):
    # made-up texts: copies, and a header that all long texts share
    texts = ["copied text"] * 50 + ["=" * 100 + f" body {n} " * 100 for n in range(20)]
    sample = sample_texts(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), 21, 80)["en"]
    assert sample.count("copied text") == 1 and len(sample.split("\n")) == 21
    assert len(set(re.findall(r"body \d+", sample))) > 10


def test_statistics_count_every_character(spark):
    # made-up texts; the last ones hold bytes that are no UTF-8, a cut-off character among them
    texts = [None, b"", b" \n\t\r\x0b", "É1 B2. [x]\\\n\nAé, ^_^ - ñandú".encode(), b"A-Z a-z 0-9", b"A-Z a-z 0-9", b"ok \xff\xfe. NO", b"7 \xe2\x82"]
    rows = [(k // 2, None if text is None else bytearray(text)) for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, raw binary").withColumn("text", F.col("raw").cast("string"))
    classes = {"symbol_rate": "#*$%&|<>{}[]=\\^~_", "digit_rate": "0123456789", "upper_rate": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "stop_rate": ".,;:!?"}
    found = add_statistics(table).withColumn("length", F.length(F.coalesce("text", F.lit("")))).collect()
    assert len(found) == len(texts)
    for row in found:
        text = (row.raw or b"").decode(errors="replace")
        words = [word for word in re.split(r"[\x20\x09-\x0D]+", text) if word]
        for name, characters in classes.items():
            others = sum(c not in characters for c in text)
            assert row[name] == (row.length - others) / max(row.length, 1)
        assert row.word_length == sum(c not in " \n\t\r" for c in text) / max(len(words), 1)
        assert row.longest_word == max(map(len, words), default=0)
        assert row.mark_word_rate == sum(len(word) == 1 for word in words) / max(len(words), 1)


def test_rates_are_counted_in_what_is_left_of_a_text(spark):
    plan = add_statistics(spark.createDataFrame([(1, "a text")], "doc_id long, text string"))._jdf.queryExecution().optimizedPlan()
    counted = re.findall(r"translate\((\w+)", plan.toString())
    assert counted and set(counted) == {"__counted"}


def test_tree_rules_are_paths():
    tree = ("Tree\n  If (feature 0 <= 1.5)\n   Predict: 0.0\n  Else (feature 0 > 1.5)\n   If (feature 2 <= 3.0)\n"
            "    Predict: 1.0\n   Else (feature 2 > 3.0)\n    Predict: 0.0\n")
    assert ((0, ">", 1.5), (2, "<=", 3.0)) in tree_rules(tree) and len(tree_rules(tree)) == 4


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = language_report(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    for report, label, least in ((quality_report, "quality", 0.93), (toxicity_report, "toxic", 0.9)):
        scored = report(spark, folder).where("held_out").join(labels, "doc_id")
        assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least, label


def test_numerals_are_no_letters():
    assert not has_letter("½ ² 5 Ⅷ _ €") and has_letter("5 é")


def test_token_counts_after_forgetting_pieces(monkeypatch):
    import os

    from tokenizers import Tokenizer

    from ferry.llm import tokens

    monkeypatch.setattr(tokens, "MOST_CHARACTERS", 30)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    count = tokens.piece_counter(tokenizer)
    # made-up texts, one without spaces
    for text in ["one two  three", "x" * 500, "one two", "", "one four\nfive", "x" * 500] * 2:
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False))
