"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow decision trees are grown on labelled documents. Every path from a root to a node becomes
a rule, a conjunction of comparisons. A logistic regression with a lasso penalty keeps few of
them, and the kept rules are compiled into one Spark expression, so scoring needs no Python.

Null texts count as empty and still get a score. Equal texts get equal scores. Columns that are
named like a statistic are replaced by it.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import bucket_of, documents, split_words
from ferry.session import stage

STATISTICS = ["log_words", "word_length", "symbol_rate", "digit_rate", "upper_rate", "stop_rate",
              "distinct_rate", "line_words", "dup_line_rate", "mark_word_rate", "longest_word"]
SYMBOLS, DIGITS, CAPITALS, STOPS = "#*$%&|<>{}[]=\\^~_", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:!?"
#: Each character is named: a range in the class makes the search several times slower.
UNCOUNTED = f"[^{re.escape(SYMBOLS + DIGITS + CAPITALS + STOPS)}]+"
CONDITION = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")

Rule = tuple[tuple[int, str, float], ...]


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics that rules may test, each computed from the whole text.

    Most characters are in no rate, so they are removed once and each rate counts in what is left.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    length = F.greatest(F.length(body), F.lit(1))
    split = docs.withColumns({
        "__words": split_words(F.col("text")), "__lines": F.split(body, "\n"), "__counted": F.regexp_replace(body, UNCOUNTED, ""),
        # replacing nothing still decodes: bytes that are no UTF-8 become replacement characters
        "__decoded": F.regexp_replace(body, "^", "")}).withColumn("__lengths", F.transform("__words", F.length))
    words = F.greatest(F.size("__words"), F.lit(1))
    solid = F.col("__decoded")
    for space in " \n\t\r":
        solid = F.replace(solid, F.lit(space))

    def rate(characters: str) -> Column:
        found = F.length("__counted") - F.length(F.translate("__counted", characters, ""))
        return (F.length(body) - F.length("__decoded") + found) / length

    return split.withColumns({
        "log_words": F.log1p(F.size("__words").cast("double")),
        "word_length": F.length(solid) / words,
        "symbol_rate": rate(SYMBOLS),
        "digit_rate": rate(DIGITS),
        "upper_rate": rate(CAPITALS),
        "stop_rate": rate(STOPS),
        # repetition within a stretch of 100 words does not depend on the text's length
        "distinct_rate": F.size(F.array_distinct("__words")) / F.pow(words.cast("double"), 0.9),
        "line_words": words / F.size("__lines"),
        "dup_line_rate": 1 - F.size(F.array_distinct("__lines")) / F.size("__lines"),
        "mark_word_rate": F.size(F.filter("__lengths", lambda n: n == 1)) / words,
        "longest_word": F.array_max("__lengths"),
    }).fillna(0, ["longest_word"]).drop("__words", "__lines", "__counted", "__decoded", "__lengths")


def tree_rules(description: str) -> set[Rule]:
    """Every path of a tree's printed form, from the root to each inner node and leaf."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := CONDITION.search(line):
            # the root's conditions are indented by two characters, each level by one more
            del path[len(line) - len(line.lstrip()) - 2:]
            path.append((int(found[2]), found[3], float(found[4])))
            rules.add(tuple(path))
    return rules


def rule_column(rule: Rule, names: list[str]) -> Column:
    """1 where all comparisons of the rule hold, else 0."""
    holds = F.lit(True)
    for feature, sign, bound in rule:
        value = F.col(names[feature])
        holds = holds & (value <= bound if sign == "<=" else value > bound)
    return holds.cast("double")


def fit_rules(labelled: DataFrame, label: str, names: list[str], trees: int = 12, depth: int = 3,
              penalty: float = 0.002, seed: int = 17) -> tuple[float, list[tuple[Rule, float]]]:
    """The intercept and the weighted rules that the lasso keeps.

    With one class only there is nothing to learn: no rules, and an intercept for its share.
    """
    classes = {row[0] for row in labelled.select(label).distinct().collect()}
    if len(classes) < 2:
        return (4.0 if 1 in classes else -4.0 if classes else 0.0), []
    points = VectorAssembler(inputCols=names, outputCol="__point").transform(labelled)
    forest = RandomForestClassifier(labelCol=label, featuresCol="__point", numTrees=trees, maxDepth=depth,
                                    minInstancesPerNode=5, seed=seed).fit(points)
    rules = sorted(set().union(*[tree_rules(tree.toDebugString) for tree in forest.trees]))
    if not rules:
        return 0.0, []
    holds = labelled.select(F.col(label), F.array(*[rule_column(r, names) for r in rules]).alias("__rules"))
    from pyspark.ml.functions import array_to_vector

    model = LogisticRegression(labelCol=label, featuresCol="__held", elasticNetParam=1.0, regParam=penalty,
                               maxIter=60).fit(holds.select(label, array_to_vector("__rules").alias("__held")).cache())
    kept = [(rule, float(w)) for rule, w in zip(rules, model.coefficients) if abs(w) > 1e-6]
    return float(model.intercept), kept


def rule_score(intercept: float, rules: list[tuple[Rule, float]], names: list[str]) -> Column:
    """The ensemble as one expression: the chance (0 to 1) of label 1."""
    total = F.lit(intercept)
    for rule, weight in rules:
        total = total + rule_column(rule, names) * weight
    return 1 / (1 + F.exp(-total))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; four fifths of the labelled ones train the rules."""
    points = stage(add_statistics(documents(spark, folder)).select(
        "doc_id", F.coalesce(bucket_of(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), *STATISTICS),
        "quality-statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    labelled = points.where("not held_out").join(labels, "doc_id")
    intercept, rules = fit_rules(labelled.cache(), "quality", STATISTICS)
    return points.withColumn("score", rule_score(intercept, rules, STATISTICS)).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
