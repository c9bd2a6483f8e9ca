"""Toxicity scores from a string-kernel support vector machine with Nyström landmarks.

The kernel compares words by the three-character subsequences they share. Characters may be
skipped, at a price, so an insult with inserted or missing characters stays close to the plain
one. A few landmark words span the space in which a linear support vector machine is trained.

The machine is linear in the kernel's subsequences, so after training it is folded into one
table of subsequence weights. A word then costs a few table look-ups however many landmarks
there are. A text scores by its worst words against its length.

Documents carry the labels, not words: words far more frequent in toxic documents start as
positive examples, words of clean documents are negative. Null and empty texts score low. An
existing ``score`` column is replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import bucket_of, documents
from ferry.session import stage

#: A gap costs this factor for each character it skips; subsequences span five characters at most.
DECAY = 0.5
OFFSETS = [(i, j) for j in range(2, 5) for i in range(1, j)]
SYMBOLS = 64
EDGE = 0
TABLE = SYMBOLS**3

#: Digits and signs that stand in for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
SPACED_OUT = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
INNER_MARKS = re.compile(r"[\W_]+")
KNOWN_WORDS = 300_000
#: The share of toxic words from which on a text counts as full of them.
FULL_SHARE = 0.02
WORDS_AT_ONCE = 20_000


def plain_words(text: str | None) -> set[str]:
    """The distinct words of a text, lower-cased, with spaced-out letters joined."""
    if not text:
        return set()
    text = text.lower()
    return set(SPACED_OUT.sub(lambda m: m[0].replace(" ", ""), text).split())


def tidy(word: str) -> str:
    """A word without the marks inside and around it, stand-ins replaced."""
    bare = INNER_MARKS.sub("", word)
    return bare.translate(LOOKALIKES) if not bare.isdigit() else ""


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each subsequence in each word: the word's number, the table slot, the weight.

    Words carry edge marks, and their weights have length 1 if no subsequence repeats.
    """
    joined = "".join(f"\0{w}\0" for w in words)
    points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(points == 0, EDGE, points % (SYMBOLS - 1) + 1).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, slots, weights = [], [], []
    for i, j in OFFSETS:
        if len(codes) <= j:
            continue
        same = np.flatnonzero(owner[:-j] == owner[j:])
        owners.append(owner[same])
        slots.append((codes[same] * SYMBOLS + codes[same + i]) * SYMBOLS + codes[same + j])
        weights.append(np.full(len(same), DECAY ** (j - 2)))
    if not owners:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    who, weight = np.concatenate(owners), np.concatenate(weights)
    length = np.sqrt(np.bincount(who, weight**2, len(words)))
    return who, np.concatenate(slots), weight / length[who]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values between words (rows) and landmarks (columns)."""
    who, slot, weight = subsequences(words)
    out = np.zeros((len(words), len(landmarks)))
    mark, mark_slot, mark_weight = subsequences(landmarks)
    dense = np.zeros(TABLE)
    for k in range(len(landmarks)):
        own = mark == k
        np.add.at(dense, mark_slot[own], mark_weight[own])
        out[:, k] = np.bincount(who, weight * dense[slot], len(words))
        dense[mark_slot[own]] = 0
    return out


@dataclass
class ToxicityModel:
    """Subsequence weights, the word bias, and the document calibration."""

    table: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The machine's decision value of each word; positive means toxic."""
        scores = [np.zeros(0)]
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at:at + WORDS_AT_ONCE]
            who, slot, weight = subsequences(part)
            scores.append(np.bincount(who, weight * self.table[slot], len(part)) + self.bias)
        return np.concatenate(scores)


def document_features(scores: np.ndarray) -> list[float]:
    """What the calibration sees of a text: its worst words, their number and their share.

    A long clean text meets a few words that look toxic by chance, so their share tells it from a
    long toxic one. Above ``FULL_SHARE`` a text is no more toxic for having fewer other words.
    """
    if not len(scores):
        return [1.0, -2.0, -2.0, 0.0, 0.0, 0.0]
    top = np.sort(scores)[::-1]
    toxic = int((scores > 0).sum())
    return [1.0, max(top[0], -2.0), max(top[min(1, len(top) - 1)], -2.0), float(np.log1p(toxic)),
            float(np.log1p(len(scores))) / 10, min(toxic / len(scores) / FULL_SHARE, 1.0)]


def fit_logistic(points: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(points.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        slope = points.T @ (chance - labels) + ridge * weights
        curve = (points * (chance * (1 - chance))[:, None]).T @ points + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_svm(points: np.ndarray, signs: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear machine with squared hinge loss; the last column of ``points`` is the bias."""
    weights = np.zeros(points.shape[1])
    for _ in range(60):
        active = signs * (points @ weights) < 1
        inside, target = points[active], signs[active]
        curve = (inside * cost[active][:, None]).T @ inside + np.eye(len(weights)) * 1e-1
        new = np.linalg.solve(curve, (inside * cost[active][:, None]).T @ target)
        if np.abs(new - weights).max() < 1e-7:
            break
        weights = new
    return weights


def fit_toxicity(texts: list[str], labels: list[int], landmarks: int = 300, rounds: int = 3,
                 seed: int = 17) -> ToxicityModel:
    """Train on labelled texts. Without examples of both classes every text scores 0.5 or less."""
    bags = [sorted({t for w in plain_words(text) if len(t := tidy(w)) > 2}) for text in texts]
    signs = np.array(labels)
    toxic, clean = Counter(), Counter()
    for bag, label in zip(bags, labels):
        (toxic if label else clean).update(bag)
    n_toxic, n_clean = max(1, int(signs.sum())), max(1, int((1 - signs).sum()))
    lift = {w: (n + 0.1) / n_toxic / ((clean[w] + 0.1) / n_clean) for w, n in toxic.items()}
    marked = sorted((w for w, n in toxic.items() if n >= max(2, 0.004 * n_toxic) and lift[w] > 12),
                    key=lambda w: (-toxic[w], w))
    if not marked or not clean:
        return ToxicityModel(np.zeros(TABLE), -1.0, np.array([-1.0, 0, 0, 0, 0, 0]))
    rng = np.random.default_rng(seed)
    ordinary = sorted(clean)
    drawn = [ordinary[i] for i in rng.permutation(len(ordinary))[:10_000]]
    frequent = [w for w, _ in clean.most_common(3_000)]
    spanning = list(dict.fromkeys(marked[:landmarks * 2 // 3] + drawn[:landmarks // 3]))

    # Nyström: whiten the kernel among the landmarks
    values, vectors = np.linalg.eigh(kernel(spanning, spanning))
    use = values > 1e-6 * values[-1]
    whiten = vectors[:, use] / np.sqrt(values[use])
    who, slot, weight = subsequences(spanning)

    negative = list(dict.fromkeys(frequent + drawn))
    for _ in range(rounds):
        words = marked + negative
        sign = np.array([1.0] * len(marked) + [-1.0] * len(negative))
        cost = np.where(sign > 0, np.array([toxic[w] for w in marked] + [0] * len(negative)) / max(toxic[w] for w in marked)
                        * len(negative) / len(marked) * 0.5 + 1, 1.0)
        points = np.hstack([kernel(words, spanning) @ whiten, np.ones((len(words), 1))])
        machine = fit_svm(points, sign, cost)
        table = np.bincount(slot, weight * (whiten @ machine[:-1])[who], TABLE)
        model = ToxicityModel(table, float(machine[-1]), np.zeros(6))
        # clean words that still look toxic join the negatives
        worst = sorted(zip(-model.word_scores(ordinary), ordinary))[:2_000]
        negative = list(dict.fromkeys(negative + [w for s, w in worst if s < 0.5]))
    points = np.array([document_features(model.word_scores(bag)) for bag in bags])
    model.calibration = fit_logistic(points, signs)
    # labels that a text gives no ground for would blur the scores of all others
    chance = 1 / (1 + np.exp(-np.clip(points @ model.calibration, -30, 30)))
    plausible = np.abs(chance - signs) < 0.95
    model.calibration = fit_logistic(points[plausible], signs[plausible])
    return model


def score_texts(model: ToxicityModel):
    """A function for ``mapInArrow`` that replaces ``text`` by its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                if new := list(words.difference(known)):
                    if len(known) > KNOWN_WORDS:
                        known.clear()
                        new = list(words)
                    bare = [tidy(w) for w in new]
                    found = model.word_scores(bare)
                    known.update((w, s if len(b) > 2 else -2.0) for w, b, s in zip(new, bare, found.tolist()))
                values = np.array([known[w] for w in words])
                scores.append(float(np.dot(document_features(values[values > -2]), model.calibration)))
            kept = [name for name in batch.schema.names if name != "text"]
            chance = 1 / (1 + np.exp(-np.clip(np.array(scores), -30, 30)))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], pa.array(chance, pa.float64())],
                                             [*kept, "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, keys: list[str]) -> DataFrame:
    """The ``keys`` columns with the chance (0 to 1) that the whole text is toxic."""
    keyed = docs.select(*keys, "text")
    return keyed.mapInArrow(score_texts(model), keyed.drop("text").schema.add("score", "double"))


def training_texts(docs: DataFrame, labels: DataFrame, most: int, most_chars: int) -> tuple[list, list]:
    """A sample of labelled texts chosen by hash: ``most`` different ones.

    Of a text over ``most_chars``, a stretch of that length from a place given by its hash is taken.
    Copies count as one text with the label that most of them have; ties are toxic.
    """
    hashed = docs.where("text is not null").withColumn("place", F.xxhash64("text"))
    # only hashes are grouped and sorted; the chosen ones are few, and their texts are looked up
    chosen = stage(hashed.select("doc_id", "place").join(labels, "doc_id").groupBy("place").agg(
        (F.avg(F.col("toxic").cast("int")) >= 0.5).cast("int").alias("toxic")).orderBy("place").limit(most), "training-hashes")
    start = F.pmod("place", F.greatest(F.length("text") - most_chars, F.lit(0)) + 1).cast("int") + 1
    stretch = F.substring("text", start, F.lit(most_chars))
    rows = hashed.select("place", stretch.alias("text")).join(chosen, "place").groupBy("place").agg(
        F.min("text").alias("text"), F.min("toxic").alias("toxic")).orderBy("place").collect()
    return [row.text for row in rows], [row.toxic for row in rows]


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; two thirds of the labelled ones may train the machine."""
    docs = documents(spark, folder).withColumn(
        "held_out", F.coalesce(bucket_of(F.col("doc_id"), 3) == 1, F.lit(False)))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    texts, marks = training_texts(docs.where("not held_out").select("doc_id", "text"), labels, 3_000, 8_000)
    return score_toxicity(docs, fit_toxicity(texts, marks), ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
