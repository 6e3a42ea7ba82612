"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

The classifier is a logistic regression whose inputs are the n-grams present in a
text, each scaled by the logarithm of how much more often toxic documents hold it
than others do. Only n-grams with a clear ratio enter the model, so it stays small
however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import map_batches
from halfstar.llm.words import _BYTE_CODE, LOWER, gram_codes, mix, per_text, slices

ORDERS = (4, 5, 6)        # bytes in an n-gram
MAX_TRAINING_ROWS = 20_000  # labelled documents that the model is fitted on
MAX_FEATURES = 4_000      # n-grams in the model
MIN_DOCUMENTS = 5         # toxic documents that must hold an n-gram
TOXIC_FROM = 0.7


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of all orders, and the index of the text of each."""
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    data = np.where((data >= 9) & (data <= 13), np.uint8(32), data)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    codes, owner = [], []
    for n in ORDERS:
        code = gram_codes(_BYTE_CODE[data], n)
        codes.append(code)
        owner.append(text[:len(code)])  # an n-gram that runs on into the next text ends in a space
    return np.concatenate(codes), np.concatenate(owner)


def _distinct(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    code, text = _grams(texts)
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (np.diff(code) != 0) | (np.diff(text) != 0)
    return code[new], text[new]


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents to learn from: text and toxic, MAX_TRAINING_ROWS at most.

    Rows are taken in the order of a hash of doc_id, so the choice is repeatable.
    A document labelled more than once counts as toxic if any label says so.
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", "toxic")


def count_grams(rows: DataFrame) -> DataFrame:
    """For each n-gram, the toxic and other documents that hold it."""
    def work(batch: pa.RecordBatch):
        toxic = np.asarray(batch["toxic"]) == 1
        for begin, texts in slices(batch["text"]):
            code, text = _distinct(texts)
            kind = toxic[begin:begin + len(texts)][text]
            gram, index = np.unique(code, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(np.bincount(index[kind], minlength=len(gram))),
                 pa.array(np.bincount(index[~kind], minlength=len(gram)))], ["gram", "toxic", "other"])

    return (map_batches(rows, work, "gram long, toxic long, other long").groupBy("gram")
            .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


class Classifier:
    """A fitted model: sorted n-gram codes, a weight for each and the bias."""

    def __init__(self, gram: np.ndarray, weight: np.ndarray, bias: float):
        order = np.argsort(gram)
        self.gram, self.weight, self.bias = gram[order], weight[order], bias
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self.gram >> np.uint64(44)] = True

    def present(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the model's n-grams each text holds: text index, n-gram index."""
        code, text = _grams(texts)
        hit = np.flatnonzero(self._maybe[code >> np.uint64(44)]) if len(self.gram) else code[:0].astype(int)
        code, text = code[hit], text[hit]
        at = np.minimum(np.searchsorted(self.gram, code), max(len(self.gram) - 1, 0))
        found = self.gram[at] == code if len(code) else np.zeros(0, dtype=bool)
        pair = np.unique(text[found].astype(np.int64) * (len(self.gram) + 1) + at[found])
        return pair // (len(self.gram) + 1), pair % (len(self.gram) + 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        text, gram = self.present(texts)
        total = np.bincount(text, self.weight[gram], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _regress(text: np.ndarray, gram: np.ndarray, scale: np.ndarray, toxic: np.ndarray,
             penalty: float = 1.0, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; returns weights and bias."""
    value = scale[gram]
    n, k = len(toxic), len(scale)
    size = np.bincount(text, value * value, minlength=n).max(initial=0) + 1
    weight = ahead = np.zeros(k + 1)
    for step in range(steps):
        z = np.bincount(text, value * ahead[gram], minlength=n) + ahead[k]
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - toxic
        slope = np.append(np.bincount(gram, value * error[text], minlength=k) + penalty * ahead[:k],
                          error.sum())
        new = ahead - slope / (0.25 * size * max(1.0, np.sqrt(n)) + penalty)
        ahead = new + step / (step + 3) * (new - weight)
        weight = new
    return weight[:k] * scale, float(weight[k])


def fit(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Learn the classifier; without toxic or other examples it gives every text its base rate."""
    rows = training_rows(documents, labels)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sum(v for k, v in sizes.items() if k != 1)
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("other") + 1) / (n_other + 2))
    best = (count_grams(rows).filter(F.col("toxic") + F.col("other") >= MIN_DOCUMENTS)
            .select("gram", ratio.alias("ratio"),
                    (F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("other"))).alias("worth"))
            .orderBy(F.desc("worth"), "gram").limit(MAX_FEATURES).toPandas())
    model = Classifier(best["gram"].to_numpy(np.int64).view(np.uint64),
                       best["ratio"].to_numpy(float), 0.0)
    if not n_toxic or not n_other:
        rate = (n_toxic + 1) / (n_toxic + n_other + 2)
        return Classifier(model.gram[:0], model.weight[:0], float(np.log(rate / (1 - rate))))

    def work(batch: pa.RecordBatch):
        for begin, texts in slices(batch["text"]):
            text, gram = model.present(texts)
            cut = np.searchsorted(text, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].slice(begin, len(texts)).cast(pa.int32()),
                 pa.array([gram[a:b].astype("<i2").tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
                ["toxic", "grams"])

    sample = map_batches(rows, work, "toxic int, grams binary").toPandas()
    grams = [np.frombuffer(g, "<i2") for g in sample["grams"]]
    text = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    weight, bias = _regress(text, np.concatenate(grams).astype(int), model.weight,
                            (sample["toxic"] == 1).to_numpy(float))
    return Classifier(model.gram, weight, bias)


def score_documents(documents: DataFrame, model: Classifier) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from TOXIC_FROM on).

    A null text counts as empty; empty texts get the score of a text without any
    n-gram of the model. Repeated rows give repeated results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # MAX_FEATURES weights

    def work(batch: pa.RecordBatch):
        for begin, texts in slices(batch["text"]):
            score = shared.value.score(texts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(begin, len(texts)), pa.array(score),
                 pa.array((score >= TOXIC_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(documents.select("doc_id", "text"), work,
                       "doc_id long, score double, predicted int")
