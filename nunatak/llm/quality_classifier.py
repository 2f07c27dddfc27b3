"""Scores for good and for toxic documents, learnt from a few labels by co-training.

One view of a document is its text, the other what is known about its page. A classifier
for each view labels documents that nobody has labelled; those it is sure of teach the
classifier of the other view, for some rounds. All documents without labels take part: their
features are counted and the regressions fitted where they are stored. Labels held back then
calibrate both views, and their calibrated scores are combined to score all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.decontamination import plain_words
from nunatak.llm.text import packed, read
from nunatak.session import reliable_checkpoint, scratch_path

#: Labelled documents to learn from: those with the smallest hashes of their ids.
LABELLED = 10_000
ROUNDS, SURE = 3, 0.98
#: A feature counts if it is in so many documents of the sample and so many deviations off the average.
LEAST, DEVIATIONS, MOST = 5, 4.0, 400
#: How small weights are kept.
KEEP = 0.2
TARGETS = ("quality", "toxic")
VIEWS = ("text", "page")

_CLASSES = {"bar": b"|", "signs": b"#$%&*<>{}[]\\/=@^~`_", "calls": b"!?", "capitals": bytes(range(65, 91)), "digits": b"0123456789"}


def _level(name: str, share: float) -> int:
    return crc32(f"{name} {int(np.log2(1 + 1000 * share))}".encode())


def text_features(text: str | None) -> np.ndarray:
    """Numbers of the words of a text, and of its shares of signs and of repeated words."""
    text = text or ""
    data, words = text.encode("utf-8", "replace"), plain_words(text)
    seen = set(words)
    shares = {k: (len(data) - len(data.translate(None, v))) / max(1, len(data)) for k, v in _CLASSES.items()}
    shares["stutter"] = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    return np.unique(np.fromiter([*map(crc32, seen), *(_level(k, v) for k, v in shares.items())], np.int64))


def page_features(lang: str | None, source: str | None, size: float | None) -> np.ndarray:
    """Numbers of a page's language, source and order of length."""
    length = "none" if size is None or size != size else str(int(np.log2(1 + max(0.0, size))))
    return np.array([crc32(f"{k} {v}".encode("utf-8", "replace")) for k, v in (("lang", lang), ("source", source), ("size", length), ("both", f"{lang} {source}"))], np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: float = KEEP, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a constant in the last column, by Newton's method; ``weight`` keeps them small."""
    x = np.c_[x, np.ones(len(x))]
    w, keep = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, weight), 1e-3]
    for _ in range(steps):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (p - y) + keep * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class View:
    """A classifier over numbered features: the sum of the weights of those present, and a constant."""

    weights: dict[int, float]
    constant: float

    @classmethod
    def fit(cls, rows: list[np.ndarray], y: np.ndarray, most: int = MOST) -> View:
        """From feature numbers and labels 0 or 1; the ``most`` telling features are used. One class only, or no rows, gives a constant."""
        rate = (y.sum() + 0.5) / (len(y) + 1)
        if not len(y) or y.min() == y.max():
            return cls({}, float(np.log(rate / (1 - rate))))
        features, at = np.unique(np.concatenate(rows), return_inverse=True)
        n, ones = np.bincount(at), np.bincount(at, np.repeat(y, [len(r) for r in rows]))
        off = np.abs(ones - n * rate) / np.sqrt(n * rate * (1 - rate))
        off[(n < LEAST) | (off < DEVIATIONS)] = 0
        used = np.sort(np.argsort(-off, kind="stable")[: min(most, np.count_nonzero(off))])
        column = np.full(len(features), -1)
        column[used] = np.arange(len(used))
        x = np.zeros((len(rows), len(used)))
        row, col = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), column[at]
        x[row[col >= 0], col[col >= 0]] = 1
        w = _logistic(x, y)
        return cls(dict(zip(features[used].tolist(), w[:-1].tolist())), float(w[-1]))

    def score(self, row: np.ndarray) -> float:
        return self.constant + sum(map(self.weights.get, self.weights.keys() & set(row.tolist())))


@dataclass
class Model:
    """Two views and how their scores are combined."""

    views: dict[str, View]
    mix: np.ndarray

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """From a column of scores for each view."""
        return _sigmoid(np.clip(scores, -15, 15) @ self.mix[:-1] + self.mix[-1])


#: What is learnt: each target by each view.
TASKS = [(t, v) for t in TARGETS for v in VIEWS]
Views = dict[tuple[str, str], View]


def _lessons(batch: pa.RecordBatch, views: Views) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """For each of TASKS the features and labels to learn from: known labels, and those the other view is sure of."""
    held = batch.column("held").to_numpy(zero_copy_only=False)
    rows = {v: [np.asarray(x.values).astype(np.int64) for x in batch.column(v)] for v in VIEWS}
    for k, (t, v) in enumerate(TASKS):
        known = batch.column(t).to_numpy(zero_copy_only=False).astype(float)
        other = VIEWS[1 - VIEWS.index(v)]
        p = _sigmoid(np.array([views[t, other].score(r) for r in rows[other]]))
        guess = np.where(p > SURE, 1.0, np.where(p < 1 - SURE, 0.0, np.nan))
        y = np.where(np.isnan(known), guess, np.where(held, np.nan, known))
        at = np.flatnonzero(~np.isnan(y))
        yield k, [rows[v][i] for i in at], y[at]


def _counts(rows: DataFrame, views: Views) -> DataFrame:
    """In how many lessons of each task a feature is, ``n``, and in how many with label 1, ``ones``. Feature -1 is in all."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, found, y in _lessons(batch, views):
                features, at = np.unique(np.concatenate([np.full(len(y), -1), *found]), return_inverse=True)
                ones = np.bincount(at, np.r_[y, np.repeat(y, [len(r) for r in found])], len(features))
                columns = [np.full(len(features), k), features, np.bincount(at, minlength=len(features)), ones.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["task", "feature", "n", "ones"])

    found = rows.mapInArrow(of, "task long, feature long, n long, ones long")
    return found.groupBy("task", "feature").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).where(f"n >= {LEAST} or feature = -1")


def _dense(columns: Column, size: int) -> Column:
    """Rows of ``size`` numbers, 1 in ``columns`` and 0 elsewhere."""

    @F.pandas_udf("array<double>")
    def of(columns: pd.Series) -> pd.Series:
        x = np.zeros((len(columns), size))
        for row, at in zip(x, columns):
            row[at] = 1
        return pd.Series(list(x))

    return of(columns)


def _examples(lessons: DataFrame, task: int, size: int) -> DataFrame:
    """What ``task`` learns from, with ``size`` features, in no more partitions than run at once.

    A regression goes through its examples many times, and every partition leaves shuffle files each time.
    """
    at_once = lessons.where(F.col("task") == task).coalesce(lessons.sparkSession.sparkContext.defaultParallelism)
    return at_once.select(array_to_vector(_dense(F.col("columns"), size)).alias("features"), "label", "weight")


def _refit(rows: DataFrame, views: Views) -> Views:
    """New views, each taught by the other one over all ``rows``. Only counts, chosen features and weights leave the cluster."""
    counts = reliable_checkpoint(_counts(rows, views))
    totals = {r.task: (r.n, r.ones) for r in counts.where("feature = -1").collect()}
    new, used = {}, {}
    for k, task in enumerate(TASKS):
        n, ones = totals.get(k, (0, 0))
        rate = (ones + 0.5) / (n + 1)
        new[task] = View({}, float(np.log(rate / (1 - rate))))
        if 0 < ones < n:
            off = F.abs(F.col("ones") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)))
            best = counts.where((F.col("task") == k) & (F.col("feature") >= 0)).withColumn("off", off).where(F.col("off") >= DEVIATIONS)
            used[k] = np.sort([r.feature for r in best.orderBy(F.desc("off"), "feature").limit(MOST).collect()]).astype(np.int64)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, found, y in _lessons(batch, views):
                if len(used.get(k, ())):
                    columns = [np.flatnonzero(np.isin(used[k], r)).astype(np.int16) for r in found]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(y), k)), pa.array(columns, pa.list_(pa.int16())), pa.array(y)], names=["task", "columns", "label"])

    lessons = reliable_checkpoint(rows.mapInArrow(chosen, "task long, columns array<short>, label double").groupBy("task", "columns", "label").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    for k, features in used.items():
        if not len(features):
            continue
        fit = LogisticRegression(regParam=KEEP / totals[k][0], standardization=False, weightCol="weight", maxIter=100, tol=1e-6).fit(_examples(lessons, k, len(features)))
        new[TASKS[k]] = View(dict(zip(features.tolist(), fit.coefficients.toArray().tolist())), float(fit.intercept))
    return new


def _calibrated(views: dict[str, View], sample: dict[str, list[np.ndarray]], labels: np.ndarray) -> Model:
    """``views`` combined by what they say about labels held back."""
    if not len(labels) or labels.min() == labels.max():
        return Model(views, np.array([1.0, 0.0, 0.0]))
    scores = np.column_stack([np.clip([views[v].score(r) for r in sample[v]], -15, 15) for v in VIEWS])
    calibrated = [_logistic(scores[:, [k]], labels, 0.1) for k in range(2)]
    logits = np.column_stack([scores[:, k] * c[0] + c[1] for k, c in enumerate(calibrated)])
    w = _logistic(logits, labels, 0.1)
    return Model(views, np.array([w[0] * calibrated[0][0], w[1] * calibrated[1][0], w[0] * calibrated[0][1] + w[1] * calibrated[1][1] + w[2]]))


def _features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Features by view of all documents, stored, with the labels of LABELLED of them. Every fifth of these is ``held`` back; all others count as unlabelled."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(t).cast("double").alias(t) for t in TARGETS])
    order = F.xxhash64(F.lit(11), "doc_id")
    chosen = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(order).limit(LABELLED)
    chosen = reliable_checkpoint(chosen.withColumn("held", F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(5)) == 0))

    @F.pandas_udf("text array<long>, page array<long>")
    def of(texts: pd.Series, langs: pd.Series, sources: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": texts.map(text_features), "page": [page_features(*x) for x in zip(langs, sources, sizes)]})

    given = chosen.select(F.col("doc_id").alias("_id"), F.struct(*TARGETS, "held").alias("_given"))
    rows = packed(docs).join(F.broadcast(given), F.col("doc.doc_id") == F.col("_id"), "left")
    found = of(F.coalesce("doc.text", F.lit("")), "doc.lang", "doc.source", F.col("doc.n_chars").cast("double")).alias("f")
    held = F.coalesce("_given.held", F.lit(False)).alias("held")
    path = scratch_path(docs.sparkSession, "features")
    rows.select("doc.doc_id", *[f"_given.{t}" for t in TARGETS], held, found).select("doc_id", *TARGETS, "held", "f.*").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def train(docs: DataFrame, labels: DataFrame) -> dict[str, Model]:
    """A model for each of TARGETS from the labels of LABELLED documents at most and the texts and pages of all."""
    rows = _features(docs, labels)
    sample = rows.where(" or ".join(f"{t} is not null" for t in TARGETS)).toArrow().to_pandas().drop_duplicates("doc_id").sort_values("doc_id")
    held = sample["held"].to_numpy(bool)
    views: Views = {}
    for t, v in TASKS:
        taught = sample[~held & sample[t].notna()]
        views[t, v] = View.fit(list(taught[v]), taught[t].to_numpy(float))
    for _ in range(ROUNDS if len(sample) else 0):
        views = _refit(rows, views)
    models = {}
    for t in TARGETS:
        asked = sample[held & sample[t].notna()]
        models[t] = _calibrated({v: views[t, v] for v in VIEWS}, {v: list(asked[v]) for v in VIEWS}, asked[t].to_numpy(float))
    return models


def scores(models: dict[str, Model], text: Column, lang: Column, source: Column, size: Column) -> Column:
    """Probabilities by target for each whole text and its page."""

    @F.pandas_udf(", ".join(f"{t} double" for t in models))
    def of(texts: pd.Series, langs: pd.Series, sources: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(models), len(texts), 2))
        for i, (t, *page) in enumerate(zip(texts, langs, sources, sizes)):
            rows = {"text": text_features(t), "page": page_features(*page)}
            for k, m in enumerate(models.values()):
                found[k, i] = [m.views[v].score(rows[v]) for v in VIEWS]
        return pd.DataFrame({t: m.probability(s) for (t, m), s in zip(models.items(), found)})

    return of(F.coalesce(text, F.lit("")), lang, source, size.cast("double"))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` packed as ``doc``, with the probabilities ``quality`` and ``toxic``, and ``kept``: good and not toxic.

    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, any of them null,
    and further columns of any name; repeated rows are scored each. ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``, 0 or 1. Without labels of both kinds a probability is the same for all documents.
    """
    models = train(docs, labels)
    found = scores(models, *[F.col(f"doc.{c}") for c in ("text", "lang", "source", "n_chars")])
    return packed(docs).select("doc", found.alias("s")).select("doc", "s.*").withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of every document to be good and to be toxic, and whether to keep it."""
    return scored(read(spark, root, "documents"), read(spark, root, "labels")).select("doc.doc_id", "quality", "toxic", "kept")
