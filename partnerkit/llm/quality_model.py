"""Document quality scored by a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField, StructType

from partnerkit.llm.common import in_parts, map_texts

WORD_BUCKETS = 1024
MARKS = re.compile(rb"[#*$%&|<>{}=_~^\\]")
STOPS = re.compile(rb"[.!?]")


def text_features(data: bytes | None) -> np.ndarray:
    """Hashed word shares (unit length) and structure statistics of a whole text; all zero if it is empty."""
    data = data or b""
    words = data.split()
    x = np.zeros(WORD_BUCKETS + 14, np.float32)
    if not words:
        return x
    hashes = np.fromiter(map(crc32, map(bytes.lower, words)), np.uint32, len(words))
    counts = np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS).astype(np.float32)
    x[:WORD_BUCKETS] = counts / np.sqrt((counts ** 2).sum())
    lines = [s for s in data.split(b"\n") if s.strip()]
    n, size = len(words), len(data)
    upper = len(data) - len(data.translate(None, bytes(range(65, 91))))
    pairs = hashes[:-1].astype(np.uint64) << np.uint64(32) | hashes[1:]
    x[WORD_BUCKETS:] = (
        np.log1p(n) / 8, np.log1p(len(lines)) / 5, min(size / n / 10, 3), len(np.unique(hashes)) / n,
        len(np.unique(pairs)) / max(n - 1, 1), len(set(lines)) / len(lines), min(len(MARKS.findall(data)) / n, 3),
        min(len(STOPS.findall(data)) / n, 3), upper / size, float((hashes[1:] == hashes[:-1]).mean()) if n > 1 else 0.0,
        sum(s.rstrip()[-1:] in b".!?:" for s in lines) / len(lines), min(data.count(b"|") / n, 1),
        min(n / len(lines) / 100, 3), 1.0)
    return x


@dataclass
class FactorisationMachine:
    """Bias, weights and low-rank factors: the score of x is b + w·x plus all pairs <v_i, v_j> x_i x_j."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities; pairs cost linear time, as half of (sum of v x)² minus the sum of (v x)²."""
        pairs = 0.5 * ((x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 6, epochs: int = 40, rate: float = 0.02,
        penalty: float = 1e-4) -> FactorisationMachine:
    """Fit by Adam on batches of 256 rows; both labels weigh the same. Same rows, same model."""
    rng = np.random.default_rng(11)
    params = [np.zeros(1), np.zeros(x.shape[1]), rng.normal(0, 0.02, (x.shape[1], rank))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    each = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at:at + 256]
            part, squares, (b, w, v) = x[rows], x[rows] ** 2, params
            summed = part @ v
            p = FactorisationMachine(b[0], w, v).score(part)
            error = each[rows] * (p - y[rows]) / len(rows)
            grads = [np.array([error.sum()]), part.T @ error + penalty * w,
                     part.T @ (error[:, None] * summed) - (squares.T @ error)[:, None] * v + penalty * v]
            step += 1
            for i, g in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                params[i] = params[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2])


def _features(df: DataFrame, text_col: str, metadata: tuple[str, ...]) -> Column:
    """Metadata as one array: each column c as log(1 + |c|) / 10, null as 0."""
    return F.array(*[F.coalesce(F.log1p(F.abs(F.col(c).cast("double"))) / 10, F.lit(0.0)) for c in metadata],
                   F.lit(0.0))


def train_quality_model(df: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, *,
                        metadata: tuple[str, ...] = (), max_rows: int = 4000) -> FactorisationMachine | None:
    """Fit the model on at most about ``max_rows`` labelled documents, half of each label where there are enough.

    The labelled ids are drawn by their hash, so they are few enough to send to every task and the
    texts are read in place. Returns None if either label is missing.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(
        F.min(label_col).cast("int").alias("_y"))
    n = {r["_y"]: r["count"] for r in known.groupBy("_y").count().collect()}
    if len(n) < 2:
        return None
    odds = F.when(F.col("_y") == 1, min(1.0, max_rows / 2 / n[1])).otherwise(min(1.0, max_rows / 2 / n[0]))
    drawn = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < odds * (1 << 20))
    docs = df.select(id_col, F.col(text_col).alias("_text"), _features(df, text_col, metadata).alias("_meta"))
    docs = docs.join(F.broadcast(drawn), id_col)

    def compute(texts: list[bytes | None]) -> list:
        return [[text_features(t).tobytes() for t in texts]]

    rows = map_texts(docs, "_text", ["_y", "_meta"], [StructField("_x", BinaryType())], compute).collect()
    if len({r["_y"] for r in rows}) < 2:
        return None
    rows.sort(key=lambda r: (r["_y"], bytes(r["_x"])))
    x = np.array([np.r_[np.frombuffer(r["_x"], np.float32), r["_meta"]] for r in rows])
    return fit(x, np.array([r["_y"] for r in rows], float))


def score_quality(df: DataFrame, model: FactorisationMachine | None, text_col: str = "text", *,
                  metadata: tuple[str, ...] = (), keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) to the columns ``keep``.

    Null and blank texts have only zero features besides the metadata and get a score like any other
    text. Without a model every score is 0.5. ``metadata`` must be as in training.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in ("score", "predicted")]
    schema = StructType([*(df.schema[c] for c in keep), StructField("score", DoubleType()),
                         StructField("predicted", IntegerType())])

    def run(batches):
        for batch in in_parts(batches):
            texts = batch.column(len(keep)).cast(pa.binary()).to_pylist()
            meta = np.array(batch.column(len(keep) + 1).to_pylist(), float).reshape(len(texts), -1)
            scores = np.full(len(texts), 0.5)
            for at in range(0, len(texts) if model else 0, 512):
                x = np.array([text_features(t) for t in texts[at:at + 512]])
                scores[at:at + 512] = model.score(np.c_[x, meta[at:at + 512]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=schema.names)

    return df.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias("_text"),
                     _features(df, text_col, metadata).alias("_meta")).mapInArrow(run, schema)
