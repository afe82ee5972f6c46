"""Language identification with error-correcting output codes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField

from partnerkit.llm.common import map_texts

UNDETERMINED = "und"
BUCKET_BITS = 12
MIXERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
CHARS_AT_ONCE = 1 << 22


@cache
def _letters() -> np.ndarray:
    """Which code points of the basic plane are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(1 << 16)), bool, 1 << 16)


def ngram_features(data: bytes | None) -> np.ndarray | None:
    """Square roots of the shares of hashed 2- and 3-character grams in the lower-cased letters of a text.

    Digits, punctuation and white space count as one separator; all code points beyond
    the basic plane count as letters. None: the text has no letter.
    """
    text, table = (data or b"").decode("utf-8", "replace"), _letters()
    counts = np.zeros(1 << BUCKET_BITS)
    for at in range(0, len(text), CHARS_AT_ONCE):
        x = np.frombuffer(text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = table[np.minimum(x, 65535)] | (x > 65535)
        if not letter.any():
            continue
        x = np.where(letter, x, np.uint32(32))
        x = x[np.r_[True, letter[1:] | letter[:-1]]]
        x = np.r_[np.uint32(32), x, np.uint32(32)]
        two = x[:-1] * MIXERS[0] + x[1:] * MIXERS[1]
        three = two[:-1] + x[2:] * MIXERS[2]
        for gram in (two, three):
            mixed = (gram ^ (gram >> np.uint32(15))) * MIXERS[1]
            counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS)
    total = counts.sum()
    return np.sqrt(counts / total) if total else None


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 bits for each of ``n`` classes, far apart from each other.

    Up to seven classes get the exhaustive code (every split of the classes once); more get
    the best of 200 fixed random codes by their smallest distance.
    """
    if n <= 1:
        return np.ones((n, 1))
    if n <= 7:
        splits = [s for k in range(n) for s in combinations(range(1, n), k)][:2 ** (n - 1) - 1]
        code = -np.ones((n, len(splits)))
        for b, s in enumerate(splits):
            code[[0, *s], b] = 1
        return code
    rng, width = np.random.default_rng(7), 12 * int(np.ceil(np.log2(n)))
    draws = (rng.choice([-1.0, 1.0], (n, width)) for _ in range(200))
    return max(draws, key=lambda c: -(c @ c.T - 2 * width * np.eye(n)).max())


@dataclass
class LanguageModel:
    """Codewords of the languages, one linear classifier per bit, and each bit's weight."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the languages and their probabilities for rows of features.

        The loss of a language is the trust-weighted logistic loss of all bits against its codeword;
        probabilities are the softmax of the negative losses.
        """
        margins = x @ self.weights + self.bias
        losses = np.logaddexp(0, -2 * margins[:, None, :] * self.code[None]) @ self.trust
        p = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return np.argsort(losses, axis=1, kind="stable"), p / p.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, labels: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> LanguageModel:
    """Fit one logistic classifier per codeword bit; a bit's trust comes from its training error.

    Memory holds the rows once and a few numbers per row and bit, so it grows with the rows and not with their square.
    """
    languages, y = np.unique(labels, return_inverse=True)
    code = codewords(len(languages)).astype(x.dtype)
    target, centre, rate = code[y], x.mean(axis=0), 8.0
    each = (1 / np.bincount(y)[y] / len(languages)).astype(x.dtype)[:, None]
    weights, bias = np.zeros((x.shape[1], code.shape[1]), x.dtype), np.zeros(code.shape[1], x.dtype)
    speed, drift = weights.copy(), bias.copy()
    for _ in range(steps):
        pull = each * target / (1 + np.exp(np.clip(target * (x @ weights + (bias - centre @ weights)), -30, 30)))
        total = pull.sum(axis=0)
        speed = 0.9 * speed + x.T @ pull - np.outer(centre, total) - penalty * weights
        drift = 0.9 * drift + total
        weights, bias = weights + rate * speed, bias + rate * drift * 0.1
    bias = bias - centre @ weights
    wrong = (each * (target * (x @ weights + bias) <= 0)).sum(axis=0)
    trust = np.clip(1 - 2 * wrong, 0.05, 1)
    return LanguageModel(languages.tolist(), code, weights, bias, trust * 7 / trust.sum())


def train_language_model(df: DataFrame, text_col: str, label_col: str, key: Column, per_language: int = 300,
                         max_rows: int = 20_000) -> LanguageModel | None:
    """Fit the model on a sample of labelled rows, or return None if no row has a label and letters.

    About ``per_language`` rows of each label are taken by a hash of ``key``, or fewer where there are so many
    labels that ``max_rows`` in all would be exceeded. So the driver gets at most 16 KB times ``max_rows`` of features.
    """
    labelled = df.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = labelled.groupBy(F.col(label_col).alias("label")).count().collect()
    wanted = min(per_language, max_rows / max(len(counts), 1))
    share = {r["label"]: min(1.0, wanted / r["count"]) for r in counts}
    if not share:
        return None
    odds = F.element_at(F.create_map(*[F.lit(v) for kv in share.items() for v in kv]), F.col(label_col))
    drawn = labelled.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < odds * (1 << 20)).select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))

    def compute(texts: list[bytes | None]) -> list:
        made = [ngram_features(t) for t in texts]
        return [[None if x is None else x.astype(np.float32).tobytes() for x in made]]

    rows = map_texts(drawn, "text", ["label"], [StructField("x", BinaryType())], compute).filter("x is not null").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], bytes(r["x"])))
    x, labels = np.array([np.frombuffer(r["x"], np.float32) for r in rows]), np.array([r["label"] for r in rows])
    del rows  # as large as x
    return fit(x, labels)


def identify_languages(df: DataFrame, model: LanguageModel | None, text_col: str = "text", *,
                       keep: list[str] | None = None, ambiguity: float = 0.1) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to the columns ``keep`` (default: all).

    ``lang_pred`` is `und` with score 0 for a null text, a text without letters, or without a model.
    A prediction is ambiguous if the second language is within ``ambiguity`` in probability.
    Predictions depend on the text alone; repeated rows get the same result.
    """
    def compute(texts: list[bytes | None]) -> list:
        made = [ngram_features(t) for t in texts]
        known = [i for i, x in enumerate(made) if x is not None and model]
        names, scores, unsure = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        for at in range(0, len(known), 256):
            part = known[at:at + 256]
            order, p = model.decode(np.array([made[i] for i in part]))
            for i, o, q in zip(part, order, p):
                names[i], scores[i] = model.languages[o[0]], q[o[0]]
                unsure[i] = len(o) > 1 and q[o[0]] - q[o[1]] < ambiguity
        return [names, scores, unsure]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("ambiguous", BooleanType())]
    return map_texts(df, text_col, df.columns if keep is None else keep, fields, compute)
