"""A quality classifier that reads bytes: a small convolutional network in numpy.

Each byte has a learned vector. Learned filters run over chunks of `WIDTH` bytes that
overlap by half and together cover the whole document. The strongest response of each
filter anywhere in the text enters one logistic unit, which gives the probability that
the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, STEP = 8, 4
DIMENSIONS, FILTERS = 8, 32
#: Chunks computed at once, which bounds memory whatever the length of a text.
CHUNKS = 1 << 16

#: Documents that a model is fitted on, at most, and their greatest length in bytes.
TRAIN_DOCS, TRAIN_BYTES = 3000, 16_384

Model = dict[str, np.ndarray]


def _bytes_of(text: str | None) -> np.ndarray:
    """The text in UTF-8 with zeros to the end of the last chunk; at least one chunk."""
    raw = (text or "").encode("utf-8", "replace")
    n_chunks = max(1, -(-(len(raw) - WIDTH + STEP) // STEP)) if len(raw) > WIDTH else 1
    padded = np.zeros((n_chunks - 1) * STEP + WIDTH, np.uint8)
    padded[: len(raw)] = np.frombuffer(raw, np.uint8)
    return padded


def _chunks(raw: np.ndarray, model: Model) -> np.ndarray:
    vectors = model["bytes"][raw].reshape(-1, STEP * DIMENSIONS)
    return np.concatenate([vectors[:-1], vectors[1:]], axis=1)


def _strongest(raw: np.ndarray, model: Model) -> np.ndarray:
    best = np.full(FILTERS, -np.inf, np.float32)
    for at in range(0, (len(raw) - WIDTH) // STEP + 1, CHUNKS):
        part = raw[at * STEP : (at + CHUNKS - 1) * STEP + WIDTH]
        np.maximum(best, (_chunks(part, model) @ model["filters"]).max(axis=0), out=best)
    return best


def score(text: str | None, model: Model) -> float:
    """Probability from 0 to 1 that a text is good. Null counts as empty, which has a score as well."""
    pooled = np.tanh(_strongest(_bytes_of(text), model) + model["bias"])
    return float(1 / (1 + np.exp(-(pooled @ model["out"] + model["out_bias"][0]))))


def fit(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 16, rate: float = 0.01, seed: int = 0) -> Model:
    """Fits a model by Adam on the logistic loss. With a single class, or no texts, it learns the share of that class."""
    rng = np.random.default_rng(seed)
    model: Model = {
        "bytes": rng.normal(0, 0.5, (256, DIMENSIONS)).astype(np.float32),
        "filters": rng.normal(0, (WIDTH * DIMENSIONS) ** -0.5, (WIDTH * DIMENSIONS, FILTERS)).astype(np.float32),
        "bias": np.full(FILTERS, -1.0, np.float32),
        "out": rng.normal(0, 0.1, FILTERS).astype(np.float32),
        "out_bias": np.zeros(1, np.float32),
    }
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    raws = [_bytes_of(t) for t in texts]
    steps, total = 0, max(1, epochs * -(-len(raws) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(raws))
        for start in range(0, len(order), batch):
            change = {k: np.zeros_like(v) for k, v in model.items()}
            chosen = order[start : start + batch]
            for i in chosen:
                # Only the strongest chunk of each filter has a gradient.
                chunks = _chunks(raws[i], model)
                responses = chunks @ model["filters"]
                at = responses.argmax(axis=0)
                pooled = np.tanh(responses[at, np.arange(FILTERS)] + model["bias"])
                error = 1 / (1 + np.exp(-(pooled @ model["out"] + model["out_bias"][0]))) - labels[i]
                back = error * model["out"] * (1 - pooled**2)
                change["out"] += error * pooled
                change["out_bias"] += error
                change["bias"] += back
                change["filters"] += chunks[at].T * back
                where = raws[i][at[:, None] * STEP + np.arange(WIDTH)]
                np.add.at(change["bytes"], where, (model["filters"].T * back[:, None]).reshape(FILTERS, WIDTH, DIMENSIONS))
            steps += 1
            now = rate * (1 - steps / (total + 1))
            for k in model:
                g = change[k] / len(chosen)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model[k] -= now * (first[k] / (1 - 0.9**steps)) / (np.sqrt(second[k] / (1 - 0.99**steps)) + 1e-7)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, chosen by checksum, whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, seed: int = 0) -> Model:
    """A model fitted on at most `TRAIN_DOCS` documents with a label (`quality`, 0 or 1) that are not held out.

    The sample follows a hash of doc_id, so that it is the same in every run. Only
    texts are inputs. Unlabelled documents, null labels and texts over `TRAIN_BYTES`
    bytes are left out.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAIN_BYTES)
    order = F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "quality"
    # The sample is chosen by id, so that only its own texts travel.
    ids = short.select("doc_id").join(known, "doc_id").distinct().orderBy(*order).limit(TRAIN_DOCS)
    chosen = short.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy(*order, "text").limit(TRAIN_DOCS)
    table = chosen.select("text", "quality").toArrow()
    return fit(table["text"].to_pylist(), np.array(table["quality"].to_pylist(), np.float32), seed=seed)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with the `score` of each whole text (a column of that name is replaced)."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score(t, model) for t in texts], dtype="float64")

    return docs.withColumn("score", scored(F.col("text")))
