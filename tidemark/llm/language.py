"""Language identification by a small convolutional network over bytes, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import once
from tidemark.llm.words import column_bytes
from tidemark.session import ship_package

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8
#: Windows that one matrix operation works through.
AT_ONCE = 512


class ByteNetwork:
    """Byte embeddings, filters of several widths, each one's maximum over a window, and a softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"embedding": random.normal(0, 0.5, (256, DEPTH)), "bias": np.zeros(FILTERS * len(WIDTHS)),
                        "out": random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), "out_bias": np.zeros(len(languages))}
        self.weights |= {f"filter{w}": random.normal(0, (w * DEPTH) ** -0.5, (w * DEPTH, FILTERS)) for w in WIDTHS}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def peaks(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter in every window, and where it is."""
        values, places = [], []
        embedding = self.weights["embedding"]
        for width in WIDTHS:
            parts = (embedding @ self.weights[f"filter{width}"].reshape(width, DEPTH, FILTERS)).astype(np.float32)
            response = parts[0][windows[:, :WINDOW - width + 1]]
            for k in range(1, width):
                response += parts[k][windows[:, k:WINDOW - width + 1 + k]]
            places.append(response.argmax(axis=1))
            values.append(response.max(axis=1))
        return np.concatenate(values, axis=1), np.concatenate(places, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        hidden = np.maximum(self.peaks(windows)[0] + self.weights["bias"], 0)
        score = hidden @ self.weights["out"] + self.weights["out_bias"]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; only a filter's peak in each window carries any."""
        peaks, places = self.peaks(windows)
        hidden = np.maximum(peaks + self.weights["bias"], 0)
        score = hidden @ self.weights["out"] + self.weights["out_bias"]
        error = np.exp(score - score.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights["out"].T) * (hidden > 0)
        grads = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "bias": back.sum(axis=0), "embedding": np.zeros((256, DEPTH))}
        for i, width in enumerate(WIDTHS):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            codes = windows[np.arange(len(windows))[:, None, None], places[:, own, None] + np.arange(width)]
            inputs = self.weights["embedding"][codes].reshape(len(windows), FILTERS, width * DEPTH)
            grads[f"filter{width}"] = np.einsum("nfi,nf->if", inputs, back[:, own])
            into = np.einsum("if,nf->nfi", self.weights[f"filter{width}"], back[:, own]).reshape(-1, DEPTH)
            np.add.at(grads["embedding"], codes.ravel(), into)
        return grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.01) -> ByteNetwork:
        """Adam over random batches in which every language has the same weight."""
        random = np.random.default_rng(11)
        share = 1 / np.bincount(labels, minlength=len(self.languages))[labels]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = random.choice(len(labels), batch, p=share / share.sum())
            for name, grad in self.gradients(windows[pick], labels[pick]).items():
                first[name] = 0.9 * first[name] + 0.1 * grad
                second[name] = 0.99 * second[name] + 0.01 * grad * grad
                move = rate * (1 - step / (steps + 1)) * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = (self.weights[name] - move).astype(np.float32)
        return self

    def predict(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Mean probabilities per text (texts x languages) over windows that cover all of its bytes."""
        padded = np.concatenate([data, np.full(WINDOW, 0x20, np.uint8)])
        count = -(-np.diff(borders) // WINDOW)
        row = np.repeat(np.arange(len(count)), count)
        start = borders[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
        out = np.zeros((len(count), len(self.languages)))
        for at in range(0, len(row), AT_ONCE):
            part = slice(at, at + AT_ONCE)
            place = start[part, None] + np.arange(WINDOW)
            np.add.at(out, row[part], self.probabilities(np.where(place < borders[row[part] + 1][:, None], padded[place], 0x20)))
        return out / np.maximum(count, 1)[:, None]


def train(labelled: DataFrame, texts_per_language: int = 3000, most_texts: int = 60_000, most_languages: int = 500) -> ByteNetwork | None:
    """Fit a network to (text, lang), on one window each of a bounded sample of the rows; None without any.

    About ``texts_per_language`` rows of every language are picked by a hash of their text, and
    ``most_texts`` at most in all; statistics of languages count all rows. The ``most_languages`` with the most rows are learned.
    """
    # Rows are picked where they are read: only the languages' shares, a bounded table, are sent around.
    rows = labelled.filter("lang is not null and length(text) > 0").withColumn("h", F.xxhash64("text")).selectExpr(
        "h", "lang", f"substring(text, cast(1 + pmod(shiftright(h, 20), greatest(length(text) - {WINDOW}, 1)) as int), {WINDOW}) as part")
    share = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(most_languages).selectExpr(
        "lang", f"{texts_per_language} / n as share")
    sample = rows.join(F.broadcast(share), "lang").filter("pmod(h, 1000000) < 1000000 * share").select("h", "lang", "part")
    found = sample.orderBy("h", "lang", "part").limit(most_texts).collect()
    if not found:
        return None
    languages = sorted({r["lang"] for r in found})
    windows = np.frombuffer(b"".join(r["part"].encode()[:WINDOW].ljust(WINDOW) for r in found), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(languages).fit(windows, np.array([languages.index(r["lang"]) for r in found]))


def _predictions(network: ByteNetwork):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            data, borders = column_bytes(column)
            chance = network.predict(data, borders)
            best = chance.argmax(axis=1) if len(chance) else np.zeros(0, int)
            spoken = [any(map(str.isalpha, data[lo:hi].tobytes().decode("utf-8", "replace"))) for lo, hi in zip(borders[:-1], borders[1:])]
            yield pa.StructArray.from_arrays([
                pa.array([network.languages[b] if s else "und" for b, s in zip(best, spoken)], pa.string()),
                pa.array([min(1.0, float(c[b])) if s else 0.0 for c, b, s in zip(chance, best, spoken)], pa.float64())], ["lang_pred", "score"])
    return once(F.arrow_udf(run, "lang_pred string, score double"))


def identify_languages(spark: SparkSession, docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``language`` (lang_pred, score), learned from ``labelled`` (text, lang).

    Every byte of a text is in one of the windows whose probabilities are averaged. A text that is
    null or has no letter is ``und`` with a score of 0, and so is every text if nothing is labelled. An existing column
    ``language`` is replaced.
    """
    ship_package(spark)
    network = train(labelled)
    if network is None:
        return docs.withColumn("language", F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")))
    return docs.withColumn("language", _predictions(network)(F.col(f"`{text_col}`").cast("string")))
