"""Tell the language of documents with a small recurrent network over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.tables import share

#: Bytes that the network reads in one run; a text is cut into such windows.
STEPS = 64
#: Windows labelled at a time.
BATCH = 4096
PLAIN_LETTER = re.compile(rb"[A-Za-z]")


class ByteTagger:
    """A bidirectional gated recurrent network that labels every byte.

    Each direction has ``hidden`` units; gates use the piecewise linear form of
    the logistic function. All arrays are (windows, features).
    """

    def __init__(self, labels: list[str], hidden: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0] if shape[0] < 256 else 4), shape).astype(np.float32)
        self.labels, self.hidden = labels, hidden
        self.weights = {"out": draw(2 * hidden, len(labels)), "out_bias": np.zeros(len(labels), np.float32)}
        for way in "fb":
            self.weights |= {f"in_{way}": draw(256, 3 * hidden), f"own_{way}": draw(hidden, 3 * hidden)}

    def _run(self, way: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (steps, windows, hidden) of one direction."""
        h_size, steps = self.hidden, data.shape[1]
        w_in, w_own = self.weights[f"in_{way}"], self.weights[f"own_{way}"]
        states = np.zeros((steps, len(data), h_size), np.float32)
        h = np.zeros((len(data), h_size), np.float32)
        for t in range(steps) if way == "f" else reversed(range(steps)):
            x = w_in[data[:, t]]
            own = h @ w_own
            gates = x[:, : 2 * h_size] + own[:, : 2 * h_size]
            gates *= 0.2
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            update, reset = gates[:, :h_size], gates[:, h_size:]
            new = np.tanh(x[:, 2 * h_size :] + reset * own[:, 2 * h_size :])
            if keep is not None:
                keep.append((t, h, gates, own[:, 2 * h_size :], new))
            h = new + update * (h - new)
            states[t] = h
        return states

    def label(self, data: np.ndarray) -> np.ndarray:
        """The probability of each label at every position: (steps, labels, windows).

        The same network as in training, with windows along the rows of memory
        and the gates' scale folded into the weights, which is several times faster.
        """
        h_size, (windows, steps) = self.hidden, data.shape
        codes = np.ascontiguousarray(data.T)
        logits = np.empty((steps, len(self.labels), windows), np.float32)
        logits[:] = self.weights["out_bias"][:, None]
        scale = np.repeat(np.float32([0.2, 1]), [2 * h_size, h_size])[:, None]
        shift = np.repeat(np.float32([0.5, 0]), [2 * h_size, h_size])[:, None]
        x, own = (np.empty((3 * h_size, windows), np.float32) for _ in range(2))
        for n, way in enumerate("fb"):
            w_in = self.weights[f"in_{way}"].T * scale + shift
            w_own = np.ascontiguousarray(self.weights[f"own_{way}"].T * scale)
            out = np.ascontiguousarray(self.weights["out"][n * h_size : (n + 1) * h_size].T)
            h = np.zeros((h_size, windows), np.float32)
            for t in range(steps) if way == "f" else reversed(range(steps)):
                np.take(w_in, codes[t], axis=1, out=x, mode="clip")
                np.matmul(w_own, h, out=own)
                gates, new = own[: 2 * h_size], own[2 * h_size :]
                gates += x[: 2 * h_size]
                np.maximum(gates, 0, out=gates)
                np.minimum(gates, 1, out=gates)
                new *= gates[h_size:]
                new += x[2 * h_size :]
                np.tanh(new, out=new)
                h -= new
                h *= gates[:h_size]
                h += new
                logits[t] += out @ h
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def _chances(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        h_size, out = self.hidden, self.weights["out"]
        logits = forward @ out[:h_size]
        logits += backward @ out[h_size:]
        logits += self.weights["out_bias"]
        logits -= logits.max(axis=2, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=2, keepdims=True)
        return logits

    def gradients(self, data: np.ndarray, target: np.ndarray, mask: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Backpropagation through time of the mean cross entropy over the
        positions in ``mask`` (windows, steps); each window has one target."""
        h_size, kept = self.hidden, {"f": [], "b": []}
        states = {way: self._run(way, data, kept[way]) for way in "fb"}
        chances = self._chances(states["f"], states["b"])
        weight = mask.T[:, :, None].astype(np.float32) / max(1, mask.sum())
        loss = -(np.log(chances[:, np.arange(len(data)), target] + 1e-9) * weight[:, :, 0]).sum()
        error = chances.copy()
        error[:, np.arange(len(data)), target] -= 1
        error *= weight
        flat = error.reshape(-1, error.shape[2])
        out = {"out_bias": flat.sum(axis=0), "out": np.vstack([states[w].reshape(-1, h_size).T @ flat for w in "fb"])}
        for n, way in enumerate("fb"):
            w_own = self.weights[f"own_{way}"]
            to_state = error @ self.weights["out"][n * h_size : (n + 1) * h_size].T
            g_in, g_own = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(w_own)
            carried = np.zeros((len(data), h_size), np.float32)
            for t, h, gates, own_new, new in reversed(kept[way]):
                g = to_state[t] + carried
                update, reset = gates[:, :h_size], gates[:, h_size:]
                g_new = g * (1 - update) * (1 - new * new)
                open_gates = 0.2 * ((gates > 0) & (gates < 1))
                g_gates = np.hstack([g * (h - new), g_new * own_new]) * open_gates
                g_sum = np.hstack([g_gates, g_new * reset])
                np.add.at(g_in, data[:, t], np.hstack([g_gates, g_new]))
                g_own += h.T @ g_sum
                carried = g * update + g_sum @ w_own.T
            out |= {f"in_{way}": g_in, f"own_{way}": g_own}
        return out, float(loss)

    def train(self, data: np.ndarray, target: np.ndarray, mask: np.ndarray, rounds: int, size: int = 128, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random batches of windows."""
        random = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for n in range(1, rounds + 1):
            some = random.integers(0, len(data), size)
            grads, _ = self.gradients(data[some], target[some], mask[some])
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                step = rate * (1 - n / (rounds + 1)) * first[k] / (1 - 0.9**n)
                self.weights[k] -= (step / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-8)).astype(np.float32)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Each text's mean probabilities over all its bytes; texts must not be empty."""
        sums = np.zeros((len(texts), len(self.labels)))
        for data, owner, mask in _windows(texts):
            chances = self.label(data)
            chances *= mask.T[:, None, :]
            np.add.at(sums, owner, chances.sum(axis=0).T)
        return sums / np.array([len(t) for t in texts])[:, None]


def _windows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All texts cut into windows, BATCH at a time: bytes, number of the text, and
    which positions hold text."""
    parts, owners, held = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text), STEPS * BATCH):
            part = text[at : at + STEPS * BATCH]
            count = -(-len(part) // STEPS)
            if held + count > BATCH and held:
                yield _pack(parts, owners)
                parts, owners, held = [], [], 0
            parts.append(part)
            owners.append((number, count))
            held += count
    if held:
        yield _pack(parts, owners)


def _pack(parts: list[bytes], owners: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers, counts = np.array(owners).T
    data = np.frombuffer(b"".join(p.ljust(c * STEPS, b"\0") for p, c in zip(parts, counts)), np.uint8).reshape(-1, STEPS)
    left = np.repeat([len(p) for p in parts], counts) - STEPS * (np.arange(len(data)) - np.repeat(np.cumsum(counts) - counts, counts))
    return data, np.repeat(numbers, counts), np.arange(STEPS) < left[:, None]


def fit(docs: DataFrame, per_language: int = 150, windows: int = 8, rounds: int = 150, hidden: int = 8) -> ByteTagger | None:
    """Learn from the ``text`` and non-null ``lang`` of ``docs``.

    ``per_language`` documents of each language take part, chosen by a hash of
    their id and text, each with ``windows`` windows spread over its whole
    length; that bounds the training data. Returns None if nothing is labelled.
    """
    data = F.col("text").cast("binary")
    room = F.greatest(F.octet_length(data) - STEPS, F.lit(0))
    parts = F.transform(F.sequence(F.lit(0), F.lit(windows - 1)), lambda n: F.substring(data, F.floor(n * room / windows).cast("int") + 1, F.lit(STEPS)))
    rows = (
        docs.where("lang is not null and length(trim(text)) > 0")
        .select(F.col("lang").cast("string"), F.xxhash64("doc_id", "text").alias("order"), parts.alias("parts"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
        .where(F.col("rank") <= per_language)
        .collect()
    )
    if not rows:
        return None
    labels = sorted({row["lang"] for row in rows})
    texts, target = zip(*((bytes(part), labels.index(row["lang"])) for row in rows for part in dict.fromkeys(map(bytes, row["parts"]))))
    data, owner, mask = map(np.concatenate, zip(*_windows(list(texts))))
    model = ByteTagger(labels, hidden)
    model.train(data, np.array(target)[owner], mask, rounds)
    return model


def _has_letter(text: bytes) -> bool:
    return bool(PLAIN_LETTER.search(text)) or any(map(str.isalpha, set(text.decode(errors="replace"))))


def detect_language(docs: DataFrame, model: ByteTagger | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (doc_id, text).

    The network labels every byte of the whole text; the label with the highest
    mean probability is the document's, and that mean its score. Null texts and
    those without a letter are ``und`` with score 0, as are all texts when there
    is no model. Repeated rows and null ids stay.
    """
    shared = share(docs.sparkSession, model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch["text"]]
            labels, scores = ["und"] * len(texts), np.zeros(len(texts))
            known = [i for i, text in enumerate(texts) if model and _has_letter(text)]
            if known:
                chances = model.pooled([texts[i] for i in known])
                for i, row in zip(known, chances):
                    labels[i], scores[i] = model.labels[row.argmax()], min(1.0, row.max())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(labels), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(work, "doc_id long, lang_pred string, score double")
