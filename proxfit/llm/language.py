"""Language identification with a bidirectional gated recurrent network over UTF-8 bytes.

The network is trained in NumPy by backpropagation through time on a bounded sample of labelled
documents. It reads a text in stretches of ``STRETCH`` bytes, labels every byte with a probability
for each language, and averages these over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxfit.llm.frames import packed

STRETCH = 64
HIDDEN = 8
UNDETERMINED = "und"


@dataclass
class Network:
    """Weights of both directions: byte inputs (256 x 3h), recurrence (h x 3h), and the output layer.

    The gates stand in the order update, reset, candidate. Their inputs are halved for the first
    two, as sigmoid(2a) = (1 + tanh(a)) / 2.
    """

    languages: list[str]
    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray  # 2h x languages
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, self.output, self.bias]


def new_network(languages: list[str], hidden: int = HIDDEN, seed: int = 0) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
    return Network(languages, [draw(256, 3 * hidden, scale=0.3) for _ in range(2)],
                   [draw(hidden, 3 * hidden, scale=0.3) for _ in range(2)],
                   draw(2 * hidden, len(languages), scale=0.3), np.zeros(len(languages), np.float32))


def _walk(net: Network, way: int, data: np.ndarray, there: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (steps x rows x h) of one direction over ``data`` (rows x steps).

    ``there`` is 1 for bytes of the text and 0 behind its end, where the state is held at zero.
    """
    u = net.recurrent[way]
    h, (rows, steps) = len(u), data.shape
    states = np.empty((steps, rows, h), np.float32)
    state = np.zeros((rows, h), np.float32)
    for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
        gates = net.inputs[way][data[:, t]]
        gates[:, : 2 * h] += state @ u[:, : 2 * h]
        half = np.tanh(gates[:, : 2 * h])
        half += 1
        half *= 0.5
        update, reset = half[:, :h], half[:, h:]
        pushed = state @ u[:, 2 * h :]
        new = np.tanh(gates[:, 2 * h :] + reset * pushed)
        if trace is not None:
            trace.append((t, state, update, reset, pushed, new))
        state = new + update * (state - new)
        state *= there[:, t, None]
        states[t] = state
    return states


def label_bytes(net: Network, data: np.ndarray, there: np.ndarray) -> np.ndarray:
    """The probability of each language at each byte: steps x rows x languages."""
    h = len(net.recurrent[0])
    scores = _walk(net, 0, data, there) @ net.output[:h]
    scores += _walk(net, 1, data, there) @ net.output[h:]
    scores += net.bias
    scores -= scores.max(-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(-1, keepdims=True)
    return scores


def gradients(net: Network, data: np.ndarray, there: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all bytes and its gradient for each parameter, by backpropagation through time."""
    h, traces = len(net.recurrent[0]), ([], [])
    states = [_walk(net, way, data, there, traces[way]) for way in range(2)]
    both = np.concatenate(states, -1)
    scores = both @ net.output + net.bias
    scores -= scores.max(-1, keepdims=True)
    p = np.exp(scores)
    p /= p.sum(-1, keepdims=True)
    weight = (there.T / there.sum())[..., None]
    rows = np.arange(len(truth))
    loss = float(-(np.log(p[:, rows, truth] + 1e-30) * weight[..., 0]).sum())
    p[:, rows, truth] -= 1
    d_scores = p * weight
    d_output = np.einsum("trh,trl->hl", both, d_scores)
    d_both = d_scores @ net.output.T
    d_inputs, d_recurrent = [np.zeros_like(x) for x in net.inputs], [np.zeros_like(x) for x in net.recurrent]
    for way in range(2):
        u, carried = net.recurrent[way], 0.0
        for t, before, update, reset, pushed, new in reversed(traces[way]):
            d = (d_both[t, :, way * h : (way + 1) * h] + carried) * there[:, t, None]
            d_new = d * (1 - update) * (1 - new**2)
            d_update = d * (before - new) * 2 * update * (1 - update)
            d_reset = d_new * pushed * 2 * reset * (1 - reset)
            d_pushed = d_new * reset
            np.add.at(d_inputs[way], data[:, t], np.concatenate([d_update, d_reset, d_new], 1))
            through = np.concatenate([d_update, d_reset, d_pushed], 1)
            d_recurrent[way] += before.T @ through
            carried = d * update + through @ u.T
    return loss, [*d_inputs, *d_recurrent, d_output, d_scores.sum((0, 1))]


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into rows of ``STRETCH`` bytes: the rows, which bytes are text, and rows per text."""
    counts = np.array([-(-len(t) // STRETCH) for t in texts], np.int64)
    data = np.frombuffer(b"".join(t.ljust(int(n) * STRETCH, b"\0") for t, n in zip(texts, counts)), np.uint8)
    lengths = np.full(int(counts.sum()), STRETCH)
    lengths[np.cumsum(counts)[counts > 0] - 1] = [(len(t) - 1) % STRETCH + 1 for t in texts if t]
    return data.reshape(-1, STRETCH), (np.arange(STRETCH) < lengths[:, None]).astype(np.float32), counts


def train(texts: list[str], labels: list[str], steps: int = 500, batch: int = 256, rate: float = 0.01,
          hidden: int = HIDDEN, seed: int = 0) -> Network:
    """Fit a network to labelled texts with Adam; each step sees a random batch of stretches.

    Languages are drawn equally often, however many texts they have.
    """
    languages = sorted(set(labels))
    net = new_network(languages, hidden, seed)
    data, there, counts = stretches([t.encode("utf-8", "replace") for t in texts])
    truth = np.repeat([languages.index(x) for x in labels], counts)
    of = [np.nonzero(truth == i)[0] for i in range(len(languages))]
    rng, moments = np.random.default_rng(seed), [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(x, -(-batch // len(of))) for x in of if len(x)])
        _, slopes = gradients(net, data[rows], there[rows], truth[rows])
        norm = np.sqrt(sum(float((g**2).sum()) for g in slopes))
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, (m, v) in zip(net.parameters(), slopes, moments):
            g = g * min(1.0, 1 / max(norm, 1e-12))
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def pooled(net: Network, texts: list[bytes], rows: int = 2048) -> np.ndarray:
    """The mean of the byte probabilities of each text: texts x languages; zeros for an empty text."""
    data, there, counts = stretches(texts)
    sums = np.zeros((len(data), len(net.languages)), np.float32)
    for at in range(0, len(data), rows):
        part = there[at : at + rows]
        sums[at : at + rows] = np.einsum("trl,rt->rl", label_bytes(net, data[at : at + rows], part), part)
    ends = np.concatenate([[0], np.cumsum(counts)])
    totals = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, 0, dtype=np.float64)])
    return (totals[ends[1:]] - totals[ends[:-1]]) / np.maximum([len(t) for t in texts], 1)[:, None]


def training_sample(docs: DataFrame, doc_id: str, text: str, lang: str, per_language: int, n_chars: int) -> tuple[list[str], list[str]]:
    """At most ``per_language`` excerpts of ``n_chars`` characters for each value of ``lang``, chosen by hash."""
    from pyspark.sql import Window

    of = docs.select(F.xxhash64(docs[f"`{doc_id}`"]).alias("h"), docs[f"`{lang}`"].alias("lang"), docs[f"`{text}`"].alias("text"))
    of = of.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    start = (F.pmod("h", F.greatest(F.length("text") - n_chars, F.lit(0)) + 1) + 1).cast("int")
    cut = of.select("lang", "h", F.substring("text", start, F.lit(n_chars)).alias("text"))
    ranked = cut.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text")))
    rows = ranked.where(F.col("n") <= per_language).orderBy("lang", "n").collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = 400, n_chars: int = 512) -> Network | None:
    """Train on a sample of ``docs``; None when no row has both a text and a language.

    The sample is at most ``per_language`` excerpts of ``n_chars`` characters for each language.
    """
    texts, labels = training_sample(docs, doc_id, text, lang, per_language, n_chars)
    return train(texts, labels) if texts else None


def identify_languages(docs: DataFrame, net: Network | None, text: str = "text") -> DataFrame:
    """Predict the language of every whole text; nothing but the text is looked at.

    Returns one row per input row: ``row`` (the input row as a struct), ``lang_pred`` and
    ``score``, the mean probability of that language over all bytes. A text that is null or has
    no letter is ``und`` with score 0, as is every text when ``net`` is None.
    """
    source = packed(docs, text=text)
    schema = T.StructType([source.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < len(batch):  # about a megabyte at a time
                texts, size, end = [], 0, start
                while end < len(batch) and (end == start or size < 1 << 20):
                    value = batch.column("text")[end].as_py() or ""
                    known = net is not None and any(map(str.isalpha, value))
                    texts.append(value.encode("utf-8", "replace") if known else b"")
                    size, end = size + len(texts[-1]), end + 1
                shares = pooled(net, texts) if net is not None else np.zeros((len(texts), 1))
                best = shares.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start),
                     pa.array([net.languages[b] if t else UNDETERMINED for b, t in zip(best, texts)]),
                     pa.array(np.clip(shares.max(1), 0, 1).astype(np.float64))], names=["row", "lang_pred", "score"])
                start = end

    return source.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
