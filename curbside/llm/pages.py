"""Main text of web pages by a recurrent labeller of page blocks.

A page becomes a sequence of leaf blocks. A bidirectional LSTM reads hashed
vectors of each block's tag path and words, so each block is judged with the
whole page in view. It learns from pages whose markup names its own parts.
"""

from __future__ import annotations

import heapq
import re
import zlib
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.common import read_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""",
    re.I | re.S,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
#: Elements inside a line of text; all others begin a block.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Names of elements, classes and ids that say what a part of a page is.
ASIDE = set("ad ads advert aside banner breadcrumb comment comments cookie footer form header menu nav navbar navigation newsletter notice promo related share sidebar social".split())
MAIN = {"article", "main"}
PATH, WORDS, HIDDEN = 64, 32, 16
WIDTH = PATH + WORDS + 3


def blocks(html: str | None) -> list[tuple[list[str], str, float]]:
    """Leaf blocks in page order: names on the tag path, text, and the share of it in links."""
    html, out, path, text, linked, at = html or "", [], [], [], 0, 0

    def close():
        nonlocal text, linked
        line = " ".join(unescape("".join(text)).split())
        if line:
            out.append(([n for _, names in path for n in names], line, min(1.0, linked / len(line))))
        text, linked = [], 0

    for m in MARKUP.finditer(html):
        piece = html[at : m.start()]
        text.append(piece)
        linked += len(piece) if any(tag == "a" for tag, _ in path[-3:]) else 0
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            close()
        elif tag == "br":
            text.append(" ")
        open_tags = [t for t, _ in path]
        if m[2] or (tag in ("p", "li") and tag in open_tags[-4:] and "ul" not in open_tags[len(open_tags) - open_tags[::-1].index(tag) :]):
            if tag in open_tags:
                del path[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
        if not m[2] and tag not in VOID:
            path.append((tag, [tag, *(w for names in NAMED.findall(m[4]) for w in re.split(r"[\s_-]+", names.lower()) if w)]))
    text.append(html[at:])
    close()
    return out


def features(page: list[tuple[list[str], str, float]]) -> np.ndarray:
    out = np.zeros((len(page), WIDTH))
    for row, (path, text, linked) in zip(out, page):
        for name in path:
            row[zlib.crc32(name.encode()) % PATH] = 1
        words = text.lower().split()
        for word in words:
            row[PATH + zlib.crc32(word.encode()) % WORDS] += 1 / len(words)
        row[-3:] = np.log1p(len(words)) / 5, linked, 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def read(weights: np.ndarray, x: np.ndarray, mask: np.ndarray, order) -> tuple[np.ndarray, list]:
    """States of one LSTM over x (time, page, feature) in the given order of time."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    states, steps = np.zeros((*x.shape[:2], HIDDEN)), []
    for t in order:
        joined, on = np.concatenate([x[t], h], 1), mask[t][:, None]
        gates = joined @ weights
        i, f, o = np.split(sigmoid(gates[:, : 3 * HIDDEN]), 3, 1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        new = f * c + i * g
        steps.append((t, joined, on, i, f, o, g, c, np.tanh(new)))
        h, c = on * o * steps[-1][-1] + (1 - on) * h, on * new + (1 - on) * c
        states[t] = h
    return states, steps


def gradient(weights: np.ndarray, steps: list, grads: np.ndarray) -> np.ndarray:
    """Gradient of the weights from the gradients of all states."""
    total = np.zeros_like(weights)
    dh = dc = np.zeros((grads.shape[1], HIDDEN))
    for t, joined, on, i, f, o, g, c, squashed in reversed(steps):
        dh = dh + grads[t]
        here = on * dh
        inner = on * dc + here * o * (1 - squashed**2)
        gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), here * squashed * o * (1 - o), inner * i * (1 - g**2)], 1)
        total += joined.T @ gates
        dh, dc = (1 - on) * dh + (gates @ weights.T)[:, -HIDDEN:], (1 - on) * dc + inner * f
    return total


class BlockLabeller:
    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, 0.1, (WIDTH + HIDDEN, 4 * HIDDEN)) for _ in range(2)] + [rng.normal(0, 0.1, 2 * HIDDEN + 1)]

    @staticmethod
    def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), WIDTH))
        for i, page in enumerate(pages):
            x[: len(page), i] = page
        return x, np.arange(len(x))[:, None] < np.array(list(map(len, pages)))

    def forward(self, x, mask):
        there, there_steps = read(self.weights[0], x, mask, range(len(x)))
        back, back_steps = read(self.weights[1], x, mask, range(len(x) - 1, -1, -1))
        states = np.concatenate([there, back, np.ones((*mask.shape, 1))], 2)
        return sigmoid(states @ self.weights[2]), states, there_steps, back_steps

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, rate: float = 0.01) -> BlockLabeller:
        """Adam on the log-loss of every block."""
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        rng, step = np.random.default_rng(2), 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(pages)), -(-len(pages) // 16)):
                x, mask = self.pad([pages[i] for i in batch])
                wanted = np.zeros(mask.shape)
                for column, i in enumerate(batch):
                    wanted[: len(labels[i]), column] = labels[i]
                found, states, there, back = self.forward(x, mask)
                error = (found - wanted) * mask / mask.sum()
                spread = error[..., None] * self.weights[2]
                grads = [gradient(self.weights[0], there, spread[..., :HIDDEN]), gradient(self.weights[1], back, spread[..., HIDDEN : 2 * HIDDEN]), np.einsum("tb,tbk->k", error, states)]
                step += 1
                for w, g, (m, v) in zip(self.weights, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Which blocks of each page are main text; pages of like length are read together."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        for start in range(0, len(order), 64):
            group = order[start : start + 64]
            found = self.forward(*self.pad([pages[i] for i in group]))[0] > 0.5
            for column, i in enumerate(group):
                out[i] = found[: len(pages[i]), column]
        return out


def learn_blocks(pages: DataFrame, sample: int = 256) -> BlockLabeller | None:
    """Learns from `sample` distinct pages, chosen by a hash, whose elements name a main part; None if no page has one."""
    hashed = pages.where("html is not null").select(F.xxhash64("html").alias("hash"), "html")

    def lowest(batches):
        """The lowest hashes of a task's fitting pages: only pages that could be among them are parsed."""
        heap, kept = [], set()
        for batch in batches:
            hashes = batch.column("hash").to_pylist()
            for i, h in enumerate(hashes):
                if h in kept or (len(heap) == sample and h > -heap[0]):
                    continue
                if any(MAIN & set(path) for path, _, _ in blocks(batch.column("html")[i].as_py())):
                    kept.add(h)
                    heapq.heappush(heap, -h)
                    if len(heap) > sample:
                        kept.remove(-heapq.heappop(heap))
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64())], ["hash"])

    chosen = [row.hash for row in hashed.mapInArrow(lowest, "hash long").distinct().orderBy("hash").limit(sample).collect()]
    if not chosen:
        return None
    rows = hashed.where(F.col("hash").isin(chosen)).distinct().orderBy("hash").collect()
    parsed = [blocks(row.html) for row in rows]
    labels = [np.array([bool(MAIN & set(path)) and not ASIDE & set(path) for path, _, _ in p], float) for p in parsed]
    return BlockLabeller().train([features(p) for p in parsed], labels)


def extract_text(pages: DataFrame, labeller: BlockLabeller | None) -> DataFrame:
    """Adds `text`: the main blocks of column html in page order, joined by blank lines.

    Without a labeller, all blocks are main but those in parts that the markup names
    as something else. A text column in the input is replaced. Null and empty pages
    have empty text.
    """
    pages = pages.drop("text")

    def run(batches):
        for batch in (b.slice(start, 256) for b in batches for start in range(0, b.num_rows, 256)):
            parsed = [blocks(h) for h in batch.column("html").to_pylist()]
            main = labeller.label([features(p) for p in parsed]) if labeller else [[not ASIDE & set(path) for path, _, _ in p] for p in parsed]
            texts = ["\n\n".join(text for (_, text, _), keep in zip(p, m) if keep) for p, m in zip(parsed, main)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return pages.mapInArrow(run, pages.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_text(pages, learn_blocks(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
