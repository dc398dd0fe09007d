"""Language identification by words, with spans for texts that mix languages.

The script of a word narrows its candidate languages. Character n-grams score the
candidates, and a Viterbi pass with a penalty for each switch labels spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from curbside.llm.common import read_table, row_hash

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
#: First code points of Unicode ranges and the script whose letters they hold.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB10, "other"),
    (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_STARTS = [start for start, _ in SCRIPTS]
#: Counters for n-grams of each language.
SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
#: A language uses a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: One word says no more than this, in nats, for one language over another.
WORD_LIMIT = 6.0
#: Cost of a switch: about three clear words.
SWITCH = 16.0
#: Longer runs of letters are no single words, but clauses in scripts without spaces.
LONGEST = 40
#: Words whose n-grams are in memory at once; each takes some kilobytes.
PORTION = 5000


def script(word: str) -> str:
    return SCRIPTS[bisect_right(SCRIPT_STARTS, ord(word[0])) - 1][1]


def words_of(text: str) -> list[str]:
    """The words of a text in order; runs of letters over LONGEST are cut at changes of script and into pieces up to LONGEST."""
    # Fractions and circled or raised numbers pass the pattern, but have no letter.
    found = [w for w in WORD.findall(text) if w.isalpha() or any(map(str.isalpha, w))]
    if max(map(len, found), default=0) <= LONGEST:
        return found
    out = []
    for run in found:
        parts = ["".join(part) for _, part in groupby(run, script)] if len(run) > LONGEST else [run]
        out += [part[i : i + LONGEST] for part in parts for i in range(0, len(part), LONGEST)]
    return out


def slots(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to four characters and whole words: (slot, word number), by word.

    Each word is read between two marks, so its ends count as characters.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    within = (np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint64)
    whole = np.bincount(word, (codes * (within + 1) * 7919 % 1_000_003).astype(float), len(words)).astype(np.uint64)
    hashes, owners, rolling = [whole], [np.arange(len(words))], np.zeros(len(codes), np.uint64)
    for n in range(1, 5):
        inside = word[: len(word) - n + 1] == word[n - 1 :]
        rolling = rolling[: len(codes) - n + 1] * 1_000_003 + codes[n - 1 :] + n
        hashes.append(rolling[inside])
        owners.append(word[: len(word) - n + 1][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    mixed = np.concatenate(hashes) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)[order], owner[order]


@dataclass
class LanguageModel:
    """Log-probabilities of n-grams for each language, and the scripts it is written in."""

    languages: list[str]
    weights: np.ndarray
    scripts: list[set[str]]
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def _score(self, words: list[str]) -> np.ndarray:
        """Log-odds of each language against the best one, from 0 down to -WORD_LIMIT."""
        slot, owner = slots(words)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        score = np.add.reduceat(self.weights[slot], first) / np.sqrt(np.bincount(owner))[:, None]
        fits = {name: np.array([name in s for s in self.scripts]) for _, name in SCRIPTS}
        candidates = np.array([fits[script(w)] for w in words])
        score[~candidates & candidates.any(1, keepdims=True)] = -np.inf
        return np.maximum(score - score.max(1, keepdims=True), -WORD_LIMIT).astype(np.float32)

    def words(self, found: list[str]) -> np.ndarray:
        """Scores (word, language); each distinct word is scored once."""
        if len(self.known) > 1_000_000:
            self.known, self.scores = {}, None
        if new := list(set(found).difference(self.known)):
            self.known |= zip(new, range(len(self.known), len(self.known) + len(new)))
            fresh = [self._score(new[i : i + PORTION]) for i in range(0, len(new), PORTION)]
            self.scores = np.concatenate(fresh if self.scores is None else [self.scores, *fresh])
        if not found:
            return np.empty((0, len(self.languages)))
        return self.scores[np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))]

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word, where each switch costs SWITCH.

        One language throughout is best if no run of words favours another by more
        than a switch costs; only other texts need the full recursion.
        """
        best = int(scores.sum(0).argmax())
        gains = np.cumsum(scores - scores[:, [best]], axis=0)
        lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
        if (gains - lowest).max() <= SWITCH:
            return np.full(len(scores), best)
        total, back = scores[0].tolist(), []
        languages = range(len(total))
        for row in scores[1:].tolist():
            switched = max(total) - SWITCH
            top = total.index(switched + SWITCH) if min(total) < switched else 0
            back.append([top if t < switched else k for k, t in zip(languages, total)])
            total = [(t if t > switched else switched) + r for t, r in zip(total, row)]
        path = [total.index(max(total))]
        for row in reversed(back):
            path.append(row[path[-1]])
        return np.array(path[::-1])

    def identify(self, texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        """For each text the language of most letters, a score from 0 to 1, and labelled spans in code points."""
        # Lower case may change a text's length, so words are found before.
        found = [words_of(t or "") for t in texts]
        scores = self.words([w.lower() for words in found for w in words])
        out, at = [], 0
        for text, words in zip(texts, found):
            out.append(self._label(text, words, scores[at : at + len(words)].astype(float)) if words else (UNKNOWN, 0.0, []))
            at += len(words)
        return out

    def _label(self, text: str, words: list[str], scores: np.ndarray) -> tuple[str, float, list[dict]]:
        path = self.path(scores)
        letters = np.bincount(path, np.fromiter(map(len, words), np.int64, len(words)), len(self.languages))
        main = int(letters.argmax())
        # How far the words of the main language, taken together, prefer it to the others.
        total = scores[path == main].sum(0)
        sure = 1 / float(np.exp(np.minimum(total - total[main], 700)).sum())
        changes = np.flatnonzero(np.diff(path)) + 1
        if len(changes):
            places, end = [], 0
            for word in words:
                start = text.index(word, end)
                end = start + len(word)
                places.append((start, end))
            first, last = [0, *changes.tolist()], [*(changes - 1).tolist(), len(path) - 1]
            spans = [{"start": places[a][0], "end": places[b][1], "lang": self.languages[path[a]]} for a, b in zip(first, last)]
        else:
            spans = [{"start": text.index(words[0]), "end": text.rindex(words[-1]) + len(words[-1]), "lang": self.languages[main]}]
        return self.languages[main], sure * float(letters[main] / letters.sum()), spans


def learn_languages(labelled: DataFrame, per_language: int = 4000) -> LanguageModel | None:
    """Learns from columns (text, lang); None if no row has both.

    About per_language documents of each language are used, chosen by a hash of
    the row, and each with its whole text. Their n-gram counts are summed in Spark;
    the driver receives at most SLOTS counts for each language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    million = 1_000_000
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, -(-per_language * million // n))))
    chosen = labelled.where(F.pmod(row_hash(labelled), F.lit(million)) < shares[F.col("lang")])

    def count(batches):
        grams, written = {}, Counter()
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(words_of(text.lower()))
            for lang, found in words.items():
                if not found:
                    continue
                for word, n in found.items():
                    written[lang, script(word)] += n * len(word)
                for portion in batched(found.items(), PORTION):
                    part, n = zip(*portion)
                    slot, owner = slots(part)
                    grams[lang] = grams.get(lang, 0) + np.bincount(slot, np.array(n)[owner], SLOTS)
        rows = [(lang, slot, None, int(n[slot])) for lang, n in grams.items() for slot in np.flatnonzero(n).tolist()] + [(lang, None, s, n) for (lang, s), n in written.items()]
        if rows:
            lang, slot, name, n = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(slot, pa.int64()), pa.array(name, pa.string()), pa.array(n, pa.int64())], ["lang", "slot", "script", "n"]
            )

    counted = chosen.mapInArrow(count, "lang string, slot long, script string, n long")
    languages = sorted(sizes)
    grams, written = np.zeros((SLOTS, len(languages))), [Counter() for _ in languages]
    for lang, slot, name, n in counted.groupBy("lang", "slot", "script").agg(F.sum("n")).toLocalIterator():
        if name is None:
            grams[slot, languages.index(lang)] = n
        else:
            written[languages.index(lang)][name] = n
    weights = np.log(grams + 0.5) - np.log(grams.sum(0) + 0.5 * SLOTS)
    return LanguageModel(languages, weights, [{s for s, n in w.items() if n >= SCRIPT_SHARE * w.total()} for w in written])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds `lang_pred`, `score` and `spans` (start, end, lang) of column text.

    Columns of these names are replaced. The language is "und", with score 0 and no
    spans, if text is null or has no letter, or if there is no model.
    """
    documents = documents.drop("lang_pred", "score", "spans")
    span = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("lang", StringType())])
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("spans", ArrayType(span))]
    arrow_span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def run(batches):
        for part in (b.slice(start, 1000) for b in batches for start in range(0, b.num_rows, 1000)):
            found = model.identify(part.column("text").to_pylist()) if model else [(UNKNOWN, 0.0, [])] * part.num_rows
            lang, score, spans = zip(*found)
            yield (
                part.append_column("lang_pred", pa.array(lang, pa.string()))
                .append_column("score", pa.array(score, pa.float64()))
                .append_column("spans", pa.array(spans, arrow_span))
            )

    return documents.mapInArrow(run, StructType([*documents.schema.fields, *added]))


def held_out() -> Column:
    """Documents that no model learns from: a fixed quarter by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of every document, learning only from those not held out."""
    documents = read_table(spark, folder, "documents")
    model = learn_languages(documents.where(~held_out()))
    return identify_languages(documents.select("doc_id", held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )
