"""Language of every word and document by a linear-chain conditional random field.

A word's features are its character n-grams with marks at both ends (so its
affixes are among them) and its entry in a lexicon of common words. Learned
transitions between neighbouring words carry the context, so a short word takes
the language around it while a passage in another language is still told apart.
Forward-backward gives each word's probabilities; a document's language is the
one with the largest mean over its words.

Training texts have one language each. Passages of different texts are strung
together, so the transitions are learned on text that switches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.ranking import top_n_per_group
from chartlens.sources.tables import read_table

#: Labelled documents of each language to learn from: those with the smallest hashes of their ids.
SAMPLE_PER_LANGUAGE = 150
#: Common words with a feature of their own, at most.
LEXICON_WORDS = 3000
#: Weights that the n-grams share by hashing.
NGRAM_SLOTS = 1 << 15
NGRAM_SIZES = (1, 2, 3, 4)
UNDETERMINED = "und"
#: Text that is labelled at a time; a word's features take about a hundred times its bytes.
SLICE_BYTES = 500_000


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in one array, and where each word's start (one bound more than words)."""
    codes = np.frombuffer("".join([f"\x02{w}\x03" for w in words]).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    owners, features, gram = [], [], np.zeros(len(codes), dtype=np.uint64)
    for size in NGRAM_SIZES:
        gram = gram[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :]
        inside = left[: len(gram)] >= size
        mixed = (gram[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        owners.append(word[: len(gram)][inside])
        features.append((mixed % np.uint64(NGRAM_SLOTS)).astype(np.int64))
    known = [(i, NGRAM_SLOTS + lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    owners.append(np.array([i for i, _ in known], dtype=np.int64))
    features.append(np.array([f for _, f in known], dtype=np.int64))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(features)[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])


class Chains:
    """Positions of the words of several texts, ordered by place in the text, so that one step takes all texts on."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ranked = lengths[self.order]
        top = int(ranked[0]) if len(ranked) else 0
        self.active = len(ranked) - np.searchsorted(ranked[::-1], np.arange(top), side="right")
        self.offsets = np.concatenate([[0], np.cumsum(self.active)])
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[self.order] = np.arange(len(lengths))
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        #: Where each word of the texts, one after the other, stands here.
        self.at = self.offsets[place] + np.repeat(rank, lengths) if top else np.zeros(0, dtype=np.int64)

    def marginals(self, emitted: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's label probabilities, and the expected number of moves between labels.

        ``emitted``: positive factors of each word and label; ``moves``: positive factors from label to label.
        """
        forward = np.empty_like(emitted)
        before = None
        for start, n in zip(self.offsets, self.active, strict=False):
            now = emitted[start : start + n] if before is None else (before[:n] @ moves) * emitted[start : start + n]
            before = now / now.sum(axis=1, keepdims=True)
            forward[start : start + n] = before
        expected = np.zeros_like(moves)
        behind = np.ones((len(self.order), moves.shape[0]), dtype=emitted.dtype)
        for step in range(len(self.active) - 1, -1, -1):
            start, n = self.offsets[step], self.active[step]
            both = forward[start : start + n] * behind[:n]
            after = emitted[start : start + n] * behind[:n]
            forward[start : start + n] = both / both.sum(axis=1, keepdims=True)
            if step:
                earlier = forward[self.offsets[step - 1] : self.offsets[step - 1] + n]
                ahead = after @ moves.T
                weight = 1 / (earlier * ahead).sum(axis=1, keepdims=True)
                expected += moves * ((earlier * weight).T @ after)
                behind[:n] = ahead / ahead.sum(axis=1, keepdims=True)
        return forward, expected


@dataclass
class Model:
    """Labels, lexicon, feature weights (features x labels) and the logarithms of the transition factors."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def emitted(self, words: list[str]) -> np.ndarray:
        features, bounds = word_features(words, self.lexicon)
        return _factors(_sums(self.weights, features, bounds))


def _sums(weights: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean feature weight of each word, times the root of their number."""
    return np.add.reduceat(weights[features], bounds[:-1]) / np.sqrt(np.diff(bounds))[:, None]


def _factors(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0)).astype(np.float32)


def train(texts: list[str], languages: list[str], steps: int = 60, rate: float = 0.15, seed: int = 1) -> Model:
    """Fit the field to texts of known languages."""
    labels = sorted(set(languages))
    rng = np.random.default_rng(seed)
    split = [[w for w in t.lower().split() if has_letter(w)] for t in texts]
    common = Counter(w for words in split for w in set(words)).most_common(LEXICON_WORDS)
    lexicon = {w: i for i, (w, n) in enumerate(common) if n > 1}
    model = Model(labels, lexicon, np.zeros((NGRAM_SLOTS + len(common), len(labels)), dtype=np.float32), np.zeros((len(labels),) * 2))
    passages = []
    for words, language in zip(split, languages, strict=True):
        cuts = np.unique(np.cumsum(rng.integers(3, 60, len(words) // 3 + 1)).clip(max=len(words)))
        passages += [(words[a:b], labels.index(language)) for a, b in zip([0, *cuts[:-1]], cuts, strict=True) if b > a]
    if len(labels) < 2 or not passages:
        return model
    mixed = [passages[i] for i in rng.permutation(len(passages))]
    gold = np.concatenate([np.full(len(words), label) for words, label in mixed])
    distinct, word = np.unique(np.array([w for words, _ in mixed for w in words], dtype=object), return_inverse=True)
    features, bounds = word_features(distinct.tolist(), lexicon)
    owner = np.repeat(np.arange(len(distinct)), np.diff(bounds))
    scale = 1 / np.sqrt(np.diff(bounds))[:, None]
    lengths = np.full(-(-len(gold) // 100), 100)
    lengths[-1] = len(gold) - lengths[:-1].sum()
    chains = Chains(lengths)
    inner = np.ones(len(gold) - 1, dtype=bool)
    inner[np.cumsum(lengths)[:-1] - 1] = False
    seen = np.zeros_like(model.moves)
    np.add.at(seen, (gold[:-1][inner], gold[1:][inner]), 1)
    right = np.zeros((len(distinct), len(labels)))
    np.add.at(right, (word, gold), 1)
    states = [[np.zeros_like(x, dtype=np.float64) for _ in range(2)] for x in (model.weights, model.moves)]
    for step in range(1, steps + 1):
        emitted = np.empty((len(gold), len(labels)), dtype=np.float32)
        emitted[chains.at] = _factors(_sums(model.weights, features, bounds))[word]
        found, expected = chains.marginals(emitted, np.exp(model.moves).astype(np.float32))
        found = found[chains.at]
        missed = (right - np.stack([np.bincount(word, found[:, k], minlength=len(distinct)) for k in range(len(labels))], axis=1)) * scale
        slope = np.stack([np.bincount(features, missed[owner, k], minlength=len(model.weights)) for k in range(len(labels))], axis=1)
        for x, g, state in ((model.weights, slope / len(gold) - 1e-6 * model.weights, states[0]),
                            (model.moves, (seen - expected) / len(gold) - 1e-4 * model.moves, states[1])):
            state[0] = 0.9 * state[0] + 0.1 * g
            state[1] = 0.999 * state[1] + 0.001 * g**2
            x += (rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-8)).astype(x.dtype)
    return model


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from the rows that have a text and a ``lang``: ``per_language`` whole texts of each language, all if fewer."""
    known = docs.filter("text is not null and lang is not null")
    place = F.xxhash64("doc_id", F.lit("language"))
    first = top_n_per_group(known.select("lang", place.alias("place")), ["lang"], [F.col("place")], per_language)
    # One row for each language.
    last = {r["lang"]: r["last"] for r in first.groupBy("lang").agg(F.max("place").alias("last")).collect()}
    if not last:
        return train([], [])
    sample = known.filter(place <= F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("lang")])
    rows = sorted((r["lang"], r["text"]) for r in sample.select("lang", "text").collect())
    return train([text for _, text in rows], [lang for lang, _ in rows])


def identify_texts(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and its mean probability over the words with a letter, for every text."""
    split = pc.utf8_split_whitespace(pc.fill_null(pc.utf8_lower(texts), ""))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    lettered = np.fromiter(map(has_letter, distinct), dtype=bool, count=len(distinct))
    at = words.indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    kept = lettered[at] if len(at) else np.zeros(0, dtype=bool)
    at, text = at[kept], text[kept]
    totals = np.bincount(text, minlength=len(texts))
    if not len(at) or not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    chains = Chains(totals)
    emitted = np.empty((len(at), len(model.languages)), dtype=np.float32)
    emitted[chains.at] = model.emitted(distinct)[at]
    found, _ = chains.marginals(emitted, np.exp(model.moves).astype(np.float32))
    found = found[chains.at]
    shares = np.stack([np.bincount(text, found[:, k], minlength=len(texts)) for k in range(len(model.languages))], axis=1)
    shares /= np.maximum(totals, 1)[:, None]
    best = shares.argmax(axis=1)
    names = [model.languages[b] if n else UNDETERMINED for b, n in zip(best, totals, strict=True)]
    return names, np.clip(shares[np.arange(len(best)), best], 0, 1)


def identify_batch(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """:func:`identify_texts` for many texts, a bounded amount at a time.

    Chains advance one word of all texts at a time, so texts of similar length go together: a long one then holds up few others.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    order = np.argsort(sizes, kind="stable")
    part = np.cumsum(sizes[order], dtype=np.int64) // SLICE_BYTES
    names, scores = np.empty(len(texts), dtype=object), np.zeros(len(texts))
    for rows in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        names[rows], scores[rows] = identify_texts(model, texts.take(pa.array(rows)))
    return names, scores


def identify(model: Model):
    """A function of a text column that gives (lang_pred, score).

    A null text, or one without any letter, is ``und`` with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(identify_batch(model, texts), (pa.string(), pa.float64()), strict=True)],
                                          names=["lang_pred", "score"])

    return language


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
