"""Score texts by a small language model that sees both sides of every word.

A window network predicts a masked word from the two words before and the two after it.
Every task trains a copy on its own documents; Spark averages the copies. The network
knows rare words by their class; how often each occurs in the corpus tells the words of a
class apart. A document's score is the sum of the log-probabilities of all its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.text import read

FREQUENT = 223           # words with an entry of their own
RARE = 32                # classes that all other words share, by their ending
EDGE = FREQUENT + RARE   # stands beyond a text's first and last word
VOCABULARY = EDGE + 1
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 32
ROUNDS = 2               # of training and averaging
MASKED = 0.08            # share of words predicted in each round, in every document
BATCH = 512
RATE = 0.1
COMMON_ONE_IN = 1_000_000  # tasks hold the counts of words at least so frequent; the others are joined

SHAPES = {"context": (len(OFFSETS), VOCABULARY, HIDDEN), "hidden": (HIDDEN,),
          "output": (HIDDEN, VOCABULARY), "bias": (VOCABULARY,)}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Named views of one flat parameter array."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        out[name] = flat[at:at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return out


def tokens(text: str | None) -> list[str]:
    return (text or "").lower().split()


def rare_class(word: str) -> int:
    """The number that a word outside the vocabulary shares with others, by its last letter."""
    return FREQUENT + ord(word[-1]) % RARE


def word_ids(text: str | None, known: dict[str, int]) -> np.ndarray:
    """A number per word; words outside ``known`` have that of their class."""
    found = tokens(text)
    return np.fromiter((known[w] if w in known else rare_class(w) for w in found), np.int64, len(found))


def _contexts(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All words of the documents, and for each the words around it."""
    edge = np.full(2, EDGE)
    padded = np.concatenate([x for ids in documents for x in (edge, ids)] + [edge])
    at = np.flatnonzero(padded != EDGE)
    return padded[at], np.stack([padded[at + o] for o in OFFSETS])


def _forward(p: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = p["hidden"] + sum(p["context"][k][around[k]] for k in range(len(OFFSETS)))
    hidden = np.tanh(hidden)
    return hidden, hidden @ p["output"] + p["bias"]


def log_probabilities(flat: np.ndarray, target: np.ndarray, around: np.ndarray) -> np.ndarray:
    p, out = unpack(flat), np.empty(len(target), np.float32)
    for i in range(0, len(target), BATCH):
        part = slice(i, i + BATCH)
        _, logits = _forward(p, around[:, part])
        logits -= logits.max()
        chosen = logits[np.arange(len(logits)), target[part]]
        out[part] = chosen - np.log(np.exp(logits, out=logits).sum(axis=1))
    return out


def _step(flat: np.ndarray, seen: np.ndarray, target: np.ndarray, around: np.ndarray) -> None:
    """One Adagrad step on a batch of masked words."""
    p, grad = unpack(flat), np.zeros_like(flat)
    g = unpack(grad)
    hidden, logits = _forward(p, around)
    error = np.exp(logits - logits.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(target)), target] -= 1
    error /= len(target)
    g["output"][:], g["bias"][:] = hidden.T @ error, error.sum(axis=0)
    back = (error @ p["output"].T) * (1 - hidden ** 2)
    g["hidden"][:] = back.sum(axis=0)
    for k in range(len(OFFSETS)):
        np.add.at(g["context"][k], around[k], back)
    seen += grad ** 2
    flat -= RATE * grad / np.sqrt(seen + 1e-6)


def word_counts(docs: DataFrame) -> DataFrame:
    """word, class (what it would have as a rare word) and n of every word in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(chain.from_iterable(map(tokens, batch.text)))
            if found:
                yield pd.DataFrame({"word": list(found), "class": [rare_class(w) for w in found], "n": list(found.values())})

    return (docs.select("text").mapInPandas(count, "word string, class int, n long")
            .groupBy("word", "class").agg(F.sum("n").alias("n")).checkpoint())


def most_frequent(counts: DataFrame) -> dict[str, int]:
    """The FREQUENT most frequent words, numbered."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return {r.word: i for i, r in enumerate(top)}


def vocabulary(docs: DataFrame) -> dict[str, int]:
    """The FREQUENT most frequent words, counted over all texts."""
    return most_frequent(word_counts(docs))


def train(docs: DataFrame, known: dict[str, int]) -> np.ndarray:
    """The network's parameters, trained on masked words of every document."""
    flat = np.random.default_rng(1).normal(0, 0.1, SIZE).astype(np.float32)
    for turn in range(ROUNDS):
        start = flat

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen, rng, count = start.copy(), np.full(SIZE, 1e-4, np.float32), np.random.default_rng(turn), 0
            for batch in batches:
                target, around = _contexts([word_ids(t, known) for t in batch.text])
                masked = rng.permutation(np.flatnonzero(rng.random(len(target)) < MASKED))
                for i in range(0, len(masked), BATCH):
                    part = masked[i:i + BATCH]
                    _step(own, seen, target[part], around[:, part])
                count += len(masked)
            if count:
                yield pd.DataFrame({"at": np.arange(SIZE), "sum": own.astype(float) * count, "n": float(count)})

        # copies weigh by the words they learned from
        mean = (docs.select("text").mapInPandas(learn, "at int, sum double, n double")
                .groupBy("at").agg((F.sum("sum") / F.sum("n")).alias("value")).toPandas())
        if len(mean):
            flat = np.empty(SIZE, np.float32)
            flat[mean["at"]] = mean["value"]
    return flat


def score_texts(docs: DataFrame, known: dict[str, int], flat: np.ndarray, counts: DataFrame | None = None) -> DataFrame:
    """doc_id, n_words, log_prob (the sum over all words) and perplexity of every document.

    A rare word has the probability of its class times its share of the class in ``counts``,
    by default the word counts of ``docs``; a word that is not in there counts as seen once.
    A null or empty text has no words, log_prob 0 and a null perplexity."""
    counts = word_counts(docs) if counts is None else counts
    rare = counts.where(~F.col("word").isin(list(known)))
    sizes = np.ones(VOCABULARY)
    for r in rare.groupBy("class").agg(F.sum("n").alias("n")).collect():
        sizes[r["class"]] = r.n
    least = (counts.agg(F.sum("n")).first()[0] or 0) / COMMON_ONE_IN
    common = rare.where(F.col("n") >= least).select("word", "class", "n").toPandas()
    # all words that tasks hold, with the number and the logarithm of the share of each
    held = {w: i for i, w in enumerate(chain(known, common["word"]))}
    number = np.r_[np.array(list(known.values()), np.int64), common["class"].to_numpy(np.int64)]
    share = np.r_[np.zeros(len(known)), np.log(common["n"].to_numpy(float))] - np.log(sizes[number])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, shares, others = [], [], []
            for found in map(tokens, batch.text):
                at = np.fromiter(map(held.get, found, repeat(-1)), np.int64, len(found))
                other = np.flatnonzero(at < 0)
                others.append([found[i] for i in other])
                classes = np.array([rare_class(w) for w in others[-1]], np.int64)
                own = np.empty(len(found), np.int64)
                own[at >= 0], own[other] = number[at[at >= 0]], classes
                ids.append(own)
                shares.append(share[at[at >= 0]].sum() - np.log(sizes[classes]).sum())
            ends = np.cumsum([len(x) for x in ids])
            total = np.r_[0.0, np.cumsum(log_probabilities(flat, *_contexts(ids)), dtype=float)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_words": [len(x) for x in ids],
                                "log_prob": total[ends] - total[np.r_[0, ends[:-1]]] + shares, "others": others})

    # the checkpoint fixes the row numbers
    out = (docs.select("doc_id", "text")
           .mapInPandas(scored, "doc_id long, n_words long, log_prob double, others array<string>")
           .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # a word seen once adds log 1 = 0
    seen = (out.select("row", F.explode("others").alias("word")).join(counts.where("n > 1"), "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("seen")))
    out = (out.select("row", "doc_id", "n_words", "log_prob").join(seen, "row", "left")
           .select("doc_id", "n_words", (F.col("log_prob") + F.coalesce("seen", F.lit(0.0))).alias("log_prob")))
    return out.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_prob") / F.col("n_words"))))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all documents and score each of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counts = word_counts(docs)
    known = most_frequent(counts)
    return score_texts(docs, known, train(docs, known), counts)
