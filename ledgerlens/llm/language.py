"""Language identification by unigram models that sum over all segmentations of a text.

Each language has a probability for every piece of a fixed public vocabulary.
The forward algorithm adds up the probability of all ways to cut a word into
pieces, so no single segmentation has to be chosen. The probabilities are
learned by expectation maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents to learn from, at most, for each language.
MOST_DOCUMENTS = 200
#: Characters of words that are summed many at a time. Longer ones are summed alone, and not learned from.
LONG_WORD = 40
ROUNDS, UNSEEN = 3, 1e-6
#: Words of texts whose new words are scored at the same time.
TOGETHER = 200_000
#: Bytes, about, that a task uses to remember the scores of words it has seen.
REMEMBER = 150_000_000
WORD, START = re.compile(r"[^\W\d_]+"), "▁"
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


class Segmenter:
    """Forward and backward sums over all segmentations of words, for all languages at once."""

    def __init__(self, pieces: list[str], languages: int = 1):
        pieces = sorted({p for p in pieces if p})
        self.n, self.longest = len(pieces), max(map(len, pieces), default=1)
        # Every beginning of a piece has a hash, so that a search ends where no piece goes on.
        known: dict[int, int] = {}
        for k, p in enumerate(pieces):
            h = 0
            for ch in p:
                h = self._longer(h, ord(ch))
                known.setdefault(h, -1)
            known[h] = k
        self.hashes = np.array(sorted(known) or [0], np.uint64)
        self.piece = np.array([known.get(h, -1) for h in self.hashes.tolist()])
        # One more row for a character outside the vocabulary.
        self.chances = np.vstack([np.full((self.n, languages), 1 / max(self.n, 1)), np.full((1, languages), UNSEEN)])

    @staticmethod
    def _longer(h, code):
        """Hash of a string that is longer by one character; for numbers and arrays."""
        if isinstance(h, int):
            return (h * 0x9E3779B97F4A7C15 + code + 1) % (1 << 64)
        return h * np.uint64(0x9E3779B97F4A7C15) + code + np.uint64(1)

    def _found(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(end, length, word, piece) of all pieces in the words, by end and length."""
        text = "".join(START + w for w in words)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        start = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at, h, rows = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for n in range(self.longest):
            h = self._longer(h, codes[at + n])
            place = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            known = self.hashes[place] == h
            piece = np.where(known, self.piece[place], -1)
            if n == 0:
                piece[piece < 0] = self.n
            hit = piece >= 0
            rows.append((start[at[hit]] + n + 1, np.full(int(hit.sum()), n + 1), word[at[hit]], piece[hit]))
            alive = known & (start[at] + n + 1 < lengths[word[at]])
            at, h = at[alive], h[alive]
        end, length, word, piece = (np.concatenate(x) for x in zip(*rows, strict=True))
        order = np.lexsort((length, end))
        return end[order], length[order], word[order], piece[order]

    def _batches(self, words: list[str]) -> Iterator[np.ndarray]:
        """Numbers of the words up to ``LONG_WORD`` characters, in parts of about equal length."""
        lengths = np.array([len(w) for w in words], np.int64)
        order, size = np.argsort(lengths, kind="stable"), max(16, min(4096, 200_000 // self.chances.shape[1]))
        short = order[:np.searchsorted(lengths[order], LONG_WORD, "right")]
        yield from (short[k:k + size] for k in range(0, len(short), size))

    def _forward(self, words: list[str]) -> tuple[np.ndarray, tuple[np.ndarray, ...], np.ndarray]:
        """Sums by end and word, the pieces found, and where those with the same end and length begin."""
        end, length, word, piece = found = self._found(words)
        sums = np.zeros((int(end.max()) + 1, len(words), self.chances.shape[1]))
        sums[0] = 1
        cuts = np.concatenate([[0], np.flatnonzero((np.diff(end) != 0) | (np.diff(length) != 0)) + 1, [len(end)]])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            sums[end[a], word[a:b]] += sums[end[a] - length[a], word[a:b]] * self.chances[piece[a:b]]
        return sums, found, cuts

    def _alone(self, word: str) -> np.ndarray:
        """Log probability of one long word; only the sums that a piece can reach are kept, scaled against underflow."""
        end, length, _, piece = self._found([word])
        sums, scale = np.zeros((self.longest + 1, self.chances.shape[1])), 0.0
        sums[0] = 1
        cuts = np.searchsorted(end, np.arange(1, len(word) + 3)).tolist()
        for at, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 1):
            now = (sums[(at - length[a:b]) % len(sums)] * self.chances[piece[a:b]]).sum(axis=0)
            sums[at % len(sums)] = now
            if at % 16 == 0:
                most = np.maximum(now, 1e-300)  # each language has a scale of its own
                sums /= most
                scale = scale + np.log(most)
        return np.log(sums[(len(word) + 1) % len(sums)] + 1e-300) + scale

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), self.chances.shape[1]))
        for part in self._batches(words):
            own = [words[k] for k in part]
            out[part] = np.log(self._forward(own)[0][[len(w) + 1 for w in own], np.arange(len(own))] + 1e-300)
        for k, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[k] = self._alone(word)
        return out

    def learn(self, words: list[str], counts: np.ndarray) -> None:
        """One round of expectation maximisation; ``counts`` has a row for each word and a column for each language."""
        expected = np.zeros_like(self.chances)
        for part in self._batches(words):
            own = [words[k] for k in part]
            ahead, (end, length, word, piece), cuts = self._forward(own)
            last, rows = np.array([len(w) + 1 for w in own]), np.arange(len(own))
            back = np.zeros_like(ahead)
            back[last, rows] = counts[part] / np.maximum(ahead[last, rows], 1e-300)
            for a, b in zip(cuts[-2::-1].tolist(), cuts[:0:-1].tolist(), strict=True):
                back[end[a] - length[a], word[a:b]] += back[end[a], word[a:b]] * self.chances[piece[a:b]]
            shares = ahead[end - length, word] * self.chances[piece] * back[end, word]
            for language in range(shares.shape[1]):
                expected[:, language] += np.bincount(piece, shares[:, language], len(expected))
        seen = expected[:self.n] + 0.01
        self.chances[:self.n] = seen / seen.sum(axis=0)


def fit(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> tuple[list[str], Segmenter]:
    """Languages and their models, from at most ``MOST_DOCUMENTS`` rows of each language, chosen by a hash of id and text."""
    known = docs.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(label_col).alias("language"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("order"))
    first = Window.partitionBy("language").orderBy("order", "text")  # each task cuts its own rows down before they are shuffled
    texts = known.withColumn("place", F.row_number().over(first)).where(F.col("place") <= MOST_DOCUMENTS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([words_of(t) for t in batch.column(1).to_pylist()], pa.list_(pa.string()))], ["language", "words"])

    rows = texts.select("language", "text").mapInArrow(split, "language string, words array<string>").select(
        "language", F.explode("words").alias("word")).groupBy("language", "word").agg(F.count(F.lit(1)).alias("n")).collect()
    languages, words = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    place, column = {w: k for k, w in enumerate(words)}, {x: k for k, x in enumerate(languages)}
    counts = np.zeros((len(words), len(languages)))
    for language, word, n in rows:
        counts[place[word], column[language]] = n
    model = Segmenter(pieces, languages=max(len(languages), 1))
    for _ in range(ROUNDS if rows else 0):
        model.learn(words, counts)
    return languages, model


def identify(docs: DataFrame, languages: list[str], model: Segmenter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred and score, the chosen language's share of the text's probability.

    A text that is null or has no letter gets ``und`` and score 0, and so does every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grouped(texts: pa.Array) -> Iterator[list[list[str]]]:
        """Words of the texts, many short texts at a time."""
        group, size = [], 0
        for text in texts:
            group.append(words_of(text.as_py() or ""))
            size += len(group[-1])
            if size > TOGETHER:
                yield group
                group, size = [], 0
        yield group

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, places, table, held = shared.value, {}, np.zeros((1 << 12, max(len(languages), 1)), np.float32), 0
        for batch in batches:
            names, scores = [], []
            for group in grouped(batch.column(1)):
                if held > REMEMBER:
                    places.clear()
                    held = 0
                if languages and (new := [*set(chain.from_iterable(group)).difference(places)]):
                    at, held = len(places), held + sum(map(len, new)) + len(new) * (150 + 8 * len(languages))
                    while at + len(new) > len(table):
                        table = np.concatenate([table, np.zeros_like(table)])
                    table[at:at + len(new)] = model.score(new)
                    places.update(zip(new, range(at, at + len(new)), strict=True))
                for words in group:
                    if not words or not languages:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = table[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
                    best = int(total.argmax())
                    names.append(languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def vocabulary(path: str) -> list[str]:
    """Pieces of a SentencePiece model file that hold letters, in lower case."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k).lower() for k in range(model.get_piece_size()))
    return sorted({p for p in pieces if WORD.fullmatch(p.removeprefix(START)) or p == START})
