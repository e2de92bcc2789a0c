"""Language identification word by word, with a linear-chain conditional random field.

Each word is described by its beginnings and endings, the letter runs inside it, and itself. The
field adds the weights of these features to learned transition weights between neighbouring words'
languages, and the forward-backward algorithm gives each word's language probabilities. A document's
language is the one that most of its words have in expectation. Long words, such as whole lines of a
language written without spaces, are read in parts that count as a word each.

Training texts carry one language each. Stretches of different texts are joined into code-switched
ones, so that transitions are learned too. The field is fitted on a bounded sample.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 1 << 16
WORD_BYTES = 32
SAMPLE_PER_LANGUAGE = 250
SAMPLE_WORDS = 250
SEQUENCE_WORDS = 60
STRETCH_WORDS = 512
STEPS = 60
BATCH_BYTES = 4 << 20
CACHED_WORDS = 200_000
UNKNOWN = "und"
PART_BYTES = WORD_BYTES - 2
#: As many whole characters as fit in PART_BYTES.
_PART = re.compile(rb"(?s).{1,%d}(?![\x80-\xBF])" % PART_BYTES)


def word_parts(text: str | None) -> list[bytes]:
    """The words of a text in lower case; words over PART_BYTES are cut into parts between characters."""
    words = (text or "").lower().encode().split()
    if max(map(len, words), default=0) <= PART_BYTES:
        return words
    return [part for word in words for part in (_PART.findall(word) if len(word) > PART_BYTES else (word,))]


def features(words: list[bytes]) -> np.ndarray:
    """Feature bins of each word, one row a word; bin 0 fills up.

    Three beginnings and three endings, all runs of two and three bytes with the word's borders, and
    the whole word. Words have at most PART_BYTES bytes.
    """
    data = np.array([b"^" + w[:PART_BYTES] + b"$" for w in words], f"S{WORD_BYTES}")
    table = data.view(np.uint8).reshape(len(words), WORD_BYTES).astype(np.uint64)
    length = np.char.str_len(data)
    used = np.arange(WORD_BYTES) < length[:, None]

    def hashed(kind, *parts):
        code = np.full(parts[0].shape, kind + 1, np.uint64)
        for part in parts:
            code = (code ^ part) * np.uint64(0x100000001B3) + np.uint64(0x9E3779B9)
        return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)) % np.uint64(BINS - 1) + np.uint64(1)

    columns = [hashed(n, *table[:, 1 : n + 1].T)[:, None] for n in (1, 2, 3)]
    at = lambda back: np.take_along_axis(table, np.maximum(length - 1 - back, 0)[:, None], 1)[:, 0]
    columns += [hashed(3 + n, *[at(k) for k in range(1, n + 1)])[:, None] for n in (1, 2, 3)]
    columns += [np.where(used[:, n - 1 :], hashed(7 + n, *[table[:, k : WORD_BYTES - n + 1 + k] for k in range(n)]), 0) for n in (2, 3)]
    whole = np.zeros(len(words), np.uint64)
    for column in table.T:
        whole = (whole ^ column) * np.uint64(0x100000001B3)
    return np.concatenate([*columns, hashed(12, whole)[:, None]], axis=1).astype(np.int32)


def forward_backward(
    emission: np.ndarray, lengths: np.ndarray, transition: np.ndarray, before: np.ndarray | None = None, after: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every word, and the expected number of each transition.

    ``emission`` is (sequences, words, languages) in log space, longest sequences first. For stretches
    of longer texts, ``before`` and ``after`` weigh the languages of the first and last word by what
    the rest of the text says.
    """
    n, steps, k = emission.shape
    weight = np.exp(emission - emission.max(axis=2, keepdims=True))
    step = np.exp(transition - transition.max())
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps)]
    forward, backward = np.zeros_like(weight), np.ones_like(weight)
    pairs = np.zeros((k, k))
    if before is not None:
        weight[:, 0] *= before
    if after is not None:
        backward[np.arange(n), lengths - 1] = after
    for t in range(steps):
        m = active[t]
        now = weight[:m, t] if t == 0 else (forward[:m, t - 1] @ step) * weight[:m, t]
        forward[:m, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        m = active[t + 1]
        ahead = weight[:m, t + 1] * backward[:m, t + 1]
        now = ahead @ step.T
        joint = np.einsum("ni,nj->nij", forward[:m, t], ahead) * step
        pairs += (joint / np.maximum(joint.sum(axis=(1, 2), keepdims=True), 1e-300)).sum(axis=0)
        backward[:m, t] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / np.maximum(both.sum(axis=2, keepdims=True), 1e-300), pairs


def _carried(emission: np.ndarray, starts: np.ndarray, sizes: np.ndarray, opens: np.ndarray, transition: np.ndarray):
    """What the rest of its text says about the first and the last word of each stretch.

    ``opens`` marks the first stretch of every text. Each stretch becomes one matrix, which takes the
    languages' weights from its first word to its last; all matrices grow side by side, a word a step.
    Passing weights along a text then takes one product a stretch, in both directions.
    """
    k = len(transition)
    step = np.exp(transition - transition.max())
    before, after = np.ones((len(starts), k)), np.ones((len(starts), k))
    part_of_more = np.flatnonzero(~opens | ~np.append(opens[1:], True))
    across = {}
    for first in range(0, len(part_of_more), 256):
        chosen = part_of_more[first : first + 256]
        chosen = chosen[np.argsort(-sizes[chosen], kind="stable")]
        weigh = lambda rows, t: np.exp(emission[starts[rows] + t] - emission[starts[rows] + t].max(axis=1, keepdims=True))
        passed = np.eye(k) * weigh(chosen, 0)[:, None, :]
        for t in range(1, int(sizes[chosen[0]])):
            m = int(np.searchsorted(-sizes[chosen], -t, side="left"))
            now = (passed[:m] @ step) * weigh(chosen[:m], t)[:, None, :]
            passed[:m] = now / now.max(axis=(1, 2), keepdims=True)
        across.update(zip(chosen.tolist(), passed))
    scaled = lambda x: x / x.max()
    for i in part_of_more:
        if not opens[i]:
            before[i] = scaled(before[i - 1] @ across[i - 1] @ step)
    for i in part_of_more[::-1]:
        if not opens[i]:
            after[i - 1] = scaled(step @ (across[i] @ after[i]))
    return before, after


@dataclass
class LanguageField:
    """Learned languages, feature weights (bins, languages) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def emissions(self, words: list[bytes]) -> np.ndarray:
        return self.weights[features(words)].sum(axis=1)

    def word_languages(self, emission: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities of the words of several texts in a row, (words, languages).

        Texts are read in stretches of STRETCH_WORDS words, which bounds the steps of one pass. The
        result is that of reading each text in one go.
        """
        emission = emission.astype(np.float64)
        ends = np.cumsum(lengths)
        starts = np.concatenate([np.arange(e - n, e, STRETCH_WORDS) for e, n in zip(ends, lengths)])
        sizes = np.minimum(np.repeat(ends, -(-lengths // STRETCH_WORDS)) - starts, STRETCH_WORDS)
        before, after = _carried(emission, starts, sizes, np.isin(starts, ends - lengths), self.transition)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, before, after = starts[order], sizes[order], before[order], after[order]
        out = np.empty_like(emission)
        # Stretches of similar length go together, so little is filled up.
        for first in range(0, len(sizes), 256):
            s, n = starts[first : first + 256], sizes[first : first + 256]
            inside = np.arange(n[0]) < n[:, None]
            places = np.where(inside, s[:, None] + np.arange(n[0]), 0)
            found, _ = forward_backward(emission[places], n, self.transition, before[first : first + 256], after[first : first + 256])
            out[places[inside]] = found[inside]
        return out


def _sequences(texts: list[tuple[list[bytes], int]], rng) -> tuple[list[bytes], np.ndarray]:
    """Code-switched training sequences: stretches of random texts in a row, with each word's language."""
    stretches = []
    for words, language in texts:
        at = 0
        while at < len(words):
            size = int(rng.integers(5, SEQUENCE_WORDS))
            stretches.append((words[at : at + size], language))
            at += size
    order = rng.permutation(len(stretches))
    words = [w for i in order for w in stretches[i][0]]
    labels = np.array([stretches[i][1] for i in order for _ in stretches[i][0]], np.int64)
    return words, labels


def fit_field(texts: list[tuple[list[bytes], int]], languages: list[str]) -> LanguageField:
    """Maximise the likelihood of the sample by gradient steps with a step size for each weight."""
    k = len(languages)
    field = LanguageField(languages, np.zeros((BINS, k), np.float32), np.zeros((k, k)))
    words, labels = _sequences(texts, np.random.default_rng(0))
    n = len(words) // SEQUENCE_WORDS
    if k < 2 or n == 0:
        return field
    words, labels = words[: n * SEQUENCE_WORDS], labels[: n * SEQUENCE_WORDS]
    distinct = sorted(set(words))
    index = {w: i for i, w in enumerate(distinct)}
    places, bins = np.array([index[w] for w in words]), features(distinct)
    lengths = np.full(n, SEQUENCE_WORDS)
    truth = np.eye(k)[labels]
    chain = labels.reshape(n, SEQUENCE_WORDS)
    moves = np.bincount((chain[:, :-1] * k + chain[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
    grown, grown_moves = np.full((BINS, k), 1e-2), np.full((k, k), 1e-2)
    flat = bins.ravel()
    for _ in range(STEPS):
        emission = field.weights[bins].sum(axis=1)[places].reshape(n, SEQUENCE_WORDS, k)
        found, pairs = forward_backward(emission.astype(np.float64), lengths, field.transition)
        wrong = truth - found.reshape(-1, k)
        by_word = np.column_stack([np.bincount(places, wrong[:, j], len(distinct)) for j in range(k)])
        spread = lambda j: np.repeat(by_word[:, j], bins.shape[1])
        gradient = np.column_stack([np.bincount(flat, spread(j), BINS) for j in range(k)]) / n - 1e-4 * field.weights
        gradient[0] = 0
        grown += gradient**2
        field.weights += (0.2 * gradient / np.sqrt(grown)).astype(np.float32)
        step = (moves - pairs) / n - 1e-3 * field.transition
        grown_moves += step**2
        field.transition += 0.2 * step / np.sqrt(grown_moves)
    return field


def _middles(batches):
    """SAMPLE_WORDS words from the middle of each text, joined by spaces."""
    for batch in batches:
        texts = [word_parts(text) for text in batch["text"].to_pylist()]
        starts = [max(0, (len(words) - SAMPLE_WORDS) // 2) for words in texts]
        middles = [b" ".join(words[a : a + SAMPLE_WORDS]) for words, a in zip(texts, starts)]
        yield pa.record_batch([batch["lang"], batch["mark"], pa.array(middles, "binary")], ["lang", "mark", "words"])


def train_language_field(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageField:
    """Fit on at most ``per_language`` different texts of each non-null ``lang``, chosen by a hash of the text.

    Only hashes are ranked; the chosen texts are read afterwards, spread over all tasks.
    Of a long text, SAMPLE_WORDS words from the middle are enough to learn from.
    """
    marked = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("mark"))
    lowest = Window.partitionBy("lang").orderBy("mark")
    chosen = marked.select("lang", "mark").distinct().withColumn("rank", F.row_number().over(lowest)).where(F.col("rank") <= per_language)
    # At most ``per_language`` pairs of language and hash for each language.
    wanted = marked.join(F.broadcast(chosen.drop("rank")), ["lang", "mark"])
    rows = (
        wanted.groupBy("lang", "mark").agg(F.min("text").alias("text"))
        .mapInArrow(_middles, "lang string, mark long, words binary").collect()
    )
    languages = sorted({r.lang for r in rows})
    texts = [(bytes(r.words).split(), languages.index(r.lang)) for r in sorted(rows, key=lambda r: (r.mark, r.lang))]
    return fit_field(texts, languages)


def _identified(shared):
    def run(batches):
        field, known = shared.value, {}
        table = np.empty((0, len(field.languages)), np.float32)
        lettered = np.empty(0, bool)
        for batch in batches:
            texts = batch["text"].to_pylist()
            predicted, scores, start = [], [], 0
            while start < len(texts):
                words, size = [], 0
                while start + len(words) < len(texts) and size < BATCH_BYTES:
                    text = texts[start + len(words)]
                    words.append(word_parts(text))
                    size += len(text or "")
                start += len(words)
                if len(known) > CACHED_WORDS:
                    known, table, lettered = {}, table[:0], lettered[:0]
                new = sorted(set().union(*words).difference(known))
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    table = np.concatenate([table, field.emissions(new)])
                    lettered = np.append(lettered, [any(map(str.isalpha, w.decode())) for w in new])
                lengths = np.array([len(w) for w in words])
                codes = np.fromiter((known[w] for text in words for w in text), np.int64, lengths.sum())
                found = np.full((len(words), len(field.languages)), 0.0)
                if len(codes) and field.languages:
                    each = field.word_languages(table[codes], lengths) * lettered[codes][:, None]
                    filled = lengths > 0
                    found[filled] = np.add.reduceat(each, (np.cumsum(lengths) - lengths)[filled])
                for shares in found:
                    total = shares.sum()
                    best = int(shares.argmax()) if total else None
                    predicted.append(UNKNOWN if best is None else field.languages[best])
                    scores.append(0.0 if best is None else float(min(shares[best] / total, 1.0)))
            yield pa.record_batch(
                [batch["doc_id"], batch["held_out"], pa.array(predicted, "string"), pa.array(scores, "float64")],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return run


def identify_languages(docs: DataFrame, held_out: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and predict the language of every text.

    Takes ``doc_id``, ``text`` and ``lang``, which is only learned from. Returns one row for each input row:
    doc_id, held_out, lang_pred and score, the share of words in that language (0 to 1).

    A null text, and one without letters, is ``und`` with score 0; so are all texts if there is nothing
    to learn from. Repeated rows get equal results. An empty table gives an empty result.
    """
    held = F.coalesce(held_out, F.lit(False))
    field = train_language_field(docs.where(~held), per_language)
    rows = docs.select(F.col("doc_id").cast("long"), held.alias("held_out"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return rows.mapInArrow(_identified(shared), "doc_id long, held_out boolean, lang_pred string, score double")
