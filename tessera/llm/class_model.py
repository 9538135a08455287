"""Scoring texts with a class-based bigram language model.

Words are put into classes by exchange clustering: every word moves to the class in which it
raises the likelihood of the observed word pairs most. A word's probability is that of its class
after the previous word's class, times that of the word within its class, both smoothed.

The most frequent words are exchanged first (``CLUSTERED``), on a table of their pairs. Then every
other word of the training texts is placed by the same measure, from the classes of its neighbours;
a second turn repeats that when all neighbours have a class. The class of each word stays in a
distributed table. Tasks look up the ``COMMON`` most frequent words themselves, all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import flat, grouped
from tessera.llm.grouped import map_groups
from tessera.llm.stored import stored

CLUSTERED = 4096  # words that form the classes before all others join them
COMMON = 1 << 17  # words whose counts and classes are sent to every task
CLASSES = 64  # at most 126, so that a neighbour's class and side fit a byte
ROUNDS = 8
TURNS = 2  # how often the words outside the clustered ones are placed
WORDS_A_GROUP = 20_000  # words placed at once
BLOCK = 128  # words of the pair table kept in one row
BACK_OFF = 0.05  # weight of the class frequency beside the class transition
ADD = 0.5  # added to the count of each word within its class, and kept for one unseen word


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts under a model trained on those not held out.

    ``docs`` has ``doc_id`` and ``text``. Tokens are the lower-cased words and one end per text; a
    null text is empty and has the end only. Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (single words, one added to every count) and ``score`` (the class model).
    Documents with a null id are trained on. An empty input gives an empty result.
    """
    for module in (flat, grouped):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    train = texts.where("not held_out").select("text")
    counts = stored(train.mapInArrow(_count_words, "word bigint, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_words, n_kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_texts = train.count()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    words, times = common.word.to_numpy(np.int64), common.n.to_numpy(np.float64)
    tokens = stored(texts.withColumn("row", F.monotonically_increasing_id())
                    .mapInArrow(_Encoder(words).encode, _TOKENS), "word-numbers")

    classes, placed = place_words(tokens, counts, words, n_kinds)
    n_classes, n_clustered = int(classes[-1]) + 1, min(len(words), CLUSTERED)
    size = np.bincount(classes[:n_clustered], times[:n_clustered], minlength=n_classes)
    kinds = np.bincount(classes[:n_clustered], minlength=n_classes).astype(float)
    for row in placed.where("class is not null").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        size[row["class"]] += row.n
        kinds[row["class"]] += row.kinds
    # Unseen words are taken for members of the class with the most words.
    rare = stored(_rare_tokens(tokens, placed, words, int(kinds[:-2].argmax())).drop("word", "word_before"), "rare-words")
    model = _Model(times, classes, _transitions(tokens, rare, classes), size + ADD * (kinds + 1), n_words, n_kinds, n_texts)
    scored = tokens.mapInArrow(model.score, _SCORED)
    rest = rare.mapInArrow(model.score_rare, "row bigint, known bigint, base double, class_score double").groupBy("row").agg(
        *[F.sum(c).alias(c) for c in ("known", "base", "class_score")])
    known, base, score = [F.coalesce(c, F.lit(0)) for c in ("known", "base", "class_score")]
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(n_words + n_texts).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + base).alias("base_score"), (F.col("score") + score).alias("score"))


_SCORED = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
_TOKENS = "row bigint, doc_id bigint, held_out boolean, numbers binary, rare binary"
_RARE = "row bigint, place int, held_out boolean, word bigint, before int, after int"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as numbers of 56 bits, which leaves a byte for a class beside them."""
    words, firsts = flat.words(data, offsets)
    return (words >> np.uint64(8)).astype(np.int64), firsts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_words(data, offsets)[0] for _, _, data, offsets in flat.text_pieces(batch.column("text"))]
        if parts:
            words, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(n)], names=["word", "n"])


class _Encoder:
    """Texts as places in the table of common words.

    Two numbers follow those of the table: one for every other word (``rare``) and one for the end
    of a text, which is also what comes before a text's first word.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.rare, self.end = words, len(words), len(words) + 1

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in flat.text_pieces(batch.column("text")):
                words, firsts = _words(data, offsets)
                numbers = _numbered(words, self.words)
                rare = np.concatenate(([0], np.cumsum(numbers == self.rare)))[firsts]
                yield pa.record_batch([
                    *(batch.column(c).slice(first, stop - first) for c in ("row", "doc_id", "held_out")),
                    _packed(np.insert(numbers, firsts[1:], self.end).astype(np.int32), firsts + np.arange(len(firsts))),
                    _packed(words[numbers == self.rare], rare)], names=["row", "doc_id", "held_out", "numbers", "rare"])

    def names(self, batch: pa.RecordBatch, first: int, stop: int, numbers: np.ndarray) -> np.ndarray:
        """The word of every token, -1 for ends."""
        words = np.append(self.words, [0, -1])[numbers]
        words[numbers == self.rare] = np.frombuffer(b"".join(batch.column("rare").slice(first, stop - first).to_pylist()), np.int64)
        return words

    def rare_tokens(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every token outside the table with the numbers of the tokens beside it."""
        for batch in batches:
            for first, stop, numbers, firsts in _numbers(batch):
                at = np.flatnonzero(numbers == self.rare)
                words = self.names(batch, first, stop, numbers)[at]
                rows = np.searchsorted(firsts, at, "right") - 1
                own = pa.array(first + rows)
                yield pa.record_batch([
                    batch.column("row").take(own), pa.array((at - firsts[rows]).astype(np.int32)),
                    batch.column("held_out").take(own), pa.array(words), pa.array(_before(numbers, self.end)[at].astype(np.int32)), pa.array(numbers[at + 1])],
                    names=[c.split()[0] for c in _RARE.split(", ")])


def _packed(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Runs of ``values`` as binary cells."""
    return pa.Array.from_buffers(pa.large_binary(), len(firsts) - 1, [
        None, pa.py_buffer(firsts.astype(np.int64) * values.itemsize), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _numbers(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, stop, data, offsets in flat.text_pieces(batch.column("numbers")):
        yield first, stop, data.view(np.int32), offsets // 4


def _before(tokens: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate(([end], tokens[:-1]))


def place_words(tokens: DataFrame, counts: DataFrame, words: np.ndarray, n_kinds: int) -> tuple[np.ndarray, DataFrame]:
    """The class of every word: those of the common words, and ``counts`` with a column ``class``.

    The first array goes on with -1 for all other words and the class of the end. In the table,
    the clustered words have no class.
    """
    n_clustered = min(len(words), CLUSTERED)
    train = tokens.where("not held_out")
    pairs = stored(_pair_table(train, n_clustered, len(words) + 1), "word-pairs")
    first = exchange(pairs, n_clustered)
    n_classes = int(first[-1]) + 1
    classes = np.concatenate((first[:-2], np.full(len(words) - n_clustered + 1, first[-2]), first[-1:]))
    placed = counts.withColumn("class", F.lit(None).cast("int"))
    if n_kinds <= n_clustered:
        classes[-2] = -1
        return classes, placed
    bits = max(int(n_kinds // WORDS_A_GROUP).bit_length(), 4)
    for turn in range(TURNS):
        encoder = _Profiler(words, classes, n_clustered, n_classes, bits)
        profiles = train.mapInArrow(encoder.count, _PROFILES)
        if turn:
            rare = stored(_rare_tokens(train, placed, words, 0).drop("n"), "rare-neighbours")
            sums = _transitions(train, rare, classes)
            profiles = profiles.union(rare.mapInArrow(encoder.count_beside_rare, _PROFILES))
        else:
            sums = class_pairs(pairs, first)
        found = map_groups(profiles, ["part"], _placer(sums), "word bigint, class int")
        placed = stored(counts.join(found, "word", "left"), "word-classes")
        top = placed.orderBy(F.desc("n"), "word").limit(COMMON).select("class").toPandas()["class"].to_numpy()
        classes[n_clustered:-2] = top[n_clustered:]
        classes[-2] = -1
    return classes, placed


_PROFILES = "part bigint, profile binary, times binary"


class _Profiler(_Encoder):
    """Counts which classes stand before and after each word outside the clustered ones."""

    def __init__(self, words, classes, n_clustered, n_classes, bits):
        super().__init__(words)
        self.classes, self.n_clustered, self.n_classes, self.bits = classes, n_clustered, n_classes, bits

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for first, stop, numbers, _ in _numbers(batch):
                    at = np.flatnonzero((numbers >= self.n_clustered) & (numbers != self.end))
                    words, classes = self.names(batch, first, stop, numbers)[at], self.classes[numbers]
                    before, after = _before(classes, self.n_classes - 1)[at], classes[at + 1]
                    yield self.keys(words[before >= 0], before[before >= 0])
                    yield self.keys(words[after >= 0], after[after >= 0] + self.n_classes)
        return self.rows(found())

    def count_beside_rare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                own = batch.column("class").to_numpy()
                for side, shift in (("before", self.n_classes), ("after", 0)):
                    numbers = batch.column(side).to_numpy()
                    free = (numbers >= self.n_clustered) & (numbers < self.rare)
                    yield self.keys(self.words[numbers[free]], own[free] + shift)
                both = batch.column("before").to_numpy() == self.rare
                yield self.keys(batch.column("word_before").to_numpy()[both], own[both] + self.n_classes)
                yield self.keys(batch.column("word").to_numpy()[both], batch.column("class_before").to_numpy()[both])
        return self.rows(found())

    @staticmethod
    def keys(words: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return words.astype(np.uint64) << np.uint64(8) | slots.astype(np.uint64)

    def rows(self, found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Sum up keys, a few million at a time, and cut them by the first bits of their words."""
        kept, n = [], 0
        for keys in found:
            kept.append(keys)
            n += len(keys)
            if n > 6_000_000:
                yield self.cut(np.concatenate(kept))
                kept, n = [], 0
        if n:
            yield self.cut(np.concatenate(kept))

    def cut(self, keys: np.ndarray) -> pa.RecordBatch:
        keys, times = np.unique(keys, return_counts=True)
        parts, firsts = np.unique(keys >> np.uint64(64 - self.bits), return_index=True)
        firsts = np.append(firsts, len(keys))
        return pa.record_batch([pa.array(parts.astype(np.int64)), _packed(keys, firsts), _packed(times.astype(np.int32), firsts)],
                               names=["part", "profile", "times"])


def _placer(sums: np.ndarray):
    """Puts each word of a group into the class that suits its neighbours best."""
    n_classes = len(sums)

    def place(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = np.frombuffer(b"".join(rows.column("profile").to_pylist()), np.uint64)
        times = np.frombuffer(b"".join(rows.column("times").to_pylist()), np.int32)
        words, at = np.unique(keys >> np.uint64(8), return_inverse=True)
        slots = (keys & np.uint64(255)).astype(np.int64)
        profiles = np.bincount(at * 2 * n_classes + slots, times, minlength=len(words) * 2 * n_classes).reshape(len(words), -1)
        best = _best_classes(profiles, sums)
        yield pa.record_batch([pa.array(words.astype(np.int64)), pa.array(best.astype(np.int32))], names=["word", "class"])
    return place


def _rare_tokens(tokens: DataFrame, placed: DataFrame, words: np.ndarray, unseen: int) -> DataFrame:
    """Tokens outside the common words with their ``class`` and count ``n``.

    ``word_before`` and ``class_before`` are of the token before, if that is outside them too.
    """
    in_text = Window.partitionBy("row").orderBy("place")
    follows = F.col("before") == len(words)
    return (tokens.mapInArrow(_Encoder(words).rare_tokens, _RARE).join(placed, "word", "left")
            .withColumn("class", F.coalesce("class", F.lit(unseen))).withColumn("n", F.coalesce("n", F.lit(0)))
            .select("row", "held_out", "before", "after", "class", "n",
                    F.when(follows, F.lag("class").over(in_text)).otherwise(-1).alias("class_before"),
                    F.when(follows, F.lag("word").over(in_text)).otherwise(0).alias("word_before"),
                    F.when(follows, F.col("word")).otherwise(0).alias("word")))


def _beside(batch: pa.RecordBatch, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes before, of and after each rare token; -1 after it if the next one is rare too."""
    before = classes[batch.column("before").to_numpy()]
    return (np.where(before < 0, batch.column("class_before").to_numpy(), before), batch.column("class").to_numpy(),
            classes[batch.column("after").to_numpy()])


def _transitions(tokens: DataFrame, rare: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other class in the training texts."""
    n_classes = int(classes[-1]) + 1

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_classes ** 2, np.int64)
        for pairs in parts:
            sums += np.bincount(pairs, minlength=len(sums))
        found = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(found), pa.array(sums[found])], names=["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for _, _, numbers, _ in _numbers(batch):
                    own = classes[numbers]
                    before = _before(own, n_classes - 1)
                    both = (own >= 0) & (before >= 0)
                    yield before[both] * n_classes + own[both]
        return total(found())

    def count_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                before, own, after = _beside(batch, classes)
                yield before * n_classes + own
                yield (own * n_classes + after)[after >= 0]
        return total(found())

    schema = "pair bigint, n bigint"
    sums = np.zeros(n_classes ** 2)
    for row in tokens.where("not held_out").mapInArrow(count, schema).union(
            rare.where("not held_out").mapInArrow(count_rare, schema)).groupBy("pair").agg(F.sum("n").alias("n")).collect():
        sums[row.pair] = row.n
    return sums.reshape(n_classes, n_classes)


def _numbered(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The place of each word in ``table``, or its length if absent."""
    if not len(table):
        return np.zeros(len(words), np.int64)
    order = np.argsort(table)
    at = np.minimum(np.searchsorted(table, words, sorter=order), len(table) - 1)
    return np.where(table[order[at]] == words, order[at], len(table))


def _pair_table(train: DataFrame, n_clustered: int, end: int) -> DataFrame:
    """Counts of neighbouring tokens, by blocks of first tokens, as sparse binary columns.

    Tokens are the clustered words, then all other words as one, then the end of a text, which is
    also what comes before a text's first word.
    """
    size = n_clustered + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            parts = []
            for _, _, numbers, _ in _numbers(batch):
                tokens = np.where(numbers == end, size - 1, np.minimum(numbers, n_clustered)).astype(np.int64)
                parts.append(_before(tokens, size - 1) * size + tokens)
            if parts:
                found, times = _summed(np.concatenate([found, *parts]),
                                       np.concatenate([times, np.ones(sum(map(len, parts)), np.int64)]))
        blocks = found // size // BLOCK
        for block in np.unique(blocks):
            own = blocks == block
            yield _pair_row(block, found[own], times[own])

    def add(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        found, times = (np.concatenate([np.frombuffer(b.as_py(), np.int64) for b in rows.column(c)])
                        for c in ("pairs", "times"))
        yield _pair_row(rows.column("block")[0].as_py(), *_summed(found, times))

    schema = "block int, pairs binary, times binary"
    return map_groups(train.mapInArrow(count, schema), ["block"], add, schema)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(keys, return_inverse=True)
    return unique, np.bincount(at, times, minlength=len(unique)).astype(np.int64)


def _pair_row(block: int, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([block], pa.int32()), pa.array([pairs.tobytes()]), pa.array([times.tobytes()])],
                           names=["block", "pairs", "times"])


def class_pairs(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other class."""
    size, n_classes = len(classes), int(classes.max()) + 1
    profiles = _profiles(pairs, classes, n_classes)
    sums = np.zeros((n_classes, n_classes))
    np.add.at(sums, classes, profiles[:size, :n_classes])
    return sums


def _profiles(pairs: DataFrame, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """For every token, how often each class follows it (left half) and precedes it (right half)."""
    size = len(classes)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size * n_classes))
        for batch in batches:
            for found, times in zip(batch.column("pairs"), batch.column("times")):
                first, second = np.divmod(np.frombuffer(found.as_py(), np.int64), size)
                times = np.frombuffer(times.as_py(), np.int64)
                sums[0] += np.bincount(first * n_classes + classes[second], times, minlength=sums.shape[1])
                sums[1] += np.bincount(second * n_classes + classes[first], times, minlength=sums.shape[1])
        both = np.hstack(sums.reshape(2, size, n_classes))
        for start in range(0, size, BLOCK):
            if both[start:start + BLOCK].any():
                yield pa.record_batch([pa.array([start], pa.int32()), pa.array([both[start:start + BLOCK].tobytes()])],
                                      names=["start", "sums"])

    def add(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([rows.column("start")[:1].combine_chunks(), pa.array(
            [sum(np.frombuffer(s.as_py()) for s in rows.column("sums")).tobytes()])], names=["start", "sums"])

    out = np.zeros((size, 2 * n_classes))
    schema = "start int, sums binary"
    for row in map_groups(pairs.mapInArrow(profile, schema), ["start"], add, schema).collect():
        part = np.frombuffer(row.sums).reshape(-1, 2 * n_classes)
        out[row.start:row.start + len(part)] = part
    return out


def exchange(pairs: DataFrame, n_words: int) -> np.ndarray:
    """The class of every token of a pair table.

    All words try a move at once, on counts taken before the round; half of them, another half
    each round, take it, since words that move together can undo each other's gain. The words
    outside the table and the end of a text keep classes of their own.
    """
    n_classes = min(CLASSES, max(n_words, 1)) + 2
    classes = np.append(np.arange(n_words) % (n_classes - 2), [n_classes - 2, n_classes - 1]).astype(np.int64)
    for turn in range(ROUNDS if n_words > CLASSES else 0):
        profiles = _profiles(pairs, classes, n_classes)
        sums = np.zeros((n_classes, n_classes))
        np.add.at(sums, classes, profiles[:, :n_classes])
        best = _best_classes(np.roll(profiles[:n_words], n_classes, axis=1), sums)
        moving = np.arange(n_words) % 2 == turn % 2
        if not (best[moving] != classes[:n_words][moving]).any():
            break
        classes[:n_words][moving] = best[moving]
    return classes


def _best_classes(profiles: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The class in which each word raises the likelihood of its pairs most.

    ``profiles`` has how often each class precedes a word (left half) and follows it (right half).
    """
    n_classes = len(sums)
    before, after = profiles[:, :n_classes], profiles[:, n_classes:]
    # Log likelihood gained per pair by a word's neighbours if it belonged to each class.
    follows = np.log((sums + 0.1) / (sums.sum(1, keepdims=True) + 0.1 * n_classes))
    own = np.log(sums.sum(0) + 1)
    gain = after @ follows.T + before @ follows - before.sum(1, keepdims=True) * own
    return gain[:, :n_classes - 2].argmax(1)


class _Model:
    """Tables of fixed size with which a task scores texts."""

    def __init__(self, times, classes, transitions, room, n_words, n_kinds, n_texts):
        self.classes, self.room, self.n_texts = classes, room, n_texts
        self.base_total = float(n_words + n_texts + n_kinds + (n_texts > 0) + 1)
        sums = transitions.sum(1, keepdims=True)
        alone = (transitions.sum(0) + 1) / (transitions.sum() + len(transitions))
        self.transitions = np.log10((1 - BACK_OFF) * (transitions + alone) / (sums + 1) + BACK_OFF * alone)
        # Rare words are scored apart; the end is all of its class.
        self.emissions = np.append(np.log10((times + ADD) / room[classes[:-2]]), [0.0, 0.0])
        self.base = np.append(np.log10((times + 1) / self.base_total), [0.0, np.log10((n_texts + 1) / self.base_total)])

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = len(self.classes) - 2
        for batch in batches:
            for first, stop, numbers, firsts in _numbers(batch):
                n = stop - first
                rows, own = flat.rows_of(firsts), self.classes[numbers]
                before = _before(own, self.classes[-1])
                steps = np.where((own >= 0) & (before >= 0), self.transitions[before, own], 0.0)
                known = (numbers != rare) & ((numbers <= rare) | (self.n_texts > 0))
                yield pa.record_batch([
                    *(batch.column(c).slice(first, n) for c in ("row", "doc_id", "held_out")), pa.array(np.diff(firsts)),
                    pa.array(np.bincount(rows, known, minlength=n).astype(np.int64)),
                    pa.array(np.bincount(rows, self.base[numbers], minlength=n)),
                    pa.array(np.bincount(rows, steps + self.emissions[numbers], minlength=n))],
                    names=[c.split()[0] for c in _SCORED.split(", ")])

    def score_rare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, own, after = _beside(batch, self.classes)
            n = batch.column("n").to_numpy()
            score = (self.transitions[before, own] + np.where(after >= 0, self.transitions[own, after], 0.0)
                     + np.log10((n + ADD) / self.room[own]))
            yield pa.record_batch([batch.column("row"), pa.array((n > 0).astype(np.int64)),
                                   pa.array(np.log10((n + 1) / self.base_total)), pa.array(score)],
                                  names=["row", "known", "base", "class_score"])
