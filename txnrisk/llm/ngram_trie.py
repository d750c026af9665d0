"""Score texts by a smoothed bigram model that is counted, stored and queried in shards.

A shard of the trie holds some words, the pointers from each to its successors, and the successors
themselves, all as Elias-Fano sequences, with smoothed probabilities in steps of a thousandth of a
decade. Successors are stored relative to those of the word before, which makes the whole level one
sorted sequence. Everything that a pair of words adds to a score is in one shard, that of the first word or,
if it is frequent, one of several that share its successors:

    p(w | v) = kept(v, w) + spare(v) p(w)

where ``kept`` is the discounted share of pairs seen in training and ``spare`` the rest. So a score
is the sum of log p(w) and log spare(v) over all words, and of a gain for each pair in the trie.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.elias_fano import Packed, pack
from txnrisk.llm.running import returning_memory
from txnrisk.llm.words import document_key, hashed_words, slices, word_count
from txnrisk.sources.tables import free_disk, materialize, new_table_path

#: Text that is counted at once, text whose pairs are looked up together, and text of a shard.
COUNTED_BYTES, BATCH_BYTES, SHARD_BYTES = 3 << 20, 8 << 20, 12 << 20

#: A word with more than this share of a shard is spread over several.
LARGEST_SHARE = 0.25

#: At most so many words are spread. Fewer can be more frequent than one in so many.
MOST_SPREAD = 1 << 22

#: Taken off the count of each pair.
DISCOUNT = 0.75

#: Steps of the stored logarithms to one decade.
STEPS = 1000

#: The hash that stands for the end of a text.
END = np.uint64(0)

#: Added to a word for each further shard that it is spread over.
STRIDE = np.uint64(0x9E3779B97F4A7C15)


def _pairs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word of the texts, the next one, and the text's number."""
    words, counts = hashed_words(part, "text", fold_case=True)
    following = np.append(words[1:], END)
    following[np.cumsum(counts)[counts > 0] - 1] = END
    return words, following, np.repeat(np.arange(len(counts), dtype=np.uint16), counts)


def _home(words: np.ndarray, shards: int) -> np.ndarray:
    """The shard that holds a word's count. It rises with the word."""
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


class Spread:
    """Shards of pairs of words: the first word's home, or one of ``parts`` shards if it is frequent."""

    def __init__(self, words: np.ndarray, parts: np.ndarray, shards: int) -> None:
        order = np.argsort(words)
        self.words, self.parts, self.shards = np.append(words[order], ~END), np.append(parts[order], 1), shards

    def parts_of(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, words)
        return np.where(self.words[at] == words, self.parts[at], 1).astype(np.uint64)

    def shard(self, words: np.ndarray, following: np.ndarray) -> np.ndarray:
        return _home(words + following % self.parts_of(words) * STRIDE, self.shards)

    def everywhere(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of those of ``words`` that are spread, once for each of their shards, and these shards."""
        parts = self.parts_of(words).astype(np.int64)
        place = np.repeat(np.arange(len(words)), np.where(parts > 1, parts, 0))
        first = np.searchsorted(place, place)
        return place, _home(words[place] + (np.arange(len(place)) - first).astype(np.uint64) * STRIDE, self.shards)


def _short(words: np.ndarray) -> np.ndarray:
    """The upper half of each hash, by which a word is found among the successors of another in a shard."""
    return (words >> np.uint64(32)).astype(np.uint32)


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where the rows of sorted columns change, the first row included."""
    count = len(sorted_columns[0])
    return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0))[:count])


def _grouped(shard: np.ndarray, words: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Rows sorted by ``shard`` and word, for each shard: its distinct words, how often each occurs, the columns."""
    first = _starts(shard, words)
    sizes = np.diff(np.append(first, len(words))).astype(np.uint32)
    start = _starts(shard[first])
    ends = np.append(start, len(first))
    rows = np.append(first, len(words))[ends]
    return [pa.array(shard[first][start]), _cut(words[first], ends), _cut(sizes, ends), *(_cut(c, rows) for c in columns)]


def _joined(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])


def count_words(docs: DataFrame, shards: int) -> DataFrame:
    """A row for each ``home`` with its ``words``, sorted, their ``counts`` in training texts and in ``all_texts``."""

    @returning_memory
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                words, sizes = hashed_words(part, "text", fold_case=True)
                trained = np.repeat(~np.asarray(part.column("held_out").cast(pa.int8()), bool), sizes)
                words, at = np.unique(words, return_inverse=True)
                home = _home(words, shards)
                start = _starts(home)
                ends = np.append(start, len(words))
                counts = [np.bincount(at, x, len(words)).astype(np.uint32) for x in (trained, None)]
                yield pa.RecordBatch.from_arrays([pa.array(home[start]), *(_cut(x, ends) for x in (words, *counts))], names=["home", "words", "counts", "all_texts"])

    @returning_memory
    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        words, at = np.unique(_joined(table["words"], np.uint64), return_inverse=True)
        counts = [np.bincount(at, _joined(table[c], np.uint32), len(words)).astype(np.int64) for c in ("counts", "all_texts")]
        return pa.table([pa.array([key[0].as_py()]), *(pa.array([x.tobytes()], pa.binary()) for x in (words, *counts))], names=["home", "words", "counts", "all_texts"])

    schema = "home long, words binary, counts binary, all_texts binary"
    return docs.select("text", "held_out").mapInArrow(send, schema).groupBy("home").applyInArrow(merge, schema)


def spread_words(counted: DataFrame, shards: int, tokens: int) -> Spread:
    """Which words are too frequent for one shard, from the result of ``count_words``."""
    most = max(tokens * LARGEST_SHARE / shards, tokens / MOST_SPREAD, 1)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = _joined(batch.column("words"), np.uint64), _joined(batch.column("all_texts"), np.int64)
            some = counts > most
            parts = np.minimum(np.ceil(counts[some] / most), shards).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words[some].view(np.int64)), pa.array(parts)], names=["word", "parts"])

    found = counted.select("words", "all_texts").mapInArrow(frequent, "word long, parts long").toArrow()
    return Spread(np.asarray(found["word"]).view(np.uint64), np.asarray(found["parts"]), shards)


def count_pairs(texts: DataFrame, spread: Spread) -> DataFrame:
    """A row for each ``shard`` with all its pairs.

    Columns: ``words``, sorted; ``sizes``, each word's number of successors here; ``following`` and
    ``times``, these successors and the counts of the pairs.
    """

    @returning_memory
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                words, following, _ = _pairs(part)
                shard = spread.shard(words, following)
                order = np.lexsort((following, words, shard))
                shard, words, following = shard[order], words[order], following[order]
                first = _starts(words, following)
                times = np.diff(np.append(first, len(words))).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(_grouped(shard[first], words[first], following[first], times), names=["shard", "words", "sizes", "following", "times"])

    @returning_memory
    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        words = np.repeat(_joined(table["words"], np.uint64), _joined(table["sizes"], np.uint32))
        following, times = _joined(table["following"], np.uint64), _joined(table["times"], np.uint32)
        order = np.lexsort((following, words))
        words, following, times = words[order], following[order], times[order]
        first = _starts(words, following)
        words, following, times = words[first], following[first], np.add.reduceat(times, first, dtype=np.int64)
        start = _starts(words)
        parts = [words[start], np.diff(np.append(start, len(words))), following, times]
        return pa.table([pa.array([key[0].as_py()])] + [pa.array([p.tobytes()], pa.binary()) for p in parts], names=["shard", "words", "sizes", "following", "times"])

    schema = "shard long, words binary, sizes binary, following binary, times binary"
    return texts.select("text").mapInArrow(send, schema).groupBy("shard").applyInArrow(merge, schema)


class Frequencies:
    """Totals of all words.

    ``tokens`` and ``kinds`` are N and V, the words of all training texts and the distinct ones,
    ends of texts included; ``ends`` is the number of texts.
    """

    def __init__(self, counted: DataFrame, ends: int) -> None:
        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = _joined(batch.column("counts"), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([int(counts.sum())]), pa.array([np.count_nonzero(counts)])], names=["tokens", "kinds"])

        tokens, kinds = counted.select("counts").mapInArrow(totals, "tokens long, kinds long").agg(F.sum("tokens"), F.sum("kinds")).first()
        self.ends, self.tokens, self.kinds = ends, (tokens or 0) + ends, (kinds or 0) + (ends > 0)

    def plain(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability, with one added to each count."""
        return np.log10((counts + 1) / (self.tokens + self.kinds + 1))


def _sought(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The distinct words of a shard's pairs, without the end."""
    found = np.unique(np.concatenate([words, following]))
    return found[found != END]


def look_up_words(pairs: DataFrame, counted: DataFrame, spread: Spread) -> DataFrame:
    """How often the words in each ``shard`` occur in training, and how many successors they have in all shards.

    A row for each shard and ``home``: ``counts`` and ``kinds`` of the words from there in ``_sought``.
    Further rows tell the shards of a spread word about it, with its hash in ``words``.
    """

    @returning_memory
    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, sizes, following = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in (("words", np.uint64), ("sizes", np.int64), ("following", np.uint64)))
                sought = _sought(words, following)
                kinds = np.zeros(len(sought), np.uint32)
                kinds[np.searchsorted(sought, words)] = sizes
                home = _home(sought, spread.shards)
                start = _starts(home)
                ends = np.append(start, len(sought))
                asker = pa.array(np.full(len(start), batch.column("shard")[row].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(home[start]), asker, _cut(sought, ends), _cut(kinds, ends)], names=["home", "shard", "sought", "kinds"])

    @returning_memory
    def find(own: pa.Table, asked: pa.Table) -> pa.Table:
        words, counts = _joined(own["words"], np.uint64), _joined(own["counts"], np.int64)
        at = np.searchsorted(words, _joined(asked["sought"], np.uint64))
        kinds = np.bincount(at, _joined(asked["kinds"], np.uint32), len(words)).astype(np.int64)
        bounds = np.append(0, np.cumsum([len(x.as_buffer()) // 8 for x in asked["sought"]])).astype(np.int64)
        place, shard = spread.everywhere(words)
        order = np.argsort(shard, kind="stable")
        order = order[counts[place[order]] > 0]
        place, shard = place[order], shard[order]
        start = _starts(shard)
        ends = np.append(start, len(shard))
        shards = np.append(np.asarray(asked["shard"], np.int64), shard[start])
        home = np.full(len(shards), own["home"][0].as_py() if len(own) else 0, np.int64)
        hashes = pa.chunked_array([pa.nulls(len(asked), pa.binary()), _cut(words[place], ends)])
        columns = [pa.chunked_array([_cut(x[at], bounds), _cut(x[place], ends)]) for x in (counts, kinds)]
        return pa.table([pa.array(shards), pa.array(home), hashes, *columns], names=["shard", "home", "words", "counts", "kinds"])

    sought = pairs.select("shard", "words", "sizes", "following").mapInArrow(seek, "home long, shard long, sought binary, kinds binary")
    own = counted.select("home", "words", "counts").groupBy("home")
    return own.cogroup(sought.groupBy("home")).applyInArrow(find, "shard long, home long, words binary, counts binary, kinds binary")


#: What a shard returns for a text: its key, known words, sum of their logarithms by themselves, and what pairs change.
SUMS = (np.int64, np.uint32, np.float64, np.float32)

LEVELS = ["words", "pointers", "following", "counts", "spare", "gain"]


def build_tries(pairs: DataFrame, found: DataFrame, frequencies: Frequencies) -> DataFrame:
    """The trie of each ``shard``: its ``LEVELS`` as binaries."""

    @returning_memory
    def build(one: pa.Table, found: pa.Table) -> pa.Table:
        own, following = _joined(one["words"], np.uint64), _joined(one["following"], np.uint64)
        sizes, times = (_joined(one[c], np.int64) for c in ("sizes", "times"))
        found = found.sort_by("home")
        told = found.filter(pc.is_valid(found["words"]))
        answers = found.filter(pc.is_null(found["words"]))
        # Words that are spread have a place in all of their shards, whether or not they have a successor in each.
        every = np.concatenate([_sought(own, following), _joined(told["words"], np.uint64)])
        every, first = np.unique(every, return_index=True)
        counts, kinds = (np.append(_joined(answers[c], np.int64), _joined(told[c], np.int64))[first] for c in ("counts", "kinds"))
        words = np.union1d(own, _joined(told["words"], np.uint64))
        at = np.searchsorted(every, words)
        counted, spare = counts[at], DISCOUNT * kinds[at] / np.maximum(counts[at], 1)
        context = np.repeat(np.searchsorted(words, own), sizes)
        plain = frequencies.plain(np.append(counts, frequencies.ends))[np.where(following == END, len(every), np.searchsorted(every, following))]
        gain = np.log10(1 + (times - DISCOUNT) / counted[context] / spare[context] / 10**plain)
        pointers = np.append(0, np.cumsum(np.bincount(context, minlength=len(words)))).astype(np.uint64)
        parts = [pack(words), pack(pointers), pack(_relative(_short(following), pointers)), counted.tobytes()]
        spare = np.log10(np.clip(spare, 1e-12, 1))
        parts += [np.floor(np.abs(x) * STEPS + up).clip(0, 65535).astype(np.uint16).tobytes() for x, up in ((spare, 0.999), (gain, 0))]
        shard = (one if len(one) else found)["shard"][0]
        return pa.table([pa.array([shard.as_py()]), *(pa.array([p], pa.binary()) for p in parts)], names=["shard", *LEVELS])

    return pairs.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(build, "shard long, " + ", ".join(f"{c} binary" for c in LEVELS))


def _relative(following: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Each word's sorted successors, moved up by the last one of the word before."""
    values = following.astype(np.uint64) + np.uint64(1)
    lasts = np.zeros(len(pointers), np.uint64)
    some = pointers[1:] > pointers[:-1]
    lasts[1:][some] = values[pointers[1:][some].astype(np.int64) - 1]
    return values + np.repeat(np.cumsum(lasts)[:-1], np.diff(pointers.astype(np.int64)))


def _mapped(level: pa.Scalar) -> np.ndarray:
    """A level of the trie as a memory-mapped file without a name, which goes when it is closed."""
    with tempfile.TemporaryFile() as file:
        file.write(level.as_buffer())
        file.flush()
        return np.memmap(file, np.uint8, "r")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score documents (``doc_id``, ``text``) by a model of those that aren't ``held_out``.

    Returns, for each document, ``held_out``, ``n_tokens`` (its words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 of its probability by single
    words, one added to each count) and ``score`` (by the model). A null text is empty.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).withColumn("key", document_key())
    texts = docs.filter("not held_out")
    size, tokens, ends = docs.agg(F.sum(F.octet_length("text")), F.sum(word_count(F.col("text"))), F.count(F.when(~F.col("held_out"), 1))).first()
    shards = (size or 0) // SHARD_BYTES + 1
    counted = materialize(count_words(docs, shards), "word_counts")
    frequencies = Frequencies(counted, ends)
    spread = spread_words(counted, shards, tokens or 0)
    spark, path = docs.sparkSession, new_table_path(docs.sparkSession, "word_pairs")
    count_pairs(texts, spread).write.parquet(path)
    free_disk(spark)
    pairs = spark.read.parquet(path)
    tries = materialize(build_tries(pairs, look_up_words(pairs, counted, spread), frequencies), "tries")
    free_disk(spark, path)

    @returning_memory
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                words, following, text = _pairs(part)
                shard = spread.shard(words, following)
                following = _short(following)
                order = np.lexsort((following, words, shard))
                *columns, texts = _grouped(shard[order], words[order], following[order], text[order])
                # Each shard numbers the texts that it gets words of.
                own = [np.unique(np.frombuffer(x.as_buffer(), np.uint16), return_inverse=True) for x in texts]
                keys = np.asarray(part.column("key"))
                columns += [pa.array([at.astype(np.uint16).tobytes() for _, at in own], pa.binary()), pa.array([keys[few].tobytes() for few, _ in own], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "words", "sizes", "following", "texts", "keys"])

    @returning_memory
    def answer(trie: pa.Table, asked: pa.Table) -> pa.Table:
        known_words, pointers, successors = (Packed(_mapped(trie[c][0])) if len(trie) else None for c in LEVELS[:3])
        counts, spare, gain = (np.frombuffer(trie[c][0].as_buffer(), kind) if len(trie) else None for c, kind in zip(LEVELS[3:], (np.int64, np.uint16, np.uint16)))
        if len(trie):
            pointers = pointers.all().astype(np.int64)
            lasts = np.append(np.uint64(0), successors.all())[pointers]
        found = []
        for row in range(len(asked)):
            words, sizes, following, texts, keys = (np.frombuffer(asked[c][row].as_buffer(), kind) for c, kind in zip(asked.column_names[1:], ("u8", "u4", "u4", "u2", "i8")))
            count, score = np.zeros(len(words), np.int64), np.zeros(len(following))
            if len(trie):
                place, known = known_words.successors(words)
                count[known] = counts[place[known]]
                own = np.repeat(np.where(known, place, -1), sizes)
                seen = np.flatnonzero(own >= 0)
                own = own[seen]
                score[seen] = spare[own] / -STEPS
                target = lasts[own] + following[seen] + np.uint64(1)
                inside = target <= lasts[own + 1]
                at, equal = successors.successors(target[inside])
                score[seen[inside][equal]] += gain[at[equal]] / STEPS
            each = np.repeat(count, sizes)
            plain = np.repeat(frequencies.plain(count), sizes)
            found.append([keys, *(np.bincount(texts, x, len(keys)).astype(kind) for x, kind in zip((each > 0, plain, score), SUMS[1:]))])
        keys, *sums = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, kind) for kind in SUMS)
        part = _home(keys.view(np.uint64), shards)
        order = np.argsort(part, kind="stable")
        own, first = np.unique(part[order], return_index=True)
        cuts = np.split(order, first[1:]) if len(own) else []
        return pa.table([pa.array(own), *(pa.array([x[c].tobytes() for c in cuts], pa.binary()) for x in (keys, *sums))], names=["part", *names])

    @returning_memory
    def add_up(table: pa.Table) -> pa.Table:
        keys, *sums = (_joined(table[c], kind) for c, kind in zip(names, SUMS))
        own, at = np.unique(keys, return_inverse=True)
        return pa.table([pa.array(own), *(pa.array(np.bincount(at, x)) for x in sums)], names=["key", *(f"_{c}" for c in names[1:])])

    names = ["key", "n_known", "base_score", "score"]
    asked = docs.select("key", "text").mapInArrow(ask, "shard long, words binary, sizes binary, following binary, texts binary, keys binary")
    answers = tries.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(answer, "part long, key binary, n_known binary, base_score binary, score binary")
    sums = answers.groupBy("part").applyInArrow(add_up, "key long, _n_known double, _base_score double, _score double")
    # Rows that are equal share a key, and so the sum of their scores.
    rows = docs.groupBy("key", "doc_id", "held_out").agg(F.count("*").cast("int").alias("_rows"), F.first(word_count(F.col("text")) + 1).alias("n_tokens"))
    end = float(frequencies.plain(np.array(ends)))
    scored = rows.join(sums, "key", "left").withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))

    def each(name: str) -> Column:
        return F.coalesce(F.col(f"_{name}") / F.col("_rows"), F.lit(0))

    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (each("n_known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(frequencies.tokens).cast("long").alias("train_tokens"),
        (each("base_score") + end).alias("base_score"),
        (each("base_score") + each("score") + end).alias("score"),
    )
