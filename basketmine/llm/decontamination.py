"""Finding benchmark passages inside documents.

Windows as long as a benchmark item slide over a document. Each gets a 64-bit
SimHash of its words; a multi-index over blocks of the items' fingerprints
returns every item within ``RADIUS`` bits, and the exact weighted similarity of
word shingles then decides.

A window that shares no shingle with the benchmark has similarity 0, so only
windows around shared shingles are fingerprinted. That leaves all results in
place and most of the corpus unhashed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

#: Words are runs of letters, digits and underscores, lower-cased.
WORD = re.compile(r"\w+")
SHINGLE = 5
SIMILARITY = 0.8
#: One changed word in the shortest items moves about 7 of 64 bits; twice that leaves room for chance.
RADIUS = 15
#: The fingerprint has four blocks of 16 bits. Within RADIUS bits, one block differs in at most RADIUS // 4.
BLOCKS = 4
#: Every way to change at most RADIUS // BLOCKS bits of a block.
FLIPS = np.flatnonzero(np.bitwise_count(np.arange(1 << 16)) <= RADIUS // BLOCKS).astype(np.uint16)
#: Benchmark items searched in one pass over the documents, which bounds what is broadcast and indexed.
ITEMS_AT_ONCE = 2_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_bits(words: list[str]) -> np.ndarray:
    """+1 or -1 for each bit of each word's 64-bit hash."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.dtype(">u8"), len(words))
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int8) * 2 - 1


def running_sums(words: list[str]) -> np.ndarray:
    """Sums of the bits of all words before each place."""
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(word_bits(words), axis=0, dtype=np.int32)])


def window_prints(sums: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """SimHash of the ``length`` words from each of ``starts``."""
    return np.packbits(sums[starts + length] > sums[starts], axis=1).view(">u8").ravel().astype(np.uint64)


def shingle_counts(words: list[str]) -> Counter:
    """Shingles with their weights, the times that each occurs; a shorter text is one shingle."""
    k = min(SHINGLE, len(words))
    return Counter(zip(*(words[i:] for i in range(k))))


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (a.total() + b.total() - shared)


class BlockIndex:
    """Items of one length, found by any 16-bit block of their fingerprint that is nearly equal."""

    def __init__(self, items: np.ndarray, prints: np.ndarray):
        self.items, self.prints, self.blocks = items, prints, []
        owner = np.repeat(np.arange(len(items), dtype=np.int32), len(FLIPS))
        for b in range(BLOCKS):
            values = (self.block(prints, b)[:, None] ^ FLIPS[None, :]).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append((values[order], owner[order]))

    @staticmethod
    def block(prints: np.ndarray, b: int) -> np.ndarray:
        return (prints >> np.uint64(16 * b)).astype(np.uint16)

    def within_radius(self, prints: np.ndarray) -> set[tuple[int, int]]:
        """All (window, item) places whose fingerprints differ in at most RADIUS bits."""
        found: set[tuple[int, int]] = set()
        for b, (values, owner) in enumerate(self.blocks):
            probes = self.block(prints, b)
            low, high = np.searchsorted(values, probes, "left"), np.searchsorted(values, probes, "right")
            window = np.repeat(np.arange(len(prints)), high - low)
            item = owner[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            found.update(zip(window[close].tolist(), item[close].tolist()))
        return found


class Benchmark:
    """Benchmark items prepared for search: their shingles, and a block index for each item length."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.words = {item: w for item, text in rows if (w := words_of(text))}
        self.shingles = {item: shingle_counts(w) for item, w in self.words.items()}
        self.vocabulary = {w for words in self.words.values() for w in words}
        self.known: dict[int, set] = defaultdict(set)
        by_length: dict[int, list[int]] = defaultdict(list)
        for item, words in self.words.items():
            by_length[len(words)].append(item)
            self.known[min(SHINGLE, len(words))].update(self.shingles[item])
        self.by_length, self.longest = by_length, max(by_length, default=0)
        self.indexes: dict[int, BlockIndex] = {}

    def index(self, length: int) -> BlockIndex:
        if length not in self.indexes:
            items = self.by_length[length]
            prints = [window_prints(running_sums(self.words[i]), length, np.array([0]))[0] for i in items]
            self.indexes[length] = BlockIndex(np.array(items), np.array(prints, np.uint64))
        return self.indexes[length]

    def shared_places(self, words: list[str], k: int) -> list[int]:
        """Where a shingle of ``k`` words starts that some item has too."""
        known, vocabulary, run, places = self.known[k], self.vocabulary, 0, []
        for i, inside in enumerate(map(vocabulary.__contains__, words)):
            run = run + 1 if inside else 0
            if run >= k and tuple(words[i - k + 1:i + 1]) in known:
                places.append(i - k + 1)
        return places

    def leaks(self, text: str | None) -> Iterator[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item the text holds."""
        words = words_of(text)
        best: dict[int, tuple[float, int, int]] = {}
        for k in self.known:
            places = np.array(self.shared_places(words, k), np.int64)
            for region in np.split(places, np.flatnonzero(np.diff(places) > self.longest) + 1) if len(places) else []:
                # No window that holds one of these places reaches beyond this stretch of words.
                low = max(0, int(region[0]) - self.longest)
                stretch = words[low:int(region[-1]) + k + self.longest]
                sums = running_sums(stretch)
                for length in self.by_length:
                    if min(SHINGLE, length) != k:
                        continue
                    size = min(length, len(stretch))
                    starts = region[:, None] - low + np.arange(k - size, 1)[None, :]
                    starts = np.unique(np.clip(starts, 0, len(stretch) - size))
                    index = self.index(length)
                    for window, at in index.within_radius(window_prints(sums, size, starts)):
                        item, start = int(index.items[at]), int(starts[window])
                        score = weighted_similarity(shingle_counts(stretch[start:start + size]), self.shingles[item])
                        if score >= SIMILARITY and (score, -low - start) > best.get(item, (0.0, 0, 0))[:2]:
                            best[item] = score, -low - start, size
        for item, (score, start, size) in best.items():
            yield item, -start, size, score


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item_id, first_word, n_words, similarity) for every benchmark item a document holds.

    Null and blank texts hold nothing, and blank items are found nowhere. Of
    equally similar windows the first one counts. Repeated documents are each
    reported; items of one text are all reported. The benchmark is searched in
    groups of ITEMS_AT_ONCE items, one pass over the documents for each.
    """
    spark = docs.sparkSession
    schema = f"{key} bigint, item_id bigint, first_word int, n_words int, similarity double"
    docs = docs.select(key, text)
    found = None

    def one_pass(rows: list[tuple[int, str]]) -> DataFrame:
        items = spark.sparkContext.broadcast(rows)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            prepared = Benchmark(items.value)
            for batch in batches:
                hits = [(doc, *leak) for doc, body in zip(batch[key], batch[text]) for leak in prepared.leaks(body)]
                yield pd.DataFrame(hits, columns=[key, "item_id", "first_word", "n_words", "similarity"])

        return docs.mapInPandas(search, schema)

    rows: list[tuple[int, str]] = []
    for r in benchmark.select(item_key, item_text).where(f"{item_key} is not null and {item_text} is not null").toLocalIterator():
        rows.append((r[0], r[1]))
        if len(rows) == ITEMS_AT_ONCE:
            found, rows = one_pass(rows) if found is None else found.union(one_pass(rows)), []
    if rows or found is None:
        found = one_pass(rows) if found is None else found.union(one_pass(rows))
    return found
