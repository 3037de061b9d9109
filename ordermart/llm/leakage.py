"""Documents that contain test items of a benchmark."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
#: Share of an item's runs of words that a passage must hold.
OVERLAP = 0.8
#: Items whose postings are summed up in one block maximum.
BLOCK = 16
#: Items per index, so that an index has a bounded size; more items make more indexes.
INDEX_ITEMS = 20_000
INDEX_CHARS = 20_000_000

WORDS = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?]+\s+")


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def question_words(text: str | None) -> int:
    """How many of an item's words are its question: those up to the last
    question mark that something follows, else all sentences but the last."""
    text = (text or "").strip()
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    asked = [e for e in ends if "?" in text[:e].rstrip()[-1:]]
    return len(words_of(text[:(asked or ends or [len(text)])[-1]]))


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of positions: the number of each position's range, and the positions."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def most_lost(values: np.ndarray, runs: int) -> float:
    """The largest sum of ``values`` (one per word of an item) that a copy can
    lack although only ``runs`` of the item's runs of words are broken.

    A missing word breaks every run around it, so one at an end or beside
    another missing word costs less.  Words are tried from first to last;
    ``best`` has the largest sum by the last missing word and the runs spent.
    """
    total = len(values) - SHINGLE_WORDS + 1
    spent = np.full((len(values) + 1, runs + 1), -np.inf)
    earlier = np.full(runs + 1, -np.inf)  # the best whose last missing word shares no run with this one
    earlier[0] = 0.0
    for i, value in enumerate(values):
        if i >= SHINGLE_WORDS:
            earlier = np.maximum(earlier, spent[i - SHINGLE_WORDS])
        last_run = min(i, total - 1)
        options = [(earlier, last_run - max(i - SHINGLE_WORDS + 1, 0) + 1)]
        options += [(spent[p], max(last_run - p, 0)) for p in range(max(0, i - SHINGLE_WORDS + 1), i)]
        for best, cost in options:
            if cost <= runs:
                spent[i, cost:] = np.maximum(spent[i, cost:], best[:runs + 1 - cost] + value)
    return max(0.0, float(spent.max()))


class ItemIndex:
    """An inverted BM25 index of test items.

    An item's impacts are divided by the lowest total that a copy with enough
    runs of words can have, so every such copy scores at least 1.  Postings are sorted by term and item; each term also
    has the largest impact per block of items and over all of them.
    """

    def __init__(self, items: list[tuple[str, str]], overlap: float = OVERLAP):
        self.items = [(i, w, question_words(t)) for i, t in items if len(w := words_of(t)) >= SHINGLE_WORDS]
        self.terms: dict[str, int] = {}
        sizes = np.array([len(w) for _, w, _ in self.items], dtype=float)
        postings = []
        for n, (_, words, _) in enumerate(self.items):
            ids, counts = np.unique([self.terms.setdefault(w, len(self.terms)) for w in words], return_counts=True)
            tf = counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[n] / sizes.mean()))
            postings += zip(ids, [n] * len(ids), tf)
        term, item, impact = (np.array(c) for c in zip(*postings)) if postings else (np.zeros(0, int),) * 2 + (np.zeros(0),)
        df = np.bincount(term, minlength=len(self.terms))
        impact = impact * np.log1p((len(self.items) - df + 0.5) / (df + 0.5))[term]
        impact = impact / np.bincount(item, impact, minlength=len(self.items))[item]
        self.least = self._least(item, term, impact, overlap)
        impact = impact / self.least[item]
        order = np.lexsort((item, term))
        self.item, self.impact = item[order], impact[order]
        self.first = np.concatenate([[0], np.cumsum(df)])
        block = term[order] * (len(self.items) // BLOCK + 1) + self.item // BLOCK
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        self.block, self.block_max = self.item[starts] // BLOCK, np.maximum.reduceat(self.impact, starts) if len(starts) else self.impact
        self.block_first = np.searchsorted(term[order][starts], np.arange(len(self.terms) + 1))
        self.term_max = np.zeros(len(self.terms))
        np.maximum.at(self.term_max, term[order], self.impact)
        self.stride = int(sizes.max()) if len(sizes) else 1

    def _least(self, item: np.ndarray, term: np.ndarray, impact: np.ndarray, overlap: float) -> np.ndarray:
        """Per item, the lowest share of its own score that a copy with ``overlap`` of its runs has."""
        of = dict(zip(zip(item.tolist(), term.tolist()), impact.tolist()))
        least = np.ones(len(self.items))
        for n, (_, words, _) in enumerate(self.items):
            ids = np.array([self.terms[w] for w in words])
            _, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
            # A word that occurs several times is lost with its last place; sharing its value out never says too little.
            values = np.array([of[n, t] for t in ids.tolist()]) / counts[inverse]
            runs = len(words) - SHINGLE_WORDS + 1
            least[n] = 1 - most_lost(values, runs - math.ceil(overlap * runs - 1e-9))
        return np.maximum(least - 1e-6, 1e-6)

    def candidates(self, words: list[str]) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) for every passage of ``words`` that may hold
        enough of an item's runs.  Passage n starts at word n * stride and is two
        strides long, so each item fits into one.

        Upper bounds decide what is scored: first a passage's sum of its terms'
        largest impacts, then that sum per block of items.
        """
        get = self.terms.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            return
        n = len(self.terms)
        half = at // self.stride
        keys = np.unique(np.concatenate([half * n + ids[at], (half[half > 0] - 1) * n + ids[at][half > 0]]))
        passage, term = keys // n, keys % n
        open_ = np.bincount(passage, self.term_max[term]) >= 1
        keep = open_[passage]
        passage, term = passage[keep], term[keep]
        if not len(passage):
            return
        blocks = int(self.block.max()) + 1
        owner, pos = _spread(self.block_first[term], self.block_first[term + 1])
        bound = np.bincount(passage[owner] * blocks + self.block[pos], self.block_max[pos])
        if not (bound >= 1).any():
            return
        keep = np.zeros(passage.max() + 1, dtype=bool)
        keep[np.flatnonzero(bound >= 1) // blocks] = True
        passage, term = passage[keep[passage]], term[keep[passage]]
        owner, pos = _spread(self.first[term], self.first[term + 1])
        inside = bound[passage[owner] * blocks + self.item[pos] // BLOCK] >= 1
        owner, pos = owner[inside], pos[inside]
        score = np.bincount(passage[owner] * len(self.items) + self.item[pos], self.impact[pos])
        for hit in np.flatnonzero(score >= 1):
            n = int(hit % len(self.items))
            yield int(hit // len(self.items)), n, float(score[hit] * self.least[n])

    def matches(self, text: str | None, overlap: float) -> dict[str, tuple[float, float, float]]:
        """item_id to (score, question overlap, answer overlap) of its best
        passage that holds at least ``overlap`` of the item's runs of five words.

        Question and answer overlap are the same share for each part; a run
        belongs to the part in which it ends.  They don't decide: one changed
        word can break all runs of a short answer.
        """
        words = words_of(text)
        found: dict[str, tuple[float, float, float]] = {}
        for passage, n, score in self.candidates(words):
            item_id, item, question = self.items[n]
            own = words[passage * self.stride:(passage + 2) * self.stride]
            held = {tuple(own[i:i + SHINGLE_WORDS]) for i in range(len(own) - SHINGLE_WORDS + 1)}
            runs = [tuple(item[i:i + SHINGLE_WORDS]) in held for i in range(len(item) - SHINGLE_WORDS + 1)]
            cut = max(0, question - SHINGLE_WORDS + 1)
            asked, answered = (sum(r) / len(r) if r else 1.0 for r in (runs[:cut], runs[cut:]))
            if sum(runs) / len(runs) >= overlap and (score, asked, answered) > found.get(item_id, (0.0, 0.0, 0.0)):
                found[item_id] = (score, asked, answered)
        return found


def contaminated(docs: DataFrame, items: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """One row per document and test item that it contains: doc_id, item_id,
    score (BM25, 1 if all of the item's words are there), question_overlap and
    answer_overlap.  A document contains an item when a passage of it holds at
    least ``overlap`` of the item's runs of five words, so edited copies count.

    Every passage of every ``docs`` text (doc_id, text) queries an index of
    ``items`` (item_id, text).  Items of fewer than five words say too little
    and never match; NULL texts hold nothing.  Repeated rows give repeated
    results.  The index is sent to all tasks; it holds about ``INDEX_ITEMS`` items
    and ``INDEX_CHARS`` characters at most, and the documents are read again for each further index.
    """
    item_type = items.schema["item_id"].dataType
    items = items.select(F.col("item_id").cast("string"), "text").dropDuplicates()
    count, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    shards = max(1, -(-count // INDEX_ITEMS), -(-chars // INDEX_CHARS))
    results = []
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()], overlap))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    [(doc, item, *scores) for doc, text in zip(batch.doc_id, batch.text)
                     for item, scores in index.value.matches(text, overlap).items()],
                    columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        results.append(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
            search, "doc_id string, item_id string, score double, question_overlap double, answer_overlap double"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.withColumns({"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType),
                              "item_id": F.col("item_id").cast(item_type)})


def drop_contaminated(docs: DataFrame, items: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """``docs`` without the documents that contain a test item.  Rows that share
    a doc_id go together; rows without doc_id stay."""
    return docs.join(contaminated(docs, items, overlap).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
