"""Find benchmark items in a corpus, whether they are quoted or paraphrased.

Every passage of every document is projected into a latent semantic space and compared with the items' passages by
cosine. The prose around a short item drowns it in its passage, so an index of the items' terms adds every place that
holds enough of an item, whatever the cosine. Around each candidate, the stretch of the document that fits the item best
is then checked term by term: how much of the item it holds in order (the longest common subsequence), and whether the
item's answer is there. A part of an item is a leak too: a long unbroken run of its terms, or most of a passage of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillflow.llm.arrays import find, concat_ranges
from tillflow.llm.latent import (
    STRIDE,
    LatentSpace,
    Passages,
    hash_to_feature,
    fit_latent_space,
)
from tillflow.llm.overlaps import NgramIndex, TermIndex, max_paraphrase_length
from tillflow.llm.runtime import (
    Batches,
    select_id_and_text,
    map_partitions,
    write_to_scratch,
    flatten_structs,
    sanitize_text,
)
from tillflow.llm.words import split_terms
from tillflow.operators.relational import union_all

_EVIDENCE_SCHEMA = (
    "start long, end long, cosine double, lcs_share double, answer_share double"
)
_PROBES_PER_BATCH = 256


@dataclass(frozen=True)
class LeakCriteria:
    """When a passage is a candidate for an item, and when a candidate is a leak.

    A candidate has ``cosine`` with a passage of the item, and reaches ``strength`` times as far in its direction. It
    must hold ``coverage`` of the IDF weight of the item's terms, and either ``quoted`` of the terms in order, or
    ``paraphrased`` of them and ``answer`` of the answer's weight. An item of under ``min_terms`` terms can't be told
    from chance and matches nothing. A stretch that meets those shares with at least ``min_terms`` terms in order needs
    no cosine. Nor does a part of an item, however long the item: ``run`` consecutive terms, or ``quoted`` of one of its
    passages in order. The benchmark is searched for in blocks of about ``block_bytes``.

    A few common words in the right order are no paraphrase. Short of a quote, the shared terms must be so rare that
    an unrelated passage holds them all with at most the probability ``chance``, or once in the whole search.
    """

    cosine: float = 0.5
    strength: float = 0.4
    coverage: float = 0.5
    quoted: float = 0.75
    paraphrased: float = 0.4
    answer: float = 0.5
    min_terms: int = 5
    block_bytes: int = 4 * 2**20
    run: int = 13
    chance: float = 1e-6


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """One row per document and leaked item, with the byte range and the scores of its best occurrence.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Where an item has no answer, the last quarter of
    its text stands for it. ``text_hash`` tells apart different texts that share a ``doc_id``.
    """
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = write_to_scratch(
        benchmark.select(
            "item_id", sanitize_text().alias("text"), answer.alias("answer")
        ).distinct()
    )
    space = docs.sparkSession.sparkContext.broadcast(fit_latent_space(docs, items))
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    schema = f"doc_id long, text_hash long, item_id {dict(items.dtypes)['item_id']}, {_EVIDENCE_SCHEMA}"

    def search(block: DataFrame) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block.toArrow())
        leaks = map_partitions(
            texts,
            lambda batches: _LeakSearcher(space.value, shared.value, criteria).run(
                batches
            ),
            schema,
        )
        return write_to_scratch(leaks)

    size = (
        items.agg(F.sum(octet_length("text") + octet_length("answer") + 64)).first()[0]
        or 1
    )
    blocks = math.ceil(size / criteria.block_bytes)
    block_no = pmod(xxhash64(*items.columns), lit(blocks))
    return union_all(
        [search(items.filter(block_no == number)) for number in range(blocks)]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Every row with ``contaminated``, the leaked ``item_ids`` and the greatest ``lcs_share`` among them, else 0.

    Null and empty texts are clean, and so is everything if the benchmark is empty. Each row is judged by its own text,
    also where ids are null or repeated. Other columns pass through, unless they are named like the new ones.
    """
    leaks = find_leaks(docs, benchmark, criteria).groupBy("doc_id", "text_hash")
    leaks = write_to_scratch(
        leaks.agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.max("lcs_share").alias("share"),
        )
    )
    same_row = col("row.doc_id").eqNullSafe(col("doc_id")), xxhash64(
        sanitize_text("row.text")
    ) == col("text_hash")
    added = struct(
        col("share").isNotNull().alias("contaminated"),
        coalesce("items", array()).alias("item_ids"),
        zeroifnull("share").alias("lcs_share"),
    )
    rows = docs.select(struct("*").alias("row")).join(leaks, list(same_row), "left")
    return flatten_structs(rows.select("row", added.alias("added")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """The rows that :func:`flag_contaminated` finds clean, unchanged."""
    leaks = find_leaks(docs, benchmark, criteria).alias("leak")
    same_id = col("document.doc_id").eqNullSafe(col("leak.doc_id"))
    same_text = xxhash64(sanitize_text("document.text")) == col("leak.text_hash")
    return docs.alias("document").join(leaks, same_id & same_text, "left_anti")


def lcs_length(places: dict[int, int], length: int, other: Sequence[int]) -> int:
    """The longest common subsequence of two sequences, by bit-parallel rows (Crochemore et al., 2001).

    The first is given by its ``length`` and, for each of its values, a bit mask of the ``places`` where it stands.
    """
    unmatched = everywhere = (1 << length) - 1
    for value in other:
        if matched := unmatched & places.get(value, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & everywhere
    return length - unmatched.bit_count()


@dataclass(frozen=True)
class _BenchmarkItem:
    """An item as the checks need it. The weights of its distinct terms, and those of its answer's, sum to 1."""

    length: int
    places: dict[int, int]
    weights: dict[int, float]
    answer_weights: dict[int, float]


class _LeakSearcher:
    """One task's search for a block of the benchmark."""

    def __init__(self, space: LatentSpace, items: pa.Table, criteria: LeakCriteria):
        self.space = space
        self.criteria = criteria
        self.item_ids = items["item_id"].combine_chunks()
        self.items = Passages.of(items["text"])
        self.answers = split_terms(items["answer"])
        self.answer_hashes = self.answers.hashes()
        self.vectors = vectors = space.embed(self.items)
        lengths = np.linalg.norm(vectors, axis=1)
        self.probes = np.flatnonzero(
            (lengths > 0)
            & (self.items.terms.counts[self.items.row] >= criteria.min_terms)
        )
        self.lengths, self.directions = (
            lengths[self.probes],
            vectors[self.probes] / lengths[self.probes, None],
        )
        self.item = lru_cache(4096)(self._describe)
        hashes = self.items.hashes
        terms = self.items.terms
        row = self.items.row
        self.term_index = TermIndex(
            hashes, terms.counts, space.idf, criteria.coverage, criteria.min_terms
        )
        self.run_index = NgramIndex(self.items, criteria.run, criteria.min_terms)

        # The parts are the passages of the items that have several. The last is moved back so that it is full too.
        self.part_starts = np.minimum(
            terms.bounds[row] + self.items.start, terms.bounds[row + 1] - 2 * STRIDE
        )
        sizes = np.where(terms.counts[row] > 2 * STRIDE, 2 * STRIDE, 0)
        parts = hashes[concat_ranges(self.part_starts, sizes)]
        self.part_index = TermIndex(
            parts, sizes, space.idf, criteria.coverage, criteria.min_terms
        )
        self.part = lru_cache(4096)(self._describe_part)

    def run(self, batches: Batches) -> Batches:
        """The leaks of each batch."""
        for batch in batches:
            passages, best = Passages.of(batch["text"]), {}
            for row, item, found in self._leaks(passages):
                best[row, item] = max(best.get((row, item), ()), found)
            if best:
                (rows, items), (lcs, answer, start, end, cosine) = zip(*best), zip(
                    *best.values()
                )
                keys = {
                    name: batch[name].take(list(rows))
                    for name in ("doc_id", "text_hash")
                }
                evidence = {
                    "start": start,
                    "end": end,
                    "cosine": cosine,
                    "lcs_share": lcs,
                    "answer_share": answer,
                }
                yield pa.record_batch(
                    keys | {"item_id": self.item_ids.take(list(items))} | evidence
                )

    def _leaks(self, passages: Passages) -> Iterator[tuple[int, int, tuple]]:
        """The text, the item and the evidence of every occurrence. One may be found several times."""
        vectors = self.space.embed(passages)
        stretches = list(self.term_index.search(passages))
        pairs = np.unique(
            np.array([row << 32 | item for row, item, _ in stretches], np.int64)
        )
        for row, item, start, cosine in self._candidates(passages, vectors, pairs):
            if found := self._check(passages, row, self.item(item), start):
                yield row, item, (*found, cosine)
        for row, item, start in stretches:
            found = self._check(passages, row, self.item(item), start)
            if found and found[0] >= self.criteria.min_terms / self.item(item).length:
                yield row, item, (
                    *found,
                    self._cosine(passages, vectors, row, item, start),
                )
        for row, item, begin, end in self.run_index.search(passages):
            cosine = self._cosine(
                passages, vectors, row, item, begin - passages.terms.bounds[row]
            )
            yield row, item, (
                *_score_match(passages, row, self.item(item), begin, end),
                cosine,
            )
        for row, part, start in self.part_index.search(passages):
            if found := self._check_part(passages, row, part, start):
                item = int(self.items.row[part])
                yield row, item, (
                    *found,
                    self._cosine(passages, vectors, row, item, start),
                )

    def _cosine(
        self, passages: Passages, vectors: np.ndarray, row: int, item: int, start: int
    ) -> float:
        """The greatest cosine of the text's passage at that term with a passage of the item."""
        first, last = np.searchsorted(passages.row, [row, row + 1])
        vector = vectors[min(first + start // STRIDE, last - 1)]
        own = self.vectors[slice(*np.searchsorted(self.items.row, [item, item + 1]))]
        lengths = np.linalg.norm(own, axis=1) * np.linalg.norm(vector)
        return float(np.max(own @ vector / np.where(lengths > 0, lengths, 1)))

    def _candidates(
        self, passages: Passages, vectors: np.ndarray, pairs: np.ndarray
    ) -> Iterator[tuple]:
        """The text, the item, the term at which the item would start there, and the cosine.

        Only the ``pairs`` of text and item share enough terms to pass the checks, so no others are listed.
        """
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for first in range(0, len(self.probes), _PROBES_PER_BATCH):
            some = slice(first, first + _PROBES_PER_BATCH)
            reach = vectors @ self.directions[some].T
            strong = np.flatnonzero(
                reach >= self.criteria.strength * self.lengths[some]
            )
            passage, probe = np.divmod(strong, reach.shape[1])
            cosine = reach[passage, probe] / lengths[passage]
            near = cosine >= self.criteria.cosine
            near &= (
                find(
                    pairs,
                    passages.row[passage] << 32
                    | self.items.row[self.probes[some]][probe],
                )
                >= 0
            )
            passage, probe = passage[near], self.probes[some][probe[near]]
            start = passages.start[passage] - self.items.start[probe]
            yield from zip(
                *(
                    v.tolist()
                    for v in (
                        passages.row[passage],
                        self.items.row[probe],
                        start,
                        cosine[near],
                    )
                )
            )

    def _check(
        self, passages: Passages, row: int, item: _BenchmarkItem, expected_start: int
    ) -> tuple | None:
        """The evidence of a leak of the whole item near the expected start, if there is one."""
        if not (span := self._best_stretch(passages, row, item, expected_start)):
            return None
        found = _score_match(passages, row, item, *span)
        criteria = self.criteria
        lcs, answer = found[:2]
        if lcs >= criteria.quoted:
            return found
        is_paraphrase = lcs >= criteria.paraphrased and answer >= criteria.answer
        return (
            found
            if is_paraphrase
            and not self._may_be_chance(item, passages.hashes[slice(*span)])
            else None
        )

    def _may_be_chance(self, item: _BenchmarkItem, stretch: np.ndarray) -> bool:
        """Whether unrelated text may share as much with the item. An IDF is minus the log of a term's probability."""
        shared = np.fromiter(item.weights.keys() & stretch.tolist(), stretch.dtype)
        probability = math.exp(
            -self.space.idf[hash_to_feature(shared)].sum(dtype=float)
        )
        return (
            probability > self.criteria.chance
            and probability * self.space.comparisons > 1
        )

    def _check_part(
        self, passages: Passages, row: int, number: int, expected_start: int
    ) -> tuple | None:
        """The evidence of a quote of one passage of an item near the expected start, if there is one."""
        part = self.part(number)
        if not (span := self._best_stretch(passages, row, part, expected_start)):
            return None
        lcs = lcs_length(
            part.places, part.length, passages.hashes[slice(*span)].tolist()
        )
        if lcs < self.criteria.run or lcs / part.length < self.criteria.quoted:
            return None
        return _score_match(
            passages, row, self.item(int(self.items.row[number])), *span
        )

    def _best_stretch(
        self, passages: Passages, row: int, item: _BenchmarkItem, expected_start: int
    ) -> tuple[int, int] | None:
        """The range of terms near the expected start that gathers most of the item's weight, if it holds enough."""
        first, last = passages.terms.bounds[row : row + 2].tolist()
        slack = 2 * STRIDE + item.length
        begin = first + max(expected_start - slack, 0)
        around = passages.hashes[
            begin : min(first + expected_start + item.length + slack, last)
        ].tolist()
        if _weighted_overlap(item.weights, around) < self.criteria.coverage:
            return None

        width = min(max_paraphrase_length(item.length), len(around))
        gathered = np.cumsum([0, *(item.weights.get(term, 0) for term in around)])
        offset = int(np.argmax(gathered[width:] - gathered[:-width]))
        held = _weighted_overlap(item.weights, around[offset : offset + width])
        return (
            (begin + offset, begin + offset + width)
            if held and held >= self.criteria.coverage
            else None
        )

    def _describe(self, number: int) -> _BenchmarkItem:
        terms = self.items.hashes[slice(*self.items.terms.bounds[number : number + 2])]
        answer = self.answer_hashes[slice(*self.answers.bounds[number : number + 2])]
        answer = answer if len(answer) else terms[len(terms) * 3 // 4 :]
        return _BenchmarkItem(
            len(terms),
            _position_bitmasks(terms),
            self._weigh(terms),
            self._weigh(answer),
        )

    def _describe_part(self, number: int) -> _BenchmarkItem:
        terms = self.items.hashes[self.part_starts[number] :][: 2 * STRIDE]
        return _BenchmarkItem(
            len(terms), _position_bitmasks(terms), self._weigh(terms), {}
        )

    def _weigh(self, terms: np.ndarray) -> dict[int, float]:
        distinct = np.unique(terms)
        idf = self.space.idf[hash_to_feature(distinct)].astype(float)
        return dict(zip(distinct.tolist(), (idf / idf.sum()).tolist()))


def _score_match(
    passages: Passages, row: int, item: _BenchmarkItem, begin: int, end: int
) -> tuple:
    """The LCS share, the answer share and the byte range of what a range of terms holds of the item."""
    terms = passages.terms
    stretch = passages.hashes[begin:end].tolist()
    lcs = lcs_length(item.places, item.length, stretch) / item.length
    answer_end = min(end + STRIDE + 2 * len(item.answer_weights), terms.bounds[row + 1])
    answer = _weighted_overlap(
        item.answer_weights, passages.hashes[begin:answer_end].tolist()
    )
    shared = [
        begin + place for place, term in enumerate(stretch) if term in item.places
    ]
    return (
        lcs,
        answer,
        terms.starts[shared[0]] - terms.offsets[row],
        terms.ends[shared[-1]] - terms.offsets[row],
    )


def _position_bitmasks(terms: np.ndarray) -> dict[int, int]:
    places: dict[int, int] = {}
    for place, term in enumerate(terms.tolist()):
        places[term] = places.get(term, 0) | 1 << place
    return places


def _weighted_overlap(weights: dict[int, float], terms: Sequence[int]) -> float:
    return round(sum(map(weights.get, weights.keys() & terms)), 6)
