"""Similarity join on word n-grams: which texts share most of their shingles.

A text's set holds its distinct runs of ``width`` words. Two texts link when the Jaccard
similarity of their sets reaches a threshold. The join is size-aware:

* **Small sets** enumerate their subsets of the sizes that a linked pair must share. Two
  linked small sets always have such a subset in common.
* **Large sets** would have too many subsets. Their shingles are dealt into a few more
  segments than a linked pair can differ in, so the pair agrees on a whole segment. The
  contents of the segments are the keys of inverted lists. A segment holds several shingles,
  so texts that only share a licence line or a quoted passage rarely meet in a list.
* The boundary is the largest size for which enumerating subsets makes no more rows than
  looking up and scanning lists would cost.

Sharing a subset or a list makes texts *candidates*. Each list only ties its members to its
smallest one, so a list of n texts costs n rows, never n^2 pairs. The resulting candidate
families are then compared in full by scanning the inverted lists of their shingles, in
blocks of bounded size. Equal sets are one node from the start, so thousands of exact
copies cost one row each.

Below ``SEGMENTS_FROM`` percent a pair may differ in so many shingles that segments would hold
too few to tell texts apart. From there on the join is exact; below, the
lists of large sets are keyed by drawn subsets: each of
``DRAWS`` keys takes ``DRAWN`` of the set's ``MINIMA`` minima under random orders. By the binomial
sum over the minima that agree, a pair at exactly 80 percent then has no key in common with a
chance of 1.2e-7 (1 in 8 million), a pair at 85 percent with 1.7e-10.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import components
from ..session import cut_lineage
from .words import in_small_batches, lower_ascii, mix, shingles, span_hashes, text_slices, word_spans

#: Shingles of one block of texts compared at a time (8 bytes each).
BLOCK_SHINGLES = 2_000_000
#: Size classes grow by this factor; both sets of a pair use the segments of the larger's class.
CLASS_GROWTH = 1.3
#: One spare segment for so many differences.
SPARE_SEGMENTS = 8
SEGMENTS_FROM = 88
MINIMA, DRAWN, DRAWS = 128, 6, 108
_random = np.random.default_rng(977)
_ORDERS = _random.integers(1, 2**63, MINIMA, dtype=np.uint64) * 2 + 1
_SUBSETS = np.stack([_random.choice(MINIMA, DRAWN, replace=False) for _ in range(DRAWS)])


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The smallest size of each size class."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS_GROWTH)))
    return np.array(starts)


class Threshold:
    """Jaccard of ``percent`` in whole numbers, so that no pair is lost to rounding."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("the similarity must be 50 to 100 percent")
        self.percent = percent

    def linked(self, both, a, b):
        return 100 * both >= self.percent * (a + b - both)

    def partners(self, n: int) -> range:
        """Sizes of the sets that a set of n can link with."""
        return range(-(-n * self.percent // 100), n * 100 // self.percent + 1)

    def differences(self, n: int) -> int:
        """Most shingles that only one of two linked sets has, if neither is larger than n."""
        return 2 * n * (100 - self.percent) // (100 + self.percent)

    def shared(self, a: int, b: int) -> int:
        """Fewest shingles that linked sets of sizes a and b have in common."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def subset_sizes(self, n: int, most: int) -> list[int]:
        """Subset sizes that meet every linked but different partner of up to ``most``."""
        sizes = {self.shared(n, b) for b in self.partners(n) if b <= most}
        return sorted(c for c in sizes if c < n or any(self.shared(n, b) == n for b in
                                                       self.partners(n) if n < b <= most))

    def boundary(self) -> int:
        """Largest size for which subsets cost no more rows than lists: the keys, and n to scan."""
        n = 1
        while sum(comb(n + 1, c) for c in self.subset_sizes(n + 1, n + 1)) \
                <= n + 1 + self.differences(n + 1) + 1 and n < 60:
            n += 1
        return n


@lru_cache(maxsize=512)
def _left_out(n: int, k: int) -> np.ndarray:
    """Indices of the shingles missing from each subset of k of n."""
    return np.array(list(combinations(range(n), n - k)), np.int64).reshape(comb(n, k), n - k)


def text_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text; a null or blank text has none."""
    for _, _, data, bounds in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, text = word_spans(data, bounds)
        hashes = span_hashes(data, starts, ends)
        cuts = np.searchsorted(text, np.arange(len(bounds)))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield shingles(hashes[a:b], width)


def set_id(found: np.ndarray) -> int:
    """One number for a set: equal sets have equal ids. Sets without shingles are 0."""
    if not len(found):
        return 0
    spread = mix(found + np.uint64(0x5851F42D4C957F2D))
    both = np.array([spread.sum(), np.bitwise_xor.reduce(spread * np.uint64(len(found) * 2 + 1))])
    return int(mix(mix(both[:1]) + both[1:]).view(np.int64)[0]) or 1


def segment_keys(found: np.ndarray, rule: Threshold) -> Iterator[np.ndarray]:
    """A key for the content of each segment, in every size class that a partner may be in.

    There are more segments than differences by one and some spare ones, so linked sets agree on
    one more than the spare ones. Each set leaves out as many of its smallest segments as there are
    spare ones, or fewer if sizes tie. The largest segment that a pair agrees on is then left out by
    neither. Segments of one or two shingles would tie texts that have a phrase in common, and
    with enough long texts such ties join nearly all of them into one family.
    """
    n, starts = len(found), _classes()
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(found), out=sums[1:])
    for k in range(int(np.searchsorted(starts, n, "right")) - 1,
                   int(np.searchsorted(starts, rule.partners(n).stop - 1, "right"))):
        most = rule.differences(int(starts[k + 1]) - 1)
        if not most:
            continue  # only equal sets link
        spare = most // SPARE_SEGMENTS + 1
        parts = np.arange(most + 1 + spare, dtype=np.uint64)
        cuts = np.append(np.searchsorted(found, parts * np.uint64(2**64 // len(parts))), n)
        sizes = np.diff(cuts)
        keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(parts + np.uint64(k << 32)))
        yield keys[sizes >= np.partition(sizes, spare)[spare]]


def drawn_keys(found: np.ndarray) -> np.ndarray:
    """A key for each drawn subset of the set's minima."""
    spread = mix(found)
    minima = np.array([(spread * order).min() for order in _ORDERS])
    keys = np.arange(DRAWS, dtype=np.uint64)
    for column in _SUBSETS.T:
        keys = mix(keys + minima[column])
    return keys


def candidate_keys(found: np.ndarray, rule: Threshold, most: int) -> np.ndarray:
    """Keys of which any linked, different set has at least one in common with this set."""
    n, keys = len(found), [found[:0]]
    if n and n <= most:
        spread = mix(found)
        for c in rule.subset_sizes(n, most):
            rest = spread.sum() - spread[_left_out(n, c)].sum(axis=1, dtype=np.uint64)
            keys.append(mix(rest + np.uint64(c)))
    if n and rule.partners(n).stop - 1 > most:
        keys += segment_keys(found, rule) if rule.percent >= SEGMENTS_FROM else [drawn_keys(found)]
    return np.concatenate(keys)


def shingle_sets(docs: DataFrame, width: int, rule: Threshold) -> DataFrame:
    """(doc_id, row_key, set_id, n_shingles, keys) per text."""
    most = rule.boundary()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, keys = [], [], []
            for found in text_sets(batch.column("text"), width):
                ids.append(set_id(found))
                sizes.append(len(found))
                keys.append(candidate_keys(found, rule, most))
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            bounds = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                "set_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                "keys": pa.ListArray.from_arrays(bounds, flat)})

    return in_small_batches(docs).mapInArrow(
        describe, "doc_id long, row_key long, set_id long, n_shingles long, keys array<long>")


def _star(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest id, and (id, smallest id) for the other ids."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    least = ids[first][np.cumsum(first) - 1] if len(keys) else ids
    other = ids != least
    return keys[first], ids[first], ids[other], least[other]


def candidate_links(sets: DataFrame) -> DataFrame:
    """(u, v): sets tied to the smallest set of a list they are in.

    Texts that lie together are tied before the shuffle, so a key that a third of all
    texts have arrives as one row per batch of texts.
    """
    def tie_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            ids = np.repeat(batch.column("set_id").to_numpy(), lists.value_lengths().to_numpy())
            keys, least, u, v = _star(lists.flatten().to_numpy(), ids)
            ties = np.unique(np.stack((u, v)), axis=1) if len(u) else np.zeros((2, 0), np.int64)
            yield pa.record_batch({
                "key": np.concatenate((keys, ties[0])), "u": np.concatenate((least, ties[0])),
                "v": pa.array(np.concatenate((least, ties[1])),
                              mask=np.arange(len(keys) + ties.shape[1]) < len(keys))})

    def tie_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("u", pa.int64()),
                                                          ("v", pa.int64())]))
        tied = table.column("v").is_valid()
        rest = table.filter(pa.compute.invert(tied))
        _, _, u, v = _star(rest.column("key").to_numpy(), rest.column("u").to_numpy())
        done = table.filter(tied)
        yield pa.record_batch({"u": np.concatenate((u, done.column("u").to_numpy())),
                               "v": np.concatenate((v, done.column("v").to_numpy()))})

    return (sets.where(F.size("keys") > 0).select("set_id", "keys")
            .mapInArrow(tie_batch, "key long, u long, v long")
            .repartition("key").mapInArrow(tie_rest, "u long, v long"))


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one run after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def link_sets(sets: list[np.ndarray], rule: Threshold) -> np.ndarray:
    """For each set the index of the first set of its component, by scanning inverted lists.

    The lists hold the rarest shingles of each set: two linked sets differ in so few that they
    share one of these. Groups grow from their first set, and what has joined a group leaves the
    lists, so a group of near copies is found in one scan and its other members scan next to nothing.
    """
    label, sizes = np.arange(len(sets)), np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return label
    owner = np.repeat(label, sizes)
    _, inverse, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(often), np.int64)
    rarity[np.argsort(often, kind="stable")] = np.arange(len(often))
    shingle = rarity[inverse]
    shingle = shingle[np.lexsort((shingle, owner))]
    heads = np.cumsum(sizes) - sizes
    rarest = sizes + (-sizes * rule.percent // 100) + 1  # the smallest partner lies within the set
    listed = np.flatnonzero(np.arange(len(owner)) - heads[owner] < rarest[owner])
    listed = listed[np.argsort(shingle[listed], kind="stable")]
    members, keys = owner[listed], shingle[listed]
    starts = np.searchsorted(keys, np.arange(len(often) + 1))
    alone, mine, gone = np.ones(len(sets), bool), np.zeros(len(often), bool), 0
    for first in range(len(sets)):
        if not alone[first]:
            continue
        group, alone[first], gone = [first], False, gone + rarest[first]
        for x in group:
            own = shingle[heads[x]:heads[x] + sizes[x]]
            found = np.unique(members[_runs(starts[own[:rarest[x]]], starts[own[:rarest[x]] + 1])])
            found = found[alone[found] & (100 * np.minimum(sizes[found], sizes[x])
                                          >= rule.percent * np.maximum(sizes[found], sizes[x]))]
            if len(found):
                mine[own] = True
                shared = mine[shingle[_runs(heads[found], heads[found] + sizes[found])]]
                both = np.add.reduceat(shared, np.cumsum(sizes[found]) - sizes[found], dtype=np.int64)
                mine[own] = False
                found = found[rule.linked(both, sizes[x], sizes[found])]
                label[found], alone[found], gone = first, False, gone + rarest[found].sum()
                group += found.tolist()
            if 2 * gone > len(members):
                left = alone[members]
                members, keys, gone = members[left], keys[left], 0
                starts = np.searchsorted(keys, np.arange(len(often) + 1))
    return label


def exact_links(docs: DataFrame, sets: DataFrame, families: DataFrame, width: int,
                rule: Threshold) -> DataFrame:
    """(u, v): a spanning set of the true links within each candidate family.

    One text stands for each set. A family with more shingles than a block may hold is cut
    into blocks, and its first set goes to every block. What links lead to from there is one
    group already. Only the family's other sets, if any, then meet all of its blocks.
    """
    one = (sets.where("n_shingles > 0").groupBy("set_id")
           .agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n")))
    members = one.join(families.select(F.col("node").alias("set_id"), "root"), "set_id")
    members = cut_lineage(members, "members")

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias(name))

    def each(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    def compare(table: pa.Table) -> pa.Table:
        wanted, sets_of = table.column("set_id").to_numpy(), {}
        for i, found in enumerate(text_sets(table.column("text").combine_chunks(), width)):
            if set_id(found) == wanted[i]:  # rows that share a document id hold other texts
                sets_of[int(wanted[i])] = found
        ids = np.array(sorted(sets_of), np.int64)
        label = link_sets([sets_of[i] for i in ids.tolist()], rule)
        tied = label != np.arange(len(ids))
        return pa.table({"u": ids[tied], "v": ids[label[tied]]})

    def links(placed: DataFrame) -> DataFrame:
        # Members grow with the corpus, so they are never broadcast.
        placed = placed.select("root", "set_id", "row_key", "block", "part")
        return (texts.join(placed.hint("merge"), "row_key")
                .groupBy("root", "block", "part").applyInArrow(compare, "u long, v long"))

    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    blocks = members.join(parts(members, "blocks"), "root").withColumn("own", own)
    large = blocks.where("blocks > 1")
    texts, once = docs.select("row_key", "text"), large.isEmpty()
    if not once:  # members are compared twice, but the whole corpus is shuffled only here
        texts = cut_lineage(texts.join(members.select("row_key").hint("merge"), "row_key", "left_semi"),
                            "member-texts")
    # A family is named by its smallest set, which is therefore the first one of each block.
    within = F.when(F.col("set_id") == F.col("root"), each("blocks")).otherwise(F.array("own"))
    found = links(blocks.withColumn("block", F.explode(within)).withColumn("part", F.lit(0)))
    if once:
        return found
    found = cut_lineage(found, "links")
    rest = (large.where("set_id != root")
            .join(found.select(F.col("u").alias("set_id"), F.col("v").alias("root")), ["set_id", "root"], "left_anti"))
    rest = cut_lineage(rest, "other-members")
    counted = parts(rest, "parts")
    again = (rest.join(counted, "root").withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("parts")))
             .withColumn("block", F.explode(each("blocks"))))
    everyone = (large.join(counted, "root").withColumn("part", F.explode(each("parts")))
                .withColumn("block", F.col("own")))
    return found.unionByName(links(again.unionByName(everyone, allowMissingColumns=True)))


def linked_sets(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The shingle set of every row of ``docs`` (doc_id, text, row_key), and (set_id, least, root).

    ``root`` is one set of the group that links lead to, ``least`` the smallest doc_id with the
    set. Rows may share a ``row_key``. Sets without shingles are in no group.
    """
    rule = Threshold(percent)
    sets = cut_lineage(shingle_sets(docs, width, rule), "shingle-sets")
    families = components(candidate_links(sets))
    links = components(exact_links(docs, sets, families, width, rule))
    least = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    roots = least.join(links.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    return sets, cut_lineage(roots.select("set_id", "least", F.coalesce("root", "set_id").alias("root")),
                             "set-roots")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own included.
    Other columns are ignored. Null and blank texts have no shingles and link with nothing:
    their component is their own doc_id. Rows with equal texts share a component even if
    their doc_id is null or repeated; a component whose ids are all null has a null id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"))
    sets, roots = linked_sets(docs, width, percent)
    lowest = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = cut_lineage(roots.join(lowest, "root").select("set_id", "component_id"), "set-components")
    blank = sets.where("n_shingles = 0").select("doc_id", "n_shingles",
                                                F.col("doc_id").alias("component_id"))
    return (sets.where("n_shingles > 0").join(of_set, "set_id")
            .select("doc_id", "n_shingles", "component_id").unionByName(blank))


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest doc_id.

    Groups are made of rows, not ids: rows that share a doc_id but hold unrelated texts all stay,
    and a group without any doc_id keeps one row. Null and blank texts are copies of nothing.
    """
    row_key = F.xxhash64(F.col("doc_id").cast("long"), "text")
    sets, roots = linked_sets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                          row_key.alias("row_key")), width, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = (sets.where("n_shingles > 0").groupBy("set_id").agg(first).join(roots, "set_id")
            .groupBy("root").agg(F.min("first").alias("first")).select("first.row_key"))
    filled = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(filled).select(F.struct("*").alias("row"), row_key.alias("row_key"))
    return (rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
            .unionByName(docs.where(~filled)))
