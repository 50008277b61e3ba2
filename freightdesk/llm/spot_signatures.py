"""Document fingerprints from spot signatures, with DataFrame functions only.

Common words (articles, prepositions) are spread evenly over running text and rare in menus
and lists. Each one anchors a signature: the chain of content words that follows it. The set
of a text's signatures is its fingerprint. It changes only where the text does, and an
inserted or moved paragraph leaves the other signatures alone.

Two fingerprints are compared by the Jaccard similarity of their signatures. Sizes alone rule
out most pairs: sets of a and b signatures (a <= b) are at most a / b alike. The join below
therefore deals signatures out by size class, and compares only within reach of a class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: The most common words of English, German, French and Spanish, in lower case.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "dans", "de", "du", "et", "la", "le", "les", "par", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "en", "las", "lo", "los", "no", "para", "por", "se", "su", "y",
)
#: Content words in a chain, at most.
CHAIN = 3
#: Ranges of ids for each shuffle partition: enough for tasks of about equal size.
_RANGES_PER_TASK = 8
#: Under every number that orders texts.
_LOWEST = -(10**20) + 1
_LETTERS = r"[\p{L}\p{N}]"


def _pattern(anchors: tuple[str, ...], chain: int) -> str:
    """An anchor (group 1) and the run of up to ``chain`` content words after it."""
    anchor = f"(?:{'|'.join(sorted(anchors, key=len, reverse=True))})(?!{_LETTERS})"
    content = rf"[^\p{{L}}\p{{N}}]++(?!{anchor}){_LETTERS}++"
    return rf"(?<!{_LETTERS})({anchor}(?:{content}){{1,{chain}}})"


def signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted set of 64-bit signatures of a text.

    Letter case and punctuation don't count. A text without any chain, an empty one too, has
    one signature: that of the whole text. A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    chains = F.regexp_extract_all(F.lower(text), F.lit(_pattern(anchors, chain)), F.lit(1))
    hashed = F.transform(chains, lambda c: F.xxhash64(F.regexp_replace(c, r"[^\p{L}\p{N}]+", " ")))
    return F.when(F.size(chains) > 0, F.array_sort(F.array_distinct(hashed))).otherwise(
        F.array(F.xxhash64(text, F.lit("whole"))))


def fingerprint(found: Column) -> Column:
    """Signatures as text: 16 hexadecimal digits each, in ascending order."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 if their sizes keep it under ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(small < large * least, 0.0).otherwise(both / (F.size(a) + F.size(b) - both))


def _order(doc_id: Column, text: Column) -> Column:
    """A number whose descending order is that of the texts: rows without an id come last.

    They are ordered by a hash of the text, so that many of them spread over ranges too.
    """
    nameless = F.lit(-(2**63)).cast("decimal(20,0)") - 1 - F.shiftrightunsigned(F.xxhash64(text), 1)
    return F.coalesce(doc_id.cast("long").cast("decimal(20,0)"), nameless).cast("decimal(20,0)")


def _range_of(key: Column, ends: list) -> tuple[Column, Column]:
    """The number of a key's range, from 1, and whether the range ends at the key.

    ``ends`` are in ascending order; what is over the last one is a range too. The range is found
    by binary search.
    """
    bounds = [_LOWEST, *ends]
    listed = F.split(F.lit(",".join(str(int(b)) for b in bounds)), ",").cast("array<decimal(20,0)>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(listed, at + step - 1) < key, at + step).otherwise(at))
    return own, F.get(listed, own) == key


def with_next(docs: DataFrame, found: Column | None = None, ranges: int | None = None) -> DataFrame:
    """(doc_id, text, next_text): each text with the one that follows in descending doc_id.

    The last is followed by the first. Ids are cut into ranges, whose number follows that of the
    shuffle partitions unless ``ranges`` gives it. A range ends at an id of the table, and the row there goes to the
    next range too, so each range knows what follows its last row and texts are shuffled once.
    Among equal ids the text decides the order; rows without an id come last, in the order of a
    hash. ``found``, computed once per text, is returned as ``found`` and ``next_found``.
    """
    ranges = ranges or _RANGES_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", _order(F.col("doc_id"), F.col("text")))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    about = docs.select(F.percentile_approx("key", shares, 10 * max(ranges, 100))).first()[0] or []
    # The quantiles are approximate numbers; the largest id of each range is an id of the table.
    tops = (docs.select("key", _range_of(F.col("key"), sorted(set(about)))[0].alias("range"))
            .groupBy("range").agg(F.max("key")))
    *ends, top = sorted(r[1] for r in tops.collect()) or [0]
    own, at_end = _range_of(F.col("key"), ends)
    spread = F.explode(F.filter(F.array(
        F.struct(own.alias("range"), F.lit(0).alias("tail")),
        F.struct(F.when(at_end, own + 1).alias("range"), F.lit(1).alias("tail")),
        F.struct(F.when(F.col("key") == top, 1).alias("range"), F.lit(2).alias("tail"))), lambda s: s.range.isNotNull()))
    rows = (docs.select("doc_id", "text", "key", spread.alias("at")).select("doc_id", "text", "key", "at.*")
            .repartition("range").sortWithinPartitions("range", "tail", F.desc("key"), "text"))
    order = Window.partitionBy("range").orderBy("tail", F.desc("key"), "text")
    following = {"text": "next_text"}
    if found is not None:
        rows, following = rows.withColumn("found", found), {**following, "found": "next_found"}
    return (rows.withColumns({name: F.lead(c).over(order) for c, name in following.items()}).where("tail = 0")
            .select("doc_id", *following, *following.values()))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Pairs of fingerprints that are at least ``least`` alike, and which rows have each.

    The second table has (doc_id, representative) for every row of ``docs``: the smallest doc_id
    with an equal fingerprint, which is null if none of them has an id. The first has
    (doc_a, doc_b, likeness) for different fingerprints, named by their representatives. So
    thousands of exact copies cost a row each, and are compared with others once. Only the first
    signatures of a set open a comparison, within reach of its size class.
    """
    found = signatures(F.col("text"))
    rows = cut_lineage(docs.select("doc_id", found.alias("found"))
                       .withColumn("digest", F.sha2(fingerprint(F.col("found")), 256)), "signatures")
    sets = rows.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    # The key is computed anew on both sides, so that a join on a hot digest can be split.
    key = F.concat("digest", F.lit("|")).alias("key")
    members = rows.select("doc_id", key).join(sets.select("representative", key), "key").drop("key")
    sets = (rows.where("doc_id is not null").groupBy("digest")
            .agg(F.min_by("found", "doc_id").alias("found"), F.min("doc_id").alias("doc_id")))
    near = least - 1e-9  # no pair is lost to rounding
    band = F.floor(F.log(F.size("found").cast("double")) / F.log(F.lit(1 / near)))
    first = F.size("found") - F.ceil(F.size("found") * near).cast("int") + 1
    keyed = sets.withColumn("band", band).withColumn("key", F.explode(F.slice("found", 1, first)))
    a = keyed.withColumn("band", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1))).alias("a")
    pairs = (a.join(keyed.alias("b"), ["band", "key"]).where("a.doc_id < b.doc_id")
             .select(F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b"),
                     likeness(F.col("a.found"), F.col("b.found"), near).alias("likeness")))
    return pairs.where(F.col("likeness") >= least).distinct(), members
