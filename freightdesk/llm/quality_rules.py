"""Quality rules whose cutoffs carry a guarantee: they reject few good texts.

Each text gets plain measures (words, symbols, repeated lines and phrases). Two fixed rules
reject texts that are too short or mostly repeat themselves. The other rules compare a share
with a cutoff, and the cutoffs are learned per stratum from labelled texts: going from the
mildest cutoff to stricter ones, a cutoff is safe while the exact binomial (Clopper-Pearson)
upper bound on its rate of rejected good texts stays under the allowed rate. The first cutoff
that isn't safe ends the walk, so the walk needs no correction of its own; the error is split
evenly over all walks (Bonferroni), so all bounds hold at once. The rules that a stratum gets
share its allowed rate, so that all together reject no more good texts than that. A stratum is
judged by its own labelled texts only. Where they are too few to prove a cutoff safe, only the
fixed rules hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import in_small_batches, span_hashes, text_slices, windows, word_spans

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_caps",
            "n_letters", "n_marks")
#: Rules with learned cutoffs: a share of the text that is high in bad texts.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_caps", "n_letters"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
#: Cutoffs tried, as shares in hundredths, from mild to strict.
GRID = tuple(range(100, 0, -1))
#: Largest rate of good texts that a stratum's rules may reject, and the chance that any bound fails.
REJECTED, ERROR = 0.05, 0.05

_SYMBOL, _MARK, _CAPITAL, _LETTER = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_MARK[list(b"!?~^=_@+\\")] = True
_CAPITAL[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = True


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it comes more than once."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def measure(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES per text; a null text has none of anything."""
    rows = []
    for _, _, data, bounds in text_slices(texts):
        starts, ends, text = word_spans(data, bounds)
        hashes, n = span_hashes(data, starts, ends), len(bounds) - 1
        words = np.bincount(text, minlength=n)
        # All marks lie in words: white space is none of them.
        sums = [np.concatenate((np.zeros(1, np.int32), np.cumsum(mask, dtype=np.int32))) for mask in (
            (data & 0xC0) != 0x80, _SYMBOL[data], _CAPITAL[data], _LETTER[data], _MARK[data])]
        code_points = np.bincount(text, sums[0][ends] - sums[0][starts], n).astype(np.int64)
        symbols, caps, letters, marks = (s[bounds[1:]] - s[bounds[:-1]] for s in sums[1:])
        # Lines end at \n and at the end of the text; only those with a word count.
        breaks = np.unique(np.concatenate((np.flatnonzero(data == 0x0A) + 1, bounds)))
        filled = np.diff(np.searchsorted(starts, breaks)) > 0
        line_starts, line_ends = breaks[:-1][filled], breaks[1:][filled]
        line_ends = line_ends - (data[line_ends - 1] == 0x0A)
        lines = span_hashes(data, line_starts, line_ends)
        line_text = np.searchsorted(bounds, line_starts, "right") - 1
        cuts, line_cuts = np.cumsum([0, *words]), np.searchsorted(line_text, np.arange(n + 1))
        repeated, same_lines = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for i in range(n):
            mine = lines[line_cuts[i]:line_cuts[i + 1]]
            if len(mine) > 1:
                same_lines[i] = len(mine) - len(set(mine.tolist()))
            again = _repeats(windows(hashes[cuts[i]:cuts[i + 1]], 3)) if words[i] > 3 else np.zeros(1, bool)
            if again.any():
                covered = np.zeros(words[i], bool)
                for k in range(3):
                    covered[k:k + len(again)] |= again
                repeated[i] = covered.sum()
        rows.append(np.stack((words, code_points, symbols, same_lines, repeated, np.diff(line_cuts), caps,
                              letters, marks), axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, len(MEASURES)), np.int64)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``measures``; a column of that name is replaced."""
    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measures(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame(measure(pa.array(part, pa.large_string())), columns=list(MEASURES))

    return in_small_batches(docs).withColumn("measures", measures("text"))


def measured_table(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, stratum, measures) per row, written once: cutoffs and verdicts both read it."""
    return cut_lineage(with_measures(docs).select("doc_id", stratum, "measures"), "measures")


def base_failed() -> Column:
    """Too short, or more than half of the words lie in phrases that come again."""
    m = F.col("measures")
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def share(rule: str) -> Column:
    """The rule's share of a text in hundredths; 0 if there is nothing to take a share of."""
    part, whole = (F.col("measures")[name] for name in RULES[rule])
    return F.when(whole > 0, 100.0 * part / whole).otherwise(0.0)


def binomial_upper(rejected: int, n: int, error: float) -> float:
    """Exact upper bound on a rate after ``rejected`` of ``n``, wrong with chance ``error``."""
    if rejected >= n:
        return 1.0
    log_choose = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in range(rejected + 1)]
    low, high = rejected / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        below = sum(math.exp(c + k * math.log(p) + (n - k) * math.log1p(-p)) for k, c in enumerate(log_choose)) \
            if 0 < p < 1 else float(p <= 0)
        low, high = (p, high) if below > error else (low, p)
    return high


def safe_cutoff(good: dict[int, int], bad: dict[int, int], error: float, allowed: float = REJECTED) -> int | None:
    """The cutoff (hundredths) that rejects most bad texts among the safe ones, or None.

    ``good`` and ``bad`` count labelled texts by their share, rounded up to hundredths. Of
    cutoffs that do equally well, the middle one leaves room on both sides.
    """
    n_good, n_bad = sum(good.values()), sum(bad.values())
    best, chosen = 0.0, []
    for cutoff in GRID:
        lost = sum(n for share_, n in good.items() if share_ > cutoff)
        if not n_good or lost > allowed * n_good or binomial_upper(lost, n_good, error) > allowed:
            break
        gain = sum(n for share_, n in bad.items() if share_ > cutoff) / max(1, n_bad) - 10 * lost / n_good
        if gain > best:
            best, chosen = gain, []
        if gain == best and best > 0:
            chosen.append(cutoff)
    return chosen[len(chosen) // 2] if chosen else None


def safe_rules(good: dict[str, dict[int, int]], bad: dict[str, dict[int, int]], error: float) -> dict[str, int]:
    """Cutoffs of the rules that together reject most bad texts, and at most ``REJECTED`` of the good ones.

    ``good`` and ``bad`` have the counts of ``safe_cutoff`` for each rule. One rule may reject all that is
    allowed, two rules half of it each, and so on. ``error`` is shared by the walks of all these tries.
    """
    best, chosen = 0.0, {}
    for number in range(1, len(RULES) + 1):
        found = {}
        for rule in RULES:
            cutoff = safe_cutoff(good.get(rule, {}), bad.get(rule, {}), error / len(RULES) ** 2, REJECTED / number)
            if cutoff is not None:
                caught = sum(n for share_, n in bad[rule].items() if share_ > cutoff)
                found[rule] = (caught / sum(bad[rule].values()), cutoff)
        kept = sorted(found, key=found.get, reverse=True)[:number]
        if (gain := sum(found[rule][0] for rule in kept)) > best:
            best, chosen = gain, {rule: found[rule][1] for rule in kept}
    return chosen


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> dict[str, dict[str, int]]:
    """Cutoff of each rule per stratum, from all labelled texts that pass the fixed rules.

    ``measured`` has doc_id, measures and the stratum; ``labels`` has doc_id and quality (1 is
    good). The stratum "" holds texts without one. Rules without a safe cutoff are left out.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (measured.where(~base_failed()).join(marked, "doc_id")
            .select(F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), "quality",
                    F.explode(F.create_map(*[x for rule in RULES for x in (F.lit(rule), F.ceil(share(rule)))]))
                    .alias("rule", "share"))
            .groupBy("stratum", "quality", "rule", "share").count().collect())
    counts: dict[tuple[str, int], dict[str, dict[int, int]]] = {}
    for r in rows:
        counts.setdefault((r["stratum"], r["quality"]), {}).setdefault(r["rule"], {})[r["share"]] = r["count"]
    strata = sorted({name for name, _ in counts})
    return {name: safe_rules(counts.get((name, 1), {}), counts.get((name, 0), {}), ERROR / len(strata))
            for name in strata}


def passes(cutoffs: dict[str, dict[str, int]], stratum: str = "lang") -> Column:
    """Whether a measured text passes the fixed rules and its stratum's learned ones."""
    def within(name: str) -> Column:
        ok = F.lit(True)
        for rule, cutoff in cutoffs[name].items():
            ok = ok & (share(rule) <= cutoff)
        return ok

    learned, name_of = F.lit(True), F.coalesce(F.col(stratum), F.lit(""))
    for name in cutoffs:
        learned = F.when(name_of == name, within(name)).otherwise(learned)
    return ~base_failed() & learned


def rule_abiding(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the fixed and the learned rules, columns unchanged.

    A null text has no words and is rejected. Cutoffs are learned from the labelled rows of
    ``docs``, whatever was dropped before.
    """
    cutoffs = learn_cutoffs(measured_table(docs, stratum), labels, stratum)
    rows = with_measures(docs.select(F.struct("*").alias("row"), "text", stratum))
    return rows.where(passes(cutoffs, stratum)).select("row.*")
