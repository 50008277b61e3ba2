"""Days and periods meet in exactly one block. All dates are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from freightdesk.operators import rates
from freightdesk.operators.periods import TOP, day_blocks, period_blocks


def test_a_day_finds_the_periods_that_hold_it(spark):
    r = random.Random(3)
    epoch = dt.date(1970, 1, 1)
    day = lambda n: epoch + dt.timedelta(n)
    periods = [(a, a + r.choice((-3, 0, 1, 6, 90, 365, 1 << TOP, 5000))) for a in
               (r.randrange(-3000, 3000) for _ in range(300))]
    periods += [(-25567, 47846), (-719162, 2932896), (-1, 0), (0, 0), (-1, -1)]
    days = [r.randrange(-3500, 9000) for _ in range(200)] + [-719162, 2932896, -1, 0]
    p = spark.createDataFrame([(i, day(a), day(b)) for i, (a, b) in enumerate(periods)], "id int, a date, b date")
    d = spark.createDataFrame([(n, day(n)) for n in set(days)], "n int, day date")
    cut = p.select("id", "a", "b", period_blocks(F.col("a"), F.col("b")).alias("blocks"))
    found = (cut.select("id", F.explode("blocks").alias("block"))
             .join(d.select("n", F.explode(day_blocks(F.col("day"))).alias("block")), "block").select("id", "n").collect())
    assert sorted(map(tuple, found)) == sorted((i, n) for i, (a, b) in enumerate(periods) for n in set(days) if a <= n <= b)
    # A period of a year or two has few blocks.
    assert cut.where("datediff(b, a) between 0 and 800").select(F.max(F.size("blocks"))).first()[0] <= 2 * TOP


def test_overlaps_equal_those_of_all_pairs(spark):
    r = random.Random(5)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = []
    for i in range(400):
        a = r.randrange(0, 400)
        rows.append((f"w{i % 3}", 0, i, r.choice(("MSK", "Maersk Line", None)), r.choice("PQ"), "D",
                     day(a), day(a + r.choice((-5, 0, 3, 20, 30000)))))
    got = rates.rate_card_overlaps(spark.createDataFrame(
        rows, "workbook string, sheet_idx int, row_no int, carrier string, pol string, pod string, effective date, "
              "expiry date"))
    # Both names have the same carrier code.
    named = [x for x in rows if x[3] and x[6] <= x[7]]
    want = []
    for x in named:
        others = [y for y in named if y is not x and y[4] == x[4] and max(x[6], y[6]) <= min(x[7], y[7])]
        if others:
            want.append((*x[:3], len(others), min(y[:3] for y in others) < x[:3]))
    assert sorted(map(tuple, got.collect())) == sorted(want)
