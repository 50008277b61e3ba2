"""The booking estimate stays within its stated error where the sketch is used."""

from __future__ import annotations

import os

from freightdesk.plans import jobs
from freightdesk.statements import statement

from .compare import duck


def test_booking_estimate_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {(r[0], r[1]): (r[2], r[3])
             for r in duck(folder).execute(statement("approx_distinct_bookings")).fetchall()}
    got = {(r.carrier_code, r.month_key): (r.lines, r.bookings)
           for r in jobs.approx_distinct_bookings(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (lines, bookings) in got.items():
        want_lines, want = exact[k]
        assert lines == want_lines
        if want < 20:
            assert bookings == want, k
        else:
            assert abs(bookings - want) <= 0.05 * want, k
