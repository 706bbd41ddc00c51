"""Daily extraction with a lookback, against one run after another.  The rows are made up for the test."""

import datetime as dt
import random

from chronoledger.sources.lookback import NEVER, extract_with_lookback
from chronoledger.sources.publication import Store


def test_runs_take_each_row_once(spark, tmp_path):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1, 2)
    time = lambda days: start + dt.timedelta(hours=rng.randrange(-24, days * 24))
    rows = [(i, time(12), time(12)) for i in range(150)]
    rows += [(150, None, start), (151, start, None), (152, dt.datetime(2030, 1, 1), start), (153, start, start), (154, time(3), start + dt.timedelta(days=40))]
    # Nothing appears in the middle, so the mark stays for some days.
    rows = [r for r in rows if r[2] is None or not 4 <= (r[2] - start).days <= 6]

    want, mark = {}, NEVER
    for run in (start + dt.timedelta(days=d) for d in range(20)):
        new = [r for r in rows if r[0] not in want and None not in r and r[2] <= run and r[1] > mark - dt.timedelta(days=2)]
        want |= {i: (run, cursor <= mark) for i, cursor, _ in new}
        mark = run if new else mark

    source = spark.createDataFrame(rows, "id int, cursor timestamp_ntz, stored timestamp_ntz")
    result = lambda df: {r.id: (r.run_at, r.is_late) for r in df.collect()}
    run = lambda store, last: extract_with_lookback(source, store, "t", "cursor", "stored", str(start), str(start + dt.timedelta(days=last)), 2)
    once = run(Store(spark, str(tmp_path / "once")), 19)
    assert result(once) == want and once.count() == len(want) < len(rows) - 3
    several = Store(spark, str(tmp_path / "several"))
    run(several, 3), run(several, 8), run(several, 8)
    again = run(several, 19)
    assert result(again) == want and again.count() == len(want)
