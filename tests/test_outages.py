"""Outages from a stream that stops and restarts, with late, repeated and ignored readings, against the rows at rest."""

import datetime as dt
import random

from tests.helpers import multiset, ts
from waterline.session import work_path
from waterline.streaming.outages import OutageStream

SCHEMA = {"A": "meter_id string, reading_datetime timestamp_ntz, ingest_watermark string",
          "B": "meter_id string, read_date_time timestamp_ntz, ingest_watermark string"}
HOUR, AS_OF = dt.timedelta(hours=1), ts("2024-03-01 00:00")


def expected(rows):
    out, meters = [], {}
    for feed, meter, read, arrived in rows:
        if read and arrived and dt.timedelta(0) <= arrived - read <= dt.timedelta(days=14):
            meters.setdefault((feed, meter), set()).add(read)
    for key, times in meters.items():
        times = sorted(times)
        for last, back in zip(times, [*times[1:], None]):
            silent = (back or AS_OF) - last
            if silent >= 3 * HOUR:
                out.append((*key, last, back, silent // HOUR))
    return multiset(out)


def test_a_restarted_stream_equals_the_rows_at_rest(spark):
    rng, rows = random.Random(9), []
    for feed, meter in (("A", "m1"), ("A", "m2"), ("B", "m1"), ("B", "silent")):
        read = ts("2024-01-01 00:00")
        while read < (AS_OF if meter != "silent" else ts("2024-02-10 00:00")):
            late = rng.choice([dt.timedelta(minutes=5)] * 8 + [HOUR * rng.randint(1, 400)])
            rows += [(feed, meter, read, read + late)] * rng.choice([1, 1, 1, 2])
            read += HOUR * rng.choice([1] * 30 + [2, 3, 4, 50])
    rows += [("A", "m1", None, ts("2024-01-05 00:00")), ("A", "m2", ts("2024-01-09 00:30"), None), ("B", "m1", ts("2024-02-09 00:00"), ts("2024-02-08 00:00"))]
    rows.sort(key=lambda r: r[3] or ts("2024-01-10 00:00"))
    root = work_path(spark, "outages-test")
    for k in range(0, len(rows), len(rows) // 4):
        part = rows[k:k + len(rows) // 4]
        for feed in "AB":
            texts = [(m, r, a and a.strftime(rng.choice(["%Y-%m-%d %H:%M:%S.000", "%Y-%m-%dT%H:%M:%S.000Z"]))) for f, m, r, a in part if f == feed]
            spark.createDataFrame(texts, SCHEMA[feed]).write.mode("append").parquet(f"{root}/{feed}")
        job = OutageStream(spark, root)  # a new job each time goes on where the last one stopped
        job.start(*[spark.readStream.schema(SCHEMA[f]).parquet(f"{root}/{f}") for f in "AB"]).awaitTermination()
        found = job.outages(AS_OF)
        assert multiset(found.collect()) == expected(rows[:k + len(part)])
