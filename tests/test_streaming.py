import glob
import os
import tempfile

import pyarrow.parquet as pq

from tillcast.operators import demand as dm
from tillcast.plans.sales import cleaned_sales
from tillcast.streaming import daily, ingest


def _landing_files(src_dir: str, parts: int) -> tuple[str, list[str]]:
    """Split the receipts export into ``parts`` files, later rows last (so
    later files carry late rows of old dates too)."""
    table = pq.read_table(os.path.join(src_dir, "receipts.parquet"))
    staging = tempfile.mkdtemp(prefix="tillcast-stage-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(staging, f"receipts_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return tempfile.mkdtemp(prefix="tillcast-landing-"), paths


def _land(paths, landing):
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def _forget_last_commit(out):
    """Simulate a stop after the last batch wrote its files but before it was
    committed: drop the newest commit entry (and its checksum)."""
    commits = sorted(glob.glob(os.path.join(out, "_checkpoint", "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_restart_and_replay(spark, small_dir):
    landing, paths = _landing_files(small_dir, 4)
    out = tempfile.mkdtemp(prefix="tillcast-stream-")
    _land(paths[:2], landing)
    ingest.start_ingest(spark, landing, out, files_per_batch=1).awaitTermination()
    _land(paths[2:], landing)
    ingest.start_ingest(spark, landing, out, files_per_batch=1).awaitTermination()
    expected = cleaned_sales(spark, small_dir)
    _same_multiset(ingest.ingested_sales(spark, out), expected)
    # a stop after the last write but before its commit replays that batch
    _forget_last_commit(out)
    ingest.start_ingest(spark, landing, out, files_per_batch=1).awaitTermination()
    _same_multiset(ingest.ingested_sales(spark, out), expected)
    totals = {r["reason"]: r["rows"] for r in ingest.reject_totals(spark, out).collect()}
    raw_rows = pq.read_metadata(os.path.join(small_dir, "receipts.parquet")).num_rows
    assert sum(totals.values()) + expected.count() == raw_rows


def test_stream_daily_demand_matches_batch(spark, small_dir):
    landing, paths = _landing_files(small_dir, 3)
    out = tempfile.mkdtemp(prefix="tillcast-daily-")
    _land(paths[:1], landing)
    daily.start_daily(spark, landing, out, files_per_batch=1).awaitTermination()
    _land(paths[1:], landing)
    daily.start_daily(spark, landing, out, files_per_batch=1).awaitTermination()
    _forget_last_commit(out)
    daily.start_daily(spark, landing, out, files_per_batch=1).awaitTermination()
    expected = dm.daily_demand(cleaned_sales(spark, small_dir))
    _same_multiset(daily.current_daily(spark, out).select(*daily.DAILY_COLUMNS), expected)
