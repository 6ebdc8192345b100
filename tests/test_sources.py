"""Readers and writers: CSV exports, missing inputs, written-table round trips."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from tillcast.operators import cleaning
from tillcast.plans import jobs, stages
from tillcast.sources import readers
from tillcast.sources.readers import MissingInputError


def test_csv_export_cleans_like_parquet(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="tillcast-csv-")
    for name in ("receipts", "products"):
        frame = pq.read_table(os.path.join(small_dir, f"{name}.parquet")).to_pandas()
        frame.columns = [f" {c} " for c in frame.columns]   # stray blanks in the header
        frame.to_csv(os.path.join(folder, f"{name}.csv"), index=False)
    from_csv = cleaning.clean_sales(readers.read_receipts(spark, folder, "csv"))
    from_parquet = cleaning.clean_sales(readers.read_receipts(spark, small_dir))
    # CSV cannot tell an empty string from a missing value; both clean to NULL
    assert from_csv.count() == from_parquet.count()
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert readers.read_products(spark, folder, "csv").count() == \
        readers.read_products(spark, small_dir).count()


def test_missing_input_names_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match=str(tmp_path)):
        readers.read_receipts(spark, str(tmp_path))


def test_sales_history_writes_and_resumes(spark, small_dir, tmp_path):
    out = str(tmp_path / "warehouse")
    first = jobs.run_sales_history(spark, small_dir, out)
    expected = sorted(map(tuple, first.collect()))
    markers = sorted(m for m in os.listdir(os.path.join(out, "_stages")) if not m.startswith("."))
    assert markers == ["ingest_sales.done", "item_sales_build.done", "product_analysis_run.done"]
    stamp = os.path.getmtime(os.path.join(out, "item_sales"))
    again = jobs.run_sales_history(spark, small_dir, out)       # resumes: nothing to redo
    assert os.path.getmtime(os.path.join(out, "item_sales")) == stamp
    assert sorted(map(tuple, again.collect())) == expected
    for table in ("sales_processed", "item_sales", "unmatched_items", "item_count_mismatches",
                  *jobs.PRODUCT_REPORTS):
        assert os.path.isdir(os.path.join(out, table)), table
    assert os.path.isdir(os.path.join(out, "reports", "product_business_insights"))


def test_report_csv_copy_has_header(spark, small_dir, tmp_path):
    out = str(tmp_path / "warehouse")
    jobs.run_sales_history(spark, small_dir, out)
    folder = os.path.join(out, "reports", "product_performance_csv")
    part = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(part) == 1
    with open(os.path.join(folder, part[0])) as fh:
        assert fh.readline().strip().startswith("ProductId,ProductName,Variant,Category,UnitsSold")


def test_apply_resends_is_idempotent(spark, small_dir, tmp_path):
    from tillcast.operators import resends as rs
    from tillcast.plans.resends import upsert_receipt_resends
    out = str(tmp_path / "merge")
    first = jobs.apply_resends(spark, small_dir, out).select(*rs.MERGED_COLUMNS)
    expected = upsert_receipt_resends(spark, small_dir)
    assert first.count() == expected.count()
    assert first.exceptAll(expected).count() == 0
    before = sorted(map(repr, first.collect()))
    again = jobs.apply_resends(spark, small_dir, out).select(*rs.MERGED_COLUMNS)
    assert sorted(map(repr, again.collect())) == before
    assert "Hour" in spark.read.parquet(os.path.join(out, "sales_processed")).columns
    quarantine = spark.read.parquet(os.path.join(out, "resend_quarantine"))
    assert quarantine.where("reject_reason IS NULL").count() == 0


@pytest.fixture
def exports(small_dir, tmp_path):
    """A folder with its own copy of the exports, whose re-sends a test may change."""
    for name in ("receipts", "products", "receipt_resends"):
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def no_resends(exports):
    path = os.path.join(exports, "receipt_resends.parquet")
    pq.write_table(pq.read_table(path).slice(0, 0), path)


@pytest.mark.parametrize("merge", [lambda spark, raw: jobs.apply_resends(spark, raw, raw + "/out"), jobs.upsert_receipt_resends])
def test_merge_follows_the_resends(spark, exports, merge):
    first = merge(spark, exports)
    corrected = first.where("ResentAt IS NOT NULL").count()
    no_resends(exports)
    assert corrected > 0 and merge(spark, exports).where("ResentAt IS NOT NULL").count() == 0
    assert first.where("ResentAt IS NOT NULL").count() == corrected  # earlier results stay readable


def test_a_stopped_merge_loses_nothing(spark, exports, monkeypatch):
    out = exports + "/out"
    first = jobs.apply_resends(spark, exports, out)
    rows = first.count()
    no_resends(exports)
    with monkeypatch.context() as stopped:
        stopped.setattr(stages.rs, "upsert", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.apply_resends(spark, exports, out)
    assert first.count() == rows
    assert jobs.apply_resends(spark, exports, out).where("ResentAt IS NOT NULL").count() == 0
