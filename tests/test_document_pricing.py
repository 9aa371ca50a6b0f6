"""Prices read inside the document row, and the accounts of written lines."""
import pytest

from cfdiflow.operators import pricing as P
from cfdiflow.plans import imports, vendor


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_prices_within_the_document_equal_joined_ones(spark, data_dir, sample):
    s = vendor.VendorStage(spark, f"{data_dir}/{sample}")
    priced = P.price_lines(s.lines, s.line_taxes)
    names = [c for c in priced.columns]
    assert rows(s.priced_lines, *names) == rows(priced, *names)
    taxes = P.vendor_tax_lines(s.docs, priced, s.t.taxes, s.acting)
    assert rows(s.tax_lines) == rows(taxes) and s.tax_lines.dtypes == taxes.dtypes
    totals = P.staged_totals(s.headers, priced, taxes)
    assert rows(s.totals) == rows(totals) and s.totals.dtypes == totals.dtypes


def test_totals_move_no_documents(spark, data_dir):
    plan = vendor.staged_totals(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "doc_transfers" in plan
    assert "Exchange hashpartitioning(upload_id" not in plan


def test_written_lines_have_the_accounts_of_the_built_ones(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    imports.import_vendor_bills(spark, folder, str(tmp_path / "ledger")).count()
    key = ("upload_id", "member_name", "line_no")
    written = {tuple(r[k] for k in key): r["account_id"] for r in spark.read.parquet(str(tmp_path / "ledger" / "invoice_lines")).collect()}
    built = {tuple(r[k] for k in key): r["account_id"] for r in vendor.build_vendor_lines(spark, folder).collect()}
    assert written and written == {k: built[k] for k in written}
    assert len(set(written.values())) > 1
