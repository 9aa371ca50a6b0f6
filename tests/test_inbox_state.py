"""The stream keeps booked UUIDs as state, across restarts."""
import os

import pyarrow.parquet as pq

from cfdiflow.streaming import inbox


def outcome(rows):
    return {(r["upload_id"], r["member_name"]): (r["state"], r["error_code"], r["invoice_id"], r["amount_total"]) for r in rows}


def test_restarted_stream_books_what_one_run_books(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    table = pq.read_table(f"{folder}/cfdi_uploads.parquet").sort_by([("received_at", "ascending"), ("upload_id", "ascending")])
    waiting = tmp_path / "inbox"
    waiting.mkdir()
    ledger, size = str(tmp_path / "ledger"), -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * size, size), waiting / f"{i}.parquet")
        os.utime(waiting / f"{i}.parquet", (1_000_000 + i, 1_000_000 + i))
        inbox.run_inbox(spark, folder, ledger, str(tmp_path / "checkpoint"), uploads_dir=str(waiting))
    # The whole table again, under a new name: every booked UUID is refused.
    before = outcome(inbox.inbox_results(spark, ledger).collect())
    assert before == outcome(inbox.import_inbox_stream(spark, folder, str(tmp_path / "once")).collect())
    pq.write_table(table.slice(0, size), waiting / "again.parquet")
    inbox.run_inbox(spark, folder, ledger, str(tmp_path / "checkpoint"), uploads_dir=str(waiting))
    again = spark.read.parquet(f"{ledger}/verdicts").where("stream_batch = 3")
    assert again.where("state = 'done' AND uuid IS NOT NULL").count() == 0
    assert again.where("error_code = 'DuplicateUUIDError'").count() > 0
    invoices = spark.read.parquet(f"{ledger}/invoices").where("uuid IS NOT NULL")
    assert invoices.count() == invoices.select("uuid").distinct().count()
    assert "content" not in spark.read.parquet(f"{ledger}/_arrivals/documents").columns
