from decimal import Decimal

from pyspark.sql import functions as F

from cfdiflow.functions.ranking import group_row_number
from cfdiflow.operators import accounts as A
from cfdiflow.operators import matching as M
from cfdiflow.operators import validation as V

PRODUCTS_DDL = ("product_id bigint, company_id bigint, category_id bigint, code string, sat_code string, "
                "name string, type string, uom_id bigint, income_account_id bigint, expense_account_id bigint, "
                "stock_input_account_id bigint, active boolean")
LINES_DDL = "upload_id bigint, member_name string, line_no int, sat_code string, product_code string"


def products(spark):
    rows = [
        (1, 1, 10, "P1", "111", "a", "product", 1, 400, 500, 600, True),
        (2, 1, 10, "P2", None, "b", "consu", 1, 401, 501, 601, True),
        (3, 1, 10, "P2", "222", "c", "service", 1, None, None, None, True),
        (4, 2, 10, "P1", "111", "d", "product", 1, 402, 502, 602, True),
        (5, 1, 10, "P3", "333", "e", "product", 1, 403, 503, 603, False),
        (6, None, 11, "A", None, "f", "product", 1, 404, 504, 604, True),
        (7, 2, 11, "A{=}B", None, "g", "product", 1, 405, 505, 605, True),
    ]
    return spark.createDataFrame(rows, PRODUCTS_DDL)


def test_vendor_product_matching(spark):
    lines = spark.createDataFrame([
        (1, "", 1, "111", "P1"),      # both codes: one match
        (1, "", 2, None, "P2"),       # code only: two candidates
        (1, "", 3, "999", "P1"),      # both codes, SAT differs: no fallback
        (1, "", 4, "111", None),      # SAT code alone never matches
        (1, "", 5, "333", "P3"),      # inactive
        (1, "", 6, "", "P1"),         # empty SAT code counts as missing
    ], LINES_DDL)
    out = {r["line_no"]: (r["product_id"], r["match_count"])
           for r in M.match_vendor_products(lines, products(spark), 1).collect()}
    assert out == {1: (1, 1), 2: (None, 2), 3: (None, 0), 4: (None, 0), 5: (None, 0), 6: (1, 1)}


def test_customer_product_matching(spark):
    lines = spark.createDataFrame([
        (1, "", 1, None, "A{=}B"),    # whole code matches product 7
        (1, "", 2, None, "A{=}C"),    # falls back to the part before {=}
        (1, "", 3, None, "{=}A"),     # empty first part never matches
        (1, "", 4, None, None),
    ], LINES_DDL)
    out = {r["line_no"]: (r["product_id"], r["match_count"])
           for r in M.match_customer_products(lines, products(spark)).collect()}
    assert out == {1: (7, 1), 2: (6, 1), 3: (None, 0), 4: (None, 0)}


def test_ledger_accounts(spark):
    lines = spark.createDataFrame([(1, "", 1, 1), (1, "", 2, 2), (1, "", 3, 3), (1, "", 4, None)],
                                  "upload_id bigint, member_name string, line_no int, product_id bigint")
    vendor = {r["line_no"]: (r["account_id"], r["source"], r["error"])
              for r in A.assign_ledger_accounts(lines, products(spark), "vendor", 6000).collect()}
    assert vendor == {1: (600, "product", False), 2: (501, "product", False), 3: (6000, "default", False),
                      4: (None, "none", False)}
    customer = {r["line_no"]: (r["account_id"], r["error"])
                for r in A.assign_ledger_accounts(lines, products(spark), "customer", 6000).collect()}
    assert customer[3] == (6000, False) and customer[4] == (None, True)


def test_analytic_defaults(spark):
    # The product-change and create cases of the analytic-default rules, plus
    # category fallback, refunds, an explicit account and a line without product.
    invoices = spark.createDataFrame(
        [(1, 1, "out_invoice"), (2, 1, "in_invoice"), (3, 1, "out_refund"), (4, 1, "in_refund")],
        "invoice_id bigint, company_id bigint, type string")
    prods = spark.createDataFrame([(1, 20), (2, 20), (3, 21)], "product_id bigint, category_id bigint")
    defaults = spark.createDataFrame(
        [(1, 2, None, 1, 2), (1, None, 21, 7, 8), (1, 2, None, 5, None)],
        "company_id bigint, product_id bigint, category_id bigint, income_analytic_id bigint, "
        "expense_analytic_id bigint")
    lines = spark.createDataFrame([
        (1, 1, 2, None), (2, 1, 2, None), (1, 2, 1, None), (3, 1, 3, None), (4, 1, 3, None),
        (1, 3, 2, 99), (1, 4, None, 42)],
        "invoice_id bigint, line_no int, product_id bigint, analytic_id bigint")
    keep = {(r["invoice_id"], r["line_no"]): r["analytic_id"]
            for r in A.assign_analytic_accounts(lines, invoices, prods, defaults, False).collect()}
    assert keep[(1, 1)] == 1          # out_invoice takes the income account
    assert keep[(2, 1)] == 2          # in_invoice takes the expense account
    assert keep[(1, 2)] is None       # product without defaults
    assert keep[(3, 1)] == 7 and keep[(4, 1)] == 8   # category fallback, refunds
    assert keep[(1, 3)] == 99         # explicit value kept on create
    assert keep[(1, 4)] == 42         # no product: untouched
    changed = {(r["invoice_id"], r["line_no"]): r["analytic_id"]
               for r in A.assign_analytic_accounts(lines, invoices, prods, defaults, True).collect()}
    assert changed[(1, 3)] == 1 and changed[(1, 2)] is None and changed[(1, 4)] == 42


def test_group_row_number_matches_window(spark):
    rows = [(k, i) for k in ("hot",) for i in range(500)] + [(f"k{i % 7}", i) for i in range(60)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "key string, pos int").repartition(5)
    out = group_row_number(df, ["key"], ["pos"], "rn", hot_rows=50).collect()
    expected = {}
    for key in {r[0] for r in rows}:
        for n, pos in enumerate(sorted(p for k, p in rows if k == key), 1):
            expected[(key, pos)] = n
    assert len(out) == len(rows)
    assert {(r["key"], r["pos"]): r["rn"] for r in out} == expected


def test_deduplicate_uuids(spark):
    stamps = spark.createDataFrame(
        [(1, "", "abc"), (2, "", "abc"), (3, "", "ABC"), (4, "", None), (5, "", "booked")],
        "upload_id bigint, member_name string, uuid string")
    ledger = spark.createDataFrame([(9, "booked", "N")], "invoice_id bigint, uuid string, number string")
    out = {r["upload_id"]: (r["occurrence"], r["in_ledger"], r["duplicate"])
           for r in V.deduplicate_uuids(stamps, ledger).collect()}
    assert out == {1: (1, False, False), 2: (2, False, True), 3: (1, False, False), 5: (1, True, True)}


def test_first_failure_order(spark):
    df = spark.createDataFrame([(True, True), (False, True), (False, False)], "a boolean, b boolean")
    out = [r[0] for r in df.select(V.first_failure([(F.col("a"), "A"), (F.col("b"), "B")])).collect()]
    assert out == ["A", "B", None]
