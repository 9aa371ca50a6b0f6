"""The tax authority's pipe-delimited catalog files, one text line per row.

Layouts (the first line of each file is its header):

* municipality, locality: ``state_code|code|name|active``
* colony: ``country_code|code|zipcode|name|active``
* zip: ``zipcode|state_code|municipality_code|locality_code``
* tariff_fraction: ``customs_uom_code|code|name|availability_start_date|
  availability_end_date|import_tax|export_tax|active``
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAYOUTS = {
    "municipality": ["state_code", "code", "name", "active_text"],
    "locality": ["state_code", "code", "name", "active_text"],
    "colony": ["country_code", "code", "zipcode", "name", "active_text"],
    "zip": ["zipcode", "state_code", "municipality_code", "locality_code"],
    "tariff_fraction": ["customs_uom_code", "code", "name", "start_text", "end_text",
                        "import_tax", "export_tax", "active_text"],
}


def scan_catalog(lines: DataFrame, kind: str) -> DataFrame:
    """The data lines of one catalog split into its declared fields.

    Repeated lines (the same catalog and line number) are copies and read
    once; the header line is skipped.  Fields keep their text as written.
    """
    if kind not in LAYOUTS:
        raise ValueError(f"unknown catalog {kind!r}")
    rows = lines.where((F.col("catalog") == kind) & (F.col("line_no") > 1)) \
        .select("line_no", "line").dropDuplicates(["line_no"])
    parts = F.split(F.col("line"), r"\|", -1)
    return rows.select(
        F.col("line_no").cast("int").alias("line_no"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(LAYOUTS[kind])])


def iso_date(text) -> F.Column:
    """An ISO date text as a date; empty or invalid gives null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
