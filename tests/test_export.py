"""CSV export round trip."""

import os
import tempfile
from decimal import Decimal as D

from fixtures import d

from revledger.schemas import LEDGER_SCHEMA
from revledger.sources.export import export_csv, read_exported_csv


def test_round_trip_keeps_every_value(spark):
    # Invented names with commas, quotes, line breaks, spaces and non-Latin text.
    names = ['Acme, Inc', 'He said "hi"', "two\nlines", "  padded  ", "", None, "Ωmega 株式会社 한글"]
    rows = [
        (f"s{i}", f"c{i}", n, "pro", D("299.00"), None if i % 2 else D("99.50"), " ACTIVE ", d("2020-01-02"), None,
         d("2020-01-01"), "new", D("-1.05"), "stripe")
        for i, n in enumerate(names)
    ]
    df = spark.createDataFrame(rows + rows[:2], LEDGER_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "ledger")
    export_csv(df, path)
    back = read_exported_csv(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    header = None
    for name in os.listdir(path):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                header = fh.readline().strip()
                break
    assert header == ",".join(LEDGER_SCHEMA.names)
