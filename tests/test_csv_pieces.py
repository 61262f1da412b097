"""One CSV file, written and read back by many tasks."""

from __future__ import annotations

import csv
import os

from starling.sinks.files import read_quoted_csv, write_quoted_csv


def test_many_tasks_write_and_read_one_csv_file(spark, tmp_root):
    # Made-up texts with what separates values and rows.
    rows = [(k, f'row {k}\nsays "é", twice') for k in range(40)]
    df = spark.createDataFrame(rows, "k int, t string").repartition(4)
    folder = os.path.join(tmp_root, "out")
    pieces = write_quoted_csv(df, folder)
    assert len([n for n in os.listdir(pieces) if n.endswith(".csv")]) == 4
    files = [n for n in os.listdir(folder) if n.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0]), encoding="utf-8", newline="") as f:
        header, *written = csv.reader(f)
    assert header == ["k", "t"]
    assert sorted((int(k), t) for k, t in written) == rows
    for source in (pieces, folder):
        assert sorted(map(tuple, read_quoted_csv(spark, source, df.schema).collect())) == rows


def test_a_table_without_rows_is_a_header(spark, tmp_root):
    folder = os.path.join(tmp_root, "out")
    pieces = write_quoted_csv(spark.createDataFrame([], "k int, t string"), folder)
    with open(os.path.join(folder, "part-00000.csv"), encoding="utf-8") as f:
        assert f.read() == '"k","t"\n'
    assert read_quoted_csv(spark, pieces, "k int, t string").count() == 0
