"""Text files keep every value on their way into staging."""

import datetime as dt

from ledgerforge.plans.source_files import read_staging, write_delimited


def test_delimited_files_keep_values(spark, tmp_path):
    layout = "k int, v string, at timestamp_ntz, ok boolean, x decimal(8,2)"
    at = dt.datetime(2016, 2, 29, 23, 59, 59, 123456)
    texts = ["  padded ", 'a "quoted" | value', "two\nlines", "return\r\nand \r alone", "back\\slash\\", "Zoë 漢字 😀",
             '"', "None", "#", "\t", "x" * 200_000, None]
    rows = [(i, v, at, i % 2 == 0, None) for i, v in enumerate(texts)] + [(0, texts[0], at, True, None)]
    write_delimited(spark.createDataFrame([*rows, (99, "", None, None, None)], layout), str(tmp_path / "t"))
    got = sorted((tuple(r) for r in read_staging(spark, str(tmp_path / "t"), layout).collect()), key=repr)
    assert got == sorted([*rows, (99, None, None, None, None)], key=repr)
