"""Transaction files read through their own format."""

from __future__ import annotations

import pytest

from basketmine.sources.transaction_files import register

FILES = {"a.dat": "1 2  3\n\n 4\t5 007\r\nlast without end", "drops/b.dat": "x\n" * 5 + "\n", "drops/empty.dat": "", "_SUCCESS": "no data\n"}


@pytest.mark.parametrize("part_bytes", [1, 4, 1 << 20])
def test_parts_change_neither_lines_nor_numbers(spark, tmp_path, part_bytes):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    register(spark)
    df = spark.read.format("transaction_files").option("partBytes", part_bytes).load(str(tmp_path))
    got = sorted((r.file_name, r.line_no, r["items"]) for r in df.collect())
    first = [["1", "2", "3"], [], ["4\t5", "007"], ["last", "without", "end"]]
    assert got == [("a.dat", i + 1, items) for i, items in enumerate(first)] + [("drops/b.dat", i + 1, ["x"] if i < 5 else []) for i in range(6)]
    by_tab = spark.read.format("transaction_files").option("delimiter", r"\s+|7").load(str(tmp_path)).where("line_no = 3 AND file_name = 'a.dat'")
    assert by_tab.first()["items"] == ["4", "5", "00"]
