"""Checked rewriting of JSON lines.  All lines are made up for these tests."""
from __future__ import annotations

import gzip

import pytest

from hourglass.sources.jsonl import ordered_lines, recompress_jsonl


def test_good_lines_keep_their_order_and_bytes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    parts = {"part-99999-x.txt": ['{"a":1,"a":2}', "1"], "part-100000-x.txt": ['"é"', "[null]\r"], "part-10001-x.txt": ["true"]}
    for name, lines in parts.items():
        (tmp_path / "in" / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    rows = recompress_jsonl(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == list(enumerate(["true", '{"a":1,"a":2}', "1", '"é"', "[null]\r"], 1))


@pytest.mark.parametrize("line", ['{"a":2} trailing junk', '{"a":1}{"b":2}', "1 2", "", "NaN", '{"a":-Infinity}', "{'a':1}"])
def test_a_bad_line_fails_the_job(spark, tmp_path, line):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.gz").write_bytes(gzip.compress(f'{{"a":1}}\n{line}\n{{"a":3}}\n'.encode()))
    with pytest.raises(Exception, match="is not JSON"):
        recompress_jsonl(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()
    assert ordered_lines(spark, str(tmp_path / "in")).count() == 3
