"""File decoders: exact round trips through files in a fresh folder."""

from __future__ import annotations

import os

from rxaudit.sources import decode as D
from rxaudit.sources import files as FS


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


ROWS = [["NDC", "Drug name", "Qty", ""], ["0115-1694-49", 'say "hi", twice', "1,200", ""],
        ["2", "line\nbreak", "3", "x"]]


def test_delimiter_rule_uses_first_line():
    assert D.sniff_delimiter("a\tb\n1,2") == "\t"
    assert D.sniff_delimiter("a\tb,c\n1") == ","
    assert D.sniff_delimiter("a,b\n") == ","


def test_delimited_round_trip_utf8_and_utf16(spark, tmp_path):
    _write(str(tmp_path / "a"), D.encode_delimited(ROWS))
    _write(str(tmp_path / "b"), D.encode_delimited(ROWS, "\t", "utf-16"))
    got = sorted((r["file"], r["row_no"], r["cells"]) for r in FS.scan_delimited(spark, str(tmp_path)).collect())
    want = sorted([(f, i, r) for f in ("a", "b") for i, r in enumerate(ROWS)])
    assert got == want


def test_workbook_round_trip_sparse_cells(spark, tmp_path):
    sheets = [("Sheet1", [(0, ["Title", None, None]), (2, ["NDC", None, "Qty"]), (3, ["1", "x & <y>", None])]),
              ("Other", [(0, ["only"])])]
    _write(str(tmp_path / "w.xlsx"), D.encode_workbook(sheets))
    _write(str(tmp_path / "v.xlsx"), D.encode_workbook(sheets, inline=True))
    got = sorted((r["file"], r["sheet"], r["row_no"], r["cells"]) for r in FS.scan_workbooks(spark, str(tmp_path)).collect())
    want = sorted((f, s, n, c) for f in ("w.xlsx", "v.xlsx") for s, rows in sheets for n, c in rows)
    assert got == want
    named = FS.scan_workbooks(spark, str(tmp_path), sheets=["Other"]).collect()
    assert {r["sheet"] for r in named} == {"Other"}


def test_archives_skip_system_entries_and_report_corrupt(spark, tmp_path):
    good = D.encode_archive([("a.csv", b"1,2,3,4\n"), ("__MACOSX/._a.csv", b"junk"), ("sub/._b.csv", b"junk"),
                             ("sub/c.xlsx", b"abc")], directories=("sub",))
    _write(str(tmp_path / "r1.zip"), good)
    _write(str(tmp_path / "r2.zip"), good[: len(good) // 2])
    got = sorted((r["archive"], r["member"], r["bytes"], r["severity"])
                 for r in FS.scan_archives(spark, str(tmp_path)).collect())
    assert got == sorted([("r1", "a.csv", 8, None), ("r1", "sub/c.xlsx", 3, None), ("r2", None, None, "CR")])


def test_scan_files_bad_file_fails_alone(spark, tmp_path):
    _write(str(tmp_path / "run" / "p.csv"), D.encode_delimited(ROWS))
    _write(str(tmp_path / "run" / "d.xlsx"), b"not a zip at all")
    _write(str(tmp_path / "run" / "old.xls"), b"\xd0\xcf\x11\xe0")
    _write(str(tmp_path / "run" / "ok.XLSX"), D.encode_workbook([("S", [(0, ["a"]), (1, ["b"])])]))
    got = {r["file_name"]: (r["reader"], r["rows"], r["status"]) for r in FS.scan_files(spark, str(tmp_path)).collect()}
    assert got == {"p.csv": ("delimited", 3, "ok"), "d.xlsx": ("workbook", 0, "ER"),
                   "old.xls": ("unsupported", 0, "ER"), "ok.XLSX": ("workbook", 2, "ok")}


def test_long_fields_load_and_a_corrupt_file_becomes_an_issue(spark, tmp_path):
    long = "x" * 200_000
    _write(str(tmp_path / "long.csv"), D.encode_delimited([["a", long]]))
    _write(str(tmp_path / "bad.xlsx"), b"PK not a workbook")
    assert [r["cells"] for r in FS.scan_delimited(spark, str(tmp_path / "long.csv")).collect()] == [["a", long]]
    assert FS.scan_workbooks(spark, str(tmp_path)).count() == 0
    issues = FS.unreadable_files(spark, str(tmp_path)).collect()
    assert [(r["file_name"], r["severity"]) for r in issues] == [("bad.xlsx", "ER")]
