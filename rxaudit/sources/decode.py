"""Per-file decoders used inside Spark tasks (plain Python, no Spark imports).

- Delimited text: UTF-8, else UTF-16; tab-separated when the first line has a
  tab and no comma, else comma-separated; standard CSV quoting.
- ``.xlsx`` workbooks: the zip container and its XML parts (shared and inline
  strings, sparse cell references, row ``spans`` for the stored row length).
- ZIP archives: member names and bytes, skipping directories and system entries.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
import zipfile
from xml.etree import ElementTree as ET

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}

DELIMITED_EXTENSIONS = (".csv", ".tsv")
WORKBOOK_EXTENSIONS = (".xlsx",)


def decode_text(data: bytes) -> str:
    """UTF-8 when the bytes decode so (a BOM is dropped), else UTF-16."""
    try:
        return data.decode("utf-8-sig")
    except UnicodeDecodeError:
        return data.decode("utf-16")


def sniff_delimiter(text: str) -> str:
    first = text.split("\n", 1)[0]
    return "\t" if ("\t" in first and "," not in first) else ","


def read_delimited(data: bytes) -> list[list[str]]:
    """Records of a delimited file, fields as text exactly (empty fields as '')."""
    text = decode_text(data)
    csv.field_size_limit(sys.maxsize)  # a field may be as long as the file
    return [list(r) for r in csv.reader(io.StringIO(text, newline=""), delimiter=sniff_delimiter(text))]


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def workbook_sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", NS)}
    out = []
    for s in wb.find("m:sheets", NS).findall("m:sheet", NS):
        t = target[s.get(f"{{{NS['r']}}}id")]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), path))
    return out


def read_workbook(data: bytes, sheets: list[str] | None = None, first_only: bool = False):
    """Yield (sheet, row_no, cells) of the named sheets (all, or the first); absent cells None."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", NS)]
        all_sheets = workbook_sheets(z)
        chosen = all_sheets[:1] if first_only else [s for s in all_sheets if sheets is None or s[0] in sheets]
        for name, path in chosen:
            root = ET.fromstring(z.read(path))
            data_el = root.find("m:sheetData", NS)
            if data_el is None:
                continue
            for row in data_el.findall("m:row", NS):
                r = int(row.get("r")) - 1
                vals: dict[int, str] = {}
                for c in row.findall("m:c", NS):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        v = _text_of(c.find("m:is", NS))
                    else:
                        ve = c.find("m:v", NS)
                        if ve is None:
                            continue
                        v = shared[int(ve.text)] if kind == "s" else (ve.text or "")
                    vals[_col_index(c.get("r"))] = v
                spans = row.get("spans")
                width = int(spans.split(":")[1]) if spans else (max(vals) + 1 if vals else 0)
                width = max(width, max(vals) + 1 if vals else 0)
                yield name, r, [vals.get(i) for i in range(width)]


def is_system_entry(name: str) -> bool:
    base = posixpath.basename(name.rstrip("/"))
    return name.startswith("__MACOSX") or base.startswith("__MACOSX") or base.startswith("._")


def read_archive(data: bytes):
    """Yield (member, bytes) of a ZIP, skipping directories and system entries.

    Raises ``zipfile.BadZipFile`` (or ``EOFError``/``OSError``) for a corrupt archive.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        for info in z.infolist():
            if info.is_dir() or is_system_entry(info.filename):
                continue
            yield info.filename, z.read(info)


def reader_for(name: str) -> str:
    low = name.lower()
    if low.endswith(DELIMITED_EXTENSIONS):
        return "delimited"
    if low.endswith(WORKBOOK_EXTENSIONS):
        return "workbook"
    return "unsupported"


def encode_delimited(rows: list[list[str | None]], delimiter: str = ",", encoding: str = "utf-8") -> bytes:
    """Rows as delimited text with standard quoting; None is written as an empty field."""
    buf = io.StringIO(newline="")
    w = csv.writer(buf, delimiter=delimiter, lineterminator="\n")
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return buf.getvalue().encode(encoding)


def _col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def _esc(v: str) -> str:
    return (v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;"))


def encode_workbook(sheets: list[tuple[str, list[tuple[int, list[str | None]]]]], inline: bool = False) -> bytes:
    """A minimal ``.xlsx``: sheets of (row_no, cells); None cells are left out.

    Strings go to the shared-string table (or inline with ``inline``); each row
    records its stored length in ``spans``.
    """
    shared: dict[str, int] = {}
    parts = {}
    for k, (_name, rows) in enumerate(sheets, start=1):
        xml_rows = []
        for row_no, cells in rows:
            cs = []
            for i, v in enumerate(cells):
                if v is None:
                    continue
                ref = f"{_col_name(i)}{row_no + 1}"
                if inline:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_esc(v)}</t></is></c>')
                else:
                    idx = shared.setdefault(v, len(shared))
                    cs.append(f'<c r="{ref}" t="s"><v>{idx}</v></c>')
            spans = f' spans="1:{len(cells)}"' if cells else ""
            xml_rows.append(f'<row r="{row_no + 1}"{spans}>{"".join(cs)}</row>')
        parts[f"xl/worksheets/sheet{k}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{NS["m"]}">'
            f'<sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    sheet_list = "".join(f'<sheet name="{_esc(n)}" sheetId="{k}" r:id="rId{k}"/>'
                         for k, (n, _) in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{k}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   f'relationships/worksheet" Target="worksheets/sheet{k}.xml"/>' for k in range(1, len(sheets) + 1))
    sst = "".join(f'<si><t xml:space="preserve">{_esc(s)}</t></si>' for s in shared)
    overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{k}.xml" ContentType="application/'
                        f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                        for k in range(1, len(sheets) + 1))
    files = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Types xmlns="http://schemas.openxmlformats.org/'
            'package/2006/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-'
            'package.relationships+xml"/><Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.'
            'spreadsheetml.sheet.main+xml"/><Override PartName="/xl/sharedStrings.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>' + overrides + '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="http://schemas.'
            'openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.'
            'openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            '</Relationships>'),
        "xl/workbook.xml": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{NS["m"]}" '
            f'xmlns:r="{NS["r"]}"><sheets>{sheet_list}</sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{NS["pr"]}">{rels}'
            f'<Relationship Id="rId{len(sheets) + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/sharedStrings" Target="sharedStrings.xml"/></Relationships>'),
        "xl/sharedStrings.xml": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><sst xmlns="{NS["m"]}" count="{len(shared)}" '
            f'uniqueCount="{len(shared)}">{sst}</sst>'),
        **parts,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def encode_archive(members: list[tuple[str, bytes]], directories: tuple[str, ...] = ()) -> bytes:
    """A ZIP of the given members (and empty directory entries)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for d in directories:
            z.writestr(d.rstrip("/") + "/", b"")
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()
