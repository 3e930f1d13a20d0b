"""Till export ingest against an independent line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
from decimal import Decimal, InvalidOperation

import pandas as pd

from grocerlens.plans import exports
from grocerlens.sources.transactions import TRANSACTION_COLUMNS
from grocerlens.workspace import new_output_dir

INTS = {"register_no", "trans_no", "department", "card_no"}


def _convert(name, value):
    if value is None or name not in INTS | {"total"}:
        return True, value
    text = value.strip()
    if name in INTS:
        body = text[1:] if text[:1] in "+-" else text
        if not body.isdigit():
            return False, None
        n = int(text)
        limit = 2**31 if name == "register_no" else 2**63
        return (-limit <= n < limit), n
    body = text[1:] if text[:1] in "+-" else text
    if not body or any(ch not in "0123456789." for ch in body) or body.count(".") > 1 or body == ".":
        return False, None
    try:
        d = Decimal(text).quantize(Decimal("0.01"))
    except InvalidOperation:
        return False, None
    return abs(d) < Decimal("1e10"), d


def reference_parse(raw: pd.DataFrame):
    """Brute-force parse of every line: the expected (typed, quarantined, skipped) split."""
    read, bad, skipped = [], [], 0
    for file_name, group in raw.groupby("file_name"):
        group = group.sort_values("line_no")
        header = group[group.line_no == 1].line.tolist()
        sep = None
        if header:
            text = header[0][:-1] if header[0].endswith("\r") else header[0]
            for s in ("\t", ",", "|"):
                if text.split(s) == list(TRANSACTION_COLUMNS):
                    sep = s
        for line_no, line in zip(group.line_no, group.line):
            text = line[:-1] if line.endswith("\r") else line
            if line_no == 1 or text == "":
                skipped += 1
                continue
            if sep is None:
                bad.append((file_name, line_no))
                continue
            fields = next(csv.reader([text])) if sep == "," else text.split(sep)
            if len(fields) != 9:
                bad.append((file_name, line_no))
                continue
            values = [None if f in ("NULL", "\\N", "") else f for f in fields]
            row, ok = [file_name, line_no], True
            for name, v in zip(TRANSACTION_COLUMNS, values):
                good, typed = _convert(name, v)
                ok = ok and good
                row.append(typed)
            if ok:
                read.append(tuple(row))
            else:
                bad.append((file_name, line_no))
    return read, bad, skipped


def _norm(row):
    return tuple(float(v) if isinstance(v, Decimal) else v for v in row)


def test_edge_lines(spark, scratch):
    # Made-up export lines covering separators, quoting and damaged lines.
    header_tab = "\t".join(TRANSACTION_COLUMNS)
    header_comma = ",".join(TRANSACTION_COLUMNS) + "\r"
    rows = [
        ("a.txt", 1, header_tab),
        ("a.txt", 2, "2016-05-01 09:00:00\t1\t7\tI\t123\tCheddar\t5\t10.00\t1"),
        ("a.txt", 3, ""),
        ("a.txt", 4, "2016-05-01 09:00:00\t1\t7\tI\t123\tBrie\t5\t$10.00\t1"),
        ("a.txt", 5, "2016-05-01 09:00:00\t1\t7"),
        ("a.txt", 6, "\\N\tNULL\t7\tT\t0\tCash\t0\t-3.50\t\\N"),
        ("b.txt", 1, header_comma),
        ("b.txt", 2, '2016-05-02 10:00:00,2,8,I,456,"Salsa, ""hot""",2,4.25,3\r'),
        ("b.txt", 3, '2016-05-02 10:00:00,2,8,I,456,"Salsa, ""hot""",2,4.25,3\r'),
        ("c.txt", 2, "2016-05-02 10:00:00|2|8|I|456|Salsa|2|4.25|3"),
    ]
    raw = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    result = exports.ingest_till_exports(raw, new_output_dir(spark, "edge"))
    typed = {(r.file_name, r.line_no): r for r in result.typed.collect()}
    assert set(typed) == {("a.txt", 2), ("a.txt", 6), ("b.txt", 2), ("b.txt", 3)}
    assert typed[("b.txt", 2)].description == 'Salsa, "hot"'
    assert typed[("a.txt", 6)].datetime is None and typed[("a.txt", 6)].card_no is None
    assert typed[("a.txt", 6)].register_no is None and float(typed[("a.txt", 6)].total) == -3.5
    bad = sorted((r.file_name, r.line_no) for r in result.quarantine.collect())
    assert bad == [("a.txt", 4), ("a.txt", 5), ("c.txt", 2)]
    counts = {r.status: r.lines for r in result.counts.collect()}
    assert counts == {"read": 4, "quarantined": 3, "skipped": 3}
