"""Binding landing lines to headers, against a plain Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re
from collections import Counter

import pandas as pd
import pytest
from tidecast.sources import landing

INT_RE = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$")
DEC_RE = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
DATE_RE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$")


def py_int(t):
    if t is None:
        return None
    s = t.strip(" ")
    if not INT_RE.match(s):
        return None
    v = math.trunc(float(s))
    return v if -(2**31) <= v < 2**31 else None


def py_double(t):
    if t is None:
        return None
    s = t.strip(" ")
    if not DEC_RE.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def py_date(t):
    if t is None:
        return None
    m = DATE_RE.match(t.strip(" "))
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def brute_force(folder):
    files = pd.read_parquet(f"{folder}/landing_files.parquet")
    lines = pd.read_parquet(f"{folder}/landing_lines.parquet").drop_duplicates(["file_id", "line_no"])
    out = []
    for fid, grp in lines.sort_values(["file_id", "line_no"]).groupby("file_id"):
        texts = list(grp["text"])
        header = [h.strip() for h in next(csv.reader(io.StringIO(texts[0])))]
        path = files.loc[files.file_id == fid, "path"].iloc[0]
        for text in texts[1:]:
            if text.strip(" ") == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            raw = {}
            for name in ["year", "date", "unit", "store", "direction", "product", "sales", "sales_qty"]:
                v = fields[header.index(name)] if name in header and header.index(name) < len(fields) else None
                raw[name] = v if v != "" else None
            rescue = {}
            if raw["year"] is not None and py_int(raw["year"]) is None:
                rescue["year"] = raw["year"]
            if raw["date"] is not None and py_date(raw["date"]) is None:
                rescue["date"] = raw["date"]
            if len(fields) > len(header):
                rescue["_corrupt_record"] = text
            out.append((py_int(raw["year"]), py_date(raw["date"]), raw["unit"], raw["store"], raw["direction"],
                        raw["product"], py_double(raw["sales"]), py_int(raw["sales_qty"]),
                        json.dumps(rescue, separators=(",", ":")) if rescue else None, path))
    return out


def test_headers_are_left_out_however_files_are_packed(spark, tmp_path):
    head = "year,date,unit,store,direction,product,sales,sales_qty"
    for k in range(12):
        # The header's text once more further down is a data line.
        (tmp_path / f"{k}.csv").write_text("\n".join([head, *[f"2024,2024-01-02,EAST,{k},OUT,P{i},1.5,2" for i in range(k)], head]) + "\n")
    found = []
    for parts in ("1", "7", "40"):
        lines = landing.text_lines(spark, str(tmp_path))
        headers = landing.materialised_headers(lines)
        spark.conf.set("spark.sql.files.minPartitionNum", parts)
        try:
            found.append(Counter(r[0] for r in landing.bind(lines, headers=headers).select(landing.raw("product")).collect()))
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found[0] == found[1] == found[2]
    assert found[0]["product"] == 12 and sum(found[0].values()) == 12 + sum(range(12))
