"""A plain line-by-line reading of the CSV ingest rules, to test the Spark job."""

from __future__ import annotations

import re

INT_TEXT = re.compile(r"[+-]?[0-9]+(\.0+)?")
DOUBLE_TEXT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def split_fields(text: str) -> list[str] | None:
    """Fields of a CSV line with double-quote quoting, or None when malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append("")
            return fields


def classify(files: dict[str, dict[int, str]], types: list[str]):
    """(accepted, rejected): {(file, line_no): values} and {(file, line_no): (line, reason)}."""
    accepted, rejected = {}, {}
    for name, lines in files.items():
        header = None
        for no, line in sorted(lines.items()):
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                header = text[1:] if text.startswith("﻿") else text
                continue
            if text == "" or text == header:
                continue
            fields = split_fields(text)
            if fields is None or len(fields) != len(types):
                rejected[(name, no)] = (line, "field_count")
                continue
            values, ok = [], True
            for v, t in zip(fields, types):
                if v in ("", "NA"):
                    values.append(None)
                elif t == "int" and INT_TEXT.fullmatch(v) and -2**31 <= int(v.split(".")[0]) < 2**31:
                    values.append(int(v.split(".")[0]))
                elif t == "double" and (DOUBLE_TEXT.fullmatch(v) or v == "NaN"):
                    values.append(float(v))
                elif t == "str":
                    values.append(v)
                else:
                    ok = False
                    break
            if ok:
                accepted[(name, no)] = tuple(values)
            else:
                rejected[(name, no)] = (line, "bad_number")
    return accepted, rejected
