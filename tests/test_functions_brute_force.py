"""Column functions against plain-Python statements of the same rules, on random odd strings."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.functions.casts import decimal_float, digit_run, lenient_int, plain_integer, trim_ascii
from tessera.functions.text import doc_id_from_name, split_fields, split_lines, unicode_tokens, words

# Characters chosen to hit every rule: ASCII whitespace (including vertical tab and CR),
# Unicode spaces, signs, dots, exponents, digits and letters.
ALPHABET = [" ", "\t", "\n", "\x0b", "\f", "\r", "\xa0", " ", "　", "+", "-", ".", "e", "E",
            "0", "1", "5", "9", "a", "Z", "é", "_"]
ASCII_WS = " \t\n\x0b\f\r"
UNICODE_WS = ASCII_WS + "\x85\xa0                　"


def samples(n: int = 400, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    out = ["", " ", "\r\n", "1", " 7 ", "-2.9", "+5.", ".5", "1e3", "2.5E-1", "9" * 12, "99999999999", "a1b2"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))))
    return out


def py_fields(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_lines(body: str) -> list[str]:
    if body == "":
        return []
    parts = re.split(r"\r\n|\r|\n", body)
    if body[-1] in "\r\n":
        parts = parts[:-1]
    return parts


def py_trim(s: str) -> str:
    return s.strip(ASCII_WS)


def py_lenient_int(s: str):
    t = py_trim(s)
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def py_decimal_ok(s: str) -> bool:
    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", py_trim(s)) is not None


def py_plain_int(s: str):
    t = py_trim(s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_digit_run(s: str):
    t = py_trim(s)
    if not re.fullmatch(r"[0-9]+", t):
        return None
    v = int(t)
    return v if v < 2**63 else None


def py_doc_id(name: str):
    digits = "".join(c for c in name if c in "0123456789")
    return int(digits) if digits and int(digits) < 2**63 else None


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(samples())], "i INT, s STRING")


def collect(table, expr):
    return dict(table.select("i", expr.alias("v")).collect())


def test_splitting_rules(table):
    texts = dict(table.collect())
    got_fields = collect(table, split_fields(F.col("s")))
    got_lines = collect(table, split_lines(F.col("s")))
    got_words = collect(table, words(F.col("s")))
    got_tokens = collect(table, unicode_tokens(F.col("s")))
    for i, s in texts.items():
        assert got_fields[i] == py_fields(s), repr(s)
        assert got_lines[i] == py_lines(s), repr(s)
        assert got_words[i] == re.findall(r"[^ \t\n\r\f]+", s), repr(s)
        assert got_tokens[i] == re.findall(rf"[^{UNICODE_WS}]+", s), repr(s)


def test_lenient_casts(table):
    texts = dict(table.collect())
    got_trim = collect(table, trim_ascii(F.col("s")))
    got_int = collect(table, lenient_int(F.col("s")))
    got_float = collect(table, decimal_float(F.col("s")))
    got_plain = collect(table, plain_integer(F.col("s"), "int"))
    got_digits = collect(table, digit_run(F.col("s")))
    got_doc = collect(table, doc_id_from_name(F.col("s")))
    for i, s in texts.items():
        assert got_trim[i] == py_trim(s), repr(s)
        assert got_int[i] == py_lenient_int(s), repr(s)
        if py_decimal_ok(s):
            want = float(py_trim(s))
            if abs(want) < 3.4e38:
                assert got_float[i] == pytest.approx(want, rel=1e-6), repr(s)
        else:
            assert got_float[i] is None, repr(s)
        assert got_plain[i] == py_plain_int(s), repr(s)
        assert got_digits[i] == py_digit_run(s), repr(s)
        assert got_doc[i] == py_doc_id(s), repr(s)
