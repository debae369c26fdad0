"""Random rating files and catalogue lines parsed by Spark and by a plain statement of the rules.

The files are random combinations of made-up pieces chosen to hit the edge cases: padding,
CR, signs, leading zeros, -1, full-width digits, trailing commas and header look-alikes.
"""

from __future__ import annotations

import random
import re

from cinerank.sources import rating_files as rp
from cinerank.sources import title_lines as tp

_INTEGER = re.compile(r"[+-]?[0-9]+")
_CONTROLS = "".join(chr(c) for c in range(0x21))
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def usable(text: str, low: int, high: int):
    if not _INTEGER.fullmatch(text):
        return None
    value = int(text)
    if value < low or value > high or value == -1:
        return None
    return value


def expected_ratings(files):
    rows = set()
    for _, content in files:
        colon = content.find(":")
        if colon < 0:
            continue
        movie = usable(content[:colon], LONG_MIN, LONG_MAX)
        if movie is None:
            continue
        newline = content.find("\n")
        body = content[newline + 1 :] if newline >= 0 else ""
        body = body.rstrip("\n")
        for line in body.split("\n") if body else []:
            fields = line.rstrip(",").split(",") if line.rstrip(",") else [""]
            if len(fields) != 3:
                continue
            customer = usable(fields[0].strip(_CONTROLS), LONG_MIN, LONG_MAX)
            rating = usable(fields[1].strip(_CONTROLS), INT_MIN, INT_MAX)
            if customer is not None and rating is not None:
                rows.add((movie, customer, rating, fields[2].strip(_CONTROLS)))
    return rows


PIECES = ["1", "7", "007", "+3", "-1", "-01", "-5", " 2", "3 ", "\t4", "x", "１", "", "2147483648",
          "99999999999999999999", "5.0", "2005-01-01", " d ", "\r", "a:b"]


def random_line(rng: random.Random) -> str:
    fields = [rng.choice(PIECES) for _ in range(rng.choice([1, 2, 3, 3, 3, 4]))]
    line = ",".join(fields) + rng.choice(["", "", ",", ",,", "\r", ",\r", " "])
    return line if rng.random() > 0.05 else "12:"


def random_file(rng: random.Random, index: int):
    header = rng.choice(["5", "12", "+7", "007", "-1", " 5", "﻿5", "x", "9999999999"])
    sep = rng.choice([":", ":", ":", ""])
    ending = rng.choice(["\n", "\r\n"])
    lines = [random_line(rng) for _ in range(rng.randint(0, 8))]
    content = header + sep + ending + ending.join(lines) + rng.choice(["", ending, ending * 2])
    return (f"f{index}.txt", content)


def test_random_rating_files_match_the_rules(spark):
    rng = random.Random(20070101)
    files = [random_file(rng, i) for i in range(400)]
    df = spark.createDataFrame(files, "file_path string, content string")
    got = {tuple(r) for r in rp.parse_rating_files(df).collect()}
    assert got == expected_ratings(files)
    assert got, "the random files should yield some ratings"


def expected_titles(lines):
    rows = {}
    for line_id, line in lines:
        parts = line.split(",", 2)
        if len(parts) < 3:
            continue
        movie = usable(parts[0].strip(_CONTROLS), LONG_MIN, LONG_MAX)
        year = usable(parts[1].strip(_CONTROLS), INT_MIN, INT_MAX)
        title = parts[2].strip(_CONTROLS)
        if movie is not None and title:
            rows[line_id] = (movie, year, title)
    return rows


def test_random_catalogue_lines_match_the_rules(spark):
    rng = random.Random(19991111)
    titles = ["A", " B, c ", '"Q"', "", "   ", "x,y,z", "Über\r"]
    lines = []
    for line_id in range(300):
        fields = [rng.choice(PIECES), rng.choice(PIECES + ["NULL"]), rng.choice(titles)]
        lines.append((line_id, ",".join(fields[: rng.choice([1, 2, 3, 3, 3])])))
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = {r.line_id: (r.movie_id, r.year, r.title) for r in tp.parse_title_lines(df).collect()}
    assert got == expected_titles(lines)
    assert got
