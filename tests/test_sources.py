"""Parsing of the `::` export lines, including malformed and odd lines."""

from __future__ import annotations

from halfstar.sources.lines import parse_movie_lines, parse_rating_lines

LINES = "line_id long, batch_id int, line string"


def _lines(spark, texts):
    return spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], LINES)


def test_movie_lines_three_field_rule(spark):
    texts = ["1::A: B, The (1995)::X", '2::"Q" r (1989)::Z', "3::Only", "4::T::a::b",
             "﻿5::Bom (2000)::Drama\r", " 6 :: spaced ::g", "x::bad::id", "-7::neg::g",
             "", "0::zero::g"]
    parsed = parse_movie_lines(_lines(spark, texts))
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in parsed.valid.collect()}
    assert got == {1: ("A: B, The (1995)", "X"), 2: ('"Q" r (1989)', "Z"), 3: ("Only", ""),
                   4: ("T", "a::b"), 5: ("Bom (2000)", "Drama"), 6: (" spaced ", "g")}
    assert parsed.quarantine.count() == 4
    assert parsed.valid.count() + parsed.quarantine.count() == len(texts)


def test_rating_lines_rules(spark):
    texts = ["1::2::4::1231559813", "1::2::4.0::1231559813", " 3 :: 4 :: 2.5 :: 1231544561 ",
             "5::6::3.5::1231559813\r",
             "1::2::four::1231559813", "1::2::4,5::1231559813", "1::2::0.25::1231559813",
             "1::2::5.5::1231559813", "1::2::0::1231559813", "1::2::-1::1231559813",
             "1\t2\t4\t1231559813", "1::2::4", "1::2::4::5::6", "::2::4::1231559813",
             "1::2::4::1231559813000", "1::2::4::-5", "", "0::2::4::1"]
    parsed = parse_rating_lines(_lines(spark, texts))
    valid = sorted((r["line_id"], r["user_id"], r["movie_id"], r["rating"])
                   for r in parsed.valid.collect())
    assert valid == [(0, 1, 2, 4.0), (1, 1, 2, 4.0), (2, 3, 4, 2.5), (3, 5, 6, 3.5)]
    assert parsed.quarantine.count() == len(texts) - 4
    ts = parsed.valid.where("line_id = 0").first()["ts"]
    assert int(ts.timestamp()) == 1231559813
