"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewmart.functions import dates, text
from reviewmart.functions import xml as xmlf
from reviewmart.plans import staging


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_tokens_follow_padding_and_split_rules(spark):
    values = ["Good, ok", "so_good", None, "", "   ", "a\tb\n", "  lead", "x y"]
    rows = one_column(spark, values).select(text.tokenize(text.pad_symbols(F.col("v"))).alias("t")).collect()
    got = [r.t for r in rows]
    assert got[0] == ["good", ",", "", "ok"]
    assert got[1] == ["so", "_", "good"]
    assert got[2] is None
    assert got[3] == [""]
    assert got[4] == []
    assert got[5] == ["a", "", "", "b"]
    assert got[6] == ["", "", "lead"]
    assert got[7] == ["x", " ", "y"]


def test_distinct_tokens_keep_first_occurrence(spark):
    row = one_column(spark, ["b a b c a"]).select(text.review_tokens(F.col("v")).alias("t")).first()
    assert row.t == ["b", "a", "c"]


def test_stop_words_ignore_case_and_keep_repeats(spark):
    df = spark.createDataFrame([(["a", "a", "B"],)], "t array<string>")
    assert df.select(text.remove_stop_words(F.col("t"), ["b"]).alias("r")).first().r == ["a", "a"]


def test_positive_flag_cases(spark):
    positives = ["Good!", "(GREAT)", "so_good", "goodé", "not good", "x excelent", "GoOd"]
    negatives = ["goodness", "good2", "gr8", "excellent", None, "", "goo d"]
    df = one_column(spark, positives + negatives)
    flags = [r.f for r in df.select(text.positive_flag(F.col("v")).alias("f")).collect()]
    assert flags == [1] * len(positives) + [0] * len(negatives)


def test_stop_word_can_never_match(spark):
    df = one_column(spark, ["good", "great"])
    flags = [r.f for r in df.select(text.positive_flag(F.col("v"), stop_words=["GOOD"]).alias("f")).collect()]
    assert flags == [0, 1]


# Texts drawn from letters, digits, separators and non-ASCII characters.
_ALPHABET = st.sampled_from(list("goodGOODgreatexcelntx2 _-'éK\n\t,.!<>/") + ["good", "Great", "excelent"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(_ALPHABET, max_size=12).map("".join), min_size=1, max_size=8))
def test_flag_equals_token_membership(spark, texts):
    df = one_column(spark, texts)
    rows = df.select(
        text.positive_flag(F.col("v")).alias("f"),
        text.review_tokens(F.col("v")).alias("t"),
        text.words(F.col("v")).alias("w"),
    ).collect()
    for value, row in zip(texts, rows):
        has = bool(set(row.t or []) & {"good", "great", "excelent"})
        assert row.f == int(has), value
        expected_words = [w.lower() for w in re.findall("[A-Za-z0-9]+", value)]
        assert row.w == expected_words


def test_appending_text_never_clears_the_flag(spark):
    # Appended text starts a new word; text glued onto the last word ("good" + "2") changes that word.
    base = ["good", "x great", "excelent."]
    df = one_column(spark, [b + suffix for b in base for suffix in ["", " more", " good2", "_x", ".", "\nnot"]])
    assert all(r.f == 1 for r in df.select(text.positive_flag(F.col("v")).alias("f")).collect())


def xml_row(spark, doc):
    raw = spark.createDataFrame([(1, doc)], "id_review bigint, log string")
    return staging.parse_logs(raw).first()


def test_xml_first_non_empty_element(spark):
    doc = "<reviewlog><log><device></device><device>x</device><device>y</device><os> x </os><location>x&amp;y</location></log></reviewlog>"
    row = xml_row(spark, doc)
    assert row.device == "x"
    assert row.os == " x "
    assert row.location == "x&y"
    assert row.ip is None
    assert row.problem is None


def test_xml_declaration_and_pretty_printing(spark):
    doc = '<?xml version="1.0" encoding="UTF-8"?>\n<reviewlog>\n  <log>\n    <logDate>02-29-2020</logDate>\n  </log>\n</reviewlog>'
    row = xml_row(spark, doc)
    assert row.log_date == dt.date(2020, 2, 29)
    assert row.problem is None


def test_xml_problems(spark):
    assert xml_row(spark, None).problem == xmlf.NULL_DOCUMENT
    assert xml_row(spark, "<reviewlog><log><device>a</device></log>").problem == xmlf.NOT_WELL_FORMED
    # Made-up damaged documents: text after the root, an unclosed element.
    assert xml_row(spark, "<reviewlog><log><device>a</device></log></reviewlog>junk").problem == xmlf.NOT_WELL_FORMED
    assert xml_row(spark, "<reviewlog><log><device>a</device></reviewlog>").problem == xmlf.NOT_WELL_FORMED
    trailing = xml_row(spark, "<reviewlog><log><device>a</device></log></reviewlog>\n <!-- end -->\n")
    assert trailing.problem is None and trailing.device == "a"
    wrong = xml_row(spark, "<reviewLog><log><device>a</device></log></reviewLog>")
    assert wrong.problem == xmlf.WRONG_ROOT
    assert wrong.device is None


def test_xml_strict_mode_fails_on_malformed(spark):
    raw = spark.createDataFrame([(1, "<reviewlog><log>")], "id_review bigint, log string")
    try:
        staging.stg_log_review(raw, strict=True).collect()
    except Exception as exc:  # the job must fail
        assert "not well-formed" in str(exc)
    else:
        raise AssertionError("a malformed document must fail the strict job")


def test_log_dates(spark):
    values = ["02-30-2021", "4-5-2021", "02-29-2020", "13-45-2021", "2021-05-04", " 04-10-2021 ", None]
    rows = one_column(spark, values).select(dates.parse_log_date(F.col("v")).alias("d")).collect()
    assert [r.d for r in rows] == [None, None, dt.date(2020, 2, 29), None, None, None, None]


def test_invoice_times(spark):
    values = ["12/1/2010 8:26", "2/30/2011 10:15", "2011-05-04 10:15:00", "", " ", None, "1/1/2011 24:00", "1/1/2011 9:5"]
    rows = one_column(spark, values).select(
        dates.parse_invoice_time(F.col("v")).alias("t"), dates.is_bad_invoice_time(F.col("v")).alias("bad")
    ).collect()
    assert rows[0].t == dt.datetime(2010, 12, 1, 8, 26) and not rows[0].bad
    assert rows[1].t is None and rows[1].bad
    assert rows[2].t == dt.datetime(2011, 5, 4, 10, 15) and not rows[2].bad
    assert rows[3].t is None and not rows[3].bad
    assert rows[4].bad
    assert rows[5].t is None and not rows[5].bad
    assert rows[6].bad and rows[7].bad


def test_invoice_times_take_no_line_feed(spark):
    texts = spark.createDataFrame([("12/1/2010 8:26",), ("12/1/2010 8:26\n",), ("2010-12-01 08:26:00\n",)], "t string")
    assert [r[0] is not None for r in texts.select(dates.parse_invoice_time(F.col("t"))).collect()] == [True, False, False]


def test_log_documents_with_text_around_the_root(spark):
    # Made up for the test: one good document, damaged in different ways.
    good = "<reviewlog><log><device>Tablet</device></log></reviewlog>"
    cases = {
        good: (None, "Tablet"),
        good + " " * 20_000: (None, "Tablet"),
        good + good: (xmlf.NOT_WELL_FORMED, None),
        good + "text": (xmlf.NOT_WELL_FORMED, None),
        good.replace("device", "Device"): (None, None),
        good.replace("reviewlog", "other"): (xmlf.WRONG_ROOT, None),
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "id_review long, log string")
    got = {r.log: (r.problem, r.device) for r in staging.parse_logs(rows).collect()}
    assert got == cases


def test_log_documents_as_an_xml_parser_reads_them(spark):
    # Made up for the test: well-formed documents that look unusual, and damaged ones.
    good = "<reviewlog><log><device>Tablet</device></log></reviewlog>"
    cases = {
        "<!-- note -->\n" * 100_000 + good: (None, "Tablet"),
        "<!DOCTYPE reviewlog>" + good: (None, "Tablet"),
        f"<!-- {good} -->{good}<!-- </reviewlog> -->": (None, "Tablet"),
        "<reviewlog><log><Device>a</Device><device></device></log></reviewlog>": (None, None),
        "<reviewlog><log><device><![CDATA[</reviewlog>]]></device></log></reviewlog>": (None, "</reviewlog>"),
        "<reviewlog><other><device>a</device></other><log/><log><device>b</device></log></reviewlog>": (None, "b"),
        "<reviewlog>" + "<log>" * 2000 + "</log>" * 2000 + "</reviewlog>": (None, None),
        "<reviewlog><log><device>&unknown;</device></log></reviewlog>": (xmlf.NOT_WELL_FORMED, None),
        "": (xmlf.NOT_WELL_FORMED, None),
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "id_review long, log string")
    got = {r.log: (r.problem, r.device) for r in staging.parse_logs(rows).collect()}
    assert got == cases


def test_invoice_times_are_split_once(spark):
    times = spark.createDataFrame([("12/1/2010 8:26",)], "t string").select(dates.parse_invoice_time(F.col("t")).alias("time"))
    assert times._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
