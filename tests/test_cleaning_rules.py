"""Cleaning rules on literal values and on small feeds made for each rule, including dirty and odd cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitlens import config as C
from transitlens import schemas
from transitlens.functions import parse_stop_id, repair_coordinate, trim_ws
from transitlens.operators import cleaning
from transitlens.plans.model import StopModel


def feed(spark, rows):
    """A raw feed from (row number, id, name, lat, lon, routes) tuples."""
    return spark.createDataFrame(rows, schemas.RAW_FEED)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("text, expected", [
    ("38.415268", 38.415268),
    ("3.841.526.836.260.150", 38.41526836260150),
    ("Temmuz38", None),
    ("", None),
    ("384.151", 38.4151),
    ("27.Ara", None),
    ("38", None),
    ("38,41", 38.41),
    ("-38.41", -38.41),
    ("138.4", 13.84),
    ("  38.5 ", 38.5),
])
def test_repair_coordinate(spark, text, expected):
    [got] = one_column(spark, [text], lambda c: repair_coordinate(trim_ws(c)))
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize("text, expected", [
    ("12.0", 12), ("1e3", 1000), ("-4", -4), ("007", 7), ("+5", 5), ("10007", 10007),
    ("12.5", None), ("1,5", None), ("0x10", None), ("inf", None), ("9223372036854775808", None),
    ("9223372036854775807", 9223372036854775807), ("X10023", None), ("", None), ("1.5e1", 15), ("150e-1", 15),
    ("\t 10023 ", 10023),
])
def test_parse_stop_id(spark, text, expected):
    [got] = one_column(spark, [text], lambda c: parse_stop_id(trim_ws(c)))
    assert got == expected


@pytest.mark.parametrize("text, valid, invalid", [
    ("21-910-920", ["21", "910", "920"], []),
    ("21-910-21-910", ["21", "910"], []),
    ("21-ABC-910", ["21", "910"], ["ABC"]),
    ("Eyl.82", [], ["Eyl.82"]),
    ("007 - 7--", ["007", "7"], []),
    ("-", [], []),
    (None, [], []),
    ("NA", [], []),
    (" 12A - 12A - İptal ", [], ["12A", "İptal"]),
])
def test_route_lists(spark, text, valid, invalid):
    parsed = cleaning.parse_feed(feed(spark, [(2, "1", "a", "38.4", "27.1", text)]))
    row = parsed.select("valid_routes", "invalid_routes").first()
    assert (row.valid_routes, row.invalid_routes) == (valid, invalid)


def test_spellings_of_one_id_are_one_stop_with_the_attributes_of_the_lowest_record(spark):
    rows = [(90, " 31 ", "Sahil", "0", "0", "8"), (12, "31.0", "Iskele", "38.2", "26.9", None), (55, "0031", "Kale", "38.3", "26.8", "5-X1")]
    m = StopModel.from_feed(feed(spark, rows))
    assert [tuple(r) for r in m.stops.collect()] == [(31, "Iskele", 38.2, 26.9, 1)]
    assert {tuple(r) for r in m.stop_routes.collect()} == {(31, "8"), (31, "5")}
    assert m.rejected_rows.count() == 0


def test_an_id_that_is_no_whole_number_sets_the_record_aside(spark):
    m = StopModel.from_feed(feed(spark, [(7, "31/2", " Pazar ", "38.2", "x", "8")]))
    assert [tuple(r) for r in m.rejected_rows.collect()] == [(7, "31/2", "Pazar", "38.2", "x", "8", C.REASON_BAD_ID)]
    assert m.stops.count() == m.stop_routes.count() == m.routes.count() == 0


def test_repeated_stop_records(spark):
    rows = [(2, "7", "Han", "38.1", "27.1", "1-2"), (3, "007", " Han ", "38.10", "27.1", "2-1-2"), (4, "7.0", "HAN", None, "27.1", "-"),
            (5, "8", None, None, None, None), (6, "8", C.FILL_STOP_NAME, "9", "9", "X"), (7, "9", "Alone", "38.1", "27.1", "1"),
            (8, None, "a", "1", "1", "1"), (9, None, "a", "1", "1", "1")]
    found = cleaning.repeated_stop_records(cleaning.parse_feed(feed(spark, rows)))
    assert sorted(tuple(r) for r in found.collect()) == [(7, 3, 2, 2, 2, 2), (8, 2, 5, 1, 1, 1)]


def test_issue_log_rules_and_numbering(spark):
    rows = [
        (2, "X7", "  ", None, "27.Ara", "5-ABC-ABC-Eyl.82"),
        (3, "8", "Hill", "41.5", " ", "NA"),
        (4, "9", "Depot", "38.4", "27.1", "-"),
    ]
    issues = cleaning.data_quality_issues(cleaning.parse_feed(feed(spark, rows))).orderBy("id").collect()
    got = [(r.id, r.issue_type, r.field_name, r.raw_value, r.source_row_number) for r in issues]
    assert got == [
        (1, C.ISSUE_BAD_ID, "DURAK_ID", "X7", 2),
        (2, C.ISSUE_MISSING_NAME, "DURAK_ADI", "", 2),
        (3, C.ISSUE_MISSING_LAT, "ENLEM", None, 2),
        (4, C.ISSUE_BAD_COORDINATE, "BOYLAM", "27.Ara", 2),
        (5, C.ISSUE_MISSING_LON, "BOYLAM", " ", 3),
        (6, C.ISSUE_BAD_COORDINATE, "ENLEM", "41.5", 3),
        (7, C.ISSUE_BAD_ROUTE, "DURAKTAN_GECEN_HATLAR", "ABC", 2),
        (8, C.ISSUE_BAD_ROUTE, "DURAKTAN_GECEN_HATLAR", "Eyl.82", 2),
        (9, C.ISSUE_MISSING_ROUTES, "DURAKTAN_GECEN_HATLAR", None, 3),
    ]
    assert issues[0].description == C.REASON_BAD_ID and issues[0].stop_id is None


def test_na_tokens_and_blank_rows(spark):
    rows = [(2, "NULL", "n/a", "#N/A", "<NA>", "None"), (3, " ", "", None, "\t", "　"), (4, "5", "x", "38.1", "27.1", "1")]
    f = feed(spark, rows)
    m = StopModel.from_feed(f)
    assert [r.rejection_reason for r in m.rejected_rows.orderBy("source_row_number").collect()] == [
        C.REASON_MISSING_ID, C.REASON_MISSING_ID]
    # NA tokens are content for the raw record count; the all-blank row is not.
    assert cleaning.count_feed_records(f).first()[0] == 2


def test_fill_name_and_exact_names(spark):
    rows = [(2, "1", None, "38.1", "27.1", "1"), (3, "2", "Lale Parkı", "38.1", "27.1", "1"),
            (4, "3", "LALE PARKI", "38.1", "27.1", "1"), (5, "4", "Lale Parkı", "38.1", "27.1", "1")]
    stops = StopModel.from_feed(feed(spark, rows)).stops
    assert stops.where("stop_id = 1").first().stop_name == C.FILL_STOP_NAME
    from transitlens.operators import reports
    names = [tuple(r) for r in reports.duplicate_stop_names(stops).collect()]
    assert names == [("Lale Parkı", 2)]


def test_stop_name_variants(spark):
    import unicodedata
    from transitlens.operators import reports
    # "PARKI" is the upper case of "Parkı" in Turkish and of "Parki" elsewhere.
    names = ["Lale Parki", "LALE PARKI", "Lale Parki", unicodedata.normalize("NFD", "Çarşı Meydanı"),
             "Çarşı Meydanı", "çarşı meydanı", "Hill", "Lale Parkı"]
    stops = spark.createDataFrame([(i, n, None, None, 0) for i, n in enumerate(names)], schemas.STOPS)
    got = [tuple(r) for r in reports.stop_name_variants(stops).collect()]
    nfd = unicodedata.normalize("NFD", "Çarşı Meydanı")
    expected_ca = sorted([nfd, "Çarşı Meydanı", "çarşı meydanı"])
    assert got == [
        ("LALE PARKI", 3, 4, "LALE PARKI | Lale Parki | Lale Parkı"),
        (expected_ca[0], 3, 3, " | ".join(expected_ca)),
    ]


def _exact_id(text: str):
    """Stop ID by exact decimal arithmetic: whole values that fit 64 bits, else None."""
    import re
    from decimal import Decimal, InvalidOperation
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    if value != value.to_integral_value():
        return None
    whole = int(value)
    return whole if -(2 ** 63) <= whole < 2 ** 63 else None


def test_stop_id_parser_against_exact_decimals(spark):
    import random
    rng = random.Random(11)
    pieces = ["", "0", "7", "12", "007", "9223372036854775807", "9223372036854775808", "10000", "5"]
    texts = set()
    while len(texts) < 400:
        sign = rng.choice(["", "", "-", "+"])
        whole = rng.choice(pieces + [str(rng.randint(0, 10 ** rng.randint(1, 20)))])
        frac = rng.choice(["", "", ".", ".0", ".00", ".5", ".25", "." + "0" * rng.randint(1, 25) + "1"])
        exp = rng.choice(["", "", "", "e0", "e3", "E-2", "e+1", "e-30", "e25", "e400"])
        text = sign + whole + frac + exp
        if text.strip("+-"):
            texts.add(text)
    texts = sorted(texts)
    got = one_column(spark, texts, lambda c: parse_stop_id(trim_ws(c)))
    assert {t: g for t, g in zip(texts, got)} == {t: _exact_id(t) for t in texts}
