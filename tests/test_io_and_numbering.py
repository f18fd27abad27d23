"""Writers and readers round-trip exactly; record numbers and issue ids are gapless and repeatable."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from transitlens import schemas
from transitlens.operators.numbering import dense_rank_desc, sequential_ids, width_bucket
from transitlens.plans import jobs
from transitlens.plans.model import StopModel
from transitlens.sources import sinks
from transitlens.sources.raw_csv import read_raw_feed


def test_csv_report_keeps_quotes_spaces_and_turkish_letters(spark, scratch):
    rows = [(1, ' "Çınarlı"; Aktarma ', "İ ş ğ"), (2, "  ", None), (3, "a,b", "")]
    df = spark.createDataFrame(rows, "id long, name string, note string")
    path = os.path.join(scratch, "report")
    assert sinks.write_csv_report(df, path) == 3
    back = spark.read.schema("id long, name string, note string").option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][:2] == (1, ' "Çınarlı"; Aktarma ') and got[0][2] == "İ ş ğ"
    assert got[1][1] == "  "
    assert sinks.write_csv_report(df.limit(1), path) == 1
    assert spark.read.option("header", True).csv(path).count() == 1


def test_download_files_keep_every_value(spark, scratch):
    texts = ['a "quoted" part', "two\nlines", "three\r\nlines\r", " outer spaces\t", "a,b;c", "\\", '"', "'", "ğüşİ", None]
    rows = [(2 + k, text, "Name", "x", "27.1", text and f"{text}-1") for k, text in enumerate(texts)]
    model = StopModel.from_feed(spark.createDataFrame(rows, schemas.RAW_FEED))
    listed = {r.report_name: r for r in jobs.export_quality_reports(model, scratch).collect()}
    name = "filtrelenen_veri_kalitesi_sorunlari"
    found, headers = [], set()
    for part in sorted(glob.glob(os.path.join(scratch, name, "*.csv"))):
        with open(part, encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
            headers.add(",".join(header))
            found += [tuple(r) for r in records]
    issues = model.data_quality_issues.select("id", "issue_type", "stop_id", "field_name", "raw_value", "source_row_number", "description")
    assert headers == {listed[name].header} and len(found) == listed[name].row_count > len(texts)
    assert sorted(found) == sorted(tuple("" if v is None else str(v) for v in r) for r in issues.collect())
    assert (len(listed), listed["gecersiz_koordinatlar"].row_count) == (3, 0)


def test_each_export_file_is_read_by_its_own_header(spark, scratch):
    # Made-up exports with columns in different orders.
    for name, text in {"a": "DURAK_ID;DURAK_ADI;ENLEM;BOYLAM;DURAKTAN_GECEN_HATLAR\n1;One;38.1;27.1;5\n",
                       "b": '"BOYLAM";ENLEM; DURAK_ADI;NOTE;sDURAK_ID;DURAKTAN_GECEN_HATLAR\n27.2;38.2;"Two\nlines";n;2;6\n'}.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write(text)
    assert sorted(tuple(r) for r in read_raw_feed(spark, scratch).collect()) == [
        (2, "1", "One", "38.1", "27.1", "5"), (3, "2", "Two\nlines", "38.2", "27.2", "6")]
    with open(os.path.join(scratch, "a.csv"), "a", encoding="utf-8") as file:
        file.write("3;Three;38.1;27.1;5;one too many\n")
    for column in ("durak_id", "durak_adi", "source_row_number"):
        with pytest.raises(Exception, match="more fields than its header"):
            read_raw_feed(spark, scratch).select(column).collect()


def test_raw_export_ingest(spark, scratch):
    # A made-up export: BOM before the header, the `sDURAK_ID` header spelling, quoted cells with ';' and
    # doubled quotes, padded cells, NA tokens and an extra column.
    text = ("﻿sDURAK_ID;DURAK_ADI;ENLEM;BOYLAM;DURAKTAN_GECEN_HATLAR;EXTRA\n"
            '10001;"Lale ""Parkı""; Girişi";38.41;27.11;21-910;x\n'
            ' 10002 ;İkinci Durak;NA;27.13;;y\n'
            ';;;;;\n')
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("﻿sDURAK_ID;DURAK_ADI;ENLEM;BOYLAM;DURAKTAN_GECEN_HATLAR;EXTRA\n10003;Üçüncü;38.4;27.1;5;z\n")
    rows = [tuple(r) for r in read_raw_feed(spark, folder).orderBy("source_row_number").collect()]
    assert rows == [
        (2, "10001", 'Lale "Parkı"; Girişi', "38.41", "27.11", "21-910"),
        (3, " 10002 ", "İkinci Durak", "NA", "27.13", None),
        (4, None, None, None, None, None),
        (5, "10003", "Üçüncü", "38.4", "27.1", "5"),
    ]


def test_sequential_ids_are_gapless_and_repeatable(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("k"))
    order = [F.col("g"), F.col("k")]
    for width in (1, 64, 1 << 20):
        numbered = sequential_ids(df, order, [F.col("g"), width_bucket(F.col("k"), width)], "n")
        first = sorted((r.g, r.k, r.n) for r in numbered.collect())
        again = sorted((r.g, r.k, r.n) for r in numbered.repartition(3).collect())
        assert first == again
        assert [n for _, _, n in sorted(first, key=lambda t: (t[0], t[1]))] == list(range(1, 5001))


def test_dense_rank_desc(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 5), (4, 1)], "id int, v int")
    got = {r.id: r.rk for r in dense_rank_desc(df, "v", "rk").collect()}
    assert got == {1: 1, 3: 1, 2: 2, 4: 3}


def test_parquet_writer_counts_rows(spark, scratch):
    df = spark.createDataFrame([(1, "a", 38.0, 27.0, 1)], schemas.STOPS)
    assert sinks.write_parquet(df, os.path.join(scratch, "stops")) == 1


def test_raw_export_record_with_too_many_fields_fails(spark, scratch):
    # A made-up export whose second record carries one field more than the header.
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("DURAK_ID;DURAK_ADI;ENLEM;BOYLAM;DURAKTAN_GECEN_HATLAR\n1;a;38.4;27.1;5\n2;b;38.4;27.1;5;9\n")
    with pytest.raises(Exception, match="more fields than its header"):
        read_raw_feed(spark, folder).collect()


def test_issue_ids_do_not_depend_on_input_partitioning(spark, small_dir):
    from transitlens.operators import cleaning
    from transitlens.sources.tables import read_stop_feed
    feed = read_stop_feed(spark, small_dir)
    runs = []
    for parts in (1, 3, 7):
        issues = cleaning.data_quality_issues(cleaning.parse_feed(feed.repartition(parts)), bucket_width=16)
        runs.append(sorted(tuple(r) for r in issues.collect()))
    assert runs[0] == runs[1] == runs[2]
    assert [r[0] for r in runs[0]] == list(range(1, len(runs[0]) + 1))
