"""One CSV file read by many tasks gives the records that reading it in order gives."""

import random

import pytest

from starcast.sources import csv_uploads, large_csv

HEADER = ",".join(csv_uploads.CSV_HEADER)


def in_order(body):
    header, records, truncated = csv_uploads.split_records(body)
    at = csv_uploads.field_positions(header)
    rows = [(i + 1, len(r), *[r[j] if j is not None and j < len(r) else None for j in at.values()]) for i, r in enumerate(records)]
    return rows[:-1] if truncated else rows, truncated


@pytest.fixture
def small_ranges(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "700")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("seed", range(6))
def test_ranges_give_the_records_of_the_whole_file(spark, tmp_path, small_ranges, seed):
    # Made-up records with deliberately awkward fields: stray quotes, line breaks, long texts over several ranges.
    rng = random.Random(seed)
    fields = ["a", "", '""', '5" pipe', '"x, ""y"""', '"two\nlines"', '"\r\n"', 'q"', '"a"b"', "", "é x", "lone\rreturn",
              f'"{"long text, " * 200}"', '"a\n\n""b""\n,"']
    end = "\r\n" if seed % 2 else "\n"
    records = [",".join([str(i), *rng.choices(fields, k=rng.choice([9, 9, 9, 4, 10]))]) for i in range(150)]
    body = ("﻿" if seed == 3 else "") + end.join([HEADER, *records[:70], "", *records[70:]]) + (end if seed < 4 else end + '7,"cut off\n, here')
    (tmp_path / "reviews.csv").write_bytes(body.encode())
    found = large_csv.read_large_csv(spark, str(tmp_path / "reviews.csv"), str(tmp_path / "out"))
    wanted, truncated = in_order(body)
    rows = sorted(found.drop("upload_id").collect(), key=lambda r: r.record_no)
    assert [(r.record_no, *r[1:2], *r[3:]) for r in rows if not r.truncated] == wanted
    assert [r.record_no for r in rows if r.truncated] == ([len(wanted) + 1] if truncated else [])
    assert spark.read.text(str(tmp_path / "reviews.csv")).rdd.getNumPartitions() > 10


def test_typed_reviews_and_quarantine(spark, tmp_path, small_ranges):
    # A made-up file with a record that lacks fields and one with a bad id.
    good = [f"{i},P,U,N,0,1,5,{i},s,t" for i in range(1, 200)]
    (tmp_path / "r.csv").write_text("\n".join([HEADER, *good, "300,P", "x,P,U,N,0,1,5,1,s,t"]))
    valid, quarantine = large_csv.load_reviews(spark, str(tmp_path / "r.csv"), str(tmp_path / "out"))
    assert sorted((r.record_no, r.review_id) for r in valid.collect()) == [(i, i) for i in range(1, 200)]
    assert {r.record_no: r.reason for r in quarantine.collect()} == {200: "field_count", 201: "bad_id"}
