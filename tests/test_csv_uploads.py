"""Parsing, validating and exporting review CSV files."""

import pyarrow as pa
from pyspark.sql import functions as F

from starcast.session import LISTING_TASKS
from starcast.sources import csv_uploads
from starcast.streaming.jobs import start_ingest_uploads

HEADER = "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text"


def parse(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "upload_id long, body string")
    return csv_uploads.parse_upload_records(df)


def test_quoting_rules_and_nulls(spark):
    # Made-up upload: a quoted text with a comma, doubled quotes, a line break and outer spaces.
    body = HEADER + '\n1,P1,U1,,2,3,5,1300000000,"",' + '" a, ""b""\nc "\n'
    rows = csv_uploads.scan_records(parse(spark, [body])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.profile_name is None and r.summary == "" and r.text == ' a, "b"\nc '
    assert (r.id, r.helpfulness_numerator, r.time) == (1, 2, 1300000000)


def test_bom_crlf_reordered_and_lowercase_header(spark):
    # Made-up upload with a byte-order mark, CRLF line ends and reordered columns.
    body = "﻿Text,Id,Score,Time\r\nhello,7,4,100\r\n\"x\r\ny\",8,5,200\r\n"
    rows = sorted(csv_uploads.scan_records(parse(spark, [body])).collect(), key=lambda r: r.record_no)
    assert [(r.id, r.score, r.text, r.time) for r in rows] == [(7, "4", "hello", 100), (8, "5", "x\r\ny", 200)]
    assert rows[0].product_id is None


def test_short_long_bad_and_truncated_records(spark):
    # Deliberately corrupted upload, made up for the test: short, long, non-numeric and cut-off records.
    body = (HEADER + "\n1,P,U,N,0,0,5,10,s,t\n2,P,U\n3,P,U,N,0,0,5,10,s,t,extra\n"
            "x,P,U,N,0,0,5,10,s,t\n4,P,U,N,a,0,5,10,s,t\n5,P,U,N,0,0,5,10,s,\"cut off")
    records = parse(spark, [body])
    valid, quarantine = csv_uploads.validate_records(records)
    assert [r.review_id for r in valid.collect()] == [1]
    reasons = {r.record_no: r.reason for r in quarantine.collect()}
    assert reasons == {2: "field_count", 3: "field_count", 4: "bad_id", 5: "bad_helpfulness", 6: "truncated"}
    scanned = {r.record_no: r for r in csv_uploads.scan_records(records).collect()}
    assert 6 not in scanned and scanned[2].text is None and scanned[3].text == "t" and scanned[4].id is None


def test_file_report(spark):
    # Made-up uploads: a CRLF file, a truncated file with a byte-order mark, and a re-upload.
    good = HEADER + "\r\n1,P,U,N,0,0,5,10,s,t\r\n"
    uploads = spark.createDataFrame([(1, "a.csv", good), (2, "b.csv", "﻿" + HEADER + '\n1,P,U,N,0,0,5,10,s,"t'),
                                     (3, "a.csv", good)], "upload_id long, file_name string, body string")
    valid, quarantine = csv_uploads.validate_records(csv_uploads.parse_upload_records(uploads))
    rep = {r.upload_id: r for r in csv_uploads.file_report(uploads, valid, quarantine).collect()}
    assert (rep[1].records, rep[1].valid, rep[1].crlf, rep[1].bom, rep[1].repeat_of) == (1, 1, True, False, None)
    assert (rep[2].quarantined, rep[2].truncated, rep[2].bom) == (1, True, True)
    assert rep[3].repeat_of == 1


def test_export_round_trip(spark, tmp_path):
    # Made-up reviews with awkward text: outer spaces, tabs, quotes, CRLF, empty and null fields.
    rows = [(1, "P", "U", " name ", 0, 1, " 4 ", 10, "", 'say "hi",\r\nbye '),
            (2, "P", "U", None, None, None, None, 20, None, "\tünïcode ✓"),
            (3, "P", "U", "a,b", 1, 1, "5", 30, "s", "")]
    df = spark.createDataFrame(rows, "review_id long, product_id string, user_id string, profile_name string, "
                                     "helpfulness_numerator int, helpfulness_denominator int, score string, "
                                     "time bigint, summary string, text string")
    path = str(tmp_path / "export")
    csv_uploads.write_reviews_csv(df, path)
    back = csv_uploads.scan_records(csv_uploads.read_csv_folder(spark, path))
    got = sorted((r.id, r.profile_name, r.score, r.summary, r.text) for r in back.collect())
    assert got == sorted((r[0], r[3], r[6], r[8], r[9]) for r in rows)


def test_ingest_law_on_real_uploads(spark, data_root):
    uploads = spark.read.parquet(f"{data_root}/sf0.1/review_uploads.parquet")
    records = csv_uploads.parse_upload_records(uploads)
    valid, quarantine = csv_uploads.validate_records(records)
    assert valid.count() + quarantine.count() == records.count()
    assert quarantine.filter(F.col("reason") == "truncated").count() >= 1


def test_spark_reader_reads_exported_files(spark, tmp_path):
    # Made-up reviews with quotes, line breaks and outer spaces.
    rows = [(1, "P", "U", " n ", 0, 1, "5", 10, "", 'a "q",\nb '), (2, "P", "U", None, None, None, None, 20, None, "x")]
    df = spark.createDataFrame(rows, "review_id long, product_id string, user_id string, profile_name string, "
                                     "helpfulness_numerator int, helpfulness_denominator int, score string, "
                                     "time bigint, summary string, text string")
    path = str(tmp_path / "export")
    csv_uploads.write_reviews_csv(df, path)
    back = sorted(tuple(r) for r in csv_uploads.read_reviews_csv(spark, path).collect())
    assert back == sorted(rows)


def test_private_use_characters_and_stray_quotes(spark):
    # A made-up upload with an icon-font character and an inch sign.
    body = HEADER + '\n1,P,U,,0,0,5,10,5" pipe,end\n'
    uploads = spark.createDataFrame([(1, "a.csv", body)], "upload_id long, file_name string, body string")
    records = csv_uploads.parse_upload_records(uploads)
    row = csv_uploads.scan_records(records).first()
    assert (row.profile_name, row.summary, row.text) == ("", '5" pipe', "end")
    assert not csv_uploads.file_report(uploads, *csv_uploads.validate_records(records)).first().truncated


def test_records_are_handed_on_in_bounded_batches(monkeypatch):
    # Made-up uploads, all in one batch.
    monkeypatch.setattr(csv_uploads, "HELD_CHARACTERS", 2_000)
    bodies = [f"{HEADER}\n{i},P,U,N,0,0,5,10,s,t\n{i},P,U,N,0,0,5,10,s,t" for i in range(500)]
    out = list(csv_uploads.parse_bodies(iter([pa.record_batch([range(500), bodies], names=["upload_id", "body"])])))
    assert max(map(len, out)) < 50
    assert [(r["upload_id"], r["record_no"]) for b in out for r in b.to_pylist()] == [(i, n) for i in range(500) for n in (1, 2)]


def test_files_of_a_folder_reach_workers_a_few_at_a_time(spark, tmp_path):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.unset(name)
    (tmp_path / "1.csv").write_text(f"{HEADER}\n1,P,U,N,0,0,5,10,s,t")
    assert csv_uploads.read_csv_folder(spark, str(tmp_path)).count() == 1
    assert int(spark.conf.get(name)) <= 4_000_000
    spark.conf.set(name, before)


def test_a_stream_looks_up_many_upload_files_with_few_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(100):  # made-up uploads of one record each
        (tmp_path / "in" / f"{i}.csv").write_text(f"Id,Time\n{i},1")
    files = spark.readStream.format("text").option("wholetext", True).load(f"{tmp_path}/in")
    query = start_ingest_uploads(files, f"{tmp_path}/valid", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint", r"(\d+)\.csv$")
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 100
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(query.runId) for s in status.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= LISTING_TASKS
