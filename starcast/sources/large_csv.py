"""Reading one CSV file, however large, with many tasks.

Whether a line begins a record depends on every quote before it, so a task that starts in
the middle of a file can't know.  But there are only two cases: it starts inside a
quoted field or outside.  A first pass runs over all byte ranges at once and notes for both
cases how each range ends and how many records begin in it.  Going through these few
numbers in file order settles every range's case and its first record number; a second pass
then parses all ranges at once.  Records cut by the end of a range are put together afterwards.

The rules are those of uploaded files: a field is quoted only if it starts with a
quote, and quotes elsewhere are ordinary characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import make_importable
from starcast.sources.csv_uploads import BOM, RECORD_SCHEMA, SNAKE_NAMES, field_positions, parse_lines, validate_records
from starcast.sources.tables import write_table

SUMMARY = "file string, start bigint, head string, " + ", ".join(
    f"{name}_{case} {kind}" for case in ("outside", "inside") for name, kind in (("ends_inside", "boolean"), ("records", "bigint")))
PARSED = ("file string, record_no bigint, start bigint, piece string, n_fields int, "
          + ", ".join(f"raw_{n} string" for n in SNAKE_NAMES))


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line, given whether one is at its start."""
    if '"' not in line:
        return inside
    at = 0
    while True:
        if inside or line.startswith('"', at):
            at += not inside
            while (at := line.find('"', at)) >= 0 and line.startswith('"', at + 1):
                at += 2
            if at < 0:
                return True
            inside = False
        at = line.find(",", at) + 1
        if not at:
            return False


def begins_record(line: str) -> bool:
    return line not in ("", "\r")


def _ranges(pdfs: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The lines of a task by the byte range that they come from."""
    rows = (row for pdf in pdfs for row in zip(pdf["file"], pdf["start"], pdf["value"]))
    for key, group in groupby(rows, key=lambda row: row[:2]):
        yield key, (line for *_, line in group)


def _summaries(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for (file, start), lines in _ranges(pdfs):
        head, inside, records = None, [False, True], [0, 0]
        for line in lines:
            if head is None and begins_record(line):
                head = line
            for case in (0, 1):
                records[case] += not inside[case] and begins_record(line)
                inside[case] = ends_inside(line, inside[case])
        yield pd.DataFrame([(file, start, head if start == 0 else None, inside[0], records[0], inside[1], records[1])],
                           columns=[c.split()[0] for c in SUMMARY.split(", ")])


@contextmanager
def same_ranges(spark: SparkSession):
    """Cut files alike in both passes, even if executors come or go between them."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def settle(summaries: list) -> tuple[dict[tuple[str, int], tuple[bool, int]], dict[str, list[str]], list[tuple[str, int]]]:
    """Each range's case and first record number, the files' headers, and their cut-off last records."""
    cases, headers, cut_off = {}, {}, []
    for file, ranges in groupby(sorted(summaries, key=lambda r: (r.file, r.start)), key=lambda r: r.file):
        inside, number = False, 0  # the header is record 0
        for r in ranges:
            if r.start == 0:
                headers[file] = [(h or "").strip().lower() for h in next(iter(parse_lines((r.head or "").removeprefix(BOM))), [])]
            cases[file, r.start] = inside, number
            number += r.records_inside if inside else r.records_outside
            inside = r.ends_inside_inside if inside else r.ends_inside_outside
        if inside and number > 1:
            cut_off.append((file, number - 1))
    return cases, headers, cut_off


def read_large_csv(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The records of a review CSV file, or of several in a folder, as text fields; written below ``folder``.

    Columns are those of parsed uploads, with a hash of the file's path as upload_id.  A last record
    that is cut off inside quotes has the flag ``truncated`` and no fields.
    """
    make_importable(spark)
    with same_ranges(spark):
        lines = spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
        # A row for each range of many megabytes: a few numbers, even for the largest files.
        cases, headers, cut_off = settle(lines.mapInPandas(_summaries, SUMMARY).collect())
        known = spark.sparkContext.broadcast((cases, headers, dict(cut_off)))
        parsed = write_table(lines.mapInPandas(lambda pdfs: _records(pdfs, *known.value), PARSED), f"{folder}/ranges")
    pieces = (parsed.filter("piece is not null").groupBy("file", "record_no")
              .agg(F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("pieces"))
              .select("file", "record_no", F.array_join("pieces.piece", "\n").alias("piece")))
    joined = pieces.mapInPandas(lambda pdfs: _joined(pdfs, known.value[1]), PARSED)
    whole = parsed.filter("piece is null").unionByName(joined).withColumn("truncated", F.lit(False))
    if cut_off:
        last = spark.createDataFrame(cut_off, "file string, record_no bigint").withColumn("truncated", F.lit(True))
        whole = whole.unionByName(last, allowMissingColumns=True)
    return whole.select(F.xxhash64("file").alias("upload_id"), *[f.name for f in RECORD_SCHEMA.fields[1:]])


def _frame(records: int, **columns) -> pd.DataFrame:
    return pd.DataFrame(dict.fromkeys(c.split()[0] for c in PARSED.split(", ")) | columns, index=range(records))


def _fields(file: str, start: int, first: int, records: list[list[str | None]], header: list[str]) -> pd.DataFrame:
    fields = {f"raw_{snake}": [r[j] if j is not None and j < len(r) else None for r in records]
              for snake, j in field_positions(header).items()}
    return _frame(len(records), file=file, start=start, record_no=list(range(first, first + len(records))),
                  n_fields=[len(r) for r in records], **fields)


def _records(pdfs: Iterator[pd.DataFrame], cases: dict, headers: dict, cut_off: dict) -> Iterator[pd.DataFrame]:
    """Whole records of each range, and as ``piece`` what belongs to a record that isn't whole in it."""
    for (file, start), lines in _ranges(pdfs):
        if (file, start) not in cases:
            raise RuntimeError(f"{file} was cut into other ranges than in the first pass")
        inside, number = cases[file, start]
        number -= 1  # of the record at hand
        piece = lambda held: _frame(1, file=file, record_no=number, start=start, piece="\n".join(held))
        torn, held, whole, first, size = inside, [], [], number + 1, 0
        for line in lines:
            if start == 0 and number < 0:
                line = line.removeprefix(BOM)
            if not inside:
                if not begins_record(line):
                    continue
                number += 1
            held.append(line)
            inside = ends_inside(line, inside)
            if inside:
                continue
            if torn:  # its beginning lies in an earlier range
                yield piece(held)
                torn = False
            else:
                whole += held
                size += sum(map(len, held))
            held = []
            if size > 4_000_000:
                yield from _whole(file, start, whole, first, headers[file])
                whole, first, size = [], number + 1, 0
        if whole:
            yield from _whole(file, start, whole, first, headers[file])
        if held and cut_off.get(file) != number:
            yield piece(held)


def _whole(file: str, start: int, lines: list[str], first: int, header: list[str]) -> Iterator[pd.DataFrame]:
    records = parse_lines("\n".join(lines))
    skip = first == 0  # the header
    if len(records) > skip:
        yield _fields(file, start, first + skip, records[skip:], header)


def _joined(pdfs: Iterator[pd.DataFrame], headers: dict) -> Iterator[pd.DataFrame]:
    for pdf in pdfs:
        for file, number, piece in zip(pdf["file"], pdf["record_no"], pdf["piece"]):
            if number > 0:
                yield _fields(file, 0, number, parse_lines(piece), headers[file])


def load_reviews(spark: SparkSession, path: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The typed reviews of a large CSV file and the quarantine of its invalid records, both written below ``folder``."""
    records = read_large_csv(spark, path, folder)
    valid, quarantine = validate_records(records)
    return write_table(valid, f"{folder}/reviews"), write_table(quarantine, f"{folder}/quarantine")
