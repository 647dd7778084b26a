"""CSV export: quoting, embedded separators and line breaks, NULL versus empty text."""

import csv
import datetime as dt
import glob
import io

from waterline.plans import export
from waterline.session import work_path


def test_csv_round_trip(spark):
    rows = [('say "hi"', "a,b", "line1\nline2", dt.datetime(2024, 2, 7, 6, 6, 28, 403755)),
            (None, "", "plain", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, t timestamp_ntz")
    out = work_path(spark, "csv-test")
    export.write_csv(export.unqualified(df), out)
    back = export.read_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(p).read() for p in glob.glob(f"{out.removeprefix('file:')}/part-*"))
    assert "null" not in text
    assert {len(record) for record in csv.reader(io.StringIO(text))} == {4}
    assert text.splitlines()[0] == '"a","b","c","t"'
    assert ',"",' in text and '\n,"",' in text


def test_qualifiers_are_stripped(spark):
    df = spark.createDataFrame([(1,)], "x int").toDF("a.x")
    assert export.unqualified(df).columns == ["x"]


def test_empty_result_has_a_header(spark):
    df = spark.createDataFrame([], "a string, b int")
    out = work_path(spark, "csv-empty")
    export.write_csv(df, out)
    text = "".join(open(p).read() for p in glob.glob(f"{out.removeprefix('file:')}/part-*"))
    assert text == '"a","b"\n'
    assert export.read_csv(spark, out, df.schema).isEmpty()
