import csv
import io
import os

from pyspark.sql import types as T

from tidewater.operators import posts as P

SMALL = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("loc", T.IntegerType()),
                      T.StructField("d", T.StringType())])


def records(spark, text, schema=SMALL):
    files = spark.createDataFrame([("f1", text)], "file_path string, content string")
    return P.type_records(P.split_records(files), schema)


def test_malformed_cases(spark):
    # Malformed lines made up for the test.
    lines = ["id\tloc\td", "1\t5\tok", "2\t3000000000\tbig", "x\t1\tbad", "4\t1", "5\t1\ta\textra", "6\t\t",
             '7\t1\t"l1\nl2"', "8\t1.0\tf", '9\t1\t"say ""hi"""']
    out = records(spark, "\n".join(lines) + "\n").collect()
    good = {r["id"]: r for r in out if r["ok"]}
    bad = sorted(r["record"] for r in out if not r["ok"])
    assert sorted(good) == [1, 6, 7, 9]
    assert good[6]["loc"] is None and good[6]["d"] is None
    assert good[7]["d"] == "l1\nl2"
    assert good[9]["d"] == 'say "hi"'
    assert bad == sorted(["2\t3000000000\tbig", "x\t1\tbad", "4\t1", "5\t1\ta\textra", "8\t1.0\tf"])


def test_crlf_and_quoted_tabs(spark):
    text = 'id\tloc\td\r\n1\t2\t"a\tb"\r\n3\t4\t""\r\n'
    out = {r["id"]: r["d"] for r in records(spark, text).filter("ok").collect()}
    assert out == {1: "a\tb", 3: ""}


def test_counts_match_python_csv(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(f"{root}/post_files.parquet")
    parsed = P.parse_posts(files)
    expect_total = 0
    expect_good = 0
    for row in files.collect():
        recs = list(csv.reader(io.StringIO(row["content"], newline=""), delimiter="\t", quotechar='"'))[1:]
        expect_total += len(recs)
        for r in recs:
            if len(r) != 10:
                continue
            ok = True
            for i in (0, 1, 3, 4, 6, 8, 9):
                v = r[i]
                if v != "" and not (v.lstrip("-").isdigit() and -2**31 <= int(v) < 2**31):
                    ok = False
            expect_good += ok
    assert parsed.count() == expect_total
    assert parsed.filter("ok").count() == expect_good


def test_line_feeds_replaced_for_load(spark):
    df = spark.createDataFrame([(1, "a\nb\n")], "sid int, description string")
    assert P.posts_for_load(df).first()["description"] == "a b "


def test_reject_reasons(spark):
    # Malformed lines made up for the test.
    lines = ["id\tloc\td", "1\t5\tok", "2\t3000000000\tbig", "4\t1", "6\t7\t8", '5\t1\t"open']
    out = {r["record"].split("\t")[0]: r["reason"] for r in records(spark, "\n".join(lines)).collect()}
    assert out["1"] is None and out["2"] == "integer" and out["4"] == "fields" and out["6"] is None
    assert out["5"] == "quote"


def test_drop_malformed_from_files(spark, tmp_dir):
    from tidewater.sources.files import drop_malformed

    path = os.path.join(tmp_dir, "in.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id\tloc\td\n1\t5\tok\nx\t1\tbad\n7\t1\t"l1\nl2"\n9\t1\t"say ""hi"""\n')
    good, bad = drop_malformed(spark, path, SMALL, os.path.join(tmp_dir, "stage"))
    assert sorted((r["id"], r["d"]) for r in good.collect()) == [(1, "ok"), (7, "l1\nl2"), (9, 'say "hi"')]
    assert bad.count() == 1


def test_a_stray_quote_stays_in_its_own_record(spark):
    # Made-up file: a quote inside an unquoted field, CRLF inside quotes, a blank line, an open quote at the end.
    text = 'h\ta\n1\t5" pipe\n2\t"x\r\ny\t""z"""\r\n\n3\t"open\n'
    rows = P.split_records(spark.createDataFrame([("f", text)], "file_path string, content string"))
    got = {r.record_no: r.fields for r in rows.select("record_no", P.split_fields(rows.record).alias("fields")).collect()}
    assert got == {1: ["1", '5" pipe'], 2: ["2", '"x\r\ny\t""z"""'], 3: [""], 4: ["3", '"open']}


def test_an_integer_with_a_line_feed_is_malformed(spark):
    one = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r[0] for r in one.select(one.t.rlike(P.INT_TEXT)).collect()] == [False, True]
