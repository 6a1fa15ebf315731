import datetime
import os

from statframe.sources.files import read_csv, save_and_reload, write_csv, write_parquet


def test_csv_round_trip_is_exact(spark, tmp_dir):
    rows = [
        (1, "", None, 'a,b "q"\nline\r\nx', datetime.datetime(2026, 1, 1, 10, 0, 0, 123456)),
        (2, None, "", "é😀<br />&nbsp;|'", None),
        (3, "\\", "NA", "null", datetime.datetime(2026, 6, 30, 23, 59)),
        (4, "  padded  ", "\n lead", "trail <br />\n", None),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, t timestamp")
    path = write_csv(df, os.path.join(tmp_dir, "out"), single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8", newline="") as fh:
        assert fh.readline().strip() == "id,a,b,c,t"
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_parquet_sink_and_reload(spark, tmp_dir):
    df = spark.createDataFrame([(1, "x"), (2, None)], "id long, v string")
    write_parquet(df, os.path.join(tmp_dir, "p"))
    assert sorted(spark.read.parquet(os.path.join(tmp_dir, "p")).collect()) == sorted(df.collect())
    assert sorted(save_and_reload(df, "reload_case").collect()) == sorted(df.collect())
