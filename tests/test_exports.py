"""CSV exports read back as they were written."""

from revlens.sources import sinks


def test_null_markers_in_texts_are_kept(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "\\\\\\N", "N", "\\", "a\\N", "\\N\n", 'say "\\N", twice', " ", "NA"]
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "row_index long, title string")
    sinks.write_csv(df, str(tmp_path / "out.csv"))
    back = sinks.read_csv(spark, str(tmp_path / "out.csv"), df.schema)
    assert sorted(map(tuple, back.collect())) == rows
