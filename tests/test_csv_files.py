"""Rows read from CSV equal those written: blanks, quotes, line breaks, and NULL apart from empty text."""

from tripseq.sources import csv_files

# Made-up profiles: texts chosen to be hard to store as CSV.
TRAIN = 'userid,gender,province,age\n1," a ""b"", c\\",,"x\ny"\n1," a ""b"", c\\",,"x\ny"\n'
TEST = 'userid,gender,province,age\n2,"", é ,NULL\n3,"\0",\0,"\0\0"\n'


def test_texts_come_back_as_they_were(spark, tmp_path):
    (tmp_path / "user_profiles_train.csv").write_text(TRAIN, encoding="utf-8")
    (tmp_path / "user_profiles_test.csv").write_text(TEST, encoding="utf-8")
    rows = csv_files.read_csv_table(spark, str(tmp_path), "user_profiles").collect()
    assert sorted(map(tuple, rows)) == [
        (1, ' a "b", c\\', None, "x\ny", "train"), (1, ' a "b", c\\', None, "x\ny", "train"), (2, "", " é ", "NULL", "test"), (3, "\0", "\0", "\0\0", "test")]


def test_files_without_text_are_split_among_tasks(spark, tmp_path):
    header = "userid,actionType,actionTime,arrived_at\n"
    rows = "".join(f"{i},5,{1500000000 + i},2017-07-14T02:40:00.000000Z\n" for i in range(20_000))
    for split in ("train", "test"):
        (tmp_path / f"user_actions_{split}.csv").write_text(header + rows, encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128k")
    try:
        table = csv_files.read_csv_table(spark, str(tmp_path), "user_actions")
        assert table.rdd.getNumPartitions() > 8
        assert table.count() == table.where("actionType = 5 and arrived_at is not null").count() == 40_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
