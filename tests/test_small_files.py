"""Landing folders hold many small files; neither reading nor writing may cost a task or a file for each of them."""

from pathlib import Path

from pyspark.sql import functions as F
from ledgerline.runtime import prepare
from ledgerline.sources import csv_landing
from ledgerline.sources.csv_landing import read_files
from ledgerline.streaming import tables
from ledgerline.streaming.landing import LandingJob


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path):
    paths = []
    for i in range(150):
        path = tmp_path / f"{i}.csv"
        path.write_text(f"id,amount\n{i},5\n")
        paths.append(str(path))
    context = spark.sparkContext
    context.setJobGroup("look-up", "files of a landing folder")
    try:
        rows = read_files(prepare(spark), paths)
        jobs = [context.statusTracker().getJobInfo(job) for job in context.statusTracker().getJobIdsForGroup("look-up")]
        assert jobs and all(context.statusTracker().getStageInfo(stage).numTasks <= 64 for job in jobs for stage in job.stageIds)
        assert rows.select("id").distinct().count() == 150
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_partitions_get_few_files_from_many_tasks(spark, tmp_path):
    rows = spark.range(3000).repartition(30).withColumn("day", F.col("id") % 5)
    tables.write_batch(rows, f"{tmp_path}/batches", 0, partition_by=["day"])
    tables.replace_partitions(spark, rows, f"{tmp_path}/days", ["day"])
    for table in ("batches", "days"):
        assert len(list(Path(tmp_path, table).rglob("*.parquet"))) <= 10
        assert tables.read(spark, f"{tmp_path}/{table}").select("id").distinct().count() == 3000


def test_many_landed_files_become_few_table_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for i in range(300):
        (folder / f"{i}.csv").write_text(f"id,amount\n{i},5\n")
    job = LandingJob(None, str(folder), f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert job.run(spark) == 1
    assert len(list(Path(tmp_path, "table").rglob("*.parquet"))) <= 4
    assert job.table(spark).select("id").distinct().count() == 300


def test_files_are_split_into_lines_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,amount\n1,5\n")
    plan = read_files(spark, [str(tmp_path / "a.csv")])._jdf.queryExecution().executedPlan().toString()
    # each scan also shows the filters it was offered, cut short
    assert sum(line.count("split(") for line in plan.splitlines() if "FileScan" not in line) <= plan.count("FileScan")


def test_header_is_the_first_line_that_is_not_blank(spark, tmp_path):
    # texts made up for the test: blank lines first, and a header that comes back as a row
    (tmp_path / "a.csv").write_bytes(b"\r\n \t\n id,name\nid,name\n1,id\n\n")
    (tmp_path / "b.csv").write_bytes(b"\n \n")
    rows = read_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).select("id", "name").collect()
    assert sorted(map(tuple, rows)) == [("1", "id"), ("id", "name")]


def test_small_and_large_files_are_read_alike(spark, tmp_path, monkeypatch):
    # texts made up for the test: quotes, blank lines, other header orders, lines that do not match their header
    texts = ['id,name\n1,"a,b"\n\n2,"say ""hi"""\n', "name,id\r\n x ,3\r\ny\r\n", 'ID, Name\n4,"open\n5,6,7\n', "id,name\n"]
    paths = []
    for i, text in enumerate(texts):
        path = tmp_path / f"{i}.csv"
        path.write_bytes(text.encode())
        paths.append(str(path))

    def rows():
        read = read_files(spark, paths, ["id", "name"], bad_records=True).checkpoint()
        return sorted(map(str, read.select("id", "name", "file_name", "landed_at", "_corrupt_record").collect()))

    small = rows()
    monkeypatch.setattr(csv_landing, "WHOLE_FILE_BYTES", 0)
    assert len(small) == 6 and small == rows()
