"""Text logs: durable line numbers, and the streaming file sink."""

import os
import threading

from eventide.sources.lines import number_lines, read_lines
from eventide.sources.sinks import write_results
from eventide.streaming import jobs

# Lines made up for the test: empty, padded, repeated, with tabs and carriage returns.
LINES = ["first", "", "  padded\t", "same", "same", "cr\r", "a\rb", "é ü", "", "last " * 3000]


def write_log(folder, name, lines, modified):
    path = os.path.join(folder, name)
    with open(path + ".tmp", "w", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path + ".tmp", (modified, modified))
    os.rename(path + ".tmp", path)


def test_long_files_are_numbered_across_pieces(spark, tmp_path):
    write_log(tmp_path, "b.log", [f"b{i}" for i in range(3000)], 1_000)
    write_log(tmp_path, "a.log", [f"a{i}" for i in range(2000)], 2_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        numbered, pieces = number_lines(read_lines(spark, str(tmp_path)), before=7)
        assert pieces.count() > 4
        rows = sorted(map(tuple, numbered.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == list(enumerate([f"b{i}" for i in range(3000)] + [f"a{i}" for i in range(2000)], 8))


def test_numbers_go_on_after_a_restart_and_do_not_depend_on_the_files(spark, tmp_path):
    for cuts, max_files in (([0, 3, 4, 10], 1), ([0, 10], 5), ([0, 1, 1, 5, 9, 10], 2)):
        log, root = tmp_path / f"log{max_files}", str(tmp_path / f"state{max_files}")
        log.mkdir()
        parts = list(zip(cuts, cuts[1:]))
        for k, (a, b) in enumerate(parts[:-1]):
            write_log(log, f"{9 - k}.log", LINES[a:b], 1_000 + k)
        if len(parts) > 1:
            jobs.text_log_follow_job(spark, str(log), root=root, max_files_per_trigger=max_files)
        write_log(log, "0.log", LINES[slice(*parts[-1])], 2_000)
        out = jobs.text_log_follow_job(spark, str(log), root=root, max_files_per_trigger=max_files)
        assert sorted(map(tuple, out.collect())) == list(enumerate(LINES, 1))


def test_a_running_job_takes_up_new_files_until_stopped(spark, tmp_path):
    log, root, stopped = tmp_path / "log", str(tmp_path / "state"), threading.Event()
    log.mkdir()
    turns = []

    def follow(*args, **options):
        out = jobs.text_log_follow_job(*args, **options)
        turns.append(out.count())
        if len(turns) == 1:
            write_log(log, "b.log", ["three"], 2_000)
        else:
            stopped.set()
        return out

    write_log(log, "a.log", ["one", "two"], 1_000)
    jobs.keep_running(follow, spark, str(log), root, stopped, every="1 second")
    assert turns == [2, 3]


def test_a_resumed_file_sink_writes_each_row_once(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    for ids in (range(5), range(5, 9)):
        spark.createDataFrame([(i,) for i in ids], "id long").write.mode("append").parquet(source)
        stream = spark.readStream.schema("id long").parquet(source)
        write_results(stream, target, label="x", trigger={"availableNow": True}).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [(i, "x") for i in range(9)]
