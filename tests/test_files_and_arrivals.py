"""Numbered lines, whole files and numbered socket lines, with small files that the tests write."""

import datetime as dt
from tessera.plans.mail import mail_folders
from tessera.streaming import ops
from tessera.streaming.runner import LINE_SCHEMA, line_stream, number_arrivals, read_appended, read_arrivals, run_append


def test_whole_files_keep_their_bytes(spark, tmp_path):
    texts = {"ham": {"1.txt": "Subject: é\r\n\r\n", "2 +%.txt": "", "3.txt": "\n\nno end"}, "spam": {"1.txt": "", "2.txt": "\n\nno end"}, "none": {}}
    for folder, files in texts.items():
        (tmp_path / folder).mkdir()
        for name, text in files.items():
            (tmp_path / folder / name).write_bytes(text.encode())
    labels = {name: float(k) for k, name in enumerate(texts)}
    rows = mail_folders(spark, {str(tmp_path / name): label for name, label in labels.items()}).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (name, text, len(text.encode()), labels[folder]) for folder, files in texts.items() for name, text in files.items())


def test_numbers_survive_a_restart(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    source, folders = str(tmp_path / "source"), [str(tmp_path / name) for name in ("sink", "checkpoint", "log")]

    def deliver(first):
        """Made-up socket lines, some of them sent twice, in one more file."""
        rows = [(start + dt.timedelta(seconds=k), 7777 + k % 2, [str(k), "", " padded "][k % 3]) for k in range(first, first + 20)]
        spark.createDataFrame([*rows, *rows[:3]], "ts timestamp, port int, line string").coalesce(1).write.mode("append").parquet(source)
        return [*rows, *rows[:3]]

    def number():
        stream = line_stream(spark, source, 1, "ts timestamp, port int, line string")
        number_arrivals(stream, *folders).awaitTermination()
        return {r.seq: (r.ts, r.port, r.line) for r in spark.read.schema(LINE_SCHEMA).parquet(f"{folders[0]}/batch_id=*").collect()}

    sent = deliver(0) + deliver(20)
    before = number()
    sent += deliver(40)
    after = number()
    assert sorted(before) == list(range(46)) and sorted(after) == list(range(69))
    assert {k: after[k] for k in before} == before
    assert sorted(after.values()) == sorted(sent)
    assert {k // 23: {ts.second // 20 + 3 * ts.minute for n, (ts, _, _) in after.items() if n // 23 == k // 23} for k in after} == {0: {0}, 1: {1}, 2: {2}}
    # The parsing jobs read the numbered lines as a stream.
    run_append(ops.valid_ints(read_arrivals(spark, folders[0])), str(tmp_path / "ints"), str(tmp_path / "ints-checkpoint"))
    ints = read_appended(spark, str(tmp_path / "ints"), "seq bigint, ts timestamp, n int").collect()
    assert sorted((r.seq, r.n) for r in ints) == sorted((k, int(line)) for k, (_, port, line) in after.items() if port == 7777 and line.isdigit())


def test_a_written_batch_is_not_numbered_again(spark, tmp_path):
    from tessera.streaming.runner import _arrival_writer

    write = _arrival_writer(str(tmp_path / "sink"), str(tmp_path / "log"))
    batch = spark.createDataFrame([(dt.datetime(2026, 3, 2), 1, str(k)) for k in range(9)], "ts timestamp, port int, line string")
    write(batch, 0)
    write(batch.limit(0), 1)
    write(batch, 2)
    first = sorted(map(tuple, spark.read.parquet(str(tmp_path / "sink")).collect()))
    write(batch, 2)
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "sink")).collect())) == first
    assert sorted(row[0] for row in first) == list(range(18))
