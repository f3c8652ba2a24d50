"""Inputs as clusters and careless senders deliver them: folder tables, late rows, broken lines."""

import datetime as dt
import math
import os

from tessera.functions.columns import decode_entities
from tessera.operators.graph import pagerank
from tessera.plans import mail, streams


def write_lines(spark, folder, late=True):
    start = dt.datetime(2026, 3, 2, 12)
    rows = [(k, start + dt.timedelta(seconds=k), 7777, str(k)) for k in range(60)]
    if late:
        rows.append((60, start - dt.timedelta(hours=1), 7777, "5"))
    spark.createDataFrame(rows, "seq bigint, ts timestamp, port int, line string").repartition(3).write.parquet(
        os.path.join(folder, "stream_lines.parquet"))
    return len(rows)


def test_streams_read_folder_tables_and_keep_late_rows(spark, tmp_path):
    n = write_lines(spark, str(tmp_path))
    assert streams.stream_valid_ints(spark, str(tmp_path)).count() == n
    straight = sorted(map(tuple, streams.stream_window_fold(spark, str(tmp_path)).collect()))
    assert sum(row[2] for row in straight) == 3 * n
    assert sorted(map(tuple, streams.stream_checkpoint_restart(spark, str(tmp_path)).collect())) == straight


def test_unbounded_stream_drops_late_rows(spark, tmp_path):
    write_lines(spark, str(tmp_path))
    complete = {tuple(r) for r in streams.stream_window_fold(spark, str(tmp_path)).collect()}
    emitted = {tuple(r) for r in streams.stream_event_time_windows(spark, str(tmp_path), "2 seconds").collect()}
    assert emitted and emitted < complete
    assert min(row[0] for row in emitted) > dt.datetime(2026, 3, 2, 11, 30)


def test_entities_are_decoded_once(spark):
    cases = {"&#38;lt;": "&lt;", "a &lt;b&gt; &amp;amp; c": "a <b> &amp; c", "&#1114112; &#xD800; &#99999999999999999999;":
             "&#1114112; &#xD800; &#99999999999999999999;", "&#x41;&#66;": "AB", "&nbsp;": "&nbsp;", "": ""}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", decode_entities("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == cases


def test_counts_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "path string, content string").write.parquet(str(tmp_path / "mail_files.parquet"))
    assert {r.n_lines for r in mail.line_search_counts(spark, str(tmp_path)).collect()} == {0}


def test_pagerank_waits_for_rank_that_flows_together(spark):
    """Leaves feed a long chain, which fans out and meets again in a hub."""
    edges = [(f"leaf{k}", "c0") for k in range(200)] + [(f"c{k}", f"c{k + 1}") for k in range(12)]
    edges += [("c12", f"f{k}") for k in range(300)] + [(f"f{k}", "hub") for k in range(300)]
    table = spark.createDataFrame([(a, b, 1) for a, b in edges], "src string, dst string, n bigint")
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    got = {r.id: r["rank"] for r in pagerank(table, rounds_per_check=1, max_block=1).collect()}
    rank = 0.15 + 0.85 * 200 * 0.15
    for _ in range(12):
        rank = 0.15 + 0.85 * rank
    hub = 0.15 + 0.85 * 300 * (0.15 + 0.85 * rank / 300)
    assert math.isclose(got["hub"], hub, abs_tol=1e-4)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
