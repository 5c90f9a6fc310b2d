"""The command line runs jobs from raw text files."""

from __future__ import annotations

import os

import pytest

from loglens.cli import main


def test_top_urls_from_text_files(spark, tmp_dir):
    src = os.path.join(tmp_dir, "visits")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.log"), "w", encoding="utf-8") as f:
        f.write("20260302000933\thttp://a.example/x\n20260302000934\thttp://a.example/x\n\n")
        f.write("20260302000935\thttp://a.example/y\n")
    out = os.path.join(tmp_dir, "out")
    main(["top-urls-per-host", "--visits", src, "--output", out, "--k", "1"])
    rows = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert rows == [("a.example", "http://a.example/x", 2, 1)]


def test_dwell_from_a_log_directory(spark, tmp_dir):
    logs = os.path.join(tmp_dir, "logs")
    os.makedirs(logs)
    for name, lines in {"A.log": ["U,20160327082400,A,1", "U,20160327170000,A,0"], "B.log": ["U,20160327075100,B,1", "U,20160327081300,B,0"]}.items():
        with open(os.path.join(logs, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    out = os.path.join(tmp_dir, "top")
    main(["top-dwell-stations", "--cell-logs", logs, "--output", out])
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [("U", "A", 87600, 1), ("U", "B", 6200, 2)]


def test_province_stream_from_raw_text(spark, tmp_dir):
    from loglens.streaming.provinces import read_province_counts

    logs = os.path.join(tmp_dir, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "a.log"), "w", encoding="utf-8") as f:
        f.write("st|1.0.1.0|h|/p|ua|-|\nst|120.55.185.61|h|/p|ua|-|\nst|bad|h|/p|ua|-|\n")
    rules = os.path.join(tmp_dir, "rules.txt")
    with open(rules, "w", encoding="utf-8") as f:
        f.write("s|e|16777472|16778239|Asia|China|福建|福州||ISP|0571|China|CN|1|2\n")
        f.write("s|e|2016870400|2016935935|Asia|China|浙江|杭州||ISP|0571|China|CN|1|2\n")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    main(["stream-province-counts", "--source", logs, "--ip-rules", rules, "--sink", sink, "--checkpoint", ckpt, "--once"])
    assert sorted(tuple(r) for r in read_province_counts(spark, sink).collect()) == [(0, "浙江", 1), (0, "福建", 1)]


def test_hosts_from_a_file(spark, tmp_dir):
    for name, lines in {"visits": ["20260302000933\thttp://a.example/x", "20260302000933\thttp://b.example/x"], "hosts": ["b.example", ""]}.items():
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    visits, hosts, out = (os.path.join(tmp_dir, x) for x in ("visits", "hosts", "listed"))
    main(["top-urls-for-listed-hosts", "--visits", visits, "--hosts-from", hosts, "--output", out])
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("b.example", "http://b.example/x", 1, 1)]
    with pytest.raises(ValueError):
        main(["top-urls-per-host", "--visits", visits, "--output", out, "--k", "0"])
