"""Embedding links against all pairs, and archives through a round trip; all rows are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rostermill.llm import archives, embedding_tiles


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 20))
    vectors = centres[rng.integers(0, 12, 300)] + rng.normal(scale=0.3, size=(300, 20))
    vectors[250:] = vectors[0]
    labels = [int(k % 3) if k < 250 else 0 for k in range(300)]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 0), (901, [0.0] * 20, 0), (902, [float("nan")] * 20, 0), (903, vectors[0].tolist(), None), (904, [], 0), (905, [None] * 20, 0)]
    out = {r.vec_id: r for r in embedding_tiles.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), tile=40).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    low = np.arange(300)
    for _ in range(300):
        low = np.where(linked, low, 999).min(axis=1)
    assert [(out[k].n_links, out[k].component_id) for k in range(300)] == list(zip((linked.sum(1) - 1).tolist(), low.tolist(), strict=True))
    assert all(out[k].n_links == 0 and out[k].kept for k, *_ in odd)


def test_both_arc_versions_become_warc(spark, scratch_dir):
    body = [b"\xff\x00\r\n\r\nraw", b"", b"\xff\x00\r\n\r\nraw", b"other"]
    files = []
    for version, extra in ((1, b""), (2, b"200 - - 0 x ")):
        about = b"%d 0 test\nfields\n" % version
        records = [b"filedesc://x 0.0.0.0 20240101000000 text/plain %s%d\n%s" % (extra, len(about), about)]
        for k, payload in enumerate(body):
            block = b"HTTP/1.0 200 OK\nN: %d\n\n" % k + payload
            records.append(b"http://host/a b/%d 1.2.3.4 20240203040506 text/html %s%d\n%s" % (k, extra, len(block), block))
        files.append((b"\n".join(records),))
    for k, row in enumerate(files):
        spark.createDataFrame([row], "r binary").select(F.col("r").cast("string")).write.mode("append").text(f"{scratch_dir}/arc")
    archives.convert(archives.read_arc(spark, f"{scratch_dir}/arc"), f"{scratch_dir}/warc", F.lit(0))
    out = archives.read_warc(spark, f"{scratch_dir}/warc").where("record_type != 'warcinfo'").collect()
    assert sorted(r.payload_digest for r in out) == sorted(archives.digest(p) for p in body * 2)
    assert sum(r.record_type == "response" for r in out) == 3 and all(r.date == "2024-02-03T04:05:06Z" for r in out)
    assert {r.url for r in out} == {f"http://host/a b/{k}" for k in range(4)}
    whole = {r.record_id for r in out if r.record_type == "response"}
    assert all(r.refers_to_id in whole for r in out if r.record_type == "revisit")
