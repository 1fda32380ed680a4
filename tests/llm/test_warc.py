"""Archives must give back every page, and only the chosen ones when the index is filtered."""

from __future__ import annotations

import base64
import hashlib

from sharestats.llm.warc import read_records, write_archives


def test_round_trip(spark, scratch_dir):
    html = ["<p>é</p>", "", None, "x" * 300_000, "<p>é</p>", "a\r\n\r\nb", "WARC/1.1\r\n"]
    rows = [(i, f"http://x/{i}", html[i % 7] if i % 7 != 5 else f"own {i}\r\n\r\n", "t") for i in range(70)]
    rows += [(None, None, "own 5\r\n\r\n", "t"), (None, "u", "lone", "t"), (3, "again", html[3], "t")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string")
    folder = f"{scratch_dir}/archives"
    index = write_archives(frame, folder)
    got = read_records(index, folder).collect()
    owner = {}
    for i, _, text, _ in rows:
        owner[text or ""] = max(owner.get(text or "", -1), -1 if i is None else i)

    def expected(i, text):
        data = (text or "").encode()
        refers = None if owner[text or ""] in (i, -1) else owner[text or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        return (str(i), len(data), digest, "revisit" if refers is not None else "response", refers,
                None if refers is not None else text or "")
    seen = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in got]
    assert sorted(seen, key=str) == sorted((expected(i, t) for i, _, t, _ in rows), key=str)
    few = read_records(index.where("page_id % 9 = 0"), folder).collect()
    assert sorted(r.page_id for r in few) == list(range(0, 70, 9))
    assert read_records(write_archives(frame.limit(0), folder), folder).collect() == []
