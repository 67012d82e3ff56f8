"""Archives give back every page, by way of single frames."""

import hashlib
import io

import zstandard

from cabstream.llm.archives import SeekableReader, SeekableWriter, read_records, write_archives

LONG = "<p>é</p>" * 300


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_round_trip(spark):
    rows = [(1, "http://a.example/\r\nX: y", LONG), (2, None, LONG), (3, "http://b.example/ü", None), (4, "x", "short"), (5, "y", "short"),
            (6, "z", "\r\n\r\nWARC/1.1\r\n"), (7, "", LONG + "!"), (None, "n", "null id")]
    found = {r.page_id: r for r in read_records(write_archives(pages(spark, rows), frame=4000, file=4000)).collect()}
    assert len(found) == len(rows)
    for page, url, html in rows:
        payload, r = (html or "").encode(), found[page]
        assert (r.payload_digest, r.payload_bytes) == (hashlib.sha1(payload).hexdigest(), len(payload))
        if page == 1:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 2, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        assert (r.uri is None) == (url is None)


def test_one_record_is_read_alone(spark):
    index = write_archives(pages(spark, [(i, "u", f"page {i}" * 50) for i in range(100)]), frame=1000)
    assert [bytes(r.payload) for r in read_records(index.where("page_id = 42")).collect()] == [b"page 42" * 50]
    assert index.select("frame").distinct().count() > 1


def test_no_pages(spark):
    assert read_records(write_archives(pages(spark, [(1, "u", "x")]).where("false"))).count() == 0


def test_frames_read_on_their_own_and_as_one_stream():
    class Sink(io.BytesIO):
        def close(self):
            self.kept = self.getvalue()

    sink, records = Sink(), [bytes([i]) * (i * 10) for i in range(1, 60)]
    writer = SeekableWriter(sink, frame=2000)
    places = [writer.add(r) for r in records]
    writer.close()
    source = io.BytesIO(sink.kept)
    source.size = lambda: len(sink.kept)
    reader = SeekableReader(source)
    for record, (frame, start) in zip(records, places, strict=True):
        assert reader.frame(frame)[start:start + len(record)] == record
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(sink.kept), read_across_frames=True).read()
    assert whole == b"".join(records)
