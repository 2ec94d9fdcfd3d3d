"""WARC round trip and salvage of archives damaged on purpose."""

import gzip
import io

from revlens.llm import warc

DATE = "2024-01-01T00:00:00Z"


def records(n):
    return [warc.make_record(i, f"http://x.org/{i}", f"<p>{i}</p>".encode() * 50, None, DATE) for i in range(n)]


def ids(data):
    found = list(warc.salvage(io.BytesIO(data)))
    assert sum(length for _, length, *_ in found) == len(data)
    return [fields["warc-record-id"][10:-1] if fields else "gap" for _, _, fields, _, _ in found]


def test_salvage_goes_on_after_damage():
    members = [gzip.compress(r) for r in records(5)]
    assert ids(b"".join(members)) == ["0", "1", "2", "3", "4"]
    # Damaged for the test: a flipped byte, a lost start, a cut end.
    broken = bytearray(members[1])
    broken[40] ^= 0xFF
    assert ids(members[0] + bytes(broken) + members[2]) == ["0", "gap", "2"]
    assert ids(members[0][20:] + members[1]) == ["gap", "1"]
    assert ids(members[0] + members[1][:-9]) == ["0", "gap"]
    plain = records(4)
    assert ids(b"".join(plain)) == ["0", "1", "2", "3"]
    assert ids(plain[0] + plain[1][:200] + plain[2] + b"junk" + plain[3]) == ["0", "gap", "2", "gap", "3"]
    assert ids(b"") == []


def test_members_of_several_records_lose_only_the_damaged_ones():
    # Damaged for the test: a changed payload, a wrong checksum, a cut end, a flipped byte.
    plain = records(200)
    changed = plain[1].replace(b"<p>1</p>", b"<p>!</p>", 1)
    last = gzip.compress(plain[3])
    assert ids(gzip.compress(plain[0] + changed + plain[2]) + last) == ["0", "gap", "2", "3"]
    member = bytearray(gzip.compress(plain[0] + changed + plain[2]))
    member[-8] ^= 0xFF
    assert ids(bytes(member) + last) == ["0", "gap", "2", "gap", "3"]
    stream = gzip.compress(b"".join(plain))
    cut = ids(stream[:len(stream) // 2])
    assert len(cut) > 80 and cut == [*map(str, range(len(cut) - 1)), "gap"]
    assert ids(stream[:len(stream) // 2] + last) == [*cut, "3"]
    broken = bytearray(stream)
    broken[len(stream) // 2] ^= 0xFF
    found = ids(bytes(broken) + last)
    assert found[:80] == [*map(str, range(80))] and "gap" in found and found[-1] == "3"


def test_pages_survive_the_archive(spark, tmp_path):
    pages = [(1, "http://a b/ü?x=%20", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 200_000),
             (None, "u", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, f"file://{tmp_path}/archive")
    got = {r["record_id"]: r for r in warc.read_archives(files).collect()}
    assert len(got) == 6 and all(r["problem"] is None for r in got.values())
    one, two = got["<urn:page:1>"], got["<urn:page:2>"]
    assert (one["record_type"], one["payload"].decode()) == ("response", "<p>é</p>")
    assert (two["record_type"], two["refers_to"], two["payload_digest"]) == ("revisit", "<urn:page:1>", one["payload_digest"])
    assert two["payload_bytes"] == one["payload_bytes"] == 9 and got["<urn:page:4>"]["refers_to"] == "<urn:page:3>"
    assert len(got["<urn:page:5>"]["payload"]) == 200_000 and got["<urn:page:>"]["record_type"] == "response"
    assert warc.read_archives(files.limit(0)).count() == 0
