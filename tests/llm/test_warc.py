"""Archives: round trips, references, file limits and equal bytes on a second run, with made-up pages."""

import hashlib
import random
from pathlib import Path

import pytest

from ferry.llm.warc import read_warc, write_warc


def made_up_pages():
    rng = random.Random(2)
    bodies = ["<p>" + "".join(rng.choices("abé<>\r\n ", k=rng.randrange(0, 3000))) for _ in range(300)]
    pages = [(n * 7 % 1000, f"http://example.org/{n}", body) for n, body in enumerate(bodies + bodies[:20] * 6)]
    pages += [(5001, None, None), (5002, "http://a b\n\u2028c", ""), (5003, "x", "short"), (5004, "x", "short"),
              (None, "http://example.org/nameless", bodies[0]), (5005, "long", "z€" * 400_000)]
    return pages + [pages[3]]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*row, "x", 1) for row in made_up_pages()],
                                 "page_id long, url string, html string, digest string, part int")


def digest_files(path):
    return {file.name: hashlib.sha256(file.read_bytes()).hexdigest() for file in Path(path, "data").glob("*.warc.gz")}


def test_archive_round_trip(spark, pages, tmp_path):
    path = f"file:{tmp_path}/archive"
    write_warc(pages.repartition(4), path, file_bytes=20_000, range_bytes=100_000)
    rows = read_warc(spark, path).collect()
    expected = made_up_pages()
    first = {}
    for page_id, _, html in expected:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    made = sorted(str((row.id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to, row.payload)) for row in rows)
    wanted = []
    for page_id, _, html in expected:
        body = (html or "").encode()
        source = first.get(html, page_id)
        revisit = source != page_id
        wanted.append(str((None if page_id is None else str(page_id), len(body), hashlib.sha256(body).hexdigest(),
                           "revisit" if revisit else "response", str(source) if revisit else None,
                           None if revisit else html or "")))
    assert made == sorted(wanted)
    assert {row.url for row in rows if row.id in ("5001", "5002")} == {None, "http://a%20b%0A%E2%80%A8c"}

    # files follow the ids, and a second run from a table that is split otherwise writes the same bytes
    files = digest_files(tmp_path / "archive")
    assert len(files) > 10
    write_warc(pages.orderBy("html").repartition(7), f"{tmp_path}/again", file_bytes=20_000, range_bytes=100_000)
    assert digest_files(tmp_path / "again") == files
    with pytest.raises(FileExistsError):
        write_warc(pages, path)


def test_text_ids_and_damage(spark, tmp_path):
    table = spark.createDataFrame([("b/ü 1", "u", "text " * 50), ("a", "u", "text " * 50)], "page_id string, url string, html string")
    write_warc(table, str(tmp_path / "archive"), range_bytes=100)
    assert {(r.id, r.refers_to) for r in read_warc(spark, str(tmp_path / "archive")).collect()} == {("a", None), ("b/ü 1", "a")}
    file = next((tmp_path / "archive" / "data").iterdir())
    file.write_bytes(file.read_bytes()[:-30])
    with pytest.raises(Exception):
        read_warc(spark, str(tmp_path / "archive")).collect()


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "archive"))
    assert read_warc(spark, str(tmp_path / "archive")).count() == 0
