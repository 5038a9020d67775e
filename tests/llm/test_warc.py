import base64
import hashlib
import io
import tracemalloc

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows
from tests.llm import corpora
from threadtide.llm import jobs
from threadtide.llm.crawl import warc, zstd_frames
from threadtide.llm.crawl.warc_records import serialize_record, parse_record
from threadtide.llm.crawl.zstd_frames import ArchiveError, read_frames

# Synthetic pages; one URL attempts header injection.
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(corpora.EDGE_CASE_TEXTS)
    ),
    *(
        (page_id, f"http://example.org/ü {page_id}", "<p>same</p>")
        for page_id in range(100, 220)
    ),
    *[(219, "http://example.org/again", "<p>same</p>")] * 2,
    (None, None, "<p>same</p>"),
    (None, "", "alone"),
    (300, "http://example.org/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
]
RECORD = serialize_record(
    1, "http://example.org/", b"<p>hello</p>", None, "2024-01-01T00:00:00Z"
)


def reference_records(pages, min_revisit_bytes=0):
    def build_record(page_id, html):
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if (text or "") == (html or "") and other_id is not None
        ]
        is_revisit = (
            len(payload) >= min_revisit_bytes
            and matching_ids
            and max(matching_ids) != page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            *(("revisit", max(matching_ids)) if is_revisit else ("response", None)),
        )

    return [build_record(page_id, html) for page_id, _, html in pages]


def make_skippable_frame(magic: int, data: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data


@pytest.mark.parametrize("tables", ["sample_corpus", "empty_corpus"])
def test_archive_round_trip_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        jobs.archive_pages(spark, data_dir),
        reference_records(corpora.read(data_dir, "pages")),
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, large_input_plans, min_revisit_bytes
):
    records_df = jobs.archive_pages(
        spark,
        corpora.write(tmp_path, "pages", PAGES),
        min_revisit_bytes=min_revisit_bytes,
    )
    assert_same_rows(records_df, reference_records(PAGES, min_revisit_bytes))


def test_payloads_are_restored_from_streamed_files(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    pages_df = corpora.frame(spark, "pages", PAGES)
    assert warc.write_archives(pages_df, str(archive_dir)) == len(PAGES)
    restored_df = warc.resolve_revisit_payloads(
        warc.read_archives(spark, str(archive_dir), whole_file_bytes=0)
    )
    assert_same_rows(
        restored_df.select("page_id", "payload"),
        [(page_id, (html or "").encode()) for page_id, _, html in PAGES],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))

    data = min(archive_dir.glob("*.warc.zst")).read_bytes()
    dictionary_end = 8 + int.from_bytes(data[4:8], "little")
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(data[8:dictionary_end])
    )
    assert (
        decompressor.decompressobj()
        .decompress(data[dictionary_end:])
        .startswith(b"WARC/1.1\r\n")
    )


def test_reads_compressed_dictionaries_extension_frames_and_unsized_frames():
    records = [
        serialize_record(
            n,
            "http://example.org/",
            corpora.generate_text(n, 50).encode(),
            None,
            "2024-01-01",
        )
        for n in range(40)
    ]
    records.append(b"z" * 300_000)
    dictionary = zstandard.train_dictionary(2000, records[:-1])
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    data = make_skippable_frame(0x184D2A5D, zstandard.compress(dictionary.as_bytes()))
    data += make_skippable_frame(0x184D2A50, b"note").join(
        map(compressor.compress, records)
    )
    assert [content for _, content in read_frames(io.BytesIO(data))] == records


def test_unsized_frames_allocate_by_content_size_and_enforce_limit(monkeypatch):
    compressor = zstandard.ZstdCompressor(write_content_size=False)
    data = compressor.compress(b"z" * 2**20) + compressor.compress(RECORD)
    tracemalloc.start()
    contents = [content for _, content in read_frames(io.BytesIO(data))]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert contents == [b"z" * 2**20, RECORD] and peak < 2**24

    monkeypatch.setattr(zstd_frames, "MAX_FRAME_BYTES", 2**19)
    [(_, error), (_, record)] = read_frames(io.BytesIO(data))
    assert (str(error), record) == ("the frame is too large", RECORD)


# Deliberately corrupted records.
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (RECORD.replace(b"WARC-Target-URI", b"URI"), "lacks warc-target-uri"),
        (RECORD.replace(b"2024-01-01T", b"someday"), "no date"),
        (RECORD.replace(b"Page-ID: 1", b"Content-Length: 1"), "repeats"),
        (RECORD.replace(b"Page-ID: 1", b"Page-ID"), "no field"),
        (RECORD.replace(b"Page-ID", b"\xff"), "UTF-8"),
        (RECORD.replace(b"hello", b"hello!"), "content-length"),
        (RECORD.replace(b"hello", b"jello"), "digest"),
        (RECORD + RECORD, "content-length"),
        (RECORD[:-2], "blank line"),
        (b"", "version"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_records_raise_descriptive_errors(record, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(record)


def test_corrupt_records_yield_error_rows_or_fail_in_strict_mode(spark, tmp_path):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    # Deliberately corrupted: a checksum mismatch and a truncated file.
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame
        + valid_frame[:-1]
        + bytes([valid_frame[-1] ^ 1])
        + valid_frame
        + valid_frame[:20]
    )
    rows = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert [
        (row.offset // len(valid_frame), row.page_id, bool(row.error)) for row in rows
    ] == [
        (0, 1, False),
        (1, None, True),
        (2, 1, False),
        (3, None, True),
    ]
    with pytest.raises(PythonException, match=f"at byte {len(valid_frame)}"):
        warc.read_archives(spark, str(tmp_path)).collect()
