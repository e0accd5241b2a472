"""Tests for reading envelope files. The corrupt lines are synthetic test data."""

import pytest

from tests.support import assert_same_rows, feed, make_df, log_event, values
from tidemill.schemas import ENVELOPE_LINE_SCHEMA
from tidemill.scratch import ScratchDir
from tidemill.sources.envelopes import read_envelopes
from tidemill.sources.locations import Location
from tidemill.sources.replay import write_line_files, decode_file_names

CORRUPT_LINES = [
    "plain text",
    '{"messageId": "cut',
    '{"messageId": 7}',
    '{"data": {"nested": true}}',
    '{"messageId": "a", "attributes": "hub"}',
    '{"attributes": {"attempt": 2}}',
    '{"messageId": "a"} trailing',
    '{"messageId": "a"}{"messageId": "b"}',
    '[{"messageId": "a"}]',
    "null",
]


def test_validates_lines_against_envelope_schema(spark, tmp_path):
    valid_lines = [
        '{"messageId": "1", "data": "e30=", "attributes": {"source": "hub"}, "extra": [1]}',
        ' {"messageId": null, "attributes": null}\r',
    ]
    (tmp_path / "a b+ü.jsonl").write_text(
        "\n".join([*valid_lines, "", " \t", *CORRUPT_LINES]), "utf-8"
    )
    envelopes_df = read_envelopes(spark, str(tmp_path))

    actual = values(
        envelopes_df, "corrupt_line", "message_id", "data", "attributes.source"
    )
    assert actual[:2] == [(None, None, None, None), (None, "1", "e30=", "hub")]
    assert actual[2:] == [(line, None, None, None) for line in sorted(CORRUPT_LINES)]
    assert set(values(envelopes_df, "file_name")) == {"a b+ü.jsonl"}


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_columnar_envelopes_round_trip(spark, tmp_path, file_format):
    messages_df = feed(spark, [log_event(), {"data": None}])
    path = str(tmp_path / "feed")
    messages_df.write.format(file_format).save(path)
    assert_same_rows(
        read_envelopes(spark, path, file_format).select(messages_df.columns),
        messages_df,
    )


def test_rejects_unsupported_file_format(spark, tmp_path):
    with pytest.raises(ValueError, match="file_format"):
        read_envelopes(spark, str(tmp_path), "xml")


def test_arbitrary_file_names_round_trip(spark, tmp_path):
    file_names = [
        "plain_1.jsonl",
        "_hidden",
        ".dot",
        "../escape",
        "a:b c",
        "old.gz",
        "~",
        "",
    ]
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": f"line {line_no}"}
        for name in file_names
        for line_no in (1, 5_000_000)
    ]
    scratch_dir = ScratchDir(Location(spark, str(tmp_path)), "files")
    output_dir = write_line_files(
        make_df(spark, ENVELOPE_LINE_SCHEMA, lines), scratch_dir
    )
    envelopes_df = decode_file_names(read_envelopes(spark, output_dir.path))

    expected = sorted((line["file_name"], line["line_text"]) for line in lines)
    assert values(envelopes_df, "file_name", "corrupt_line") == expected
    assert len(list(tmp_path.rglob("plain_1.jsonl"))) == 2
