"""Tests for JSON Lines archive ingestion. The malformed lines are synthetic."""

import json

from sharechatter import schemas
from sharechatter.jobs import archives
from sharechatter.jobs.scoring import score_accounts
from sharechatter.session import settings
from tests.builders import accounts, make_df, payload, make_terms_df
from tests.support import collect_sorted_rows, collect_sorted_values


def parse_lines(parser, *lines):
    return parser(
        make_df(
            schemas.ARCHIVE_LINE,
            [(index, "f", line) for index, line in enumerate(lines)],
        )
    )


def test_backfill_keeps_first_valid_line_and_is_idempotent(store, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    first_file_payloads = [
        payload(1, "AAA", text="RT @a"),
        payload(2, "AAA", text="first"),
        payload(2, "AAA", text="second"),
    ]
    (archive_dir / "1.jsonl").write_text(
        "\n".join([*map(json.dumps, first_file_payloads), "cut {", "cut {", "{}"])
    )
    (archive_dir / "2.jsonl").write_text(
        json.dumps(payload(1, "AAA", author=12, text="later"))
    )

    inserted_df = archives.backfill_folder(
        store, str(archive_dir), make_terms_df("$AAA")
    )
    expected = [(1, "later", "2.jsonl"), (2, "first", "1.jsonl")]
    assert (
        collect_sorted_rows(inserted_df, "tweet_id", "tweet_text_short", "file_name")
        == expected
    )
    assert (
        archives.backfill_folder(store, str(archive_dir), make_terms_df("$AAA")).count()
        == 0
    )
    assert collect_sorted_values(store.accounts.read(), "user_id") == [11, 12]
    quarantined_df = store.table(archives.DAMAGED_LINES).read()
    assert collect_sorted_rows(quarantined_df) == [
        ("1.jsonl", "cut {", "malformed", 2),
        ("1.jsonl", "{}", "incomplete", 1),
    ]
