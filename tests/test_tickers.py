from pathlib import Path
from unittest.mock import Mock

import pytest

from sharechatter import files
from sharechatter.jobs.tickers import load_terms, prepare_tickers
from sharechatter.operators.listing import search_terms
from sharechatter.sources.listing_files import read_listing, read_tickers
from tests.support import collect_sorted_rows

# Synthetic ASX listing export.
LISTING_CSV = """ASX code,Company name,Security type,ISIN code
,,,
AAA,ALPHA LTD,ORDINARY FULLY PAID,AU01
AAAO,ALPHA LTD,OPTION,AU02
AAB,ALPHA LTD,ORDINARY FULLY PAID,AU03
BBB,"BETA, ""B"" LTD",ORDINARY FULLY PAID,AU04
CCC,GAMMA LTD,ORDINARY FULLY PAID,
DDD,DELTA LTD,ordinary fully paid,AU06
NA,NOBODY LTD,ORDINARY FULLY PAID,AU08
007,SEVEN LTD,ORDINARY FULLY PAID,AU07
"""

TICKER_CSV = """,ASX code,Company name,Security type,ISIN code,hashtags,cashtags
0,AAA,ALPHA LTD,ORDINARY FULLY PAID,AU01,#AAA,$AAA
1,AAB,ALPHA LTD,ORDINARY FULLY PAID,AU03,#AAB,$AAB
2,BBB,"BETA, ""B"" LTD",ORDINARY FULLY PAID,AU04,#BBB,$BBB
3,007,SEVEN LTD,ORDINARY FULLY PAID,AU07,#007,$007
"""


@pytest.fixture
def prepare(spark, tmp_path):
    def prepare_from_csv(listing_csv, **options):
        (tmp_path / "listing.csv").write_bytes(listing_csv.encode())
        return Path(
            prepare_tickers(
                spark,
                str(tmp_path / "listing.csv"),
                str(tmp_path / "tickers"),
                **options,
            )
        )

    return prepare_from_csv


@pytest.mark.parametrize(
    "sheet",
    [LISTING_CSV, "﻿" + LISTING_CSV.replace("\n", "\r\n")],
    ids=["plain", "windows"],
)
def test_ticker_file_matches_expected_csv(prepare, sheet):
    assert [file.read_text() for file in prepare(sheet).glob("*.csv")] == [TICKER_CSV]


def test_new_ticker_file_replaces_previous_version(spark, prepare):
    prepare(LISTING_CSV)
    output_dir = prepare(LISTING_CSV, one_per_company=True)
    assert collect_sorted_rows(load_terms(spark, str(output_dir.parent))) == [
        (0, "$AAA"),
        (1, "$BBB"),
        (2, "$007"),
    ]


def test_interrupted_run_keeps_previous_ticker_file_active(spark, prepare, monkeypatch):
    output_dir = prepare(LISTING_CSV)
    monkeypatch.setattr(files, "rename", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        prepare(LISTING_CSV, one_per_company=True)
    assert load_terms(spark, str(output_dir.parent)).count() == 4


def test_extra_columns_pass_through_and_rows_with_nulls_are_dropped(spark, prepare):
    listing_csv = "ASX code,Company name,Security type,Cap. size\nAAA,A,ORDINARY FULLY PAID,\nBBB,B,ORDINARY FULLY PAID,big\n"
    tickers_df = read_tickers(spark, str(prepare(listing_csv)))
    assert collect_sorted_rows(tickers_df, "asx_code", "`Cap. size`") == [
        ("BBB", "big")
    ]


def test_read_tickers_accepts_single_csv_file(spark, tmp_path):
    (tmp_path / "tickers.csv").write_text(TICKER_CSV)
    hashtags_df = search_terms(
        read_tickers(spark, str(tmp_path / "tickers.csv")), "hashtags"
    )
    assert collect_sorted_rows(hashtags_df) == [
        (0, "#AAA"),
        (1, "#AAB"),
        (2, "#BBB"),
        (3, "#007"),
    ]


def test_read_listing_preserves_row_order_across_part_files(spark, tmp_path):
    codes = [f"C{i * 7 % 60}" for i in range(60)]
    for part, (start, end) in enumerate([(0, 5), (5, 50), (50, 60)]):
        (tmp_path / f"part-{part}.csv").write_text(
            "\n".join(["ASX code", *codes[start:end]])
        )
    assert collect_sorted_rows(
        read_listing(spark, str(tmp_path)), "row_pos", "asx_code"
    ) == list(enumerate(codes))
