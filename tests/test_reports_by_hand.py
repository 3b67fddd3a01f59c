"""Test the reporting queries on small synthetic inputs against hand-calculated results."""

from datetime import UTC, date, datetime
from math import log, nan, sqrt

import pytest

from sharechatter.operators.listing import ORDINARY_SHARE
from sharechatter.plans.catalog import QUERIES
from tests.builders import timestamp_at, payload, success
from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows

SECONDS_PER_DAY = 86_400
MONDAY = date(2022, 6, 27)

BOT, HUMAN, PENDING, STRANGER = 1, 2, 3, 4
ACCOUNTS = [
    {"user_id": BOT, "id_str": "1", "cap_english": 0.8},
    {"user_id": HUMAN, "id_str": "2", "cap_english": 0.79},
    {"user_id": PENDING},
]

# Per table: the sequence column (numbered from 1 when omitted) and defaults for non-nullable columns.
TABLE_DEFAULTS = {
    "listing": ("row_pos", {}),
    "listing_history": ("row_pos", {}),
    "stored_posts": ("tweet_id", {}),
    "raw_posts": ("arrival_id", {"round_no": 1, "fetched_at": timestamp_at(0)}),
    "search_attempts": ("attempt_id", {}),
    "score_responses": ("response_id", {"requested_at": timestamp_at(0)}),
}


def make_listing_row(code, name=None, **fields):
    return {
        "asx_code": code,
        "company_name": name or code,
        "security_type": ORDINARY_SHARE,
        "isin_code": "Z",
        **fields,
    }


def post(user_id, *cashtags, second=0, **fields):
    return {
        "user_id": user_id,
        "cashtags": cashtags,
        "created_at": None if second is None else timestamp_at(second),
        **fields,
    }


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        listing = [
            make_listing_row("AAA"),
            make_listing_row("bbb"),
            make_listing_row("OPT", security_type="OPTION"),
            make_listing_row("GAP", isin_code="N/A"),
        ]
        tables = {"listing": listing, "accounts": ACCOUNTS} | tables
        for table, (sequence_col, defaults) in TABLE_DEFAULTS.items():
            tables[table] = [
                {sequence_col: row_number, **defaults, **row}
                for row_number, row in enumerate(tables.get(table, []), 1)
            ]
        return collect_sorted_rows(
            QUERIES[query_name](spark, write_tables(tables, tmp_path))
        )

    return run_query


def test_bot_share_uncertainty(run):
    posts = [*[post(BOT, "AAA")] * 3, post(HUMAN, "aaa", "BBB"), post(None, "AAA")]
    assert run("ticker_bot_share_uncertainty", stored_posts=posts) == approx_rows(
        ("AAA", 5, 2, 0.75, 0.6, 0.8, sqrt(2 * (0.75**2 + 0.75**2)) / 4, 16 / 10),
        ("BBB", 1, 1, 0.0, 0.0, 0.0, None, 1.0),
    )


def test_search_term_undercount(run):
    posts = [
        post(BOT, "AAA", "BBB", search_term="$AAA"),
        post(BOT, "BBB", search_term="$bbb"),
        post(BOT, "BBB", "ZZZ"),
    ]
    assert run("search_term_undercount", stored_posts=posts) == approx_rows(
        ("AAA", 1, 1, 0.0), ("BBB", 3, 1, 2 / 3)
    )


def test_scan_priorities(run):
    accounts = [
        *({"user_id": user_id} for user_id in (5, 6, 7, 8)),
        {"user_id": 9, "id_str": "suspended"},
    ]
    posts = [post(user_id) for user_id in (5, 5, 5, 6, 7, 9, 9, 9, 9, None)]
    assert run(
        "pending_scan_priorities", stored_posts=posts, accounts=accounts
    ) == approx_rows(
        (5, 3, 1, 1, 0.6), (6, 1, 2, 3, 1.0), (7, 1, 2, 3, 1.0), (8, 0, 4, 4, 1.0)
    )


def test_creation_cohorts(run):
    posts = [
        post(BOT, second=SECONDS_PER_DAY, date_user_created=timestamp_at(0)),
        post(
            BOT,
            second=9 * SECONDS_PER_DAY,
            date_user_created=timestamp_at(8 * SECONDS_PER_DAY),
        ),
        post(HUMAN, second=0, date_user_created=timestamp_at(-26 * SECONDS_PER_DAY)),
        post(
            PENDING,
            second=None,
            date_user_created=timestamp_at(-26 * SECONDS_PER_DAY - 1),
        ),
        post(STRANGER),
        post(None),
    ]
    assert run("account_creation_cohorts", stored_posts=posts) == [
        (None, 1, 1, 0, 0, None, None),
        (date(2022, 5, 1), 1, 1, 0, 0, None, None),
        (date(2022, 6, 1), 2, 3, 1, 1, 13.5, 0.5),
    ]


def test_term_matches(run):
    entities = {"hashtags": [{"text": "Bbb"}, {"text": None}], "symbols": None}
    feed = [
        payload(7, "aaa", "AAA"),
        payload(7, "aaa", "AAA", arrival_id=1),
        payload(7, "AAA", " BBB", author=None),
    ]
    feed += [
        payload(8, entities=entities, text="RT @a $AAA"),
        payload(9, "AAA", lang="EN"),
        payload(None, "AAA"),
    ]
    assert run("match_search_terms", raw_posts=feed) == [
        ("#BBB", 8, 1, 4),
        ("$AAA", 7, 2, 1),
    ]


def test_collection_funnel(run):
    feed = [
        payload(None, lang="de"),
        payload(5, "AAA", lang=None),
        payload(5, "OPT", text="RT @a"),
    ]
    feed += [
        payload(1, "AAA", text="ŕt @a"),
        payload(1, "AAA"),
        payload(5, "bbb", text=None),
    ]
    feed += [payload(5, "AAA", round_no=2), payload(5, "AAA", round_no=2, arrival_id=7)]
    first_round_outcomes = [
        "already_stored",
        "invalid",
        "new",
        "no_ticker",
        "other_language",
        "retweet",
    ]
    assert run(
        "collection_funnel", raw_posts=feed, stored_posts=[post(BOT)]
    ) == approx_rows(
        *((1, outcome, 1, 1 / 6) for outcome in first_round_outcomes),
        (2, "repeat", 1, 1.0),
    )


def test_search_health(run):
    calls = [
        ("$A", 1, 0, "api: x"),
        ("$A", 1, 10, None),
        ("$A", 2, 50, ""),
        ("$A", 3, 110.9, None),
    ]
    calls += [("$A", 3, 111, None), ("$a", 1, 5, None), ("$B", 1, 5, "down")]
    attempts = [
        {
            "term": term,
            "round_no": round_no,
            "search_id": round_no,
            "requested_at": timestamp_at(second),
            "error": error,
        }
        for term, round_no, second, error in calls
    ]
    assert run(
        "search_health_per_term",
        search_attempts=[*attempts, attempts[0] | {"attempt_id": 1}],
    ) == [
        ("$A", 3, 5, 2, 3, 1, timestamp_at(111), 100),
        ("$B", 1, 1, 1, 1, 1, None, None),
        ("$a", 1, 1, 0, 1, 0, timestamp_at(5), None),
    ]


def test_score_request_guard(run):
    statuses = enumerate([None, "suspended", "Suspended", "3"])
    accounts = [{"user_id": user_id, "id_str": id_str} for user_id, id_str in statuses]
    score_requests = [
        {"user_id": 0},
        {"user_id": 0, "response_id": 1},
        *({"user_id": user_id} for user_id in (0, 1, 2, 9)),
    ]
    assert run(
        "guard_score_requests", score_responses=score_requests, accounts=accounts
    ) == [
        (0, 2, None, "pending", True),
        (1, 1, "suspended", "suspended", False),
        (2, 1, "Suspended", "scored", False),
        (9, 1, None, "unknown", False),
    ]


def test_score_histograms(run):
    cap_scores = [0.0, 0.1, 0.95, 1.0, 1.5, -0.1, nan, None]
    accounts = [
        {"user_id": user_id, "cap_english": cap, "display_eng_other": 2.5}
        for user_id, cap in enumerate(cap_scores)
    ]
    histograms = {
        (name, bucket): tuple(stats)
        for name, bucket, *stats in run("score_histograms", accounts=accounts)
    }
    assert len(histograms) == 300
    assert [histograms["cap_english", bucket] for bucket in range(10)] == [
        (1, 1.0),
        (1, 0.75),
        *[(0, 0.5)] * 7,
        (2, 0.5),
    ]
    assert [histograms["display_eng_other", bucket] for bucket in (4, 5, 6)] == [
        (0, 1.0),
        (8, 1.0),
        (0, 0.0),
    ]
    assert histograms["cap_universal", 0] == (0, None)


def test_model_agreement(run):
    scores = [("en", 0.25, 0.75), ("en", 0.5, 0.25), ("en", 0.5, nan)]
    scores += [(None, 0.5, 0.5), ("und", 1.0, 0.5), ("EN", 0, 0)]
    columns = ("majority_lang", "raw_eng_other", "raw_universal_other")
    accounts = [
        {"user_id": user_id, **dict(zip(columns, row, strict=True))}
        for user_id, row in enumerate(scores)
    ]
    assert run("score_model_agreement", accounts=accounts) == approx_rows(
        ("EN", "other", 1, 0.0, 0.0, 0.0, None, 0),
        ("en", "other", 2, 0.375, 0.5, 0.375, -1.0, 2),
        ("und", "other", 2, 0.75, 0.5, 0.25, None, 0),
    )


def test_suspension_causes(run):
    failures = [(1, " Timed out "), (1, "timed out"), (2, "TIMED OUT"), (2, "")]
    responses = [success(user_id, error=error) for user_id, error in failures]
    responses += [
        success(1, requested_at=timestamp_at(0.001)),
        success(2),
        {"user_id": 2, "requested_at": timestamp_at(9)},
    ]
    assert run("suspension_causes", score_responses=responses) == [
        ("", 1, 1, 0, 0.0),
        ("timed out", 3, 2, 1, 0.5),
    ]


def test_dedup_listing_by_company(run):
    listing = [
        make_listing_row("X", "Alpha", security_type="OPTION"),
        make_listing_row("B", "alpha"),
        *[make_listing_row("B", "Alpha")] * 2,
    ]
    listing += [make_listing_row("A", "Alpha"), make_listing_row("NA", "Nobody")]
    assert run("dedup_listing_by_company", listing=listing) == [
        (0, "B", "alpha", "$B", 0),
        (1, "B", "Alpha", "$B", 2),
    ]


def test_listing_changes(run):
    editions = {
        date(2022, 1, 1): [
            make_listing_row("a", "Old"),
            make_listing_row("B"),
            make_listing_row("C"),
        ],
        date(2022, 2, 1): [
            make_listing_row("C"),
            make_listing_row("A", "New"),
            make_listing_row("A", "Old"),
            make_listing_row("B", security_type="OPTION"),
        ],
        date(2022, 3, 1): [
            make_listing_row("A", "New"),
            make_listing_row("B"),
            make_listing_row("C", isin_code="Y"),
        ],
    }
    history = [
        row | {"edition": edition} for edition, rows in editions.items() for row in rows
    ]
    assert run("listing_changes", listing_history=history) == [
        (date(2022, 2, 1), "A", "changed", "Old", "New", "Z", "Z"),
        (date(2022, 2, 1), "B", "removed", "B", None, "Z", None),
        (date(2022, 3, 1), "B", "added", None, "B", None, "Z"),
        (date(2022, 3, 1), "C", "changed", "C", "C", "Z", "Y"),
    ]


def test_mentions_by_edition(run):
    tuesday = date(2022, 6, 28)
    history = [
        make_listing_row("AAA", "First", edition=MONDAY),
        make_listing_row("aaa", "Second", edition=MONDAY),
    ]
    history.append(make_listing_row("B", edition=tuesday))
    posts = [
        post(BOT, "AAA", "aaa", "ZZZ", second=second)
        for second in (-1, 0, SECONDS_PER_DAY - 1, None)
    ]
    posts.append(post(None, "AAA", second=SECONDS_PER_DAY))
    assert run(
        "mentions_by_listing_edition", listing_history=history, stored_posts=posts
    ) == [
        (MONDAY, "AAA", True, "First", 2, 1),
        (tuesday, "AAA", False, None, 1, 0),
    ]


def test_daily_activity(run):
    posts = [
        post(BOT, "AAA", "aaa", favorite_count=3),
        post(None, "AAA", second=SECONDS_PER_DAY - 1),
    ]
    posts += [
        post(BOT, "AAA", second=None),
        post(HUMAN, "AAA", second=7 * SECONDS_PER_DAY),
    ]
    daily_rows = run("ticker_daily_activity", stored_posts=posts)
    assert [(day - MONDAY).days for _, day, *_ in daily_rows] == list(range(8))
    assert [row[2:] for row in daily_rows] == [
        (2, 1, 1, 3, 2),
        *[(0, 0, 0, 0, 2)] * 6,
        (1, 1, 0, 0, 1),
    ]


def test_top_authors(run):
    posts = [post(user_id, "AAA") for user_id in (*range(1, 13), 12, 12, 12, 12, None)]
    cap_scores = {BOT: 0.8, HUMAN: 0.79}
    runners_up = [
        ("AAA", user_id, user_id + 1, 1, 1 / 16, cap_scores.get(user_id))
        for user_id in range(1, 10)
    ]
    assert run("top_authors_per_ticker", stored_posts=posts) == [
        *runners_up,
        ("AAA", 12, 1, 5, 5 / 16, None),
    ]


def test_top_hashtags(run):
    posts = [
        post(BOT, "AAA", hashtags=["aaa", "Z", "z", "é", "e", "d", "c", " c", None])
    ]
    posts += [post(None, "AAA", hashtags=["z"]), post(BOT, "BBB")]
    assert run("top_hashtags_per_ticker", stored_posts=posts) == [
        *(
            ("AAA", tag, rank, 1, 1)
            for rank, tag in enumerate([" c", "c", "d", "e"], 2)
        ),
        ("AAA", "z", 1, 2, 1),
    ]


def test_cooccurrence(run):
    posts = [post(BOT, "bbb", "AAA", "aaa"), post(None, "AAA", "BBB", "ZZZ")]
    posts += [post(BOT, "AAA", "OPT"), post(HUMAN, "AAA")]
    assert run("cashtag_cooccurrence", stored_posts=posts) == [
        ("AAA", "BBB", 2, 1, 4, 2, 0.5)
    ]


def test_unlisted_symbols(run):
    posts = [
        post(BOT, "opt", "OPT", "AAA", second=5),
        post(BOT, "OPT", "gap"),
        post(None, " AAA", None, second=None),
    ]
    assert run("unlisted_symbols", stored_posts=posts) == [
        (" AAA", False, 1, 0, None, None),
        ("GAP", True, 1, 1, timestamp_at(0), timestamp_at(0)),
        ("OPT", True, 2, 1, timestamp_at(0), timestamp_at(5)),
    ]


def test_activity_profiles(run):
    posts = [
        post(BOT, "A", "a", "B", None, second=-10, url_in_tweet=""),
        post(BOT, "C", second=None),
    ]
    posts += [
        post(BOT, second=20),
        post(BOT, second=100),
        post(BOT, second=300, followers_count=9),
    ]
    posts += [
        post(BOT, second=300, in_reply_to_status_id=1),
        post(BOT, second=40),
        post(BOT, second=None),
    ]
    assert run(
        "author_activity_profile",
        stored_posts=[*posts, post(HUMAN, followers_count=5), post(None)],
    ) == [
        (BOT, 8, 3, 2, 1 / 8, 1 / 8, 2, 30.0, None),
        (HUMAN, 1, 0, 0, 0.0, 0.0, 1, None, 5),
    ]


def test_market_hours(run):
    summer_saturday = datetime(2022, 11, 4, 23, tzinfo=UTC)
    posts = [
        post(BOT, second=second) for second in (-1, 0, 6 * 3_600 - 1, 6 * 3_600, None)
    ]
    assert run(
        "market_hours_activity",
        stored_posts=[*posts, post(None, created_at=summer_saturday)],
    ) == [
        *(("bot", 1, hour, hour in (10, 15), 1, 0.25) for hour in (9, 10, 15, 16)),
        ("unscored", 6, 10, False, 1, 1.0),
    ]


def test_activity_cube(run):
    posts = [
        post(BOT, source="App", favorite_count=2, url_in_tweet=""),
        post(BOT, second=None, retweet_count=3),
    ]
    cube = {row[:4]: row[4:] for row in run("activity_cube", stored_posts=posts)}
    assert len(cube) == 14
    assert (
        cube[0, date(2022, 6, 1), "App", "bot"]
        == cube[5, None, "App", None]
        == (1, 1, 1, 2, 0)
    )
    assert cube[0, None, None, "bot"] == cube[3, None, None, None] == (1, 1, 0, 0, 3)
    assert cube[6, None, None, "bot"] == cube[7, None, None, None] == (2, 1, 1, 2, 3)


def test_link_hosts(run):
    links = [
        (BOT, "HTTP://WWW.A.example:80/"),
        (BOT, "https://a.example?q"),
        (HUMAN, "https://a.example?q"),
    ]
    links += [
        (None, "http://www.www.b.example#x"),
        (BOT, "a.example"),
        (BOT, "https://www./"),
        (BOT, "ftp://a"),
    ]
    posts = [post(user_id, url_in_tweet=url) for user_id, url in links]
    assert run("link_host_bot_mix", stored_posts=posts) == approx_rows(
        ("a.example", 3, 2, 2, 2, 1, 2 / 3), ("www.b.example", 1, 1, 0, 0, 0, None)
    )


def test_copied_text_campaigns(run):
    messages = [
        (HUMAN, "Buy  now @al", 9.5),
        (BOT, "buy\nnow https://x", 3),
        (PENDING, "BUY NOW", 3),
        (BOT, "buy now", 4),
    ]
    messages += [
        (None, "buy now", 5),
        (STRANGER, "buy now", SECONDS_PER_DAY),
        (STRANGER, "buy now!", 5),
    ]
    messages += [(user_id, "@al", 0) for user_id in (1, 2, 3)]
    posts = [
        post(user_id, tweet_text_short=text, second=second)
        for user_id, text, second in messages
    ]
    assert run("copied_text_campaigns", stored_posts=posts) == [
        ("buy now", MONDAY, 4, 3, 1, 2, 6)
    ]


def test_mention_flows(run):
    interactions = [
        (BOT, HUMAN, HUMAN),
        (BOT, HUMAN, PENDING),
        (BOT, BOT, STRANGER),
        (BOT, STRANGER, None),
        (None, BOT, BOT),
    ]
    posts = [
        post(
            author,
            in_reply_to_user_id=reply_to_id,
            parsed_user_mentions_id=mentioned_id,
        )
        for author, reply_to_id, mentioned_id in interactions
    ]
    assert run("mention_flows", stored_posts=posts) == approx_rows(
        ("mention", "bot", "unscored", 2, 2, 2, 1.0),
        ("reply", "bot", "human", 2, 1, 1, 2 / 3),
        ("reply", "bot", "unscored", 1, 1, 1, 1 / 3),
    )


# During the Australian winter, the ASX closes at 06:00 UTC.
MARKET_CLOSE_SECONDS = 6 * 3_600


def make_price_rows(ticker, prices):
    return [
        {
            "ticker": ticker,
            "trade_date": timestamp_at(day * SECONDS_PER_DAY).date(),
            "close_price": price,
            "volume": 7,
        }
        for day, price in prices.items()
    ]


def test_returns_vs_post_volume(run):
    prices = make_price_rows("AAA", {0: 100, 1: 200, 2: -1, 3: 200, 4: 100, 5: 400}) * 2
    seconds = (
        MARKET_CLOSE_SECONDS,
        MARKET_CLOSE_SECONDS + 1,
        SECONDS_PER_DAY + MARKET_CLOSE_SECONDS,
        SECONDS_PER_DAY + MARKET_CLOSE_SECONDS + 0.001,
    )
    posts = [
        *(post(BOT, "aaa", second=second) for second in seconds),
        post(PENDING, "AAA", second=4 * SECONDS_PER_DAY + MARKET_CLOSE_SECONDS),
    ]
    assert run(
        "ticker_returns_vs_bot_talk", daily_prices=prices, stored_posts=posts
    ) == approx_rows(
        ("AAA", "bot", -1, 2, 1, None, None),
        ("AAA", "bot", 0, 3, 3, 1.5 / sqrt(2 * 7 / 6), None),
        ("AAA", "bot", 1, 3, 3, -3 / sqrt(2 * 43 / 6), None),
        *(
            ("AAA", "human", lag, sessions, 0, None, None)
            for lag, sessions in ((-1, 2), (0, 3), (1, 3))
        ),
    )


def test_surge_abnormal_returns(run):
    # Both tickers have the same prices until AAA triples on day 40, so the market return is half of AAA's.
    baseline_prices = {day: 1 + day % 2 for day in range(40)} | dict.fromkeys(
        range(40, 47), 2
    )
    prices = make_price_rows(
        "AAA", baseline_prices | dict.fromkeys(range(40, 47), 6)
    ) + make_price_rows("BBB", baseline_prices)
    post_counts = [
        (BOT, 3, 5),
        (BOT, 40, 4),
        (HUMAN, 40, 1),
        (BOT, 45, 5),
        (BOT, 20, 4),
    ]
    posts = [
        post(user_id, "AAA", second=day * SECONDS_PER_DAY)
        for user_id, day, count in post_counts
        for _ in range(count)
    ]
    assert run(
        "surge_abnormal_returns", daily_prices=prices, stored_posts=posts
    ) == approx_rows(
        (
            "AAA",
            timestamp_at(3 * SECONDS_PER_DAY).date(),
            5,
            5,
            None,
            None,
            None,
            None,
            None,
        ),
        (
            "AAA",
            timestamp_at(40 * SECONDS_PER_DAY).date(),
            5,
            4,
            0.0,
            1.0,
            0.0,
            1.0,
            0.0,
        ),
    )


def test_author_tip_track_record(run):
    prices = make_price_rows(
        "AAA", dict(enumerate([1, 1, 1, 1, 1, 3]))
    ) + make_price_rows("BBB", dict.fromkeys(range(6), 1))
    posts = [
        post(BOT, "AAA", second=MARKET_CLOSE_SECONDS - 7 * SECONDS_PER_DAY),
        post(BOT, "AAA", "BBB"),
        post(BOT, "AAA", second=MARKET_CLOSE_SECONDS + 1),
    ]
    posts += [
        post(HUMAN, "AAA", second=MARKET_CLOSE_SECONDS - 7 * SECONDS_PER_DAY - 1),
        post(STRANGER, "BBB", second=MARKET_CLOSE_SECONDS - 7 * SECONDS_PER_DAY),
    ]
    assert run("author_tip_track_record", daily_prices=prices, stored_posts=posts) == [
        (BOT, 3, 2, 2, 1, 1.0, 0.0, 0.8),
        (STRANGER, 1, 1, 1, 0, 0.0, -1.0, None),
    ]


def test_volume_spikes(run):
    def make_posts(day, bots=0, humans=0, cashtag="AAA"):
        return [
            post(author, cashtag, second=day * SECONDS_PER_DAY)
            for author in [BOT] * bots + [HUMAN] * humans
        ]

    # Day 7 has exactly three times the mean of days 0 to 6, and day 8's lookback window excludes day 0.
    posts = [
        *make_posts(0, 4, 6),
        *make_posts(6, 1, 3),
        *make_posts(7, 2, 4),
        *make_posts(8, 0, 5),
        *make_posts(9, 6),
        *make_posts(30, 4, 0, "BBB"),
    ]
    assert run(
        "ticker_volume_spikes", stored_posts=[*posts, *make_posts(0, 9, 0, "OPT")]
    ) == approx_rows(
        ("AAA", MONDAY, 10, 0, None, 4, 0),
        ("AAA", date(2022, 7, 4), 6, 14, 3.0, 2, 5),
        ("AAA", date(2022, 7, 5), 5, 10, 3.5, 0, 3),
    )


def test_daily_sentiment(run):
    texts = [
        "BUY, buy... sell",
        "#strong",
        "solid",
        "weak2weak buy",
        "$buy @buy https://buy buyer",
        "buy sell",
        None,
    ]
    posts = [post(BOT, "aaa", "AAA", tweet_text_short=text) for text in texts]
    posts += [
        post(None, "ZZZ", tweet_text_short="meh"),
        post(HUMAN, "AAA", second=None, tweet_text_short="buy"),
    ]
    assert run("cashtag_daily_sentiment", stored_posts=posts) == approx_rows(
        ("AAA", MONDAY, "bot", 7, 3, 1, log(2), sqrt(0.75)),
        ("ZZZ", MONDAY, "unscored", 1, 0, 0, 0.0, None),
    )


def test_retweet_cascades(run):
    def make_retweet(post_id, author, second, quoted_text, original_author=9):
        entities = {"user_mentions": [{"id": original_author}]}
        return payload(
            post_id,
            author=author,
            second=second,
            text=f"RT @nine: {quoted_text}",
            entities=entities,
        )

    originals = [
        (1, 0, "buy: now"),
        (2, 10, "buy: later"),
        (3, 10, "buy: never"),
        (4, 99, "buy: now"),
    ]
    posts = [
        payload(post_id, author=9, second=second, text=text)
        for post_id, second, text in originals
    ]
    posts += [
        make_retweet(11, BOT, 20, "buy: now"),
        make_retweet(12, HUMAN, 20, "buy: no…"),
        make_retweet(13, BOT, 5, "buy"),
    ]
    posts += [
        make_retweet(14, 9, 10, "buy…"),
        make_retweet(15, BOT, 50, "…"),
        make_retweet(16, HUMAN, 50, "buy", original_author=8),
    ]
    assert run("retweet_cascades", raw_posts=posts) == [
        (11, BOT, True, 1, 20, 3, 2, 1),
        (12, HUMAN, False, 1, 20, 3, 3, 2),
        (13, BOT, True, 1, 5, 3, 1, 0),
        (14, 9, False, 3, 0, 1, 1, 0),
        (15, BOT, True, None, None, None, None, None),
        (16, HUMAN, False, None, None, None, None, None),
    ]
