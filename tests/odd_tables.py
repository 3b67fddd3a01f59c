"""Generate small input tables in which nearly every value is an edge case.

Values are drawn from narrow ranges, so ties, duplicates and boundary values are common. All data,
including the deliberately malformed lines, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from sharechatter import schemas
from sharechatter.sources.datasets import INPUT_TABLES, table_path
from tests.builders import BIG_ID, make_arrow_table, timestamp_at, format_api_timestamp

CODES = ["AAA", "aaa", "BBB", "007", "1E5", "CCC", " CCC", "ÉCU", "NA", "DDD"]
TAGS = [*CODES, "AAA", "bbb", "écu", "ZZZ", "", "two words", None]
TEXTS = [
    *(
        "buy now",
        "BUY  now @al https://s.example/1",
        "buy\tnow\nhttp://s.example",
        "@only https://links",
        "",
        " ",
    ),
    *(
        "RT @a",
        "rt @a",
        "ŔT @a",
        "RT@a",
        " RT @a",
        "RT",
        'say "hi", \\N\r\n 🚀',
        "x" * 300,
        None,
    ),
]
URLS = [
    *(
        "https://a.example/1",
        "https://a.example/2",
        "HTTP://WWW.A.example:80/",
        "https://www.www.b.example?q",
    ),
    *(
        "a.example",
        "https:///none",
        "https://www./",
        "",
        "https://a.example/" + "y" * 238,
        None,
    ),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2022-06-27 01:02:03",
    "Thu Nov 31 09:15:00 +0000 2022",
    "Mon Jun 7 01:02:03 +0000 2022",
]
# Valid times, ambiguous and nonexistent times at the exchange's DST transitions, and invalid values.
LOCAL_TIMESTAMPS = [
    *(
        "2022-06-28 10:00:00",
        "2022-04-03 01:59:59.999999",
        "2022-04-03 03:00:00.25",
        "2022-10-02 03:00:00",
    ),
    *(
        "2022-04-03 02:00:00",
        "2022-04-03 02:59:59.5",
        "2022-10-02 02:30:00",
        "2022-06-28 10:00:00.1234567",
    ),
    *(
        "2022-02-30 00:00:00",
        "0000-00-00 00:00:00",
        "2022-06-28T10:00:00",
        "2022-06-28 24:00:00",
        "",
        None,
    ),
]
SCORES = [
    0.0,
    0.1,
    0.3,
    0.5,
    0.79,
    0.8,
    0.9,
    1.0,
    1.0,
    2.5,
    5.0,
    -0.1,
    float("nan"),
    float("inf"),
    None,
]
ERRORS = [None] * 8 + ["", "Not Authorized ", "not authorized", "timed out"]
SENTIMENT_TEXTS = [
    "Strong BUY!",
    "sell,sell #weak",
    "$buy @sell http://buy buyer",
    "buy\u00a0$sell",
    "solid-ish\x0bshaky ébuy",
]
QUOTED_TEXTS = ["a", "ab", "abc", "abcd", "abcde: f", "ab…", "🚀ab", "Ab", ""]
MISTYPED_FIELDS = [
    *(
        {"text": 5},
        {"truncated": "true"},
        {"truncated": 1},
        {"favorite_count": 1.0},
        {"favorite_count": 2**63},
    ),
    *(
        {"user": []},
        {"user": {"id": 1, "utc_offset": 2**31}},
        {"entities": "none"},
        {"entities": {"urls": {}}},
    ),
    *(
        {"entities": {"symbols": ["AAA"]}},
        {"entities": {"user_mentions": [None, {"id": "7"}]}},
    ),
]
USER_IDS = [-5, 0, *range(1, 14), *range(BIG_ID, BIG_ID + 25)]


class EdgeCaseGenerator(Random):
    def maybe(self, value: Any) -> Any:
        return None if self.random() < 0.08 else value

    def some(self, values: list, max_size: int = 4) -> list | None:
        return self.maybe(self.choices(values, k=self.randint(0, max_size)))

    def user(self) -> int:
        return self.choice([BIG_ID, self.choice(USER_IDS[:8]), self.choice(USER_IDS)])

    def second(self) -> int:
        return (
            self.choice([0, 0, 0, 1, 7, 8, 97]) * 86_400
            + self.randrange(4) * 1_800
            + self.choice([0, 0, 1, 60, -1])
        )

    def instant(self):
        return timestamp_at(self.second() + self.choice([0, 0, 0.25]))

    def plain(self, schema: schemas.Columns) -> dict:
        """Generate a random, possibly null value for each column with a supported simple type."""
        values_by_type = {
            "string": TEXTS,
            "bigint": [0, 1, 7, 500],
            "int": [-3_600, 0],
            "boolean": [True, False],
        }
        values_by_type |= {
            "double": SCORES,
            "timestamp": [self.instant()],
            "array<string>": [self.some(TAGS)],
        }
        return {
            name: self.maybe(self.choice(values_by_type[dtype]))
            for name, dtype in schema.items()
            if dtype in values_by_type
        }

    def security(self, row_pos: int) -> dict:
        return {
            "row_pos": row_pos * 60_000 - 100_000,
            "asx_code": self.maybe(self.choice(CODES)),
            "company_name": self.choice(
                ["ALPHA", "alpha", ' B, "C" \\ ', "two\r\nlines", "#É", "N/A", "", None]
            ),
            "security_type": self.choice(
                ["ORDINARY FULLY PAID"] * 5 + ["ordinary fully paid", "OPTION", None]
            ),
            "isin_code": self.choice(["ZZ1", "ZZ2", "ZZ3", " ", "null", "NULL"]),
        }

    def payload(self) -> dict:
        tags = [*({"text": tag} for tag in TAGS), None]
        entities = {
            "symbols": self.some(tags),
            "hashtags": self.some([*tags, {"text": "h" * 251}, {"text": "h" * 252}], 2),
            "user_mentions": self.some(
                [{"id": self.user(), "screen_name": "bo"}, {"id": None}, None], 2
            ),
            "urls": self.some([{"expanded_url": url} for url in URLS], 2),
        }
        profile = {
            "id": self.maybe(self.user()),
            "name": "Al",
            "screen_name": self.maybe("al"),
            "description": None,
        }
        profile |= {
            "location": self.choice([""] * 6 + [None]),
            "created_at": format_api_timestamp(-self.second()),
        }
        return {
            **self.plain(schemas.PAYLOAD),
            "id": self.maybe(BIG_ID + self.randrange(250, 500)),
            "created_at": self.choice(
                [format_api_timestamp(self.second())] * 8
                + [
                    format_api_timestamp(0).replace("+0000", "-0930"),
                    self.choice(INVALID_TIMESTAMPS),
                ]
            ),
            "lang": self.choice(["en"] * 9 + ["EN", "de", None]),
            "source": self.choice(
                [
                    "<a href='x'>App</a>",
                    "<b><i>A\nB</i></b>",
                    "web",
                    "a<b",
                    "a>b",
                    "",
                    None,
                ]
            ),
            "user": self.maybe(self.plain(schemas.PROFILE) | profile),
            "entities": self.maybe(entities),
        }

    def post(self, index: int) -> dict:
        return {
            **self.plain(schemas.POST),
            "tweet_id": BIG_ID + index,
            "tweet_id_str": self.maybe(str(BIG_ID + index)),
            "user_id": self.maybe(self.user()),
            "source": self.choice(["App", "app", "", None]),
            "cashtags": self.some(TAGS),
            "search_term": self.maybe(f"${self.choice(CODES)}"),
            "url_in_tweet": self.choice(URLS[:2] * 4 + URLS),
            "in_reply_to_status_id": self.maybe(
                BIG_ID + index + self.choice([-1] * 9 + [0, 1, 1_000])
            ),
            "in_reply_to_user_id": self.maybe(self.user()),
            "parsed_user_mentions_id": self.choice([self.user(), 1_000 + index, None]),
        }

    def legacy_post(self, index: int) -> dict:
        strings_by_type = {
            "boolean": ["1", "0", "False", ""],
            "bigint": [str(BIG_ID), "-4", "100+", "1.0", " 1", "9" * 20, ""],
            "int": ["-3600", str(2**31), ""],
            "timestamp": [
                "2022-06-27 01:02:03",
                "0000-00-00 00:00:00",
                "2022-02-30 00:00:00",
                "2022-06-27",
            ],
            "array<string>": [
                "[]",
                "['A', 'b', 'A']",
                "['']",
                "['a, b']",
                "['cut",
                "[A]",
                "",
            ],
        }
        retyped_columns = (
            name
            for name, dtype in schemas.POST.items()
            if dtype != schemas.LEGACY_POST[name]
        )
        overrides = {
            name: self.maybe(self.choice(strings_by_type[schemas.POST[name]]))
            for name in retyped_columns
        }
        return {
            **self.plain(schemas.LEGACY_POST),
            **overrides,
            "tweet_id": BIG_ID + 280 + index,
        }

    def account(self, user_id: int) -> dict:
        id_str = self.choice(
            [None] * 5 + [str(user_id), str(user_id), "suspended", "Suspended", ""]
        )
        cap = self.choice([0.0, 0.79, 0.8, 0.9, 1.0, self.choice(SCORES), None])
        valid_scores = {
            name: self.choice([0.0, 0.5, 1.0])
            for name in schemas.SCORE_COLUMNS
            if user_id % 3 == 0
        }
        return {
            **self.plain(schemas.ACCOUNT),
            **valid_scores,
            "user_id": user_id,
            "id_str": id_str,
            "cap_english": cap,
        }

    def legacy_account(self, user_id: int) -> dict:
        local_timestamp = self.choice(LOCAL_TIMESTAMPS)
        epoch_seconds = self.choice([None, 0, 2**31, 2**62])
        return self.account(user_id) | {
            "date_updated_iso": local_timestamp,
            "date_updated_unix": epoch_seconds,
        }

    def price(self, ticker: str, day: int) -> dict:
        price = self.choice(
            [self.uniform(1, 3)] * 30 + [None, 0.0, -1.0, float("nan"), float("inf")]
        )
        volume = self.choice([0, 0, 5, 2**40] * 5 + [None, -1])
        return {
            "ticker": ticker,
            "trade_date": timestamp_at(day * 86_400).date(),
            "close_price": price,
            "volume": volume,
        }

    def answer(self) -> dict:
        def generate_per_model(factory):
            return self.maybe(
                {
                    model: self.maybe(factory())
                    for model in schemas.SCORE_MODELS.values()
                }
            )

        def generate_category_scores():
            return {
                field: self.choice(SCORES)
                for field in schemas.SCORE_CATEGORIES.values()
            }

        user_id = self.user()
        user_data = {
            "id_str": self.maybe(str(user_id)),
            "screen_name": self.choice(TEXTS),
        }
        result = {
            "user": self.maybe(
                {"majority_lang": self.maybe("en"), "user_data": self.maybe(user_data)}
            ),
            "cap": generate_per_model(lambda: self.choice(SCORES)),
            "display_scores": generate_per_model(generate_category_scores),
            "raw_scores": generate_per_model(generate_category_scores),
        }
        request = {"user_id": user_id, "requested_at": self.instant()}
        return {**request, "error": self.choice(ERRORS), "result": self.maybe(result)}

    def attempt(self) -> dict:
        return {
            "search_id": self.choice([0, 0, self.randrange(40)]),
            "round_no": self.randint(1, 30),
            "term": self.choice(["$AAA", "$aaa", "$BBB"]),
            "requested_at": self.instant(),
            "error": self.choice(["api: busy"] * 40 + [None] * 5 + ["API: busy", ""]),
            "post_ids": self.some([BIG_ID, BIG_ID + 1, 3, None]),
        }

    def result(self, attempt_id: int) -> dict:
        return {
            **self.payload(),
            "attempt_id": attempt_id,
            "id": self.maybe(BIG_ID + self.randrange(295, 325)),
        }

    def quoting(self, index: int) -> dict:
        """Generate a post or retweet from a small pool of authors, using texts that are prefixes of one another."""
        quote = self.choice(QUOTED_TEXTS)
        suffix = self.choice(["", "…"])
        return {
            "arrival_id": 3 * index - 49,
            "round_no": 5,
            "fetched_at": timestamp_at(0),
            "id": index - 50,
            "text": self.choice(
                [
                    quote,
                    f"RT @bo: {quote}{suffix}",
                    f"rt @bo: {quote}{suffix}",
                    f"RT @bo:{quote}",
                ]
            ),
            "created_at": format_api_timestamp(self.randrange(5)),
            "user": {"id": self.choice(USER_IDS[:4])},
            "entities": {
                "user_mentions": self.some(
                    [{"id": user_id} for user_id in USER_IDS[:3]]
                )
            },
        }

    def delivered(self, id_column: str, rows: list[dict]) -> list[dict]:
        """Assign an ID to each row, duplicate some rows, and shuffle the result."""
        rows_with_ids = [
            {id_column: 3 * index - 50, **row} for index, row in enumerate(rows)
        ]
        rows_with_duplicates = rows_with_ids + self.choices(
            rows_with_ids, k=len(rows) // 5
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def archived(self, records: list[dict]) -> list[dict]:
        """Serialize the records as JSON Lines rows, corrupting and duplicating some of them."""
        lines = []
        for record in records:
            line = json.dumps(
                record,
                default=lambda timestamp: timestamp.isoformat(),
                ensure_ascii=self.random() < 0.5,
            )
            line = (
                line.replace("NaN", '"n/a"')
                .replace("Infinity", '"NaN"')
                .replace('_count": 500', '_count": "100+"')
            )
            malformed = [
                line[:-1],
                line[: len(line) // 2],
                line[1:],
                f"{line} x",
                line + line,
                f"[{line}]",
            ]
            noise = [
                "",
                " \t",
                "42",
                "null",
                "{}",
                '{"id": 1.5, "user": {"id": "7"}, "user_id": 1e3}',
            ]
            lines.append(
                self.choice(
                    [line] * 6
                    + [f" {line}\r", self.choice(malformed), self.choice(noise)]
                )
            )
        lines += self.choices(lines, k=20)
        file_names = ["b.jsonl", "a b"]
        return [
            {"line_id": -index, "file_name": self.choice(file_names), "line": line}
            for index, line in enumerate(lines)
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = EdgeCaseGenerator(seed)
    editions = [
        date(2022, 6, 27),
        date(2022, 6, 28),
        date(2022, 7, 5),
        date(2022, 8, 1),
    ]
    raw_posts = [
        {"round_no": gen.randint(1, 5), "fetched_at": gen.instant(), **gen.payload()}
        for _ in range(600)
    ]
    stored_posts = [gen.post(index) for index in range(300)]
    original_posts = [post for post in stored_posts if post["user_id"] == USER_IDS[2]]
    for imitator_id, offset in enumerate([0, 0, 2], 900):
        copied_posts = original_posts[offset:]
        stored_posts += [
            post
            | {"tweet_id": post["tweet_id"] + imitator_id**2, "user_id": imitator_id}
            for post in copied_posts
        ]
    tables = {
        "listing": [gen.security(row_pos) for row_pos in gen.sample(range(40), 40)],
        "listing_history": [
            {"edition": edition, **gen.security(row_pos)}
            for edition in editions
            for row_pos in range(14)
        ],
        "raw_posts": gen.delivered("arrival_id", raw_posts),
        "post_lines": gen.archived([gen.payload() for _ in range(300)]),
        "search_attempts": gen.delivered(
            "attempt_id", [gen.attempt() for _ in range(400)]
        ),
        "stored_posts": stored_posts,
        "legacy_posts": [gen.legacy_post(index) for index in range(80)],
        "accounts": [gen.account(user_id) for user_id in USER_IDS[:-6] + [777]],
        "score_responses": gen.delivered(
            "response_id", [gen.answer() for _ in range(150)]
        ),
        "score_lines": gen.archived([gen.answer() for _ in range(100)]),
        "search_results": gen.delivered(
            "result_id", [gen.result(3 * index - 50) for index in [*range(400)] * 5]
        ),
        "legacy_accounts": [
            gen.legacy_account(user_id) for user_id in [*USER_IDS[3:], *range(100, 140)]
        ],
        "daily_prices": 2
        * [
            gen.price(code, day)
            for code in ("AAA", "BBB", "ÉCU", "X")
            for day in range(-70, 101)
        ],
    }
    errors = ["rate limit exceeded"] * 3 + ["user not found", "Rate limit exceeded"]
    failed_responses = [
        gen.answer() | {"response_id": 3 * index - 49, "error": gen.choice(errors)}
        for index in range(90)
    ]
    rate_limited_attempts = [
        gen.attempt() | {"attempt_id": 3 * index - 49, "error": "api: rate limited"}
        for index in range(-9, 400)
    ]
    tables["score_responses"] += failed_responses + failed_responses[:20]
    tables["search_attempts"] += (
        rate_limited_attempts[::2] + rate_limited_attempts[::10]
    )
    tables["raw_posts"] += map(gen.quoting, range(150))
    tables["stored_posts"] += (
        gen.post(-index) | {"tweet_text_short": gen.choice(SENTIMENT_TEXTS)}
        for index in range(1, 40)
    )
    tables["post_lines"] += (
        {
            "line_id": 700 * index,
            "file_name": "a b",
            "line": json.dumps({"id": index, "user": {"id": 1}} | mistyped_field),
        }
        for index, mistyped_field in enumerate(MISTYPED_FIELDS, 1)
    )
    return tables


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write each input table as three Parquet files to spread its rows across tasks. Omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        table_dir = Path(table_path(str(output_dir), name))
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])[part::3]),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)
