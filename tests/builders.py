"""Builders for small test inputs. All posts, accounts and scores are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sharechatter import schemas

START = datetime(2022, 6, 27, tzinfo=UTC)

# Larger than 2^53, so that tests catch precision loss from a cast to double.
BIG_ID = 1541234567890123457


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_api_timestamp(seconds: int) -> str:
    return timestamp_at(seconds).strftime("%a %b %d %H:%M:%S %z %Y")


def make_arrow_table(
    columns: schemas.Columns | str, rows: Iterable[Mapping[str, Any] | tuple]
) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(
            columns if isinstance(columns, str) else schemas.to_ddl(columns)
        )
    )
    return pa.Table.from_batches(
        [pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))]
    )


def make_df(
    columns: schemas.Columns | str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(columns, rows))


def payload(
    post_id: int | None,
    *symbols: str,
    author: int | None = 11,
    second: int = 0,
    **fields: Any,
) -> dict:
    return {
        "id": post_id,
        "id_str": str(post_id),
        "text": "some words",
        "created_at": format_api_timestamp(second),
        "lang": "en",
        "user": {"id": author, "screen_name": "al"},
        "entities": {"symbols": [{"text": symbol} for symbol in symbols]},
        **fields,
    }


def make_deliveries_df(*payloads: dict, first_arrival: int = 1) -> DataFrame:
    numbered_payloads = enumerate(payloads, first_arrival)
    rows = (
        {
            "arrival_id": arrival_id,
            "round_no": 1,
            "fetched_at": timestamp_at(arrival_id),
            **row,
        }
        for arrival_id, row in numbered_payloads
    )
    return make_df(schemas.DELIVERY, rows)


def make_terms_df(*terms: str) -> DataFrame:
    return make_df("term_pos bigint, term string", enumerate(terms))


def make_score_result(user_id: int, cap: float = 0.5) -> dict:
    """Build a score result with 30 distinct scores, so that tests catch swapped columns."""
    fields = list(schemas.SCORE_CATEGORIES.values())

    def make_category_scores(base: float) -> dict:
        return {field: base + index / 128 for index, field in enumerate(fields)}

    return {
        "user": {
            "majority_lang": "en",
            "user_data": {"id_str": str(user_id), "screen_name": f"name{user_id}"},
        },
        "cap": {"english": cap, "universal": 0.875},
        "display_scores": {
            "english": make_category_scores(1),
            "universal": make_category_scores(2),
        },
        "raw_scores": {
            "english": make_category_scores(0.125),
            "universal": make_category_scores(0.25),
        },
    }


def success(user_id: int, cap: float = 0.5, **fields: Any) -> dict:
    return {"user_id": user_id, "result": make_score_result(user_id, cap), **fields}


def responses(*records: dict) -> DataFrame:
    rows = (
        {
            "response_id": response_id,
            "requested_at": timestamp_at(response_id),
            **record,
        }
        for response_id, record in enumerate(records, 1)
    )
    return make_df(schemas.SCORE_RESPONSE, rows)


def accounts(statuses: Mapping[int, str | None]) -> DataFrame:
    return make_df(
        schemas.ACCOUNT,
        (
            {"user_id": user_id, "id_str": id_str}
            for user_id, id_str in statuses.items()
        ),
    )


def posts(*rows: dict) -> DataFrame:
    return make_df(
        schemas.POST,
        ({"tweet_id": tweet_id, **row} for tweet_id, row in enumerate(rows, 1)),
    )
