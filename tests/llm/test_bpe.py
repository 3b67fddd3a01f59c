from __future__ import annotations

import json
import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sharechatter.llm import bpe
from sharechatter.llm.vocabulary import Vocabulary
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "Don't STOP: it's 2024!!!  \n\nYes",
    "ΟΔΟΣ İstanbul ẞ ǅ e\u0301 \u212b ﬁ",
    "a\u00a0b\u2028c\x1cd\x85e\u200bf\u180eg\x00",
    "one<|endoftext|>two <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "😀👍🏽 漢字かな ١٢٣ ½ \U0001e900\U00011db0x",
    "a" * 20_001,
    "ab" * 5_000 + "." * 777,
    "".join(random.Random(1).choices(string.ascii_lowercase, k=20_000)),
    "many short words " * 40_000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(texts, vocabulary, reference):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids, counts = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert [row.tolist() for row in np.split(ids, np.cumsum(counts))[:-1]] == expected
    assert bpe.decode_ids(
        ids, counts, vocabulary
    ).to_pylist() == reference.decode_batch(expected, False)


def test_encode_and_decode_match_reference_on_edge_cases(spark, tokenizers):
    vocabulary, reference = tokenizers
    docs = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    encoded = bpe.encode(make_df(spark, docs), vocabulary, with_decoded=True)
    rows = encoded.collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
    for row, (_, text) in zip(rows, docs, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == collect_sorted_rows(
        encoded, "doc_id", "decoded"
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aeinst'! \n"), max_size=8))
def test_arbitrary_text_matches_reference(tokenizers, texts):
    assert_matches_reference_tokenizer(texts, *tokenizers)


def test_first_two_unicode_planes_match_reference(tokenizers):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_tokenizer(
        [f"a{character}\u0323b 1{character}" for character in characters], *tokenizers
    )


def test_decodes_unknown_ids_and_invalid_utf8(spark, tokenizers):
    vocabulary, reference = tokenizers
    ids = [65_000, 127, 320, 65_535]
    encoded = spark.createDataFrame(
        [(1, np.array(ids, "<u2").tobytes()), (2, None)], "doc_id long, ids binary"
    )
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary, id_bytes=2)) == [
        (1, reference.decode(ids, False)),
        (2, ""),
    ]


def test_handles_empty_input(spark, tokenizers):
    assert (
        bpe.decode(
            bpe.encode(make_df(spark, []), tokenizers[0]), tokenizers[0]
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(tokenizers, tmp_path):
    config = json.loads(tokenizers[1].to_str()) | {
        "normalizer": {"type": "StripAccents"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="StripAccents"):
        Vocabulary(str(tmp_path / "other.json"))
