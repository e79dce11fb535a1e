"""Tests for encoding, perfect hashing and token store round trips."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import collect_sorted_rows
from tests.llm.made_up import generate_text, table
from zonecast.errors import MissingInputError
from zonecast.llm import queries, token_files
from zonecast.llm.encoding import Encoder, resolve_tokenizer_path, worker_encoder
from zonecast.llm.perfect_hash import PerfectHash
from zonecast.llm.token_store import TokenStore

EDGE_CASE_STRINGS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "é",
        "\u00a0",
        "\u2003",
        "\x85",
        "語",
        "😀",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_STRINGS | st.text(max_size=4), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(path, plain_ids, texts):
    ids, counts = worker_encoder(Path(path).read_text()).encode(
        pa.array(["skipped", *texts]).slice(1)
    )
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Two  Words, and more"
    ids, _ = Encoder(Path(path).read_text()).encode(pa.array([text, ""]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("count", [0, 1, 65, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    serialised = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialised).slots(keys)) == list(range(count))
    assert len(serialised) <= 200 + count / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_store_round_trips_rows_and_returns_nothing_for_unknown_keys(
    spark, at_scale, tmp_path, path, plain_ids
):
    rows = [(i * 3 - 50, generate_text(i, i % 40)) for i in range(300)]
    rows += [
        (2_000, None),
        (2_001, generate_text(1, 60_000)),
        (2_002, "twice"),
        (2_002, "twice"),
        (None, "nameless"),
    ]
    TokenStore.write(
        table(spark, rows, "doc_id bigint, text string"),
        path,
        2,
        tmp_path / "a store",
        keys_per_part=100,
    )
    store = TokenStore(spark, tmp_path / "a store")
    stored_rows = store.read(store.keys()).orderBy("start").collect()

    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (key, [*plain_ids(text), 2]) for key, text in rows
    ]
    assert [row.start for row in stored_rows[1:]] == np.cumsum(
        [row.n_tokens for row in stored_rows[:-1]]
    ).tolist()
    assert [row.copy for row in stored_rows[-3:]] == [0, 1, 0]
    shards = sorted((tmp_path / "a store" / "shards").glob("*.ids"))
    raw_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 1 and raw_ids.tolist() == [
        token for row in stored_rows for token in row.ids
    ]

    assert all(
        store.get(row.doc_id, row.copy).tolist() == row.ids for row in stored_rows
    )
    assert (
        all(store.get(unknown_key) is None for unknown_key in range(3_000, 4_000))
        and store.get(2_002, 2) is None
    )
    lookup_keys_df = table(spark, [(1,), (1,), (2,), (10,)], "doc_id bigint")
    assert collect_sorted_rows(store.read(lookup_keys_df), "doc_id", "ids") == [
        (key, store.get(key).tolist()) for key in (1, 1, 10)
    ]


def test_store_supports_string_keys_and_token_ids_above_uint16(spark, path, plain_ids):
    store = TokenStore.write(
        table(spark, [("a:b", "one"), ("", "two")], "doc_id string, text string"),
        path,
        70_000,
    )
    assert (
        store.get("").tolist() == [*plain_ids("two"), 70_000]
        and store.get(None) is None
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path, path):
    with pytest.raises(MissingInputError):
        TokenStore(spark, tmp_path)
    store = TokenStore.write(table(spark, []), path, 2, tmp_path)
    assert store.read(store.keys()).count() == 0 and store.get(1) is None
    with pytest.raises(FileExistsError):
        TokenStore.write(table(spark, [(1, "a")]), path, 2, tmp_path)


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    target = tmp_path / "000000.ids"
    with pytest.raises(RuntimeError), token_files.new_file(target.as_uri()) as stream:
        stream.write(b"ha")
        raise RuntimeError("the executor was lost")
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with token_files.new_file(target.as_uri()) as stream:
            stream.write(b"whole")
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == b"whole"


def test_token_digests_match_reference_encoding_on_sample_data(
    spark, sample_dir, plain_ids
):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes()), 0))
        offset += len(ids)
    assert collect_sorted_rows(queries.token_digests(spark, sample_dir)) == expected
