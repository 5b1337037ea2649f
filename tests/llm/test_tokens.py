"""Tests for tokenization, sequence packing and ORC token file export."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from tests.llm.texts import EDGE_CASE_ROWS, make_text, sample_rows
from tests.plans import plan_of
from tests.tables import rows_of
from traitmill.llm import tokens
from traitmill.llm.jobs import (
    FILE_TOKENIZER,
    PACKING_TOKENIZER,
    formatted_conversations,
    packed_documents,
    token_file_export,
)
from traitmill.llm.packing import (
    Limits,
    bin_pack_by_dot_product,
    pack,
    build_padded_sequences,
)
from traitmill.llm.token_files import read_token_files, write_token_files
from traitmill.llm.tokens import Encoder, load_vocabulary
from traitmill.sources.store import Store


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None], *suffix_ids: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(load_vocabulary(tokenizer_file))
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, *suffix_ids] for encoding in encoded]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def group_rows(rows: list, group_column: str, sort_column: str) -> dict[object, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_column]):
        groups[row[group_column]].append(row)
    return groups


def assert_contiguous(segments: list, offset_column: str) -> int:
    *starts, end = accumulate((segment.length for segment in segments), initial=0)
    assert [segment[offset_column] for segment in segments] == starts
    return end


@pytest.mark.parametrize("file", [PACKING_TOKENIZER, FILE_TOKENIZER])
def test_per_word_encoding_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 400_000)
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 4096)
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\x00\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000\u0301\ufeff…Σİé字😀aB1'.,",
        "'s",
    ]
    fragments.append("<|endoftext|>")
    texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(5000)]
    encoder = Encoder(load_vocabulary(file))
    for batch in (texts[:2500], texts, [""]):
        encoded = encoder.encode(pa.array(["skipped", *batch]).slice(1))
        assert [ids.tolist() for ids in encoded.runs()] == reference_token_ids(
            file, batch
        )


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    vocabulary = {"n": 0, " ": 1, "N": 2, "n ": 3}
    encoder = Encoder(Tokenizer(models.BPE(vocabulary, [("n", " ")])).to_str())
    assert encoder.encode(pa.array(["n N"])).values.tolist() == [3, 2]


def test_packs_each_token_exactly_once_with_little_padding(spark, sample):
    ids, texts = zip(*sample_rows(sample("sf0.01"), "documents", "doc_id", "text"))
    expected = dict(zip(ids, reference_token_ids(PACKING_TOKENIZER, texts, 1)))
    packed_df = packed_documents(spark, sample("sf0.01"))
    all_segments = packed_df.collect()
    segments_by_doc = group_rows(all_segments, "doc_id", "start")
    assert segments_by_doc.keys() == expected.keys()
    for doc_id, segments in segments_by_doc.items():
        assert (
            assert_contiguous(segments, "start")
            == segments[0].doc_tokens
            == len(expected[doc_id])
        )
        for segment in segments:
            assert segment.ids_crc32 == checksum(
                expected[doc_id][segment.start :][: segment.length]
            )

    sequences = group_rows(all_segments, "sequence_id", "offset").values()
    lengths = [assert_contiguous(segments, "offset") for segments in sequences]
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
    assert "Exchange" not in plan_of(packed_df)


def test_conversation_packing_respects_token_segment_and_loss_limits(spark, sample):
    chats_df = formatted_conversations(spark, sample("sf0.01")).withColumnRenamed(
        "conv_id", "doc_id"
    )
    vocabulary = load_vocabulary(FILE_TOKENIZER)
    limits = Limits(1024, 2, 600)
    segments_df = pack(chats_df, vocabulary, 50256, limits, loss_spans="loss_spans")
    sequences = build_padded_sequences(segments_df, 1024, pad_id=7).collect()
    usage = [
        (sum(s.segment_lengths), len(s.segment_lengths), sum(s.loss_mask))
        for s in sequences
    ]
    assert np.max(usage, axis=0).tolist() == [1024, 2, 600]
    for sequence, (length, _, _) in zip(sequences, usage):
        assert np.frombuffer(sequence.ids, "<u4")[length:].tolist() == [7] * (
            1024 - length
        )

    decode = Tokenizer.from_str(vocabulary).decode
    segments_by_chat = group_rows(segments_df.collect(), "doc_id", "start")
    for chat in chats_df.collect():
        ids = np.frombuffer(
            b"".join(segment.ids for segment in segments_by_chat[chat.doc_id]), "<u4"
        )
        mask = np.frombuffer(
            b"".join(segment.loss_mask for segment in segments_by_chat[chat.doc_id]),
            bool,
        )
        assert decode(ids) == chat.text
        assert decode(ids[mask]) == "".join(
            chat.text[start:][:n] for start, n in chat.loss_spans
        )


def test_bin_packing_groups_complementary_items():
    demands = np.array([[6, 1], [4, 1], [1, 6], [1, 4], [3, 3], [5, 5]])
    bins = list(bin_pack_by_dot_product(demands, np.array([10, 10])))
    assert sorted(item for items in bins for item in items) == list(range(6))
    assert all((demands[items].sum(axis=0) <= 10).all() for items in bins)
    complementary_demands = np.array([[7, 2], [3, 1], [2, 7], [1, 3]])
    assert next(bin_pack_by_dot_product(complementary_demands, np.array([10, 10]))) == [
        0,
        2,
    ]
    with pytest.raises(ValueError):
        Limits(segments=0)


def test_packing_edge_cases_is_lossless_and_deterministic(documents):
    vocabulary = load_vocabulary(PACKING_TOKENIZER)
    segments_df = pack(documents(EDGE_CASE_ROWS), vocabulary, 1)
    lengths = map(
        len,
        reference_token_ids(PACKING_TOKENIZER, [text for _, text in EDGE_CASE_ROWS], 1),
    )
    expected = defaultdict(int)
    for (doc_id, _), length in zip(EDGE_CASE_ROWS, lengths):
        expected[doc_id] += length
    assert dict(segments_df.groupBy("doc_id").sum("length").collect()) == expected
    assert rows_of(segments_df) == rows_of(
        pack(documents(EDGE_CASE_ROWS[::-1]), vocabulary, 1)
    )
    assert pack(documents([]), vocabulary, 1).count() == 0


def test_token_files_round_trip_in_order(spark, sample, out):
    ids, texts = zip(
        *sorted(sample_rows(sample("sf0.01"), "documents", "doc_id", "text"))
    )
    encoded = reference_token_ids(FILE_TOKENIZER, texts, 2)
    starts = accumulate(map(len, encoded), initial=0)
    expected = list(zip(ids, starts, map(len, encoded), map(checksum, encoded)))
    assert rows_of(token_file_export(spark, sample("sf0.01"), out)) == expected

    (tokens_dir,) = Store(spark, out).locations("tokens")
    tables = [orc.read_table(file) for file in sorted(Path(tokens_dir).glob("part-*"))]
    assert len(tables) == 4 and pa.concat_tables(tables)["ids"].to_pylist() == encoded


def test_token_files_have_stripes_indexes_and_bloom_filters(spark, documents, out):
    store = Store(spark, out)
    docs = documents((2 * i, make_text(i, 30)) for i in range(20_000))
    write_token_files(
        docs, store, load_vocabulary(FILE_TOKENIZER), 2, stripe_bytes=1 << 16
    )
    orc_file = orc.ORCFile(min(Path(store.locations("tokens")[0]).glob("part-*")))
    assert (
        orc_file.nstripes > 1
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )

    apache = spark._jvm.org.apache
    path = min(store.read("tokens").inputFiles())
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(path), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert "BLOOM_FILTER_UTF8\n  column: 1\n" in footer and "DIRECT_V2" in footer

    lookup_df = read_token_files(store).filter(col("doc_id") == 20)
    assert "EqualTo(doc_id,20)" in plan_of(lookup_df, "formatted")
    assert [lookup_df.first().ids] == reference_token_ids(
        FILE_TOKENIZER, [make_text(10, 30)], 2
    )


@pytest.mark.parametrize(
    "doc_id, text", [("NULL", "string(id)"), ("7", "'the same row'")]
)
def test_skewed_doc_id_is_distributed_across_shards(spark, out, doc_id, text):
    store = Store(spark, out)
    docs = spark.range(0, 4000, 1, 16).selectExpr(
        f"{doc_id} AS doc_id", f"{text} AS text"
    )
    write_token_files(docs, store, load_vocabulary(FILE_TOKENIZER), 2)
    shard_sizes = [size for (size,) in rows_of(store.read("shards"), "n_docs")]
    assert sum(shard_sizes) == 4000 and max(shard_sizes) <= 1500
    starts, lengths = zip(*rows_of(read_token_files(store), "start", "n_tokens"))
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_writes_all_edge_case_rows(spark, documents, out, rows):
    write_token_files(
        documents(rows), Store(spark, out), load_vocabulary(FILE_TOKENIZER), 2
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encoded = reference_token_ids(FILE_TOKENIZER, [text for _, text in rows], 2)
    starts = accumulate(map(len, encoded), initial=0)
    expected = list(zip(starts, [row[0] for row in rows], encoded))
    assert (
        rows_of(read_token_files(Store(spark, out)), "start", "doc_id", "ids")
        == expected
    )
