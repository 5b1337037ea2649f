"""Check shared hash keys and their minimum document IDs against a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tests.tables import rows_of
from traitmill.llm.shared_keys import find_shared_keys
from traitmill.llm.words import RaggedArray, split_words
from traitmill.sources.tables import create_small_dataframe


def test_shared_keys_map_to_min_doc_id_across_partitions(spark):
    def parse_keys(texts: pa.Array) -> RaggedArray:
        words, offsets = split_words(texts)
        return RaggedArray(words.cast(pa.int64()).to_numpy(), offsets)

    rng = random.Random(1)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(2000)]
    keys_by_doc = {doc_id: [0, *rng.sample(keys, 12)] for doc_id in range(-50, 150)} | {
        150: []
    }
    doc_ids_by_key = defaultdict(list)
    for doc_id, doc_keys in keys_by_doc.items():
        for key in doc_keys:
            doc_ids_by_key[key].append(doc_id)

    rows = [
        (doc_id, 1, " ".join(map(str, doc_keys)))
        for doc_id, doc_keys in keys_by_doc.items()
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, version int, text string"
    ).repartition(3)
    actual = rows_of(find_shared_keys(docs, parse_keys, len(keys)), "doc_id", "hits")
    assert [
        (n, np.frombuffer(hits, np.int64).reshape(-1, 2).tolist()) for n, hits in actual
    ] == [
        (
            doc_id,
            [
                [key, min(doc_ids_by_key[key])]
                for key in doc_keys
                if len(doc_ids_by_key[key]) > 1
            ],
        )
        for doc_id, doc_keys in keys_by_doc.items()
    ]
