"""Token counts, packing and token files against the tokenizer library applied to whole texts."""

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import packing, token_counts, token_files
from tablewright.llm.tokens import text_encoder
from tests.llm.conftest import odd_texts, vocabulary


def library_ids(texts, name="word_bpe_49k.json"):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary(name))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_whole_texts(name):
    texts = odd_texts()
    encoder = text_encoder(vocabulary(name))
    got = encoder.ids([(t or "").encode() for t in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == library_ids(texts, name)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t.,aAbS's<|>end́é1&  \x1cß語"), max_size=30), max_size=4))
def test_word_by_word_encoding_equals_whole_texts(texts):
    encoder = text_encoder(vocabulary())
    assert encoder.words_apart
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.ids([t.encode() for t in texts])] == library_ids(texts)


def test_counts_and_their_cache(spark, odd_docs, no_docs, tmp_out):
    rows = odd_docs.collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(ids)) for r, ids in zip(rows, library_ids([r.text for r in rows])))
    for _ in range(2):
        got = token_counts.count_tokens(odd_docs, vocabulary(), tmp_out + "/cache")
        assert Counter(map(tuple, got.collect())) == want
        stored = spark.read.parquet(tmp_out + "/cache")
        assert stored.count() == stored.select("content", "tokenizer").distinct().count() > 50
    other = token_counts.count_tokens(odd_docs, vocabulary("byte_bpe_50k.json"), tmp_out + "/cache")
    assert Counter(map(tuple, other.collect())) != want  # counts of another vocabulary are kept apart
    assert token_counts.count_tokens(no_docs, vocabulary()).count() == 0


def test_pieces_cover_every_document_once(odd_docs, no_docs):
    rows = odd_docs.collect()
    want = Counter((r.doc_id, tuple(ids) + (1,)) for r, ids in zip(rows, library_ids([r.text for r in rows])))
    pieces = packing.pack_documents(odd_docs, vocabulary(), capacity=256).collect()
    windows, found = defaultdict(list), defaultdict(Counter)
    for p in pieces:
        ids = tuple(np.frombuffer(p.ids, "<u4"))
        assert len(ids) == p.length > 0
        windows[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id, p.doc_tokens][p.start, ids] += 1
    for window in windows.values():
        places = list(itertools.accumulate((n for _, n in sorted(window)), initial=0))
        assert [at for at, _ in sorted(window)] == places[:-1] and places[-1] <= 256
    for (key, ids), times in want.items():
        own = found[key, len(ids)]
        at = 0
        while at < len(ids):
            (piece,) = [p for p in own if p[0] == at and p[1] == ids[at:at + len(p[1])]]
            assert own[piece] == times
            at += len(piece[1])
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in want.items())
    assert packing.pack_documents(no_docs, vocabulary()).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=60))
def test_differencing_balances_windows(sizes):
    sizes = np.array(sizes)
    window = packing.balanced_windows(sizes, 64)
    totals = np.bincount(window, sizes)
    assert totals.max() <= 64 and len(totals) <= 2 * -(-sizes.sum() // 64)
    assert packing.differencing(sizes, 1)[1] == sizes.sum()


def test_windows_are_nearly_full(spark):
    docs = spark.createDataFrame([(i, "river " * (37 * i % 1900 + 1)) for i in range(1500)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, vocabulary()).select("sequence_id", "length").toPandas()
    totals = pieces.groupby("sequence_id").length.sum()
    assert totals.sum() / (2048 * len(totals)) > 0.985


@settings(max_examples=80, deadline=None)
@given(st.integers(1, 32).flatmap(lambda b: st.tuples(st.just(b), st.lists(st.integers(0, 2**b - 1), max_size=200))))
def test_bit_fields_round_trip(case):
    bits, ids = case
    packed = token_files.pack_bits(np.array(ids, "<u4"), bits)
    assert len(packed) == -(-len(ids) // 64) * bits * 8
    assert token_files.unpack_bits(packed, bits, len(ids)).tolist() == ids


def test_token_files_round_trip(odd_docs, no_docs, tmp_out):
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode()))
    want, start = [], 0
    for r, ids in zip(rows, library_ids([r.text for r in rows])):
        want.append((r.doc_id, start, ids + [2]))
        start += len(ids) + 1
    files = token_files.write_token_files(odd_docs, tmp_out + "/a", vocabulary(), partitions=3)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(files).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    one = files.orderBy("part").first()
    reader = token_files.TokenFile(one.file)
    everything = np.concatenate([ids for _, _, ids in reader.documents()])
    assert reader.document(reader.n_docs - 1).tolist() == want[reader.n_docs - 1][2]
    for a, b in ((0, 1), (5, 70_000), (65_530, 65_540), (reader.n_ids - 3, reader.n_ids), (4, 4)):
        assert reader.ids(a, b).tolist() == everything[a:b].tolist()
    assert token_files.read_token_files(token_files.write_token_files(no_docs, tmp_out + "/b", vocabulary())).count() == 0
    assert zlib.crc32(everything.astype("<u4").tobytes()) != 0


def test_a_small_memo_changes_no_ids():
    texts = [f"w{i % 90} river, Stone{i}. the w{i % 7}" for i in range(400)]
    encoder = text_encoder(vocabulary(), memo_words=50)
    for first in range(0, 400, 10):
        part = texts[first:first + 10]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids([t.encode() for t in part])] == library_ids(part)
        assert len(encoder.memo) <= 100 and len(encoder.earlier) <= 100


def test_capital_letters_keep_their_ids_beside_added_tokens():
    texts = ["Plain Words. AND capitals, È", "<|endoftext|> Some WORDS", "<|EndOfText|> Some WORDS", "x<|ENDOFTEXT|>.", "", " . , .. ,. A. 3. É."]
    got = text_encoder(vocabulary("word_bpe_49k.json")).ids([t.encode() for t in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == library_ids(texts)
