"""Token record files and piece encoding as exact round trips."""

import glob
import os
import random
import tracemalloc
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import corpus, frame
from trailcast.llm import token_records
from trailcast.llm.pieces import NONE, PieceCodec, boundary_scores, decode_pieces, encode_pieces, id_column, max_plus, production_model
from trailcast.llm.storage import shared_path
from trailcast.llm.token_records import production_tokenizer, read_token_records, write_token_records


def test_records_hold_the_library_ids_in_order(spark):
    rows = corpus(3) + [(9000, "<|endoftext|> Don't stop now, it's 3.14!"), (9001, None)]
    path, tokenizer = shared_path(spark, "records"), production_tokenizer()
    write_token_records(frame(spark, rows), path, tokenizer, end_id=1)
    found = {r.doc_id: r for r in read_token_records(spark, path).collect()}
    library, start = Tokenizer.from_str(tokenizer), 0
    for i, text in sorted(rows):
        wanted = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == wanted
        assert found[i].start == start
        start += len(wanted)


def test_words_are_forgotten_and_learnt_again(monkeypatch):
    monkeypatch.setattr(token_records, "REMEMBERED", 12)
    encoder = token_records.WordEncoder(production_tokenizer())
    texts = [t for _, t in corpus(6, size=90)] + ["wide\u2003blank", "<|endoftext|>x", "İstanbul 東京 ﬁne"]
    for lo in range(0, len(texts), 4):
        for text, ids in zip(texts[lo:lo + 4], encoder.encode(pa.array(texts[lo:lo + 4], pa.string()))):
            assert ids.tolist() == encoder.whole.encode(text or "", add_special_tokens=False).ids


def test_repeated_rows_have_a_record_each_and_no_rows_have_none(spark):
    path = shared_path(spark, "records")
    write_token_records(frame(spark, [(1, "a b"), (1, "a b"), (None, "c")]), path, production_tokenizer(), end_id=1)
    assert sorted((r.start, r.doc_id) for r in read_token_records(spark, path).collect()) == [(0, None), (2, 1), (5, 1)]
    path = shared_path(spark, "records")
    write_token_records(frame(spark, []), path, production_tokenizer(), end_id=1)
    assert read_token_records(spark, path).count() == 0


def test_hadoop_names_of_s3_are_known():
    store, path = token_records.file_system("s3a://some-bucket/tokens?region=eu-west-1")
    assert (store.type_name, path) == ("s3", "some-bucket/tokens")


def test_damaged_records_are_noticed(spark):
    path = shared_path(spark, "records")
    write_token_records(frame(spark, [(1, "some words here")]).coalesce(1), path, production_tokenizer(), end_id=1)
    [file] = [f for f in glob.glob(f"{path.removeprefix('file:')}/records/*") if os.path.getsize(f)]
    with open(file, "r+b") as f:
        f.seek(13)
        f.write(b"\xff")
    with pytest.raises(Exception, match="damaged record"):
        read_token_records(spark, path).collect()


def test_chunks_give_the_ids_of_the_whole(spark):
    codec, rng = PieceCodec(production_model()), random.Random(2)
    rows = corpus(4, words=120) + [(9000, "x" * 3000), (9001, "word " * 900), (9002, "漢字" * 300)]
    # made-up strings without blanks, where many splits are equally good
    rows += [(9100 + i, "".join(rng.choices(["ab", "ba", "aa", "b", "é", "\U0001f600"], k=500)) + " end") for i in range(30)]
    df = frame(spark, rows).selectExpr("doc_id", "text", "'kept' as text_key", "1 as prepared")
    whole = {r.doc_id: r.ids for r in encode_pieces(df, production_model(), chunk=10**6).collect()}
    for block in (3, 256):
        chunked = decode_pieces(encode_pieces(df, production_model(), chunk=codec.longest + 40, block=block), production_model()).collect()
        assert len(chunked) == len(rows)
        for r in chunked:
            assert (r.decoded, r.text_key, r.prepared) == (r.text or "", "kept", 1)
            assert r.ids == whole[r.doc_id]


def test_blocks_reach_the_same_scores_as_the_whole():
    matrices = list(np.random.default_rng(3).integers(-10**9, 0, (7, 5, 5)))
    begin = np.array([0, -5, -3, NONE, NONE])
    blocks = boundary_scores([reduce(max_plus, matrices[:3]), reduce(max_plus, matrices[3:])], begin)
    assert np.array_equal(boundary_scores(matrices[:3], blocks[0]) + boundary_scores(matrices[3:], blocks[1]), boundary_scores(matrices, begin))


def test_no_rows(spark):
    assert encode_pieces(frame(spark, []), production_model()).count() == 0


def test_piece_ids_are_packed_text_by_text():
    lists = [[], [5], [], *[[i + 300 for i in range(n)] for n in (3, 40)]]
    assert id_column(iter(lists)).to_pylist() == lists and id_column([]).to_pylist() == []
    tracemalloc.start()
    try:
        column = id_column(list(range(1000 * k, 1000 * k + 10_000)) for k in range(100))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(column.flatten()) == 1_000_000
    assert peak < 12_000_000  # as Python numbers they take 40 MB
