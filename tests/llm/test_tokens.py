import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tillcast.llm import huffman, packing, token_files
from tillcast.llm.pieces import PieceEncoder, read_tokenizer, shared_encoder
from tillcast.llm.token_prefixes import PrefixCounter, chars_within, token_prefixes, tokens_before


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_json(request):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def byte_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choice(" \n\t'srelvdmt!a1é\xa0<|") for _ in range(50)) for _ in range(n)]


def test_piece_encoder_equals_whole_text_encoding(tokenizer_json):
    texts = [t or "" for t in ODD_TEXTS] + mixed_texts(200)
    whole = Tokenizer.from_str(tokenizer_json)
    for text, ids in zip(texts, shared_encoder(tokenizer_json)(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_prefix_has_the_count_of_the_tokenizer(byte_json):
    whole, counter = Tokenizer.from_str(byte_json), PrefixCounter(byte_json)
    for text in [t or "" for t in ODD_TEXTS] + mixed_texts(150):
        counts = np.cumsum(np.frombuffer(counter.steps(text), np.int8), dtype=int)
        assert len(counts) == len(text)
        for end in range(1, len(text) + 1, 1 if len(text) < 400 else 997):
            assert counts[end - 1] == len(whole.encode(text[:end], add_special_tokens=False).ids)


def test_budget_questions_without_the_tokenizer(spark, byte_json):
    docs = spark.createDataFrame([(1, "The quick brown fox jumps"), (2, None)], "doc_id int, text string")
    rows = (docs.select("doc_id", token_prefixes(F.col("text"), byte_json).alias("p"))
            .select("doc_id", "p.n_tokens", tokens_before("p.steps", F.lit(9)).alias("cut"), chars_within("p.steps", F.lit(3)).alias("fits"))
            .orderBy("doc_id").collect())
    assert [tuple(r) for r in rows] == [(1, 5, 2, 15), (2, 0, 0, 0)]


@pytest.mark.parametrize("counts", [[], [0, 7], [3, 0, 1], [1] * 500, [2 ** min(i, 60) for i in range(70)]])
def test_huffman_round_trip(counts):
    counts = np.asarray(counts, np.int64)
    lengths = huffman.code_lengths(counts, 12)
    used = np.flatnonzero(counts)
    assert lengths.max(initial=0) <= 12 and (lengths[used] > 0).all()
    assert sum(2.0 ** -int(b) for b in lengths[used]) == (1.0 if len(used) > 1 else 0.5 * len(used))
    ids = np.random.default_rng(1).choice(used, 1000) if len(used) else np.zeros(0, int)
    packed, offsets = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    if len(ids):
        assert huffman.decode(packed, offsets, len(ids), huffman.decoding_table(lengths, 12), 12).tolist() == ids.tolist()


def test_huffman_is_optimal_without_a_tight_limit():
    lengths = huffman.code_lengths(np.asarray([45, 13, 12, 16, 9, 5]), 12)
    assert lengths.tolist() == [1, 3, 3, 3, 4, 4]


def test_token_files_give_back_all_ids_in_order(spark, odd_docs, tokenizer_json):
    whole, start = Tokenizer.from_str(tokenizer_json), 0
    rows = sorted(token_files.token_files(odd_docs, tokenizer_json, 1).collect(), key=lambda r: r.start)
    texts = ODD_TEXTS + ODD_TEXTS[-1:]
    assert [r.doc_id for r in rows] == [*range(len(ODD_TEXTS)), len(ODD_TEXTS) - 1]
    for row, text in zip(rows, texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_files_of_an_empty_table(odd_docs, tokenizer_json):
    assert token_files.token_files(odd_docs.limit(0), tokenizer_json, 1).count() == 0


def test_packing_cuts_only_long_documents_and_fills_without_gaps(odd_docs, byte_json):
    whole = Tokenizer.from_str(byte_json)
    pieces = packing.token_pieces(odd_docs, byte_json, 2, 64)
    rows = packing.pack(pieces, 64).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append(r)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for i, text in enumerate(ODD_TEXTS[:-1]):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == np.asarray(ids, "<u4").tobytes()
        assert [r.length for r in own[1:]] == [64] * (len(own) - 1) and (len(own) == 1) == (len(ids) <= 64)
    assert len(by_doc[len(ODD_TEXTS) - 1]) == 2  # the repeated row has a place of its own
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_plan_is_as_good_as_placing_each_piece():
    draw = random.Random(5)
    lengths = [draw.choice([draw.randint(1, 100), draw.randint(30, 60), 100]) for _ in range(5000)]
    plan = packing.plan_places({n: lengths.count(n) for n in set(lengths)}, 100)
    used = {}
    for length, _, n, sequence, each, _ in plan:
        for place in range(n):
            used[sequence + place // each] = used.get(sequence + place // each, 0) + length
    spaces = []
    for length in sorted(lengths, reverse=True):
        fitting = [s for s in spaces if s >= length]
        if fitting:
            spaces.remove(min(fitting))
        spaces.append((min(fitting) if fitting else 100) - length)
    assert max(used.values()) <= 100 and sum(used.values()) == sum(lengths) and len(used) == len(spaces)


def test_checksums_are_those_of_zlib(spark):
    ids = np.asarray([5, 50000], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)


def test_plain_words_equal_the_tokenizer():
    file = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = PieceEncoder(file)
    letters = [chr(c) for c in [*range(33, 127), *range(0xC0, 0x250)] if chr(c) != "İ"]
    words = letters + [f"A{c}b{c}.{c}1{c}'Re" for c in letters] + ["don't", "3,000.50", "(Hello)!", "zażółć", "x<y>z"]
    assert encoder.words.encode(words) == encoder._encode_each(words)
