import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillcast.llm import token_alignment
from tillcast.llm.byte_bpe import ByteBpe, is_byte_level
from tillcast.llm.pieces import read_tokenizer
from tillcast.llm.token_prefixes import byte_of_character


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def files():
    return tuple(open(path(name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def by_hand():
    """Tokens of both libraries as (id, start, end), or none."""
    a, b, byte_of = Tokenizer.from_file(path("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model")), byte_of_character()
    a.encode_special_tokens = True

    def spans(ids, texts, whole):
        at, found = 0, []
        for i, text in zip(ids, texts):
            found.append((i, at, at + len(text)))
            at += len(text)
        return found if b"".join(texts) == whole else None

    def tokens(text):
        if not text:
            return [], []
        ids, whole = a.encode(f" {text}", add_special_tokens=False).ids, f" {text}".encode()
        first = spans(ids, [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids], whole)
        ids = b.encode(text)
        second = spans(ids, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids], whole)
        return (first, second) if first and second else ([], [])

    return tokens


def test_equal_to_a_comparison_of_all_pairs(spark, odd_docs, files, by_hand):
    texts = [r.text for r in odd_docs.collect()]
    texts = [t for t in texts if len(t or "") < 1000] + ["a ▁ b", "Unbelievable tokenization\n\n  of naïve <|endoftext|> words", "the the the cat"]
    tokens = [by_hand(t) for t in texts]
    links = [[(a[0], b[0]) for a in first for b in second if a[1] < b[2] and b[1] < a[2]] for first, second in tokens]
    counts = Counter(pair for own in links for pair in set(own))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = []
    for i, ((first, second), own) in enumerate(zip(tokens, links)):
        cuts = sorted({a[2] for a in first} & {b[2] for b in second})
        groups = [(",".join(str(a[0]) for a in first if low < a[2] <= high), ",".join(str(b[0]) for b in second if low < b[2] <= high)) for low, high in zip([0, *cuts], cuts)]
        expected.append((i, len(first), len(second), len(cuts), ";".join(map("|".join, groups)), len(own), sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_alignment.with_link_counts(token_alignment.aligned_tokens(docs, *files)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == expected and sum(bool(links) for links in links) > 10


def test_long_repeated_and_no_rows(odd_docs, files):
    rows = token_alignment.with_link_counts(token_alignment.aligned_tokens(odd_docs, *files))
    assert rows.count() == odd_docs.count() and {r.n_links for r in rows.where("n_a = 0").collect()} == {0}
    assert token_alignment.with_link_counts(token_alignment.aligned_tokens(odd_docs.limit(0), *files)).count() == 0


def test_fast_encoding_equals_the_tokenizer(odd_docs):
    file = read_tokenizer(path("byte_bpe_50k.json"))
    tokenizer, fast = Tokenizer.from_str(file), ByteBpe(file)
    for text in [r.text or "" for r in odd_docs.collect()] + ["x" + " " * 1_100_000 + "<|endoftext|>y"]:
        assert fast.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert is_byte_level(file) and not is_byte_level(read_tokenizer(path("word_bpe_49k.json")))
