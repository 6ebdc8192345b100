import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tillcast.llm import line_dedup
from tillcast.llm.components import connected_groups
from tillcast.llm.near_duplicates import fingerprint, linked_fingerprints, near_duplicate_groups


def grouped(links, nodes):
    """Plain union of linked nodes: each node's smallest reachable one."""
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_connected_groups_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 302), (301, 302)]
    found = connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    expected = grouped(links, {n for link in links for n in link})
    del expected[200]
    assert {r.node: r.group for r in found} == expected and len(found) == len(expected)
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_hand():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d")]
    assert fingerprint(" A b\tc\nd", 3) & (1 << 64) - 1 == hashes[0] & hashes[1]
    assert fingerprint("One two", 3) & (1 << 64) - 1 == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_no_close_fingerprints_are_missed(spark, radius):
    draw, prints = random.Random(radius), set()
    for _ in range(60):
        base = draw.getrandbits(64)
        for _ in range(6):
            prints.add(base)
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                base ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= radius]
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), radius).collect()
    assert {tuple(sorted((r.a, r.b))) for r in links} <= set(near)
    assert grouped([(r.a, r.b) for r in links], signed) == grouped(near, signed)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    empty = {r.component_id for r in rows if r.fingerprint == "0" * 16}
    same = {r.component_id for r in rows if r.doc_id >= 15}
    assert empty == {0} and same == {15}
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_repeated_and_slightly_changed_lines_go_once(spark):
    draw = random.Random(2)
    line = [f"w{draw.randint(1, 9999)}" for _ in range(400)]
    changed = [*line[:200], "other", *line[201:]]
    unlike = [f"v{draw.randint(1, 9999)}" for _ in range(400)]
    docs = [(1, "Short head\n" + " ".join(line)), (2, " ".join(changed) + "\n" + " ".join(unlike)), (3, "short head\n" + " ".join(line).upper() + "."), (4, None), (5, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.lines for r in line_dedup.repeated_lines(table).collect()}
    assert found == {2: [0], 3: [1]}
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert kept == {1: docs[0][1], 2: " ".join(unlike), 3: "short head", 4: None, 5: ""}


def edits(a, b):
    """Fewest words to insert, delete or replace to turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_line_groups_equal_a_comparison_of_all_pairs(spark):
    draw, lines = random.Random(4), []
    for length in range(5, 51):
        words = [f"w{draw.randint(1, 500)}" for _ in range(length)]
        for changes in (0, 1, length // 5, length // 5 + 1):
            words = words.copy()
            for i in range(changes):
                at = min(len(words) - 1, (2 * i + 1) * length // (2 * changes))
                words[at:at + 1] = [[f"x{draw.randint(1, 500)}"], [], [f"x{draw.randint(1, 500)}", words[at]]][draw.choice([0, 0, 0, 1, 2])]
            lines.append(words)
    near = [(a, b) for b in range(len(lines)) for a in range(b) if abs(len(lines[a]) - len(lines[b])) <= 10
            and 5 * edits(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))]
    least = grouped(near, range(len(lines)))
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in line_dedup.repeated_lines(table).collect()}
    assert found == {i for i in least if least[i] != i} and len(found) > 80


def test_lines_that_share_only_a_passage_are_not_compared(spark):
    draw = random.Random(5)
    words = lambda count: [f"w{draw.randint(1, 99999)}" for _ in range(count)]
    passage, lines = words(30), []
    for _ in range(40):
        line = words(35) + passage + words(35)
        lines += [line, [f"x{i}" if i % 5 == 2 else word for i, word in enumerate(line)]]
    table = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "key long, text string")
    sketched = line_dedup._sketched(table.withColumn("words", line_dedup._as_characters(F.col("text"))))
    block = sketched.select("key", "n", F.lit(1).alias("block"), *line_dedup.SKETCH)
    pairs = {(r.a, r.b) for r in line_dedup._candidates(block, block, F.col("key_a") < F.col("key_b")).collect()}
    assert {(i, i + 1) for i in range(0, 80, 2)} <= pairs and len(pairs) < 80


def cut_from_second(spark, first, second):
    """Whether line ``second`` goes as a repeat of ``first``."""
    found = line_dedup.repeated_lines(spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")).collect()
    assert found in ([], [(2, [0])])
    return bool(found)


def test_typographic_signs_do_not_tell_lines_apart(spark):
    assert cut_from_second(spark, '"It\'s late" - he said, <<so go>> now', "\u201cIt\u2019s\xa0late\u201d \u2014 he said, \xabso go\xbb\u202fnow\u2026")


def test_lines_without_spaces_take_part(spark):
    # made-up sentences in Chinese, Japanese and Thai; the second of each pair has one letter changed
    for line, changed in [("今天天气很好我们一起去公园散步", "今天天气很好我们一起去花园散步"), ("このサービスは予告なく変更される場合があります", "このサービスは予告なく変更される場合もあります"), ("ร้านนี้เปิดทุกวันตั้งแต่เช้าจนถึงค่ำ", "ร้านนี้เปิดทุกวันตั้งแต่เช้าจนถึงคำ")]:
        assert cut_from_second(spark, line, line) and cut_from_second(spark, line, changed)
    assert not cut_from_second(spark, "目录", "目录")


@pytest.mark.parametrize("length", [5, 10, 15, 20, 25])
def test_a_fifth_of_the_words_may_differ(spark, length):
    words = [f"word{i}" for i in range(length)]
    changed = [f"other{i}" if i % 5 == 2 else word for i, word in enumerate(words)]
    assert cut_from_second(spark, " ".join(words), " ".join(changed))
    assert not cut_from_second(spark, " ".join(words), " ".join(["more", *changed[1:]]))


def test_documents_that_share_an_id_keep_their_own_lines(spark):
    line, own, other = "a line that stands in several documents", "only this document says so", "nobody else has these words"
    rows = [(1, line), (2, f"{line}\n{own}"), (2, f"{other}\nand one more line of its own"), (None, f"{other}\n{line}")]
    kept = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("1", ""), ("2", own), ("2", "and one more line of its own"), ("None", f"{other}\n{line}")])


def test_short_lines_take_part_on_request(spark):
    docs = spark.createDataFrame([(1, "Menu"), (2, "menu\n--")], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0
    assert [tuple(r) for r in line_dedup.repeated_lines(docs, min_letters=0).collect()] == [(2, [0])]


def test_lines_of_odd_rows(odd_docs):
    assert {r.doc_id: r.lines for r in line_dedup.repeated_lines(odd_docs).collect()} == {}
    assert line_dedup.without_repeated_lines(odd_docs).columns == odd_docs.columns
    assert line_dedup.without_repeated_lines(odd_docs.limit(0)).count() == 0
