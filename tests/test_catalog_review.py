"""The closest catalog key of an item text, against a comparison with all keys."""

import random

from tillcast.operators import catalog_review


def edits(a, b):
    """Fewest characters to insert, delete or replace to turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(draw, text, n):
    for _ in range(n):
        at = draw.randint(0, len(text))
        text = text[:at] + draw.choice(["", "a", "é", "茶"]) + text[at + draw.randint(0, 1):]
    return text


def test_closest_key_equals_a_comparison_with_all(spark):
    draw = random.Random(3)
    keys = {"".join(draw.choices("abcé ", k=draw.randint(1, 14))).strip() or "x" for _ in range(60)} | {"iced latte", "iced latte(large)", "茶", "ab"}
    texts = {changed(draw, key, n) for key in keys for n in range(6)} - {""} | {"nothing like it at all", "z"}
    found = catalog_review.closest_keys(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(k,) for k in keys], "key string")).collect()
    expected = {t: min((edits(t, k), k.encode()) for k in keys) for t in texts}
    assert {r.text: (r.EditDistance, r.ClosestKey.encode()) for r in found} == expected and len(found) == len(texts)


def test_review_by_hand(spark):
    catalog = spark.createDataFrame([(1, "latte(hot)", "latte"), (2, "latte(iced)", "latte"), (3, "bun", "bun")], "ProductId long, label_key string, name_key string")
    rows = [("1", "Latte", None), ("1", " LATTE", None), (None, "latte", None), ("2", "Bunn", None), ("2", "Bun", "label")]
    parsed = spark.createDataFrame(rows, "ReceiptNumber string, TransactionItem string, MatchTier string")
    found = catalog_review.unmatched_review(parsed, catalog).orderBy("item_key").collect()
    assert [tuple(r) for r in found] == [("bunn", 1, 1, 0, "bun", 1), ("latte", 3, 1, 2, "latte", 0)]
    assert [tuple(r) for r in catalog_review.unmatched_review(parsed, catalog.limit(0)).where("item_key = 'bunn'").collect()] == [("bunn", 1, 1, 0, None, None)]
