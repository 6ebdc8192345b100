"""Removing lines that repeat across documents, also in slightly changed form.

Lines are compared without case and punctuation. Equal ones fall together by
hash. Different ones are linked if at most a fifth of the longer one's words
were edited. So few edits always leave runs of three words whole (two in lines
of five), so lines meet at the runs they share. Long lines have many, and a
selection by hash, the same for all lines, nearly always holds one to meet at (see
``MARGIN``). One occurrence of each linked group stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.components import connected_groups
from tillcast.llm.scratch import written

#: Lines with fewer letters and digits are headings, list marks and the like, and stay by default.
MIN_LETTERS = 10
#: One word in so many may be edited.
WORDS_PER_EDIT = 5
#: About how many runs a line is looked up by at most.
SELECTED = 24
#: Standard deviations by which more of the selected runs may be broken than of all. With a fifth of the words of a
#: long line edited, spread so as to break the most runs and the rarest, about 1 line in 150 is missed; fewer edits, far fewer.
MARGIN = 2.5
#: About how many words a line's sketch covers at most, and the numbers of 64 bits that hold it.
SKETCHED = 128
SKETCH = [f"sketch{i}" for i in range(SKETCHED // 16)]
#: Bits of a run's hash.
RUN_BITS = 40
#: Letters of scripts written without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each counts as a word.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]\p{M}*"
#: Any letter from the first of those scripts on; quicker to look for.
_MAYBE_UNSPACED = r"[\u0E00-\x{3FFFF}]"
#: All but letters, the marks on them, and digits.
_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}\n][^\p{L}\p{N}\n]*"


def _lines(docs: DataFrame, min_letters: int) -> DataFrame:
    """``doc`` (id and hash of the text), ``line`` (from 0), its words as ``text`` and their ``hash`` of every comparable line."""
    lower = F.lower("text")
    spaced = F.when(F.col("text").rlike(_MAYBE_UNSPACED), F.regexp_replace(lower, _UNSPACED, " $0 ")).otherwise(lower)
    plain = F.regexp_replace(spaced, _BETWEEN_WORDS, " ")
    # a plain explode would compute the lines a second time, to filter documents without any
    return (docs.select(_document().alias("doc"), F.posexplode_outer(F.split(plain, "\n")).alias("line", "text"))
            .select("doc", "line", F.trim("text").alias("text"))
            .where(F.length(F.replace("text", F.lit(" "), F.lit(""))) >= max(min_letters, 1)).withColumn("hash", F.xxhash64("text")))


def _document() -> Column:
    """What tells documents apart, also those that share an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _runs(lines: DataFrame, length: int) -> DataFrame:
    """``key``, ``n`` (words), ``run`` and ``spare`` for the selected runs of ``length`` words.

    The more runs a line has, the smaller the hashes must be that it selects.
    So of two similar lines, one selects all the shared runs that the other does.
    An edit breaks at most ``length`` runs. ``spare`` is how many of those
    selected can be left out so that the rest are still more than edits break.
    """
    hashed = lambda i: F.shiftrightunsigned(F.xxhash64(F.substr("words", 2 * i + 1, F.lit(2 * length))), 64 - RUN_BITS)
    selected = F.filter("runs", lambda run: run * F.col("all") < SELECTED << RUN_BITS)
    broken = F.least(F.floor(F.col("n") * length / WORDS_PER_EDIT) / F.col("all"), F.lit(1.0))
    deviation = F.sqrt(F.size("runs") * broken * (1 - broken) * (1 - F.size("runs") / F.col("all")))
    return (lines.withColumn("runs", F.array_distinct(F.transform(F.sequence(F.lit(0), F.col("n") - length), hashed)))
            .withColumn("all", F.size("runs")).withColumn("runs", selected)
            # a plain explode would filter by the size of its array before, and compute all runs again for each run
            .select("key", "n", (F.size("runs") - F.floor(F.size("runs") * broken + MARGIN * deviation + 1e-9) - 1).cast("int").alias("spare"), F.explode_outer("runs").alias("run"))
            .where("run is not null"))


def _placed(distinct: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``block``: the rarest runs of each line, at which all lines similar to it can be met.

    Two similar lines share a run. The rarest they share is among the kept runs
    of both, as all rarer ones of either line were broken by edits.
    """
    lines = distinct.select("key", "words", (F.octet_length("words") / 2).cast("int").alias("n"))
    # lines of five words have runs of both lengths and keep them all
    runs = _runs(lines.where("n in (4, 5)"), 2).withColumn("spare", F.lit(0)).unionByName(_runs(lines.where("n >= 5"), 3))
    shared = runs.withColumn("lines", F.count("*").over(Window.partitionBy("run"))).where("lines > 1")
    common_first = Window.partitionBy("key").orderBy(F.desc("lines"), "run")
    return shared.withColumn("rank", F.row_number().over(common_first)).where("rank > spare").select("key", "n", F.col("run").alias("block"))


def _most_edits(a: str, b: str) -> Column:
    return F.floor(F.greatest(a, b) / WORDS_PER_EDIT).cast("int")


def _sketched(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``n`` and a sketch of each: its words by hash, each of which flips one bit.

    The more words a line has, the smaller the hashes must be that count.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.xxhash64(F.substr("words", 2 * i + 1, F.lit(2))))
    counted = F.filter(hashes, lambda word: F.shiftrightunsigned(word, 32) * F.col("n") < SKETCHED << 32)
    flipped = lambda i: F.aggregate(F.filter("counted", lambda word: F.pmod(F.shiftright(word, 6), F.lit(len(SKETCH))) == i), F.lit(0).cast("long"),
                                    lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(63).cast("int"))))
    return (lines.withColumn("n", (F.octet_length("words") / 2).cast("int")).withColumn("counted", counted)
            .select("*", *[flipped(i).alias(name) for i, name in enumerate(SKETCH)]).drop("counted"))


def _may_be_similar() -> Column:
    """Whether the sketches of two lines differ by no more than edits explain.

    An edit flips at most two bits. In lines that are sketched in part, four and a
    half standard deviations more than the expected number may differ.
    """
    longer = F.greatest("n_a", "n_b")
    flips = 2 * _most_edits("n_a", "n_b") * F.least(SKETCHED / longer, F.lit(1.0))
    differ = sum((F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) for name in SKETCH), F.lit(0))
    return differ <= flips + F.when(longer > SKETCHED, 4.5 * F.sqrt(flips)).otherwise(0)


def _candidates(left: DataFrame, right: DataFrame, also: Column | bool = True) -> DataFrame:
    """Pairs ``a``, ``b`` of lines of one block that ``most`` edits may turn into each other.

    Lines that only have a passage in common are told apart here, before any text is moved.
    """
    ends = [side.select("block", *[F.col(c).alias(f"{c}_{end}") for c in side.columns if c != "block"]) for side, end in ((left, "a"), (right, "b"))]
    pairs = ends[0].join(ends[1], "block").where((F.abs(F.col("n_a") - F.col("n_b")) <= _most_edits("n_a", "n_b")) & (F.col("key_a") != F.col("key_b")) & also & _may_be_similar())
    return pairs.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), _most_edits("n_a", "n_b").alias("most")).distinct()


def _similar(left: DataFrame, right: DataFrame, texts: DataFrame, also: Column | bool = True) -> DataFrame:
    """Links ``a``, ``b`` between lines of one block whose words are nearly the same."""
    return (_candidates(left, right, also)
            .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .where(F.expr("levenshtein(text_a, text_b, most) >= 0")).select("a", "b"))


def _similar_groups(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups of similar lines without comparing all pairs of a large group.

    First every line is held against one line of each of its blocks, picked by
    hash, so that it meets many members of a large group. What that
    connects needs no more links, so only pairs between different groups
    are looked for in full.
    """
    first = placed.groupBy("block").agg(F.min_by(F.struct("key", "n", *SKETCH), F.xxhash64("block", "key")).alias("first")).select("block", "first.*")
    stars = written(_similar(first, placed, texts), "line-links")
    groups = connected_groups(stars)
    labelled = placed.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("group", "key"))
    mixed = labelled.groupBy("block").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("block")
    open_ = written(labelled.join(mixed, "block", "left_semi"), "line-blocks")
    return connected_groups(stars.unionByName(_similar(open_, open_, texts, F.col("group_a") < F.col("group_b"))))


def _as_characters(text: Column) -> Column:
    """One UTF-16 character for each word, so that edits of words can be counted as edits of text."""
    code = F.transform(F.split(text, " "), lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(1 << 14)) + 0x4000))
    return F.unhex(F.array_join(code, ""))


def _repeated(docs: DataFrame, min_letters: int) -> DataFrame:
    """``doc`` and ``lines``, for the documents that have some."""
    lines = _lines(docs, min_letters)
    marked = written(lines.select("doc", "line", "hash"), "line-hashes")
    distinct = written(lines.groupBy("hash").agg(F.min(F.struct("doc", "line")).alias("first"), F.any_value(_as_characters(F.col("text"))).alias("words"))
                       .withColumn("key", F.monotonically_increasing_id()), "distinct-lines")
    placed = written(_placed(distinct), "line-blocks")
    texts = written(_sketched(distinct.join(placed.select("key").distinct(), "key", "left_semi"))
                    .select("key", F.decode("words", "UTF-16BE").alias("text"), *SKETCH), "line-texts")
    placed = written(placed.join(texts.select("key", *SKETCH), "key"), "line-blocks")
    grouped = (distinct.select("hash", "key", "first").join(_similar_groups(placed, texts).withColumnRenamed("node", "key"), "key", "left")
               .withColumn("group", F.coalesce("group", "key")))
    stays = grouped.groupBy("group").agg(F.min("first").alias("stays"))
    return (marked.join(grouped.select("hash", "group"), "hash").join(stays, "group")
            .where(~F.struct("doc", "line").eqNullSafe(F.col("stays")))
            .groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("lines")))


def repeated_lines(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers (from 0) of its lines that stand elsewhere.

    Documents that lose nothing have no row. The occurrence that stays is the
    first by doc_id and line. Lines of fewer than ``min_letters`` letters are not
    compared; 0 compares all that have a letter. Null and empty texts have
    nothing to compare, and an empty table gives no rows. Rows with the same
    doc_id and text count as one document; different texts that share a doc_id,
    or have none, are documents of their own.
    """
    return _repeated(docs, min_letters).select("doc.doc_id", "lines")


def without_repeated_lines(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, as ``repeated_lines`` finds them; no document is dropped."""
    gone = _repeated(docs, min_letters).select(F.col("doc").alias("_doc"), F.col("lines").alias("_lines"))
    kept = F.array_join(F.transform(F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line"))),
        lambda x: ~F.array_contains("_lines", x["i"])), lambda x: x["line"]), "\n")
    return (docs.join(gone, _document().eqNullSafe(F.col("_doc")), "left")
            .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns))
