"""Repeated lines across a corpus, copies with one word changed included.

Two lines are near if one word replaced, inserted or left out turns one into the
other. The deletion neighbourhood finds them: every line emits a hashed key for each
way to leave out one word, and one for the whole line. Lines with one word replaced
share the key that leaves out that place; a line with one word more shares a key with
the whole shorter line. Partners found that way are verified word by word.

Most lines have no near partner, and a changed word leaves one half of a line as it
was. So only lines that share a half with another line emit their variants.

A line goes if the same or a near line stands earlier, by doc_id, then line number.
Lines are the same if their words are. Lines of fewer than five words (headings, list
marks, and any text without spaces) go as repeats only, since one word changed there
makes another line. Blank lines always stay.

All copies of a line are merged before lines are compared, and in each key a line is
compared with the earliest one only, so frequent lines cost no more than others.
Variants first meet by a sum over neighbouring words, which is cheap to change by one
word; those that meet are keyed by all their words.

A null text stays null. Null ids come first. A document keeps its row even if no line
is left. Equal rows are one document; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm.common import table
from doorgap.operators.order import numbered
from doorgap.sources.store import Store

#: Words a line needs to be compared with lines that differ in one word.
LEAST_WORDS = 5


def split_words(line: str) -> Column:
    return F.split(F.trim(line), r"\s+")


#: Keys of a line's halves: as the shorter (or an equal) line of a pair, and as one that has a word more.
HALVES = ", ".join(
    f"xxhash64('head', {n}, slice(words, 1, int(({n}) / 2))), "
    f"xxhash64('tail', {n}, slice(words, n + 1 - ({n}) + int(({n}) / 2), ({n}) - int(({n}) / 2)))"
    for n in ("n", "n - 1")
)


def _edge(left: str, right: str) -> str:
    """Hash of two neighbouring words, short enough that the edges of a line can be summed."""
    return f"shiftrightunsigned(xxhash64(get(words, {left}), 0, get(words, {right})), 22)"


#: The whole line (place 0) and the line without each of its words: length, place left out, sum of edges.
VARIANTS = f"""transform(sequence(0, n), i -> struct(
    if(i = 0, n, n - 1) as length, i as place,
    if(i = 0, edges, edges - {_edge("i - 2", "i - 1")} - {_edge("i - 1", "i")} + {_edge("i - 2", "i")}) as edges))"""


def within_one_edit(a: str, b: str) -> Column:
    """Whether one word replaced, inserted or left out turns word list ``a`` into ``b``."""
    at = f"array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false)"

    def rest(words: str, more: int) -> str:
        return f"slice({words}, int({at}) + {more}, size({words}) + 1)"

    return F.expr(
        f"""case when {at} = 0 then true
        when size({a}) = size({b}) then {rest(a, 1)} = {rest(b, 1)}
        when size({a}) = size({b}) + 1 then {rest(a, 1)} = {rest(b, 0)}
        when size({a}) + 1 = size({b}) then {rest(a, 0)} = {rest(b, 1)}
        else false end"""
    )


def _near_lines(first: DataFrame, docs: DataFrame, store: Store) -> DataFrame:
    """Hashes (h, g) of the lines that an earlier line is near to. ``first``: each line once, where it first stands."""
    halves = first.select("h", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("h").alias("x"), F.max("h").alias("y")).where("x < y").select("half")
    candidates = halves.join(shared, "half", "left_semi").select("h").distinct()
    places = (
        first.join(candidates, "h", "left_semi")
        .groupBy("doc_id", "version")
        .agg(F.collect_list("line_no").alias("places"))
    )
    held = (
        _same_document(places, docs.select("doc_id", "version", "text"))
        .select("doc_id", "version", F.expr("explode(transform(places, i -> struct(i as line_no, get(split(text, '\\n'), i) as line)))"))
        .select("doc_id", "version", "col.*")
        .dropDuplicates(["doc_id", "version", "line_no"])  # equal rows are one document
        .withColumn("words", split_words("line"))
        .drop("line")
    )
    lines = numbered(held, ["doc_id", "version", "line_no"], store, "compared-lines").select(
        F.col("row_index").alias("line"), "words", F.size("words").alias("n")
    )
    edges = f"aggregate(sequence(0, n), 0L, (s, i) -> s + {_edge('i - 1', 'i')})"
    store.release()
    variants = lines.withColumn("edges", F.expr(edges)).select("line", F.explode(F.expr(VARIANTS)).alias("v")).select("line", "v.*")
    met = variants.groupBy("length", "edges").agg(F.min("line").alias("x"), F.max("line").alias("y")).where("x < y")
    left = F.expr("if(place = 0, words, concat(slice(words, 1, place - 1), slice(words, place + 1, n)))")
    met = store.write(
        variants.join(met.select("length", "edges"), ["length", "edges"], "left_semi")
        .join(lines, "line")
        .select("line", "length", "place", F.xxhash64(left).alias("key")),
        "shared-variants",
    )

    replaced = met.where("place > 0")
    earliest = replaced.groupBy("length", "key", "place").agg(F.min("line").alias("other"))
    pairs = replaced.join(earliest, ["length", "key", "place"]).select("line", "other")
    for longer in (True, False):
        own, others = met.where(f"(place > 0) = {longer}"), met.where(f"(place > 0) != {longer}")
        earliest = others.groupBy("length", "key").agg(F.min("line").alias("other"))
        pairs = pairs.union(own.join(earliest, ["length", "key"]).select("line", "other"))
    pairs = pairs.where("other < line").distinct()
    return (
        pairs.join(lines.select("line", F.col("words").alias("a")), "line")
        .join(lines.select(F.col("line").alias("other"), F.col("words").alias("b")), "other")
        .where(within_one_edit("a", "b"))
        .select(F.xxhash64("a").alias("h"), F.hash("a").alias("g"))
        .distinct()
    )


def _same_document(a: DataFrame, b: DataFrame) -> DataFrame:
    """Inner join on (doc_id, version) with null ids equal; keeps the columns of ``a`` and b's others."""
    b = b.withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    same = a["doc_id"].eqNullSafe(b["_doc_id"]) & (a["version"] == b["_version"])
    return a.join(b, same).drop("_doc_id", "_version")


def repeated_lines(docs: DataFrame, store: Store) -> DataFrame:
    """doc_id, version (hash of the text) and line_no (from 0) of the lines that go."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    lines = (
        docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"(?U)\S"))
        .select("doc_id", "version", "line_no", split_words("line").alias("words"))
        .withColumn("n", F.size("words"))
    )
    seen = store.write(
        lines.select(
            "doc_id", "version", "line_no", F.xxhash64("words").alias("h"), F.hash("words").alias("g"),
            F.expr(f"if(n >= {LEAST_WORDS}, array({HALVES}), null)").alias("halves"),
        ),
        "lines",
    )
    at = F.struct("doc_id", "version", "line_no")
    each = store.write(
        seen.groupBy("h", "g", "halves").agg(F.min(at).alias("first"), F.max(at).alias("last")), "distinct-lines"
    )
    near = store.write(_near_lines(each.select("h", "halves", "first.*"), docs, store), "near-lines")
    store.release("compared-lines", "shared-variants")
    again = (
        each.select("h", "g", "first", (F.col("first") != F.col("last")).alias("repeated"))
        .join(near.withColumn("near", F.lit(True)), ["h", "g"], "left")
        .where("repeated or near")
        .select("h", "g", "first", "near")
    )
    return (
        seen.select("h", "g", "doc_id", "version", "line_no").join(again, ["h", "g"])
        .where(F.col("near").isNotNull() | (at != F.col("first")))
        .select("doc_id", "version", "line_no")
        .distinct()
    )


def without_repeated_lines(docs: DataFrame, store: Store) -> DataFrame:
    """``docs`` without the lines that stand earlier; adds lines_dropped. n_chars, if there, follows the text."""
    gone = store.write(
        repeated_lines(docs, store)
        .groupBy("doc_id", "version")
        .agg(F.collect_list("line_no").alias("gone"))
        .withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"}),
        "lines-that-go",
    )
    store.release("lines", "distinct-lines", "near-lines")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("_text"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text") == F.col("_version"))
    kept = "array_except(sequence(0, size(lines) - 1), gone)"
    cleaned = (
        rows.join(gone, same, "left")
        .withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
        .withColumn("cleaned", F.expr(f"if(gone is null, row.text, array_join(transform({kept}, i -> get(lines, i)), '\\n'))"))
    )
    columns = {"text": F.col("cleaned"), "n_chars": F.char_length("cleaned").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cleaned.select(
        *(columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns),
        F.coalesce(F.size("gone"), F.lit(0)).alias("lines_dropped"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that the corpus already had, such as menus, notices and copied passages."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, Store.fresh(spark, "lines"))
