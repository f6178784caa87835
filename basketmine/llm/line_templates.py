"""Dropping boilerplate lines found by a tree of log-like templates.

Lines fall through a tree of fixed depth: first by their number of words, then
by their leading words, with every word that holds a digit read as a variable.
Inside a leaf, a word that few documents have at its place is a variable field
too. What stays constant is the line's template, and a template that recurs
across documents marks boilerplate. So does a line that recurs word for word,
however many digits it holds.

Places and words are counted by grouping, so a leaf of any size is spread over
all tasks; nothing is compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.session import written

#: Leading words that lead to a leaf.
DEPTH = 3
#: Documents a template must occur in to be dropped; short lines recur by chance.
MIN_DOCUMENTS = 10
#: Lines of more words than this are passages, which do not recur by chance.
LONG_LINE = 50
#: Documents a passage must occur in to be dropped.
MIN_DOCUMENTS_LONG = 2
#: Share of words that must be constant in a template that joins different lines; mostly variables say too little.
MIN_CONSTANT = 0.7
VARIABLE = "<*>"


def masked(text: str | Column) -> Column:
    """``text`` with every word that holds a digit read as a variable."""
    return F.regexp_replace(text, r"[^\s0-9]*+[0-9]\S*+", VARIABLE)


def words_of(text: str | Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def lines_of(df: DataFrame, key: str, text: str, depth: int, min_documents: int, min_documents_long: int) -> DataFrame:
    """(doc, line, body, exact, leaf, needed, owner) for every line that has words.

    ``exact`` tells all words apart. ``owner`` is the document's key for passages, else null. ``needed`` is the number of documents that
    make the line recur; it is the same in a whole leaf, whose lines have equally many words.
    """
    lines = df.select("doc", F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("line", "body")).withColumn("words", words_of("body"))
    return lines.where(F.size("words") > 0).select(
        "doc", "line", "body", F.xxhash64("words").alias("exact"),
        F.xxhash64(F.size("words"), masked(F.array_join(F.slice("words", 1, depth), " "))).alias("leaf"),
        F.when(F.size("words") > LONG_LINE, min_documents_long).otherwise(min_documents).alias("needed"),
        F.when(F.size("words") > LONG_LINE, F.struct("key")).alias("owner"))


def recurring_lines(lines: DataFrame, min_constant: float) -> DataFrame:
    """(doc, line) of all lines whose template or exact words occur in as many documents as they need, but for the first copy of each passage."""
    places = written(lines.drop("body"), "line-places")
    # Where all lines of a leaf are equal, their exact words tell whether they recur; only other leaves need templates.
    leaves = (places.groupBy("leaf", "needed", "doc").agg(F.min("exact").alias("low"), F.max("exact").alias("high"))
              .groupBy("leaf", "needed").agg(F.count("*").alias("documents"), F.min("low").alias("low"), F.max("high").alias("high"))
              .where("documents >= needed and low < high").select("leaf"))
    # Written first, so that its size is known: while it is small, the lines are filtered without a shuffle of their text.
    lines = lines.join(written(leaves, "template-leaves"), "leaf", "left_semi")
    lines = written(lines.select("doc", "line", "leaf", "needed", words_of(masked("body")).alias("words")), "template-lines")
    # Equal lines have equal templates, so fields are worked out once for each distinct line.
    texts = lines.groupBy("leaf", "needed", "words").agg(F.count_distinct("doc").alias("documents"))
    texts = written(texts.withColumn("text_id", F.xxhash64("words")), "template-texts")
    fields = texts.select("leaf", "needed", "text_id", "documents", F.posexplode("words").alias("place", "word"))
    constant = (fields.groupBy("leaf", "needed", "place", "word").agg(F.sum("documents").alias("documents"))
                .where("documents >= needed").select("leaf", "place", "word", F.lit(True).alias("constant")))
    marked = fields.drop("needed").join(constant, ["leaf", "place", "word"], "left").withColumn(
        "constant", F.coalesce("constant", F.lit(False)) & (F.col("word") != VARIABLE))
    templates = marked.groupBy("leaf", "text_id").agg(
        F.sum(F.when(F.col("constant"), F.xxhash64("place", "word").cast("decimal(38,0)"))).alias("template"),
        F.avg(F.col("constant").cast("int")).alias("share"))
    templates = templates.where(F.col("share") >= min_constant).select("text_id", "leaf", "template")
    matched = lines.select("doc", "line", "needed", "leaf", F.xxhash64("words").alias("text_id")).join(templates, ["leaf", "text_id"])
    matched = written(matched.select("doc", "line", "needed", F.xxhash64("leaf", "template").alias("mark")), "template-matches")
    # A line recurs by its template or word for word.
    marks = matched.unionByName(places.select("doc", "line", "needed", F.col("exact").alias("mark")))
    boilerplate = (marks.select("mark", "needed", "doc").distinct().groupBy("mark", "needed").agg(F.count("*").alias("documents"))
                   .where("documents >= needed").select("mark"))
    first = (places.where("owner IS NOT NULL").groupBy("exact").agg(F.min(F.struct("owner", "doc", "line")).alias("first"))
             .select("first.doc", "first.line"))
    return marks.join(written(boilerplate, "template-marks"), "mark", "left_semi").select("doc", "line").join(first, ["doc", "line"], "left_anti")


def drop_recurring_lines(df: DataFrame, *, key: str, text: str, depth: int = DEPTH, min_documents: int = MIN_DOCUMENTS,
                         min_documents_long: int = MIN_DOCUMENTS_LONG, min_constant: float = MIN_CONSTANT) -> DataFrame:
    """Remove recurring lines from ``text`` and add ``dropped_lines``, their number.

    A line goes from every document that holds it. Passages of more than
    ``LONG_LINE`` words go from ``min_documents_long`` documents on, but stay in
    the one with the smallest key (null first), so that no passage is lost.

    Other lines, blank ones included, stay as they are and in order. Null and
    empty texts stay null and empty. A document is known by its key and text,
    so rows that repeat both count once and get the same result. An existing
    column ``dropped_lines`` is replaced.
    """
    df = df.drop("dropped_lines")
    doc = F.xxhash64(F.col(key), F.col(text))
    lines = lines_of(df.select(doc.alias("doc"), F.col(key), text), key, text, depth, min_documents, min_documents_long)
    dropped = (recurring_lines(lines, min_constant).groupBy("doc")
               .agg(F.collect_set("line").alias("_lines")).withColumnRenamed("doc", "_doc"))
    # The places left over are found by hashing: a document may have many lines.
    places = F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), "_lines")
    kept = F.transform(places, lambda i: F.get("_split", i))
    # The lists grow with the corpus, so they are merged in by a shuffle at every size. Texts are split once, in a column of their own.
    return (df.join(dropped.hint("merge"), doc == F.col("_doc"), "left")
            .withColumn("_split", F.when(F.col("_lines").isNotNull(), F.split(text, "\n")))
            .withColumn(text, F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .withColumn("dropped_lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .select(*df.columns, "dropped_lines"))
