"""Dropping lines and passages whose templates recur across documents.

Lines are parsed into sentences, and these go down a tree of fixed depth, as in log
parsers. Its first level is the number of words and the leading words. Only nodes that
several documents reach are taken further, which leaves out most sentences. The leaves
hold templates. Words with digits are variable fields and read `<*>`, unless they are half
of the sentence or more, as in the rows of a table: those are compared by all their words.

The rest of a sentence of `MIN_VARIABLE` words or more is cut into `SEGMENTS` short
segments, one of which may vary as well. A sentence then gives way only to one that
stays itself, so no text is lost beyond the numbers and the few words that vary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tables import joined_by_key, stored, unwrapped, wrapped

LEADING = 4
SEGMENTS = 8
#: Bits of a segment's hash, so that a long holds three.
SEGMENT_BITS = 21
#: Shorter sentences share a template only when all their words agree.
MIN_VARIABLE = 16
#: Recurring sentences go from a line that stays when so many words of them follow each other.
MIN_PASSAGE = 16
#: Sentences of more characters are cut further.
MAX_SENTENCE = 240

#: A space after a stop, a quotation mark or a bracket.
_END = r" (?<=[.!?…\"'”’»)\]] )"


def _sentences(line: Column) -> Column:
    """The line in pieces that give the line again when they are joined.

    Very long sentences are cut after words whose hash is divisible by eight, so that
    copies of a passage are cut alike wherever they begin. Cuts are marked by line
    breaks, which no line holds.
    """
    marked = F.regexp_replace(line, _END, "\n ")
    marked = F.when(line.contains("。"), F.regexp_replace(marked, "[。！？]", "$0\n")).otherwise(marked)

    def parts(sentence: Column) -> Column:
        words = F.transform(F.split(sentence, " "), lambda w: F.when(F.xxhash64(w).bitwiseAND(F.lit(7).cast("long")) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
        cut = F.array_remove(F.split(F.array_join(words, " "), "\n"), "")
        # Bytes are known, while characters must be counted.
        return F.when((F.octet_length(sentence) > MAX_SENTENCE) & (F.length(sentence) > MAX_SENTENCE), cut).otherwise(F.array(sentence))

    found = F.split(marked, "\n")
    return F.when(F.octet_length(line) > MAX_SENTENCE, F.flatten(F.transform(found, parts))).otherwise(found)


def _parsed(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per sentence: where it is, its node on the tree's first level, its template, and the segments of those in which words may vary."""
    lines = docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("position", "line")).where(F.col("line").rlike(r"\S"))
    # The number of sentences is taken before they are exploded, so that rows don't carry the whole line.
    # An outer explode spares Spark a filter for empty arrays, which would parse every line twice.
    cut = lines.select("doc_id", "text_key", "position", _sentences(F.col("line")).alias("sentences"))
    cut = cut.select("doc_id", "text_key", "position", F.size("sentences").alias("n_parts"), "sentences")
    units = cut.select("doc_id", "text_key", "position", "n_parts", F.posexplode_outer("sentences").alias("part", "unit"))
    place = ["doc_id", "text_key", "position", "n_parts", "part"]

    field = r"[^\s0-9]*[0-9]\S*"
    unit, n = F.col("unit"), F.col("n_words")
    n_words = F.when(unit == "", 0).otherwise(F.octet_length(unit) - F.octet_length(F.replace(unit, F.lit(" "), F.lit(""))) + 1)
    n_fields = F.when(unit.rlike("[0-9]"), F.regexp_count(unit, F.lit(field))).otherwise(0)
    units = units.withColumn("unit", F.trim("unit")).select(*place, "unit", n_words.alias("n_words"), n_fields.alias("n_fields"))
    exact = (F.col("n_fields") > 0) & ((n - F.col("n_fields") < min_words) | (n <= 2 * F.col("n_fields")))
    template = F.when((F.col("n_fields") > 0) & ~exact, F.regexp_replace(unit, field, "<*>")).otherwise(unit)
    units = units.select(*place, "n_words", template.alias("unit"), exact.alias("exact"))

    # The words have a column of their own, so that each sentence is split once.
    node = F.xxhash64(n, F.substring_index(unit, " ", LEADING))
    words = F.when((n >= MIN_VARIABLE) & ~F.col("exact"), F.split(unit, " "))
    units = units.select(*place, "n_words", node.alias("node"), F.xxhash64(n, unit).alias("template"), words.alias("words"))
    return units.select(*place, "n_words", "node", "template", *_segments(F.col("words")))


#: The columns with the hashes of a sentence's segments. Numbers, unlike arrays, are aggregated without sorting.
_PACKED = [f"segments{i}" for i in range(-(-SEGMENTS // 3))]


def _segments(words: Column) -> list[Column]:
    """Hashes of the segments after the leading words, three to a column; null where no words may vary."""
    width = F.shiftright(F.size(words) - LEADING + SEGMENTS - 1, SEGMENTS.bit_length() - 1)

    def placed(i: int) -> Column:
        hashed = F.hash(F.slice(words, width * i + LEADING + 1, width)).cast("long")
        return F.shiftleft(hashed.bitwiseAND((1 << SEGMENT_BITS) - 1), SEGMENT_BITS * (i % 3))

    packed = [reduce(Column.bitwiseOR, [placed(i) for i in range(SEGMENTS) if i // 3 == j]) for j in range(len(_PACKED))]
    return [F.when(words.isNotNull(), column).alias(name) for column, name in zip(packed, _PACKED)]


def _all_but(i: int) -> Column:
    """A key that sentences share which differ in their segment `i` alone."""
    others = ~(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * (i % 3)))
    return F.xxhash64("node", F.lit(i), *[F.col(name).bitwiseAND(others) if j == i // 3 else F.col(name) for j, name in enumerate(_PACKED)])


def _owners(leaves: DataFrame) -> DataFrame:
    """Per template of the recurring nodes, the first document with it, or with the template that it gives way to."""
    seen = [F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"), *[F.max(name).alias(name) for name in _PACKED]]
    templates = stored(leaves.groupBy("node", "template").agg(*seen), "templates")
    variable = templates.where(F.col(_PACKED[0]).isNotNull())
    free = variable.select("template", "first", F.explode(F.array(*[_all_but(i) for i in range(SEGMENTS)])).alias("key"))
    oldest = free.groupBy("key").agg(F.min(F.struct("first", "template")).alias("oldest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    older = joined_by_key(free, oldest, "key").where(F.col("oldest.template") != F.col("template"))
    parents = stored(older.groupBy("template").agg(F.min("oldest").alias("parent")), "similar-templates")
    # Only templates without an older one of their own may stand for others.
    gone = parents.select(F.col("template").alias("other"))
    parents = parents.join(gone, F.col("parent.template") == F.col("other"), "left_anti").select("template", F.col("parent.first").alias("older"))
    return templates.join(parents, "template", "left").select("template", F.coalesce("older", "first").alias("owner"), "n")


def _passages(recurring: DataFrame, min_words: int) -> DataFrame:
    """Per line the recurring sentences that form a passage of `MIN_PASSAGE` words; none are listed if the line goes as a whole, from `min_words` words on.

    Rows are dealt by document once, which serves all the steps from here to the join with the documents.
    """
    text = ["doc_id", "text_key"]
    line = [*text, "position", "n_parts"]
    numbered = recurring.select(*line, "part", "n_words").repartition(*text).distinct()
    numbered = numbered.withColumn("passage", F.col("part") - F.row_number().over(Window.partitionBy(*line).orderBy("part")))
    sums = [F.sum("n_words").alias("length"), F.min("part").alias("start"), F.max("part").alias("end")]
    found = numbered.groupBy(*line, "passage").agg(*sums).withColumn("whole", F.col("end") - F.col("start") + 1 == F.col("n_parts"))
    found = found.where((F.col("length") >= MIN_PASSAGE) | (F.col("whole") & (F.col("length") >= min_words)))
    parts = F.when(~F.col("whole"), F.sequence("start", "end")).otherwise(F.array().cast("array<int>"))
    return found.groupBy(*text, "position").agg(F.flatten(F.collect_list(parts)).alias("parts"))


def _without(line: Column, parts: Column) -> Column:
    """A line without some of its sentences; null if nothing else than white space is left."""

    def rest(sentences: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(sentences) - 1), parts)
        return F.array_join(F.transform(kept, lambda i: F.get(sentences, i)), "")

    left = F.transform(F.array(_sentences(line)), rest)[0]
    left = F.when(F.array_contains(parts, 0), F.ltrim(left)).otherwise(left)
    return F.when(left.rlike(r"\S"), left)


def drop_recurring_lines(docs: DataFrame, min_words: int = 4) -> DataFrame:
    """`docs` with the lines and passages taken out of `text` whose template an earlier document has too.

    The document with the smallest doc_id keeps its text; repeats within one document
    stay. Lines under `min_words` words are too short to tell a template and stay. Of other lines,
    recurring sentences go that follow each other for `MIN_PASSAGE` words or more.
    All columns are returned, `n_lines` and `n_dropped` are added (replacing columns
    of those names); `n_dropped` counts the lines that are gone. Null text stays null
    with no lines; a text that loses every line becomes empty. Repeated rows are one
    document. A null doc_id keeps its lines.
    """
    text_key = F.hash("text")  # tells rows of one doc_id apart; every sentence carries it
    units = stored(_parsed(docs.select("doc_id", "text", text_key.alias("text_key")), min_words), "sentences")

    # First level of the tree: equal nodes become one row with their first and last document.
    nodes = units.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
    shared = nodes.where("first < last").select("node", "n")
    leaves = stored(joined_by_key(units, shared, "node"), "shared-sentences")

    judged = joined_by_key(leaves, _owners(leaves), "template").where("owner < doc_id")
    changes = _passages(judged, min_words).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("position", "parts"))).alias("changed"))
    # One entry per line up to the last that changes, null for those that stay.
    gap = lambda x, i: x["position"] - F.when(i > 0, F.get("changed", i - 1)["position"]).otherwise(-1) - 1
    padded = F.flatten(F.transform("changed", lambda x, i: F.concat(F.array_repeat(F.lit(None).cast("array<int>"), gap(x, i)), F.array(x["parts"]))))
    changes = changes.select("doc_id", "text_key", padded.alias("changed"))

    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    docs = wrapped(docs, id=F.col("doc_id"), key=text_key)
    joined = docs.join(changes, (docs["id"] == changes["doc_id"]) & (docs["key"] == changes["text_key"]), "left")
    text = F.col("doc").getField("text")
    lines = F.split(text, "\n")
    parts = lambda i: F.get("changed", i)
    left = lambda x, i: F.when(parts(i).isNull(), x).when(F.size(parts(i)) > 0, _without(x, parts(i)))
    kept = F.when(F.col("changed").isNotNull(), F.transform(lines, left))
    cleaned = joined.select("doc", kept.alias("kept"))
    return cleaned.select(
        *unwrapped(names, text=F.when(F.col("kept").isNull(), text).otherwise(F.array_join("kept", "\n"))),
        F.when(text.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.size(F.filter("kept", lambda x: x.isNull()))).alias("n_dropped"),
    )
