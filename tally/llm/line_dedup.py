"""Remove lines that repeat an earlier line of the corpus, exactly or but for one character.

Near repeats are found by deletion neighbourhoods: two lines are within one edit when they
become equal after deleting one character from either or both.  Emitting every such variant
of a long line would cost its length squared, so this is done in rounds:

1. Each line emits its variants with one of four stretches deleted.  A single edit lies in
   one stretch, so lines within one edit share a variant.  Most lines share none.
2. Deleted stretches of lines that do share a variant are cut again in the same way until
   they are short, which takes a number of rounds that grows with the logarithm of a line.
3. Short stretches that still share a variant emit all their variants with one character
   deleted.  Equal variants are joined by grouping: each group yields its
   earliest line, never its pairs.  The edit distance to that line is then verified.

Everything runs as DataFrame functions; only hashes and the few stretches of the later
rounds are shuffled before the final join of the texts with their kept line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.stored_steps import StoredSteps, keep_matching

#: Stretches that a line is cut into in the first round.
STRETCHES = 4
#: Longer stretches are cut again before they emit one-character variants.
SHORT_STRETCH = 500
#: Lines below this length must be equal to count as repeats: "Page 1" is not "Page 2".
NEAR_MIN_CHARS = 20


def _piece(start: Column, end: Column) -> Column:
    """Hash of the characters of ``line`` from ``start`` (0 for the first) up to ``end``.

    Where every character is one byte, bytes are cut, which needs no counting.
    """
    size = end - start
    return F.when(
        F.octet_length("line") == F.col("chars"), F.xxhash64(F.col("line").cast("binary").substr(start + 1, size))
    ).otherwise(F.xxhash64(F.col("line").substr(start + 1, size)))


def _stretch(number: Column, longer: Column) -> tuple[Column, Column]:
    """Start and end of one stretch of ``line``; see :func:`stretch_variants`.

    ``longer`` is 1 where the line is taken as the longer one of a pair, else 0.
    """
    length = F.col("chars") - longer
    size = F.ceil(length / STRETCHES).cast("int")
    return size * number, F.least(size * (number + 1), length) + longer


def stretch_variants(lines: DataFrame, min_chars: int = NEAR_MIN_CHARS) -> DataFrame:
    """``hash``, ``key`` and ``stretch`` for each line without one of its stretches.

    A line meets lines of its own length and, as the longer one, lines with one character
    less; ``longer`` tells which.  What precedes the deleted stretch is counted from the
    start of the line and what follows from its end, so an inserted character shifts
    neither.  Every part of a line is hashed once; a key combines the hashes of its parts.
    """
    numbers = range(STRETCHES)
    parts, keys = {}, []
    for longer in (0, 1):
        for number in numbers:
            start, end = _stretch(F.lit(number), F.lit(longer))
            parts[f"before_{longer}_{number}"] = _piece(start, end - longer)
            parts[f"after_{longer}_{number}"] = _piece(start + longer, end)
        for number in numbers:
            rest = [f"before_{longer}_{n}" for n in numbers if n < number]
            rest += [f"after_{longer}_{n}" for n in numbers if n > number]
            key = F.xxhash64(F.col("chars") - longer, F.lit(number), *rest)
            keys.append(F.struct(key.alias("key"), F.lit(number).alias("number"), F.lit(longer).alias("longer")))
    start, end = _stretch(F.col("v.number"), F.col("v.longer"))
    return (
        lines.withColumn("chars", F.length("line"))
        .where(F.col("chars") >= min_chars)
        .select("hash", "line", "chars", *[part.alias(name) for name, part in parts.items()])
        .select("hash", "line", "chars", F.explode(F.array(*keys)).alias("v"))
        .select(
            "hash",
            "v.key",
            (F.col("v.longer") == 1).alias("longer"),
            F.col("line").substr(start + 1, end - start).alias("stretch"),
        )
    )


def _cut_again(stretches: DataFrame) -> DataFrame:
    """Variants of stretches without one of their own stretches, as in :func:`stretch_variants`."""
    longer, numbers = F.col("longer").cast("int"), range(STRETCHES)
    lines = stretches.select("hash", "longer", F.col("key").alias("outer"), F.col("stretch").alias("line"))
    parts = {}
    for number in numbers:
        start, end = _stretch(F.lit(number), longer)
        parts[f"before_{number}"] = _piece(start, end - longer)
        parts[f"after_{number}"] = _piece(start + longer, end)
    keys = [
        F.struct(
            F.xxhash64("outer", F.lit(number), *[f"{'before' if n < number else 'after'}_{n}" for n in numbers if n != number]).alias("key"),
            F.lit(number).alias("number"),
        )
        for number in numbers
    ]
    start, end = _stretch(F.col("v.number"), longer)
    return (
        lines.withColumn("chars", F.length("line"))
        .select("*", *[part.alias(name) for name, part in parts.items()])
        .select("hash", "longer", "line", "chars", F.explode(F.array(*keys)).alias("v"))
        .select("hash", "v.key", "longer", F.col("line").substr(start + 1, end - start).alias("stretch"))
    )


def _sharing(cut: DataFrame, steps: StoredSteps) -> DataFrame:
    """The variants in ``cut`` that belong to more than one line."""
    shared = steps.store(
        cut.groupBy("key")
        .agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
        .where("low <> high")
        .select("key")
    )
    return keep_matching(cut, shared, "key").select("hash", "key", "longer", "stretch").distinct()


def _short_stretches(lines: DataFrame, min_chars: int, steps: StoredSteps) -> DataFrame:
    """Stretches that lines differ in, none longer than :data:`SHORT_STRETCH` characters."""
    stretches = steps.store(_sharing(stretch_variants(lines, min_chars), steps))
    too_long = F.length("stretch") - F.col("longer").cast("int") > SHORT_STRETCH
    while not stretches.where(too_long).isEmpty():
        shorter = _sharing(_cut_again(stretches.where(too_long)), steps)
        stretches = steps.store(stretches.where(~too_long).unionByName(shorter))
    return stretches


def _character_variants(stretch: Column, longer: Column) -> Column:
    """All variants of a stretch without one character, hashed with the role they play.

    Lines of equal length meet where the same position is deleted.  A longer line, with
    any character deleted, meets the whole stretch of a shorter one.
    """

    def without(position: Column) -> Column:
        return F.concat(
            stretch.substr(F.lit(1), position - 1), stretch.substr(position + 1, F.length(stretch) - position)
        )

    positions = F.sequence(F.lit(1), F.length(stretch))
    shortened = F.transform(
        positions,
        lambda i: F.struct(F.xxhash64(F.lit("whole"), without(i)).alias("variant"), F.lit("longer").alias("role")),
    )
    replaced = F.transform(
        positions, lambda i: F.struct(F.xxhash64(i, without(i)).alias("variant"), F.lit("equal").alias("role"))
    )
    whole = F.array(
        F.struct(F.xxhash64(F.lit("whole"), stretch).alias("variant"), F.lit("shorter").alias("role"))
    )
    return F.when(longer, shortened).otherwise(F.concat(whole, replaced))


def near_repeats(lines: DataFrame, firsts: DataFrame, steps: StoredSteps, min_chars: int = NEAR_MIN_CHARS) -> DataFrame:
    """``hash`` of lines that are one edit away from a line that occurs earlier.

    ``lines`` has ``line`` and its ``hash``, ``firsts`` has ``hash`` and ``first``, the
    position where it first occurs.  Lines of fewer than ``min_chars`` characters take no part.
    """
    stretches = _short_stretches(lines, min_chars, steps).join(firsts, "hash")
    variants = steps.store(
        stretches.select(
            "hash", "first", "key", "stretch", F.explode(_character_variants(F.col("stretch"), F.col("longer"))).alias("v")
        ).select("hash", "first", "key", "stretch", "v.*")
    )

    def earliest(*roles: str) -> Column:
        return F.min(F.when(F.col("role").isin(*roles), F.struct("first", "stretch")))

    groups = variants.groupBy("key", "variant").agg(
        earliest("shorter").alias("shorter"), earliest("longer").alias("longer"), earliest("equal").alias("equal")
    )
    other = (
        F.when(F.col("role") == "shorter", F.col("longer"))
        .when(F.col("role") == "longer", F.col("shorter"))
        .otherwise(F.col("equal"))
    )
    return (
        variants.join(groups, ["key", "variant"])
        .withColumn("other", other)
        .where(F.col("other.first") < F.col("first"))
        .where(F.levenshtein("stretch", "other.stretch", 1).between(0, 1))
        .select("hash")
        .distinct()
    )


def remove_repeated_lines(
    documents: DataFrame, keep_emptied: bool = True, near_min_chars: int = NEAR_MIN_CHARS
) -> DataFrame:
    """``documents`` with every line removed that repeats an earlier one.

    Lines end in line feeds.  The earliest occurrence is the one in the smallest ``doc_id``,
    then the highest up.  A line of at least ``near_min_chars`` characters also goes when an
    earlier line differs from it by one inserted, deleted or replaced character.  Blank
    lines stay and null texts stay null.  A document whose lines all go keeps its row, with
    what blank lines it had, unless ``keep_emptied`` is false.  Rows equal in ``doc_id`` and ``text`` count as one document and are
    treated alike; rows without ``doc_id`` come first.  All other columns are passed on.
    """
    steps = StoredSteps(documents.sparkSession, "line-dedup")
    document = F.xxhash64("doc_id", "text")
    lines = documents.where("text is not null").select(
        "doc_id", document.alias("document"), F.posexplode(F.split("text", "\n", -1)).alias("number", "line")
    )
    filled = lines.where(F.trim("line") != "").withColumn("hash", F.xxhash64("line"))
    firsts = steps.store(
        filled.groupBy("hash").agg(F.min(F.struct("doc_id", "document", "number")).alias("first"))
    )
    repeats = near_repeats(filled.select("line", "hash"), firsts, steps, near_min_chars)
    kept = firsts.join(repeats, "hash", "left_anti").select("first.document", "first.number")
    blank = lines.where(F.trim("line") == "").select("document", "number").distinct()
    numbers = kept.union(blank).groupBy("document").agg(F.array_sort(F.collect_list("number")).alias("numbers"))

    rows = documents.select(F.struct("*").alias("row"), document.alias("document"))
    whole = F.col("row.text")
    n_lines = F.octet_length(whole) - F.octet_length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
    # The text is split inside a one-element array, so that it is split once and not for every line.
    chosen = F.transform(
        F.array(F.split(whole, "\n", -1)),
        lambda pieces: F.array_join(F.transform("numbers", lambda i: F.get(pieces, i)), "\n"),
    )
    text = (
        F.when(F.size("numbers") == n_lines, whole)
        .when(whole.isNotNull(), F.coalesce(F.get(chosen, F.lit(0)), F.lit("")))
    )
    joined = rows.join(numbers, "document", "left").select("row", text.alias("left_over"))
    if not keep_emptied:
        joined = joined.where(
            "row.text is null or trim(both ' \n' from row.text) = '' or trim(both ' \n' from left_over) <> ''"
        )
    return joined.select(
        *[F.col("left_over").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    )
