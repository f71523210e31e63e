"""Removal of repeated and nearly repeated lines across a corpus.

Lines within a few edits of each other are found with a segment-partition join.  A line that is
cut into one more segment than there are edits keeps at least one segment unchanged, moved by
no more than the edits allow.  Each line therefore offers its segments, labelled with its
length, and probes those of lines of its own length or slightly shorter with the few substrings
that can hold them.  Pairs that meet are verified with a banded bit-parallel edit distance.

Everything runs as DataFrame expressions; texts are only shuffled once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrade.operators.components import connected_components
from signalgrade.llm.expressions import bound
from signalgrade.llm.joins import sized
from signalgrade.operators.relational import materialize

MAX_EDITS = 2
MIN_CHARS = 30
#: Letters that are counted to tell pairs with many edits apart before they are verified, and
#: bits for each count: few letters for all lines, all letters for those in crowded groups.
FREQUENT, ALL = ("etaoin", 5), ("abcdefghijklmnopqrstuvwxyz", 2)
_BLOCK = 32


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Offset and length of segment ``i`` of a line of ``length`` characters."""
    start = F.floor(length * i / parts).cast("int")
    return start, F.floor(length * (i + 1) / parts).cast("int") - start


def _segment_keys(line: Column, size: Column, edits: int, probe: bool) -> Column:
    """Hashes of the segments that a line of ``size`` characters offers, or of the substrings that may hold others'."""
    keys = []
    for shorter in range(edits + 1 if probe else 1):
        for i in range(edits + 1):
            low, high = max(-i, shorter - edits + i), min(i, shorter + edits - i)
            start, length = _segment(size - shorter, i, edits + 1)
            for moved in range(low, high + 1) if probe else (0,):
                keys.append(F.xxhash64(size - shorter, F.lit(i), F.substring(line, start + moved + 1, length)))
    return F.array(*keys)


def _letter_counts(line: Column, letters: str, bits: int) -> Column:
    """Counts of ``letters``, the lowest ``bits`` of each, in one integer."""
    kind = "int" if len(letters) * bits < 32 else "long"
    packed = F.lit(0).cast(kind)
    for i, letter in enumerate(letters):
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        packed = packed.bitwiseOR(F.shiftleft(count.bitwiseAND(F.lit((1 << bits) - 1)).cast(kind), bits * i))
    return packed


def _letters_apart(a: Column, b: Column, letters: str, bits: int) -> Column:
    """Least number of letters in which two lines with these counts differ."""
    apart, whole = F.lit(0), 1 << bits
    for i in range(len(letters)):
        more = (F.shiftright(a, bits * i) - F.shiftright(b, bits * i)).bitwiseAND(F.lit(whole - 1))
        apart += F.least(more, F.lit(whole) - more)
    return apart


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """True when ``a`` turns into ``b`` with at most ``edits`` inserted, deleted or replaced characters.

    For each number of edits one integer holds, bit by bit, which diagonals of the band around
    the main diagonal have been reached; a character of ``a`` moves all of them at once.
    Null when either text is null.
    """
    width = 2 * edits + 1
    full = F.lit((1 << width) - 1)

    def moved(state: Column, same: Column) -> Column:
        """States after a character that ``same`` diagonals agree on, innermost number of edits first."""
        rows = [state[0].bitwiseAND(same)]
        for e in range(1, edits + 1):
            fewer = state[e - 1]
            rows.append(state[e].bitwiseAND(same).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1))
                        .bitwiseOR(F.shiftleft(rows[-1], 1)).bitwiseAND(full))
        return F.array(*rows)

    def last_state(chars: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            def agreeing(char: Column) -> Column:
                same = F.lit(0)
                for d in range(width):
                    hit = F.get(chars["b"], at + (d - edits)) == char
                    same = same.bitwiseOR(F.when(hit, F.lit(1 << d)).otherwise(F.lit(0)))
                return same
            after = bound(bound(F.get(chars["a"], at), agreeing), lambda same: moved(state, same))
            return F.when(state[edits] == 0, state).otherwise(after)

        begin = F.array(*[F.lit(((1 << e + 1) - 1) << edits) for e in range(edits + 1)])
        return F.aggregate(F.sequence(F.lit(0), chars["n"] - 1), begin, step)[edits]

    apart = F.length(b) - F.length(a)
    # Whole blocks at the beginning that are equal need no edits.
    blocks = F.sequence(F.lit(0), F.floor((F.length(a) - 1) / _BLOCK).cast("int"))
    equal = F.aggregate(blocks, F.lit(0), lambda done, i: F.when(
        (done == i * _BLOCK) & (done + _BLOCK < F.length(a))
        & (F.substring(a, done + 1, F.lit(_BLOCK)) == F.substring(b, done + 1, F.lit(_BLOCK))), done + _BLOCK).otherwise(done))
    last = bound(equal, lambda done: bound(F.struct(
        F.split(F.substring(a, done + 1, F.length(a)), "").alias("a"), F.split(F.substring(b, done + 1, F.length(b)), "").alias("b"),
        (F.length(a) - done).alias("n")), last_state))
    last = F.when(F.length(a) > 0, last).otherwise(F.lit(((1 << edits + 1) - 1) << edits))
    reached = F.call_function("shiftright", last, apart + edits).bitwiseAND(F.lit(1)) == 1
    return F.when(a.isNull() | b.isNull(), F.lit(None)).when(F.abs(apart) > edits, False).otherwise(reached)


def _lines(df: DataFrame, key: str, text: str, min_chars: int = 1) -> DataFrame:
    """Lines that are not blank: ``doc``, position ``at``, ``line`` and its hash ``id``."""
    lines = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), F.posexplode(F.split(F.col(text).cast("string"), "\n")).alias("at", "line"))
    return lines.where((F.length("line") >= min_chars) & F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def near_line_links(df: DataFrame, key: str = "doc_id", text: str = "text", edits: int = MAX_EDITS,
                    min_chars: int = MIN_CHARS) -> DataFrame:
    """Links ``a``, ``b`` between different lines, by hash, that lie within ``edits`` edits.

    They connect all lines that any such links would connect, but not every close pair has its own:
    lines that share a segment are first compared with the smallest of them.  Those that are still
    not connected are then compared with each other where they meet, first by all their letters,
    so that no list of pairs is made of a group of similar lines.
    """
    # Counted before the shuffle that both sides of the join read, so once per line.
    counted = (_lines(df, key, text, min_chars)
               .select("id", "line", F.length("line").alias("size"), _letter_counts(F.col("line"), *FREQUENT).alias("letters")).distinct())
    probes, offers = (counted.select(F.col("id").alias(name), F.col("letters").alias(f"{name}_letters"), F.explode(_segment_keys(F.col("line"), F.col("size"), edits, probe)).alias("key"))
                      for name, probe in (("a", True), ("b", False)))
    # The letters are those of the line only where it is alone; in a crowd they don't rule anything out.
    first = offers.groupBy("key").agg(F.min("b").alias("b"), F.min("b_letters").alias("b_letters"), F.count("*").alias("n"))
    similar = (F.col("a") != F.col("b")) & (_letters_apart(F.col("a_letters"), F.col("b_letters"), *FREQUENT) <= 2 * edits)
    met = probes.join(first, (probes["key"] == first["key"]) & (similar | (F.col("n") > 1)))
    met = materialize(met.select("a", "b", (F.col("n") > 1).alias("crowded")).distinct())

    ids = met.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialize(_lines(df, key, text, min_chars).select("id", "line").join(sized(ids), "id", "left_semi").distinct())
    pairs = met.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("a_line")), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("line").alias("b_line")), "b"))
    links = materialize(pairs.repartition("a", "b").where(within_edits(F.col("a_line"), F.col("b_line"), edits)).select("a", "b"))

    crowded = texts.join(met.where("crowded").select(F.col("a").alias("id")).distinct(), "id", "left_semi")
    crowded = crowded.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        "id", "line", F.coalesce("component", "id").alias("group"), _letter_counts(F.col("line"), *ALL).alias("letters"))
    crowded = materialize(crowded)
    left, right = (crowded.select(F.struct(*crowded.columns).alias(name), F.explode(_segment_keys(F.col("line"), F.length("line"), edits, probe)).alias("key"))
                   for name, probe in (("a", True), ("b", False)))
    apart = (F.col("a.group") != F.col("b.group")) & (_letters_apart(F.col("a.letters"), F.col("b.letters"), *ALL) <= 2 * edits)
    late = left.join(right, (left["key"] == right["key"]) & apart & within_edits(F.col("a.line"), F.col("b.line"), edits))
    return links.union(late.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())


def remove_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", edits: int = MAX_EDITS,
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop every line that repeats an earlier one, exactly or within ``edits`` edits.

    Lines are runs between line feeds; blank ones stay, and those under ``min_chars`` characters
    are only compared exactly, since a few edits can make another word of them.  Lines linked
    through others form one class, of which the first by document key and position is kept.
    Adds nothing to and removes no row of ``df``: it gets the shortened ``text`` and the new
    columns ``n_lines`` and ``removed_lines`` (positions from 0).  Null texts stay null with 0
    lines, and rows with a null key stay as they are.  Rows that share a key are cut each by their
    own lines; the first of their equal lines at one position stay in all of them.
    """
    found = materialize(_lines(df, key, text).select("id", "doc", "at"))
    firsts = found.groupBy("id").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
    classes = materialize(connected_components(near_line_links(df, key, text, edits, min_chars)))
    firsts = firsts.join(classes, F.col("id") == F.col("node"), "left").where((F.col("n") > 1) | F.col("node").isNotNull())
    firsts = materialize(firsts.select("id", "first", "component"))
    leaders = firsts.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("first").alias("leader"))
    kept = firsts.join(leaders, "component", "left").select("id", F.coalesce("leader", "first").alias("kept"))
    # Rows that share a key have different lines at the same position, so the line's hash counts too.
    removed = (found.join(kept, "id").where(F.struct("doc", "at") != F.col("kept"))
               .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("at", "id")).alias("_removed")))
    joined = df.join(sized(removed), df[key] == F.col("_doc"), "left")
    lines, none = F.split(F.col(text).cast("string"), "\n"), F.array().cast("array<int>")
    gone = F.array_compact(F.transform(lines, lambda line, i: F.when(
        F.array_contains("_removed", F.struct(i.alias("at"), F.xxhash64(line).alias("id"))), i)))
    joined = joined.withColumns({
        "n_lines": F.when(F.col(text).isNull(), 0).otherwise(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1),
        "removed_lines": F.when(F.col("_removed").isNull() | F.col(text).isNull(), none).otherwise(gone)})
    stay = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    return joined.withColumn(text, F.when(F.size("removed_lines") > 0, stay).otherwise(F.col(text))).drop("_doc", "_removed")
