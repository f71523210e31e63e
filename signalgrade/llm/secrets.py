"""Credentials in texts: known formats, and strings too random to be words.

All of it is DataFrame expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalgrade.llm.expressions import bound

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = (r"AKIA[A-Z0-9]{16,}", 0, 20)
HEX = (r"[0-9a-f]{24,}", 0, 24)
FORMATS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}


@dataclass(frozen=True)
class CharacterClass:
    """Symbols of a kind of random string, and the entropy in bits that marks one."""

    name: str
    symbols: str
    bits: float


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = (CharacterClass("hex_entropy", "0123456789abcdefABCDEF", 3.2),
           CharacterClass("base64_entropy", _UPPER + _UPPER.lower() + "0123456789+/_-", 3.9))
#: Strings that look random to no one: words in letters only, numbers, repeated separators, UUIDs, samples.
ALLOWED = (r"^[A-Z]?[a-z]+$", r"^[A-Z]+$", r"^[0-9]+$", r"^[A-Za-z]++[+/_-][A-Za-z+/_-]*+$", r"(?i)example|sample|xxxx|0{8}",
           r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$")
WINDOW = 20


def matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Array of ``start``, ``end`` and ``found`` text of a pattern's matches, left to right.

    Positions count code points and the end is exclusive.  Matches whose ``group`` is shorter
    than ``least`` characters are left out, after they have used up their part of the text.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    none = F.array().cast("array<struct<start: int, end: int, found: string, size: int>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("all"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["whole"])
        one = F.struct(start.alias("start"), end.alias("end"), piece["whole"].alias("found"), F.length(piece["part"]).alias("size"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(piece["whole"].isNull() | (F.length(piece["part"]) < least), state["all"])
                        .otherwise(F.concat(state["all"], F.array(one))).alias("all"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, begin, step)["all"]).otherwise(none)


def highest_entropy(candidate: Column, symbols: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` neighbouring characters.

    The window slides by one character at a time: two symbol counts change, and with them the
    sum of c log c from which the entropy follows.  Characters outside ``symbols`` share one count.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)).cast("double"))).otherwise(F.lit(0.0))

    def count(counts: Column, at: Column) -> Column:
        return F.coalesce(F.get(counts, at), F.lit(0))

    def change(state: Column, at: Column, by: int) -> Column:
        old = count(state["counts"], at)
        return F.struct(F.transform(state["counts"], lambda c, i: F.when(i == at, c + by).otherwise(c)).alias("counts"),
                        (state["sum"] + weight(old + by) - weight(old)).alias("sum"),
                        state["least"].alias("least"))

    def step(state: Column, move: Column) -> Column:
        moved = bound(change(state, move["new"], 1), lambda s: F.when(move["old"] >= 0, change(s, move["old"], -1)).otherwise(s))
        return bound(moved, lambda s: F.struct(
            s["counts"].alias("counts"), s["sum"].alias("sum"),
            F.when(move["full"], F.least(s["least"], s["sum"])).otherwise(s["least"]).alias("least")))

    def moves(places: Column) -> Column:
        """The symbol that each step takes in, the one that it leaves behind, and whether the window is full."""
        return F.transform(places, lambda place, i: F.struct(
            place.alias("new"), F.coalesce(F.get(places, i - window), F.lit(-1)).alias("old"), (i >= window - 1).alias("full")))

    begin = F.struct(F.array_repeat(F.lit(0), len(symbols) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float("inf")).alias("least"))
    places = F.transform(F.split(candidate, ""), lambda char: F.instr(F.lit(symbols), char))
    least = F.aggregate(bound(places, moves), begin, step)["least"]
    return F.when(F.length(candidate) >= window, F.log2(F.lit(float(window))) - least / window).otherwise(F.lit(0.0))


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED, window: int = WINDOW) -> Column:
    """Array of ``start``, ``end``, ``kind`` of all secrets in a text, by start, then kind.

    Kinds are the known ``FORMATS``, then the character classes: a run of a class's symbols is a
    secret when some window in it reaches the class's entropy, unless a pattern in ``allowed``
    matches it or a known format already covers part of it.  Null and empty texts have none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    known = F.concat(*[_labelled(matches(text, *form), i, kind) for i, (kind, form) in enumerate(FORMATS.items())])

    def added(known: Column) -> Column:
        random = [_labelled(_random_runs(text, known, kind, allowed, window), i, kind.name)
                  for i, kind in enumerate(CLASSES, len(FORMATS))]
        return F.array_sort(F.concat(known, *random))

    return bound(known, added)


def _labelled(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 m["end"].alias("end"), F.lit(kind).alias("kind")))


def _random_runs(text: Column, known: Column, kind: CharacterClass, allowed: Sequence[str], window: int) -> Column:
    """Runs of a class's symbols that no known span touches, no rule allows, and that look random."""
    run = "[" + kind.symbols.replace("-", r"\-") + "]{" + str(window) + ",}"
    ignored = "|".join(f"(?:{a})" for a in allowed) or r"(?!)"

    def looks_random(m: Column) -> Column:
        touched = F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
        return (F.when(touched | m["found"].rlike(ignored), False)
                .otherwise(highest_entropy(m["found"], kind.symbols, window) >= kind.bits))

    return F.filter(matches(text, run, 0, window), looks_random)


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
