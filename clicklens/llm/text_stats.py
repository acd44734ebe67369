"""Whole-text statistics as native Spark expressions.

Every statistic is computed inside the JVM from built-in functions, one row at
a time, so a text is never shuffled, cut or handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Names of the statistics, in the order in which they are returned.
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclaims", "n_stops",
)


def _count_of(text: Column, character: str) -> Column:
    """How often one character occurs in ``text``."""
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(character), F.lit("")))


def with_text_statistics(docs: DataFrame, text_col: str = "text", into: str = "stats") -> DataFrame:
    """Add one struct column ``into`` with the statistics of the whole text.

    ``n_words`` (runs of non-blank characters), ``word_chars`` (code points in
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines
    holding a word that equal an earlier line), ``n_repeat_words`` (words lying
    in a three-word window that the text holds at least twice), ``n_lines``
    (lines holding a word), and counts of ``!`` and full stops. A null text
    counts as empty: all statistics are 0. Other columns stay as they are.

    Intermediate arrays are columns of their own between steps (the optimiser
    would merge fields of a struct and compute them again for every use); the
    final ``inline`` keeps it from repeating the work inside a later filter.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c != into]
    own = lambda name: f"__text_statistics_{name}"
    at = lambda name: F.col(own(name))
    named = lambda **columns: [c.alias(own(name)) for name, c in columns.items()]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(*keep, *named(
        text=text,
        words=F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
        lines=F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(BLANKS)) != ""),
    ))
    plain = {
        "n_words": F.size(at("words")),
        "word_chars": F.char_length(F.array_join(at("words"), "")),
        "n_symbols": F.char_length(at("text")) - F.char_length(F.translate(at("text"), SYMBOLS, "")),
        "n_dup_lines": F.size(at("lines")) - F.size(F.array_distinct(at("lines"))),
        "n_lines": F.size(at("lines")),
        "n_exclaims": _count_of(at("text"), "!"),
        "n_stops": _count_of(at("text"), "."),
    }
    done = [at(name) for name in plain]
    windows = F.slice(
        F.transform(at("words"), lambda w, i: F.xxhash64(w, F.get(at("words"), i + 1), F.get(at("words"), i + 2))),
        F.lit(1), F.greatest(F.size(at("words")) - 2, F.lit(0)))
    rows = rows.select(*keep, *named(windows=windows, **plain))
    # Only texts that repeat a window need its places: sorted by hash, equal windows become neighbours.
    placed = F.when(
        F.size(F.array_distinct(at("windows"))) < F.size(at("windows")),
        F.sort_array(F.transform(at("windows"), lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.select(*keep, *done, *named(placed=placed))
    same = lambda w, j: F.coalesce(F.get(at("placed"), j)["h"] == w["h"], F.lit(False))
    again = F.filter(at("placed"), lambda w, j: same(w, j - 1) | same(w, j + 1))
    rows = rows.select(*keep, *done, *named(starts=F.sort_array(F.transform(again, lambda w: w["i"]))))
    covered = F.aggregate(
        F.transform(at("starts"), lambda p, j: F.coalesce(F.least(F.lit(3), F.get(at("starts"), j + 1) - p), F.lit(3))),
        F.lit(0), lambda total, n: total + n)
    found = {"n_repeat_words": F.coalesce(covered, F.lit(0))}
    stats = F.struct(*[found.get(n, at(n)).cast("long").alias(n) for n in STATISTICS])
    return rows.select(*keep, F.inline(F.array(F.struct(stats.alias(into)))))
