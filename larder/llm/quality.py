"""Quality rules for documents: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "auch auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "avec dans en est et la le les par pas pour que qui sur un une "
    "con del el los las no para se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document if ``low <= value <= high``; ``value`` is SQL over the counts of :func:`text_counts`."""

    name: str
    value: str
    low: float
    high: float


RULES = (
    Rule("words", "n_words", 50, 1_000_000),
    Rule("mean_word_length", "word_chars / n_words", 3, 10),
    Rule("symbols_per_word", "n_symbols / n_words", 0, 0.1),
    Rule("exclamations_per_word", "n_exclamations / n_words", 0, 0.3),
    Rule("stop_word_ratio", "n_stop_words / n_words", 0.05, 1),
    Rule("duplicate_line_ratio", "n_dup_lines / n_lines", 0, 0.3),
    Rule("repeated_word_ratio", "n_repeat_words / n_words", 0, 0.5),
)


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that rules are written in; a null text counts as empty.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word that equal
    an earlier one, and ``n_repeat_words`` the words covered by a window of three words that the
    text holds twice or more. Repeated windows are found by sorting their 64-bit hashes, so the
    work follows the text's length however repetitive it is. Columns with the names of the added
    ones are replaced.
    """
    forms = [*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.withColumns({
        "_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
        "_marks": F.regexp_replace(text, r"[^#*$%&|<>!]+", ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    docs = docs.withColumn("_windows", F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))))
    same = lambda window, other: window["hash"] == F.get("_sorted", other)["hash"]
    docs = docs.withColumn("_sorted", F.when(  # most texts repeat no window and need no sort
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at"))))).otherwise(F.array()))
    docs = docs.withColumn("_repeats", F.sort_array(F.transform(
        F.filter("_sorted", lambda window, i: same(window, i - 1) | same(window, i + 1)), lambda window: window["at"])))
    covered = F.transform("_repeats", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeats", i + 1) - at, F.lit(3))))
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.translate("_marks", "!", "")).cast("long"),
        "n_exclamations": F.length(F.translate("_marks", "#*$%&|<>", "")).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda word: word.isin(forms))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n),
    }).drop("_words", "_marks", "_lines", "_windows", "_sorted", "_repeats")


def apply_rules(counts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rules``, the names of the rules a document breaks, and ``passes``.

    A ratio that has no value, as for a text without words, breaks its rule.
    """
    broken = [F.when(F.expr(f"try_divide({r.value.replace(' / ', ', ')})" if " / " in r.value else r.value).between(r.low, r.high), F.lit(None)).otherwise(F.lit(r.name)) for r in rules]
    return counts.withColumn("failed_rules", F.array_compact(F.array(*broken))).withColumn("passes", F.size("failed_rules") == 0)
