"""Line-first quality rules: clean the lines, then judge what is left of the document.

Each line is held against rules on punctuation, navigation and boilerplate. Lines
that fail are removed, and a document that loses too many of its words that way
is rejected. Everything runs as column expressions on one pass over the table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.llm.expressions import WHITE, array_or_empty, count_chars, has_word, let, words

#: Characters that stand for mark-up or filler when they are frequent.
SYMBOLS = "#*$%&|<>"
#: Characters that part the entries of menus and breadcrumbs.
SEPARATORS = "|»›•·"
#: Phrases of notices that sites put around their texts.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "lorem ipsum", "sign up for our newsletter",
    "click here to", "share this article", "skip to content",
)
#: A line that ends a sentence ends with one of these, perhaps before closing quotes or brackets.
_SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*$"""
#: A line that starts in mid-sentence.
_MID_SENTENCE = r"""^\s*["'“‘«(\[]*\p{Ll}"""


def repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first occurrences included."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.when(k == 0, 3).otherwise(
            F.least(F.lit(3), at - F.get(starts, k - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, k: F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False)))
        return let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def windows(hashes: Column) -> Column:
        starts = array_or_empty(F.size(hashes) > 3, 0, F.size(hashes) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(ordered, repeats))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), count))


def good_line(line: Column, following: Column) -> Column:
    """Whether a line passes every rule; lines without words pass.

    - punctuation: symbols stay below a tenth of the characters, and a line of fewer than
      ten words ends like a sentence or runs on in the ``following`` line, as wrapped text does;
    - navigation: no two or more separators with fewer than eight words to each;
    - boilerplate: the known phrases make up less than half of it.
    """
    def is_notice(lowered: Column) -> Column:
        rest = lowered
        for phrase in BOILERPLATE:
            rest = F.replace(rest, F.lit(phrase), F.lit(""))
        return reduce(or_, (lowered.contains(text) for text in BOILERPLATE)) & (2 * F.length(rest) <= F.length(lowered))

    n_words = F.size(words(line))
    ending = F.right(F.rtrim(line, F.lit(WHITE)), F.lit(4))
    separators = count_chars(line, SEPARATORS)
    plain = count_chars(line, SYMBOLS) * 10 <= F.length(line)
    # Menu entries stand on lines of their own too, but are shorter than wrapped text.
    runs_on = F.coalesce(has_word(following) & (
        (F.length(line) >= 40) | (F.length(line) >= 20) & following.rlike(_MID_SENTENCE)), F.lit(False))
    # Cheap conditions stand first: the words of a line are only counted where they decide.
    ended = ending.rlike(_SENTENCE_END) | runs_on | (n_words >= 10)
    navigation = let(separators, lambda n: (n >= 2) & (n_words < 8 * n))
    return ~has_word(line) | (plain & ended & ~navigation & ~let(F.lower(F.btrim(line, F.lit(WHITE))), is_notice))


def judge(docs: DataFrame, text_col: str = "text", min_words: int = 50,
          max_repeat_percent: int = 50, min_left: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with a struct ``quality`` of its figures and verdict.

    ``quality.text`` is the text without failed lines. ``base_failed`` marks texts of
    fewer than ``min_words`` words, or with over ``max_repeat_percent`` of them in
    repeated windows. ``kept`` is false for these, and where the good lines hold less
    than ``min_left`` of the words. A null text counts as empty and its cleaned text
    stays null. Rows are judged one by one, so repeated rows get the same verdict.
    A column of ``docs`` already called ``quality`` is replaced.
    """
    text = F.coalesce(text_col, F.lit(""))

    def figures(tokens: Column) -> Column:
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        repeated_words(tokens).cast("long").alias("n_repeat_words"))

    def cleaned(lines: Column) -> Column:
        worded = F.filter(lines, has_word)
        return F.struct(
            let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            let(F.filter(lines, lambda line, i: good_line(line, F.get(lines, i + 1))), lambda good: F.when(F.size(good) < F.size(lines), F.array_join(good, "\n")))
            .alias("shorter"))

    def verdict(seen: Column, clean: Column) -> Column:
        n_words, repeated = seen["n_words"], seen["n_repeat_words"]
        failed = (n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)
        left = F.when(clean["shorter"].isNull(), n_words).otherwise(F.size(words(clean["shorter"])).cast("long"))
        return let(left, lambda left: F.struct(
            n_words.alias("n_words"),
            (F.length(text) - count_chars(text, WHITE)).cast("long").alias("word_chars"),
            count_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
            clean["n_dup_lines"].cast("long").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            left.alias("n_words_left"),
            failed.alias("base_failed"),
            (~failed & (left >= min_left * n_words)).alias("kept"),
            F.coalesce(clean["shorter"], text_col).alias("text")))

    judged = let(let(words(text), figures), lambda seen: let(
        let(F.split(text, "\n"), cleaned), lambda clean: verdict(seen, clean)))
    return docs.withColumn("quality", judged)
