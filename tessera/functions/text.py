"""Column functions for text: normalisation, word splitting, n-grams, HTML entities and post tokens.

All of them are built from Spark SQL expressions, so they run inside whole-stage code generation
with no Python worker. Java regular expressions are used with explicit Unicode classes: ``\\w``
and ``\\d`` of the JVM are ASCII-only, so word characters are spelt ``[\\p{L}\\p{N}_]``.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARS = r"\p{L}\p{N}_"
WORD_RUN = rf"[{WORD_CHARS}]+"


def split_on_space(col: Column) -> Column:
    """Split on each single space, keeping empty pieces; joining with ' ' gives the text back."""
    return F.split(col, " ", -1)


def space_words(col: Column) -> Column:
    """Pieces between single spaces with the empty ones dropped; case and punctuation kept."""
    return F.filter(split_on_space(col), lambda w: w != "")


def strip_punctuation(col: Column) -> Column:
    """Every character but an ASCII letter, digit or space becomes one space; then lower-case."""
    return F.lower(F.regexp_replace(col, "[^A-Za-z0-9 ]", " "))


def normalized_words(col: Column) -> Column:
    """Lower-case (Unicode rules), then the maximal runs of Unicode letters, digits and '_'."""
    return F.regexp_extract_all(F.lower(col), F.lit(f"({WORD_RUN})"), 1)


def ngrams(words: Column, k: int) -> Column:
    """Every run of k consecutive words, joined by one space: max(0, n - k + 1) of them."""
    n = F.size(words)
    starts = F.sequence(F.lit(0), n - k)
    grams = F.transform(starts, lambda i: F.array_join(F.slice(words, i + 1, k), " "))
    # sequence(0, -1) counts down, so short arrays are guarded explicitly.
    return F.when(n >= k, grams).otherwise(F.array().cast("array<string>"))


# ---------------------------------------------------------------------------------------------
# HTML character entities.

_DECIMAL_PIECES = r"&#[0-9]+;|[^&]+|&"
_NAMED_PIECES = r"&[A-Za-z0-9_]+;|[^&]+|&"


def code_point_char(n: Column) -> Column:
    """The character of code point n (any plane); Spark's ``chr`` wraps at 256.

    The byte-order mark in front keeps the decoder from taking the character itself for one.
    """
    return F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(n), 8, "0"))), "UTF-32")


def _resolve_decimal(piece: Column) -> Column:
    digits = F.regexp_extract(piece, r"^&#0*([0-9]+);$", 1)
    n = F.when(F.length(digits).between(1, 8), digits.try_cast("bigint"))
    valid = (n <= 0x10FFFF) & ~n.between(0xD800, 0xDFFF)
    return F.when(valid, code_point_char(n)).otherwise(piece)


def html_entity_map() -> Column:
    """The standard HTML 4 entity names, case-sensitive, mapped to their characters.

    The table is Python's own list of HTML 4 names; '&amp;' becomes ' and ' so that it reads as
    a word after tokenising.
    """
    pairs = sorted((name, chr(cp)) for name, cp in name2codepoint.items())
    names = F.array(*[F.lit(n) for n, _ in pairs])
    chars = F.array(*[F.lit(" and " if n == "amp" else c) for n, c in pairs])
    return F.map_from_arrays(names, chars)


def _resolve_named(piece: Column, table: Column) -> Column:
    name = F.regexp_extract(piece, r"^&([A-Za-z0-9_]+);$", 1)
    return F.coalesce(F.when(name != "", F.element_at(table, name)), piece)


def resolve_html_entities(col: Column) -> Column:
    """Decimal entities first, then named ones; unknown names and bad code points stay as they are.

    The text is cut into entity and non-entity pieces that cover it exactly, each piece is
    resolved, and the pieces are joined again. Order matters: '&#38;lt;' becomes '<'.
    """
    decimal = F.array_join(
        F.transform(F.regexp_extract_all(col, F.lit(f"({_DECIMAL_PIECES})"), 1), _resolve_decimal), "")
    table = html_entity_map()
    named = F.array_join(
        F.transform(F.regexp_extract_all(decimal, F.lit(f"({_NAMED_PIECES})"), 1),
                    lambda p: _resolve_named(p, table)), "")
    return F.when(col.isNotNull(), F.when(F.instr(col, "&") > 0, named).otherwise(col))


# ---------------------------------------------------------------------------------------------
# Post tokens. Eleven classes, tried in order at each position (leftmost-first alternation).

_SPACE = r"\p{IsWhite_Space}\x{1c}-\x{1f}"
_DIGIT = r"\p{Nd}"
_WORD = f"[{WORD_CHARS}]"

PHONE = (rf"(?:\+?[01][-{_SPACE}.]*)?(?:\(?{_DIGIT}{{3}}[-{_SPACE}.)]*)?"
         rf"{_DIGIT}{{3}}[-{_SPACE}.]*{_DIGIT}{{4}}")
# Stands for a "<" that no ">" follows. Such a character can't open a tag, and trying each one anew
# would take time in proportion to the square of the text's length. No text may hold it otherwise.
NO_TAG = "\uFDD0"
URL = rf"https?://[A-Za-z0-9$-_@.&+!*(),{NO_TAG}]+"  # the range from $ to _ holds the percent sign too
EMOTICON = (rf"[<>{NO_TAG}]?[:;=8][-o*']?[)\](\[dDpP/:}}{{@|\\]"
            rf"|[)\](\[dDpP/:}}{{@|\\][-o*']?[:;=8][<>{NO_TAG}]?")
HTML_TAG = r"<[^>]+>"
MENTION = rf"@{_WORD}+"
# A run of "#" is tried once, at its start: what follows the run is the same for all of them.
HASHTAG = rf"(?<!#)#++{_WORD}+[{WORD_CHARS}'-]*{_WORD}"
LONG_WORD = r"\p{L}[\p{L}'_-]+\p{L}"
NUMBER = rf"[+-]?{_DIGIT}+[,/.:-]{_DIGIT}+[+-]?"
WORD = rf"{_WORD}+"
ELLIPSIS = rf"\.[{_SPACE}.]*\."
OTHER = rf"[^{_SPACE}]"

TOKEN_CLASSES = [PHONE, URL, EMOTICON, HTML_TAG, MENTION, HASHTAG, LONG_WORD, NUMBER, WORD,
                 ELLIPSIS, OTHER]
TOKEN_PATTERN = "(?i)(" + "|".join(f"(?:{c})" for c in TOKEN_CLASSES) + ")"

# A token keeps its case exactly when it is a URL or an emoticon. A token found by a later class
# can never match those two whole, or that class would have won at its position.
_CASE_KEPT = f"(?i)^(?:(?:{URL})|(?:{EMOTICON}))$"


def post_tokens(col: Column) -> Column:
    """The ordered tokens of a text; URLs and emoticons keep their case, the rest is lower-cased."""
    rest = F.substring_index(col, ">", -1)
    marked = F.concat(F.left(col, F.char_length(col) - F.char_length(rest)), F.translate(rest, "<", NO_TAG))
    holds_it = F.instr(col, NO_TAG) > 0
    as_is = holds_it | (F.instr(rest, "<") == 0)  # nothing to mark: the tokens need no marks taken out
    # A one-element array binds both values, so that neither is computed anew for every token.
    text = F.array(F.struct(as_is.alias("as_is"), F.when(as_is, col).otherwise(marked).alias("marked")))

    def token(t: Column, as_is: Column) -> Column:
        t = F.when(as_is, t).otherwise(F.translate(t, NO_TAG, "<"))
        # Most tokens have no capitals and stay as they are in any class.
        return F.when((t == F.lower(t)) | t.rlike(_CASE_KEPT), t).otherwise(F.lower(t))

    tokens = F.transform(text, lambda x: F.transform(F.regexp_extract_all(x["marked"], F.lit(TOKEN_PATTERN), 1),
                                                     lambda t: token(t, x["as_is"])))
    return F.when(col.isNotNull(), tokens[0])
