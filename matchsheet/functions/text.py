"""Column expressions that clean the text pulled out of pages.

Everything here returns a ``Column`` built from Spark's built-in functions, so the work stays in
the JVM inside whole-stage code generation. Patterns use Java regular expressions; ``(?U)`` makes
``\\s``, ``\\w`` and ``\\b`` Unicode-aware, so the no-break space (U+00A0) counts as white space.
Spark's own ``trim`` only removes ASCII spaces, which is why :func:`utrim` exists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "
# Dash characters read as an ASCII hyphen-minus: en dash, em dash and minus sign.
DASHES = "–—−"

# Date layouts accepted for birth dates and match dates: "7 March 1904" and "March 7, 1904".
DAY_MONTH_YEAR = "d MMMM yyyy"
MONTH_DAY_YEAR = "MMMM d, yyyy"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (including U+00A0)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def squeeze_spaces(c: str | Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim the ends."""
    return utrim(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def nbsp_to_space(c: str | Column) -> Column:
    return F.translate(col_of(c), NBSP, " ")


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def normalize_dashes(c: str | Column) -> Column:
    """En dash, em dash and minus sign become ``-``."""
    return F.translate(col_of(c), DASHES, "---")


def digits_int(c: str | Column) -> Column:
    """The value of a plain non-negative integer literal (ASCII digits only), else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def signed_int(c: str | Column) -> Column:
    """The value of an optionally signed integer literal, else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def trimmed_int(c: str | Column) -> Column:
    """An integer read from trimmed text, null when the text is not an integer."""
    return signed_int(utrim(c))


def contains_ci(c: str | Column, needle: str) -> Column:
    """Case-insensitive literal substring test; false for null input."""
    return F.coalesce(F.lower(col_of(c)).contains(needle.lower()), F.lit(False))


# ---------------------------------------------------------------------------
# Player names
# ---------------------------------------------------------------------------

CAPTAIN_MARKER = r"(?iU)\s\((?:c|captain)\)"


def is_captain(player: str | Column) -> Column:
    """True when the name carries `` (c)`` or `` (captain)`` in any case (any white space)."""
    return F.coalesce(col_of(player).rlike(CAPTAIN_MARKER), F.lit(False))


def drop_captain_marker(player: str | Column) -> Column:
    """The name with every captain marker removed and outer white space trimmed."""
    return utrim(F.regexp_replace(col_of(player), CAPTAIN_MARKER, ""))


def tidy_player_name(player: str | Column) -> Column:
    """Every cleaning step of a player name before accents are stripped.

    Removes captain markers, bracketed notes of letters or digits, ``*`` and ``.``; squeezes white
    space; lower-cases the whole word ``De`` and rewrites ``Van Der`` as ``Van der``.
    """
    c = F.regexp_replace(col_of(player), CAPTAIN_MARKER, "")
    c = F.regexp_replace(c, r"\[[\p{L}\p{Nd}]+\]", "")
    c = F.regexp_replace(c, r"[*.]", "")
    c = squeeze_spaces(c)
    c = F.regexp_replace(c, r"(?U)\bDe\b", "de")
    c = F.regexp_replace(c, r"(?U)\bVan Der\b", "Van der")
    return c


# ---------------------------------------------------------------------------
# Dates and ages
# ---------------------------------------------------------------------------

def parse_day_month_year(text: str | Column) -> Column:
    """Parse ``7 March 1904`` or ``March 7, 1904``; impossible dates and other text give null."""
    t = col_of(text)
    return F.coalesce(F.try_to_date(t, DAY_MONTH_YEAR), F.try_to_date(t, MONTH_DAY_YEAR))


BIRTH_WITH_AGE = r"^(.*)\((?:age|aged|ages)(?U)\s+([0-9]+)\)$"


def _birth_text(raw: str | Column) -> Column:
    return utrim(nbsp_to_space(raw))


def birth_missing(raw: str | Column) -> Column:
    """Birth text that says nothing: null, empty after trimming, or containing ``unknown``."""
    t = _birth_text(raw)
    return t.isNull() | (t == "") | F.lower(t).contains("unknown")


def birth_date(raw: str | Column) -> Column:
    """Birth date from ``<date> (aged N)`` text, or January 1 of a bare four-digit year."""
    t = _birth_text(raw)
    with_age = t.rlike(BIRTH_WITH_AGE)
    date_part = utrim(F.regexp_extract(t, BIRTH_WITH_AGE, 1))
    bare_year = t.rlike(r"^[0-9]{4}$")
    return (F.when(birth_missing(raw), F.lit(None).cast("date"))
            .when(with_age, parse_day_month_year(date_part))
            .when(bare_year, F.try_to_date(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd")))


def birth_age(raw: str | Column) -> Column:
    """Age from the trailing ``(age N)``, ``(aged N)`` or ``(ages N)`` of the birth text."""
    t = _birth_text(raw)
    return (F.when(birth_missing(raw), F.lit(None).cast("int"))
            .when(t.rlike(BIRTH_WITH_AGE), F.regexp_extract(t, BIRTH_WITH_AGE, 2).try_cast("int")))


def match_date(text: str | Column) -> Column:
    """Visible date of a match card; the hidden ``(YYYY-MM-DD)`` copy is removed, never used."""
    t = F.regexp_replace(col_of(text), r"\([0-9]{4}-[0-9]{2}-[0-9]{2}\)", "")
    t = squeeze_spaces(nbsp_to_space(t))
    return F.try_to_date(t, DAY_MONTH_YEAR)


# ---------------------------------------------------------------------------
# Counts
# ---------------------------------------------------------------------------

def caps_count(raw: str | Column) -> Column:
    """Caps as an integer: markers, one-character notes and ``.0`` removed; missing is 0."""
    c = F.regexp_replace(col_of(raw), r"\[[^\]]\]", "")
    c = F.regexp_replace(c, r"(?U)[-?*\s]", "")
    c = F.regexp_replace(c, r"\.0+$", "")
    return F.when(c.isNull() | (c == ""), F.lit(0)).otherwise(digits_int(c))


def attendance_count(raw: str | Column, walkover: Column) -> Column:
    """Attendance as an integer: label, numeric notes, commas and spaces removed; missing is 0."""
    c = F.regexp_replace(col_of(raw), "Attendance:", "")
    c = F.regexp_replace(c, r"\[[0-9]+\]", "")
    c = F.regexp_replace(c, r"(?U)[,\s]", "")
    return F.when(walkover | c.isNull() | (c == ""), F.lit(0)).otherwise(digits_int(c))


def goal_difference(raw: str | Column) -> Column:
    """Signed goal difference: dashes normalized, ``+`` dropped; missing or empty is 0."""
    c = utrim(F.regexp_replace(normalize_dashes(raw), r"\+", ""))
    return F.when(c.isNull() | (c == ""), F.lit(0)).otherwise(signed_int(c))


# ---------------------------------------------------------------------------
# Scores, shoot-outs, times, referees
# ---------------------------------------------------------------------------

def digit_runs(c: str | Column) -> Column:
    """Array of the maximal runs of ASCII digits in the text (empty for null)."""
    return F.coalesce(F.regexp_extract_all(col_of(c), F.lit("([0-9]+)"), 1), F.array().cast("array<string>"))


def is_walkover(score: str | Column) -> Column:
    return contains_ci(score, "w/o")


def home_goals(score: str | Column) -> Column:
    runs = digit_runs(score)
    return F.when(F.size(runs) == 2, F.get(runs, 0).try_cast("int"))


def away_goals(score: str | Column) -> Column:
    runs = digit_runs(score)
    return F.when(F.size(runs) == 2, F.get(runs, 1).try_cast("int"))


def shootout_runs(goal_rows: str | Column) -> Column:
    return digit_runs(F.get(col_of(goal_rows), 1))


def kickoff_time(text: str | Column, walkover: Column) -> Column:
    """``HH:mm`` from the first five characters of the kick-off text; null when not a clock time."""
    t = utrim(F.regexp_replace(F.substring(col_of(text), 1, 5), NBSP, ""))
    pattern = r"^([0-9]{1,2}):([0-9]{2})$"
    hour = F.regexp_extract(t, pattern, 1).try_cast("int")
    minute = F.regexp_extract(t, pattern, 2).try_cast("int")
    ok = t.rlike(pattern) & hour.between(0, 23) & minute.between(0, 59)
    return F.when(~walkover & ok, F.concat(F.lpad(F.regexp_extract(t, pattern, 1), 2, "0"), F.lit(":"),
                                           F.regexp_extract(t, pattern, 2)))


def referee_name(text: str | Column, walkover: Column) -> Column:
    """Bare referee name: ``Referee:``/``Ref:`` label and the parenthesised part removed."""
    c = F.regexp_replace(col_of(text), r"(?i)^(?:referee|ref):", "")
    c = F.regexp_replace(c, r"(?s)\(.*\)", "")
    c = utrim(nbsp_to_space(c))
    return F.when(~walkover, empty_to_null(c))


# ---------------------------------------------------------------------------
# Standings
# ---------------------------------------------------------------------------

def header_name(h: str | Column) -> Column:
    """Standings header without ``[n]`` footnotes, trimmed, with the result and team aliases folded."""
    c = utrim(F.regexp_replace(col_of(h), r"\[[0-9]+\]", ""))
    return (F.when(c.isin("Qualification", "Final result"), F.lit("Result"))
            .when(c == "Teamvte", F.lit("Team"))
            .otherwise(c))


def normalized_headers(headers: str | Column) -> Column:
    return F.transform(col_of(headers), header_name)


def field(cells: str | Column, headers: str | Column, name: str) -> Column:
    """Cell at the position of header ``name``; null when the header is absent or the row short."""
    pos = F.array_position(col_of(headers), F.lit(name))
    return F.when(pos > 0, F.get(col_of(cells), (pos - 1).cast("int")))


def has_field(cells: str | Column, headers: str | Column, name: str) -> Column:
    """True when header ``name`` exists and the row is long enough to hold its cell."""
    pos = F.array_position(col_of(headers), F.lit(name))
    return (pos > 0) & (F.size(col_of(cells)) >= pos)


def team_name(raw: str | Column) -> Column:
    """Standings team without host/champion marks, no-break spaces as spaces, trimmed."""
    c = F.regexp_replace(col_of(raw), r" \((?:H|C)\)", "")
    return empty_to_null(utrim(nbsp_to_space(c)))


def is_host(raw: str | Column) -> Column:
    return F.coalesce(col_of(raw).contains(" (H)"), F.lit(False))


# ---------------------------------------------------------------------------
# Keys
# ---------------------------------------------------------------------------

def edition_year(label: str | Column) -> Column:
    return F.right(col_of(label), F.lit(4)).try_cast("int")


def edition_host(label: str | Column) -> Column:
    """The label without its last five characters (`` <year>``)."""
    lab = col_of(label)
    return F.substring(lab, F.lit(1), F.length(lab) - 5)


def tournament_key(label: str | Column) -> Column:
    """First three letters of the host in upper case, ``-``, last two characters of the label."""
    lab = col_of(label)
    return F.concat(F.upper(F.substring(edition_host(lab), 1, 3)), F.lit("-"), F.right(lab, F.lit(2)))


def team_code(team: str | Column) -> Column:
    """Default team code: first three characters in upper case."""
    return F.upper(F.substring(col_of(team), 1, 3))


def player_key(country: str | Column, player: str | Column, born: str | Column) -> Column:
    """``CCC-LASTFIRS-yyyyMMdd``: country prefix, last and first word prefixes, birth date or None.

    A missing country is an empty prefix, so players of a squad without a name stay apart.
    """
    words = F.split(col_of(player), " ")
    first = F.get(words, 0)
    last = F.when(F.size(words) > 1, F.element_at(words, -1)).otherwise(F.lit(""))
    born_text = F.coalesce(F.date_format(col_of(born), "yyyyMMdd"), F.lit("None"))
    return F.concat(
        F.upper(F.substring(F.coalesce(col_of(country), F.lit("")), 1, 3)), F.lit("-"),
        F.upper(F.substring(last, 1, 4)), F.upper(F.substring(first, 1, 4)), F.lit("-"),
        born_text,
    )
