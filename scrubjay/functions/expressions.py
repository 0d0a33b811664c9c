"""Column expressions for parsing and normalising text cells.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside whole-stage code generation (or, for the two
higher-order helpers, inside the JVM's interpreted lambda evaluation) and
never round-trips rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MISSING_TOKENS", "WS", "NUMBER_PATTERN", "DIGIT_PATTERN", "CASED",
    "PARSE_DATE_FORMATS", "DETECT_DATE_FORMATS",
    "col_of", "null_tokens", "is_missing_token", "nan_to_null", "strip_ws",
    "is_padded", "is_number", "to_number", "number_text", "number_words", "parse_numeric", "wall_micros", "from_wall_micros",
    "has_digit", "title_case", "date_fits", "parse_date", "parse_date_by", "first_date_format",
    "sql_str",
]

# Text that the loader reads as a missing value (pandas' default NA markers).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# One whitespace character: Unicode White_Space plus the information
# separators U+001C..U+001F, i.e. exactly what Python's str.isspace accepts.
WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"

# A number as text: optional padding and sign, decimal digits with an
# optional point and exponent, or inf/infinity; case is ignored.
NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"

# Any Unicode decimal digit.
DIGIT_PATTERN = r"\p{Nd}"

# A cased letter (upper, lower or title case), the unit of title casing.
CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

_MONTHS = "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_D = r"\d{1,2}"
_Y = r"\d{4}"

# Date formats: Spark pattern -> exact shape of the text it may read.
_DATE_SHAPES = {
    "yyyy-M-d": rf"^{_Y}-{_D}-{_D}$",
    "M-d-yyyy": rf"^{_D}-{_D}-{_Y}$",
    "d-M-yyyy": rf"^{_D}-{_D}-{_Y}$",
    "yyyy/M/d": rf"^{_Y}/{_D}/{_D}$",
    "M/d/yyyy": rf"^{_D}/{_D}/{_Y}$",
    "d/M/yyyy": rf"^{_D}/{_D}/{_Y}$",
    "d.M.yyyy": rf"^{_D}\.{_D}\.{_Y}$",
    "yyyy.M.d": rf"^{_Y}\.{_D}\.{_D}$",
    "d MMM yyyy": rf"^{_D} {_MONTHS} {_Y}$",
    "MMM d, yyyy": rf"^{_MONTHS} {_D}, {_Y}$",
}

# An ISO date and a time of day without a zone, to the microsecond at most.
DATE_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,6})?)?\z"

# Order used when coercing a column: month first when ambiguous.
PARSE_DATE_FORMATS = [
    "yyyy-M-d", "M-d-yyyy", "d-M-yyyy", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy",
    "d.M.yyyy", "yyyy.M.d", "d MMM yyyy", "MMM d, yyyy",
]

# Order used when judging whether a column looks like dates: day first.
DETECT_DATE_FORMATS = [
    "yyyy-M-d", "d-M-yyyy", "M-d-yyyy", "yyyy/M/d", "d/M/yyyy", "M/d/yyyy",
    "d.M.yyyy", "yyyy.M.d", "d MMM yyyy", "MMM d, yyyy",
]

# English number words and their values.
_UNITS = [
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight",
    "nine", "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen",
    "sixteen", "seventeen", "eighteen", "nineteen",
]
_TENS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
_SCALES = {"hundred": 100, "thousand": 1000, "million": 1000000, "billion": 1000000000}


def sql_str(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c) -> Column:
    """True when the text equals a missing-value token exactly."""
    return col_of(c).isin(MISSING_TOKENS)


def null_tokens(c) -> Column:
    """The text, or null when it is a missing-value token."""
    c = col_of(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def nan_to_null(c) -> Column:
    """A floating value with NaN turned into null."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def strip_ws(c) -> Column:
    """Trim whitespace at both ends and collapse inner runs to one space."""
    c = col_of(c)
    trimmed = F.regexp_replace(c, f"^{WS}+|{WS}+$", "")
    return F.regexp_replace(trimmed, f"{WS}+", " ")


def is_padded(c) -> Column:
    """Whitespace at either end, or two adjacent ordinary spaces inside."""
    c = col_of(c)
    return c.rlike(f"^{WS}|{WS}$") | c.contains("  ")


def is_number(c) -> Column:
    """True when the text is a plain decimal number (see NUMBER_PATTERN)."""
    return col_of(c).rlike(NUMBER_PATTERN)


def to_number(c) -> Column:
    """The text's value as a double when it is a number, else null."""
    c = col_of(c)
    core = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(NUMBER_PATTERN), core.try_cast("double"))


def to_whole_number(c) -> Column:
    """The text's value as a long when it is a whole number that a long holds exactly, else null."""
    c = col_of(c)
    value = to_number(c)
    digits = F.when(c.rlike(r"^\s*[+-]?\d+\s*$"), F.regexp_replace(c, r"\s+", "").try_cast("long"))
    return F.coalesce(digits, F.when((value == F.floor(value)) & (F.abs(value) < 2**53), value.cast("long")))


def number_text(v: Column) -> Column:
    """A double as text, whole numbers without a fraction (``48000``)."""
    whole = (v == F.floor(v)) & (F.abs(v) < 9e18)
    return F.when(whole, v.cast("long").cast("string")).otherwise(v.cast("string"))


def _vocab() -> Column:
    entries = [(w, i) for i, w in enumerate(_UNITS)]
    entries += [(w, 20 + 10 * i) for i, w in enumerate(_TENS)]
    entries += list(_SCALES.items())
    args = []
    for word, value in entries:
        args += [F.lit(word), F.lit(value).cast("long")]
    return F.create_map(*args)


def _state(total, cur, last, hund, ok, n) -> Column:
    return F.struct(
        total.cast("long").alias("total"), cur.cast("long").alias("cur"),
        last.cast("long").alias("last"), hund.alias("hund"), ok.alias("ok"),
        n.cast("int").alias("n"),
    )


def _quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _number_words_sql(ref: str) -> str:
    vocab = [(w, i) for i, w in enumerate(_UNITS)] + [(w, 20 + 10 * i) for i, w in enumerate(_TENS)] + list(_SCALES.items())
    m = "map(" + ", ".join(f"'{w}', {v}L" for w, v in vocab) + ")"
    v = f"try_element_at({m}, w)"
    state = "named_struct('total', {t}, 'cur', {c}, 'last', {l}, 'hund', {h}, 'ok', {o}, 'n', s.n + 1)"
    step = (
        "CASE WHEN NOT s.ok THEN s "
        f"WHEN {v} IS NULL THEN " + state.format(t="s.total", c="s.cur", l="s.last", h="s.hund", o="false") + " "
        f"WHEN {v} < 100 THEN " + state.format(t="s.total", c=f"s.cur + {v}", l="s.last", h="s.hund",
                                                    o=f"s.cur % 100 = 0 OR (s.cur % 100 >= 20 AND s.cur % 10 = 0 AND {v} BETWEEN 1 AND 9)") + " "
        f"WHEN {v} = 100 THEN " + state.format(t="s.total", c="IF(s.cur = 0, 1L, s.cur) * 100L", l="s.last",
                                              h="true", o="NOT s.hund AND s.cur < 100") + " "
        "ELSE " + state.format(t=f"s.total + IF(s.cur = 0, 1L, s.cur) * {v}", c="0L", l=v, h="false",
                               o=f"{v} < s.last") + " END"
    )
    words = f"filter(split(lower({ref}), '[ -]+'), x -> x != '' AND x != 'and')"
    start = "named_struct('total', 0L, 'cur', 0L, 'last', 1000000000000L, 'hund', false, 'ok', true, 'n', 0)"
    return (f"aggregate({words}, {start}, (s, w) -> {step}, "
            "s -> IF(s.ok AND s.n > 0, s.total + s.cur, CAST(NULL AS BIGINT)))")


def number_words(c) -> Column:
    """Read an English whole-number phrase (``Seventy-Two Thousand``) as a long.

    Words split on spaces and hyphens, case ignored, ``and`` skipped.  A group
    below one thousand (optionally with ``hundred``) multiplies the following
    scale word; groups add up, with scale words in falling order.  Any other
    word, an empty phrase, a repeated or misordered scale word, or units and tens
    that form no number (``five twenty``) give null.
    Implemented as a fold over the word array, so it stays in the JVM; given a
    column name, the fold is sent to Spark as one SQL expression.
    """
    if isinstance(c, str):
        return F.expr(_number_words_sql(_quote_name(c)))
    c = col_of(c)
    vocab = _vocab()
    words = F.filter(F.split(F.lower(c), "[ -]+"), lambda w: (w != "") & (w != "and"))

    def step(s, w):
        v = F.try_element_at(vocab, w)
        n = s["n"] + 1
        one = F.when(s["cur"] == 0, F.lit(1)).otherwise(s["cur"])
        return (
            F.when(~s["ok"], s)
            .when(v.isNull(), _state(s["total"], s["cur"], s["last"], s["hund"], F.lit(False), n))
            .when(v < 100, _state(s["total"], s["cur"] + v, s["last"], s["hund"],
                                 (s["cur"] % 100 == 0) | ((s["cur"] % 100 >= 20) & (s["cur"] % 10 == 0) & v.between(1, 9)), n))
            .when(v == 100, _state(s["total"], one * 100, s["last"], F.lit(True),
                                   ~s["hund"] & (s["cur"] < 100), n))
            .otherwise(_state(s["total"] + one * v, F.lit(0), v, F.lit(False), v < s["last"], n))
        )

    start = _state(F.lit(0), F.lit(0), F.lit(10**12), F.lit(False), F.lit(True), F.lit(0))
    return F.aggregate(
        words, start, step,
        lambda s: F.when(s["ok"] & (s["n"] > 0), s["total"] + s["cur"]),
    )


def parse_numeric(c) -> Column:
    """Digits first, then English number words, as a double; else null."""
    words = number_words(c).cast("double")
    c = col_of(c)
    return F.coalesce(to_number(c), words)


def wall_micros(c) -> Column:
    """A timestamp without a zone as microseconds since 1970, whatever the session zone."""
    c = col_of(c)
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    return (F.unix_date(c.cast("date")).cast("long") * 86400 + seconds) * 1000000 + (F.extract(F.lit("SECOND"), c) * 1000000).cast("long")


def from_wall_micros(c) -> Column:
    """The timestamp without a zone that ``wall_micros`` gives ``c`` for, to the nearest microsecond."""
    micros = F.round(col_of(c)).cast("long")
    days = F.floor(micros / 86400000000).cast("int")
    seconds = ((micros - days.cast("long") * 86400000000).cast("decimal(18, 0)") / 1000000).cast("decimal(18, 6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)


def has_digit(c) -> Column:
    """True when the text holds any Unicode decimal digit."""
    return col_of(c).rlike(DIGIT_PATTERN)


def title_case(c) -> Column:
    """Title case where any character that is not a cased letter starts a word.

    Each maximal run of cased letters becomes its first letter in title case and
    the rest lower case; every other character is kept (``o'neil`` gives
    ``O'Neil``, ``a1b`` gives ``A1B``).
    """
    c = col_of(c)
    runs = F.regexp_extract_all(c, F.lit(f"([{CASED}]+|[^{CASED}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(f"^[{CASED}]"), F.initcap(r)).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(fixed, ""))


def _sql_lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _date_fits_sql(ref: str, fmt: str) -> str:
    return f"({ref} RLIKE {_sql_lit(_DATE_SHAPES[fmt])} AND try_to_timestamp({ref}, '{fmt}') IS NOT NULL)"


def _first_date_format_sql(ref: str, formats) -> str:
    return "CASE " + " ".join(f"WHEN {_date_fits_sql(ref, f)} THEN '{f}'" for f in formats) + " END"


def date_fits(c, fmt: str) -> Column:
    """True when the whole text is a real calendar date written as ``fmt``."""
    if isinstance(c, str):
        return F.expr(_date_fits_sql(_quote_name(c), fmt))
    c = col_of(c)
    return c.rlike(_DATE_SHAPES[fmt]) & F.try_to_timestamp(c, F.lit(fmt)).isNotNull()


def parse_date(c, fmt) -> Column:
    """The text read with ``fmt`` as midnight wall time (timestamp_ntz), else null.

    ``fmt`` is a pattern string or a string column naming one of the formats.
    The date is taken from the parsed value in the session zone and cast to a
    zone-less timestamp, so no daylight-saving shift can move the wall time.
    """
    if isinstance(c, str) and isinstance(fmt, str):
        ref = _quote_name(c)
        return F.expr(f"CAST(CASE WHEN {_date_fits_sql(ref, fmt)} THEN to_date(try_to_timestamp({ref}, '{fmt}')) END "
                      "AS TIMESTAMP_NTZ)")
    c = col_of(c)
    if isinstance(fmt, str):
        return F.when(date_fits(c, fmt), F.to_date(F.try_to_timestamp(c, F.lit(fmt)))).cast("timestamp_ntz")
    out = None
    for f in PARSE_DATE_FORMATS + [x for x in DETECT_DATE_FORMATS if x not in PARSE_DATE_FORMATS]:
        branch = parse_date(c, f)
        out = F.when(fmt == f, branch) if out is None else out.when(fmt == f, branch)
    return out


def parse_date_by(name: str, fmt_name: str) -> Column:
    """``parse_date`` for a text column and a column holding the format name,
    both given by name and sent to Spark as one SQL expression."""
    ref, fmt = _quote_name(name), _quote_name(fmt_name)
    fmts = PARSE_DATE_FORMATS + [x for x in DETECT_DATE_FORMATS if x not in PARSE_DATE_FORMATS]
    body = " ".join(f"WHEN {fmt} = '{f}' AND {_date_fits_sql(ref, f)} THEN to_date(try_to_timestamp({ref}, '{f}'))"
                    for f in fmts)
    return F.expr(f"CAST(CASE {body} END AS TIMESTAMP_NTZ)")


def parse_wall_time(c) -> Column:
    """An ISO date with a time of day (see DATE_TIME_PATTERN) as written, whatever the session zone; else null."""
    c = col_of(c)
    return F.when(c.rlike(DATE_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def first_date_format(c, formats=PARSE_DATE_FORMATS) -> Column:
    """The first format in ``formats`` that reads the text, or null."""
    if isinstance(c, str):
        return F.expr(_first_date_format_sql(_quote_name(c), list(formats)))
    c = col_of(c)
    out = None
    for f in formats:
        out = F.when(date_fits(c, f), F.lit(f)) if out is None else out.when(date_fits(c, f), F.lit(f))
    return out
