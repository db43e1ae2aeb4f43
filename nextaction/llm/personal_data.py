"""Personal data in texts: exact formats, plus candidates chosen by boosted trees.

Four exact formats (e-mail address, IPv4 address, payment card, phone number) are
always found.  Broad generators propose further, overlapping spans: anything around an
``@``, addresses that are spelled out, runs of digit groups, card-like numbers within
longer runs, and long mixed tokens such as access keys.  Gradient-boosted trees judge a
candidate by the form of its text and by what stands next to it.  They learn from examples
of known personal data and of harmless look-alikes (``PERSONAL``, ``HARMLESS``), and a
threshold calibrated on examples kept back selects the redactions.

Everything is a projection of Spark SQL functions over the text; no row is shuffled.
Forms and contexts are yes-or-no features, so a candidate is one of at most
``2 ** len(FEATURES)`` kinds, and the trees judge kinds rather than every candidate.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextaction.llm.common import staged

#: Share of accepted candidates that must be personal data among the examples kept back.
PRECISION = 0.99
#: Texts made from each pattern of the examples.
EXAMPLES = 24

#: Made-up patterns of personal data in context: the value stands in braces, 9 is any digit,
#: h any hexadecimal digit, L and W a digit that makes the checksum of card numbers right or wrong.
PERSONAL = [
    "call {(999) 999-9999} today", "tel. {999-999-9999}", "phone {999 999 9999}", "fax: {99 99 99 99 99}", "mobile {09999 999999}",
    "my number: {999.999.9999}", "phone {99999999}", "card {9999 9999 9999 999L} 9999", "visa {9999-9999-9999-999L}-99", "paid 999999999999999W {999999999999999L} now",
    "{999999999999999L} 999999999999999W", "mail {name99 at host9 dot com}", "e-mail {name(at)host99 dot org}", "mail me: {name@host}",
    'token = "{hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh}"', "api_key: {hhhhhhhhhhhhhhhhhhhhhhhh9a}", "password={Hhhhhhhhhhhhhhh9hhhha}", 'secret "{hhhhhhhhhhhhhhhhhhhhhhhhhhhh9a}"', "token {hhhhhhhhhhhhhhhhhhhhhh9a}",
]
#: Made-up patterns of harmless text that looks much the same.
HARMLESS = [
    "order {9999999999} came", "invoice {99999999}", "isbn {999-9-999-99999-9}", "on {99.99.9999 99} it", "{2099-99-99 99} and", "build {9.9.9999999}",
    "commit {hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhha9} fixed", "about {999 999 999} people", "id {999999999999999W} was", "sum of {9 999 999.99}", "row {99999999999999999999999}",
    "see {user_name@} or", "the {@handle99} said", "code {a@b} c", "file {part-99999-hhhhhhhh-hhhh-hhhh-hhhhhhhhha9} is", "a {99999999} b", "in {9999 9999 9999} out",
    "look {at this dot} here", "{999999999999999W 999999999999999W} rows",
]

# Possessive repeats match what plain ones would, without backtracking over long runs.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds of spans in the order in which they are listed.
KINDS = (*PATTERNS, "secret")
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AROUND_AT = r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++"
_SPELLED_OUT = r"[A-Za-z0-9._%+-]++\x20?[(\[]?\bat\b[)\]]?\x20?[A-Za-z0-9-]++\x20?[(\[]?\bdot\b[)\]]?\x20?[A-Za-z]{2,}+"
_DIGIT_GROUPS = r"[+(]?[0-9]++(?:[\x20().-]{1,2}[0-9]++)*+"
_CARD_LIKE = r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])"
_TOKEN = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, start: Column, combined: Callable[[Column, Column], Column] = Column.__add__) -> Column:
    """``start`` combined with all earlier elements for each element, and at the end with all.

    Values are combined within blocks of about the square root of the length, then over
    the blocks, which keeps the copying of growing arrays small for very long texts.
    """

    def totals(held: Column) -> Column:
        return F.aggregate(held, F.array(start), lambda done, x: F.concat(done, F.array(combined(F.element_at(done, -1), x))))

    def over_blocks(blocks: Column) -> Column:
        return _with(totals(F.transform(blocks, lambda block: F.element_at(block, -1))), lambda before: F.concat(
            F.flatten(F.transform(blocks, lambda block, i: _with(F.element_at(before, i + 1), lambda earlier: F.transform(
                F.slice(block, F.lit(1), F.size(block) - 1), lambda x: combined(x, earlier))))),
            F.array(F.element_at(before, -1)),
        ))

    def in_blocks(held: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(held))).cast("int"), F.lit(1))
        starts = F.sequence(F.lit(1), F.greatest(F.size(held), F.lit(1)), size)
        return _with(F.transform(starts, lambda at: totals(F.slice(held, at, size))), over_blocks)

    return _with(values, in_blocks)


def _matches(text: Column, pattern: str, wanted: str) -> Column:
    """(start, end, found, next) of each match, in code points; texts without ``wanted`` are skipped.

    Splitting by the same pattern gives the stretches between matches, so positions
    are running sums of lengths.  ``next`` is the character after the match.
    """
    between = F.transform(F.split(text, pattern, -1), lambda x: F.struct(F.char_length(x).cast("long").alias("n"), F.substring(x, 1, 1).alias("first"), F.lower(F.substring(x, -12, 12)).alias("last")))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.struct(between.alias("between"), found.alias("found"))
    none = F.from_json(F.lit("[]"), "array<struct<start: bigint, end: bigint, found: string, before: string, after: string>>")

    def placed(parts: Column) -> Column:
        lengths = F.zip_with(parts["between"], parts["found"], lambda b, m: F.coalesce(b["n"], F.lit(0)) + F.coalesce(F.char_length(m), F.lit(0)).cast("long"))
        with_sums = F.struct(parts["between"].alias("between"), parts["found"].alias("found"), _running(lengths, F.lit(0).cast("long")).alias("sums"))
        return F.flatten(F.transform(F.array(with_sums), lambda p: F.transform(p["found"], lambda m, i: F.struct(
            (F.element_at(p["sums"], i + 1) + F.element_at(p["between"], i + 1)["n"]).alias("start"),
            (F.element_at(p["sums"], i + 2)).alias("end"),
            m.alias("found"),
            F.element_at(p["between"], i + 1)["last"].alias("before"),
            F.element_at(p["between"], i + 2)["first"].alias("after"),
        ))))

    return F.when(text.rlike(wanted), F.flatten(F.transform(F.array(both), placed))).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits pass the checksum of card numbers."""
    backwards = F.split(F.reverse(_digits(found)), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    count = F.char_length(_digits(found))
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.when(count.between(16, 19), _luhn(found)).otherwise(False),
        "phone": count.between(8, 15),
    }[kind]


def exact_spans(text: Column) -> Column:
    """(kind, start, end) of every exact span, by kind and start."""
    wanted = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}

    def of(kind: str) -> Column:
        good = F.filter(_matches(text, PATTERNS[kind], wanted[kind]), lambda m: _valid(kind, m["found"]))
        return F.transform(good, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    return F.concat(*[of(kind) for kind in PATTERNS])


#: What the trees see of a candidate m: its form and its surroundings.
FEATURES = {
    "at": lambda m: m["found"].contains("@"),
    "dot_after_at": lambda m: m["found"].rlike(r"@[^@]*[A-Za-z0-9]\.[A-Za-z]"),
    "letters": lambda m: m["found"].rlike("[A-Za-z]"),
    "odd_symbols": lambda m: m["found"].rlike(r"[^A-Za-z0-9@._%+()\x20-]"),
    "ten_digits": lambda m: F.char_length(_digits(m["found"])) >= 10,
    "sixteen_digits": lambda m: F.char_length(_digits(m["found"])) >= 16,
    "too_many_digits": lambda m: F.char_length(_digits(m["found"])) >= 20,
    "grouped": lambda m: m["found"].rlike(r"[0-9][\x20().-]+[0-9]"),
    "four_parts": lambda m: m["found"].rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"),
    "plus": lambda m: m["found"].startswith("+"),
    "announced": lambda m: m["before"].rlike(r"(?:mail|phone|tel|call|fax|mobile|card|visa|number)[^a-z]*$"),
    "secret_announced": lambda m: m["before"].rlike(r"(?:token|key|password|secret)[^a-z]*$"),
    "inside_word": lambda m: m["before"].rlike(r"[a-z0-9]$") | m["after"].rlike("[A-Za-z0-9]"),
    "long_token": lambda m: m["found"].rlike("^[A-Za-z0-9_/+-]{20,}$") & m["found"].rlike("[A-Za-z]"),
    "card_checksum": lambda m: (F.char_length(_digits(m["found"])) == 16) & _luhn(m["found"]),
}


def candidates(text: Column) -> Column:
    """(kind, start, end, form) of every broad candidate; ``form`` has one bit for each feature."""
    proposed = F.concat(
        _matches(text, _AROUND_AT, "@"),
        _matches(text, _SPELLED_OUT, r"\bdot\b"),
        F.filter(_matches(text, _DIGIT_GROUPS, r"[0-9](?:[\x20().-]{0,2}[0-9]){6}"), lambda m: F.char_length(_digits(m["found"])) >= 7),
        _matches(text, _CARD_LIKE, "[0-9]{4}[\x20-]?[0-9]{4}"),
        _matches(text, _TOKEN, "[A-Za-z0-9_/+-]{20}"),
    )

    def described(m: Column) -> Column:
        bits = [F.when(holds(m), 1 << i).otherwise(0) for i, holds in enumerate(FEATURES.values())]
        kind = (
            F.when(m["found"].rlike(r"@|\bdot\b"), "email")
            .when(m["found"].rlike("[A-Za-z]"), "secret")
            .when(m["found"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "ip")
            .when(F.char_length(_digits(m["found"])) >= 16, "card")
            .otherwise("phone")
        )
        return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), reduce(Column.__add__, bits).alias("form"))

    return F.transform(proposed, described)


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` (kind, start, end) that overlap none of the ``others``.

    Both are put in one row by start.  A span is overlapped from before if the furthest end
    of the others so far lies beyond its start, and from behind if the next other begins
    before its end.
    """

    def marked(held: Column, own: bool) -> Column:
        return F.transform(held, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(own).alias("own"), m["kind"].alias("kind")))

    def kept(row: Column) -> Column:
        ends = _running(F.transform(row, lambda m: F.when(m["own"], F.lit(-1).cast("long")).otherwise(m["end"])), F.lit(-1).cast("long"), F.greatest)
        far = F.lit((1 << 62)).cast("long")
        begins = _running(F.transform(F.reverse(row), lambda m: F.when(m["own"], far).otherwise(m["start"])), far, F.least)
        both = F.struct(ends.alias("ends"), begins.alias("begins"))
        free = _with(both, lambda b: F.transform(row, lambda m, i: F.when(
            m["own"] & (F.element_at(b["ends"], i + 1) <= m["start"]) & (F.element_at(b["begins"], F.size(row) - i) >= m["end"]), m)))
        return F.transform(F.array_compact(free), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    return _with(F.array_sort(F.concat(marked(spans, True), marked(others, False))), kept)


def _filled(pattern: str, draw: random.Random) -> tuple[str, int, int]:
    """A text made from an example pattern, and where its value begins and ends."""
    before, value, after = pattern.replace("}", "{").split("{")
    parts = []
    for part in (before, value, after):
        hexadecimal = "hhh" in part
        letters = [draw.choice("0123456789") if c == "9" else draw.choice("0123456789abcdef") if c == "h" and hexadecimal else c for c in part]
        digits: list[int] = []
        for n, c in enumerate(letters):
            if c in "LW":
                total = sum(d if turn % 2 else sum(divmod(2 * d, 10)) for turn, d in enumerate(reversed(digits)))
                letters[n] = str((-total + (c == "W")) % 10)
                digits.clear()
            elif c.isdigit():
                digits.append(int(c))
        parts.append("".join(letters))
    return "".join(parts), len(parts[0]), len(parts[0]) + len(parts[1])


def accepted_forms(spark: SparkSession, precision: float = PRECISION) -> list[int]:
    """Forms of candidates that the boosted trees accept.

    The trees are fitted to the candidates in half of the examples.  A candidate is right
    if it covers a value of personal data.  On the other half, the lowest threshold is
    taken at which at least ``precision`` of the candidates scored that high are right.
    """
    draw, examples = random.Random(29), []
    for personal, patterns in ((1, PERSONAL), (0, HARMLESS)):
        for pattern in patterns:
            for n in range(EXAMPLES):
                text, start, end = _filled(pattern, draw)
                examples.append(F.struct(F.lit(text).alias("text"), F.lit(start).alias("start"), F.lit(end).alias("end"), F.lit(personal).alias("personal"), F.lit(n % 2).alias("half")))
    made = [spark.range(1).select(F.inline(F.array(*examples[n : n + 200]))) for n in range(0, len(examples), 200)]
    found = staged(reduce(DataFrame.union, made), "personal-examples").withColumn("m", F.explode(candidates(F.col("text"))))
    right = (F.col("personal") == 1) & (F.col("m.start") <= F.col("start")) & (F.col("m.end") >= F.col("end"))
    counted = found.select("half", "m.form", right.cast("double").alias("label")).groupBy("half", "form", "label")
    forms = staged(counted.agg(F.count("*").cast("double").alias("rows")), "candidate-forms")
    features = array_to_vector(F.array(*[F.floor(F.col("form") / (1 << i)).cast("int").bitwiseAND(1).cast("double") for i in range(len(FEATURES))]))
    trees = GBTClassifier(maxIter=12, maxDepth=5, seed=7, weightCol="rows", labelCol="label").fit(forms.where("half = 0").withColumn("features", features))
    scored = trees.transform(forms.withColumn("features", features)).select("half", "form", "label", "rows", vector_to_array("probability")[1].alias("score"))
    # At most two rows per form.
    down = Window.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    kept_back = scored.where("half = 1").select("score", (F.sum(F.col("rows") * F.col("label")).over(down) / F.sum("rows").over(down)).alias("precision"))
    threshold = kept_back.where(F.col("precision") >= precision).agg(F.min("score")).first()[0]
    return sorted(r["form"] for r in scored.where(F.col("score") >= threshold).select("form").distinct().collect())


def with_personal_data(df: DataFrame, text: str = "text", forms: list[int] | None = None) -> DataFrame:
    """Add ``exact_spans`` and ``spans`` (kind, start, end) to every row of ``df``.

    Positions are code points and ends are exclusive.  ``spans`` holds the exact spans
    and accepted candidates that overlap none of them, by kind and start; accepted
    candidates may overlap each other.  ``forms`` are the accepted forms, by default those
    of :func:`accepted_forms`.  Null and empty texts have no spans; columns of ``df`` with
    one of the two names are replaced.
    """
    accepted = accepted_forms(df.sparkSession) if forms is None else forms
    order = F.array(*[F.lit(k) for k in KINDS])
    whole = F.coalesce(F.col(text), F.lit(""))
    found = df.withColumn("exact_spans", exact_spans(whole))
    if not accepted:
        return found.withColumn("spans", F.col("exact_spans"))

    def merged(more: Column) -> Column:
        keyed = F.transform(
            F.concat("exact_spans", F.array_distinct(_apart(more, F.col("exact_spans")))),
            lambda m: F.struct(F.array_position(order, m["kind"]).alias("turn"), m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind")),
        )
        plain = F.transform(F.array_sort(keyed), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(F.size(more) > 0, plain).otherwise(F.col("exact_spans"))

    return found.withColumn("spans", _with(F.filter(candidates(whole), lambda m: m["form"].isin(accepted)), merged))


def redacted(df: DataFrame, text: str = "text", mark: str = "[{kind}]", **settings) -> DataFrame:
    """``df`` with every span of its texts replaced by a mark that names the span's kind."""
    found = with_personal_data(df, text, **settings)
    by_start = F.array_sort(F.transform("spans", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))))
    pieces = F.aggregate(
        by_start,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda done, m: F.when(m["start"] < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], m["end"]).alias("at"))).otherwise(
            F.struct(
                F.concat(done["text"], F.substr(F.col(text), (done["at"] + 1).cast("int"), (m["start"] - done["at"]).cast("int")), F.replace(F.lit(mark), F.lit("{kind}"), m["kind"])).alias("text"),
                m["end"].alias("at"),
            )
        ),
        lambda done: F.concat(done["text"], F.substr(F.col(text), (done["at"] + 1).cast("int"))),
    )
    return found.withColumn(text, pieces).select(*df.columns)
