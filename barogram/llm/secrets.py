"""Find secrets in texts: by known forms, and by how random a string looks.

Long tokens of letters and digits are tested for randomness. The encoding is
inferred from the characters, and three tests compare the token with what people
write in that encoding, such as names, paths and numbers strung together:

* chi-squared uniformity: characters repeat less often than in words. (The
  statistic is a linear function of the number of equal pairs, which is used.)
* runs: lower case, capitals, digits and signs alternate as often as by chance.
* serial correlation: a character says little about the next.

The three deviations are weighted and added up to one p-value. It depends on the
length, and so does what is ordinary: tokens are grouped by encoding and length,
and in each group the share of wrong finds is held to a limit
(Benjamini-Hochberg over a histogram of the whole corpus).
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.llm.spans import find_spans, once
from barogram.session import Tables

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: A run of hex digits, or of capitals after AKIA, is taken whole, so asking for its least length finds the same runs.
ACCESS, HEX = "AKIA[A-Z0-9]{14,}", "[0-9a-f]{16,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}"
#: Runs of one kind of character.
RUNS = "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"


class Encoding(NamedTuple):
    """An alphabet, and what words and numbers written in it look like.

    ``repeats`` is the share of equal pairs of characters, ``changes`` the share
    of neighbours of different kinds. Each has its mean and its standard
    deviation times the root of the length, measured on identifiers, paths and
    numbers made of words in four languages.
    """

    pattern: str
    alphabet: str
    repeats: tuple[float, float]
    changes: tuple[float, float]

    @property
    def even(self) -> float:
        """Share of neighbours of different kinds if all characters are equally likely."""
        return 1 - sum((len(re.findall(kind, self.alphabet)) / len(self.alphabet)) ** 2 for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))


ENCODINGS = (
    Encoding("[0-9A-F]+", "0123456789ABCDEF", (0.075, 0.10), (0.36, 0.41)),
    Encoding("[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (0.070, 0.11), (0.08, 0.25)),
    Encoding("[0-9a-z]+", "0123456789abcdefghijklmnopqrstuvwxyz", (0.063, 0.10), (0.08, 0.21)),
    Encoding("[A-Za-z0-9+/_-]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", (0.059, 0.09), (0.23, 0.51)),
)
#: The same for the size of the serial correlation, both times the root of the length.
SERIAL = (0.8, 0.9)
#: Weights of the three tests: serial correlation alone tells little.
WEIGHTS = (1.0, 1.0, 0.25)
#: p-values are kept as steps of exp(-1/10), rounded up.
STEPS, LEAST = 10, 2000


def _spans(text: Column, kind: int, pattern: str) -> Column:
    return F.transform(find_spans(text, pattern), lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _assigns(match: Column) -> Column:
    """Is the value assigned long enough for a secret?"""
    return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 12


def _without_assignments(text: Column) -> Column:
    """The text with spaces in place of every assigned secret, so that all places stay."""
    blank = lambda gap, match: F.concat(gap, F.when(_assigns(match), F.repeat(F.lit(" "), F.length(match))).otherwise(F.coalesce(match, F.lit(""))))
    parts = F.zip_with(F.split(text, ASSIGNMENT, -1), F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(0)), blank)
    return F.when(text.rlike(ASSIGNMENT), F.array_join(parts, "")).otherwise(text)


def _doubts(token: Column, encoding: Encoding) -> Column:
    """-ln of the p-value: how likely writing deviates as far towards randomness as this token."""
    n = F.length(token).cast("double")
    count = lambda c: n - F.length(F.replace(token, c, F.lit("")))
    equal = F.aggregate(F.array_distinct(F.split(token, "")), F.lit(0.0), lambda s, c: s + count(c) * (count(c) - 1))
    repeats = equal / (n * (n - 1))
    changes = (F.size(F.regexp_extract_all(token, F.lit(RUNS), F.lit(0))) - 1) / (n - 1)
    # More changes than by chance are as far from random as fewer.
    changes = encoding.even - F.abs(changes - encoding.even)

    def serial(x: Column) -> Column:
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, v: s + F.coalesce(v, F.lit(0.0)))
        products = total(F.zip_with(x, F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: a * b))
        return F.abs(products) / F.greatest(total(F.transform(x, lambda a: a * a)), F.lit(1e-9))

    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(encoding.alphabet), c).cast("double"))
    centred = once(codes, lambda x: once(F.aggregate(x, F.lit(0.0), lambda s, a: s + a) / n, lambda mean: F.transform(x, lambda a: a - mean)))
    root = F.sqrt(n)
    deviations = (
        (encoding.repeats[0] - repeats) * root / encoding.repeats[1],
        (changes - encoding.changes[0]) * root / encoding.changes[1],
        (SERIAL[0] - once(centred, serial) * root) / SERIAL[1],
    )
    z = sum(w * d for w, d in zip(WEIGHTS, deviations)) / math.hypot(*WEIGHTS)
    # exp(-z * z / 2) / 2 is an upper bound of the normal tail.
    return once(z, lambda z: F.when(z > 0, z * z / 2 + math.log(2)).otherwise(0.0))


def _tested(span: Column) -> Column:
    """A token's span with its group (encoding and power of two of its length) and p-value step."""
    token = span["value"]
    case = F
    for i, encoding in enumerate(ENCODINGS):
        case = case.when(token.rlike(f"^{encoding.pattern}$"), F.struct(F.lit(i).alias("encoding"), _doubts(token, encoding).alias("doubt")))
    return once(
        case,
        lambda t: F.struct(
            span["start"].alias("start"), span["end"].alias("end"),
            (t["encoding"] * 64 + F.floor(F.log2(F.length(token)))).cast("int").alias("group"),
            F.least(F.floor(t["doubt"] * STEPS), F.lit(LEAST)).cast("int").alias("step"),
        ),
    )


def random_limits(tests: DataFrame, false_share: float) -> dict[int, int]:
    """The least step that counts as random in each group of ``tests`` (group, step).

    The histogram has a row per group and step at most, whatever the input.
    """
    limits: dict[int, int] = {}
    counts: dict[int, list[tuple[int, int]]] = {}
    for group, step, n in tests.groupBy("group", "step").count().collect():
        counts.setdefault(group, []).append((step, n))
    for group, steps in counts.items():
        total, above = sum(n for _, n in steps), 0
        for step, n in sorted(steps, reverse=True):
            above += n
            if total * 2.718281828459045 ** (-step / STEPS) <= false_share * above:
                limits[group] = step
    return limits


def find_secrets(docs: DataFrame, false_share: float = 0.1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``spans``: array of (start, kind, end), ends exclusive, in code points, by start and kind.

    ``kind`` is a position in :data:`KINDS`. A value assigned to a name like
    ``password`` counts from 12 characters; the span covers the assignment. A
    random token has letters and digits and no part of a known form. Null and
    empty texts have no spans, an empty table gives an empty result, and repeated
    rows stay. Texts are searched whole, in time in proportion to their length.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(F.filter(_spans(text, 0, ASSIGNMENT), lambda s: _assigns(s["value"])), _spans(text, 1, ACCESS), _spans(text, 2, HEX))
    bare = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & ~s["value"].rlike(f"{ACCESS}|{HEX}")
    tokens = F.when(text.rlike(TOKEN), F.filter(_spans(_without_assignments(text), 3, TOKEN), mixed)).otherwise(F.array())
    scanned = docs.select(F.col(id_col), F.transform(known, bare).alias("known"), F.transform(tokens, _tested).alias("tokens")).checkpoint()

    limits = random_limits(scanned.select(F.inline("tokens")), false_share)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,int>")
    random = F.filter("tokens", lambda t: F.coalesce(t["step"] >= F.try_element_at(limit, t["group"]), F.lit(False)))
    found = F.transform(random, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return scanned.select(id_col, F.array_sort(F.concat("known", found)).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans."""
    found = find_secrets(Tables(spark, tables_dir).table("documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
