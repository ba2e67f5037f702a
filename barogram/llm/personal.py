"""Find personal data in texts: by fixed forms, and by labelers that vote.

Mail and network addresses, card and telephone numbers have forms that can be
checked, and count wherever they stand. Names, written-out mail addresses and
telephone numbers without a country code have none. They are found by weak
supervision:

1. *Votes.* A pattern lists candidates. Each labeler says yes, no or nothing:
   one looks at the form, one at word lists, one at the words in front, and one
   at whether the words in front speak of another kind of number or name.
2. *Reliabilities.* Expectation-maximisation estimates from all votes of the
   corpus how often each labeler is right, and so how likely each combination
   of votes means personal data. The fixed forms vote too, which teaches what
   the words in front are worth.
3. *Classifier.* With these likelihoods as labels, a naive Bayes model of the
   candidates' shape, length and preceding word is trained on all candidates. A
   span is returned if both the votes and the model are sure of it.

All counts have as many rows as there are combinations, whatever the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.llm.spans import find_spans
from barogram.session import Tables

#: Kinds in the order in which spans are listed; the first four have fixed forms.
KINDS = ("email", "ip", "card", "phone", "name", "written_email", "local_phone")
FIXED = 4
# A run of characters is only tried from its start or from the end of the last
# match, and never given back, so that long runs take time in proportion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

NAME = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}{1,20}(?: \p{Lu}\.)? \p{Lu}\p{Ll}{1,20}(?![\p{L}\p{N}])"
WRITTEN_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[({]at[\])}] ?[A-Za-z0-9-]{1,64}(?: ?(?:[\[({]dot[\])}]|\.) ?[A-Za-z0-9-]{1,64})+"
LOCAL_PHONE = r"(?<![\p{L}\p{N}.,/+-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![\p{L}\p{N}])"
PATTERNS = (EMAIL, IP, CARD, PHONE, NAME, WRITTEN_EMAIL, LOCAL_PHONE)

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Common given names, and words that often begin a sentence or a title.
GIVEN_NAMES = (
    "Alexander Alice Amelia Ana Anders Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Caroline Charles Charlotte Christian Christine Claire Daniel David Diana Elena Elizabeth Emily Emma Eric "
    "Fatima Francisco Frank George Hannah Hans Helen Henry Isabel Jack James Jan Jean Jennifer Joan John Jonas Jose Joseph Juan Julia Karen Karl Kate Laura Linda Lisa Louis Lucas Lucy Luis Manuel Maria "
    "Marie Mark Martin Mary Michael Mohamed Monika Nicole Nina Olivia Oscar Paul Pedro Peter Philip Pierre Rachel Richard Robert Rosa Sarah Simon Sofia Sophie Stefan Susan Thomas Victor William Yusuf"
).split()
COMMON_WORDS = (
    "A After All An And As At But By Chapter Dear Der Die Das Each El Every Figure For From He Her His How If In It Its La Las Le Les Los My New No North Not Of On One Or Our Part She Some South Table "
    "That The Their Then There These They This Those To Un Une Und Was We What When Where Which While Who Why With You Your"
).split()
#: Country and service codes with which telephone numbers start when there is no plus.
DIAL_CODES = "001 0033 0034 0039 0044 0049 0800 800 844 855 866 877 888".split()

#: Words in front of a candidate that speak for its kind, and against it.
FOR = {
    "email": r"(?i)(mail|contact|write|address|from|to)\W*(me|us|at|is|to)?\W*$",
    "ip": r"(?i)\b(ip|host|server|client|address|from|login)\W*(is|at)?\W*$",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|account)\W*(no|number|is)?\W*$",
    "phone": r"(?i)\b(call|phone|telephone|tel|mobile|cell|fax|contact|text|ring)\W*(me|us|at|no|number|is|on)?\W*$",
    "name": r"(?i)\b(mr|mrs|ms|miss|dr|prof|name|dear|signed|regards|by|contact|patient|customer|with)\W*(is)?\W*$",
}
AGAINST = {
    "email": r"(?i)\b(example|format|syntax)\W*$",
    "ip": r"(?i)\b(version|release|section|v)\W*$",
    "card": r"(?i)\b(order|invoice|isbn|serial|tracking|item|id)\W*(no|number|is)?\W*$",
    "phone": r"(?i)\b(order|invoice|isbn|issn|serial|tracking|item|part|page|pages|version|id|ref|date|year|years|from|between|score)\W*(no|number|is)?\W*$",
    "name": r"(?i)(\b(the|in|at|near|from|of|university|city|street|company|visit)\W*|[.!?:;|]\s*|^\s*)$",
}
#: Kinds that learn from the votes on a fixed form as well.
LIKE = {"written_email": "email", "local_phone": "phone"}
NO, YES, SILENT = 0, 1, 2
LABELERS = 4
#: How often a labeler's vote is right at first, and how many votes this belief weighs.
BELIEF, BELIEF_VOTES, PRIOR = 0.8, 20.0, 0.2
#: Values of the classifier's features: shape, length and preceding word.
BUCKETS = (64, 33, 256)


def _teacher(kind: int) -> int:
    """The kind with whose candidates ``kind`` learns what votes are worth."""
    return KINDS.index(LIKE.get(KINDS[kind], KINDS[kind]))


def _valid(kind: int, value: Column) -> Column:
    """Whether a match of a fixed form is what it looks like."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == 1:
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == 2:
        return F.when(F.length(value) >= 13, F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)).otherwise(False)
    if kind == 3:
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, YES).when(no, NO).otherwise(SILENT)


def _votes(kind: int, value: Column, before: Column) -> list[Column]:
    """What form, word lists, words in front for and words in front against say of a candidate."""
    name, never = KINDS[kind], F.lit(False)
    cues = LIKE.get(name, name)
    first = F.regexp_extract(value, r"^\p{L}+", 0)
    listed = lambda words: first.isin(*words)
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind < FIXED:
        form, words = _vote(_valid(kind, value), ~_valid(kind, value)), F.lit(SILENT)
    elif name == "name":
        form, words = _vote(value.rlike(r"\p{Lu}\."), never), _vote(listed(GIVEN_NAMES), listed(COMMON_WORDS))
    elif name == "written_email":
        form, words = _vote(value.rlike(r"[A-Za-z]{2,}$"), never), _vote(value.rlike(r"(?i)(com|org|net|edu|gov|de|fr|es|uk|io|eu)$"), never)
    else:
        dated = value.rlike(r"^\(?(19|20)[0-9]{2}[ ./-]|[./-](19|20)[0-9]{2}$")
        form = _vote(~dated & value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$|^\(?0[0-9]{2,4}\)?[ /.-][0-9 ./-]{5,}$"), dated | value.rlike(rf"^{IP}$") | ~F.length(digits).between(9, 11))
        words = _vote(digits.rlike(f"^({'|'.join(DIAL_CODES)})"), never)
    return [form, words, _vote(before.rlike(FOR[cues]), never), _vote(never, before.rlike(AGAINST[cues]))]


def _candidate(kind: int, s: Column) -> Column:
    """A span with its votes, as digits to base 3, and its features."""
    votes = sum((v * 3**i for i, v in enumerate(_votes(kind, s["value"], s["before"]))), F.lit(0))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(s["value"], r"\p{Lu}\p{Ll}*", "A"), r"\p{Ll}+", "a"), "[0-9]", "9")
    word = F.lower(F.regexp_extract(s["before"], r"(\p{L}*)\P{L}*$", 1))
    bucket = lambda text, n: (F.crc32(text.cast("binary")) % n).cast("int")
    features = F.array(bucket(shape, BUCKETS[0]), F.least(F.length(s["value"]), F.lit(BUCKETS[1] - 1)), bucket(word, BUCKETS[2]))
    return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), votes.cast("int").alias("votes"), features.alias("features"))


def _candidates(kind: int, text: Column) -> Column:
    found = find_spans(text, PATTERNS[kind], 40)
    if KINDS[kind] == "local_phone":
        # The end of a number with a country code isn't one of its own.
        found = F.filter(found, lambda s: ~s["before"].rlike(r"\+[0-9][0-9 ().-]*$"))
    return F.transform(found, lambda s: _candidate(kind, s))


def label_model(patterns: Mapping[int, int], rounds: int = 50) -> dict[int, float]:
    """How likely each combination of votes means personal data, by expectation-maximisation.

    ``patterns`` counts the combinations, coded to base 3. Labelers are taken to
    err independently. A belief that they are mostly right keeps the two classes
    apart where few votes speak.
    """
    digits = {p: [p // 3**i % 3 for i in range(LABELERS)] for p in patterns}
    # Chance of each vote, by labeler and class; silence is as likely in either at first.
    start = [[[BELIEF, 1 - BELIEF, 1.0], [1 - BELIEF, BELIEF, 1.0]] for _ in range(LABELERS)]
    chances, share, likely = start, PRIOR, {}
    for _ in range(rounds):
        for p, votes in digits.items():
            no, yes = 1 - share, share
            for i, v in enumerate(votes):
                if v != SILENT:
                    no, yes = no * chances[i][0][v], yes * chances[i][1][v]
            likely[p] = yes / (yes + no)
        total = sum(patterns.values())
        share = (sum(n * likely[p] for p, n in patterns.items()) + PRIOR * BELIEF_VOTES) / (total + BELIEF_VOTES)
        chances = []
        for i in range(LABELERS):
            rows = []
            for c in (0, 1):
                counts = [start[i][c][v] * BELIEF_VOTES + sum(n * (likely[p] if c else 1 - likely[p]) for p, n in patterns.items() if digits[p][i] == v) for v in (NO, YES)]
                rows.append([counts[0] / sum(counts), counts[1] / sum(counts), 1.0])
            chances.append(rows)
    return likely


def _classifier(candidates: DataFrame, likely: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """A function of a candidate: the log-odds that it is personal data, from its kind and features alone."""
    labelled = candidates.select("c.kind", F.posexplode("c.features").alias("feature", "value"), likely(F.col("c")).alias("p"))
    counted = labelled.groupBy("kind", "feature", "value").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    totals: dict[int, list[float]] = {}
    for r in counted:
        if r.feature == 0:
            sums = totals.setdefault(r.kind, [0.0, 0.0])
            sums[0], sums[1] = sums[0] + r.yes, sums[1] + r.no
    odds = {(k, -1, 0): math.log((yes + 1) / (no + 1)) for k, (yes, no) in totals.items()}
    for r in counted:
        yes, no = totals[r.kind]
        rest = 1 / BUCKETS[r.feature]
        odds[r.kind, r.feature, r.value] = math.log((r.yes + rest) / (yes + 1) * (no + 1) / (r.no + rest))
    table = lambda feature, n: F.lit([odds.get((k, feature, v), 0.0) for k in range(len(KINDS)) for v in range(n)])
    tables = [table(i, n) for i, n in enumerate(BUCKETS)]
    return lambda c: sum((F.get(t, c["kind"] * n + F.get(c["features"], i)) for i, (t, n) in enumerate(zip(tables, BUCKETS))), F.get(table(-1, 1), c["kind"]))


def find_personal_data(docs: DataFrame, least: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``spans``: array of (kind, start, end), ends exclusive, in code points, by kind and start.

    ``kind`` is a position in :data:`KINDS`. Fixed forms are returned whenever
    they are valid. The others are returned if their votes make them likely by
    ``least`` and the classifier agrees. Spans of different kinds may overlap.
    Null and empty texts have no spans; repeated rows stay and are counted as
    often; a long text takes time in proportion to its length; other columns
    are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = docs.select(F.col(id_col), F.concat(*[_candidates(kind, text) for kind in range(len(KINDS))]).alias("found")).checkpoint()

    patterns: dict[int, dict[int, int]] = {}
    # A row per kind and combination of votes.
    for kind, votes, n in scanned.select(F.inline("found")).groupBy("kind", "votes").count().collect():
        counts = patterns.setdefault(_teacher(kind), {})
        counts[votes] = counts.get(votes, 0) + n
    models = {kind: label_model(counts) for kind, counts in patterns.items()}
    n = 3**LABELERS
    chances = F.lit([models.get(_teacher(k), {}).get(v, 0.0) for k in range(len(KINDS)) for v in range(n)])
    likely = lambda c: F.get(chances, c["kind"] * n + c["votes"])
    odds = _classifier(scanned.select(F.explode("found").alias("c")), likely)

    sure = lambda c: F.when(c["kind"] < FIXED, c["votes"] % 3 == YES).otherwise((likely(c) >= least) & (odds(c) > 0))
    return scanned.select(id_col, F.transform(F.filter("found", sure), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.lit([*KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by fixed form, a digest of those spans, and all spans."""
    found = find_personal_data(Tables(spark, tables_dir).table("documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")
    return found.select("doc_id", *[count(kind) for kind in range(FIXED)], F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < FIXED)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
