"""Find personal data in documents by weak supervision.

Four kinds have exact rules: e-mail addresses, IPv4 addresses, card numbers
and phone numbers. A further kind, `secret`, has no exact rule: long runs of
digits and letters, and values set behind words such as "password", may be
keys, tokens, account numbers and mistyped card numbers, or harmless ids. For
these, labelers (patterns, word lists and context) vote,
expectation-maximisation estimates how reliable each labeler is from the
votes alone, and a logistic model trained on the estimated labels decides.

Everything that touches documents is built from column functions. The driver
sees only counts per combination of votes, at most 3^5 x 12 rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import write_and_read

# Exact kinds in the order that breaks ties between spans with one start.
# Each run of characters is entered only at its start or where the previous
# match ended, and repeats never give characters back: time grows with the
# length of a text, even when it is one endless word or number.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*EXACT, "secret"]

IP_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
# Words before a span that speak for or against it being personal or secret.
TELLING_WORDS = ["token", "key", "secret", "password", "passwd", "auth", "card", "account", "iban", "pin"]
HARMLESS_WORDS = ["order", "invoice", "isbn", "part", "commit", "version", "build", "checksum", "page", "item"]
# Names of settings whose value is likely a secret, as in `api_key = "…"`.
SECRET_SETTINGS = ["password", "passwd", "passphrase", "pwd", "secret", "token", "key", "auth", "bearer", "credential", "credentials", "pin"]
# How issuers begin their keys and tokens.
ISSUER_PREFIXES = ["AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "github_pat_", "glpat", "pk_live_", "rk_live_", "sk_live_", "sk_test_", "ya29", "xoxb", "xoxp"]
CONTEXT_CHARS = 24

# A value with a digit behind a telling name and = or :, or 14 characters or more with a digit among them.
# The short conditions in front spare most positions the longer ones.
_VALUE = r"[^\s\"'<>,;]"
SECRET = (
    r"(?<=[\s:=\"'])(?<=[:=]\s{0,2}[\"']?)(?<=(?i:" + "|".join(SECRET_SETTINGS) + r")[\"']?\s{0,2}[:=]\s{0,2}[\"']?)"
    rf"(?=[^\s\"'<>,;0-9]*+[0-9]){_VALUE}{{6,}}(?<![.!?)\]}}])"
    r"|(?<![0-9A-Za-z_])(?=[A-Za-z_]*+[0-9])[0-9A-Za-z_]{14,}+"
)

SPAN = "array<struct<start:bigint,end:bigint,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """Matches of `pattern`, leftmost and non-overlapping, as structs (start, end, value).

    Positions count code points. They come from the lengths of the matches
    and of the text between them.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.length(x["v"])
        span = F.struct(start.alias("start"), end.alias("end"), x["v"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    found = F.aggregate(
        # One gap follows the last match; its row has no match and goes.
        F.filter(F.arrays_zip(hits.alias("v"), gaps.alias("gap")), lambda x: x["v"].isNotNull()),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("out")),
        place,
        lambda acc: acc["out"],
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of an exact kind meets the kind's further rule."""
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _span(kind: str, span: Column) -> Column:
    return F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), span["end"].alias("end"), F.lit(kind).alias("kind")
    )


def _exact_spans(text: Column, kind: str) -> Column:
    kept = F.filter(located(text, EXACT[kind]), lambda s: _holds(kind, s["value"]))
    return F.transform(kept, lambda s: _span(kind, s))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(value: Column, before: Column) -> Column:
    """Votes of five labelers on one candidate secret: 1 for, -1 against, 0 abstains."""
    digits_only = value.rlike("^[0-9]+$")
    card_like = value.rlike("^(?:[0-9]{16}|3[47][0-9]{13})$")
    hexadecimal = value.rlike("^[0-9A-Fa-f]+$")  # as often the digest of something public as a key
    account = value.rlike("^[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}$")
    name_and_number = value.rlike("^(?:[A-Za-z]+_)*[A-Za-z]+_?[0-9]{1,8}$")
    issued = value.rlike("^(?:" + "|".join(ISSUER_PREFIXES) + ")") | (digits_only & value.rlike("^(?:4|5[1-5]|3[47]|6)"))
    near = F.lower(before)
    any_of = lambda words: near.rlike(r"(?:\b|_)(?:" + "|".join(words) + r")\b")
    kinds_of_char = F.size(F.array_distinct(F.split(value, "")))
    return F.array(
        _vote(card_like | account | (value.rlike("[A-Za-z][0-9]+[A-Za-z]+[0-9]") & ~hexadecimal), name_and_number),
        _vote(issued, digits_only & (F.length(value) > 19)),
        _vote(any_of([*TELLING_WORDS, *SECRET_SETTINGS]), any_of(HARMLESS_WORDS)),
        _vote(before.rlike("[=:]\\s*[\"']?$"), before.rlike(r"[/#.]$")),
        _vote(kinds_of_char >= 7, kinds_of_char <= 3),
    )


def _traits(value: Column) -> Column:
    """Further traits for the final model: length band, digits only, mixed case."""
    return F.array(
        F.when(F.length(value) >= 40, 2).when(F.length(value) >= 20, 1).otherwise(0),
        value.rlike("^[0-9]+$").cast("int"),
        (value.rlike("[a-z]") & value.rlike("[A-Z]")).cast("int"),
    )


def estimate_labels(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with given votes is positive, by expectation-maximisation.

    The model has a share of positives and, for each labeler, the chance of
    each vote on positives and on negatives. It starts from the majority vote.
    """
    share = 0.5
    p = {v: 1 / (1 + math.exp(-1.5 * sum(v))) for v in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        share = min(max(sum(p[v] * n for v, n in counts.items()) / max(total, 1), 0.01), 0.99)
        chance = {}
        for positive in (True, False):
            weight = {v: n * (p[v] if positive else 1 - p[v]) for v, n in counts.items()}
            mass = sum(weight.values()) + 3
            for k in range(len(next(iter(counts), ()))):
                for vote in (-1, 0, 1):
                    chance[positive, k, vote] = (sum(w for v, w in weight.items() if v[k] == vote) + 1) / mass
        for v in counts:
            odds = math.log(share / (1 - share)) + sum(
                math.log(chance[True, k, x] / chance[False, k, x]) for k, x in enumerate(v)
            )
            p[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return p


def train_span_model(candidates: DataFrame) -> tuple[list[float], float]:
    """Weights and intercept of the final model, from rows with array columns `votes` and `traits`."""
    rows = candidates.groupBy("votes", "traits").count().collect()  # one row for each combination
    counts: dict[tuple[int, ...], int] = {}
    for r in rows:
        counts[tuple(r.votes)] = counts.get(tuple(r.votes), 0) + r["count"]
    p = estimate_labels(counts)
    return _fit_logistic(
        [([*r.votes, *r.traits], r["count"], p[tuple(r.votes)]) for r in rows]
    )


def _fit_logistic(rows: list[tuple[list[int], int, float]], steps: int = 300) -> tuple[list[float], float]:
    """Logistic regression by gradient ascent on rows (features, weight, probability of being positive)."""
    total = sum(n for _, n, _ in rows)
    weights, intercept = [0.0] * len(rows[0][0]) if rows else [], 0.0
    for _ in range(steps if total else 0):
        errors = [
            (x, n / total * (p - 1 / (1 + math.exp(-intercept - sum(w * v for w, v in zip(weights, x, strict=True))))))
            for x, n, p in rows
        ]
        weights = [w * 0.999 + sum(e * x[k] for x, e in errors) for k, w in enumerate(weights)]
        intercept += sum(e for _, e in errors)
    return weights, intercept


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows without their text, and `personal`: array of structs (start, kind_no, end, kind), sorted by start and kind.

    Exact kinds are always reported. Spans of kind `secret` are those that the
    trained model finds more likely than not, where no exact span begins. Null
    and empty texts have no spans. Other columns pass through, whatever their
    names, but one called `personal` is replaced; repeated rows stay repeated.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    exact = F.concat(*(_exact_spans(body, kind) for kind in EXACT))
    weighed = F.transform(
        located(body, SECRET),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            _votes(
                s["value"],
                F.substring(body, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)).cast("int") + 1,
                            F.least(s["start"], F.lit(CONTEXT_CHARS)).cast("int")),
            ).alias("votes"),
            _traits(s["value"]).alias("traits"),
        ),
    )
    # Most texts have neither a digit nor an @, and so no span of any kind.
    may_have = body.rlike("[0-9@]")
    exact, weighed = F.when(may_have, exact), F.when(may_have, weighed)
    names = [c for c in df.columns if c not in (text, "personal")]
    row = F.struct(F.lit(True).alias("_present"), *(df[c] for c in names)).alias("row")
    found = write_and_read(df.select(row, exact.alias("exact"), weighed.alias("weighed")), "personal_data")
    weights, intercept = train_span_model(
        found.select(F.explode("weighed").alias("c")).select("c.votes", "c.traits")
    )

    def score(c: Column) -> Column:
        x = F.concat(c["votes"], c["traits"])
        return reduce(lambda a, b: a + b, (F.get(x, F.lit(k)) * w for k, w in enumerate(weights)), F.lit(intercept))

    added = F.transform(
        F.filter(
            "weighed",
            lambda c: (score(c) > 0) & ~F.exists("exact", lambda e: (e["start"] < c["end"]) & (c["start"] < e["end"])),
        ),
        lambda c: _span("secret", c),
    )
    spans = F.when(F.col("exact").isNotNull(), F.array_sort(F.concat("exact", added)))
    nothing = F.array().cast("array<struct<start:bigint,kind_no:int,end:bigint,kind:string>>")
    return found.select(*(F.col("row").getField(c).alias(c) for c in names), F.coalesce(spans, nothing).alias("personal"))
