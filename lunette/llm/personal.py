"""Personal data in texts: exact formats, and further spans that weak labelers agree on.

E-mail addresses, IP addresses, card and phone numbers with an international
prefix are found by format and checked. Looser candidates (credentials, names,
national phone numbers, account numbers) are judged: a format labeler, a
gazetteer, a context labeler and a shape labeler vote on each or abstain.
Expectation-maximisation over the counts of vote patterns estimates how far
each labeler can be trusted, and the resulting soft labels train a logistic
classifier that decides on every candidate.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lunette.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
#: Possessive forms of the formats, so that long runs cost linear time; matches are the same.
FORMATS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap tests that a text must pass before its matches are located.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}

GIVEN_NAMES = ("Anna|Carlos|Claire|David|Elena|Emma|Hans|James|Jean|John|José|Julia|Karl|Laura|Linda|Luis|Maria|María|Marie|"
               "Mary|Michael|Michel|Paul|Peter|Pierre|Robert|Sarah|Sophie|Thomas|William")
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Señor|Señora"
CANDIDATES = {
    "credential": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{20,}+",
    "name": rf"\b(?:(?:{TITLES})\.? |(?:{GIVEN_NAMES}) )\p{{Lu}}\p{{Ll}}++",
    "national_phone": r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}\b",
}
STRICT = {
    "credential": r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?:sk|pk|ghp|xox[bp])_.*|AKIA[0-9A-Z]{16})$",
    "name": r"\p{Lu}\p{Ll}{2,}$", "national_phone": r"^\(?[2-9]", "account": r"^(?:DE|FR|ES|GB|IT|NL|BE|CH|AT|PT)",
}
CUES = {
    "credential": r"(?i)(?:token|secret|passw|api.?key|credential|bearer)", "name": r"(?i)(?:name|contact|dear|signed|author|by )",
    "national_phone": r"(?i)(?:phone|tel|call|fax|mobile|cell)", "account": r"(?i)(?:iban|account|konto|compte|cuenta)",
}
COUNTER_CUES = r"(?i)(?:commit|sha-?[0-9]|md5|checksum|isbn|version|figure|page|order)[^\p{L}]{0,3}$"
LABELERS = ("format", "gazetteer", "context", "shape")
ABSTAIN, YES, NO = 0, 1, 2
CONTEXT = 24
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def locate(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``struct(start, end, value)`` in code points, end exclusive.

    Each step reads the gap before a match together with the match, so the
    lengths alone give the places.
    """
    steps = rf"(?s).*?({pattern}|\z)"
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(steps), F.lit(0)).alias("piece"),
                          F.regexp_extract_all(text, F.lit(steps), F.lit(1)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def step(state: Column, p: Column) -> Column:
        end = state["at"] + F.length(p["piece"])
        match = F.struct((end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(p["value"] == "", state["found"]).otherwise(
            F.concat(state["found"], F.array(match))).alias("found"))

    return F.aggregate(pieces, start, step, lambda state: state["found"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*+(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        def luhn(total: Column, i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
            return total + digit - F.when(digit > 9, 9).otherwise(0)
        return F.length(digits).between(12, 19) & (
            F.aggregate(F.sequence(F.lit(1), F.least(F.length(digits), F.lit(19))), F.lit(0), luhn) % 10 == 0)
    return F.lit(True)


def _check(kind: str) -> Callable[[Column], Column]:
    return lambda match: _valid(kind, match["value"])


def _as_span(kind: str, rank: int, more: Callable[[Column], list[Column]] = lambda match: []) -> Callable[[Column], Column]:
    return lambda match: F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"),
                                  F.lit(kind).alias("kind"), *more(match))


def exact_spans(text: Column) -> Column:
    """Checked spans of all ``KINDS``, ordered by start and then kind; none for null."""
    spans = []
    for rank, kind in enumerate(KINDS):
        may_hold = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(SIGNS[kind])
        found = F.transform(F.filter(locate(text, FORMATS[kind]), _check(kind)), _as_span(kind, rank))
        spans.append(F.when(may_hold, found).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*spans))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _judgement(kind: str, text: Column) -> Callable[[Column], list[Column]]:
    return lambda match: [F.array(*_votes(kind, text, match)).alias("votes"),
                          F.least(F.floor(F.length(match["value"]) / 16), F.lit(4)).cast("int").alias("length")]


def _votes(kind: str, text: Column, m: Column) -> list[Column]:
    value = m["value"]
    before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)
    listed = rf"^(?:{GIVEN_NAMES}) " if kind == "name" else r"(?i)(?:example|lorem|test|xxxx|0000|1234)"
    return [
        F.when(value.rlike(STRICT[kind]), YES).otherwise(NO),
        F.when(value.rlike(listed), YES if kind == "name" else NO).otherwise(ABSTAIN),
        F.when(before.rlike(COUNTER_CUES), NO).when(before.rlike(CUES[kind]), YES).otherwise(ABSTAIN),
        F.when(digits.between(0.2, 0.95) if kind != "name" else F.length(value) < 30, YES).otherwise(NO),
    ]


def candidates(text: Column, exact: Column) -> Column:
    """Candidate spans with their votes; those that overlap an exact span are left out."""
    found = []
    for rank, (kind, pattern) in enumerate(CANDIDATES.items(), start=len(KINDS)):
        matches = F.transform(locate(text, pattern), _as_span(kind, rank, _judgement(kind, text)))
        found.append(F.when(text.rlike(pattern), matches).otherwise(
            F.array().cast(f"array<{SPAN[:-1]},votes:array<int>,length:int>>")))
    return F.filter(F.concat(*found), lambda c: ~F.exists(exact, lambda e: (e["start"] < c["end"]) & (c["start"] < e["end"])))


def labeler_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 30) -> tuple[float, list[list[float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the prior log-odds and, per labeler, the log-odds that an
    abstention, a yes and a no add. The start trusts a majority of votes.
    """
    sure = [(votes.count(YES) + 0.5) / (votes.count(YES) + votes.count(NO) + 1) for votes, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(rounds):
        yes = sum(n * p for (_, n), p in zip(patterns, sure, strict=True)) + 1
        no = sum(n * (1 - p) for (_, n), p in zip(patterns, sure, strict=True)) + 1
        prior, weights = math.log(yes / no), []
        for k in range(len(LABELERS)):
            given = [[1.0, 1.0] for _ in (ABSTAIN, YES, NO)]
            for (votes, n), p in zip(patterns, sure, strict=True):
                given[votes[k]][0] += n * p
                given[votes[k]][1] += n * (1 - p)
            weights.append([math.log(a / (yes + 2)) - math.log(b / (no + 2)) for a, b in given])
        sure = [1 / (1 + math.exp(-max(-30.0, min(30.0, prior + sum(w[v] for w, v in zip(weights, votes, strict=True))))))
                for votes, _ in patterns]
    return prior, weights


def _features() -> Column:
    kinds = [(F.col("kind") == kind).cast("double") for kind in CANDIDATES]
    votes = [(F.get("votes", F.lit(k)) == vote).cast("double") for k in range(len(LABELERS)) for vote in (YES, NO)]
    return array_to_vector(F.array(*kinds, *votes, F.col("length").cast("double")))


def judged_cells(spans: DataFrame) -> DataFrame:
    """``kind, votes, length, chance``: the classifier's verdict on each kind of candidate that occurs.

    Candidates differ only in these few values, so the classifier is trained
    and applied on their counts: a table of at most some thousand rows for any
    corpus.
    """
    cells = spans.groupBy("kind", "votes", "length").agg(F.count(F.lit(1)).alias("n"))
    patterns = [(tuple(row["votes"]), row["n"]) for row in cells.groupBy("votes").agg(F.sum("n").alias("n")).collect()]
    if not patterns:
        return cells.withColumn("chance", F.lit(0.0))
    prior, weights = labeler_weights(patterns)
    odds = F.lit(prior)
    for k, weight in enumerate(weights):
        odds = odds + F.get(F.array(*map(F.lit, weight)), F.get("votes", F.lit(k)))
    soft = cells.withColumn("features", _features()).withColumn("_p", 1 / (1 + F.exp(-odds)))
    both = soft.withColumn("_as", F.explode(F.array(F.lit(1.0), F.lit(0.0)))).withColumn(
        "weight", F.col("n") * F.when(F.col("_as") == 1, F.col("_p")).otherwise(1 - F.col("_p")))
    model = LogisticRegression(labelCol="_as", weightCol="weight", regParam=0.001, maxIter=50).fit(both)
    return model.transform(soft).select("kind", "votes", "length", vector_to_array("probability")[1].alias("chance"))


def with_spans(docs: DataFrame, text: str = "text", threshold: float = 0.5, keep_text: bool = False) -> DataFrame:
    """Add ``exact`` (format spans) and ``spans`` (those and the accepted candidates), ordered by start.

    The text itself is dropped unless ``keep_text``. Null and empty texts have
    no spans. Each row is judged on its own, repeated rows too.
    """
    exact = docs.withColumn("exact", F.coalesce(exact_spans(F.col(text)), F.array().cast(f"array<{SPAN}>")))
    found = exact.withColumn("_found", F.coalesce(
        candidates(F.col(text), F.col("exact")), F.array().cast(f"array<{SPAN[:-1]},votes:array<int>,length:int>>")))
    found = stored(found if keep_text else found.drop(text), "personal_spans")
    cells = judged_cells(found.select(F.explode("_found").alias("c")).select("c.*")).where(F.col("chance") >= threshold)
    # The accepted cells, at most a few thousand, travel as one array.
    accepted = cells.agg(F.collect_set(F.concat_ws(":", "kind", F.concat_ws("", F.col("votes").cast("array<string>")), "length")).alias("_accepted"))
    more = F.transform(F.filter("_found", lambda c: F.array_contains("_accepted", F.concat_ws(
        ":", c["kind"], F.concat_ws("", c["votes"].cast("array<string>")), c["length"]))), lambda c: F.struct(
        c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind")))
    return found.crossJoin(F.broadcast(accepted)).withColumn(
        "spans", F.array_sort(F.concat("exact", more))).drop("_found", "_accepted")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.otherwise(state["out"]).alias("out"))

    done = F.aggregate(spans, begin, step)
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
