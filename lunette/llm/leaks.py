"""Benchmark questions in documents, also with other numbers, names or units.

Both sides are rewritten as templates: numbers, names and units become typed
placeholders, a name of several words a single one. Windows of five template
words, or the whole of a shorter question, are joined by hash. Along one alignment of question and document, every value of the question
must stand for a single value of the document; alignments that mix values are
chance matches of the template and do not count. A document holds a question
when the remaining windows cover at least four fifths of it.

A capital at the start of a sentence may or may not open a name. Questions are
therefore read both ways, and the reading that a document covers best counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
COVERAGE = 0.8
#: More question windows than this are joined by a shuffle instead of a broadcast.
BROADCAST_WINDOWS = 1_000_000
UNITS = ("km|m|cm|mm|kg|g|mg|l|ml|s|min|h|days?|hours?|minutes?|seconds?|weeks?|months?|years?|miles?|feet|foot|inch(?:es)?|"
         "pounds?|dollars?|euros?|cents?|percent|degrees?|tage?|stunden?|jahre?|jours?|heures?|ans|días?|horas?|años?")
#: Words that open sentences and are no names.
OPENERS = ("The|An?|In|On|At|If|Is|Are|Was|Do|Does|Did|Can|And|But|For|From|After|Before|How|What|When|Where|Which|Who|Why|Each|"
           "Every|There|It|He|She|They|We|You|His|Her|Their|This|That|These|Der|Die|Das|Ein|Eine|Es|Er|Sie|Wie|Wer|Wo|Wann|Wenn|"
           "Le|La|Les|Une?|Il|Elle|Ils|Quel|Quelle|Combien|Si|El|Los|Las|Una|Cuántos?|Cuántas?|Qué|Cuál")
ANYWHERE, INSIDE = r"(?<![\p{L}\p{N}])", r"(?<=[\p{Ll}\p{N},;] )"


def plain_words(text: Column, names: str = ANYWHERE) -> Column:
    """The text's words one space apart, without punctuation.

    Each word of a name is marked with ``¤``, and a name's words are written as
    one. ``names`` says where a name may start: ``ANYWHERE``, or only ``INSIDE``
    a sentence.
    """
    marked = F.regexp_replace(text, rf"(?=\p{{Lu}}\p{{Ll}}){names}(?!(?:{OPENERS})(?!\p{{L}}))", "¤")
    marked = F.regexp_replace(marked, r"(¤[\p{L}\p{N}]++) (?=¤)", "$1")
    # A single point or comma between digits belongs to the number.
    return F.btrim(F.regexp_replace(marked, r"[^\p{L}\p{N}¤]++(?<!\p{N}[.,](?=\p{N}))", " "), F.lit(" "))


def template(plain: Column) -> Column:
    """Placeholders for names, numbers and units, one per word, and the rest in lower case."""
    named = F.regexp_replace(plain, r"¤[^ ]++", "@name")
    numbered = F.regexp_replace(named, rf"\p{{N}}(?<![^ ]\p{{N}})[\p{{N}}.,]*+(?:{UNITS})?(?![^ ])", "@number")
    return F.lower(F.regexp_replace(numbered, rf"@number (?i:{UNITS})(?![^ ])", "@number @unit"))


def template_windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Every run of ``sizes`` words of the column ``_plain``: ``at, size, window, words, kinds`` beside the other columns.

    ``window`` is the hash of the run's template ``kinds``, ``total`` the number of words in the text.
    """
    others = [c for c in texts.columns if c != "_plain"]
    words = texts.select(*others, F.split("_plain", " ").alias("_words"), F.split(template(F.col("_plain")), " ").alias("_kinds"))
    last = F.size("_kinds") - min(sizes)
    # The outer form keeps the optimiser from testing the array, and so building it, a second time below the explode.
    places = words.select("*", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at")).where("at is not null")
    size = F.lit(sizes[0])
    if len(sizes) > 1:
        places = places.withColumn("size", F.explode(F.array(*[F.lit(n) for n in sizes]))).where("at + size <= size(_kinds)")
        size = F.col("size")
    # Places behind a shorter window are null, which the hash passes over.
    kinds = [F.when(size > k, F.get("_kinds", F.col("at") + k)) for k in range(max(sizes))]
    return places.select(*others, "at", size.alias("size"), F.size("_kinds").alias("total"), F.xxhash64(size, *kinds).alias("window"),
                         F.slice("_words", F.col("at") + 1, size).alias("words"),
                         F.slice("_kinds", F.col("at") + 1, size).alias("kinds"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """``key, item, covered, windows, changed``: which documents hold which questions.

    ``changed`` counts the values that differ from the question's. Null and
    empty texts hold nothing. A question of fewer than five words must occur
    whole, and with its own values if it consists of nothing else. Rows with
    the same key count as one document.
    """
    asked = benchmark.select(F.col(item).alias("_item"), F.col(item_text).alias("_text")).distinct()
    readings = F.array_distinct(F.array(plain_words(F.col("_text")), plain_words(F.col("_text"), INSIDE)))
    asked = asked.select("_item", F.posexplode(readings).alias("_reading", "_plain")).where("_plain != ''")
    questions = template_windows(asked, list(range(1, WINDOW + 1))).where(F.col("size") == F.least("total", F.lit(WINDOW)))
    questions = questions.select("_item", "_reading", F.col("at").alias("_at"), "size", "window",
                                 F.col("words").alias("_asked"), F.col("total").alias("_last"))
    sizes = questions.groupBy("_item", "_reading").agg(F.count_distinct("_at").alias("windows"))
    lengths = sorted(row["size"] for row in questions.select("size").distinct().collect()) or [WINDOW]
    if questions.count() <= BROADCAST_WINDOWS:
        questions = F.broadcast(questions)
    plain = docs.select(F.col(key).alias("_key"), plain_words(F.col(text)).alias("_plain"))
    found = template_windows(plain, lengths).join(questions.drop("size"), "window")
    if lengths[0] < WINDOW:
        found = found.where((F.col("size") == WINDOW) | F.exists("kinds", lambda k: ~k.startswith("@"))
                            | (F.lower(F.array_join("words", " ")) == F.lower(F.array_join("_asked", " "))))
    # A name at either end of the question may run on into the words around it, so its value proves nothing.
    pairs = F.transform(
        F.arrays_zip(F.col("_asked").alias("asked"), F.col("words").alias("given"), F.col("kinds").alias("kind")),
        lambda p, i: F.struct(F.lower(p["asked"]).alias("asked"), F.lower(p["given"]).alias("given"), p["kind"].alias("kind"),
                              ((p["kind"] == "@name") & (F.col("_at") + i).isin(F.lit(0), F.col("_last") - 1)).alias("end")))
    values = F.filter(pairs, lambda p: p["kind"].startswith("@"))
    # One alignment holds at most as many windows as the question has.
    aligned = found.groupBy("_key", "_item", "_reading", (F.col("at") - F.col("_at")).alias("_shift")).agg(
        F.collect_set("_at").alias("_places"), F.array_distinct(F.flatten(F.collect_list(values))).alias("_values"))
    aligned = aligned.withColumn("_inner", F.filter("_values", lambda v: ~v["end"]))
    inner = F.transform("_inner", lambda v: v["asked"])
    consistent = aligned.where(F.size("_inner") == F.size(F.array_distinct(inner)))
    changed = F.size(F.filter("_inner", lambda v: v["asked"] != v["given"])) + F.size(F.filter(
        "_values", lambda v: v["end"] & ~F.array_contains(inner, v["asked"]) & ~v["given"].endswith(v["asked"])
        & ~v["given"].startswith(F.concat(v["asked"], F.lit("¤")))))
    covered = consistent.select("_key", "_item", "_reading", changed.alias("_changed"), F.explode("_places").alias("_at")).groupBy(
        "_key", "_item", "_reading").agg(F.count_distinct("_at").alias("covered"), F.max("_changed").alias("changed"))
    held = covered.join(sizes, ["_item", "_reading"]).where(F.col("covered") >= coverage * F.col("windows"))
    best = F.max_by(F.struct("covered", "windows", "changed"), F.struct(F.col("covered") / F.col("windows"), -F.col("changed")))
    return held.groupBy("_key", "_item").agg(best.alias("_best")).select(
        F.col("_key").alias(key), F.col("_item").alias(item), "_best.covered", "_best.windows", "_best.changed")
