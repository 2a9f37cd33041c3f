r"""Quality rules with cutoffs that reject few good documents, proven on labelled ones.

Every document gets a few measures of junk, such as the share of repeated lines. Documents
that people labelled as good show which cutoffs are safe. In each stratum (a language, say),
the cutoffs of a measure are tested from the mildest on: is the share of good documents above
the cutoff at most ``risk``? The exact binomial probability of so few of them decides, and the
first failure ends the series, which keeps the chance of any wrong answer in a series at its
level. The level is ``error`` divided by the number of series (Bonferroni). Of the proven cutoffs,
the one that best tells labelled junk from good documents is taken.

Everything runs in DataFrame functions; the cutoffs are a few numbers per stratum.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stash

BLANKS = " \t\n\x0b\x0c\r"
#: Junk measures, each between 0 and 1; higher is worse.
RULES = ("symbols", "capitals", "exclamations", "repeated_lines", "repeated_words")
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 200
#: More strata than this are refused, as their cutoffs go to every task.
MOST_STRATA = 1000


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.least(F.lit(1.0), part / whole)).otherwise(F.lit(0.0))


def with_measures(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Each row as struct ``row``, with counts of its text and the junk measures.

    Words are runs without ASCII white space. A repeated word lies in a sequence of three words
    that the text holds twice or more; sequences are told apart by at least 40 bits of hash.
    NULL and empty texts have no words and measure 0. Repeated rows count each for itself; other
    columns stay inside ``row``, whatever their names.
    """
    whole = F.coalesce(F.col(text_column), F.lit(""))
    df = documents.select(F.struct("*").alias("row"), whole.alias("text"))
    df = df.select("row", "text", F.array_remove(F.split(F.btrim("text", F.lit(BLANKS)), r"[\x20\x09-\x0D]+"), "").alias("words"),
                   F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    words = F.col("words")
    df = df.select(
        "row", F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).alias("n_capitals"),
        F.regexp_count("text", F.lit("!")).alias("n_exclamations"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"),
        F.pow(F.lit(2), F.ceil(F.log2(F.size(words) + 2))).cast("bigint").alias("size"))
    # a key holds the hash of three words and, in its low bits, their place
    windows = F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    df = df.withColumn("windows", F.slice(windows, F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))))
    df = df.withColumn("keys", F.sort_array(F.transform("windows", lambda h, i: h - F.pmod(h, F.col("size")) + i)))
    group = lambda key: key - F.pmod(key, F.col("size"))
    same = lambda key, i: F.coalesce(group(key) == group(F.get("keys", i)), F.lit(False))
    twice = F.filter("keys", lambda key, i: same(key, i - 1) | same(key, i + 1))
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda key: F.pmod(key, F.col("size")))))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda s, at: F.struct((s["n"] + at + 3 - F.greatest(at, s["end"])).alias("n"), (at + 3).alias("end")), lambda s: s["n"])
    df = df.withColumn("n_repeat_words", covered)
    shares = {"symbols": ("n_symbols", "n_words"), "capitals": ("n_capitals", "n_words"), "exclamations": ("n_exclamations", "n_words"),
              "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words")}
    return df.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     *(_share(F.col(part), F.col(of)).alias(rule) for rule, (part, of) in shares.items()))


def base_failed() -> Column:
    """True for documents that are too short or mostly repetition, whatever the labels say."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def most_rejected(good: Column, risk: float, level: Column) -> Column:
    """The most of ``good`` documents above a cutoff with which their true share is proven to be at most ``risk``.

    The highest k with P(X <= k) <= level for X binomial with ``good`` trials of chance
    ``risk``; -1 if even none above the cutoff proves nothing.
    """
    odds = F.log(F.lit(risk / (1 - risk)))
    start = F.struct((good * F.log(F.lit(1 - risk))).alias("log_term"), F.lit(0.0).alias("below"), F.lit(-1).cast("bigint").alias("most"))

    def step(s: Column, k: Column) -> Column:
        below = s["below"] + F.exp(s["log_term"])
        term = s["log_term"] + F.log((good - k) / (k + 1)) + odds
        return F.struct(F.coalesce(term, F.lit(-1e9)).alias("log_term"), below.alias("below"),
                        F.when(below <= level, k).otherwise(s["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.floor(good * risk)), start, step, lambda s: s["most"])


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule from all labelled documents.

    measured: (doc_id, stratum, the rules' columns); labels: (doc_id, quality), 1 for good
    documents, 0 for junk; other values are ignored. A stratum with too few labels for any
    proof gets no cutoffs.
    """
    values = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.floor(F.col(rule) * STEPS).alias("bin")) for rule in RULES))).alias("v")
    labelled = measured.join(labels.select("doc_id", "quality").filter("quality in (0, 1)"), "doc_id").select("stratum", "quality", values)
    bins = labelled.groupBy("stratum", "v.rule", "v.bin").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("junk"))
    rows = bins.groupBy("stratum", "rule").agg(
        F.sum("good").alias("all_good"), F.sort_array(F.collect_list(F.struct("bin", "good", "junk")), asc=False).alias("bins"))
    strata = rows.select("stratum").distinct().count()
    if strata > MOST_STRATA:
        raise ValueError(f"{strata} strata; take a column with at most {MOST_STRATA} values")
    rows = rows.withColumn("most", most_rejected(F.col("all_good"), risk, F.lit(error / max(1, strata * len(RULES)))))
    # from the mildest cutoff down: what lies above each, until the first that is not proven
    start = F.struct(F.lit(0).cast("bigint").alias("good"), F.lit(0).cast("bigint").alias("junk"), F.lit(0).cast("bigint").alias("gain"),
                     F.lit(None).cast("double").alias("cutoff"))

    def lower(s: Column, b: Column) -> Column:
        good, junk = s["good"] + b["good"], s["junk"] + b["junk"]
        better = (good <= F.col("most")) & (junk - good > s["gain"])
        return F.struct(good.alias("good"), junk.alias("junk"), F.when(better, junk - good).otherwise(s["gain"]).alias("gain"),
                        F.when(better, b["bin"] / STEPS).otherwise(s["cutoff"]).alias("cutoff"))

    best = rows.select("stratum", "rule", F.aggregate("bins", start, lower, lambda s: s["cutoff"]).alias("cutoff")).filter("cutoff > 0")
    found: dict[str, dict[str, float]] = {}
    for stratum, rule, cutoff in best.collect():
        found.setdefault(stratum, {})[rule] = cutoff
    return found


def passes(cutoffs: dict[str, dict[str, float]], stratum: Column) -> Column:
    """True for rows of :func:`with_measures` below all cutoffs of their stratum."""
    table = F.from_json(F.lit(json.dumps(cutoffs)), "map<string,map<string,double>>")
    own = F.element_at(table, stratum)
    below = F.lit(True)
    for rule in RULES:
        below = below & F.coalesce(F.col(rule) < F.element_at(own, F.lit(rule)), F.lit(True))
    return below


def stratum_of(column: str) -> Column:
    """The stratum of a row of :func:`with_measures`; NULL is a stratum of its own."""
    return F.coalesce(F.col(f"row.{column}").cast("string"), F.lit(""))


def _measured(documents: DataFrame, stratum_column: str, *keep: str) -> DataFrame:
    """Id, stratum, counts and measures of all documents, in the work folder, so that texts are measured once."""
    return stash(with_measures(documents).select(*keep, F.col("row.doc_id").alias("doc_id"), stratum_of(stratum_column).alias("stratum"),
                                                 F.expr("* except (row)")), "quality_measures")


def judge_quality(documents: DataFrame, labels: DataFrame, stratum_column: str = "lang", risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Counts, base verdict and final verdict of every document.

    Returns doc_id, the counts of :func:`with_measures`, ``base_failed`` and ``kept``. Texts are
    read once; their measures are written to the work folder and used for both learning and
    judging. An empty table gives an empty one; without labels, only the base rules reject.
    """
    measured = _measured(documents, stratum_column)
    cutoffs = learn_cutoffs(measured, labels, risk, error)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"),
                           (~base_failed() & passes(cutoffs, F.col("stratum"))).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame, stratum_column: str = "lang", risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """The documents that pass, with all their columns. Rows with one id stay or go together.

    Documents are written beside their measures and judged where they are read; only ids are
    shuffled, to find those whose rows differ in their verdict. Such rows stay.
    """
    measured = _measured(documents, stratum_column, "row")
    cutoffs = learn_cutoffs(measured, labels, risk, error)
    judged = measured.select("row", "doc_id", (~base_failed() & passes(cutoffs, F.col("stratum"))).alias("kept"))
    mixed = stash(judged.groupBy("doc_id").agg(F.max("kept").alias("mixed"), F.min("kept").alias("all")).filter("mixed and not all")
                  .select(F.col("doc_id").alias("mixed_id"), "mixed"), "quality_mixed_ids")
    return (judged.join(mixed, judged["doc_id"].eqNullSafe(mixed["mixed_id"]), "left")
            .filter("kept or coalesce(mixed, false)").select("row.*"))
