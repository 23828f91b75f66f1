"""Quality rules judged by host: a host whose documents mostly fail a rule is rejected as a whole.

Each document is measured and put to the rules with Spark's own functions.
The failures of each rule are counted by host.  A host with few documents
says little, so its failure rate is drawn towards that of all hosts, by a
beta prior fitted to them.  The verdict on the host goes back to its
documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import attach_groups, staged, text_of

WINDOW = 8
MIN_WORDS = 20
# White space between words, as a pattern.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# A host is rejected if, by its shrunken rate, more than half of its documents fail one of the rules.
MAX_FAILURE_RATE = 0.5

# Failures by rule, from the measures of one document.
RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
# Failing one of these rejects a document whatever its host.
BASE_RULES = ("short", "repetitive")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of ``WINDOW`` words found twice or more.

    Most texts repeat no window, which their distinct hashes show.  For the
    others the hashes are sorted together with their places, so equal windows
    are neighbours; each repeated place then covers the words up to its end
    that the place before it does not.
    """
    places = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def count(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(_with(windows, lambda w: _covered(_repeated(w)))))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_with(hashes, count))


def _repeated(windows: Column) -> Column:
    """Places, in order, of the sorted ``windows`` that equal a neighbour."""
    def repeats(window: Column, at: Column) -> Column:
        # get() gives NULL beyond the end and for place -1
        return (F.get(windows, at - 1)["hash"].eqNullSafe(window["hash"])
                | F.get(windows, at + 1)["hash"].eqNullSafe(window["hash"]))

    return F.sort_array(F.transform(F.filter(windows, repeats), lambda w: w["place"]))


def _covered(places: Column) -> Column:
    """Number of words in the windows at ``places``."""
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        places, start,
        lambda so_far, place: F.struct((so_far["words"] + F.least(F.lit(WINDOW), place - so_far["last"])).alias("words"),
                                       place.alias("last")),
        lambda so_far: so_far["words"])


def measured(docs: DataFrame, id_col: str, host_col: str, text_col: str) -> DataFrame:
    """Measures of every document, with ``id`` and ``host``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text_of(text_col).alias("text"))
    rows = rows.select(
        "id", "host", "text",
        F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return rows.select(
        "id", "host", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _with(F.col("words"), repeated_words).alias("n_repeat_words"))


def judge(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
          max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Measures and verdict of every document.

    Columns: the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or too
    repetitive by itself) and ``kept`` (neither that nor from a rejected
    host).  NULL counts as the empty text, and fails.  Documents without a
    host form one host.  Repeated rows stay and count as often.
    """
    fails = [F.expr(rule).alias(name) for name, rule in RULES.items()]
    rows = staged(measured(docs, id_col, host_col, text_col).withColumn("host", F.coalesce("host", F.lit("")))
                  .select("*", *fails), "measures")
    hosts = staged(host_verdicts(rows, max_failure_rate), "hosts")
    base = F.greatest(*BASE_RULES)
    return attach_groups(rows, hosts, "host", "docs").select(
        F.col("id").alias(id_col),
        *(F.col(c).cast("bigint") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base.alias("base_failed"), (~base & ~F.col("host_rejected")).alias("kept"))


def host_verdicts(rows: DataFrame, max_failure_rate: float) -> DataFrame:
    """Documents of every ``host`` and whether it is rejected, from the rows' failures by rule."""
    hosts = staged(rows.groupBy("host").agg(F.count("*").alias("docs"), *(F.count_if(r).alias(r) for r in RULES)),
                   "host-failures")
    rejected = F.lit(False)
    for rule, (alpha, beta) in fitted_priors(hosts).items():
        rejected |= (F.col(rule) + alpha) / (F.col("docs") + alpha + beta) > max_failure_rate
    return hosts.select("host", "docs", rejected.alias("host_rejected"))


def fitted_priors(hosts: DataFrame) -> dict[str, tuple[float, float]]:
    """Beta prior (failures, successes) of each rule, fitted to the hosts' rates by their moments.

    The spread that chance alone gives rates of hosts of this size is taken
    off first.  Where nothing more is left, hosts are alike and the prior
    outweighs any single host of usual size.
    """
    moments = []
    for rule in RULES:
        rate = F.sum(rule) / F.sum("docs")
        moments += [rate.alias(f"{rule}_mean"),
                    (F.sum(F.col(rule) * F.col(rule) / F.col("docs")) / F.sum("docs") - rate * rate).alias(f"{rule}_spread")]
    found = hosts.agg(F.count("*").alias("hosts"), F.sum("docs").alias("docs"), *moments).first()
    priors = {}
    for rule in RULES:
        mean = min(max(found[f"{rule}_mean"] or 0.0, 1e-6), 1 - 1e-6)
        by_chance = mean * (1 - mean) * found["hosts"] / max(found["docs"] or 0, 1)
        spread = max((found[f"{rule}_spread"] or 0.0) - by_chance, 1e-6)
        weight = max(mean * (1 - mean) / spread - 1, 1.0)
        priors[rule] = (mean * weight, (1 - mean) * weight)
    return priors
