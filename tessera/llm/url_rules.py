"""URL filters: rules looked up by their rarest word, so that few regular expressions run.

A rule is a text of two kinds:

* a site rule such as ``example.org/en/`` fits the host, all its subdomains and
  the paths that begin like its own;
* a pattern begins with ``^`` or ``*`` and fits anywhere in host and path, where
  ``^`` stands for a character that is no letter or digit, or for either end, and
  ``*`` for any text: ``^casino^`` finds the word in ``www.big-casino.net/``.

Every rule becomes a regular expression.  Its whole words must stand in any URL
that it fits, so it is filed under the one that the fewest URLs hold; a rule
without a whole word is tried on every URL.  The words of each URL fetch the
rules filed under them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import bind
from tessera.session import saved
from tessera.sources.tables import read_table

#: Sites of which only parts are wanted.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Words of sites that no corpus wants, and pages without prose.
USUAL_PATTERNS = {
    "^adult^": "block",
    "^porn^": "block",
    "^casino^": "block",
    "^bets^": "block",
    "^poker^": "block",
    "^pills^": "block",
    "^spam^": "block",
    "^login^": "block",
    "^cart^": "block",
    "^ads^": "block",
}
#: Under this word stand rules without any; every URL holds it.
ANY = ""


def plain(text: Column) -> Column:
    """A-Z in lower case; other letters stay, as hosts do not fold them."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> Column:
    """A struct: what stands between the first ``://`` and the next ``/``, ``?`` or ``#``, and from there to the next ``?`` or ``#``; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.struct(plain(F.regexp_extract(url, parts, 1)).alias("host"), F.regexp_extract(url, parts, 2).alias("path"))


def words_of(address: Column) -> Column:
    return F.array_distinct(F.split(plain(address), "[^a-z0-9]+"))


def compiled(rules: DataFrame) -> DataFrame:
    """(rule, verdict, site, regex, words): the distinct rules with what they look for; rules that are NULL or empty fit nothing."""
    site = ~F.regexp_like("rule", F.lit(r"^[\^*]"))
    quoted = F.regexp_replace("rule", r"([\\.+?()\[\]{}|$])", r"\\$1")
    pattern = F.replace(F.replace(quoted, F.lit("^"), F.lit("(?:^|$|[^A-Za-z0-9])")), F.lit("*"), F.lit(".*"))
    # A word is whole unless it touches a "*" or the end, where the URL may go on.
    whole = F.regexp_extract_all(plain(F.col("rule")), F.lit(r"(?<![*a-z0-9])[a-z0-9]+(?=[^*a-z0-9])"), F.lit(0))
    regex = F.concat(F.when(site, r"(?s)^(?:[^/]*\.)?").otherwise("(?s)"), pattern)
    known = rules.where("rule != ''").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    return known.select("rule", "verdict", site.alias("site"), regex.alias("regex"), whole.alias("words"))


def filed(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """The compiled rules, each with the one of its words that the fewest ``addresses`` hold as ``word``."""
    counts = addresses.select(F.explode(words_of(F.col("address"))).alias("word")).groupBy("word").count()
    held = rules.select("rule", F.explode("words").alias("word")).distinct().join(counts, "word", "left")
    rarest = held.groupBy("rule").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")).alias("rarest"))
    return rules.drop("words").join(rarest, "rule", "left").select(*(c for c in rules.columns if c != "words"), F.coalesce("rarest.word", F.lit(ANY)).alias("word"))


def judged_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, pattern, verdict) for each row of ``pages``, by its ``url``.

    ``rules`` has ``rule`` and ``verdict`` (such as "allow" and "block").  Of the
    site rules that fit, ``rule`` is the longest, and of the patterns
    ``pattern``; of equally long ones the last in text order.  The site rule's
    verdict counts, then the pattern's; without either the URL is allowed.  If a
    rule is given twice, its last verdict in text order counts.

    A URL that is NULL or holds no ``://`` has an empty host and path.  Repeated
    rows and NULL ids give one result row each.  Other columns are not read.
    """
    parts = pages.select("page_id", host_and_path(F.col("url")).alias("at")).select("page_id", "at.*", F.concat("at.host", "at.path").alias("address"))
    # Written first, so that a join can split a word or an address that very many URLs share.
    index = saved(filed(compiled(rules), parts), "url-rules")
    looked_up = parts.select("address", F.explode(bind(words_of(F.col("address")), lambda w: F.array_union(w, F.array(F.lit(ANY))))).alias("word"))
    fitting = looked_up.join(index, "word").where(F.regexp_like("address", F.col("regex")))
    fit = F.struct(F.length("rule").alias("length"), "rule", "verdict")
    fits = fitting.groupBy("address").agg(F.max(F.when(F.col("site"), fit)).alias("site"), F.max(F.when(~F.col("site"), fit)).alias("pattern"))
    verdict = F.coalesce("site.verdict", "pattern.verdict", F.lit("allow"))
    return parts.join(saved(fits, "url-fits").hint("merge"), "address", "left").select(
        "page_id", "host", "path", F.col("site.rule").alias("rule"), verdict.alias("verdict"), F.col("pattern.rule").alias("pattern")
    )


def rule_table(spark: SparkSession, verdicts: dict[str, str]) -> DataFrame:
    """(rule, verdict) rows."""
    pairs = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in verdicts.items()))
    return spark.range(1).select(F.inline(pairs))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl: the site rules above all, then the usual patterns."""
    return judged_urls(read_table(spark, tables_dir, "pages", ["page_id", "url"]), rule_table(spark, SITE_RULES | USUAL_PATTERNS))
