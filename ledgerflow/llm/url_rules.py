r"""Allow and block addresses of web pages by pattern rules indexed by their rarest word.

A rule is written like an address.  `example.com/en/` fits that host and all its
subdomains, where the path starts with /en/.  `*` stands for any characters and `^` for
one that is neither a letter nor a digit, or for an end of the address; a rule that begins with
either may start anywhere, as `^casino^`.  The words of a rule that any address it fits
must hold whole (all but those at a `*` or at the open end) can serve as its key.  Its key is the one of them that the
fewest addresses hold, counted over all of them.  An address fetches the rules whose key
is among its own words, and only their regular expressions run.  A rule without such a
word is fetched by every address.

Of the rules that fit, those with a host count before those that start anywhere, then the
longest wins, then the last in the order of code points.  Addresses that no rule fits are
allowed.  The host is what follows the first `://`, with A-Z as a-z; the path ends before
`?` or `#`.  Addresses that are null or lack `://` have neither, and no rule fits them.

Every row is judged, rows that repeat an id or an address alike.  A table without rows
gives none.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import read_corpus, stored

#: Rules for hosts, as verdict and rule.
HOST_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]
#: Rules for words in addresses of gambling, adult and link-farm pages.
WORD_RULES = [("block", f"^{word}^") for word in (
    "adult", "betting", "casino", "escort", "gambling", "jackpot", "payday", "poker", "porn", "sex", "slots", "spam",
    "viagra", "warez", "xxx")] + [("block", "^link^farm^"), ("block", "^wp-login.php^")]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
WORD = "[0-9a-z]+"
#: Words of a rule that are bounded on both sides.
WHOLE_WORD = r"(?<![0-9a-z*])[0-9a-z]++(?=[^*])"
#: Stands for the words of rules that have none.
ANY = ""


def _lower(text: Column) -> Column:
    return F.translate(text, CAPITALS, SMALL)


def _expression(rule: Column) -> Column:
    """The regular expression of a rule, for host and path in one."""
    quoted = F.regexp_replace(rule, r"([^0-9A-Za-z*^/])", r"\\$1")
    free = F.regexp_replace(F.regexp_replace(quoted, r"\*", ".*"), r"\^", r"(?:[^0-9A-Za-z]|\\A|\\z)")
    return F.when(rule.rlike("^[*^]"), F.concat(F.lit("(?s)"), free)).otherwise(
        F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), free))


def addresses(urls: DataFrame) -> DataFrame:
    """page_id, host, path and the distinct words of every address."""
    part = lambda i: F.coalesce(F.regexp_extract("url", HOST_AND_PATH, i), F.lit(""))
    split = urls.select("page_id", _lower(part(1)).alias("host"), part(2).alias("path"))
    words = F.array_distinct(F.regexp_extract_all(_lower(F.concat("host", "path")), F.lit(WORD), 0))
    return split.withColumn("words", F.array_append(words, ANY))


def indexed_rules(rules: DataFrame, split: DataFrame) -> DataFrame:
    """Every rule with its expression, its rank among fitting rules and its rarest word, the key.

    rules: verdict and rule.  A rule with a word that no address holds is left out, since it fits none.
    """
    keys = F.regexp_extract_all(_lower(F.col("rule")), F.lit(WHOLE_WORD), 0)
    spread = rules.where("rule <> ''").select("verdict", "rule", F.explode(F.when(F.size(keys) > 0, F.array_distinct(
        keys)).otherwise(F.array(F.lit(ANY)))).alias("word"))
    words = split.select(F.explode("words").alias("word")).join(
        spread.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("word").alias("n"))
    rarest = spread.join(words, "word", "left").groupBy("verdict", "rule").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("key")).where("key.n > 0")
    rank = F.struct((~F.col("rule").rlike("^[*^]")).alias("of_host"), F.length("rule").alias("length"), "rule", "verdict")
    return rarest.select(F.col("key.word").alias("word"), _expression(F.col("rule")).alias("expression"), rank.alias("rank"))


def judge_addresses(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and pattern of every row of urls (page_id, url).

    rule is the winning rule of a host and pattern the winning one that starts anywhere;
    at most one of them is set.
    """
    split = addresses(urls)
    # Written tables have a known size, by which Spark decides whether to send the rules to the addresses.
    index = stored(indexed_rules(stored(rules, "address_rules"), split), "indexed_rules")
    # A row number made where the row is read: its words return to it after one small shuffle.
    words = split.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "page_id", "host", "path", F.explode("words").alias("word"))
    fits = F.regexp(F.concat("host", "path"), F.col("expression"))
    judged = words.join(index, "word", "left").groupBy("row", "page_id", "host", "path").agg(
        F.max(F.when(fits, F.col("rank"))).alias("best"))
    return judged.select(
        "page_id", "host", "path", F.when(F.col("best.of_host"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("best.of_host"), F.col("best.rule")).alias("pattern"))


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules that come with the library."""
    return spark.createDataFrame(HOST_RULES + WORD_RULES, "verdict string, rule string")


def url_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page of a corpus folder."""
    return judge_addresses(read_corpus(spark, data_dir, "pages"), rule_table(spark))
