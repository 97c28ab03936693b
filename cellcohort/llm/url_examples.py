"""Synthetic labelled URLs for bootstrapping a URL filter until real labels are available.

URLs are generated from word lists. Blocked and allowed URLs differ in only one word, so a model
learns no bias against a top-level domain or path structure. Many names are pseudo-random strings,
so the model also learns to allow unseen names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    pmod,
    substring,
    translate,
    when,
)

from cellcohort.llm.url_filter import ALLOW, BLOCK

# Keywords for sites usually excluded from training corpora: gambling, drug sales, pornography,
# advertising networks, scams and piracy.
UNWANTED_WORDS = """
    casino poker slots bets betting jackpot roulette gambling lotto
    pills viagra cialis steroids noprescription
    adult porn xxx escort nude camgirls hentai
    ads adserver adclick popunder clickbait
    spam scam phishing paydayloan getrich giveaway replica linkfarm
    warez keygen torrent cracked
""".split()
# Keywords for benign sites, including hard negatives that resemble the words above.
ORDINARY_WORDS = """
    archive better books building city college cooking council daily docs education energy farming
    forum garden guide health history housing journal kitchen learn library local maps museum music
    nature news notes open photo pillow portal reading recipes research review roads school science
    shop skills space sports station studio support team theatre travel university walking weather
    wiki world
""".split()
_COMMON_LETTERS = "etaoinshrdlcumea"
_SUBDOMAINS = ("", "", "www.", "blog.", "m.")
_DOMAINS = (
    "com",
    "org",
    "net",
    "info",
    "de",
    "example.com",
    "example.org",
    "example.net",
)
_SECTIONS = ("", "en/", "de/", "fr/", "es/", "page/")
_ENDINGS = ("", "/", ".html", ".php")


def generate_starter_examples(spark: SparkSession, n_rows: int = 3000) -> DataFrame:
    """Generate ``url`` and ``verdict`` rows. One third are blocked, mostly because of the host."""

    def hash_bucket(n_buckets: int, salt: str) -> Column:
        return pmod(F.hash("id", lit(salt)), lit(n_buckets))

    def choose(choices: Sequence[str | Column], salt: str) -> Column:
        return array(*map(lit, choices))[hash_bucket(len(choices), salt)]

    def generate_benign_word(salt: str) -> Column:
        hex_digits = substring(md5(concat("id", lit(salt))), 1, 7)
        random_word = translate(hex_digits, "0123456789abcdef", _COMMON_LETTERS)
        return choose([choose(ORDINARY_WORDS, salt), random_word], salt + "kind")

    def generate_name(is_unwanted: Column, salt: str) -> Column:
        benign_word = generate_benign_word(salt + "main")
        filler = generate_benign_word(salt + "beside")
        keyword = when(is_unwanted, choose(UNWANTED_WORDS, salt)).otherwise(benign_word)
        hyphenated = [concat_ws("-", keyword, filler), concat_ws("-", filler, keyword)]
        return choose([keyword, *hyphenated, concat(filler, keyword)], salt + "shape")

    is_blocked = col("id") % 3 == 0
    has_path_keyword = col("id") % 4 == 0
    page = when(has_path_keyword, generate_name(is_blocked, "path")).otherwise(
        hash_bucket(2000, "number").cast("string")
    )
    url = concat(
        lit("https://"),
        choose(_SUBDOMAINS, "subdomain"),
        generate_name(is_blocked & ~has_path_keyword, "host"),
        lit("."),
        choose(_DOMAINS, "domain"),
        lit("/"),
        choose(_SECTIONS, "section"),
        page,
        choose(_ENDINGS, "ending"),
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return spark.range(n_rows, numPartitions=1).select(
        url.alias("url"), verdict.alias("verdict")
    )
