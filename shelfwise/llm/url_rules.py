"""URL filtering with allowlists and blocklists of any size.

Each rule consists of a regular expression and the tokens a matching URL must contain. Rules are indexed by whichever
of their tokens is rarest across the pages, and each URL is tested only against rules indexed under its own tokens.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.joins import broadcast_if_small, join_on
from shelfwise.llm.text import lower_ascii, null_to_empty, split_words
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_TOKEN = "[A-Za-z0-9]+"
# Catch-all token added to every URL. Rules without a complete literal token are indexed under it.
_ANY_TOKEN = ""
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?#]*\.)?"
_WILDCARDS = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\z)"}
_RULE_SCHEMA = (
    "name string, verdict string, is_site boolean, regex string, tokens array<string>"
)


@dataclass(frozen=True)
class UrlRule:
    """A compiled rule, matched against a URL without its scheme. See ``site_rule`` and ``pattern_rule``."""

    name: str
    verdict: str
    is_site: bool
    regex: str
    tokens: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def _whole_tokens(glob: str) -> tuple[str, ...]:
    """Return the tokens of a glob that are not adjacent to a ``*`` wildcard."""
    tokens = re.findall("[A-Za-z0-9*]+", glob)
    return tuple(sorted({token.lower() for token in tokens if "*" not in token})) or (
        _ANY_TOKEN,
    )


def site_rule(verdict: str, host: str, path: str = "") -> UrlRule:
    """Build a rule for a lowercase host and its subdomains, with ``path`` as a case-sensitive path prefix."""
    if not re.fullmatch("[^A-Z/?#]+", host) or not re.fullmatch("(/[^?#]*)?", path):
        raise ValueError(
            f"{host!r} and {path!r} are not a lower-case host and the start of a path"
        )
    regex = rf"{_HOST_OR_SUBDOMAIN}{re.escape(host)}(?![^/?#]){re.escape(path)}"
    return UrlRule(host + path, verdict, True, regex, _whole_tokens(f"{host}/{path}*"))


def pattern_rule(verdict: str, pattern: str) -> UrlRule:
    """Build a rule for URLs that contain ``pattern`` after the scheme, ignoring ASCII case.

    ``*`` matches any text. ``^`` matches either end of the URL or any character other than an ASCII letter or digit.
    A leading ``||`` anchors the pattern to the start of any host label, and a trailing ``|`` to the end of the URL.
    """
    has_host_anchor = pattern.startswith("||")
    has_end_anchor = pattern.endswith("|")
    body = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(_WILDCARDS.get(char) or re.escape(char) for char in body)
    anchored = (
        (_HOST_OR_SUBDOMAIN if has_host_anchor else "")
        + regex
        + (r"\z" if has_end_anchor else "")
    )
    glob = ("" if has_host_anchor else "*") + body + ("" if has_end_anchor else "*")
    return UrlRule(pattern, verdict, False, f"(?is){anchored}", _whole_tokens(glob))


# Patterns for gambling, adult, pharma spam, advertising and link-farm sites, and for pages without prose.
DEFAULT_BLOCK_RULES = tuple(pattern_rule(BLOCK, pattern) for pattern in """
        ||casino^ ^online-casino^ ^bets. ^sportsbook^
        ||adult^ ^porn^ ^xxx^
        ^pills. ^buy-viagra^
        ||ads^ ||adserver^ ^banner*/click^
        ||spam^ ^link-farm^
        /wp-login.php /wp-admin/ ^add-to-cart= ^replytocom= .exe| .apk|
    """.split())


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, rest = (
        F.regexp_extract(null_to_empty("url"), r"(?s)://([^/?#]*)(.*)", group)
        for group in (1, 2)
    )
    parts = pages.select("page_id", lower_ascii(host).alias("host"), rest.alias("rest"))
    path = F.regexp_extract("rest", r"\A[^?#]*", 0)
    return parts.select(
        "page_id", "host", path.alias("path"), F.concat("host", "rest").alias("address")
    )


def _explode_tokens() -> Column:
    return F.explode(
        F.array_union(
            split_words(lower_ascii("address"), _TOKEN), F.array(F.lit(_ANY_TOKEN))
        )
    ).alias("token")


def index_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return one row per rule, with the rule's ``token`` that occurs in the fewest page URLs."""
    rules_df = create_local_dataframe(
        pages.sparkSession, map(asdict, rules), _RULE_SCHEMA
    )
    rule_tokens = rules_df.withColumn("token", F.explode("tokens"))
    url_tokens = (
        _parse_urls(pages)
        .select(_explode_tokens())
        .join(broadcast_if_small(rule_tokens.select("token")), "token", "semi")
    )
    token_counts = rule_tokens.join(
        url_tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    return materialize(
        token_counts.groupBy("name", "verdict", "is_site", "regex").agg(
            rarest_token.alias("token")
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_BLOCK_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and pattern for each row of ``pages`` (``page_id``, ``url``).

    ``rule`` is the longest matching site rule and ``pattern`` the longest matching pattern rule. The verdict comes from
    the site rule, falling back to the pattern rule and then ``default``. Block rules win ties on length.

    URLs that are null or lack ``://`` get an empty host and path. Rows with null or duplicate ids are each classified
    by their own URL, which can be of any length. Other columns are ignored, and empty input produces empty output.
    """
    parsed_urls = _parse_urls(pages)
    rule_index = broadcast_if_small(index_rules(pages, rules))
    candidates = parsed_urls.select("page_id", "address", _explode_tokens()).join(
        rule_index, "token"
    )
    precedence = F.struct(F.length("name"), "verdict", "name")
    best_matches = (
        candidates.filter(F.regexp_like("address", "regex"))
        .groupBy("page_id", "address")
        .agg(
            F.max(F.when(F.col("is_site"), precedence)).alias("site"),
            F.max(F.when(~F.col("is_site"), precedence)).alias("pattern"),
        )
    )
    return join_on(parsed_urls, best_matches, ["page_id", "address"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("site.name").alias("rule"),
        F.coalesce("site.verdict", "pattern.verdict", F.lit(default)).alias("verdict"),
        F.col("pattern.name").alias("pattern"),
    )
