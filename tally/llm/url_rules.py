"""Judge page addresses by pattern rules, running few regular expressions per address.

Every rule is filed under its rarest literal token, a run of letters and digits that any
matching address must contain.  An address looks up its own tokens and tries only the
rules found there, so a list of many thousand rules costs a few attempts per address.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = "[A-Za-z0-9]+"


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains when the path starts with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def pattern(self) -> str:
        """Regular expression for the start of an address written as host and path."""
        boundary = "" if self.path else "(?=/|$)"
        return rf"(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}{boundary}"

    def literal_tokens(self) -> list[str]:
        """Tokens that stand whole in every address the rule fits."""
        text = self.text if self.path else f"{self.host}/"
        return [m[0] for m in re.finditer(_TOKEN, text) if m.end() < len(text)]


#: Block two language sections, except on the sites that are wanted.
LANGUAGE_SECTION_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path without query or fragment; both empty without ``://``."""
    start = F.instr(url, "://")
    after = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def token_counts(addresses: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many tokens of all addresses equal each literal token of the rules."""
    wanted = sorted({token for rule in rules for token in rule.literal_tokens()})
    if not wanted:
        return {}
    tokens = addresses.select(F.explode(F.regexp_extract_all("address", F.lit(_TOKEN), F.lit(0))).alias("token"))
    listed = addresses.sparkSession.createDataFrame([(token,) for token in wanted], "token string")
    counted = tokens.join(F.broadcast(listed), "token").groupBy("token").count()
    return dict(counted.collect())


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = LANGUAGE_SECTION_RULES, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The longest fitting rule decides (of equally long ones, the first listed); without one,
    ``rule`` is null and the verdict is ``default``.  A null url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "address", F.concat("host", "path")
    )
    seen = token_counts(addresses, rules)
    filed: dict[str | None, list[tuple[int, str]]] = defaultdict(list)
    for number, rule in enumerate(rules):
        rarest = min(rule.literal_tokens(), key=lambda token: (seen.get(token, 0), token), default=None)
        filed[rarest].append((number, rule.pattern()))
    strength = [(len(rule.text), -number) for number, rule in enumerate(rules)]

    @F.pandas_udf("int")
    def best_rule(addresses: pd.Series) -> pd.Series:
        tokens = re.compile(_TOKEN)
        index = {token: [(n, re.compile(p)) for n, p in found] for token, found in filed.items()}

        def best(address: str) -> int:
            candidates = [rule for token in {None, *tokens.findall(address)} for rule in index.get(token, ())]
            fitting = [number for number, pattern in candidates if pattern.match(address)]
            return max(fitting, key=strength.__getitem__, default=-1)

        return addresses.map(best).astype("int32")

    texts = F.array(*[F.lit(rule.text) for rule in rules]) if rules else F.array(F.lit(""))
    actions = F.array(*[F.lit(rule.action) for rule in rules]) if rules else F.array(F.lit(""))
    judged = addresses.withColumn("number", best_rule("address"))
    found = F.col("number") >= 0
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(found, F.get(texts, F.col("number"))).alias("rule"),
        F.when(found, F.get(actions, F.col("number"))).otherwise(default).alias("verdict"),
    )
