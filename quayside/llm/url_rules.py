"""Rules on urls: which pages to take or to leave, told by host and path alone.

Most rules have nothing to do with most urls.  Every rule is therefore filed under the
rarest word that a url must hold for it to fit; the words of a url fetch the few rules
that can fit it, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_PLACE = re.compile(r"://([^/?#]*)([^?#]*)")
_WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class UrlRule:
    """A verdict on the pages of ``host`` and its subdomains whose path starts with ``path``.

    Without a host the rule is for all hosts.  In the path, ``*`` stands for any text.
    """

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def pattern(self) -> str:
        """Regular expression for the start of a url's host and path, written in one."""
        site = r"(?:[^/]*\.)?" + re.escape(self.host) if self.host else "[^/]*"
        return site + ".*".join(map(re.escape, self.path.split("*")))

    def words(self) -> list[str]:
        """Words that stand whole in every url the rule fits: not those cut by the end or by a ``*``."""
        text = self.text.translate(_LOWER) + "*"
        return [m[0] for m in _WORD.finditer(text) if text[m.end()] != "*" and (m.start() == 0 or text[m.start() - 1] != "*")]


#: Pages that hold forms, lists or machine-made answers on any site, and hardly any prose.
FORM_AND_LIST_PAGES = tuple(UrlRule(BLOCK, "", f"*/{name}/") for name in (
    "account", "archive", "basket", "cart", "cgi-bin", "checkout", "feed", "login", "register", "search", "signup", "tag", "wp-admin",
)) + tuple(UrlRule(BLOCK, "", f"*/{name}.") for name in ("login", "search", "sitemap", "wp-login", "xmlrpc"))


def _words(host: str, path: str) -> set[str]:
    return set(_WORD.findall((host + path).translate(_LOWER)))


def _split(url: str | None) -> tuple[str, str]:
    place = _PLACE.search(url or "")
    return (place[1].translate(_LOWER), place[2]) if place else ("", "")


def _word_counts(urls: DataFrame, wanted: frozenset[str]) -> Counter:
    """In how many urls each wanted word stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                found.update(_words(*_split(url)) & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = urls.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({r["word"]: r["n"] for r in counts.collect()})


@cache
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.DOTALL)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW, rules_at_once: int = 200_000) -> DataFrame:
    """Host, path, deciding rule and verdict for every row of ``pages`` (page_id, url).

    Returns page_id, url, host, path, rule, site_rule and verdict; other columns, whatever
    their names, are left out.  Rules with a host come before those without, then the
    longest one decides, then the first.  ``site_rule`` is true if the deciding rule names a
    host.  Without a fitting rule, rule and site_rule are null and the verdict is ``default``.

    A null url, or one without ``://``, has an empty host and path.  Repeated rows are
    judged one by one; an empty table gives no rows.  Urls are never shuffled.  A longer list of
    rules than ``rules_at_once`` goes over the urls in several passes, of which each
    judges what the better rules before it left open.
    """
    order = sorted(rules, key=lambda r: (not r.host, -len(r.text)))
    judged = pages.select("page_id", "url", *[F.lit(None).cast("string").alias(c) for c in ("host", "path", "rule")],
                          F.lit(None).cast("boolean").alias("site_rule"), F.lit(None).cast("string").alias("verdict"))
    schema = judged.schema
    for start in range(0, max(len(order), 1), rules_at_once):
        some = order[start:start + rules_at_once]
        words = [r.words() for r in some]
        counts = _word_counts(pages.select("url"), frozenset(w for ws in words for w in ws)) if some else Counter()
        filed = defaultdict(list)
        for number, own in enumerate(words):
            filed[min(own, key=lambda w: (counts[w], w), default=None)].append(number)
        judged = judged.mapInArrow(_judge(some, dict(filed), pa.schema([(f.name, pa.int64() if f.name == "page_id" else pa.bool_() if f.name == "site_rule" else pa.string()) for f in schema])), schema)
    return judged.fillna(default, "verdict")


def _judge(rules: list[UrlRule], filed: dict[str | None, list[int]], schema: pa.Schema):
    """Gives every url without a verdict the first of the rules that fits it."""

    def decide(row: dict) -> dict:
        host, path = _split(row["url"])
        row |= {"host": host, "path": path}
        if row["verdict"] is None:
            fetched = sorted(n for word in (None, *_words(host, path)) for n in filed.get(word, ()))
            rule = next((rules[n] for n in fetched if _compiled(rules[n].pattern()).match(host + path)), None)
            if rule:
                row |= {"rule": rule.text, "site_rule": bool(rule.host), "verdict": rule.verdict}
        return row

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([decide(row) for row in batch.to_pylist()], schema)

    return judge
