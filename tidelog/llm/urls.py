"""URL filter: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over
a URL. A hit counts only between boundaries: the term is no part of a longer
run of letters or digits. One strict term blocks a URL, and so do several
distinct soft ones; a soft term alone often has an innocent meaning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tidelog.llm.arrow import map_column

# One of these is enough to block: adult, gambling, pharmacy, piracy, spam and advertising.
STRICT = tuple("""
porn porno pornography pornstar pornstars xxx hentai camgirl camgirls escorts sexcam sexcams livesex sextube blowjob gangbang
onlinecasino onlinecasinos casinobonus onlinepoker onlineslots sportsbetting
buyviagra cheapviagra genericviagra buycialis cheapmeds
keygen keygens warez
linkfarm linkfarms buybacklinks
adserver adservers adserving adclick adtracker popunder popunders
""".split())
# These often have an innocent meaning when they stand alone; the order is the same.
SOFT = tuple("""
adult adults sex sexy nude nudes naked erotic erotica fetish webcam webcams dating hookup hookups hot girls teen teens milf busty
stripper strippers swingers escort
casino casinos poker bet bets betting bookmaker bookmakers bookie bookies gamble gambling slots jackpot jackpots roulette blackjack
baccarat bingo lottery lotto sportsbook wager wagers odds win winner winners spins
viagra cialis levitra kamagra xanax valium tramadol phentermine ambien oxycodone steroids pill pills meds pharmacy drugstore
prescription cheap discount
torrent torrents crack cracked serial serials nulled
spam spammer spammers backlink backlinks clickbait giveaway giveaways free prize prizes replica replicas payday loans
ad ads advert adverts advertising advertisement advertisements banner banners popup popups track tracker trackers tracking
""".split())
SOFT_LIMIT = 2

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_AFTER_SCHEME = re.compile(r"([^/?#]*)([^?#]*)", re.DOTALL)


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str  # fits the host itself and all its subdomains
    path: str = "/"  # what the path begins with


def split_url(url: str | None) -> tuple[str, str]:
    """Host (lower-case) and path of a URL; both empty without a scheme."""
    _, found, rest = (url or "").partition("://")
    host, path = _AFTER_SCHEME.match(rest).groups() if found else ("", "")
    return host.translate(_LOWER), path


class UrlFilter:
    def __init__(self, rules: Sequence[Rule], strict: Sequence[str], soft: Sequence[str], soft_limit: int):
        self.soft_limit = soft_limit
        self.by_host: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: (-len(r.path), r.verdict)):
            self.by_host.setdefault(rule.host.translate(_LOWER), []).append(rule)
        self.terms = ahocorasick.Automaton()
        for kind, terms in (("soft", soft), ("strict", strict)):
            for term in terms:
                self.terms.add_word(term.lower(), (term.lower(), kind))
        if len(self.terms):
            self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule (host and path together) that fits; of equally
        long ones the one with the longer host."""
        best = None
        while host:
            for rule in self.by_host.get(host, ()):
                if path.startswith(rule.path):
                    if best is None or len(rule.host + rule.path) > len(best.host + best.path):
                        best = rule
                    break
            host = host.partition(".")[2]
        return best

    def hits(self, url: str) -> dict[str, int]:
        """Distinct strict and soft terms in the URL."""
        found: set[tuple[str, str]] = set()
        text = url.lower()
        if len(self.terms):
            for last, (term, kind) in self.terms.iter(text):
                first = last - len(term) + 1
                if not text[first - 1 : first].isalnum() and not text[last + 1 : last + 2].isalnum():
                    found.add((term, kind))
        return {k: sum(kind == k for _, kind in found) for k in ("strict", "soft")}

    def judge(self, url: str | None) -> tuple:
        host, path = split_url(url)
        rule, hits = self.rule(host, path), self.hits(url or "")
        verdict = rule.verdict if rule else "block" if hits["strict"] or hits["soft"] >= self.soft_limit else "allow"
        return host, path, rule and rule.host + rule.path, verdict, hits["strict"], hits["soft"]


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT,
    soft: Sequence[str] = SOFT,
    soft_limit: int = SOFT_LIMIT,
    url_column: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (that decided, else null),
    ``verdict`` (``allow`` or ``block``), ``strict_hits`` and ``soft_hits``
    (distinct terms anywhere in the URL). A null URL or one without ``://`` has
    an empty host and path, so no rule fits it. Columns with these names are
    replaced; others stay."""

    def prepare():
        judge = UrlFilter(rules, strict, soft, soft_limit).judge
        types = [pa.string()] * 4 + [pa.int32()] * 2
        return lambda urls: [pa.array(x, t) for x, t in zip(zip(*map(judge, urls.to_pylist())), types)]

    result = "host string, path string, rule string, verdict string, strict_hits int, soft_hits int"
    return map_column(pages, url_column, prepare, result)
