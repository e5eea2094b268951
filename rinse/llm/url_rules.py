"""URL allow and block rules by a sort-merge range join over reversed hosts.

A host written backwards ends its domains first, so a rule's host and all its
subdomains are one interval of keys, and intervals are nested or apart. Sorted
addresses and sorted rules are swept together; a stack holds the rules whose
interval the sweep is in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinse.llm.urls import url_host, url_path

#: Rules that a task holds at once; longer lists are applied block after block.
BLOCK_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """``prefix`` is a host followed by the beginning of a path, such as ``example.net/en/``."""

    prefix: str
    verdict: str

    @property
    def key(self) -> str:
        return reversed_host(self.prefix.partition("/")[0])

    @property
    def path(self) -> str:
        return self.prefix[self.prefix.find("/") :] if "/" in self.prefix else ""


def reversed_host(host: str) -> str:
    """``net.example`` backwards with a closing dot: subdomains begin with their domain's key."""
    return host[::-1] + "."


class _Sweep:
    """Longest fitting rule of addresses that come in order of their keys."""

    def __init__(self, rules: list[UrlRule]):
        by_key: dict[str, dict[str, UrlRule]] = {}
        for rule in rules:
            by_key.setdefault(rule.key, {}).setdefault(rule.path, rule)
        self.hosts = sorted(by_key.items())
        self.next = 0
        self.stack: list[tuple[str, dict[str, UrlRule], list[int]]] = []

    def enter(self, key: str) -> None:
        """Move to a key that isn't smaller than the last one."""
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()
        while self.next < len(self.hosts) and self.hosts[self.next][0] <= key:
            host, paths = self.hosts[self.next]
            if key.startswith(host):
                self.stack.append((host, paths, sorted({len(p) for p in paths}, reverse=True)))
            self.next += 1

    def longest(self, path: str) -> UrlRule | None:
        fitting = (paths[path[:n]] for _, paths, lengths in self.stack for n in lengths if n <= len(path) and path[:n] in paths)
        return max(fitting, key=lambda rule: len(rule.prefix), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow", block_rules: int = BLOCK_RULES) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) for every row of ``pages``.

    A rule fits its host and all subdomains if the address's path begins with the
    rule's. The longest fitting rule decides, the first listed one among equal
    prefixes; addresses without one get ``default``. A NULL address or one without
    ``://`` has an empty host and path. Repeated rows are judged alike, and other
    columns are not read.
    """
    rules = sorted(rules, key=lambda rule: rule.key)
    url = F.col("url")
    judged = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    for start in range(0, len(rules), block_rules):
        judged = _apply_block(judged, rules[start : start + block_rules])
    return judged


def _apply_block(judged: DataFrame, rules: list[UrlRule]) -> DataFrame:
    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = _Sweep(rules)
        for rows in batches:
            found = []
            for host, path, rule, verdict in zip(rows["host"], rows["path"], rows["rule"], rows["verdict"]):
                state.enter(reversed_host(host))
                best = state.longest(path)
                longer = best is not None and (rule is None or len(best.prefix) > len(rule))
                found.append((best.prefix, best.verdict) if longer else (rule, verdict))
            rows["rule"], rows["verdict"] = [f[0] for f in found], [f[1] for f in found]
            yield rows

    # Rules reach every task, so addresses stay where they are and are only sorted there.
    return judged.sortWithinPartitions(F.concat(F.reverse("host"), F.lit("."))).mapInPandas(sweep, judged.schema)
