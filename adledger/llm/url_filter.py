"""Allow and block lists for URLs, matched by a trie over host labels and path segments.

A rule such as ``example.net/en/`` holds for its host, all subdomains and every path that starts with the
rule's. Where several rules fit, the longest decides, so a narrow entry overrides a wide one of either kind.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_RULES = 1_000_000  # the trie is broadcast; about 1 KB a rule

# The rules of the pages table: (host and path, verdict).
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


@dataclass
class _Node:
    """A host suffix or a path prefix; the rules that end here."""

    hosts: dict[str, _Node] = field(default_factory=dict)  # by the next label to the left
    paths: dict[str, _Node] = field(default_factory=dict)  # by the next whole segment, slash included
    starts: dict[str, tuple[str, str]] = field(default_factory=dict)  # rules that end inside a segment, by its start
    rule: tuple[str, str] | None = None


class UrlTrie:
    """Rules by reversed host labels, then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root, size = _Node(), 0
        for text, verdict in rules:
            size += 1
            if size > MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} rules")
            if verdict not in ("allow", "block"):
                raise ValueError(f"{text}: {verdict} is neither allow nor block")
            host, slash, rest = text.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.hosts.setdefault(label, _Node())
            *whole, last = (slash + rest).split("/") if slash else [""]
            for segment in whole:
                node = node.paths.setdefault(segment + "/", _Node())
            if last:
                node.starts[last] = _stricter(node.starts.get(last), (text, verdict))
            else:
                node.rule = _stricter(node.rule, (text, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict; of two equally long ones, that of the longer host."""
        best, node = None, self.root
        segments = [s + "/" for s in path.split("/")[:-1]] + [path.rpartition("/")[2]]
        for label in reversed(host.split(".")):
            node = node.hosts.get(label)
            if node is None:
                break
            for rule in self._along(node, segments):
                if best is None or len(rule[0]) >= len(best[0]):
                    best = rule
        return best

    @staticmethod
    def _along(node: _Node, segments: list[str]) -> Iterator[tuple[str, str]]:
        for segment in segments:
            if node.rule:
                yield node.rule
            if node.starts:
                yield from (node.starts[segment[:k]] for k in range(1, len(segment) + 1) if segment[:k] in node.starts)
            node = node.paths.get(segment)
            if node is None:
                return
        if node.rule:
            yield node.rule


def _stricter(held: tuple[str, str] | None, rule: tuple[str, str]) -> tuple[str, str]:
    """Of two rules with the same text, the one that blocks."""
    return held if held and held[1] == "block" else rule


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """All columns of ``pages`` and host, path, rule and verdict of each row's ``url``.

    The host runs from after the first ``://`` to a slash, question mark, hash or the end, with A to Z in lower
    case; the path goes on to a question mark, hash or the end. A null url, or one without ``://``, has neither.
    ``rule`` is the deciding entry; without one it is null and the verdict is ``default``. Columns of
    ``pages`` that have one of the four names are replaced. Rows never leave their partition, so a host with
    very many pages is no burden on any one task.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    scheme_end = F.locate("://", url)
    rest = F.when(scheme_end > 0, F.substr(url, scheme_end + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    parted = pages.select("*", host.alias("host"), path.alias("path"))
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.find(h, p) or (None, default) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            for k, name in enumerate(("rule", "verdict")):
                batch = batch.append_column(name, pa.array([f[k] for f in found], pa.string()))
            yield batch

    text = F.lit(None).cast("string")
    return parted.mapInArrow(judge, parted.withColumns({"rule": text, "verdict": text}).schema)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the filter allows and blocks, and by which rule."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).drop("url")
